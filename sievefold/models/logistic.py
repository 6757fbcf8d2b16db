"""Regularised logistic regression, fitted for all folds and candidates in a few shared passes.

Each pass aggregates the loss, gradient and Hessian of every unfinished model across the cluster, then
takes a Newton step. Convergence takes about six passes regardless of the number of models, whereas
separate MLlib fits would each take dozens. Above a thousand inputs the Hessian costs more than
it saves, so MLlib's quasi-Newton solver is used to find the same optimum.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import classification
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievefold.arrays import to_list_array, find_run_bounds
from sievefold.functions.columns import MAX_CODEGEN_ELEMENTS, sql_array
from sievefold.models.base import (
    SCORE_SCHEMA,
    ComputeCost,
    Grid,
    Learner,
    Model,
    BlockScores,
    Trial,
    to_score_batches,
    explode_scores,
)
from sievefold.models.factored import FoldRows
from sievefold.models.training import Projection, TrainingSet
from sievefold.operators.metrics import VALID
from sievefold.options import validate_choice, validate_integer, validate_positive
from sievefold.session import create_local_dataframe

LOGGER = logging.getLogger(__name__)

# Built-in hyperparameter search spaces.
SEARCH_SPACES = {
    "narrow": {"c": [0.5, 1.0, 2.0], "max_iter": [100, 200, 500]},
    "default": {
        "c": [0.01, 0.1, 0.5, 1.0, 2.0, 10.0],
        "max_iter": [100, 200, 500, 1000],
    },
    "wide": {
        "c": [0.001, 0.01, 0.1, 0.5, 1.0, 2.0, 10.0, 100.0],
        "max_iter": [100, 200, 500, 1000, 2000],
        "penalty": ["l1", "l2"],
    },
}

# Newton's method converges quadratically, so any steps after one this small are negligible.
STEP_TOLERANCE = 1e-5
LASSO_TOLERANCE = 1e-9
MAX_LASSO_ITERATIONS = 2_000
NEWTON_INPUTS = 1_000
# Quasi-Newton iterations allowed per Newton iteration in `max_iter`.
QUASI_NEWTON_STEPS = 20
QUASI_NEWTON_TOLERANCE = 1e-11
HESSIAN_CELLS_PER_PASS = 1 << 22
# Derivatives are summed over slices of about this many values per array, so they fit in the CPU cache.
SLICE_VALUES = 1 << 15
# Minimum rows per slice. A product of this many factors, each at least 0.5, cannot underflow.
SLICE_ROWS = 1_000
# Up to this many inputs, models with the same training split can share the pairwise input products.
MAX_PAIRWISE_INPUTS = 64


@dataclass(frozen=True)
class LogisticRegression(Learner):
    """Minimises `c` times the summed log loss plus a penalty; the intercept is not penalised.

    The penalty is half the sum of squared coefficients ('l2') or the sum of their absolute values ('l1').
    """

    c: float = 1.0
    max_iter: int = 100
    penalty: str = "l2"

    search_spaces = SEARCH_SPACES

    def __post_init__(self) -> None:
        validate_positive("c", self.c)
        validate_integer("max_iter", self.max_iter, least=1)
        validate_choice("penalty", self.penalty, ["l1", "l2"])

    @classmethod
    def fit_many(cls, training: TrainingSet, trials: Sequence[Trial]) -> list[Model]:
        """Fit all trials. Those that differ only in `max_iter` share a solver and stop at different iterations."""
        if any(len(training.class_sizes(trial.held_out)) < 2 for trial in trials):
            raise ValueError("logistic regression needs rows of both classes")
        if any(len(trial.preparation.inputs) > NEWTON_INPUTS for trial in trials):
            return [_fit_quasi_newton(training, trial) for trial in trials]
        solvers: dict[Trial, _NewtonSolver] = {}
        trial_solvers = []
        for trial in trials:
            solver_key = replace(trial, learner=replace(trial.learner, max_iter=1))
            if solver_key not in solvers:
                solvers[solver_key] = _NewtonSolver(training, trial)
            solvers[solver_key].limit = max(
                solvers[solver_key].limit, trial.learner.max_iter
            )
            trial_solvers.append(solvers[solver_key])
        while unfinished := [
            solver for solver in solvers.values() if not solver.finished
        ]:
            hessian_size = max(len(solver.path[0]) for solver in unfinished) ** 2
            for group in batched(
                unfinished, max(1, HESSIAN_CELLS_PER_PASS // hessian_size)
            ):
                _run_newton_step(training, group)
        return [
            solver.model(trial)
            for trial, solver in zip(trials, trial_solvers, strict=True)
        ]

    @classmethod
    def score_many(
        cls,
        training: TrainingSet,
        models: Sequence[Model],
        splits: Sequence[str],
        exact: bool,
    ) -> DataFrame:
        batches = _panels(
            [
                (training.projection(m.trial.preparation), m.trial.held_out, m.weights)
                for m in models
            ]
        )

        def score_rows(rows: FoldRows) -> Iterator[BlockScores]:
            for batch, split in product(batches, splits):
                if (rows.fold == batch.held_out) == (split == VALID):
                    common, projection, rare, patterns = _partition_inputs(
                        rows, batch.projection
                    )
                    design = projection.design(rows.values)
                    for model_index, weights in zip(
                        batch.places, batch.weights, strict=True
                    ):
                        margin = weights[common] @ design
                        if len(rare):
                            margin += (weights[rare] @ patterns).repeat(rows.sizes)
                        yield BlockScores(
                            model_index, split, rows.label, _sigmoid(margin)
                        )

        def score_partition(partition: Iterator[FoldRows]) -> Iterator[pa.RecordBatch]:
            # The set of rare inputs varies by block, but in exact mode identical rows must get identical scores.
            for rows in partition:
                yield from to_score_batches(
                    score_rows(rows.expanded() if exact else rows), exact
                )

        return explode_scores(training.factored.map(score_partition, SCORE_SCHEMA))

    @classmethod
    def efforts(cls, models: Sequence[Model]) -> list[ComputeCost]:
        return [
            ComputeCost(model.steps * len(model.weights) ** 2, len(model.weights))
            for model in models
        ]


@dataclass(frozen=True, eq=False)
class LogisticModel(Model):
    """`weights` holds one coefficient per preprocessed input, then the intercept; `steps` is the iteration count."""

    weights: np.ndarray
    steps: int = 1

    @property
    def is_optimum(self) -> bool:
        """Whether the fit converged to a unique optimum. L1 solutions may not be unique with collinear inputs."""
        return (
            self.trial.learner.penalty == "l2"
            and self.steps < self.trial.learner.max_iter
        )

    def probability(self) -> Column:
        """Return the class-1 probability as a native Spark expression, with no Python UDF."""
        *coefficients, intercept = self.weights.tolist()
        inputs = self.trial.preparation.inputs
        terms = [
            f"{i.prepared_sql} * {w!r}D"
            for i, w in zip(inputs, coefficients, strict=True)
            if w
        ]
        if len(terms) > MAX_CODEGEN_ELEMENTS:
            return 1 / (
                1
                + F.exp(
                    -F.aggregate(
                        sql_array(terms, "double"),
                        F.lit(intercept),
                        lambda acc, x: acc + x,
                    )
                )
            )
        return 1 / (1 + F.exp(-F.expr(_total([f"{intercept!r}D", *terms]))))

    def transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("probability", self.probability())

    def importances(self) -> np.ndarray:
        return np.abs(self.weights[:-1])

    def mean_probabilities(self, training: TrainingSet, grid: Grid) -> list[float]:
        """Compute partial dependence. Fixing a feature only shifts the margin, so the other terms are computed once."""
        preprocessor = self.trial.preparation
        weights = self.weights
        projection = training.projection(preprocessor)
        indexed_grid = [
            (preprocessor.place_of(feature), np.array(values))
            for feature, values in grid.items()
        ]

        def sum_probabilities(block: np.ndarray) -> np.ndarray:
            terms = projection.prepared(block) * weights[:-1]
            sums = []
            margin = terms.sum(axis=1) + weights[-1]
            for index, values in indexed_grid:
                shifts = (
                    weights[index]
                    * (values - projection.centre[index])
                    / projection.scale[index]
                )
                base_margin = margin - terms[:, index]
                sums += [_sigmoid(base_margin + shift).sum() for shift in shifts]
            return np.array(sums)

        return (
            training.uncached_blocks().sum(
                sum_probabilities, sum(map(len, grid.values()))
            )
            / training.size()
        ).tolist()

    def coefficients(self, spark: SparkSession, also: Sequence[str] = ()) -> DataFrame:
        """Return one `term, coefficient` row per input, plus the intercept. Terms in `also` default to 0."""
        terms = [i.term for i in self.trial.preparation.inputs]
        *coefficients, intercept = self.weights.tolist()
        rows = dict.fromkeys(also, 0.0) | dict(zip(terms, coefficients, strict=True))
        return create_local_dataframe(
            spark,
            [*rows.items(), ("intercept", intercept)],
            "term string, coefficient double",
        )


class _NewtonSolver:
    """Newton solver for one model. Records every iterate and halves any step that increases the objective."""

    def __init__(self, training: TrainingSet, trial: Trial) -> None:
        self.projection = training.projection(trial.preparation)
        self.held_out = trial.held_out
        self.limit = 0
        self.path = [_initial_weights(trial)]
        self._is_lasso = trial.learner.penalty == "l1"
        self._strength = np.append(
            np.full(len(trial.preparation.inputs), 1 / trial.learner.c), 0
        )
        self._best, self._lowest = self.path[0], math.inf

    @property
    def finished(self) -> bool:
        steps = len(self.path) - 1
        return steps >= self.limit or (
            steps > 0 and np.abs(self.path[-1] - self._best).max() < STEP_TOLERANCE
        )

    def model(self, trial: Trial) -> LogisticModel:
        """Return the model at the last iteration or at the trial's `max_iter`, whichever comes first."""
        steps = min(trial.learner.max_iter, len(self.path) - 1)
        return LogisticModel(trial, self.path[steps], steps)

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take the next step, given the log loss and its derivatives at the current weights."""
        weights = self.path[-1]
        objective = loss + self._strength @ (
            np.abs(weights) if self._is_lasso else weights**2 / 2
        )
        if objective > self._lowest and not math.isclose(
            objective, self._lowest, rel_tol=1e-12
        ):
            self.path.append((weights + self._best) / 2)
            return
        self._best, self._lowest = weights, objective
        if self._is_lasso:
            self.path.append(_lasso_step(weights, gradient, hessian, self._strength))
        else:
            penalised_hessian = hessian + np.diag(self._strength)
            self.path.append(
                weights
                - np.linalg.solve(
                    penalised_hessian, gradient + self._strength * weights
                )
            )


def _fit_quasi_newton(training: TrainingSet, trial: Trial) -> LogisticModel:
    """Fit a trial with MLlib. MLlib minimises the mean loss, so the penalty is divided by the row count."""
    projection = training.projection(trial.preparation)
    held_out = trial.held_out
    learner = trial.learner

    def preprocess_partition(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for rows in (block[block["fold"] != held_out] for block in blocks):
            inputs = to_list_array(projection.prepared(rows), np.arange(len(rows) + 1))
            yield pa.record_batch(
                {"label": rows["label"].astype(np.float64), "features": inputs}
            )

    train_df = training.blocks.map(
        preprocess_partition, "label double, features array<double>"
    )
    fitted = classification.LogisticRegression(
        regParam=1 / (learner.c * training.size(held_out)),
        elasticNetParam=float(learner.penalty == "l1"),
        standardization=False,
        maxIter=QUASI_NEWTON_STEPS * learner.max_iter,
        tol=QUASI_NEWTON_TOLERANCE,
    ).fit(train_df.withColumn("features", array_to_vector("features")))
    weights = np.append(fitted.coefficients.toArray(), fitted.intercept)
    return LogisticModel(trial, weights, max(1, fitted.summary.totalIterations))


def _initial_weights(trial: Trial) -> np.ndarray:
    if trial.start is None:
        return np.zeros(len(trial.preparation.inputs) + 1)
    *coefficients, intercept = trial.start.weights
    warm_start = {
        (i.feature, i.level): w
        for i, w in zip(trial.start.trial.preparation.inputs, coefficients, strict=True)
    }
    return np.array(
        [
            *(
                warm_start.get((i.feature, i.level), 0.0)
                for i in trial.preparation.inputs
            ),
            intercept,
        ]
    )


def _run_newton_step(training: TrainingSet, solvers: Sequence[_NewtonSolver]) -> None:
    """Advance every solver by one step using a single pass over the data."""
    batches = _panels(
        [(solver.projection, solver.held_out, solver.path[-1]) for solver in solvers]
    )
    ends = np.cumsum([batch.size for batch in batches])

    def sum_derivatives(rows: FoldRows) -> np.ndarray:
        totals = (
            (
                np.zeros(b.size)
                if rows.fold == b.held_out
                else _compute_derivatives(rows, b).ravel()
            )
            for b in batches
        )
        return np.concatenate(list(totals))

    for batch, totals in zip(
        batches,
        np.split(training.factored.sum(sum_derivatives, int(ends[-1])), ends[:-1]),
        strict=True,
    ):
        num_models, num_weights = batch.weights.shape
        for (model_index, indices), total in zip(
            batch.places.items(), totals.reshape(num_models, -1), strict=True
        ):
            hessian = np.empty((num_weights, num_weights))
            hessian[batch.pairs] = hessian.T[batch.pairs] = total[1 + num_weights :]
            solvers[model_index].advance(
                total[0], total[1 + indices], hessian[np.ix_(indices, indices)]
            )


class _ModelBatch(NamedTuple):
    """Models with the same training split, defined over the union of their inputs so rows are preprocessed once.

    `places` maps a model's index to the positions of its weights in its row of `weights`. Other entries are zero.
    `pairs` is a mask of the lower triangle of the Hessian.
    """

    projection: Projection
    held_out: int | None
    places: dict[int, np.ndarray]
    weights: np.ndarray
    pairs: np.ndarray

    @property
    def size(self) -> int:
        """The number of values that `_compute_derivatives` returns for this batch."""
        num_models, num_weights = self.weights.shape
        return num_models * (1 + num_weights + num_weights * (num_weights + 1) // 2)


def _panels(
    models: Sequence[tuple[Projection, int | None, np.ndarray]],
) -> list[_ModelBatch]:
    """Group (projection, held-out fold, weights) tuples into one batch per held-out fold."""
    batches = []
    for held_out in dict.fromkeys(fold for _, fold, _ in models):
        inputs, indices_by_model = {}, {}
        for model_index, (projection, fold, _) in enumerate(models):
            if fold == held_out:
                indices_by_model[model_index] = [
                    inputs.setdefault(i, len(inputs))
                    for i in zip(*projection, strict=True)
                ]
        indices_by_model = {
            model_index: np.array([*indices, len(inputs)])
            for model_index, indices in indices_by_model.items()
        }
        weights = np.zeros((len(indices_by_model), len(inputs) + 1))
        for row, (model_index, indices) in zip(
            weights, indices_by_model.items(), strict=True
        ):
            row[indices] = models[model_index][2]
        columns, *scaling = (
            np.array(list(inputs)).reshape(-1, len(Projection._fields)).T
        )
        projection = Projection(columns.astype(np.intp), *scaling)
        batches.append(
            _ModelBatch(
                projection,
                held_out,
                indices_by_model,
                weights,
                np.tri(len(inputs) + 1, dtype=bool),
            )
        )
    return batches


def _partition_inputs(
    rows: FoldRows, projection: Projection
) -> tuple[np.ndarray, Projection, np.ndarray, np.ndarray]:
    """Return the common input indices (plus intercept) and projection, then the rare input indices and design matrix."""
    (common, common_projection), (rare, rare_projection) = projection.within(
        ~rows.is_rare
    ), projection.within(rows.is_rare)
    return (
        np.append(common, len(projection.columns)),
        common_projection,
        rare,
        rare_projection.design(rows.patterns)[:-1],
    )


def _compute_derivatives(rows: FoldRows, batch: _ModelBatch) -> np.ndarray:
    """Return each model's log loss, gradient and Hessian lower triangle over `rows`.

    Terms for the rare inputs are derived from per-pattern sums.
    """
    common, projection, rare, patterns = _partition_inputs(rows, batch.projection)
    (num_models, num_weights), tril_mask = batch.weights.shape, np.tri(
        len(common), dtype=bool
    )
    weights = batch.weights[:, common]
    rare_margins = batch.weights[:, rare] @ patterns
    pattern_ids = np.arange(len(rows.sizes)).repeat(rows.sizes)
    loss = np.zeros(num_models)
    common_gradient = np.zeros(weights.shape)
    common_hessian = np.zeros((num_models, tril_mask.sum()))
    residual_sums = np.zeros(rare_margins.shape)
    cross_terms = np.zeros((*weights.shape, len(rows.sizes)))
    slice_size = max(SLICE_ROWS, SLICE_VALUES // max(weights.shape))
    for row_slice in (
        slice(start, start + slice_size)
        for start in range(0, len(pattern_ids), slice_size)
    ):
        # Negate the class-1 rows so that every margin is for the incorrect class.
        design = projection.design(rows.values[:, row_slice])
        sign = 1.0 - 2.0 * rows.label[row_slice]
        design *= sign
        margin = weights @ design
        if len(rare):
            margin += rare_margins.take(pattern_ids[row_slice], axis=1) * sign
        slice_loss, residuals, variances = _compute_loss_terms(margin)
        loss += slice_loss
        common_gradient += residuals @ design.T
        common_hessian += _compute_hessian_entries(design, variances, tril_mask)
        if len(rare):
            run_starts = find_run_bounds(pattern_ids[row_slice])[:-1]
            pattern_slice = slice(
                pattern_ids[row_slice.start],
                pattern_ids[row_slice.start] + len(run_starts),
            )
            residual_sums[:, pattern_slice] += np.add.reduceat(
                residuals * sign, run_starts, axis=1
            )
            for sums, signed_variances in zip(
                cross_terms, variances * sign, strict=True
            ):
                sums[:, pattern_slice] += np.add.reduceat(
                    design * signed_variances, run_starts, axis=1
                )
    if not len(rare):
        return np.concatenate([loss[:, None], common_gradient, common_hessian], axis=1)

    gradient = np.empty((num_models, num_weights))
    hessian = np.empty((num_models, num_weights, num_weights))
    gradient[:, common], gradient[:, rare] = common_gradient, residual_sums @ patterns.T
    hessian[:, *common.take(tril_mask.nonzero())] = common_hessian
    hessian[:, common[:, None], rare] = hessian[:, rare, common[:, None]] = (
        cross_terms @ patterns.T
    )
    hessian[:, rare[:, None], rare] = [
        (patterns * variance_sums) @ patterns.T for variance_sums in cross_terms[:, -1]
    ]
    return np.concatenate([loss[:, None], gradient, hessian[:, batch.pairs]], axis=1)


def _compute_loss_terms(
    margin: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each model's loss and its per-row first and second derivatives, given incorrect-class margins (model, row)."""
    odds = np.copysign(margin, -1)
    np.exp(odds, out=odds)
    max_prob = odds + 1
    np.reciprocal(max_prob, out=max_prob)
    odds *= max_prob
    products = np.multiply.reduceat(
        max_prob, np.arange(0, margin.shape[1], SLICE_ROWS), axis=1
    )
    loss = np.maximum(margin, 0).sum(axis=1) - np.log(products).sum(axis=1)
    residuals = max_prob * (margin > 0)
    return (
        loss,
        np.maximum(residuals, odds, out=residuals),
        np.multiply(odds, max_prob, out=odds),
    )


def _compute_hessian_entries(
    design: np.ndarray, variances: np.ndarray, tril_mask: np.ndarray
) -> np.ndarray:
    """Return each model's Hessian lower triangle: pairwise input products summed over rows, weighted by `variances`."""
    if len(design) <= min(2 * len(variances), MAX_PAIRWISE_INPUTS):
        return (
            variances
            @ np.concatenate(
                [row * design[: index + 1] for index, row in enumerate(design)]
            ).T
        )
    weighted_designs = (design * std for std in np.sqrt(variances))
    return np.array(
        [(weighted @ weighted.T)[tril_mask] for weighted in weighted_designs]
    )


def _lasso_step(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l1_strength: np.ndarray,
) -> np.ndarray:
    """Minimise the quadratic approximation of the loss plus the L1 penalty by coordinate descent."""
    weights = weights.copy()
    current_gradient = gradient.copy()
    updatable_indices = np.flatnonzero(hessian.diagonal() > 0)
    for _ in range(MAX_LASSO_ITERATIONS):
        previous_weights = weights.copy()
        for j in updatable_indices:
            rho = hessian[j, j] * weights[j] - current_gradient[j]
            new_weight = (
                math.copysign(max(abs(rho) - l1_strength[j], 0.0), rho) / hessian[j, j]
            )
            current_gradient += hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
        if np.abs(weights - previous_weights).max() < LASSO_TOLERANCE:
            return weights
    LOGGER.warning(
        "a lasso step had not settled after %d sweeps; the next step goes on from there",
        MAX_LASSO_ITERATIONS,
    )
    return weights


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


def _total(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, so the expression stays shallow for any number of terms."""
    mid = len(terms) // 2
    return f"({_total(terms[:mid])} + {_total(terms[mid:])})" if mid else terms[0]
