"""Random forest hyperparameters and fitted model."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievefold.arrays import batch_by_size
from sievefold.models.base import (
    ComputeCost,
    Grid,
    Learner,
    Model,
    Trial,
    explode_scores,
)
from sievefold.models.forest.binning import build_binned_blocks, fit_split_binning
from sievefold.models.forest.growing import train_forests
from sievefold.models.forest.splitting import ForestSpec, tree_keys
from sievefold.models.forest.storage import read_tree_chunks
from sievefold.models.forest.trees import MAX_DEPTH, PruningSpec
from sievefold.models.forest.voting import (
    ScoringRequest,
    probability,
    compute_partial_dependence,
    count_split_rows,
    score_forests,
)
from sievefold.models.training import TrainingSet
from sievefold.operators.splits import balanced_weights
from sievefold.options import (
    DEFAULT_SEED,
    validate_choice,
    validate_integer,
    is_integer,
)
from sievefold.session import temporarily

# Predefined hyperparameter search spaces.
SEARCH_SPACES = {
    "narrow": {
        "n_estimators": [200, 300, 400],
        "max_depth": [8, 10, 12, 15],
        "min_samples_leaf": [1, 2, 3],
        "min_samples_split": [2, 4, 6],
        "max_features": ["sqrt", "log2"],
    },
    "default": {
        "n_estimators": [100, 200, 300, 500],
        "max_depth": [5, 10, 15, 20, 25],
        "min_samples_leaf": [1, 2, 4, 8],
        "min_samples_split": [2, 4, 8, 16],
        "max_features": ["sqrt", "log2", "all"],
    },
    "wide": {
        "n_estimators": [50, 100, 200, 300, 500, 700, 1000],
        "max_depth": [3, 5, 7, 10, 15, 20, 25, 30, None],
        "min_samples_leaf": [1, 2, 4, 8, 16],
        "min_samples_split": [2, 4, 8, 16, 32],
        "max_features": ["sqrt", "log2", 0.5, 0.7, "all"],
        "class_weight": [None, "balanced"],
    },
}

FEATURE_RULES = {"sqrt": math.sqrt, "log2": math.log2, "all": float}
# Limit on the worst-case node count of a batch of forests. A batch with a single forest may exceed it.
BATCH_NODES = 1 << 28


@dataclass(frozen=True)
class RandomForest(Learner):
    """Bootstrapped trees with Gini splits; a row's probability is the mean of its leaves' class fractions.

    `max_features` is the number of random features considered per split: a count, a fraction, 'sqrt',
    'log2' or 'all'. `min_samples_leaf` and `min_samples_split` count distinct sampled rows.
    `class_weight='balanced'` gives both classes the same total weight, in splits and in leaves.
    `max_depth` is at most 62; with `None`, a tree that would grow deeper raises an error instead of
    being truncated.
    """

    n_estimators: int = 300
    max_depth: int | None = 10
    min_samples_leaf: int = 2
    min_samples_split: int = 4
    max_features: str | int | float = "sqrt"
    oob_score: bool = True
    class_weight: str | None = None
    seed: int = DEFAULT_SEED

    search_spaces = SEARCH_SPACES

    def __post_init__(self) -> None:
        validate_integer("n_estimators", self.n_estimators, least=1)
        if self.max_depth is not None:
            validate_integer("max_depth", self.max_depth, least=1)
            if self.max_depth > MAX_DEPTH:
                raise ValueError(
                    f"max_depth must be at most {MAX_DEPTH}, or None, got {self.max_depth}"
                )
        validate_integer("min_samples_leaf", self.min_samples_leaf, least=1)
        validate_integer("min_samples_split", self.min_samples_split, least=2)
        is_count = is_integer(self.max_features) and self.max_features >= 1
        is_fraction = (
            isinstance(self.max_features, float) and 0 < self.max_features <= 1
        )
        if not (is_count or is_fraction):
            validate_choice(
                "max_features, unless a count or a share,",
                self.max_features,
                FEATURE_RULES,
            )
        validate_choice("oob_score", self.oob_score, [True, False])
        validate_choice("class_weight", self.class_weight, [None, "balanced"])
        validate_integer("seed", self.seed, least=0)

    def with_seed(self, seed: int) -> "RandomForest":
        return self.with_options(seed=seed)

    @property
    def has_out_of_bag(self) -> bool:
        return self.oob_score

    @property
    def pruning(self) -> PruningSpec:
        """The pruning limits that extract this forest from one with more and larger trees."""
        depth = self.max_depth or MAX_DEPTH + 1
        return PruningSpec(
            self.n_estimators,
            depth,
            max(self.min_samples_split, 2 * self.min_samples_leaf),
        )

    def features_per_split(self, num_features: int) -> int:
        """Resolve `max_features` to a feature count, rounded down and clamped to [1, `num_features`]."""
        rule = self.max_features
        if isinstance(rule, str):
            requested = FEATURE_RULES[rule](num_features)
        else:
            requested = rule if is_integer(rule) else rule * num_features
        return min(num_features, max(1, math.floor(requested)))

    @classmethod
    def fit_many(cls, training: TrainingSet, trials: Sequence[Trial]) -> list[Model]:
        """Fit one model per trial, sharing trees between trials that differ only in `pruning`.

        A split does not depend on how deep the tree grows below it, so each trial gets
        exactly the same forest as if it were trained separately.
        """
        trial_groups = [
            [trials[index] for index in group]
            for group in _group_trials_by_shared_trees(trials)
        ]
        specs = [build_forest_spec(training, group) for group in trial_groups]
        blocks = build_binned_blocks(training, (trial.held_out for trial in trials))
        trained = zip(trial_groups, specs, train_forests(blocks, specs), strict=True)
        models = {
            trial: ForestModel(trial, training.dataset.spark, folder, spec)
            for group, spec, folder in trained
            for trial in group
        }
        return [models[trial] for trial in trials]

    @classmethod
    def fit_in_batches(
        cls, training: TrainingSet, trials: Sequence[Trial]
    ) -> Iterator[dict[int, Model]]:
        """Fit trials in batches, deleting each batch's trees before training the next.

        This limits disk usage, since deep forests are much larger than their training data.
        """

        def estimate_max_nodes(group: Sequence[int]) -> float:
            spec = build_forest_spec(training, [trials[index] for index in group])
            return (
                2
                * np.minimum(
                    2.0**spec.max_depth, training.size(spec.held_out) / spec.min_leaf
                ).sum()
            )

        trial_groups = _group_trials_by_shared_trees(trials)
        # Bin the rows for all held-out splits up front so that every batch can reuse them.
        build_binned_blocks(training, (trial.held_out for trial in trials))
        for batch in batch_by_size(trial_groups, estimate_max_nodes, BATCH_NODES):
            batch_trials = {index: trials[index] for group in batch for index in group}
            with temporarily(
                partial(cls.fit_many, training, list(batch_trials.values()))
            ) as models:
                yield dict(zip(batch_trials, models, strict=True))

    @classmethod
    def score_many(
        cls,
        training: TrainingSet,
        models: Sequence[Model],
        splits: Sequence[str],
        exact: bool,
    ) -> DataFrame:
        blocks = build_binned_blocks(
            training, (model.trial.held_out for model in models)
        )
        return explode_scores(
            score_forests(blocks, _build_scoring_requests(models), splits, exact)
        )

    @classmethod
    def efforts(cls, models: Sequence[Model]) -> list[ComputeCost]:
        """Estimate the compute cost of each model.

        Scoring routes rows through the split nodes; fitting also counts them once per sampled feature.
        """
        split_row_counts = count_split_rows(
            models[0].spark, _build_scoring_requests(models)
        )
        scoring_costs = [
            1 + split_row_counts.get(index, 0) for index in range(len(models))
        ]
        return [
            ComputeCost(n * model.growth.features_per_split, n)
            for n, model in zip(scoring_costs, models, strict=True)
        ]


def _group_trials_by_shared_trees(trials: Sequence[Trial]) -> list[list[int]]:
    """Return trial indices, grouped so that the trials in each group can share trees."""
    groups = defaultdict(list)
    for index, trial in enumerate(trials):
        if not trial.preparation.inputs:
            raise ValueError("a forest needs at least one feature that has values")
        forest = trial.learner
        features_per_split = forest.features_per_split(len(trial.preparation.inputs))
        options = (
            features_per_split,
            forest.min_samples_leaf,
            forest.class_weight,
            forest.seed,
        )
        groups[trial.preparation, trial.held_out, options].append(index)
    return list(groups.values())


def _build_scoring_requests(models: Sequence["ForestModel"]) -> list[ScoringRequest]:
    requests: dict[str, ScoringRequest] = {}
    for index, model in enumerate(models):
        request = requests.setdefault(
            model.folder, ScoringRequest(model.folder, model.growth, {})
        )
        request.prunings.setdefault(model.trial.learner.pruning, []).append(index)
    return list(requests.values())


def build_forest_spec(training: TrainingSet, trials: Sequence[Trial]) -> ForestSpec:
    """Build a shared spec that grows each tree only as far as the trials using it require."""
    forest = trials[0].learner
    preparation = trials[0].preparation
    held_out = trials[0].held_out
    columns = training.projection(preparation).columns
    weights = (
        balanced_weights(training.class_sizes(held_out)) if forest.class_weight else {}
    )
    tree_counts, max_depths, min_splits = np.array(
        [trial.learner.pruning for trial in trials]
    ).T
    uses_tree = tree_counts > np.arange(tree_counts.max())[:, None]
    return ForestSpec(
        held_out=held_out,
        columns=columns,
        binning=fit_split_binning(training, held_out).subset(columns),
        features_per_split=forest.features_per_split(len(columns)),
        min_leaf=forest.min_samples_leaf,
        class_weights=(weights.get(0, 1.0), weights.get(1, 1.0)),
        tree_keys=tree_keys(forest.seed, tree_counts.max()),
        max_depth=np.where(uses_tree, max_depths, 0).max(axis=1),
        min_split=np.where(uses_tree, min_splits, min_splits.max()).min(axis=1),
    )


@dataclass(frozen=True, eq=False)
class ForestModel(Model):
    """A fitted forest. Its trees are stored in a table in `folder`, which may hold more trees than it uses."""

    spark: SparkSession
    folder: str
    growth: ForestSpec

    def pieces(self) -> DataFrame:
        """Read the stored chunks of this forest's trees."""
        return read_tree_chunks(
            self.spark, self.folder, self.trial.learner.n_estimators
        )

    def transform(self, df: DataFrame) -> DataFrame:
        features = self.trial.preparation.raw_vector()
        pruning = self.trial.learner.pruning
        return df.withColumn(
            "probability",
            probability(features, self.folder, self.growth.binning, pruning),
        )

    def importances(self) -> np.ndarray:
        """Return each feature's normalized decrease in Gini impurity, averaged over the trees."""
        pruning = self.trial.learner.pruning
        num_features = len(self.trial.preparation.inputs)
        nodes_df = self.pieces().select(
            "tree", F.inline(F.arrays_zip("feature", "depth", "rows", "gain"))
        )
        splits_df = nodes_df.filter(
            (nodes_df.feature >= 0) & ~pruning.stops_at(nodes_df)
        )
        tree, feature_index, gain = (
            splits_df.groupBy("tree", "feature").sum("gain").toArrow().columns
        )
        tree, gain = tree.to_numpy(), gain.to_numpy()
        importances = np.bincount(
            feature_index.to_numpy(), gain / np.bincount(tree, gain)[tree], num_features
        )
        return importances / (importances.sum() or 1.0)

    def mean_probabilities(self, training: TrainingSet, grid: Grid) -> list[float]:
        """Compute partial dependence with one tree traversal per feature.

        The result is the same as scoring every row at every grid value and averaging.
        """
        preparation = self.trial.preparation
        pruning = self.trial.learner.pruning
        grid_points = [
            (preparation.place_of(feature), value)
            for feature in grid
            for value in grid[feature]
        ]
        columns = training.projection(preparation).columns
        blocks = training.uncached_blocks()
        return compute_partial_dependence(
            blocks, self.folder, columns, self.growth.binning, pruning, grid_points
        )
