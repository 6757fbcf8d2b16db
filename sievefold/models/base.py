"""Classifier interfaces used by validation, hyperparameter search and model explanation.

These jobs fit dozens to thousands of models on the same rows. They declare all fits up front as
trials, so a learner can batch them instead of scanning the table once per model.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from typing import ClassVar, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievefold.arrays import to_list_array
from sievefold.dataset import Dataset, Feature
from sievefold.distributions import Distribution
from sievefold.functions.columns import column, name_at
from sievefold.models.training import TrainingSet
from sievefold.operators.metrics import (
    DEFAULT_DECISION_THRESHOLD,
    OUT_OF_BAG,
    TRAIN,
    VALID,
)
from sievefold.operators.preparation import Preprocessor
from sievefold.options import validate_choice

# Candidate values or a distribution for each hyperparameter, and partial dependence grid values for each feature.
SearchSpace = Mapping[str, Sequence | Distribution]
Grid = Mapping[Feature, Sequence[float]]

SPLITS = (TRAIN, VALID, OUT_OF_BAG)
# Tasks emit scores as arrays because Spark's per-row overhead would exceed the cost of scoring.
SCORE_SCHEMA = "trial int, side tinyint, outcome int, scores array<double>, n bigint"


@dataclass(frozen=True)
class Trial:
    """Specification of one fit: a learner, its preprocessor and the `held_out` fold to exclude.

    `start` is an optional model fitted on more inputs or on other rows, for learners that support warm starts.
    """

    learner: "Learner"
    preparation: Preprocessor
    held_out: int | None = None
    start: "Model | None" = field(default=None, compare=False)


class ComputeCost(NamedTuple):
    """The cost of fitting and scoring a model, in any unit that is consistent across models of the same type."""

    fit: float
    score: float


@dataclass(frozen=True, eq=False)
class Model(ABC):
    """A fitted preparation and classifier, ready to score rows that have the same features."""

    trial: Trial

    @property
    def is_optimum(self) -> bool:
        """Whether the fit converged to a solution that is independent of the warm start."""
        return False

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `probability` column for class 1."""

    @abstractmethod
    def importances(self) -> np.ndarray:
        """Return the feature importance of each model input."""

    def mean_probabilities(self, training: TrainingSet, grid: Grid) -> list[float]:
        """Compute partial dependence: for each grid value in order, the mean probability with it set on every row.

        The modified rows are scored and aggregated on the fly, and are never materialized or shuffled.
        """
        grid_values = np.concatenate([*grid.values()])
        exploded = training.dataset.rows.select(
            "*", F.posexplode(F.lit(grid_values)).alias("_probe", "_value")
        )
        overrides, offset = {}, 0
        for feature, feature_values in grid.items():
            is_target_feature = F.col("_probe").between(
                offset, offset + len(feature_values) - 1
            )
            overrides[feature.column] = F.when(
                is_target_feature, F.col("_value")
            ).otherwise(column(feature.column))
            offset += len(feature_values)
        means = (
            self.transform(exploded.withColumns(overrides))
            .groupBy("_probe")
            .agg(F.avg("probability"))
        )
        return [mean for _, mean in sorted(means.collect())]


@dataclass(frozen=True)
class Learner(ABC):
    """Base class for a binary classification algorithm and its hyperparameters."""

    search_spaces: ClassVar[Mapping[str, SearchSpace]] = {}

    def with_options(self, **options: object) -> Self:
        """Return a copy with the given options. Unknown options and invalid types are rejected."""
        for name in options:
            validate_choice("option", name, [option.name for option in fields(self)])
        return replace(self, **options)

    def with_seed(self, seed: int) -> Self:
        """Return a copy with the given seed, or the learner itself if it uses no randomness."""
        return self

    @property
    def has_out_of_bag(self) -> bool:
        """Whether out-of-bag scores should be requested from `score_many`."""
        return False

    def trial(self, training: TrainingSet, held_out: int | None = None) -> Trial:
        """Create a trial on all features, with the preprocessor fitted on the rows outside `held_out`."""
        return Trial(self, training.statistics.preparation(held_out), held_out)

    def comparable_trials(self, training: TrainingSet, keep_empty: bool) -> list[Trial]:
        """Create one trial per held-out fold, then one on all rows, all using the full dataset's input schema."""
        full_preprocessor = training.statistics.preparation(None, keep_empty)
        return [
            Trial(self, training.statistics.refitted(full_preprocessor, fold), fold)
            for fold in [*training.folds, None]
        ]

    def fit(self, dataset: Dataset) -> Model:
        """Fit the preprocessor and one model on all rows labelled 0 or 1."""
        with TrainingSet.whole(dataset) as training:
            return self.fit_many(training, [self.trial(training)])[0]

    @classmethod
    @abstractmethod
    def fit_many(cls, training: TrainingSet, trials: Sequence[Trial]) -> list[Model]:
        """Fit one model per trial. Every trial must use a learner of this class."""

    @classmethod
    def fit_in_batches(
        cls, training: TrainingSet, trials: Sequence[Trial]
    ) -> Iterator[dict[int, Model]]:
        """Yield batches of evaluation-only models keyed by trial index. Each is valid only until the next batch."""
        yield dict(enumerate(cls.fit_many(training, trials)))

    @classmethod
    @abstractmethod
    def score_many(
        cls,
        training: TrainingSet,
        models: Sequence[Model],
        splits: Sequence[str],
        exact: bool,
    ) -> DataFrame:
        """Score the training set with every model, returning `trial, side, outcome, score, n`.

        `trial` is the model's index and `side` is the split. Unless `exact` is set, a learner may
        return only the number of rows predicted as 0 and as 1.
        """

    @classmethod
    @abstractmethod
    def efforts(cls, models: Sequence[Model]) -> list[ComputeCost]:
        """Return each model's share of the compute cost of `fit_many` and `score_many`."""


class BlockScores(NamedTuple):
    """One model's scores for the rows of a block that belong to one split."""

    trial: int
    side: str
    outcome: np.ndarray
    score: np.ndarray


def to_score_batches(
    block_scores: Iterable[BlockScores], exact: bool
) -> Iterator[pa.RecordBatch]:
    """Yield `SCORE_SCHEMA` batches on an executor: all scores per class if `exact`, else confusion matrix counts."""
    trials, splits, counts = [], [], []
    for trial, split, labels, scores in block_scores:
        if exact:
            negative_scores = scores.compress(labels == 0)
            positive_scores = scores.compress(labels != 0)
            scores_by_class = to_list_array(
                np.concatenate([negative_scores, positive_scores], dtype=np.float64),
                [0, len(negative_scores), len(scores)],
            )
            yield _build_score_batch(
                [trial], [split], np.arange(2), scores_by_class, np.ones(2, np.int64)
            )
        else:
            trials.append(trial)
            splits.append(split)
            counts.append(
                np.bincount(
                    2 * labels + (scores > DEFAULT_DECISION_THRESHOLD), minlength=4
                )
            )
    if counts:
        labels, predictions = np.divmod(np.tile(np.arange(4), len(counts)), 2)
        singleton_scores = to_list_array(
            predictions.astype(np.float64), np.arange(len(predictions) + 1)
        )
        yield _build_score_batch(
            trials, splits, labels, singleton_scores, np.concatenate(counts)
        )


def explode_scores(scores: DataFrame) -> DataFrame:
    """Explode `to_score_batches` output to one row per `score`, decoding split names and dropping zero counts."""
    decoded = scores.filter(F.col("n") > 0).withColumn(
        "side", name_at(SPLITS, F.col("side"))
    )
    return decoded.select(
        "trial", "side", "outcome", F.explode("scores").alias("score"), "n"
    )


def _build_score_batch(
    trials: Sequence[int],
    splits: Sequence[str],
    labels: np.ndarray,
    scores: pa.Array,
    counts: np.ndarray,
) -> pa.RecordBatch:
    repeats = len(counts) // len(trials)
    return pa.record_batch(
        {
            "trial": np.array(trials, np.int32).repeat(repeats),
            "side": np.array([SPLITS.index(split) for split in splits], np.int8).repeat(
                repeats
            ),
            "outcome": labels.astype(np.int32),
            "scores": scores,
            "n": counts,
        }
    )
