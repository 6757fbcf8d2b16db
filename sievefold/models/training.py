"""Labelled training data, prepared once and reused across model fits and folds."""

from collections import Counter
from collections.abc import Callable, Hashable
from contextlib import ExitStack
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievefold.dataset import Dataset
from sievefold.functions.columns import column
from sievefold.models.blocks import Blocks
from sievefold.models.factored import FactoredRows
from sievefold.operators.preparation import FeatureStatistics, Preprocessor
from sievefold.operators.splits import split_holdout, stratified_fold
from sievefold.options import DEFAULT_FOLDS, DEFAULT_SEED, validate_integer
from sievefold.session import run_concurrently

HOLDOUT_FOLD = 1


class Projection(NamedTuple):
    """A `Preprocessor` as NumPy arrays, which Spark tasks apply to a block's `values`."""

    columns: np.ndarray
    fill: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def prepared(self, block: np.ndarray) -> np.ndarray:
        """Return the block's model inputs, imputed, centred and scaled."""
        inputs = block["values"].take(self.columns, axis=1)
        np.copyto(inputs, self.fill, where=np.isnan(inputs))
        inputs -= self.centre
        inputs /= self.scale
        return inputs

    def design(self, values: np.ndarray) -> np.ndarray:
        """Preprocess transposed `values` into a design matrix with one row per input and a final row of ones."""
        design = np.empty((len(self.columns) + 1, values.shape[1]))
        inputs = values.take(self.columns, axis=0, out=design[:-1], mode="wrap")
        np.copyto(inputs, self.fill[:, None], where=np.isnan(inputs))
        inputs -= self.centre[:, None]
        inputs /= self.scale[:, None]
        design[-1] = 1
        return design

    def within(self, column_mask: np.ndarray) -> tuple[np.ndarray, "Projection"]:
        """Return the indices of the inputs in `column_mask` and a projection reindexed to that column subset."""
        indices = np.flatnonzero(column_mask[self.columns])
        columns, *scaling = (field[indices] for field in self)
        return indices, Projection(np.cumsum(column_mask)[columns] - 1, *scaling)


class TrainingSet:
    """Rows labelled 0 or 1, with their `fold` assignment and the statistics shared by all fits.

    Use as a context manager to release cached data on exit. Methods that take `holdout_fold`
    exclude that fold, or use all rows if it is `None`.
    """

    def __init__(self, dataset: Dataset, fold: Column) -> None:
        self.dataset, self.fold = dataset, fold
        self.outcome = dataset.outcome()
        counts_df = dataset.rows.groupBy(
            fold.alias("fold"), self.outcome.alias("outcome")
        ).count()
        self._sizes, self.statistics = run_concurrently(
            dataset.spark,
            [lambda: counts_df.collect(), lambda: FeatureStatistics(dataset, fold)],
        )
        if not self._sizes:
            raise ValueError(f"no row has {dataset.label} 0 or 1 to learn from")
        self.folds: list[int] = sorted({row.fold for row in self._sizes})
        self._derived: dict[Hashable, object] = {}
        self._caches = ExitStack()

    @classmethod
    def whole(cls, dataset: Dataset) -> Self:
        """Create a training set with all labelled rows in a single fold."""
        return cls(dataset.labelled().materialized(), F.lit(0))

    @classmethod
    def in_folds(
        cls, dataset: Dataset, folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
    ) -> Self:
        """Create a training set for stratified k-fold cross-validation."""
        validate_integer("folds", folds, least=2)
        labelled = dataset.labelled().materialized()
        training_set = cls(labelled, stratified_fold(labelled, folds, seed))
        if len(training_set.folds) < folds:
            raise ValueError(
                f"{training_set.size()} labelled rows cannot fill {folds} folds"
            )
        return training_set

    @classmethod
    def with_holdout(cls, dataset: Dataset, seed: int = DEFAULT_SEED) -> Self:
        """Create a training set with a random 20% of the rows assigned to `HOLDOUT_FOLD` for validation."""
        labelled = dataset.labelled().materialized()
        is_holdout = split_holdout(labelled.rows, labelled.id, seed=seed).condition
        return cls(labelled, F.when(is_holdout, HOLDOUT_FOLD).otherwise(0))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    def release(self) -> None:
        """Release all cached data."""
        self._caches.close()

    def derived[T](
        self,
        key: Hashable,
        factory: Callable[[], T],
        cleanup: Callable[[T], None] | None = None,
    ) -> T:
        """Memoize `factory()` under `key`. `cleanup` is called on the result when the training set is released."""
        if key not in self._derived:
            self._derived[key] = factory()
            if cleanup is not None:
                self._caches.callback(cleanup, self._derived[key])
        return self._derived[key]

    def class_sizes(self, holdout_fold: int | None = None) -> Counter[int]:
        """Return the row count of each class."""
        counts: Counter[int] = Counter()
        for fold, outcome, count in self._sizes:
            if fold != holdout_fold:
                counts[outcome] += count
        return counts

    def size(self, holdout_fold: int | None = None) -> int:
        """Return the row count."""
        return self.class_sizes(holdout_fold).total()

    def fitted_rows(self, holdout_fold: int | None) -> DataFrame:
        """Return the training rows, excluding `holdout_fold`."""
        df = self.dataset.rows
        return df if holdout_fold is None else df.filter(self.fold != holdout_fold)

    def fold_rows(self, fold: int) -> DataFrame:
        """Return the rows in the given fold."""
        return self.dataset.rows.filter(self.fold == fold)

    @cached_property
    def layout(self) -> Preprocessor:
        """The preprocessor covering the inputs of all folds, which defines the column order of blocks."""
        return self.statistics.preparation(keep_empty=True)

    @property
    def blocks(self) -> Blocks:
        """The raw inputs, cached once for all folds."""
        return self.derived(
            "blocks", lambda: self.uncached_blocks().cached(), Blocks.release
        )

    @property
    def factored(self) -> FactoredRows:
        """The raw inputs, cached in factored form for linear models."""
        return self.derived(
            "factored",
            lambda: FactoredRows.cached(self.uncached_blocks()),
            FactoredRows.release,
        )

    def uncached_blocks(self) -> Blocks:
        """Return the raw inputs as uncached blocks, for single-pass use."""
        records_df = self.dataset.rows.select(
            F.xxhash64(column(self.dataset.id)).alias("key"),
            self.outcome.alias("label"),
            self.fold.alias("fold"),
            self.layout.raw_vector().alias("values"),
        )
        return Blocks.of(records_df, self.size(), len(self.layout.inputs))

    def projection(self, preprocessor: Preprocessor) -> Projection:
        """Build the projection that computes the preprocessor's inputs from `blocks`."""
        column_indices = {
            (i.feature, i.level): index for index, i in enumerate(self.layout.inputs)
        }
        inputs = preprocessor.inputs
        return Projection(
            columns=np.array(
                [column_indices[i.feature, i.level] for i in inputs], np.intp
            ),
            fill=np.array([i.fill for i in inputs]),
            centre=np.array([i.centre for i in inputs]),
            scale=np.array([i.scale for i in inputs]),
        )
