"""Feature preprocessing: imputation, standardisation of numeric features and one-hot encoding of text.

Statistics are computed once per fold and merged on demand. A single pass over the table can
therefore fit a preprocessor for every training split without leaking its validation rows.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sievefold.dataset import Dataset, Feature
from sievefold.functions.columns import quoted, sql_array, string_literal
from sievefold.operators.encoding import MAX_LEVELS, TOO_MANY_LEVELS_MESSAGE
from sievefold.session import collect_at_most, create_local_dataframe


@dataclass(frozen=True)
class ModelInput:
    """A single model input: a standardised numeric feature or a one-hot indicator for a text `level`."""

    feature: Feature
    centre: float = 0.0
    scale: float = 1.0
    level: str | None = None
    mode: str | None = None

    @property
    def name(self) -> str:
        if self.level is None:
            return f"num__{self.feature.name}"
        return f"cat__{self.feature.name}_{self.level}"

    @property
    def term(self) -> str:
        """The input name without its `num__` or `cat__` prefix."""
        return self.name.split("__", 1)[1]

    @property
    def fill(self) -> float:
        """The unscaled imputation value: the mean, or for an indicator, whether its level is the mode."""
        return self.centre if self.level is None else float(self.level == self.mode)

    @property
    def raw_sql(self) -> str:
        """SQL for the numeric value or level indicator as a double; null if the value is missing."""
        comparison = "" if self.level is None else f" = {string_literal(self.level)}"
        return f"CAST({quoted(self.feature.column)}{comparison} AS double)"

    @property
    def prepared_sql(self) -> str:
        """SQL for the imputed input, standardised if numeric; never null."""
        imputed_sql = f"coalesce({self.raw_sql}, {self.fill!r}D)"
        return (
            f"(({imputed_sql} - {self.centre!r}D) / {self.scale!r}D)"
            if self.level is None
            else imputed_sql
        )


@dataclass(frozen=True)
class Preprocessor:
    """Fitted model inputs: numeric features in order, followed by the one-hot indicators."""

    inputs: tuple[ModelInput, ...]

    @classmethod
    def fit(cls, dataset: Dataset) -> Self:
        """Fit a preprocessor on all rows of a dataset."""
        return FeatureStatistics(dataset).preparation()

    @property
    def names(self) -> list[str]:
        return [model_input.name for model_input in self.inputs]

    def place_of(self, feature: Feature) -> int:
        """Return the index of a numeric feature's input."""
        return [model_input.feature for model_input in self.inputs].index(feature)

    def without(self, *feature_names: str) -> Self:
        """Drop the given features. Inputs are fitted independently, so no refit is needed."""
        return type(self)(
            tuple(i for i in self.inputs if i.feature.name not in feature_names)
        )

    def subset(self, positions: Iterable[int]) -> Self:
        """Select the inputs at the given positions, preserving their current order."""
        return type(self)(
            tuple(self.inputs[position] for position in sorted(positions))
        )

    def vector(self) -> Column:
        """Return the preprocessed inputs as an array of doubles."""
        return sql_array([i.prepared_sql for i in self.inputs], "double")

    def raw_vector(self) -> Column:
        """Return the inputs before imputation and scaling as an array of doubles."""
        return sql_array([i.raw_sql for i in self.inputs], "double")

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per input with its name, source feature and fitted parameters."""
        rows = [
            (
                (input_no, i.name, i.feature.name, i.centre, i.scale, None)
                if i.level is None
                else (input_no, i.name, i.feature.name, None, None, i.mode)
            )
            for input_no, i in enumerate(self.inputs, start=1)
        ]
        schema = (
            "input_no int, input_name string, feature string, "
            "mean double, scale double, fill_text string"
        )
        return create_local_dataframe(spark, rows, schema)


class FeatureStatistics:
    """Per-fold moments of numeric features and level counts of text features.

    Methods that take `held_out` exclude that fold from their statistics.
    """

    def __init__(self, dataset: Dataset, fold: Column | None = None) -> None:
        self._numeric = dataset.numeric()
        self._text = dataset.text()
        self._fold = (F.lit(0) if fold is None else fold).alias("fold")
        self._moments = self._gather_moments(self._fold)

    def preparation(
        self, held_out: int | None = None, keep_empty: bool = False
    ) -> Preprocessor:
        """Fit a preprocessor, dropping the first level of each text feature as the reference level.

        All-null numeric features are dropped, or kept as constants if `keep_empty` is set.
        """
        inputs = []
        for feature in self._numeric.features:
            fitted_input = self.standardised(feature, held_out)
            if fitted_input is not None or keep_empty:
                inputs.append(fitted_input or ModelInput(feature))
        for feature in self._text.features:
            mode = self.mode(feature, held_out)
            levels = sorted(self._level_counts(feature, held_out))
            inputs.extend(
                ModelInput(feature, level=level, mode=mode) for level in levels[1:]
            )
        return Preprocessor(tuple(inputs))

    def refitted(
        self, preprocessor: Preprocessor, held_out: int | None
    ) -> Preprocessor:
        """Refit the fill values and scales of the same inputs. All-null inputs become constants."""
        modes = {
            feature: self.mode(feature, held_out) for feature in self._text.features
        }

        def refit(model_input: ModelInput) -> ModelInput:
            if model_input.level is not None:
                return replace(model_input, mode=modes[model_input.feature])
            return self.standardised(model_input.feature, held_out) or ModelInput(
                model_input.feature
            )

        return Preprocessor(tuple(map(refit, preprocessor.inputs)))

    def ranges(self, feature: Feature) -> list[tuple[int, float, float]]:
        """Return `(fold, min, max)` for each fold in which a numeric feature has non-null values."""
        return [
            (row.fold, row.low, row.high) for row in self._moments[feature] if row.n
        ]

    def standardised(
        self, feature: Feature, held_out: int | None = None
    ) -> ModelInput | None:
        """Fit a numeric feature's mean and its population standard deviation after mean imputation."""
        fold_stats = [row for row in self._moments[feature] if row.fold != held_out]
        non_empty_stats = [row for row in fold_stats if row.n]
        if not non_empty_stats:
            return None
        min_value = min(row.low for row in non_empty_stats)
        if min_value == max(row.high for row in non_empty_stats):
            return ModelInput(feature, centre=min_value)
        mean = sum(row.n * row.mean for row in non_empty_stats) / sum(
            row.n for row in non_empty_stats
        )
        sum_of_squares = sum(
            row.n * (row.variance + (row.mean - mean) * (row.mean - mean))
            for row in non_empty_stats
        )
        if not math.isfinite(sum_of_squares):
            raise ValueError(f"{feature.name} has values too large to standardise")
        return ModelInput(
            feature,
            mean,
            math.sqrt(sum_of_squares / sum(row.rows for row in fold_stats)) or 1.0,
        )

    def mode(self, feature: Feature, held_out: int | None = None) -> str | None:
        """Return a text feature's most frequent value, breaking ties by ascending code point order."""
        counts = self._level_counts(feature, held_out)
        return min(counts, key=lambda level: (-counts[level], level), default=None)

    def _level_counts(self, feature: Feature, held_out: int | None) -> Counter[str]:
        counts: Counter[str] = Counter()
        for level in self._levels[feature]:
            counts[level.value] = sum(n for fold, n in level.folds if fold != held_out)
        return +counts

    def _gather_moments(self, fold: Column) -> dict[Feature, list[Row]]:
        moments_df = (
            self._numeric.cells(fold)
            .groupBy("position", "fold")
            .agg(
                F.count("*").alias("rows"),
                F.count("value").alias("n"),
                F.avg("value").alias("mean"),
                F.var_pop("value").alias("variance"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
            )
        )
        return _group_by_feature(self._numeric, moments_df.collect())

    @cached_property
    def _levels(self) -> dict[Feature, list[Row]]:
        """Per-fold level counts, computed lazily because a custom preprocessor may support any cardinality."""
        if not self._text.features:
            return {}
        levels_df = (
            self._text.cells(self._fold, element_type="string")
            .dropna()
            .groupBy("position", "value", "fold")
            .count()
            .groupBy("position", "value")
            .agg(F.collect_list(F.struct("fold", "count")).alias("folds"))
        )
        return _group_by_feature(
            self._text, collect_at_most(levels_df, MAX_LEVELS, TOO_MANY_LEVELS_MESSAGE)
        )


def _group_by_feature(
    dataset: Dataset, stats_rows: list[Row]
) -> dict[Feature, list[Row]]:
    rows_by_feature = defaultdict(list)
    for row in sorted(stats_rows, key=lambda row: row[:2]):
        rows_by_feature[dataset.features[row.position]].append(row)
    return rows_by_feature
