"""A DataFrame with id, label and feature metadata, used as the input to every audit and model job."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType

from sievefold.functions.columns import (
    array_of,
    column,
    name_at,
    quoted,
    require_columns,
)
from sievefold.functions.numbers import finite
from sievefold.session import (
    materialize,
    create_local_dataframe,
    repartition_small_input,
)

FLOAT_TYPES = (FloatType, DoubleType)


@dataclass(frozen=True)
class Feature:
    """A feature's display `name` in reports and the `column` that holds its values.

    The two differ for indicators, which are non-null 0/1 features derived from the data. Indicator
    names may differ only in case, whereas Spark's column names are case-insensitive.
    """

    name: str
    column: str
    is_text: bool = False
    is_indicator: bool = False


def parse_names(text: str) -> list[str]:
    """Split a comma-separated list of names, as given on the command line."""
    return [name.strip() for name in text.split(",") if name.strip()]


@dataclass(frozen=True)
class Dataset:
    """A DataFrame with a unique id, ordered features and, except for scoring data, a label.

    Missing feature values are always null: `describe` converts NaN and infinite values to null.
    """

    rows: DataFrame
    id: str
    label: str
    features: tuple[Feature, ...]

    @classmethod
    def describe(
        cls,
        df: DataFrame,
        id: str,
        label: str,
        features: Sequence[str] | None = None,
        exclude: Iterable[str] = (),
        categorical: Sequence[str] | None = None,
    ) -> Self:
        """Create a dataset from a DataFrame by assigning its id, label and feature columns.

        `features` defaults to every column except the id and the label. Numeric and boolean columns
        are treated as numeric and all others as text, unless `categorical` lists the text features.
        """
        if features is None:
            features = [name for name in df.columns if name not in (id, label)]
        require_columns(df, [id, *features, *(categorical or ())], "the dataset")
        feature_specs, cleaned_cols = [], {}
        for name in features:
            data_type = df.schema[name].dataType
            is_numeric = isinstance(data_type, NumericType | BooleanType)
            is_text = not is_numeric if categorical is None else name in categorical
            feature_specs.append(Feature(name, name, is_text))
            if isinstance(data_type, FLOAT_TYPES):
                cleaned_cols[name] = finite(column(name))
            if is_text:
                cleaned_cols[name] = cleaned_cols.get(name, column(name)).cast("string")
            elif not is_numeric:
                cleaned_cols[name] = finite(column(name).try_cast("double"))
        return cls(
            df.withColumns(cleaned_cols), id, label, tuple(feature_specs)
        ).without(exclude)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def with_rows(self, df: DataFrame) -> Self:
        """Return a copy with the DataFrame replaced and the same column roles."""
        return replace(self, rows=df)

    def with_features(self, features: Iterable[Feature]) -> Self:
        """Return a copy with the feature list replaced."""
        return replace(self, features=tuple(features))

    def without(self, names: Iterable[str]) -> Self:
        """Exclude the named features. Names must match exactly, and unknown names are ignored."""
        excluded_names = set(names)
        return self.with_features(
            f for f in self.features if f.name not in excluded_names
        )

    def only(self, names: Iterable[str]) -> Self:
        """Select the named features, preserving their current order. Unknown names are ignored."""
        selected_names = set(names)
        return self.with_features(f for f in self.features if f.name in selected_names)

    def numeric(self) -> Self:
        """Select the numeric features."""
        return self.with_features(f for f in self.features if not f.is_text)

    def text(self) -> Self:
        """Select the text features."""
        return self.with_features(f for f in self.features if f.is_text)

    def labelled(self) -> Self:
        """Filter to rows with a valid binary label (0 or 1)."""
        require_columns(self.rows, [self.label], "the training data")
        return self.with_rows(
            self.rows.filter(column(self.label).try_cast("double").isin(0, 1))
        )

    def outcome(self) -> Column:
        """Return the label of `labelled` rows as the integer 0 or 1, regardless of its source type."""
        return column(self.label).try_cast("double").try_cast("int")

    def materialized(self) -> Self:
        """Materialize the features so that multi-pass jobs do not recompute them."""
        return self.with_rows(materialize(repartition_small_input(self.table())))

    def table(self) -> DataFrame:
        """Select the id, the label (if present) and the feature columns, in order."""
        label_cols = [self.label] if self.label in self.rows.columns else []
        column_names = [
            self.id,
            *label_cols,
            *(feature.column for feature in self.features),
        ]
        return self.rows.selectExpr(*map(quoted, column_names))

    def vector(self, element_type: str = "double") -> Column:
        """Assemble the features into a single array column."""
        return array_of((feature.column for feature in self.features), element_type)

    def cells(
        self, *passthrough_cols: Column | str, element_type: str = "double"
    ) -> DataFrame:
        """Unpivot the features to long format: `passthrough_cols`, a zero-based `position` and `value`.

        Grouping the result by position profiles any number of features with one compact query plan.
        """
        exploded = F.posexplode(self.vector(element_type)).alias("position", "value")
        return self.rows.select(*passthrough_cols, exploded)

    def name_at(self, position_col: str = "position") -> Column:
        """Look up the feature name for the position stored in `position_col`."""
        return name_at(self.names, F.col(position_col))

    def per_feature(self, stats_df: DataFrame) -> DataFrame:
        """Join feature names to per-`position` statistics, including features that have no statistics."""
        features_df = create_local_dataframe(
            self.spark, enumerate(self.names), "position int, feature string"
        )
        return features_df.join(F.broadcast(stats_df), "position", "left")
