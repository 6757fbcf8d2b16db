"""Missing value imputation using statistics computed from a dataset."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sievefold.dataset import Dataset, Feature
from sievefold.functions.columns import column
from sievefold.operators.preparation import FeatureStatistics
from sievefold.operators.quantiles import exact_medians
from sievefold.session import run_concurrently

# Fill value used during screening for an all-null text feature.
DEFAULT_TEXT_FILL = "missing"


def compute_text_modes(dataset: Dataset) -> dict[str, str]:
    """Return the mode of each text feature with non-null values, breaking ties by smallest value.

    Unlike Spark's `mode`, which builds one map per column, this scales to any cardinality.
    """
    text_dataset = dataset.text()
    counts_df = (
        text_dataset.cells(element_type="string")
        .dropna()
        .groupBy("position", "value")
        .count()
    )
    mode_expr = F.min(F.struct(-F.col("count"), "value"))["value"]
    modes = counts_df.groupBy("position").agg(mode_expr).collect()
    return {text_dataset.names[position]: mode for position, mode in modes}


def compute_mean_mode_fills(dataset: Dataset) -> dict[str, float | str]:
    """Return fill values for modelling: the mean for numeric features and the mode for text."""
    numeric_stats, modes = run_concurrently(
        dataset.spark,
        [
            lambda: FeatureStatistics(dataset.numeric()),
            lambda: compute_text_modes(dataset),
        ],
    )
    return {i.feature.name: i.fill for i in numeric_stats.preparation().inputs} | modes


def compute_median_mode_fills(dataset: Dataset) -> dict[str, float | str]:
    """Return fill values for screening: the exact median for numeric features and the mode for text."""
    medians, modes = run_concurrently(
        dataset.spark,
        [lambda: exact_medians(dataset), lambda: compute_text_modes(dataset)],
    )
    return medians | dict.fromkeys(dataset.text().names, DEFAULT_TEXT_FILL) | modes


def fill_missing(dataset: Dataset, fill_values: Mapping[str, float | str]) -> Dataset:
    """Impute nulls, casting numeric features to double. Features without a fill value become all null."""

    def impute_feature(feature: Feature) -> Column:
        column_type = "string" if feature.is_text else "double"
        if feature.name not in fill_values:
            return F.lit(None).cast(column_type)
        return F.coalesce(
            column(feature.column).cast(column_type), F.lit(fill_values[feature.name])
        )

    return dataset.with_rows(
        dataset.rows.withColumns(
            {f.column: impute_feature(f) for f in dataset.features}
        )
    )
