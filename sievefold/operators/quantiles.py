"""Exact and approximate quantiles of numeric features. Nulls are ignored and duplicates are counted."""

import math
from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievefold.dataset import Dataset
from sievefold.operators.ordering import NumberBuckets, select_order_statistics

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000
# Limit on features times buckets, since one count per pair is collected to the driver.
MAX_BUCKET_COUNTS = 1 << 22


def exact_quantiles(
    dataset: Dataset, probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return linearly interpolated quantiles for each numeric feature with non-null values.

    Spark's `percentile` gathers all distinct values of a column in one task. This instead selects
    the two order statistics around each quantile and shuffles only the buckets that contain them.
    """
    numeric_dataset = dataset.numeric()
    if not numeric_dataset.features:
        return {}
    cells_df = numeric_dataset.cells().filter(F.col("value").isNotNull())

    def get_bounding_ranks(n: int) -> list[int]:
        return [
            1 + round_fn((n - 1) * p)
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(n: int, values: list[float]) -> Iterator[float]:
        for p, (lower, upper) in zip(probabilities, batched(values, 2), strict=True):
            weight = (n - 1) * p % 1
            yield lower if lower == upper else lower * (1 - weight) + upper * weight

    buckets = NumberBuckets.fit(
        cells_df, "value", most=MAX_BUCKET_COUNTS // len(numeric_dataset.features)
    )
    order_stats = select_order_statistics(
        buckets.assign(cells_df, "value"), "position", "value", get_bounding_ranks
    )
    return {
        numeric_dataset.names[position]: list(interpolate(*stats))
        for position, stats in order_stats.items()
    }


def exact_medians(dataset: Dataset) -> dict[str, float]:
    """Return the exact median of each numeric feature with non-null values."""
    return {name: median for name, (median,) in exact_quantiles(dataset, [0.5]).items()}


def approx_percentiles(dataset: Dataset, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles in one pass as `feature, pct, n, estimate`. Each estimate is an observed value."""
    numeric_dataset = dataset.numeric()
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percentiles], SKETCH_ACCURACY
    )
    estimates_df = (
        numeric_dataset.cells()
        .groupBy("position")
        .agg(F.count("value").alias("n"), estimates.alias("estimates"))
    )
    return (
        numeric_dataset.per_feature(estimates_df)
        .fillna({"n": 0})
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("index", "pct"))
        .select("feature", "pct", "n", F.get("estimates", "index").alias("estimate"))
    )
