"""Exact ranks and running totals without sorting an entire group in a single task.

A plain window function moves all rows of a group to one task. Instead, each row is assigned a
`bucket` that is non-decreasing in the sort order. Windows then run within each bucket, and a
small table of bucket totals provides each bucket's starting offset.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sievefold.session import (
    materialize,
    get_shuffle_partitions,
    create_local_dataframe,
)

BUCKET = "bucket"
BUCKETS_PER_TASK = 16
MAX_BUCKETS = 1 << 16
# Differences up to this size are treated as floating-point error, so the values tie.
TIE_TOLERANCE = 1e-9


class OrderStatistics(NamedTuple):
    """A group's row count and its values at the requested ranks."""

    n: int
    values: list


def shuffle_key(row_id: Column, seed: int | Column) -> Column:
    """Return a seeded 64-bit hash that orders rows randomly, independent of partitioning and row order."""
    return F.xxhash64(F.lit(seed).cast("bigint"), row_id)


def with_hash_buckets(df: DataFrame, key_col: str) -> DataFrame:
    """Bucket rows by the leading bits of a `shuffle_key`, which are already uniformly distributed."""
    num_bits = math.ceil(math.log2(_bucket_count(df.sparkSession)))
    return df.withColumn(BUCKET, F.shiftright(key_col, 64 - num_bits))


@dataclass(frozen=True)
class NumberBuckets:
    """Roughly equal-sized buckets over a column of finite numbers, with boundaries from a small sample.

    A group that appears at most once in the sample is about one bucket in size or smaller, and is
    not split. Sampling only affects load balancing, never the results.
    """

    splits: list[float]
    is_large_group: Column

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        value_col: str,
        group_cols: Sequence[str] = (),
        most: int = MAX_BUCKETS,
    ) -> Self:
        """Sample about `most` boundaries, or fewer if the session has few shuffle partitions."""
        group_hash = F.xxhash64(F.lit(0), *group_cols)
        num_buckets = min(most, _bucket_count(df.sparkSession))
        sample = (
            df.select(group_hash, value_col)
            .sample(num_buckets / max(df.count(), num_buckets), seed=0)
            .collect()
        )
        boundaries = sorted({value for _, value in sample}) or [0.0]
        sample_counts = Counter(hash_value for hash_value, _ in sample)
        large_groups = [
            hash_value for hash_value, count in sample_counts.items() if count > 1
        ]
        return cls([-math.inf, *boundaries, math.inf], group_hash.isin(large_groups))

    def assign(
        self, df: DataFrame, value_col: str, descending: bool = False
    ) -> DataFrame:
        """Add the bucket column. `value_col` must not contain nulls."""
        bucketed_df = Bucketizer(
            splits=self.splits, inputCol=value_col, outputCol=BUCKET
        ).transform(df)
        # A non-nullable bucket adds no null filter to a join, so both sides can reuse one shuffle.
        bucket = F.zeroifnull(F.when(self.is_large_group, F.col(BUCKET).cast("int")))
        return bucketed_df.withColumn(BUCKET, -bucket if descending else bucket)


def with_range_buckets(df: DataFrame, *order_cols: str) -> DataFrame:
    """Bucket rows by range partitioning on columns of any type."""
    return materialize(
        df.repartitionByRange(*order_cols).withColumn(BUCKET, F.spark_partition_id())
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total `<col>_so_far` and group total `<col>_total` to bucketed rows.

    Rows must be pre-aggregated to have no ties in `order_cols`, and `group_cols` must be non-null.
    """
    group_window = Window.partitionBy(*group_cols)
    bucket_totals_df = df.groupBy(*group_cols, BUCKET).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets_df = bucket_totals_df.select(
        *group_cols,
        BUCKET,
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_cols),
        *(
            (F.sum(name).over(group_window.orderBy(BUCKET)) - F.col(name)).alias(
                f"{name}_so_far"
            )
            for name in sum_cols
        ),
    )
    bucket_window = cumulative_window([*group_cols, BUCKET], order_cols)
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(bucket_window)
        for name in sum_cols
    }
    return (
        df.join(offsets_df, [*group_cols, BUCKET])
        .withColumns(running_totals)
        .drop(BUCKET)
    )


def select_order_statistics(
    df: DataFrame,
    group_col: str,
    value_col: str,
    get_ranks: Callable[[int], Sequence[int]],
) -> dict[int, OrderStatistics]:
    """Select exact order statistics from bucketed rows, for a small number of integer-keyed groups.

    `get_ranks` maps a group's size to the 1-based ranks to select. The first pass counts the rows
    per bucket; the second sorts only the buckets that contain a requested rank.
    """
    counts_pdf = (
        df.groupBy(group_col, BUCKET).count().toArrow().sort_by(BUCKET).to_pandas()
    )
    group_sizes, targets = {}, []
    for key, buckets_pdf in counts_pdf.groupby(group_col):
        offsets = [0, *accumulate(buckets_pdf["count"])]
        group_sizes[key] = offsets[-1]
        for rank in set(get_ranks(group_sizes[key])):
            bucket_index = bisect_left(offsets, rank) - 1
            targets.append(
                (
                    key,
                    buckets_pdf[BUCKET].iloc[bucket_index],
                    rank,
                    rank - offsets[bucket_index],
                )
            )
    schema = f"{group_col} int, {BUCKET} bigint, rank bigint, rank_inside bigint"
    targets_df = F.broadcast(create_local_dataframe(df.sparkSession, targets, schema))
    tie_count = F.col("count")
    last_rank = F.col("last")
    selected_df = (
        df.join(targets_df, [group_col, BUCKET], "left_semi")
        .groupBy(group_col, BUCKET, value_col)
        .count()
        .withColumn(
            "last",
            F.sum(tie_count).over(cumulative_window([group_col, BUCKET], [value_col])),
        )
        .join(targets_df, [group_col, BUCKET])
        .where(F.col("rank_inside").between(last_rank - tie_count + 1, last_rank))
        .select(group_col, "rank", value_col)
    )
    values_by_rank = {(key, rank): value for key, rank, value in selected_df.collect()}
    return {
        key: OrderStatistics(n, [values_by_rank[key, rank] for rank in get_ranks(n)])
        for key, n in group_sizes.items()
    }


def with_rank(
    stats_df: DataFrame,
    measure: Column,
    tie_breakers: Sequence[str],
    relative: bool = False,
) -> DataFrame:
    """Add a `rank` by descending measure, nulls last. Expects one row per feature or feature pair.

    Measures within the absolute or `relative` tolerance of each other are ordered by
    `tie_breakers`, so the ranking does not depend on floating-point summation order.
    """
    window = Window.orderBy(measure.desc_nulls_last(), *tie_breakers)
    previous = F.lag(measure).over(window)
    tolerance = TIE_TOLERANCE * F.abs(measure) if relative else F.lit(TIE_TOLERANCE)
    is_tie = previous.eqNullSafe(measure) | (previous - measure <= tolerance)
    return (
        stats_df.withColumn("_step", F.when(is_tie, 0).otherwise(1))
        .withColumn("_level", F.sum("_step").over(window))
        .withColumn(
            "rank", F.row_number().over(Window.orderBy("_level", *tie_breakers))
        )
        .drop("_step", "_level")
    )


def cumulative_window(
    partition_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> WindowSpec:
    """Return a window from the start of the partition to the current row."""
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _bucket_count(spark: SparkSession) -> int:
    return min(MAX_BUCKETS, BUCKETS_PER_TASK * get_shuffle_partitions(spark))
