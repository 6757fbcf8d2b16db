"""Seeded cross-validation folds, holdout splits and permutations, plus class weights.

Rows are ordered by a seeded hash of their id, so results are deterministic regardless of input
order or partitioning. An exact-size split only needs the hash values at its cut points. Once those
are known, the split is a plain column expression and the rows themselves need no shuffle.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievefold.dataset import Dataset
from sievefold.functions.columns import column
from sievefold.operators.ordering import (
    with_hash_buckets,
    shuffle_key,
    select_order_statistics,
)
from sievefold.options import DEFAULT_FOLDS, DEFAULT_SEED, validate_integer
from sievefold.session import collect_at_most, get_shuffle_partitions

HOLDOUT_FRACTION = Fraction(1, 5)
ROWS_PER_RING = 256
MAX_CLASSES = 10_000


@dataclass(frozen=True)
class Holdout:
    """A holdout split whose `condition` matches exactly `size` of a table's `total` rows."""

    condition: Column
    size: int
    total: int


def stratified_fold(
    dataset: Dataset, folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> Column:
    """Return each labelled row's 1-based fold. Fold sizes differ by at most 1, per class and overall."""
    validate_integer("folds", folds, least=2)
    sort_key = shuffle_key(column(dataset.id), seed)
    outcome = dataset.outcome()
    keyed_df = dataset.labelled().rows.select(
        outcome.alias("outcome"), sort_key.alias("key")
    )

    def get_cutoff_ranks(n: int) -> list[int]:
        return [i * (n // folds) + min(i, n % folds) for i in range(1, folds)]

    # Each class's larger chunks come first. Offsetting by the rows already assigned balances fold sizes.
    fold, num_assigned = F.lit(None).cast("int"), 0
    for label, (n, cutoffs) in select_order_statistics(
        with_hash_buckets(keyed_df, "key"), "outcome", "key", get_cutoff_ranks
    ).items():
        chunk_index = reduce(
            add, ((sort_key > cutoff).cast("int") for cutoff in cutoffs)
        )
        fold = F.when(
            outcome == label, (chunk_index + num_assigned % folds) % folds + 1
        ).otherwise(fold)
        num_assigned += n
    return fold


def split_holdout(
    df: DataFrame,
    id_col: str,
    fraction: Fraction = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
    ceiling: bool = True,
) -> Holdout:
    """Hold out an unstratified random fraction of rows, rounding the size up if `ceiling`, else down."""
    if not 0 < fraction < 1:
        raise ValueError(f"the holdout share must lie between 0 and 1, got {fraction}")
    sort_key = shuffle_key(column(id_col), seed)
    keyed_df = df.select(F.lit(0).alias("whole"), sort_key.alias("key"))

    def get_holdout_size(n: int) -> int:
        return math.ceil(n * fraction) if ceiling else math.floor(n * fraction)

    order_stats = select_order_statistics(
        with_hash_buckets(keyed_df, "key"),
        "whole",
        "key",
        lambda n: [max(1, get_holdout_size(n))],
    )
    total, cutoffs = order_stats.get(0, (0, []))
    return Holdout(
        sort_key <= cutoffs[0] if get_holdout_size(total) else F.lit(False),
        get_holdout_size(total),
        total,
    )


def with_permuted_rows(
    df: DataFrame, id_col: str, num_repeats: int = 1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Permute the rows `num_repeats` times, adding a 0-based `repeat` and the paired row as a `donor` struct.

    Each repeat hashes the rows into random cycles (rings), where a row's donor is the next row in
    its cycle. Every row is therefore a donor exactly once, and is equally likely to be paired with
    any row in the table. This takes one shuffle, whereas joining two global rankings would take four.
    """
    validate_integer("repeats", num_repeats, least=1)
    num_rings = max(1, df.count() // ROWS_PER_RING)
    row_struct = F.struct(*map(column, df.columns))
    ring_window = Window.partitionBy("repeat", "_ring").orderBy("_key")
    return (
        df.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(num_repeats - 1))))
        .withColumn("_key", F.xxhash64(shuffle_key(column(id_col), seed), "repeat"))
        .withColumn("_ring", F.pmod("_key", F.lit(num_rings)))
        # Pin the partition count: scoring the pairs costs far more than their data size suggests.
        .repartition(get_shuffle_partitions(df.sparkSession), "repeat", "_ring")
        .withColumn(
            "donor",
            F.coalesce(
                F.lead(row_struct).over(ring_window),
                F.first(row_struct).over(ring_window),
            ),
        )
        .drop("_key", "_ring")
    )


def balanced_weights[T](class_sizes: dict[T, int]) -> dict[T, float]:
    """Return per-class row weights that give each class equal total weight and sum to the row count."""
    total = sum(class_sizes.values())
    return {
        label: total / (len(class_sizes) * size) for label, size in class_sizes.items()
    }


def with_balanced_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Drop unlabelled rows and add each row's balanced class `weight`."""
    labelled_df = df.filter(column(label_col).isNotNull())
    class_sizes = collect_at_most(
        labelled_df.groupBy(column(label_col)).count(), MAX_CLASSES, "classes"
    )
    weights = balanced_weights(dict(class_sizes))
    weight_map = F.create_map(
        *(F.lit(item) for pair in weights.items() for item in pair)
    )
    weight = weight_map[column(label_col)] if weights else F.lit(None)
    return labelled_df.withColumn("weight", weight.cast("double"))
