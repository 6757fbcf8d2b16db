"""Compute bin edges from each training split's own rows, and bin the rows once per split."""

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from sievefold.models.blocks import Blocks
from sievefold.models.forest.splitting import MAX_PACKED_ROWS
from sievefold.models.forest.trees import (
    BINS,
    Binning,
    Curve,
    locality_sort_order,
    compute_bin_edges,
    bins_column,
)
from sievefold.models.training import TrainingSet
from sievefold.session import create_local_dataframe

# Up to two bin edges per feature are reserved for the imputed value; the rest are quantiles.
QUANTILE_PARTS = BINS - 2
# Bucket resolution: values share a bucket if their logarithms round to the same multiple of 1 / this value.
BUCKETS_PER_LOG_UNIT = 64


def fit_split_binning(training: TrainingSet, held_out: int | None) -> Binning:
    """Fit bins for all features in the training set's `layout`, without using labels or the `held_out` fold."""

    def fit() -> Binning:
        quantiles = training.derived(
            "quantiles", lambda: _compute_split_quantiles(training)
        )
        inputs = training.statistics.refitted(training.layout, held_out).inputs
        edges = [
            (
                compute_bin_edges(quantiles.get((held_out, i.feature.name), []), i.fill)
                if i.level is None
                else np.array([0.5])
            )
            for i in inputs
        ]
        return Binning(np.array([i.fill for i in inputs]), edges)

    return training.derived(("binning", held_out), fit)


def build_binned_blocks(
    training: TrainingSet, held_out_folds: Iterable[int | None]
) -> Blocks:
    """Return cached blocks with one column of bin indices per training split, identified by its held-out fold."""
    requested_splits = frozenset(held_out_folds)
    cached_split_sets = training.derived("binned sides", list)
    if not any(requested_splits <= splits for splits in cached_split_sets):
        cached_split_sets.append(requested_splits)
    superset = next(
        splits for splits in cached_split_sets if requested_splits <= splits
    )
    return training.derived(
        ("bins", superset), lambda: _binned(training, superset).cached(), Blocks.release
    )


def _binned(training: TrainingSet, held_out_folds: Iterable[int | None]) -> Blocks:
    """Bin the rows into a few full blocks, since every block reads all trees and emits a histogram per node.

    Similar rows are clustered once, up front, for all passes. Large tables are sorted globally, so the
    more rows there are, the fewer nodes each tile or block reaches.
    """
    raw_blocks = training.uncached_blocks()
    passthrough_cols = ["key", "label", "fold"]
    binnings = {
        bins_column(held_out): fit_split_binning(training, held_out)
        for held_out in held_out_folds
    }
    shape = raw_blocks.dtype["values"].shape
    sort_col = min(binnings)
    dtype = np.dtype(
        [
            *((name, raw_blocks.dtype[name]) for name in passthrough_cols),
            *((name, "u1", shape) for name in binnings),
        ]
    )

    def bin_block(block: np.ndarray) -> np.ndarray:
        binned = np.empty(len(block), dtype)
        binned[passthrough_cols] = block[passthrough_cols]
        for name, binning in binnings.items():
            binned[name] = binning.apply(block["values"])
        return binned

    def bin_and_sort_block(block: np.ndarray) -> np.ndarray:
        binned = bin_block(block)
        return binned.take(locality_sort_order(binned[sort_col]))

    def make_sort_key(sample: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Build a sort key that breaks ties by row key, so rows with identical bins do not skew partitions."""
        curve = Curve.through(sample[sort_col])
        return (
            lambda binned: curve.positions(binned[sort_col]).astype(np.uint64) << 32
            | binned["key"] >> 32
        )

    if raw_blocks.is_large:
        return raw_blocks.packed_in_ranges(
            bin_block, dtype, make_sort_key, MAX_PACKED_ROWS
        )
    return raw_blocks.packed(bin_and_sort_block, dtype, MAX_PACKED_ROWS)


def _compute_split_quantiles(
    training: TrainingSet,
) -> dict[tuple[int | None, str], list[float]]:
    """Compute approximate quantiles of the remaining folds for each held-out fold and numeric feature.

    A single pass builds a fine-grained histogram per fold, and each training split merges the histograms of
    its folds. Buckets are logarithmic in the distance from zero and from the fold's minimum and maximum,
    so their number is bounded and neither offsets nor outliers reduce their resolution.
    """
    numeric = training.dataset.numeric()
    value = F.col("value")
    range_rows = [
        (position, *fold_range)
        for position, feature in enumerate(numeric.features)
        for fold_range in training.statistics.ranges(feature)
    ]
    ranges_df = create_local_dataframe(
        numeric.spark, range_rows, "position int, fold int, low double, high double"
    )

    def log_bucket(distance: Column) -> Column:
        return F.rint(BUCKETS_PER_LOG_UNIT * F.log(F.abs(distance)))

    buckets_df = (
        numeric.cells(training.fold.alias("fold"))
        .filter(value.isNotNull())
        .join(F.broadcast(ranges_df), ["position", "fold"])
        .groupBy(
            "position",
            "fold",
            F.signum(value),
            *(
                log_bucket(value - origin)
                for origin in (0, ranges_df.low, ranges_df.high)
            )
        )
        .agg(F.max(value).alias("value"), F.count("*").alias("n"))
    )
    held_out_folds = F.array_except(F.lit([*training.folds, None]), F.array("fold"))
    split_window = Window.partitionBy("held_out", "position")

    def quantile_index(row_count: Column) -> Column:
        return F.least(
            F.floor(QUANTILE_PARTS * row_count / F.sum("n").over(split_window)),
            F.lit(QUANTILE_PARTS - 1),
        )

    cumulative_count = F.sum("n").over(split_window.orderBy(value, "fold"))
    quantiles_df = (
        buckets_df.select(
            F.explode(held_out_folds).alias("held_out"), "position", "fold", value, "n"
        )
        .withColumn(
            "cuts",
            (
                quantile_index(cumulative_count)
                - quantile_index(cumulative_count - F.col("n"))
            ).cast("int"),
        )
        .filter("cuts > 0")
        .groupBy("held_out", "position")
        .agg(F.flatten(F.collect_list(F.array_repeat(value, "cuts"))))
    )
    return {
        (held_out, numeric.names[position]): values
        for held_out, position, values in quantiles_df.collect()
    }
