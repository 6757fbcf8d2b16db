"""Pearson correlations for all feature pairs, using pairwise-complete observations.

MLlib's correlation does not support pairwise deletion of missing values, and one SQL aggregate per
pair exceeds codegen limits at a few dozen features. Instead, each task reduces its partition to one
set of moment matrices, which Spark then merges, so no input rows are shuffled. A single scan covers
up to 1,000 features; wider tables are split into feature blocks, and each pair of blocks reads only
its own columns.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievefold.arrays import to_matrix
from sievefold.dataset import Dataset
from sievefold.functions.numbers import finite
from sievefold.operators.ordering import with_rank

STRONG_CORRELATION = 0.7
# Each task holds a few square matrices of up to twice this width in memory.
BLOCK_FEATURES = 1_000
PAIR_KEYS = ("position_a", "position_b")
PARTIAL_MOMENTS_SCHEMA = (
    "position_a int, position_b int, n double, products double, "
    "mean_a double, squares_a double, low_a double, high_a double, "
    "mean_b double, squares_b double, low_b double, high_b double"
)


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry [i, j] describes feature i over the rows where i and j are non-null."""

    n: np.ndarray
    products: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray


def pair_correlations(dataset: Dataset) -> DataFrame:
    """Return the names, `n` and `r` for each pair of numeric features with `position_a <= position_b`.

    `r` is null if either feature is constant over the pair's `n` complete rows.
    """
    numeric = dataset.numeric()
    blocks = list(batched(range(len(numeric.features)), BLOCK_FEATURES)) or [()]
    partial_dfs = (
        _partial_moments(numeric, *block_pair)
        for block_pair in combinations_with_replacement(blocks, 2)
    )
    partials_df = reduce(DataFrame.union, partial_dfs)
    n = F.col("n")
    window = Window.partitionBy(*PAIR_KEYS)

    def mean_offset(mean_col: str) -> Column:
        return F.col(mean_col) - F.try_divide(
            F.sum(n * F.col(mean_col)).over(window), F.sum(n).over(window)
        )

    a, b = F.col("offset_a"), F.col("offset_b")
    r = F.try_divide(
        F.sum(F.col("products") + n * a * b),
        F.sqrt(F.sum(F.col("squares_a") + n * a * a))
        * F.sqrt(F.sum(F.col("squares_b") + n * b * b)),
    )
    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    merged_df = (
        partials_df.withColumns(
            {"offset_a": mean_offset("mean_a"), "offset_b": mean_offset("mean_b")}
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum(n).cast("bigint").alias("n"), F.when(both_vary, finite(r)).alias("r")
        )
    )
    is_perfect = (F.abs("r") > 1) | (F.col("position_a") == F.col("position_b"))
    return merged_df.select(
        *PAIR_KEYS,
        numeric.name_at("position_a").alias("feature_a"),
        numeric.name_at("position_b").alias("feature_b"),
        "n",
        F.when(is_perfect, F.signum("r")).otherwise(F.col("r")).alias("r"),
    )


def find_strong_pairs(
    pairs_df: DataFrame, threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Filter `pair_correlations` to distinct features with `abs(r) > threshold`, ranked strongest first."""
    strong_df = pairs_df.filter(
        (F.col("position_a") < F.col("position_b")) & (F.abs("r") > threshold)
    )
    return with_rank(strong_df, F.abs("r"), PAIR_KEYS).select(
        "feature_a", "feature_b", "r", "rank"
    )


def to_symmetric_matrix(pairs_df: DataFrame) -> DataFrame:
    """Expand `pair_correlations` to the full symmetric matrix in long format: `feature_a, feature_b, n, r`."""
    swapped = F.struct(
        F.col("feature_b").alias("feature_a"), F.col("feature_a").alias("feature_b")
    )
    ordered_pairs = F.array_distinct(
        F.array(F.struct("feature_a", "feature_b"), swapped)
    )
    return pairs_df.select(F.inline(ordered_pairs), "n", "r")


def _partial_moments(
    numeric: Dataset, first: Sequence[int], second: Sequence[int]
) -> DataFrame:
    """Compute per-partition moments for the pairs with one position in `first` and the other in `second`."""
    positions = np.union1d(first, second).astype(np.int32)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty_moments = _moments(np.empty((0, len(positions))))
        batch_moments = (_moments(to_matrix(batch.column(0))) for batch in batches)
        a, b = np.nonzero(
            np.triu(np.outer(np.isin(positions, first), np.isin(positions, second)))
        )
        yield _to_pair_batch(
            reduce(_merge_moments, batch_moments, empty_moments), positions, a, b
        )

    values = numeric.with_features(
        numeric.features[position] for position in positions
    ).vector()
    return numeric.rows.select(values.alias("values")).mapInArrow(
        reduce_partition, PARTIAL_MOMENTS_SCHEMA
    )


def _moments(rows: np.ndarray) -> _Moments:
    """Compute the centred moments of one batch. All features with no missing values share a single pass."""
    features = np.ascontiguousarray(rows.T)
    moments = _Moments(*np.zeros((len(_Moments._fields), len(features), len(features))))
    is_missing = np.isnan(features)
    has_missing = is_missing.any(axis=1)
    for feature_group in [np.flatnonzero(~has_missing), *np.argwhere(has_missing)]:
        values = features.take(
            np.flatnonzero(~is_missing[feature_group].any(axis=0)), axis=1
        )
        moments.low.T[feature_group] = np.fmin.reduce(values, axis=1, initial=np.inf)
        moments.high.T[feature_group] = np.fmax.reduce(values, axis=1, initial=-np.inf)
        nan_indices = np.flatnonzero(np.isnan(values))
        n = values.shape[1] - np.bincount(
            nan_indices // max(values.shape[1], 1), minlength=len(values)
        )
        values.put(nan_indices, 0)
        mean = values.sum(axis=1) / np.maximum(n, 1)
        values -= mean[:, None]
        values.put(nan_indices, 0)
        moments.n.T[feature_group], moments.mean.T[feature_group] = n, mean
        moments.squares.T[feature_group] = np.einsum("ij,ij->i", values, values)
        moments.products[:, feature_group] = values @ values[feature_group].T
    return moments


def _merge_moments(first: _Moments, second: _Moments) -> _Moments:
    """Merge moments with the Chan-Golub-LeVeque pairwise update, which is numerically stable for large means."""
    n = first.n + second.n
    delta = second.mean - first.mean
    weight = second.n / np.maximum(n, 1)
    return _Moments(
        n=n,
        products=first.products + second.products + first.n * weight * delta * delta.T,
        mean=first.mean + weight * delta,
        squares=first.squares + second.squares + first.n * weight * delta * delta,
        low=np.minimum(first.low, second.low),
        high=np.maximum(first.high, second.high),
    )


def _to_pair_batch(
    moments: _Moments, positions: np.ndarray, a: np.ndarray, b: np.ndarray
) -> pa.RecordBatch:
    columns = {
        "position_a": positions[a],
        "position_b": positions[b],
        "n": moments.n[a, b],
        "products": moments.products[a, b],
    }
    for side, indices in (("a", (a, b)), ("b", (b, a))):
        for name in ("mean", "squares", "low", "high"):
            columns[f"{name}_{side}"] = getattr(moments, name)[indices]
    return pa.record_batch(columns)
