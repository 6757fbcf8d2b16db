"""Distributed histogram-based splitting of large nodes, without shuffling their rows.

Each block of rows produces a class histogram for every node that it reaches. Spark groups the
histograms by node, and the best split is chosen from their sum. The nodes trained this way are the
top nodes of a tree, and are stored in a table with one row per node.

Unless a forest has many features, histogram subtraction is used: only the smaller of two siblings is
computed directly, over all features. The larger sibling's histogram is its parent's minus the smaller
one's. Splits are rarely balanced, so each pass skips most rows. Counts are integers, so the trees are
identical with or without subtraction.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievefold.arrays import (
    to_arrow_columns,
    to_structured_array,
    batch_by_size,
    pack_slices,
    take_unchecked,
    to_schema_string,
    unpack_slices,
)
from sievefold.models.blocks import Blocks
from sievefold.models.forest.bundles import Bundles
from sievefold.models.forest.splitting import (
    TRAINING_NODE,
    MAX_PACKED_ROWS,
    SAMPLE_SLICE_ROWS,
    BinnedRows,
    ForestSpec,
    BootstrapSample,
    sample_node_rows,
    bootstrap_spans,
    sample_features,
    histogram,
    to_sparse_histograms,
    sample_span,
    split,
    split_dense_histograms,
)
from sievefold.models.forest.storage import Tree, batch_trees
from sievefold.models.forest.trees import (
    ABSENT,
    BINS,
    LARGE,
    MASKED_ROWS,
    OPEN,
    TreeBatch,
    RowSets,
    slice_rows,
)

# Number of histogram cells that a task computes at a time, and that it receives for one group of nodes.
CELLS_AT_ONCE = 1 << 22
CELLS_PER_BATCH = 1 << 17
# Even with few blocks, a group's dense sums use as much memory as the histograms of this many blocks.
DENSE_COPIES = 16
# Approximate shuffle size, in rows, of one node's histogram for one block.
HISTOGRAM_ROWS = 16
# Use masks to select the rows of directly computed nodes when trees average at most this many top nodes.
SIFTED_NODES = 1 << 12
# Trees are batched until their top nodes plus one copy of the rows per tree reach this size.
GROVE_SIZE = 1 << 19
# Cap on the rows charged per copy, so several trees can reuse each slice of a large block while it is cached.
TREE_GROUP_ROWS = GROVE_SIZE // 5


@dataclass(frozen=True)
class NodeSizeThresholds:
    """Thresholds for large nodes, given `blocks` blocks with `rows` total rows. They do not affect the trees.

    A node is finished in a single task only if its sampled rows hold at most `branch_values` feature values.
    """

    blocks: int
    branch_values: int
    rows: int = 0
    block_rows: int = MAX_PACKED_ROWS

    def is_large(self, nodes: np.ndarray, growth: ForestSpec) -> np.ndarray:
        """Return a mask of the open nodes that need another histogram pass. Roots always do.

        At depth 1, trees share their rows, so any node that fits in a task is worth shuffling.
        At greater depths, its rows must also be smaller than the histograms it would still need.
        A tree that is shallow for its row count needs a pass per level anyway, which also covers its small nodes.
        """
        depth = nodes["depth"]
        histogram_cost = (
            HISTOGRAM_ROWS * self.blocks * 2.0 ** growth.max_depth[nodes["tree"]]
        )
        is_shallow = 2 * histogram_cost < self.rows
        break_even_rows = np.select(
            [depth == 0, depth == 1, is_shallow],
            [-1, np.inf, -1],
            histogram_cost / 2.0**depth,
        )
        max_subtree_rows = min(
            MAX_PACKED_ROWS // 2, self.branch_values // len(growth.columns)
        )
        return (nodes["feature"] == OPEN) & (
            nodes["counts"][..., 0] > np.minimum(break_even_rows, max_subtree_rows)
        )


class Histograms(NamedTuple):
    """Sparse histograms: the nodes, their numbers of non-empty cells, and those `cells` with three `counts` each."""

    nodes: np.ndarray
    sizes: np.ndarray
    cells: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, nodes: np.ndarray, cells: np.ndarray, counts: np.ndarray, node_cells: int
    ) -> "Histograms":
        """Build from the output of `histogram`, dropping nodes with no cells unless they are roots."""
        starts = np.arange(len(nodes) + 1) * node_cells
        sizes = np.diff(cells.searchsorted(starts))
        keep = (sizes > 0) | (nodes["depth"] == 0)
        local_cells = (cells - starts[:-1].repeat(sizes)).astype(
            np.min_scalar_type(node_cells)
        )
        downcast_counts = np.stack(
            counts,
            axis=1,
            dtype=np.min_scalar_type(counts.max(initial=0)),
            casting="unsafe",
        )
        return cls(nodes[keep], sizes[keep], local_cells, downcast_counts)

    @classmethod
    def without_cells(cls, nodes: np.ndarray) -> "Histograms":
        """Build empty histograms for nodes that do not need one."""
        return cls(
            nodes,
            np.zeros(len(nodes), np.intp),
            np.empty(0, np.uint8),
            np.empty((0, 3), np.uint8),
        )

    def as_batch(self, forest: int) -> pa.RecordBatch:
        """Serialize to one row per node. Binary columns avoid Spark's element-wise array conversion."""
        offsets = np.append(0, np.cumsum(self.sizes))
        forest_ids = np.full(len(self.nodes), forest, np.int32)
        packed = {
            "cells": pack_slices(self.cells, offsets),
            "cell_counts": pack_slices(self.counts, offsets),
        }
        byte_widths = np.full(len(self.nodes), self.counts.itemsize, np.int8)
        return pa.record_batch(
            {
                "forest": forest_ids,
                **to_arrow_columns(self.nodes),
                **packed,
                "count_bytes": byte_widths,
            }
        )


def top_nodes_schema() -> str:
    """Return the schema of the top nodes table: `forest` plus the `TRAINING_NODE` fields."""
    return (
        f"forest int, {to_schema_string(to_arrow_columns(np.empty(0, TRAINING_NODE)))}"
    )


def histogram_schema() -> str:
    """Return the schema of `Histograms.as_batch`."""
    return (
        f"{top_nodes_schema()}, cells binary, cell_counts binary, count_bytes tinyint"
    )


def split_level(
    blocks: Blocks,
    specs: Sequence[ForestSpec],
    load_trees: Callable[[int], Iterator[Tree]],
    large_node_counts: Mapping[int, int],
    thresholds: NodeSizeThresholds,
    previous_level_df: DataFrame | None,
) -> DataFrame:
    """Split the large nodes of the given forests in one pass; return the updated nodes and their children.

    `load_trees` loads a forest's trees within a task, and `large_node_counts` maps each forest to its
    number of large nodes. Children that will use histogram subtraction are returned with their parent's
    histogram. `previous_level_df` is the result of the previous pass.
    """

    def compute_forest_histograms(
        block: np.ndarray, forest: int
    ) -> Iterator[Histograms]:
        spec = specs[forest]
        rows = specs[forest].fitted_rows(block)
        slices = slice_rows(rows.bins)
        bundles = (
            Bundles(rows.bins, large_node_counts[forest] / len(spec.tree_keys))
            if spec.subtracts
            else None
        )
        for trees, tree_batch in batch_trees(
            load_trees(forest), min(len(rows.keys), TREE_GROUP_ROWS), GROVE_SIZE
        ):
            yield from _compute_histograms(
                rows, slices, trees, tree_batch, spec, bundles
            )

    def compute_partition_histograms(
        partition: Iterator[np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        for block in partition:
            for forest in large_node_counts:
                for batch in batch_by_size(
                    compute_forest_histograms(block, forest),
                    lambda hist: len(hist.cells),
                    CELLS_PER_BATCH,
                ):
                    yield Histograms(
                        *map(np.concatenate, zip(*batch, strict=True))
                    ).as_batch(forest)

    def split_node_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        forest = key[0].as_py()
        spec = specs[forest]
        for result in _split_large_nodes(
            *_sum_histograms(batches, spec.node_cells), spec, thresholds
        ):
            yield result.as_batch(forest)

    histograms_df = blocks.map(
        compute_partition_histograms, histogram_schema(), thresholds.block_rows
    )
    if previous_level_df is not None:
        histograms_df = histograms_df.unionByName(
            previous_level_df.filter(
                F.col("forest").isin(*large_node_counts) & (F.length("cells") > 0)
            )
        )
    max_cells = max(
        num_nodes * specs[forest].node_cells
        for forest, num_nodes in large_node_counts.items()
    )
    num_buckets = math.ceil(
        max_cells * max(thresholds.blocks, DENSE_COPIES) / CELLS_AT_ONCE
    )
    bucketed_df = histograms_df.withColumn(
        "part", F.pmod(F.xxhash64("tree", F.shiftright("path", 1)), F.lit(num_buckets))
    )
    return bucketed_df.groupBy("forest", "part").applyInArrow(
        split_node_group, histogram_schema()
    )


def _is_larger_sibling(siblings: np.ndarray) -> np.ndarray:
    """Given one sibling pair per row, flag the node with more rows if it is large. Ties go to the right node."""
    left, right = siblings["counts"][..., 0].T
    return (siblings["feature"] == LARGE) & np.stack(
        [left > right, left <= right], axis=1
    )


def _needs_direct_histogram(tree_batch: TreeBatch) -> np.ndarray:
    """Flag the large nodes that are not derived by subtraction, and the siblings of those that are."""
    is_direct = tree_batch.nodes["feature"] == LARGE
    children = np.flatnonzero(tree_batch.nodes["depth"]).reshape(-1, 2)
    is_derived = _is_larger_sibling(tree_batch.nodes.take(children))
    is_direct[children] = is_direct[children] & ~is_derived | is_derived[:, ::-1]
    return is_direct


def _compute_histograms(
    rows: BinnedRows,
    slices: Sequence[RowSets],
    trees: np.ndarray,
    tree_batch: TreeBatch,
    growth: ForestSpec,
    bundles: Bundles | None = None,
) -> Iterator[Histograms]:
    """Compute histograms over the sampled features of each large node in a batch of trees.

    If `bundles` is given, compute them over all features, for the nodes that need a direct histogram.
    """
    is_direct = (
        _needs_direct_histogram(tree_batch)
        if bundles
        else tree_batch.nodes["feature"] == LARGE
    )
    node_indices = np.flatnonzero(is_direct)
    histogram_ids = np.full(len(tree_batch.nodes), -1)
    histogram_ids[node_indices] = np.arange(len(node_indices))
    roots = tree_batch.roots[np.isin(trees, tree_batch.nodes["tree"][node_indices])]
    keys = growth.tree_keys.take(tree_batch.nodes["tree"])
    num_features = rows.bins.shape[1]

    def generate_samples() -> Iterator[BootstrapSample]:
        """Yield the sampled rows of the directly computed nodes, with offsets expressed as row indices."""
        if len(rows.keys) < MASKED_ROWS:
            for offset, tree, sample_counts in bootstrap_spans(
                rows, keys[roots], [range(len(rows.keys))] * len(roots)
            ):
                node = histogram_ids.take(
                    tree_batch.walk(rows.bins, offset, roots.take(tree))
                )
                yield BootstrapSample(
                    offset // num_features, tree, sample_counts
                ).moved_to(node)
        elif not tree_batch.depth:
            for start, root in product(
                range(0, len(rows.keys), SAMPLE_SLICE_ROWS), roots
            ):
                row_indices, sample_counts = sample_span(
                    rows, slice(start, start + SAMPLE_SLICE_ROWS), keys[root]
                )
                row_indices += start
                yield BootstrapSample(
                    row_indices,
                    np.full(len(row_indices), histogram_ids[root]),
                    sample_counts,
                )
        elif len(tree_batch.nodes) <= SIFTED_NODES * len(tree_batch.roots):
            for members in (
                node_rows
                for row_slice in slices
                for node_rows in tree_batch.members(row_slice, roots, is_direct)
            ):
                yield from sample_node_rows(rows, members, keys, histogram_ids)
        else:
            for span, leaves in tree_batch.leaves(slices):
                for key, node in zip(
                    keys[tree_batch.roots],
                    take_unchecked(histogram_ids, leaves),
                    strict=True,
                ):
                    row_indices, sample_counts = sample_span(rows, span, key, node >= 0)
                    yield BootstrapSample(
                        span.start + row_indices,
                        take_unchecked(node, row_indices),
                        sample_counts,
                    )

    node_cells = BINS * (num_features if bundles else growth.features_per_split)
    chunk_size = math.ceil(CELLS_AT_ONCE / node_cells)
    # Materialize samples only if they are reused; otherwise aggregate them while they are still in the CPU cache.
    samples = (
        list(generate_samples())
        if len(node_indices) > chunk_size
        else generate_samples()
    )
    for chunk_start in range(0, len(node_indices), chunk_size):
        nodes, chunk_samples = (
            tree_batch.nodes.take(node_indices[chunk_start : chunk_start + chunk_size]),
            samples,
        )
        if len(node_indices) > chunk_size:
            chunk_samples = (
                s.moved_to(
                    np.where(
                        s.node < chunk_start + chunk_size, s.node - chunk_start, -1
                    )
                )
                for s in samples
            )
        if bundles:
            cells, counts = bundles.histogram(chunk_samples, len(nodes))
        else:
            flattened = (
                sample._replace(offset=sample.offset * num_features)
                for sample in chunk_samples
            )
            cells, counts = histogram(
                flattened, rows.bins, sample_features(nodes, growth)
            )
        yield Histograms.of(nodes, cells, counts, node_cells)


def _sum_histograms(
    batches: Iterator[pa.RecordBatch], node_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum partial histograms by node; return the distinct nodes and dense totals indexed by count, node and cell."""
    id_by_key = {}
    nodes = []
    totals = np.zeros((3, 0), np.int64)
    for batch in batches:
        num_seen = len(id_by_key)
        node_keys = zip(
            batch["tree"].to_numpy().tolist(),
            batch["path"].to_numpy().tolist(),
            strict=True,
        )
        node_ids = np.array(
            [id_by_key.setdefault(key, len(id_by_key)) for key in node_keys]
        )
        if len(id_by_key) > num_seen:
            unique_ids, first_indices = np.unique(node_ids, return_index=True)
            nodes.append(
                to_structured_array(batch, TRAINING_NODE).take(
                    first_indices[unique_ids >= num_seen]
                )
            )
            totals = np.pad(
                totals, [(0, 0), (0, (len(id_by_key) - num_seen) * node_cells)]
            )
        byte_widths = batch["count_bytes"].to_numpy()
        for width in np.unique(byte_widths):
            mask = byte_widths == width
            cells, offsets = unpack_slices(
                batch["cells"].filter(mask), np.min_scalar_type(node_cells)
            )
            cells = np.repeat(node_ids[mask] * node_cells, np.diff(offsets)) + cells
            cell_counts, _ = unpack_slices(
                batch["cell_counts"].filter(mask), np.dtype(f"u{width}")
            )
            for total, counts in zip(totals, cell_counts.reshape(-1, 3).T, strict=True):
                np.add.at(total, cells, counts.astype(np.int64))
    return np.concatenate(nodes), totals.reshape(3, -1, node_cells)


def _split_large_nodes(
    nodes: np.ndarray,
    totals: np.ndarray,
    growth: ForestSpec,
    thresholds: NodeSizeThresholds,
) -> Iterator[Histograms]:
    """Split the large nodes returned by `_sum_histograms`; yield the updated nodes and their children.

    Children that will use histogram subtraction carry their parent's histogram.
    """
    if growth.subtracts:
        order = np.lexsort([nodes["path"], nodes["tree"]])
        tree = nodes["tree"][order]
        parent = nodes["path"][order] >> 1
        pair_starts = np.flatnonzero(
            (tree[1:] == tree[:-1]) & (parent[1:] == parent[:-1])
        )
        siblings = np.stack([order[pair_starts], order[pair_starts + 1]], axis=1)
        is_derived = _is_larger_sibling(nodes.take(siblings))
        totals[:, siblings[is_derived]] -= totals[:, siblings[:, ::-1][is_derived]]
        large_indices = np.flatnonzero(nodes["feature"] == LARGE)
        totals = totals.take(large_indices, axis=1)
        updated_nodes, children = split_dense_histograms(
            nodes.take(large_indices), totals, growth
        )
    else:
        updated_nodes, children = split(
            nodes, sample_features(nodes, growth), *to_sparse_histograms(totals), growth
        )
    children = children.reshape(-1, 2)
    children["feature"][thresholds.is_large(children, growth)] = LARGE
    uses_subtraction = _is_larger_sibling(children) & growth.subtracts
    other_nodes = np.concatenate([updated_nodes, children[~uses_subtraction]])
    yield Histograms.without_cells(other_nodes[other_nodes["feature"] != ABSENT])
    if uses_subtraction.any():
        parent_totals = totals.compress(uses_subtraction.any(axis=1), axis=1)
        yield Histograms.of(
            children[uses_subtraction],
            *to_sparse_histograms(parent_totals),
            growth.node_cells,
        )
