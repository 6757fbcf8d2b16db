"""Finish small nodes by shuffling their rows once to tasks that grow complete subtrees.

Open nodes from different trees that cover the same region of the data form a node group (the `shipment`
column) and share one copy of its rows. Nodes and rows are cogrouped on a hash of the node group.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sievefold.arrays import (
    to_structured_array,
    pack_slices,
    take_unchecked,
    find_run_bounds,
    unpack_slices,
)
from sievefold.models.blocks import Blocks
from sievefold.models.forest.splitting import (
    TRAINING_NODE,
    MAX_PACKED_ROWS,
    BinnedRows,
    ForestSpec,
    to_tree_nodes,
    grow_subtrees,
)
from sievefold.models.forest.storage import (
    Tree,
    to_tree_chunks,
    batch_trees,
    tree_chunk_schema,
)
from sievefold.models.forest.trees import OPEN, TreeBatch, RowSets, slice_rows
from sievefold.session import MAX_TASKS, stored

NODE_GROUP_SCHEMA = (
    "forest int, shipment bigint, keys binary, labels binary, bins binary"
)
# Size of a shuffled row's key and label, and the fraction of shuffled rows in any one tree's bootstrap sample.
ROW_BYTES = 9
IN_BAG_FRACTION = 1 - math.exp(-1)
# Target input size per task. Each task gets several hash buckets to make partition skew unlikely.
TASK_BYTES = 1 << 26
GROUPS_PER_TASK = 8


class Load(NamedTuple):
    """Workload of a forest's open nodes: the number of sampled `rows` and the estimated shuffle size in `bytes`."""

    rows: int
    bytes: float

    @classmethod
    def of(cls, growth: ForestSpec, rows: int, leader_rows: int) -> "Load":
        """Estimate the workload from the sampled row counts of all open nodes and of the node group leaders."""
        return cls(
            rows, leader_rows / IN_BAG_FRACTION * (ROW_BYTES + len(growth.columns))
        )


def assign_node_groups(top_nodes_df: DataFrame, task_rows: int) -> DataFrame:
    """Assign each open node to a node group (`shipment`) with about `task_rows` sampled rows in total.

    Tasks find a group's rows by traversing the tree of its leader node, which is flagged by `leads`.
    """
    region_window = Window.partitionBy("forest", "path", "region", "feature")
    nodes_per_group = F.greatest(
        F.floor(task_rows / (F.max(F.col("counts")[0]).over(region_window) + 1)),
        F.lit(1),
    )
    rank = F.row_number().over(region_window.orderBy("tree")) - 1
    return top_nodes_df.withColumns(
        {
            "shipment": F.xxhash64("path", "region", F.floor(rank / nodes_per_group)),
            "leads": ((F.col("feature") == OPEN) & (rank % nodes_per_group == 0)).cast(
                "tinyint"
            ),
        }
    )


def finish_trees(
    blocks: Blocks,
    forest_specs: Sequence[ForestSpec],
    top_nodes_df: DataFrame,
    load_trees: Callable[[int], Iterator[Tree]],
    workloads: Mapping[int, Load],
    task_rows: int,
    wave_bytes: int,
) -> DataFrame:
    """Grow subtrees from the open nodes and return them, along with the top levels, as tree chunks.

    If the per-forest `workloads` exceed `wave_bytes` in total, the shuffle is split into waves by leader tree.
    """
    shuffle_bytes = sum(workload.bytes for workload in workloads.values())
    num_waves = min(
        math.ceil(shuffle_bytes / wave_bytes),
        max(len(spec.tree_keys) for spec in forest_specs),
    )

    def route_rows(
        wave: int, partition: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        for block in partition:
            for forest in workloads:
                rows = forest_specs[forest].fitted_rows(block)
                leader_trees = (
                    tree
                    for tree in load_trees(forest)
                    if tree[0] % num_waves == wave and tree[1]["leads"].any()
                )
                if slices := slice_rows(rows.bins):
                    for _, tree_batch in batch_trees(
                        leader_trees, len(rows.keys), forest_specs[forest].batch_rows
                    ):
                        yield _build_node_group_batch(forest, rows, slices, tree_batch)

    def grow_bucket(nodes: pa.Table, group_rows: pa.Table) -> pa.Table:
        forest = nodes["forest"][0].as_py()
        subtrees = _grow_subtrees(
            to_structured_array(nodes.combine_chunks().to_batches()[0], TRAINING_NODE),
            group_rows,
            forest_specs[forest],
        )
        return pa.Table.from_batches(
            [
                _to_subtree_batch(forest, subtree, forest_specs[forest])
                for subtree in subtrees
            ]
        )

    def serialize_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, forests = (
                to_structured_array(batch, TRAINING_NODE),
                batch["forest"].to_numpy(),
            )
            yield from (
                _to_subtree_batch(
                    forest, nodes[forests == forest], forest_specs[forest]
                )
                for forest in np.unique(forests)
            )

    schema = f"forest int, {tree_chunk_schema()}"
    is_open = F.col("feature") == OPEN
    top_chunks_df = top_nodes_df.filter(~is_open).mapInArrow(serialize_nodes, schema)
    if not workloads:
        return top_chunks_df
    # Set the partition count explicitly: the cost depends on the nodes, not just the shuffle size that Spark sees.
    task_estimates = [
        max(workload.rows / task_rows, workload.bytes / TASK_BYTES) / num_waves
        for workload in workloads.values()
    ]
    num_buckets = math.ceil(GROUPS_PER_TASK * max(task_estimates))
    num_tasks = min(MAX_TASKS, math.ceil(sum(task_estimates)))

    def grow_wave(wave: int, open_nodes_df: DataFrame) -> DataFrame:
        nodes_df, group_rows_df = (
            df.withColumn("group", F.pmod("shipment", F.lit(num_buckets))).repartition(
                num_tasks, "forest", "group"
            )
            for df in (
                open_nodes_df,
                blocks.map(
                    partial(route_rows, wave), NODE_GROUP_SCHEMA, MAX_PACKED_ROWS
                ),
            )
        )
        return (
            nodes_df.groupBy("forest", "group")
            .cogroup(group_rows_df.groupBy("forest", "group"))
            .applyInArrow(grow_bucket, schema)
        )

    if num_waves == 1:
        return grow_wave(0, top_nodes_df.filter(is_open)).unionByName(top_chunks_df)
    leader_tree = F.min("tree").over(Window.partitionBy("forest", "shipment"))
    pending_df = top_nodes_df.filter(is_open).withColumn(
        "turn", leader_tree % num_waves
    )
    subtree_dfs = (
        stored(grow_wave(wave, pending_df.filter(F.col("turn") == wave)), "branches")
        for wave in range(num_waves)
    )
    return reduce(DataFrame.unionByName, subtree_dfs, top_chunks_df)


def _build_node_group_batch(
    forest: int, rows: BinnedRows, slices: Sequence[RowSets], tree_batch: TreeBatch
) -> pa.RecordBatch:
    """Pack one block's rows for each node group whose leader is in `tree_batch`."""
    leaf_ids = np.hstack([leaves for _, leaves in tree_batch.leaves(slices)])
    routed_indices = np.flatnonzero(
        take_unchecked(tree_batch.nodes["leads"] > 0, leaf_ids)
    )
    # Downcast so that NumPy can use radix sort.
    leader_ids = take_unchecked(leaf_ids, routed_indices).astype(
        np.min_scalar_type(len(tree_batch.nodes))
    )
    order = np.argsort(leader_ids, kind="stable")
    row_indices = take_unchecked(routed_indices, order) % len(rows.keys)
    leader_ids = take_unchecked(leader_ids, order)
    bounds = find_run_bounds(leader_ids)
    group_ids = tree_batch.nodes["shipment"][leader_ids[bounds[:-1]]]
    payload = {
        name: pack_slices(values.take(row_indices, axis=0), bounds)
        for name, values in rows._asdict().items()
    }
    return pa.record_batch(
        {
            "forest": np.full(len(group_ids), forest, np.int32),
            "shipment": group_ids,
            **payload,
        }
    )


def _grow_subtrees(
    nodes: np.ndarray, group_rows: pa.Table, growth: ForestSpec
) -> Iterator[np.ndarray]:
    """Grow the subtrees of `nodes` in batches, using the rows shuffled to their node groups."""
    group_rows = group_rows.sort_by("shipment")
    keys, offsets = unpack_slices(group_rows["keys"].combine_chunks(), np.uint64)
    labels, bins = (
        unpack_slices(group_rows[name].combine_chunks(), np.uint8)[0]
        for name in ("labels", "bins")
    )
    rows = BinnedRows(keys, labels, bins.reshape(-1, len(growth.columns)))
    group_ids = group_rows["shipment"].to_numpy()
    starts, stops = (
        offsets[group_ids.searchsorted(nodes["shipment"], side)]
        for side in ("left", "right")
    )
    bounds = find_run_bounds(np.cumsum(stops - starts) // growth.batch_rows)
    for batch in map(slice, bounds[:-1], bounds[1:]):
        yield grow_subtrees(
            nodes[batch], rows, map(range, starts[batch], stops[batch]), growth
        )


def _to_subtree_batch(
    forest: int, nodes: np.ndarray, growth: ForestSpec
) -> pa.RecordBatch:
    chunks = to_tree_chunks(nodes["tree"], to_tree_nodes(nodes, growth))
    return pa.record_batch(
        {"forest": np.full(len(chunks["tree"]), forest, np.int32), **chunks}
    )
