"""Joint training of multiple forests, with one pass over the rows per tree level.

Roots and large nodes are split using histograms; on a large table, this covers an entire tree of
moderate depth. At greater depths, histograms become larger than the rows they summarize. Such nodes
stay open until the end, when tasks train them as whole subtrees. This may shuffle a copy of the rows
for every tree, so it runs in batches, each of which frees its shuffle files before the next starts.
A level whose histograms would exceed the batch limit is also processed a few forests at a time.
Nodes stay in tables throughout: only three counts per forest are collected to the driver between passes.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import functions as F

from sievefold.arrays import batch_by_size
from sievefold.models.blocks import Blocks
from sievefold.models.forest.branches import Load, finish_trees, assign_node_groups
from sievefold.models.forest.crowns import (
    NodeSizeThresholds,
    top_nodes_schema,
    histogram_schema,
    split_level,
)
from sievefold.models.forest.splitting import (
    TRAINING_NODE,
    ForestSpec,
    create_root_nodes,
    max_rows_per_task,
)
from sievefold.models.forest.storage import (
    FILE_OPTIONS,
    Tree,
    create_tree_writer,
    forest_folder,
    read_trees,
)
from sievefold.models.forest.trees import LARGE, OPEN
from sievefold.session import write_temp_table
from sievefold.sources.folders import remove_now

# Maximum number of feature values in the sampled rows of one subtree, and of all subtrees in one task.
MAX_SUBTREE_VALUES = 1 << 22
TASK_VALUES = 1 << 25
TASKS_PER_CORE = 8
# Bytes of shuffled rows kept on disk at a time, per core.
WAVE_BYTES = 1 << 28
# The same limit for per-block histogram cells. Most are empty or derived by subtraction, so each takes about a byte or less.
WAVE_CELLS = 1 << 28


def train_forests(
    blocks: Blocks,
    growths: Sequence[ForestSpec],
    branch_values: int = MAX_SUBTREE_VALUES,
) -> list[str]:
    """Train one forest per spec on binned rows; return the directory that holds each forest's trees."""
    spark = blocks.rows.sparkSession
    block_rows = max_rows_per_task(max(spec.max_depth.max() for spec in growths))
    block_count = max(blocks.partitions, math.ceil(blocks.count / block_rows))
    thresholds = NodeSizeThresholds(
        block_count, branch_values, blocks.count, block_rows
    )
    large_node_counts = {
        forest: len(spec.tree_keys) for forest, spec in enumerate(growths)
    }
    avg_task_rows = (
        sum(large_node_counts.values())
        * blocks.count
        // (TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    max_columns = max(len(spec.columns) for spec in growths)
    task_rows = min(
        max(avg_task_rows, growths[0].batch_rows), math.ceil(TASK_VALUES / max_columns)
    )

    top_nodes_df, level_df, load_trees, stale_paths = (
        None,
        None,
        partial(_create_root_trees, growths),
        [],
    )
    max_batch_cells = (
        WAVE_CELLS * spark.sparkContext.defaultParallelism / thresholds.blocks
    )
    is_large = F.col("feature") == LARGE
    is_open = F.col("feature") == OPEN
    sampled_row_sums = [
        F.sum(F.col("counts")[0] * flag.cast("int"))
        for flag in (is_open, F.col("leads"))
    ]
    while large_node_counts:
        batches = batch_by_size(
            sorted(large_node_counts.items()),
            lambda item: item[1] * growths[item[0]].node_cells,
            max_batch_cells,
        )
        batch_dfs = (
            split_level(blocks, growths, load_trees, dict(batch), thresholds, level_df)
            for batch in batches
        )
        level_paths = [
            write_temp_table(spark, df.write.options(**FILE_OPTIONS), "level")
            for df in batch_dfs
        ]
        level_df = spark.read.schema(histogram_schema()).parquet(*level_paths)
        updated_df = level_df.select("forest", *TRAINING_NODE.names)
        if top_nodes_df is not None:
            updated_df = updated_df.unionByName(top_nodes_df.filter(~is_large))
        updated_df = assign_node_groups(
            updated_df.filter(is_open), task_rows
        ).unionByName(updated_df.filter(~is_open))
        table = write_temp_table(
            spark, create_tree_writer(updated_df, "forest"), "crowns"
        )
        top_nodes_df, load_trees = spark.read.schema(top_nodes_schema()).parquet(
            table
        ), partial(_read_top_nodes, table)
        forest_stats = (
            top_nodes_df.groupBy("forest")
            .agg(F.count_if(is_large), *sampled_row_sums)
            .collect()
        )
        large_node_counts = {
            forest: num_nodes for forest, num_nodes, *_ in forest_stats if num_nodes
        }
        for path in stale_paths if large_node_counts else [*stale_paths, *level_paths]:
            remove_now(spark, path)
        stale_paths = [table, *level_paths]

    workloads = {
        forest: Load.of(growths[forest], *row_counts)
        for forest, _, *row_counts in forest_stats
    }
    folders = []
    max_batch_bytes = WAVE_BYTES * spark.sparkContext.defaultParallelism
    for batch in batch_by_size(
        range(len(growths)), lambda forest: workloads[forest].bytes, max_batch_bytes
    ):
        pending_workloads = {
            forest: workloads[forest] for forest in batch if workloads[forest].rows
        }
        nodes_df = top_nodes_df.filter(F.col("forest").between(batch[0], batch[-1]))
        tree_chunks_df = finish_trees(
            blocks,
            growths,
            nodes_df,
            load_trees,
            pending_workloads,
            task_rows,
            max_batch_bytes,
        )
        table = write_temp_table(
            spark, create_tree_writer(tree_chunks_df, "forest"), "trees"
        )
        folders += [forest_folder(table, forest) for forest in batch]
    return folders


def _create_root_trees(growths: Sequence[ForestSpec], forest: int) -> Iterator[Tree]:
    return enumerate(create_root_nodes(range(len(growths[forest].tree_keys)))[:, None])


def _read_top_nodes(table: str, forest: int) -> Iterator[Tree]:
    return read_trees(forest_folder(table, forest), TRAINING_NODE)
