"""Store trees as Parquet tables in the shared folder, where tasks read them directly.

Deep trees grow with the size of the training table, so a forest is never collected or broadcast.
Each task streams the forest's files and holds only a few trees in memory at a time.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from sievefold.arrays import (
    to_list_array,
    to_structured_array,
    batch_by_size,
    find_run_bounds,
    to_schema_string,
)
from sievefold.models.forest.trees import TREE_NODE, TreeBatch
from sievefold.sources.folders import resolve_arrow_path

# Keep row groups small even though rows are large, and never split a tree across files.
FILE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "maxRecordsPerFile": 0,
}

# A tree's ID and its nodes, sorted by path.
Tree = tuple[int, np.ndarray]


def to_tree_chunks(tree_ids: np.ndarray, nodes: np.ndarray) -> dict[str, pa.Array]:
    """Group `TREE_NODE`s into one row per tree, with an array column per field. A tree may have many such chunks."""
    order = np.argsort(tree_ids, kind="stable")
    bounds = find_run_bounds(tree_ids[order])
    fields = {
        name: to_list_array(nodes[name].take(order), bounds) for name in TREE_NODE.names
    }
    return {"tree": pa.array(tree_ids[order[bounds[:-1]]], pa.int32()), **fields}


def tree_chunk_schema() -> str:
    """Return the schema of the rows produced by `to_tree_chunks`."""
    return to_schema_string(
        to_tree_chunks(np.empty(0, np.int32), np.empty(0, TREE_NODE))
    )


def create_tree_writer(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Create a writer that keeps each tree's rows contiguous and partitions the output by any `partition_cols`."""
    clustered_df = df.repartition(*partition_cols, "tree").sortWithinPartitions(
        *partition_cols, "tree"
    )
    return clustered_df.write.options(**FILE_OPTIONS).partitionBy(*partition_cols)


def forest_folder(table_path: str, forest_id: int) -> str:
    """Return the partition directory of one forest in a multi-forest table."""
    return f"{table_path}/forest={forest_id}"


def read_tree_chunks(spark: SparkSession, folder: str, num_trees: int) -> DataFrame:
    """Read the chunks of a forest's first `num_trees` trees."""
    return (
        spark.read.schema(tree_chunk_schema())
        .parquet(folder)
        .filter(F.col("tree") < num_trees)
    )


def read_trees(
    folder: str, dtype: np.dtype = TREE_NODE, limit: float = np.inf
) -> Iterator[Tree]:
    """Yield a forest's trees with IDs below `limit`, in no particular order. Runs inside a task."""
    for tree_id, chunks in groupby(_iter_stored_chunks(folder, dtype), itemgetter(0)):
        if tree_id < limit:
            nodes = _concat_nodes(chunks, dtype)
            yield tree_id, nodes.take(np.argsort(nodes["path"], kind="stable"))


def batch_trees(
    trees: Iterable[Tree], rows_per_tree: int, limit: int
) -> Iterator[tuple[np.ndarray, TreeBatch]]:
    """Yield (tree IDs, batch) pairs, batching trees while their nodes plus `rows_per_tree` each fit within `limit`."""
    for batch in batch_by_size(trees, lambda tree: len(tree[1]) + rows_per_tree, limit):
        batch.sort(key=itemgetter(0))
        yield np.array([tree_id for tree_id, _ in batch]), TreeBatch(
            _concat_nodes(batch, batch[0][1].dtype)
        )


def _concat_nodes(trees: Iterable[Tree], dtype: np.dtype) -> np.ndarray:
    return np.concatenate([nodes.view(np.uint8) for _, nodes in trees]).view(dtype)


def _iter_stored_chunks(folder: str, dtype: np.dtype) -> Iterator[Tree]:
    """Yield contiguous runs of each tree's nodes from files with one row per node or one row per chunk."""
    filesystem, path = resolve_arrow_path(folder)
    for file_info in filesystem.get_file_info(pyarrow.fs.FileSelector(path)):
        if not file_info.base_name.startswith("part-"):
            continue
        with pq.ParquetFile(file_info.path, filesystem=filesystem) as file:
            row_groups = (
                file.read_row_group(i, use_threads=False)
                for i in range(file.num_row_groups)
            )
            for batch in (
                batch for row_group in row_groups for batch in row_group.to_batches()
            ):
                tree_column = batch["tree"].to_numpy()
                bounds = find_run_bounds(tree_column)
                tree_ids = tree_column[bounds[:-1]].tolist()
                if pa.types.is_list(batch["path"].type):
                    bounds = np.append(0, np.cumsum(batch["path"].value_lengths()))[
                        bounds
                    ]
                    batch = pa.record_batch(
                        {name: batch[name].flatten() for name in dtype.names}
                    )
                nodes = to_structured_array(batch, dtype)
                yield from zip(
                    tree_ids,
                    (nodes[start:stop] for start, stop in pairwise(bounds)),
                    strict=True,
                )
