"""Cached training data exposed to tasks as NumPy blocks, for iterative model fitting."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievefold.arrays import (
    to_structured_array,
    batch_by_size,
    pack_slices,
    find_run_bounds,
    unpack_slices,
)

BLOCK_ROWS = 1 << 15
BLOCK_BYTES = 1 << 26
# Approximate uncompressed size of each chunk of packed rows.
RUN_BYTES = 1 << 20
RUN_SCHEMA = "size bigint, content binary"
CODEC = "lz4"
# Minimum number of values that justifies a separate task.
TASK_VALUES = 1 << 14
# Hash partitioning is slightly uneven, so leave headroom for each partition to fit in one block.
TARGET_FILL_RATIO = 0.99
# Each partition gets this many ranges from across the sorted table to balance the load.
RANGES_PER_PARTITION = 16
# Approximate rows sampled per range to estimate range boundaries, and the cap on the sample size in bytes.
SAMPLED_PER_RANGE, SAMPLE_BYTES = 128, 1 << 24


@dataclass(frozen=True)
class Blocks:
    """Training rows with the columns defined by `dtype`: `key`, `label`, `fold`, and feature arrays.

    `key` is a hash of the row ID and seeds all randomness, so task retries
    are deterministic. Missing values are represented as NaN.
    """

    rows: DataFrame
    dtype: np.dtype
    count: int
    partitions: int
    is_packed: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, row_count: int, width: int, element: str = "f8"
    ) -> Self:
        """Wrap materialized rows whose features are in the `values` array, spreading small tables across cores."""
        dtype = np.dtype(
            [
                ("key", "u8"),
                ("label", "i4"),
                ("fold", "i4"),
                ("values", element, (width,)),
            ]
        )
        max_partitions = max(1, math.ceil(row_count * width / TASK_VALUES))
        min_partitions = min(
            max_partitions, rows.sparkSession.sparkContext.defaultParallelism
        )
        num_partitions = rows.select().rdd.getNumPartitions()
        if num_partitions < min_partitions:
            return cls(
                rows.repartition(min_partitions, "key"),
                dtype,
                row_count,
                min_partitions,
            )
        return cls(
            rows.coalesce(min(num_partitions, max_partitions)),
            dtype,
            row_count,
            min(num_partitions, max_partitions),
        )

    @property
    def is_large(self) -> bool:
        """Whether there are enough rows to fill one block per core."""
        return self.count >= self._cores * BLOCK_ROWS

    def evened(self, block_rows: int) -> Self:
        """Rebalance a large table into the fewest partitions of up to `block_rows` rows that keep all cores busy."""
        if not self.is_large:
            return self
        partitions = self._even_partitions(block_rows)
        return replace(
            self, rows=self.rows.repartition(partitions, "key"), partitions=partitions
        )

    def packed(
        self,
        transform: Callable[[np.ndarray], np.ndarray],
        dtype: np.dtype,
        block_rows: int = 0,
    ) -> Self:
        """Convert each block to `dtype` records with `transform` and serialize them as compressed chunks.

        Spark then stores and transfers a few bytes per row of indicators instead of converting each on every pass.
        The block size defaults to the chunk size unless `block_rows` is given.
        """

        def compress_partition(
            blocks: Iterator[np.ndarray],
        ) -> Iterator[pa.RecordBatch]:
            for records in map(transform, blocks):
                yield from _compress_records(records)

        chunks_df = self.map(
            compress_partition,
            RUN_SCHEMA,
            block_rows or math.ceil(RUN_BYTES / self.dtype.itemsize),
        )
        return replace(self, rows=chunks_df, dtype=dtype, is_packed=True)

    def packed_in_ranges(
        self,
        transform: Callable[[np.ndarray], np.ndarray],
        dtype: np.dtype,
        make_sort_key: Callable[[np.ndarray], Callable[[np.ndarray], np.ndarray]],
        block_rows: int,
    ) -> Self:
        """Like `evened` and `packed`, but range-partition the table, with several sorted ranges per partition.

        `make_sort_key` takes a sample of the records and returns a function that computes each record's
        sort key. The sample only determines the layout; no rows are dropped.
        """
        partitions = self._even_partitions(block_rows)
        num_ranges = RANGES_PER_PARTITION * partitions
        sample_size = min(
            SAMPLED_PER_RANGE * num_ranges,
            max(SAMPLE_BYTES // self.dtype.itemsize, SAMPLED_PER_RANGE),
        )
        sample_table = self.rows.sample(
            min(1.0, sample_size / self.count), seed=0
        ).toArrow()
        sample = transform(
            to_structured_array(
                pa.concat_batches(sample_table.to_batches()), self.dtype
            )
        )
        sort_key = make_sort_key(sample)
        range_bounds = np.sort(sort_key(sample))[
            np.arange(1, num_ranges) * len(sample) // num_ranges
        ]

        def split_by_range(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
            for records in map(transform, blocks):
                order = np.argsort(keys := sort_key(records))
                bounds = find_run_bounds(
                    range_ids := range_bounds.searchsorted(keys[order]).astype(np.int32)
                )
                content = pack_slices(records.take(order), bounds)
                yield pa.record_batch(
                    {"range": range_ids[bounds[:-1]], "content": content}
                )

        def sort_and_compress(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, range_chunks in groupby(_iter_range_chunks(batches), itemgetter(0)):
                for buffers in batch_by_size(
                    map(itemgetter(1), range_chunks), len, BLOCK_BYTES
                ):
                    records = np.concatenate(buffers).view(dtype)
                    yield from _compress_records(
                        records.take(np.argsort(sort_key(records)))
                    )

        partitioned_df = self.map(
            split_by_range, "range int, content binary"
        ).repartitionById(partitions, F.col("range") % partitions)
        chunks_df = partitioned_df.sortWithinPartitions("range").mapInArrow(
            sort_and_compress, RUN_SCHEMA
        )
        return replace(
            self, rows=chunks_df, dtype=dtype, partitions=partitions, is_packed=True
        )

    def cached(self) -> Self:
        """Persist the rows in packed form on the executors until `release` is called."""
        packed = self if self.is_packed else self.packed(np.asarray, self.dtype)
        return replace(packed, rows=packed.rows.persist())

    def release(self) -> None:
        """Unpersist the blocks. Subsequent reads recompute them."""
        self.rows.unpersist()

    def map(
        self,
        task: Callable[[Iterator[np.ndarray]], Iterable[pa.RecordBatch]],
        schema: str,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Apply `task` to each partition, passed as an iterator of blocks of at most `block_rows` rows."""
        dtype = self.dtype
        max_rows = min(block_rows, math.ceil(BLOCK_BYTES / self.dtype.itemsize))

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slices = (
                batch.slice(start, max_rows)
                for batch in batches
                for start in range(0, len(batch), max_rows)
            )
            yield from task(
                to_structured_array(pa.concat_batches(block), dtype)
                for block in batch_by_size(slices, len, max_rows)
            )

        def map_packed_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                np.frombuffer(
                    pa.decompress(content.as_buffer(), size.as_py(), CODEC),
                    (np.uint8, (dtype.itemsize,)),
                )
                for batch in batches
                for size, content in zip(*batch.columns, strict=True)
            )
            slices = (
                chunk[start : start + max_rows]
                for chunk in chunks
                for start in range(0, len(chunk), max_rows)
            )
            yield from task(
                np.concatenate(block).ravel().view(dtype)
                for block in batch_by_size(slices, len, max_rows)
            )

        return self.rows.mapInArrow(
            map_packed_partition if self.is_packed else map_partition, schema
        )

    def sum(
        self,
        compute_stats: Callable[[np.ndarray], np.ndarray],
        size: int,
        block_rows: int = BLOCK_ROWS,
    ) -> np.ndarray:
        """Apply `compute_stats` to each block and sum the resulting vectors of length `size`."""
        return sum_over_blocks(
            partial(self.map, block_rows=block_rows), compute_stats, size
        )

    @property
    def _cores(self) -> int:
        return self.rows.sparkSession.sparkContext.defaultParallelism

    def _even_partitions(self, block_rows: int) -> int:
        return self._cores * math.ceil(
            self.count / (self._cores * TARGET_FILL_RATIO * block_rows)
        )


def sum_over_blocks[T](
    map_blocks: Callable[[Callable, str], DataFrame],
    compute_stats: Callable[[T], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply `compute_stats` to each block via `map_blocks` and sum the resulting vectors of length `size`."""

    def sum_partition(blocks: Iterator[T]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(compute_stats, blocks), np.zeros(size))
        indices = np.flatnonzero(partial_sum)
        yield pa.record_batch({"place": indices, "value": partial_sum[indices]})

    partial_sums_df = map_blocks(sum_partition, "place bigint, value double")
    indices, sums = partial_sums_df.groupBy("place").sum("value").toArrow().columns
    total = np.zeros(size)
    total[indices.to_numpy()] = sums.to_numpy()
    return total


def _compress_records(records: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield the records as compressed chunks matching `RUN_SCHEMA`."""
    chunk_rows = math.ceil(RUN_BYTES / records.itemsize)
    for chunk in (
        records[start : start + chunk_rows]
        for start in range(0, len(records), chunk_rows)
    ):
        yield pa.record_batch(
            {
                "size": [chunk.nbytes],
                "content": [pa.compress(chunk.tobytes(), CODEC, asbytes=True)],
            }
        )


def _iter_range_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the ID and `content` bytes of each `range` in each batch."""
    for batch in batches:
        range_ids, (content, offsets) = batch["range"].to_numpy(), unpack_slices(
            batch["content"], np.uint8
        )
        for start, stop in pairwise(find_run_bounds(range_ids)):
            yield range_ids[start], content[offsets[start] : offsets[stop]]
