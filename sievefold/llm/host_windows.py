"""Count how many of a host's pages contain each token window, even when the host spans several tasks.

Input pages must be deduplicated. Each has a `host`, a unique `row` number and `parts`, the texts that
make up its token stream. Each task suffix-sorts its pages slice by slice, and Spark aggregates the
per-slice counts. Across slices, a window is identified by its host and a 64-bit hash.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievefold.arrays import find_run_bounds
from sievefold.llm.rows import array_or_empty
from sievefold.llm.suffix_arrays import find_repeated_substrings
from sievefold.llm.winnowing import rolling_hashes
from sievefold.llm.words import as_list, lengths_to_bounds, split_words
from sievefold.session import MAX_BROADCAST_ROWS, stored

SORT_BATCH_BYTES = 1 << 20


class Windows(NamedTuple):
    """A page's window hashes in order, and the token offsets that delimit its parts."""

    hashes: np.ndarray
    bounds: np.ndarray

    def among(self, sorted_hashes: pa.ListScalar) -> np.ndarray:
        """Return a boolean mask of the windows whose hash is in `sorted_hashes`."""
        values = sorted_hashes.values.to_numpy()
        if not len(values):
            return np.zeros(len(self.hashes), bool)
        return values.take(values.searchsorted(self.hashes), mode="clip") == self.hashes


def iter_page_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Split batches at row boundaries by cumulative `bytes`, and yield each chunk with its pages' `parts`."""
    for batch in batches:
        for start, stop in pairwise(
            find_run_bounds(
                np.cumsum(batch["bytes"].to_numpy()) // SORT_BATCH_BYTES
            ).tolist()
        ):
            chunk = batch.slice(start, stop - start)
            yield chunk, [parts.tolist() for parts in as_list(chunk["parts"])]
        pa.default_memory_pool().release_unused()


def iter_page_windows(
    streams: list[list[bytes]], window_size: int
) -> Iterator[Windows]:
    """Yield each page's sliding windows of `window_size` tokens."""
    tokens = split_words(list(chain.from_iterable(streams)))
    hashes = rolling_hashes(tokens.hashes(), window_size).view(np.int64)
    for start, stop in pairwise(lengths_to_bounds(map(len, streams)).tolist()):
        bounds = tokens.bounds[start : stop + 1]
        yield Windows(
            hashes[bounds[0] : max(bounds[0], bounds[-1] - window_size + 1)],
            bounds - bounds[0],
        )


def find_unique_windows(
    pages: DataFrame, window_size: int, pages_per_slice: int
) -> DataFrame:
    """Return each `row` that has windows found on no other page of its host, with their sorted hashes as `lone`."""
    counts = _count_windows_per_slice(
        pages, window_size, pages_per_slice, above_share=0
    )
    totals = counts.groupBy("host", "window").agg(
        F.sum("pages").alias("pages"), F.min("row").alias("row")
    )
    return (
        totals.filter("pages = 1")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("window")).alias("lone"))
    )


def find_common_windows(
    pages: DataFrame, hosts: DataFrame, window_size: int, pages_per_slice: int
) -> DataFrame:
    """Return each `host` and `window` found on `least` or more pages. `least` must exceed half of `n_pages`.

    In a slice where a window is not on a majority of pages, it is absent at least as often as it is present.
    The slices where it has a majority must therefore contain it on at least `2 * least - n_pages` pages.
    Few windows pass this filter, and a second pass counts those candidates exactly across all pages.
    """

    def filter_by_page_count(counts: DataFrame, min_pages_expr: str) -> DataFrame:
        totals = counts.groupBy("host", "window").agg(F.sum("pages").alias("pages"))
        return stored(
            totals.join(hosts, "host")
            .filter(f"pages >= {min_pages_expr}")
            .select("host", "window"),
            "windows",
        )

    def match_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, streams in iter_page_chunks(batches):
            pairs = zip(
                iter_page_windows(streams, window_size),
                chunk["candidates"],
                strict=True,
            )
            matched_hashes = [
                np.unique(windows.hashes[windows.among(candidate_hashes)])
                for windows, candidate_hashes in pairs
            ]
            yield pa.record_batch(
                {
                    "host": chunk["host"],
                    "found": pa.array(matched_hashes, pa.list_(pa.int64())),
                }
            )

    candidates = filter_by_page_count(
        _count_windows_per_slice(pages, window_size, pages_per_slice, above_share=0.5),
        "2 * least - n_pages",
    )
    pages_with_candidates = with_windows(
        pages.select("host", "bytes", "parts"), candidates, "candidates"
    )
    matches = pages_with_candidates.filter("size(candidates) > 0").mapInArrow(
        match_candidates, "host long, found array<long>"
    )
    return filter_by_page_count(
        matches.selectExpr("host", "explode(found) AS window", "1 AS pages"), "least"
    )


def with_windows(pages: DataFrame, windows: DataFrame, output_column: str) -> DataFrame:
    """Add `output_column` to each page, holding a sorted array of its host's materialized `windows`."""
    windows_by_host = windows.groupBy("host").agg(
        F.sort_array(F.collect_list("window")).alias(output_column)
    )
    windows_by_host = (
        F.broadcast(windows_by_host)
        if windows.count() <= MAX_BROADCAST_ROWS
        else stored(windows_by_host, "window-lists")
    )
    return pages.join(windows_by_host, "host", "left").withColumn(
        output_column, array_or_empty(output_column)
    )


def _count_windows_per_slice(
    pages: DataFrame, window_size: int, pages_per_slice: int, above_share: float
) -> DataFrame:
    """Return each window on more than `above_share` of a slice's pages, with its page count and one page's `row`."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, streams in iter_page_chunks(batches):
            hosts = chunk["host"].to_numpy()
            row_ids = chunk["row"].to_numpy()
            for host_start, host_stop in pairwise(find_run_bounds(hosts).tolist()):
                for slice_start in range(host_start, host_stop, pages_per_slice):
                    slice_streams = streams[
                        slice_start : min(slice_start + pages_per_slice, host_stop)
                    ]
                    hashes, counts, page_indices = _count_distinct_windows(
                        slice_streams, window_size
                    )
                    mask = counts > above_share * len(slice_streams)
                    page_indices = slice_start + page_indices[mask]
                    yield pa.record_batch(
                        {
                            "host": hosts[page_indices],
                            "window": hashes[mask],
                            "pages": counts[mask],
                            "row": row_ids[page_indices],
                        }
                    )

    sorted_pages = pages.select("host", "row", "bytes", "parts").sortWithinPartitions(
        "host"
    )
    return sorted_pages.mapInArrow(
        count_batches, "host long, window long, pages long, row long"
    )


def _count_distinct_windows(
    streams: list[list[bytes]], window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and page count of each distinct window in a slice, and the index of one page containing it."""
    tokens = split_words(list(chain.from_iterable(streams)))
    page_bounds = tokens.bounds[lengths_to_bounds(map(len, streams))]
    page_indices = np.repeat(np.arange(len(streams)), np.diff(page_bounds))
    within_page = (
        np.arange(len(page_indices)) + window_size <= page_bounds[1:][page_indices]
    )
    starts, substring_ids = find_repeated_substrings(tokens.codes, window_size)
    starts, substring_ids = (
        starts[within_page[starts]],
        substring_ids[within_page[starts]],
    )
    substring_page_pairs, occurrence_indices = np.unique(
        substring_ids * len(streams) + page_indices[starts], return_index=True
    )
    _, first_pair_indices, page_counts = np.unique(
        substring_page_pairs // len(streams), return_index=True, return_counts=True
    )

    # Assign each repeated window's page count to a single occurrence, so it is emitted only once.
    counts = within_page.astype(np.int64)
    counts[starts] = 0
    counts[starts[occurrence_indices[first_pair_indices]]] = page_counts
    positions = np.flatnonzero(counts)
    return (
        rolling_hashes(tokens.hashes(), window_size).view(np.int64)[positions],
        counts[positions],
        page_indices[positions],
    )
