"""Exact substring deduplication: remove long repeated byte strings from a corpus using sharded suffix arrays.

A suffix array of the whole corpus would not fit on one machine, and arbitrary sharding would miss
repeats across shards. The text is therefore partitioned by content:

1. Winnowing assigns each window an *anchor* that depends only on the window's bytes. Consecutive
   windows with the same anchor form an *excerpt*, so identical windows always fall in excerpts
   with the same anchor.
2. Anchors that occur only once in the corpus cannot be part of a repeat and are filtered out. The
   remaining excerpts are deduplicated and counted, so a million copies of a passage become one
   weighted excerpt.
3. Excerpts are hash-partitioned into shards by anchor. Each shard builds a suffix array by induced
   sorting, along with its longest common prefix (LCP) array. A window is repeated if the total
   weight of its suffix array interval exceeds one.
4. Skewed anchors, whose distinct excerpts exceed the shard size (for example, an anchor inside a
   very common line), are split by recursively processing their excerpts with longer anchors.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievefold.functions.columns import quoted
from sievefold.llm.rows import (
    text_as_bytes,
    group_by_shard,
    to_keyed_rows,
    merge_spans,
    array_or_empty,
    row_key,
    collect_spans,
    get_column_type,
)
from sievefold.llm.suffix_arrays import find_repeated_substrings
from sievefold.llm.winnowing import byte_gram_hashes, winnow
from sievefold.llm.words import as_list, lengths_to_bounds, iter_text_slices
from sievefold.session import stored

WINDOW = 200
SHARD_BYTES = 1 << 20
# Hashing is fastest when its arrays fit in the CPU cache.
HASH_BATCH_BYTES = 256 << 10
EXCERPT_KEY_COLUMNS = ["anchor", "digest"]


def remove_repeats(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of `window` UTF-8 bytes that occurs more than once.

    Occurrences may be in the same document and may overlap, but never cross document boundaries.
    All occurrences are removed, including the first. Returns `id`, `n_bytes`, the removed `spans`
    (maximal half-open byte ranges) and the `kept` bytes.

    Nothing is removed from null texts, empty texts or other texts shorter than `window`. Duplicate
    rows count as repeats of each other, so their entire text is removed if it is long enough. Rows
    that share an id, including a null id, are each evaluated on their own text. Empty input
    produces an empty result.
    """
    spans_df = find_repeated_spans(documents, id, text, window, shard_bytes)
    joined_df = documents.select(row_key(id, text), text_as_bytes(text)).join(
        spans_df, "key", "left"
    )

    @F.arrow_udf("binary")
    def remove_spans(data: pa.Array, removed_spans: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _iter_retained_segments(data, removed_spans)), pa.binary()
        )

    return joined_df.select(
        F.col("key.id").alias(id),
        F.length("data").cast("long").alias("n_bytes"),
        array_or_empty("spans"),
        remove_spans("data", F.coalesce("spans", F.array())).alias("kept"),
    )


def drop_repeated_passages(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    length: str = "n_chars",
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the spans found by `remove_repeats` from each text and update the `length` column if present.

    Multi-byte characters split by a span boundary are also removed. Documents left empty or with
    only whitespace after removal are dropped. Documents without repeats, including null and empty
    ones, are returned unchanged.
    """
    spans_df = find_repeated_spans(documents, id, text, window, shard_bytes)

    @F.arrow_udf("string")
    def get_remaining_text(data: pa.Array, removed_spans: pa.Array) -> pa.Array:
        texts = (
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in _iter_retained_segments(data, removed_spans)
        )
        return pa.array((text if text.strip() else None for text in texts), pa.string())

    original_text = F.col("row")[text].cast("string")
    is_unchanged = F.col("spans").isNull()
    # Send only texts that change to Python. The UDF is marked nondeterministic so that Spark does not
    # duplicate it into the filter and evaluate it twice.
    udf_input = F.when(is_unchanged, F.lit(b"")).otherwise(original_text.cast("binary"))
    updated_row = F.col("row").withField(
        quoted(text), F.coalesce("rest", original_text)
    )
    if length in documents.columns:
        updated_row = updated_row.withField(
            quoted(length), F.coalesce(F.length("rest"), F.col("row")[length])
        )
    return (
        to_keyed_rows(documents, id, text)
        .join(spans_df, "key", "left")
        .withColumn(
            "rest",
            get_remaining_text.asNondeterministic()(
                udf_input, F.coalesce("spans", F.array())
            ),
        )
        .filter(is_unchanged | F.col("rest").isNotNull())
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def find_repeated_spans(
    documents: DataFrame, id: str, text: str, window: int, shard_bytes: int
) -> DataFrame:
    """Return the `key` of each document that has repeats, and the merged byte `spans` covering them."""
    if window < 2:
        raise ValueError("a window must have at least two bytes")
    texts = documents.select(
        row_key(id, text), text_as_bytes(text), F.lit(1).cast("long").alias("copies")
    )
    ngram_sizes = sorted({max(window // 3, 1), window - window // 12, window})
    return merge_spans(
        _find_repeats(texts, ngram_sizes, window, shard_bytes)
        .groupBy("key")
        .agg(collect_spans())
    )


def _find_repeats(
    texts: DataFrame, ngram_sizes: Sequence[int], window: int, shard_bytes: int
) -> DataFrame:
    """Return (`key`, `start`, `stop`) rows covering all repeats, counting each text `copies` times."""
    excerpts_df = stored(_extract_excerpts(texts, ngram_sizes[0], window), "excerpts")
    occurrence_count = F.sum(F.col("copies") + F.col("recurs").cast("long"))
    # Materialise first: Spark can split a skewed join on a hot anchor against a stored table, but not an aggregation.
    repeated_anchors_df = stored(
        excerpts_df.groupBy("anchor")
        .agg(occurrence_count.alias("n"))
        .filter("n > 1")
        .drop("n"),
        "anchors",
    )
    candidates_df = stored(
        excerpts_df.join(repeated_anchors_df, "anchor", "left_semi"), "candidates"
    )
    distinct_df = stored(
        _deduplicate_excerpts(candidates_df, texts), "distinct-excerpts"
    )

    anchor_sizes_df = distinct_df.groupBy("anchor").agg(F.sum("length").alias("bytes"))
    total_bytes, max_anchor_bytes = (
        anchor_sizes_df.agg(F.sum("bytes"), F.max("bytes")).fillna(0).first()
    )
    num_shards = max(1, math.ceil(total_bytes / shard_bytes))
    # An anchor as long as the window has only one distinct excerpt, so the recursion stops there.
    if max_anchor_bytes <= shard_bytes or len(ngram_sizes) == 1:
        excerpt_spans_df = _search_shards(distinct_df, window, num_shards)
    else:
        skewed_anchors_df = stored(
            anchor_sizes_df.filter(F.col("bytes") > shard_bytes), "crowded-anchors"
        )
        skewed_excerpts_df = distinct_df.join(
            skewed_anchors_df, "anchor", "left_semi"
        ).select(F.struct(*EXCERPT_KEY_COLUMNS).alias("key"), "data", "copies")
        excerpt_spans_df = _search_shards(
            distinct_df.join(skewed_anchors_df, "anchor", "left_anti"),
            window,
            num_shards,
        ).unionByName(
            _find_repeats(
                skewed_excerpts_df, ngram_sizes[1:], window, shard_bytes
            ).select("key.*", "start", "stop")
        )
    repeats_df = candidates_df.join(excerpt_spans_df, EXCERPT_KEY_COLUMNS).selectExpr(
        "key", "first + start AS start", "first + stop AS stop"
    )
    return stored(repeats_df, "repeats")


def _extract_excerpts(texts: DataFrame, ngram_size: int, window: int) -> DataFrame:
    """Return one row per excerpt with its position, anchor and content digest."""

    def build_excerpt_batch(
        batch: pa.RecordBatch, data: bytes, bounds: np.ndarray
    ) -> pa.RecordBatch:
        clipped_bounds = bounds.clip(0, len(data))
        excerpts = winnow(
            byte_gram_hashes(data, ngram_size), clipped_bounds, ngram_size, window
        )
        starts = clipped_bounds[excerpts.text] + excerpts.first
        excerpt_bytes = map(
            data.__getitem__,
            map(slice, starts.tolist(), (starts + excerpts.length).tolist()),
        )
        return pa.record_batch(
            {
                "key": batch["key"].take(excerpts.text),
                "copies": batch["copies"].take(excerpts.text),
                "first": (starts - bounds[excerpts.text]).astype(np.int32),
                "length": excerpts.length.astype(np.int32),
                "anchor": excerpts.fingerprint,
                "digest": np.fromiter(
                    map(xxhash.xxh3_64_intdigest, excerpt_bytes), np.uint64
                ).view(np.int64),
                "recurs": excerpts.recurs,
            }
        )

    def winnow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data in iter_text_slices(batches):
            buffer = b"".join(data)
            bounds = lengths_to_bounds(map(len, data))
            for start in range(0, len(buffer), HASH_BATCH_BYTES):
                yield build_excerpt_batch(
                    batch,
                    buffer[start : start + HASH_BATCH_BYTES + window - 1],
                    bounds - start,
                )

    excerpt_schema = (
        "copies long, first int, length int, anchor long, digest long, recurs boolean"
    )
    return texts.mapInArrow(
        winnow_batches, f"key {get_column_type(texts, 'key')}, {excerpt_schema}"
    )


def _deduplicate_excerpts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct excerpt, with its total `copies` and the `data` of its first occurrence."""
    excerpts_by_key_df = (
        candidates.groupBy(*EXCERPT_KEY_COLUMNS)
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("key", "first", "length")).alias("source"),
        )
        .groupBy("source.key")
        .agg(
            F.collect_list(
                F.struct(
                    *EXCERPT_KEY_COLUMNS, "copies", "source.length", "source.first"
                )
            ).alias("wanted")
        )
    )

    def slice_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data in iter_text_slices(batches):
            excerpts = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            locations = (
                batch["wanted"].value_parent_indices(),
                excerpts["first"],
                excerpts["length"],
            )
            excerpt_bytes = [
                data[row][start : start + length]
                for row, start, length in zip(*map(as_list, locations))
            ]
            yield excerpts.drop_columns("first").append_column(
                "data", pa.array(excerpt_bytes, pa.binary())
            )

    sources_df = (
        texts.select("key", "data")
        .dropDuplicates(["key"])
        .join(excerpts_by_key_df, "key")
        .select("data", "wanted")
    )
    return sources_df.mapInArrow(
        slice_excerpts, "anchor long, digest long, copies long, length int, data binary"
    )


def _search_shards(excerpts: DataFrame, window: int, shards: int) -> DataFrame:
    """Return the byte spans of each excerpt that are covered by repeated windows."""

    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        data = as_list(shard["data"].combine_chunks())
        bounds = lengths_to_bounds(map(len, data))
        repeat_starts, interval_ids = find_repeated_substrings(
            np.frombuffer(b"".join(data), np.uint8), window
        )

        excerpt_indices = np.repeat(
            np.arange(len(data), dtype=np.int32), np.diff(bounds)
        )
        is_in_bounds = np.arange(bounds[-1]) + window <= bounds[1:][excerpt_indices]
        weights = (
            np.minimum(shard["copies"].to_numpy(), 2).astype(np.int32)[excerpt_indices]
            * is_in_bounds
        )
        weights[repeat_starts] = np.bincount(interval_ids, weights[repeat_starts])[
            interval_ids
        ]

        run_edges = np.flatnonzero(
            np.diff(is_in_bounds & (weights > 1), prepend=False, append=False)
        )
        span_starts = run_edges[::2]
        span_stops = run_edges[1::2] + window - 1
        row_indices = excerpt_indices[span_starts]
        spans = {
            "start": (span_starts - bounds[row_indices]).astype(np.int32),
            "stop": (span_stops - bounds[row_indices]).astype(np.int32),
        }
        return pa.table(
            {name: shard[name].take(row_indices) for name in EXCERPT_KEY_COLUMNS}
            | spans
        )

    grouped_excerpts = group_by_shard(excerpts, F.xxhash64("anchor"), shards)
    return grouped_excerpts.applyInArrow(
        find_shard_repeats, "anchor long, digest long, start int, stop int"
    )


def _iter_retained_segments(
    data: pa.Array, removed_spans: pa.Array
) -> Iterator[list[bytes]]:
    """Yield, for each text, the byte segments outside its removed spans."""
    for text, spans in zip(data, removed_spans.to_pylist(), strict=True):
        text_bytes = text.as_py()
        offsets = [
            0,
            *(span[field] for span in spans for field in ("start", "stop")),
            len(text_bytes),
        ]
        yield [
            text_bytes[start:stop]
            for start, stop in zip(offsets[::2], offsets[1::2], strict=True)
        ]
