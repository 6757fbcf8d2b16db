"""Benchmark decontamination: detect benchmark passages in training documents using winnowing.

Documents and benchmark items are fingerprinted with the minimum word n-gram hash in each sliding
window. The two sides are joined on fingerprint, each candidate is expanded to the windows that
selected it, and those windows are compared word for word. Winnowing guarantees no false negatives,
and the exact comparison no false positives. Overlapping windows are then merged into maximal spans.

The corpus is scanned once and its text is never shuffled: a bounded-size Bloom filter of benchmark
fingerprints discards nearly all other fingerprints before the join. A benchmark too large for
the filter only increases the size of the join.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievefold.llm.rows import (
    text_as_bytes,
    merge_spans,
    array_or_empty,
    row_key,
    collect_spans,
    get_column_type,
    without,
)
from sievefold.llm.winnowing import FingerprintRuns, rolling_hashes, winnow
from sievefold.llm.words import (
    Words,
    lengths_to_bounds,
    ranges,
    iter_text_slices,
    split_words,
)
from sievefold.session import stored

WINDOW = 10
BITS_PER_FINGERPRINT = 4096
MAX_SIEVE_BITS = 1 << 28
# Lowercases A-Z, keeps digits and non-ASCII bytes, and replaces punctuation and control bytes with spaces.
WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Return each document's `id`, `n_words`, word `spans` that match the benchmark, and matching `item_ids`.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A match is
    `window` consecutive words of an item, or the whole item if it is shorter. Spans are maximal,
    half-open ranges of zero-based word offsets; item ids are distinct and sorted.

    Documents and items whose text is null or contains no words never match. Duplicate documents
    each get a row, and duplicate items count once. An item with a null id contributes spans but
    is omitted from `item_ids`. If the benchmark is empty, no document is contaminated.
    """
    word_counts, matches = _find_matches(
        documents, benchmark, id, text, item_id, item_text, window
    )
    overlaps = merge_spans(
        matches.groupBy("key").agg(
            collect_spans(), F.sort_array(F.collect_set("item")).alias("item_ids")
        )
    )
    return word_counts.join(overlaps, "key", "left").select(
        F.col("key.id").alias(id),
        "n_words",
        array_or_empty("spans"),
        array_or_empty("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Return the documents that have no benchmark matches, as defined by `find_contamination`."""
    _, matches = _find_matches(
        documents, benchmark, id, text, item_id, item_text, window
    )
    return without(documents, matches, id, text)


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    id: str,
    text: str,
    item_id: str,
    item_text: str,
    window: int,
) -> tuple[DataFrame, DataFrame]:
    """Return per-document word counts, and the `item`, `start` and `stop` of each matching window."""
    if window < 1:
        raise ValueError("a window must have at least one word")
    items = benchmark.select(row_key(item_id, item_text), text_as_bytes(item_text))
    item_fingerprints = _compute_fingerprints(items, range(1, window + 1)).select(
        "key", "n_words", F.inline("prints")
    )
    item_fingerprints = stored(
        item_fingerprints.filter(F.col("window") == F.least("n_words", F.lit(window))),
        "benchmark-fingerprints",
    )
    counts_by_window = dict(item_fingerprints.groupBy("window").count().collect())

    texts = documents.select(row_key(id, text), text_as_bytes(text))
    bloom_filter = _build_bloom_filter(
        item_fingerprints, sum(counts_by_window.values())
    )
    doc_fingerprints = stored(
        _compute_fingerprints(
            texts, sorted(counts_by_window) or [window], bloom_filter
        ),
        "fingerprints",
    )
    candidates = doc_fingerprints.select("key", F.inline("prints")).join(
        item_fingerprints, "fingerprint", "left_semi"
    )
    item_windows = (
        _expand_to_windows(item_fingerprints)
        .select("fingerprint", "words", F.col("key.id").alias("item"))
        .distinct()
    )
    # Spark can split a skewed join (a very common passage) against a materialized table, but not an aggregation.
    matches = _expand_to_windows(candidates).join(
        stored(item_windows, "benchmark-windows"), ["fingerprint", "words"]
    )
    return doc_fingerprints.select("key", "n_words"), matches


def _expand_to_windows(prints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window that selected it."""
    offsets = F.explode(F.sequence(F.lit(0), F.size("context") - F.col("window")))
    return (
        prints.withColumn("context", F.split("context", " "))
        .withColumn("shift", offsets)
        .selectExpr(
            "key",
            "fingerprint",
            "first + shift AS start",
            "first + shift + window AS stop",
            "array_join(slice(context, shift + 1, window), ' ') AS words",
        )
    )


def _build_bloom_filter(item_fingerprints: DataFrame, n_fingerprints: int) -> Broadcast:
    """Build and broadcast a single-hash Bloom filter, indexed by the low bits of each fingerprint."""
    n_bits = min(MAX_SIEVE_BITS, BITS_PER_FINGERPRINT << n_fingerprints.bit_length())
    cells = (
        item_fingerprints.groupBy(
            F.expr(f"shiftright(fingerprint & {n_bits - 1}, 6)").alias("cell")
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return item_fingerprints.sparkSession.sparkContext.broadcast(bitset)


def _compute_fingerprints(
    texts: DataFrame, window_sizes: Sequence[int], bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Compute each text's `n_words` and its fingerprints (`prints`) for each window size, with their context words."""

    def select_runs(words: Words, hashes: np.ndarray, window: int) -> FingerprintRuns:
        ngram_size = window - window // 3
        runs = winnow(
            rolling_hashes(hashes, ngram_size), words.bounds, ngram_size, window
        )
        if bloom_filter is None:
            return runs
        cells = bloom_filter.value[
            (runs.fingerprint >> 6) & (len(bloom_filter.value) - 1)
        ]
        hit_indices = np.flatnonzero((cells >> (runs.fingerprint & 63)) & 1)
        return FingerprintRuns(*(values[hit_indices] for values in runs))

    def build_fingerprint_array(words: Words) -> pa.Array:
        hashes = words.hashes()
        runs_by_window = [select_runs(words, hashes, window) for window in window_sizes]
        runs = FingerprintRuns(*map(np.concatenate, zip(*runs_by_window, strict=True)))
        positions = ranges(words.bounds[runs.text] + runs.first, runs.length)
        context_words = words.vocabulary.take(words.codes[positions]).cast(pa.binary())
        context = pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_bounds(runs.length), context_words),
            b" ",
        )
        window = np.repeat(
            np.int32(window_sizes),
            [len(window_runs.text) for window_runs in runs_by_window],
        )
        records = pa.StructArray.from_arrays(
            [window, runs.fingerprint, runs.first, context.view(pa.string())],
            ["window", "fingerprint", "first", "context"],
        )
        counts_per_text = np.bincount(runs.text, minlength=len(words.bounds) - 1)
        return pa.ListArray.from_arrays(
            lengths_to_bounds(counts_per_text),
            records.take(runs.text.argsort(kind="stable")),
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, raw_texts in iter_text_slices(batches):
            words = split_words(
                [text.translate(WORD_TRANSLATION_TABLE) for text in raw_texts]
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_words": np.diff(words.bounds),
                    "prints": build_fingerprint_array(words),
                }
            )

    columns_ddl = "n_words long, prints array<struct<window int, fingerprint long, first long, context string>>"
    return texts.mapInArrow(
        fingerprint_batches, f"key {get_column_type(texts, 'key')}, {columns_ddl}"
    )
