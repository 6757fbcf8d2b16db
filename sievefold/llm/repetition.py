"""Repetition quality filters, based on the fraction of a text covered by duplicate word n-grams and lines.

The metrics follow Rae et al. (2021). Each task hashes the n-grams of a batch of texts at once,
extending them one word at a time. An n-gram can only repeat if its first n - 1 words do, so the
candidate positions are pruned at each length.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import and_
from types import MappingProxyType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievefold.functions.columns import column
from sievefold.llm.rows import text_as_bytes, get_column_type
from sievefold.llm.winnowing import HASH_BASE, mix_bits
from sievefold.llm.words import Words, iter_text_slices, split_words, segment_sum

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
# Maximum fraction of a text's word characters covered by duplicate n-grams, keyed by n.
# Counting first occurrences at most doubles the fraction, so n = 5 and n = 10 use twice the published thresholds.
MAX_GRAM_COVERAGE = MappingProxyType({2: 0.7, 3: 0.6, 5: 0.3, 10: 0.2})
MAX_LINE_COVERAGE = 0.2
METRICS_BATCH_BYTES = 512 << 10
# Whitespace and UTF-8 continuation bytes. Removing them leaves one byte per word character.
NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


def measure_repetition(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    lengths: Sequence[int] = tuple(MAX_GRAM_COVERAGE),
) -> DataFrame:
    """Return each document's `id` and repetition metrics. Words are split on ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line; `dup_line_chars`: their word characters.
    - `n_repeat_words`: words covered by 8-grams that occur more than once, including the first occurrence.
    - `dup_<n>gram_chars` for each n in `lengths`: word characters covered by duplicate n-grams, counted likewise.

    All metrics are zero for a null or empty text. Rows are processed independently, so duplicate
    rows and null ids do not affect the metrics. Empty input produces an empty result.
    """
    if min(lengths, default=1) < 1:
        raise ValueError("an n-gram must have at least one word")
    texts_df = documents.select(column(id).alias("id"), text_as_bytes(text))
    lengths = sorted(set(lengths))

    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, METRICS_BATCH_BYTES):
            yield pa.record_batch(
                {"id": batch["id"], **_compute_metrics(texts, lengths)}
            )

    metrics_schema = ", ".join(
        f"{name} long" for name in _compute_metrics([b""], lengths)
    )
    return texts_df.mapInArrow(
        measure_batches, f"id {get_column_type(texts_df, 'id')}, {metrics_schema}"
    ).withColumnRenamed("id", id)


def apply_repetition_rules(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    max_gram_coverage: Mapping[int, float] = MAX_GRAM_COVERAGE,
    max_line_coverage: float = MAX_LINE_COVERAGE,
) -> DataFrame:
    """Return the `measure_repetition` metrics with `base_failed` and `kept` flags.

    `base_failed` flags texts with fewer than 20 words, including null and empty ones, and texts with over
    30% of their words in duplicate 8-grams. `kept` flags the remaining texts whose duplicate n-grams and
    lines cover at most the given fractions of their word characters. These thresholds are inclusive.
    """

    def is_within_threshold(col_name: str, max_fraction: float) -> Column:
        return F.col(col_name) <= max_fraction * F.col("word_chars")

    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    ngram_checks = [
        is_within_threshold(f"dup_{length}gram_chars", max_fraction)
        for length, max_fraction in max_gram_coverage.items()
    ]
    passes_filters = reduce(
        and_,
        ngram_checks,
        ~base_failed & is_within_threshold("dup_line_chars", max_line_coverage),
    )
    metrics_df = measure_repetition(documents, id, text, list(max_gram_coverage))
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_filters})


def _compute_metrics(
    texts: list[bytes], lengths: Sequence[int]
) -> dict[str, np.ndarray]:
    words = split_words(texts)
    vocab_strings = words.vocabulary.view(pa.large_string())
    char_counts = pc.utf8_length(vocab_strings).to_numpy()[words.codes]
    symbol_counts = pc.count_substring_regex(
        words.vocabulary, SYMBOL_PATTERN
    ).to_numpy()[words.codes]
    dup_line_counts, dup_line_chars = np.array(
        [_count_duplicate_lines(text) for text in texts], np.int64
    ).T.copy()
    dup_masks = dict(_flag_duplicate_ngram_words(words, {*lengths, REPEAT_WINDOW}))
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": segment_sum(char_counts, words.bounds),
        "n_symbols": segment_sum(symbol_counts, words.bounds),
        "n_dup_lines": dup_line_counts,
        "n_repeat_words": segment_sum(dup_masks[REPEAT_WINDOW], words.bounds),
        "dup_line_chars": dup_line_chars,
    } | {
        f"dup_{length}gram_chars": segment_sum(
            char_counts * dup_masks[length], words.bounds
        )
        for length in lengths
    }


def _flag_duplicate_ngram_words(
    words: Words, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with a mask of the words covered by n-grams that repeat within the same text."""
    word_hashes = mix_bits(mix_bits(words.codes.astype(np.uint64) + np.uint64(1)))
    doc_indices = words.owners()
    starts = np.arange(len(word_hashes))
    doc_ends = words.bounds[1:][doc_indices]
    # Seed each hash with its document index so that n-grams do not match across documents.
    ngram_hashes = mix_bits(mix_bits(~doc_indices.astype(np.uint64)))
    for length in range(1, max(lengths) + 1):
        in_bounds = starts + length <= doc_ends[starts]
        starts = starts[in_bounds]
        ngram_hashes = (
            ngram_hashes[in_bounds] * np.uint64(HASH_BASE)
            + word_hashes[starts + length - 1]
        )
        is_duplicate = _flag_duplicates(ngram_hashes)
        starts = starts[is_duplicate]
        ngram_hashes = ngram_hashes[is_duplicate]
        if length in lengths:
            dup_mask = np.zeros(len(word_hashes), bool)
            for offset in range(length):
                dup_mask[starts + offset] = True
            yield length, dup_mask


def _flag_duplicates(hashes: np.ndarray) -> np.ndarray:
    order = hashes.argsort()
    adjacent_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order[adjacent_matches]] = is_duplicate[
        order[adjacent_matches + 1]
    ] = True
    return is_duplicate


def _count_duplicate_lines(text: bytes) -> tuple[int, int]:
    """Return the number of non-blank lines that duplicate an earlier line, and their total word characters."""
    seen, char_counts = set(), []
    for line in text.split(b"\n"):
        if line in seen and line.strip():
            char_counts.append(len(line.translate(None, NON_WORD_BYTES)))
        seen.add(line)
    return len(char_counts), sum(char_counts)
