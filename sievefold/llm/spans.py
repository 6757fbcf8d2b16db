"""Split texts into short spans for string kernel comparison, normalising simple obfuscations.

A span is a lowercased word with punctuation removed, so "I.d.i.o.t!" becomes "idiot". The
punctuation-separated parts of a word, as in "you,idiot", are also spans. Runs of three or more
single characters, as in "i d i o t", are joined into an additional word. Long words are split into
overlapping spans that cover the whole word.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sievefold.llm.words import Words, as_list, lengths_to_bounds, ranges, split_words

MAX_SPAN_BYTES = 20
LONG_WORD_STRIDE = 6
MIN_SPELLED_OUT_CHARS = 3
SEPARATOR_PATTERN = re.compile(r"[\W_]+")


class Spans(NamedTuple):
    """Dictionary-encoded spans of a batch of texts: `codes[bounds[i]:bounds[i + 1]]` indexes `distinct` for text i."""

    distinct: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray

    def maxima(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum span value for each text, or -inf for a text with no spans."""
        return segment_max(values[self.codes], self.bounds)


def segment_max(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the maximum of each segment between consecutive bounds, or -inf for an empty segment."""
    max_values = np.maximum.reduceat(np.append(values, -np.inf), bounds[:-1])
    return np.where(np.diff(bounds) > 0, max_values, -np.inf)


def find_spans(texts: Sequence[bytes]) -> Spans:
    """Extract the normalised spans of each text."""
    words = split_words([text.decode(errors="replace").encode() for text in texts])
    trimmed = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary.view(pa.large_string())), ".,;:!?"
    ).dictionary_encode()
    normalised = Words(
        trimmed.dictionary, trimmed.indices.to_numpy()[words.codes], words.bounds
    )
    normalised = _with_spelled_out_words(normalised)

    # Fast path: most words are already valid spans, so only the rest are processed one at a time in Python.
    is_short = pc.less_equal(pc.binary_length(normalised.vocabulary), MAX_SPAN_BYTES)
    is_simple = pc.and_(pc.utf8_is_alnum(normalised.vocabulary), is_short).to_numpy(
        zero_copy_only=False
    )
    complex_word_spans = [
        _get_word_spans(word)
        for word in as_list(normalised.vocabulary.filter(~is_simple))
    ]
    span_counts = np.ones(len(is_simple), np.int64)
    span_counts[~is_simple] = [len(word_spans) for word_spans in complex_word_spans]
    span_offsets = np.cumsum(is_simple) - 1
    span_offsets[~is_simple] = (
        is_simple.sum() + lengths_to_bounds(span_counts[~is_simple])[:-1]
    )
    flattened_spans = pa.array(
        [span for word_spans in complex_word_spans for span in word_spans],
        pa.large_binary(),
    )
    spans = pa.concat_arrays(
        [
            normalised.vocabulary.filter(is_simple).view(pa.large_binary()),
            flattened_spans,
        ]
    ).dictionary_encode()

    spans_per_word = span_counts[normalised.codes]
    codes = spans.indices.to_numpy()[
        ranges(span_offsets[normalised.codes], spans_per_word)
    ]
    return Spans(
        as_list(spans.dictionary),
        codes,
        lengths_to_bounds(spans_per_word)[normalised.bounds],
    )


def _with_spelled_out_words(words: Words) -> Words:
    """Join each run of at least `MIN_SPELLED_OUT_CHARS` single characters and insert the word before the run."""
    is_single_char = (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.codes]
    continues_run = (
        is_single_char[:-1] & is_single_char[1:] & (np.diff(words.owners()) == 0)
    )
    run_edges = np.flatnonzero(np.diff(continues_run, prepend=False, append=False))
    starts = run_edges[::2]
    lengths = run_edges[1::2] - run_edges[::2] + 1
    starts = starts[lengths >= MIN_SPELLED_OUT_CHARS]
    lengths = lengths[lengths >= MIN_SPELLED_OUT_CHARS]
    chars = words.vocabulary.take(words.codes[ranges(starts, lengths)])
    runs = pa.LargeListArray.from_arrays(lengths_to_bounds(lengths), chars)
    joined_words = pc.binary_join(runs, pa.scalar("", pa.large_string()))
    return Words(
        pa.concat_arrays([words.vocabulary, joined_words]),
        np.insert(words.codes, starts, len(words.vocabulary) + np.arange(len(starts))),
        words.bounds + np.searchsorted(starts, words.bounds),
    )


def _get_word_spans(word: str) -> list[bytes]:
    parts = [part.encode() for part in SEPARATOR_PATTERN.split(word) if part]
    return [
        variant[start : start + MAX_SPAN_BYTES]
        for variant in dict.fromkeys([b"".join(parts), *parts] if parts else [])
        for start in range(
            0,
            max(len(variant) - MAX_SPAN_BYTES, 0) + LONG_WORD_STRIDE,
            LONG_WORD_STRIDE,
        )
    ]
