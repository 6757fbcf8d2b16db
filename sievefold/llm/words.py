"""Executor-side helpers for tokenizing Arrow batches of text into words."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sievefold.arrays import find_run_bounds

SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """Dictionary-encoded words: `codes[bounds[i]:bounds[i + 1]]` are the `vocabulary` indices for text i."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        vocabulary_hashes = map(xxhash.xxh3_64_intdigest, self.distinct())
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[
            self.codes
        ]

    def distinct(self) -> list[bytes]:
        """Return the vocabulary as a list."""
        return as_list(self.vocabulary)


def as_list(values: pa.Array) -> list:
    """Convert a binary or string Arrow array to a list without creating an Arrow scalar per value."""
    return values.to_numpy(zero_copy_only=False).tolist()


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches on row boundaries into slices of about `slice_bytes` of `data`, yielding each with its texts."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["data"]).to_numpy())
        for start, stop in pairwise(
            find_run_bounds(end_offsets // slice_bytes).tolist()
        ):
            batch_slice = batch.slice(start, stop - start)
            yield batch_slice, as_list(batch_slice["data"])
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()


def split_words(texts: Sequence[bytes]) -> Words:
    """Split texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(
        pa.array(texts, pa.large_binary()).view(pa.large_string())
    )
    encoded = tokens.values.view(pa.large_binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    bounds = tokens.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces empty tokens.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, b"").as_py())
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        bounds - np.searchsorted(empty_indices, bounds),
    )


def lengths_to_bounds(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the total length."""
    sizes = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment delimited by `bounds`."""
    return np.diff(lengths_to_bounds(values)[bounds])
