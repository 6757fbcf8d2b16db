"""Executor-side rolling hashes and winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window is the minimum hash of its n-grams. It depends only on the window's
content, so two texts that share a window are guaranteed to select the same fingerprint for it.
"""

from typing import NamedTuple

import numpy as np

from sievefold.llm.words import ranges

# Odd 64-bit multipliers with well-mixed bits.
HASH_BASE = 0x9E3779B97F4A7C15
MIX_MULTIPLIER = 0xD6E8FEB86659FD93


class FingerprintRuns(NamedTuple):
    """Runs of consecutive windows sharing a fingerprint, each covering `length` symbols from offset `first` in `text`.

    `recurs` indicates whether the selected n-gram occurs again within the run, which is a necessary
    condition for two of the run's windows to be equal.
    """

    text: np.ndarray
    first: np.ndarray
    length: np.ndarray
    fingerprint: np.ndarray
    recurs: np.ndarray


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values. The mapping is bijective, so it adds no collisions."""
    mixed = values * np.uint64(MIX_MULTIPLIER)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def rolling_hashes(values: np.ndarray, length: int, stride: int = 1) -> np.ndarray:
    """Compute the polynomial hash of `length` values, `stride` apart, at every valid start position."""
    if length == 1:
        return values
    prefix_length = length - 1 if length % 2 else length // 2
    prefix_hashes = rolling_hashes(values, prefix_length, stride)
    suffix_hashes = (values if length % 2 else prefix_hashes)[prefix_length * stride :]
    hashes = prefix_hashes[: len(suffix_hashes)] * np.uint64(
        pow(HASH_BASE, length - prefix_length, 1 << 64)
    )
    hashes += suffix_hashes
    return hashes


def byte_gram_hashes(data: bytes, ngram_size: int) -> np.ndarray:
    """Hash every sequence of `ngram_size` consecutive bytes, reading eight bytes at a time."""
    chunk_size = min(ngram_size, 8)
    chunks = np.ndarray(
        max(len(data) - chunk_size + 1, 0), "<u8", data + bytes(8), strides=(1,)
    )
    chunk_hashes = mix_bits(chunks & np.uint64((1 << 8 * chunk_size) - 1))
    hashes = rolling_hashes(chunk_hashes, ngram_size // chunk_size, chunk_size)
    if ngram_size % chunk_size == 0:
        return hashes
    tail_hashes = chunk_hashes[ngram_size - chunk_size :]
    return hashes[: len(tail_hashes)] * np.uint64(HASH_BASE) + tail_hashes


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def winnow(
    ngram_hashes: np.ndarray, bounds: np.ndarray, ngram_size: int, window_size: int
) -> FingerprintRuns:
    """Fingerprint every window of `window_size` symbols in concatenated texts delimited by `bounds`.

    Each window within a text belongs to exactly one run. The number of windows in a run is capped
    at the number of n-grams per window, even for periodic text.
    """
    ngrams_per_window = window_size - ngram_size + 1
    minima = sliding_window_min(ngram_hashes, ngrams_per_window)
    eligible_texts = np.flatnonzero(np.diff(bounds) >= window_size)
    is_boundary = np.zeros(len(minima) + 1, bool)
    is_boundary[1:-1] = minima[1:] != minima[:-1]
    is_boundary[bounds[eligible_texts]] = is_boundary[
        bounds[eligible_texts + 1] - window_size + 1
    ] = True
    run_bounds = np.flatnonzero(is_boundary)
    starts, stops = run_bounds[:-1], run_bounds[1:]
    text_indices = np.searchsorted(bounds, starts, "right") - 1

    num_chunks = np.where(
        starts + window_size <= bounds[text_indices + 1],
        -((starts - stops) // ngrams_per_window),
        0,
    )
    text_indices = np.repeat(text_indices, num_chunks)
    starts = np.repeat(starts, num_chunks) + ngrams_per_window * ranges(
        np.zeros_like(num_chunks), num_chunks
    )
    stops = np.minimum(np.repeat(stops, num_chunks), starts + ngrams_per_window)

    windows_ending_in_min = np.flatnonzero(
        ngram_hashes[ngrams_per_window - 1 :] == minima
    )
    recurs = np.searchsorted(windows_ending_in_min, stops) > np.searchsorted(
        windows_ending_in_min, starts, "right"
    )
    return FingerprintRuns(
        text_indices,
        starts - bounds[text_indices],
        stops - starts + window_size - 1,
        minima[starts].view(np.int64),
        recurs,
    )
