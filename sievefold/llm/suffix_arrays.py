"""Build the suffix array and longest common prefix (LCP) array of a single shard.

Suffixes are sorted by induced sorting with SA-IS (Nong, Zhang and Chan, 2009), and the permuted LCP
array follows Kärkkäinen, Manzini and Puglisi (2009). A suffix is S-type if it sorts before the next
suffix and L-type otherwise. A leftmost S-type (LMS) suffix is an S-type suffix preceded by an L-type.
"""

import numpy as np

from sievefold.llm.words import lengths_to_bounds, ranges

EMPTY = -1
# Below this many slots, a Python loop is faster than vectorised array operations.
MIN_VECTORIZED_BATCH = 48


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions, in sorted suffix order, for an array of small non-negative integers."""
    return _sort_suffixes(np.append(symbols.astype(np.int32) + 1, np.int32(0)))[1:]


def build_permuted_lcp(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each text position, the LCP length of its suffix and the preceding suffix in `suffix_array`.

    When both suffixes are preceded by the same symbol, the value is one less than at the previous
    position. Only the remaining (irreducible) pairs are compared directly.
    """
    size = len(symbols)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_irreducible = (predecessors == 0) | (predecessors == size)
    is_irreducible[:1] = True
    is_irreducible[1:] |= symbols[:-1] != symbols[predecessors[1:] - 1]
    irreducible_positions = np.flatnonzero(is_irreducible)
    match_ends = irreducible_positions + _compute_lcp_lengths(
        symbols, irreducible_positions, predecessors[irreducible_positions]
    )
    return np.repeat(
        match_ends.astype(np.int32), np.diff(irreducible_positions, append=size)
    ) - np.arange(size, dtype=np.int32)


def find_repeated_substrings(
    symbols: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and interval id of every occurrence of a repeated substring of `length`.

    Identical substrings form one interval of the suffix array, so the ids ascend from zero.
    """
    suffix_array = build_suffix_array(symbols)
    matches_previous = (build_permuted_lcp(symbols, suffix_array) >= length)[
        suffix_array
    ]
    in_interval = matches_previous.copy()
    in_interval[:-1] |= matches_previous[1:]
    return suffix_array[in_interval], np.cumsum(~matches_previous[in_interval]) - 1


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text terminated by a unique zero sentinel."""
    bucket_sizes = np.bincount(text)
    if bucket_sizes.max() == 1:
        return np.argsort(text).astype(np.int32)
    text = text.astype(np.min_scalar_type(len(bucket_sizes) - 1))
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    substring_order = _induced_sort(
        text,
        bucket_sizes,
        is_s_type,
        lms_positions[_stable_argsort(text[lms_positions])],
    )
    lms_indices = np.empty(len(text), np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_ranks = _rank_lms_substrings(
        text, lms_positions, lms_indices[substring_order[is_lms[substring_order]]]
    )
    return _induced_sort(
        text, bucket_sizes, is_s_type, lms_positions[_sort_suffixes(lms_ranks)]
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. Positions in a run of equal symbols take the type of the run's last position."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the LMS substrings given their sorted order. Identical substrings share a rank."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    differs_from_next = lengths[1:] != lengths[:-1]
    same_length_pairs = np.flatnonzero(~differs_from_next)
    if len(same_length_pairs):
        pair_lengths = lengths[same_length_pairs]
        positions = ranges(starts[same_length_pairs], pair_lengths)
        is_mismatch = (
            text[positions]
            != text[
                positions
                + np.repeat(
                    starts[same_length_pairs + 1] - starts[same_length_pairs],
                    pair_lengths,
                )
            ]
        )
        differs_from_next[
            same_length_pairs[
                np.searchsorted(
                    lengths_to_bounds(pair_lengths),
                    np.flatnonzero(is_mismatch),
                    "right",
                )
                - 1
            ]
        ] = True
    ranks = np.zeros(len(lms_positions), np.int32)
    ranks[order[1:]] = np.cumsum(differs_from_next)
    return ranks


def _induced_sort(
    text: np.ndarray,
    bucket_sizes: np.ndarray,
    is_s_type: np.ndarray,
    sorted_lms: np.ndarray,
) -> np.ndarray:
    """From sorted LMS suffixes, induce L-type suffixes in a forward pass and S-type suffixes in a backward pass."""
    size = len(text)
    bucket_ends = np.cumsum(bucket_sizes)
    # The preceding symbol at each position if the preceding suffix has the type being induced, otherwise zero.
    prev_s_symbols = np.roll(text * is_s_type, 1)
    prev_l_symbols = np.roll(text, 1) - prev_s_symbols
    l_type_counts = np.bincount(prev_l_symbols, minlength=len(bucket_sizes))
    l_type_counts[0] = 0
    sub_bucket_sizes = np.column_stack(
        [l_type_counts, bucket_sizes - l_type_counts]
    ).ravel()
    is_l_slot = np.repeat(np.tile([True, False], len(bucket_sizes)), sub_bucket_sizes)

    # Position zero has no predecessor, so it serves as a placeholder for slots that the scan should skip.
    suffix_array = np.where(is_l_slot, np.int32(EMPTY), np.int32(0))
    first_symbols = text[sorted_lms]
    lms_offsets = bucket_ends - np.cumsum(
        np.bincount(first_symbols, minlength=len(bucket_sizes))
    )
    suffix_array[np.arange(len(sorted_lms)) + lms_offsets[first_symbols]] = sorted_lms
    _scan(suffix_array, prev_l_symbols, bucket_ends - bucket_sizes)

    reversed_array = np.where(is_l_slot, suffix_array, np.int32(EMPTY))[::-1].copy()
    reversed_array[-1] = size - 1
    _scan(reversed_array, prev_s_symbols, size - bucket_ends)
    return reversed_array[::-1]


def _scan(
    suffix_array: np.ndarray, prev_symbols: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Run one in-place induction pass, inserting the suffix before each entry at the head of its bucket.

    All slots up to the next empty one are final, so they are processed as a single batch.
    """
    slots_view = memoryview(suffix_array)
    symbols_view = memoryview(prev_symbols)
    heads_view = memoryview(bucket_heads)
    cursor, batch_size = 0, 0
    while cursor < len(suffix_array):
        lookahead = suffix_array[cursor : cursor + 4 * batch_size + 1024]
        batch_size = int(lookahead.argmin())
        if slots_view[cursor + batch_size] != EMPTY:
            batch_size = len(lookahead)
        if batch_size < MIN_VECTORIZED_BATCH:
            batch_size = MIN_VECTORIZED_BATCH
            for position in slots_view[cursor : cursor + batch_size]:
                if symbol := symbols_view[position]:
                    slots_view[heads_view[symbol]] = position - 1
                    heads_view[symbol] += 1
        else:
            symbols = prev_symbols.take(lookahead[:batch_size])
            source_indices = symbols.astype(bool).nonzero()[0]
            source_indices = source_indices[_stable_argsort(symbols[source_indices])]
            symbols = symbols[source_indices].astype(np.intp)
            # The last write wins for duplicate indices, so two assignments yield the target slots and new bucket heads.
            target_slots = np.arange(len(source_indices))
            bucket_heads[symbols[::-1]] = (bucket_heads[symbols] - target_slots)[
                ::-1
            ].copy()
            target_slots += bucket_heads[symbols]
            bucket_heads[symbols] = target_slots + 1
            suffix_array[target_slots] = lookahead[source_indices] - 1
        cursor += batch_size


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    if symbols.itemsize <= 2:
        return symbols.argsort(kind="stable")
    # NumPy has no radix sort for wider dtypes, and sort is much faster than argsort, so pack the index into the value.
    return (
        np.sort((symbols.astype(np.int64) << 32) + np.arange(len(symbols))) & 0xFFFFFFFF
    )


def _compute_lcp_lengths(
    symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing 64-bit words and doubling the lookahead each round."""
    size = len(symbols)
    symbols_per_word = 8 // symbols.itemsize
    words = np.ndarray(
        size + 1, "<u8", symbols.tobytes() + bytes(8), strides=(symbols.itemsize,)
    )
    max_lengths = size - np.maximum(left_starts, right_starts)
    lengths = max_lengths.copy()
    active_pairs, matched_length, num_words = np.arange(len(left_starts)), 0, 1
    while len(active_pairs):
        offsets = matched_length + symbols_per_word * np.arange(num_words)
        left, right = (
            words[np.minimum(starts[active_pairs, None] + offsets, size)]
            for starts in (left_starts, right_starts)
        )
        diffs = left ^ right
        mismatch_index = diffs.astype(bool).argmax(axis=1)
        first_diff = diffs[np.arange(len(mismatch_index)), mismatch_index]
        trailing_zeros = np.bitwise_count((first_diff - np.uint64(1)) & ~first_diff)
        prefix_lengths = np.where(
            first_diff != 0,
            matched_length
            + symbols_per_word * mismatch_index
            + trailing_zeros // (8 * symbols.itemsize),
            size,
        )
        lengths[active_pairs] = prefix_lengths
        matched_length = matched_length + symbols_per_word * num_words
        num_words = 2 * num_words
        active_pairs = active_pairs[
            (first_diff == 0) & (max_lengths[active_pairs] > matched_length)
        ]
    return np.minimum(lengths, max_lengths)
