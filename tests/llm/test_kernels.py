"""The array routines that tasks run, against their definitions."""

import os
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sievefold.llm.suffix_arrays import build_permuted_lcp, build_suffix_array
from sievefold.llm.winnowing import byte_gram_hashes, winnow
from sievefold.llm.words import lengths_to_bounds, split_words
from tests.llm.corpus import generate_text

TEXTS = st.lists(st.text("ab \n", max_size=40).map(str.encode), min_size=1, max_size=5)


def assert_suffix_array_and_lcp(symbols: np.ndarray) -> None:
    text = "".join(map(chr, symbols))
    order = build_suffix_array(symbols)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    shared = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in pairwise([len(text), *order])
    ]
    assert build_permuted_lcp(symbols, order)[order].tolist() == shared


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=300))
def test_induced_sorting_orders_any_short_text(symbols):
    assert_suffix_array_and_lcp(np.array(symbols, np.uint8))


@pytest.mark.parametrize(
    "text",
    [
        generate_text(1500, 1) + generate_text(200, 1),
        "a" * 3000,
        "ab" * 900 + "aab" * 500,
    ],
)
def test_induced_sorting_orders_long_and_periodic_texts(text):
    assert_suffix_array_and_lcp(np.frombuffer(text.encode(), np.uint8))


def test_induced_sorting_takes_large_alphabets():
    assert_suffix_array_and_lcp(
        np.tile(np.random.default_rng(1).zipf(1.2, 3000) % 200_000, 2).astype(np.int32)
    )


@settings(deadline=None)
@given(TEXTS)
def test_words_are_split_like_bytes(texts):
    words = split_words(texts)
    spelled = [words.distinct()[code] for code in words.codes]
    assert [spelled[first:stop] for first, stop in pairwise(words.bounds)] == [
        text.split() for text in texts
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 12), st.integers(0, 8))
def test_every_window_gets_one_fingerprint_that_depends_on_it_alone(texts, gram, extra):
    window = gram + extra
    found = winnow(
        byte_gram_hashes(b"".join(texts), gram),
        lengths_to_bounds(map(len, texts)),
        gram,
        window,
    )
    covered = []
    for text, first, length, fingerprint, recurs in zip(*found, strict=True):
        starts = range(first, first + length - window + 1)
        windows = [texts[text][start : start + window] for start in starts]
        assert all(
            byte_gram_hashes(each, gram).min().view(np.int64) == fingerprint
            for each in windows
        )
        assert len(windows) <= extra + 1
        assert recurs or len(set(windows)) == len(windows)
        covered += [(text, start) for start in starts]
    assert covered == [
        (i, start)
        for i, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]
