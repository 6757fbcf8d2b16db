import hashlib
from collections import Counter

import pytest

from sievefold.llm import queries, substring_dedup
from sievefold.llm.substring_dedup import drop_repeated_passages, remove_repeats
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    assert_same_rows,
    make_edge_case_rows,
    generate_text,
    find_contiguous_ranges,
    read_sample_rows,
    table,
)


def reference_substring_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(data[i : i + window])
        for data in texts
        for i in range(len(data) - window + 1)
    )
    for (doc_id, _), data in zip(rows, texts, strict=True):
        starts = [
            i
            for i in range(len(data) - window + 1)
            if counts[hash(data[i : i + window])] > 1
        ]
        duplicate_offsets = {
            offset
            for start, stop in find_contiguous_ranges(starts)
            for offset in range(start, stop + window - 1)
        }
        yield doc_id, len(data), find_contiguous_ranges(duplicate_offsets), bytes(
            byte for i, byte in enumerate(data) if i not in duplicate_offsets
        )


def test_sample_deduplication_matches_reference(spark, medium_tables):
    reference_rows = reference_substring_dedup(
        read_sample_rows(medium_tables, "documents", "doc_id", "text"), 200
    )
    expected = [
        (i, n, n - len(remaining), len(spans), hashlib.sha256(remaining).hexdigest())
        for i, n, spans, remaining in reference_rows
    ]
    assert_same_rows(queries.repeated_passages(spark, medium_tables), expected)


def test_handles_edge_case_rows_overlaps_and_document_boundaries(spark):
    passage = generate_text(100, 20).encode("ascii", "ignore").decode()
    rows = make_edge_case_rows() + [
        (20, "A" + passage[:200] + "A"),
        (21, "B" + passage[:200] + "B" + passage[250:449] + "B"),
        (22, "C" + passage[250:449]),
        (23, passage[449:] + generate_text(50_000, 6)[200_000:290_000]),
        (24, "D" + "q" * 200 + "D"),
        (25, "E" + "w" * 201 + "E"),
        (26, "F" + "xyz" * 68),
    ]
    assert_same_rows(
        remove_repeats(table(spark, rows)), reference_substring_dedup(rows, 200)
    )


def test_passage_shared_by_all_documents_does_not_skew_shards(spark, monkeypatch):
    shared_passage = generate_text(12, 0)
    rows = [
        (
            seed,
            f"{generate_text(8, seed)} {shared_passage} {generate_text(8, -seed - 1000)}",
        )
        for seed in range(1, 300)
    ]
    rows += [(1000 + i, generate_text(30, 999)) for i in range(150)]
    max_anchor_bytes = []
    original_search_shards = substring_dedup._search_shards

    def search_shards_spy(excerpts, window, shards):
        max_anchor_bytes.append(
            max(
                (
                    size
                    for _, size in excerpts.groupBy("anchor").sum("length").collect()
                ),
                default=0,
            )
        )
        return original_search_shards(excerpts, window, shards)

    monkeypatch.setattr(substring_dedup, "_search_shards", search_shards_spy)
    assert_same_rows(
        remove_repeats(table(spark, rows), window=48, shard_bytes=600),
        reference_substring_dedup(rows, 48),
    )
    assert len(max_anchor_bytes) > 1
    assert max(max_anchor_bytes) <= 600


def test_filter_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    shared_passage = "0123456789" + "abcdefghij"
    rows = [
        (1, f"ä{shared_passage}é!"),
        (2, f"Ĥ{shared_passage}è?"),
        (3, f" {shared_passage}\n"),
        (4, None),
        (None, ""),
        (5, "alone"),
    ]
    expected = [(1, "!"), (2, "?"), (4, None), (None, ""), (5, "alone")]
    assert_same_rows(
        drop_repeated_passages(table(spark, rows), window=20),
        [(*row, *CLASHING_COLUMNS) for row in expected],
    )


def test_handles_empty_input_and_rejects_invalid_window(spark):
    assert remove_repeats(table(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_repeats(table(spark, []), window=1)
