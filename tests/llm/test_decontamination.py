import hashlib
import random
import re
from collections import defaultdict

from sievefold.llm import decontamination, queries
from sievefold.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    assert_same_rows,
    make_edge_case_rows,
    generate_text,
    find_contiguous_ranges,
    read_sample_rows,
    table,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_contamination(rows, items, window=10):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = defaultdict(set)
    for item_id, item_words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for start in range(max(len(item_words) - window + 1, 1)):
            ngram_index[item_words[start : start + window]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, doc_words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hits = [
            (i, n)
            for n in lengths
            for i in range(len(doc_words) - n + 1)
            if doc_words[i : i + n] in ngram_index
        ]
        matched_ids = {
            item_id for i, n in hits for item_id in ngram_index[doc_words[i : i + n]]
        } - {None}
        yield doc_id, len(doc_words), find_contiguous_ranges(
            pos for i, n in hits for pos in range(i, i + n)
        ), sorted(matched_ids)


def test_benchmark_overlap_matches_brute_force_reference(spark, medium_tables):
    rows = read_sample_rows(medium_tables, "documents", "doc_id", "text")
    benchmark = read_sample_rows(medium_tables, "benchmark", "item_id", "text")
    expected = []
    for doc_id, num_words, spans, item_ids in reference_contamination(rows, benchmark):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                num_words,
                sum(stop - start for start, stop in spans),
                len(item_ids),
                digest,
                bool(spans),
            )
        )
    assert 0 < sum(row[-1] for row in expected) < len(rows) / 2
    assert_same_rows(queries.benchmark_overlap(spark, medium_tables), expected)


def test_handles_edge_case_documents_and_items(spark):
    question = generate_text(30, 30).split()
    items = [
        (1, " ".join(question)),
        (1, " ".join(question)),
        (2, "ONE!"),
        (3, None),
        (4, "?!"),
        (None, generate_text(12, 9)),
    ]
    items += [(10, "la " * 12), (11, " ".join(generate_text(50_000, 6).split()[-10:]))]
    rows = make_edge_case_rows() + [
        (20, "-".join(question[3:13])),
        (21, " ".join(question[:9])),
        (22, " ".join(question[9:18])),
    ]
    rows += [(23, "x " + "La, " * 40), (23, "x " + "La, " * 40), (24, "la " * 9)]
    documents_df = table(spark, rows)
    benchmark_df = table(spark, items, ITEM_SCHEMA)
    expected = list(reference_contamination(rows, items))
    assert_same_rows(find_contamination(documents_df, benchmark_df), expected)
    clean_rows = [
        (*row, *CLASHING_COLUMNS)
        for row, result in zip(rows, expected, strict=True)
        if not result[2]
    ]
    assert_same_rows(drop_contaminated(documents_df, benchmark_df), clean_rows)


def test_finds_items_of_every_length_with_saturated_prefilter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", 64)
    rng = random.Random(2)
    rows = [(length, " ".join(rng.choices("ab", k=length))) for length in range(60)]
    items = [(length, " ".join(rng.choices("ab", k=length))) for length in range(4, 25)]
    actual_df = find_contamination(table(spark, rows), table(spark, items, ITEM_SCHEMA))
    assert_same_rows(actual_df, reference_contamination(rows, items))


def test_handles_empty_tables(spark):
    documents_df = table(spark, [(1, "a b")])
    benchmark_df = table(spark, [(1, "a b")], ITEM_SCHEMA)
    assert_same_rows(
        find_contamination(documents_df, benchmark_df.limit(0)), [(1, 2, [], [])]
    )
    assert find_contamination(documents_df.limit(0), benchmark_df).collect() == []
