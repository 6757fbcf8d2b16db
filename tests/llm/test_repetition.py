import re
from collections import Counter

from sievefold.llm import queries
from sievefold.llm.repetition import apply_repetition_rules, measure_repetition
from tests.helpers import get_query_plan
from tests.llm.corpus import (
    assert_same_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_repetition_metrics(
    text: str | None, ngram_sizes=(2, 3, 5, 10)
) -> list[int]:
    words = WORD.findall(text or "")
    lines = (text or "").split("\n")

    def get_repeated_ngram_words(n: int) -> list[str]:
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        return [
            words[p]
            for p in {
                i + j
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for j in range(n)
            }
        ]

    duplicate_lines = [
        line for i, line in enumerate(lines) if WORD.search(line) and line in lines[:i]
    ]
    return [
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(duplicate_lines),
        len(get_repeated_ngram_words(8)),
        len("".join(WORD.findall(" ".join(duplicate_lines)))),
        *(len("".join(get_repeated_ngram_words(n))) for n in ngram_sizes),
    ]


def test_sample_metrics_match_reference_without_shuffle(spark, medium_tables):
    result_df = queries.repetition_rules(spark, medium_tables)
    assert "Exchange" not in get_query_plan(result_df)
    expected = []
    for doc_id, text in read_sample_rows(medium_tables, "documents", "doc_id", "text"):
        counts = reference_repetition_metrics(text)
        expected.append(
            (
                doc_id,
                *counts[:5],
                counts[0] < 20 or 100 * counts[4] > 30 * counts[0],
                *counts[5:],
            )
        )
    assert_same_rows(result_df.drop("kept"), expected)


def test_edge_case_rows_are_measured_independently(spark):
    rows = make_edge_case_rows() + [
        (20, "é b\n\n \n \né b\né b \né b"),
        (21, "a " * 9),
        (22, "a " * 8),
    ]
    rows += [(23, "a b c"), (24, "a b c")]
    metrics_df = measure_repetition(table(spark, rows), lengths=(1, 2, 12))
    assert_same_rows(
        metrics_df,
        [
            (doc_id, *reference_repetition_metrics(text, (1, 2, 12)))
            for doc_id, text in rows
        ],
    )
    assert apply_repetition_rules(table(spark, [])).collect() == []


def test_each_rule_rejects_independently(spark):
    passage = generate_text(15, 1)
    cases = [
        (generate_text(100, 2), False, True),
        (None, True, False),
        (generate_text(19, 3), True, False),
        (f"{passage} {generate_text(70, 4)} {passage}", False, False),
        (f"{passage} {generate_text(69, 4)} {passage}", True, False),
        (
            " ".join(word for word in generate_text(20, 5).split() for _ in range(4)),
            False,
            False,
        ),
        (
            "\n".join(
                f"{generate_text(6, seed)}\nsubscribe to our newsletter"
                for seed in range(9)
            ),
            False,
            False,
        ),
    ]
    result_df = apply_repetition_rules(
        table(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    )
    assert_same_rows(
        result_df.select("doc_id", "base_failed", "kept"),
        [(n, *case[1:]) for n, case in enumerate(cases)],
    )


def test_long_ngram_rules_reject_texts_that_pass_base_rule(spark):
    def make_repetitive_text(length: int, repeats: int) -> str:
        """Return 100 synthetic words of equal size in which a `length`-word passage occurs `repeats` times."""
        step = 100 // repeats
        return " ".join(
            (
                f"r{n % step:03}"
                if n % step < length and n < step * repeats
                else f"w{n:03}"
            )
            for n in range(100)
        )

    cases = [
        (make_repetitive_text(10, 2), True),
        (make_repetitive_text(11, 2), False),
        (make_repetitive_text(5, 6), True),
        (make_repetitive_text(5, 7), False),
    ]
    result_df = apply_repetition_rules(
        table(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    assert_same_rows(
        result_df.select("doc_id", "base_failed", "kept"),
        [(n, False, is_kept) for n, (_, is_kept) in enumerate(cases)],
    )
