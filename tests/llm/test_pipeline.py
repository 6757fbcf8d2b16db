import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sievefold.session import stored
from tests.llm.corpus import make_edge_case_rows, read_sample_rows, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_stage_outputs(spark, docs_df, data_dir) -> list[list]:
    """Run the pipeline stages in order and return the rows collected after each one."""
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs_df.dtypes
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        assert (
            docs_df.dtypes == input_dtypes
            or stage is corpus_pipeline.pack_into_sequences
        )
        results.append(docs_df.collect())
    return results


def make_benign_text(start: int, count: int) -> str:
    """Return a text of consecutive integers, which no model flags as toxic."""
    return " ".join(map(str, range(start, start + count)))


@pytest.fixture(scope="module")
def planted_stages(spark, medium_tables):
    (_, question), *_ = read_sample_rows(medium_tables, "benchmark", "item_id", "text")
    passage = make_benign_text(90_000, 60)
    # Synthetic test data: insults, duplicates, a shared passage and a leaked benchmark question.
    rows = [
        (101, make_benign_text(1000, 300)),
        (
            102,
            f"{make_benign_text(2000, 50)} stupid {make_benign_text(2100, 50)} idiot loser",
        ),
        (103, make_benign_text(10_000, 3000)),
        (104, make_benign_text(10_000, 3000)),
        (105, make_benign_text(10_000, 3001)),
        (106, f"{make_benign_text(3000, 200)}\n{passage}"),
        (107, f"{passage}\t{make_benign_text(4000, 200)}"),
        (108, f"{make_benign_text(5000, 200)} {question}"),
        *make_edge_case_rows()[:4],
        (None, make_benign_text(100_000, 40_000)),
        (101, make_benign_text(1000, 300)),
    ]
    docs_df = table(
        spark,
        [(i, text, None, "made up", text and len(text) or None) for i, text in rows],
        DOCUMENT_SCHEMA,
    )
    return collect_stage_outputs(spark, docs_df, medium_tables)


def test_each_stage_removes_expected_documents(planted_stages):
    ids_by_stage = [sorted(row.doc_id or 0 for row in rows) for rows in planted_stages]
    assert ids_by_stage[0] == [0, 1, 2, 3, 4, 101, 101, 103, 104, 105, 106, 107, 108]
    assert ids_by_stage[1] == ids_by_stage[2] == [0, 1, 4, 101, 103, 106, 107, 108]
    assert (
        ids_by_stage[3] == sorted(set(ids_by_stage[4])) == [0, 1, 4, 101, 103, 106, 107]
    )


def test_recomputes_n_chars_for_trimmed_texts_and_preserves_others(planted_stages):
    actual = {row.doc_id: (row.text, row.n_chars) for row in planted_stages[3]}
    expected = {
        101: make_benign_text(1000, 300),
        106: f"{make_benign_text(3000, 200)}\n",
        107: f"\t{make_benign_text(4000, 200)}",
    }
    for doc_id, text in expected.items():
        assert actual[doc_id] == (text, len(text))
    assert actual[1] == (None, None)


def test_all_stages_handle_empty_input(spark, small_tables):
    assert (
        collect_stage_outputs(spark, table(spark, [], DOCUMENT_SCHEMA), small_tables)
        == [[]] * 5
    )


def test_pipeline_retains_most_sample_documents(spark, medium_tables):
    packed_df = corpus_pipeline.run(spark, medium_tables)
    retained_ids = {row.doc_id for row in packed_df.select("doc_id").collect()}
    toxic_ids = {
        i
        for i, label in read_sample_rows(medium_tables, "labels", "doc_id", "toxic")
        if label
    }
    assert len(retained_ids) > 0.6 * len(
        read_sample_rows(medium_tables, "documents", "doc_id")
    )
    assert len(retained_ids & toxic_ids) < 0.1 * len(toxic_ids)
    assert packed_df.filter(F.length("token_ids") != 4 * F.col("length")).isEmpty()
