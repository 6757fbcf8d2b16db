import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sievefold.llm import queries
from sievefold.llm.string_kernel import SubsequenceTable
from sievefold.llm.toxicity import ToxicityLearner, drop_toxic, score_toxicity
from sievefold.session import create_local_dataframe
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    assert_same_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# These insults, and the sentences and obfuscated variants below, are synthetic test data.
INSULTS = ["blockhead", "dimwit", "buffoon", "numbskull"]
INSULTS_WITH_SEPARATORS = [
    "d.i.m.w.i.t",
    "d i m w i t",
    "dim*wit",
    "block head",
    "you,buffoon",
]
MISSPELLED_INSULTS = ["DIMWIT!", "bloxckhead", "buffooon", "nuumbskulll"]


def reference_kernel(a: bytes, b: bytes, decay: float) -> float:
    def extract_features(text: bytes) -> Counter:
        weights, padded = Counter(), b" " + text + b" "
        for i, j, k in combinations(range(len(padded)), 3):
            weights[padded[i], padded[j], padded[k]] += decay ** (k - i - 2)
        return weights

    x, y = extract_features(a), extract_features(b)
    return (
        sum(x[u] * y[u] for u in x) / math.hypot(*x.values()) / math.hypot(*y.values())
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    rows = [
        (
            n,
            f"{generate_text(9, n)} {rng.choice(INSULTS) * toxic} {generate_text(9, 700 + n)}.",
        )
        for n, toxic in labels
    ]
    labels += [(None, 1), (1, None), (2, 7), (4, 0), (8, 1), (9999, 1), (-1, 0)]
    return ToxicityLearner().fit(
        table(spark, [*rows, *rows[:9], (-1, None)]), table(spark, labels, LABEL_SCHEMA)
    )


def test_subsequence_table_matches_gap_weighted_kernel():
    landmarks = [b"a", b"banana", b"dimwit", "größe".encode()]
    strings = [b"a", b"bandana", b"diimwit", b"xy", b"aaaaaa"]
    kernel_table = SubsequenceTable.of(landmarks, 0.6)
    expected = np.array(
        [
            [reference_kernel(string, landmark, 0.6) for landmark in landmarks]
            for string in strings
        ]
    )
    assert kernel_table.evaluate(strings) == pytest.approx(expected, abs=1e-5)
    assert kernel_table.combined(np.arange(4)).evaluate(strings)[:, 0] == pytest.approx(
        expected @ np.arange(4), abs=1e-5
    )


@pytest.mark.parametrize("disguise", INSULTS_WITH_SEPARATORS + MISSPELLED_INSULTS)
def test_detects_obfuscated_insults_regardless_of_text_length(model, disguise):
    texts = [
        f"{generate_text(num_words, 1000)} {disguise} {generate_text(5, 1001)}".encode()
        for num_words in (5, 20_000)
    ]
    assert (model.scores(texts) >= 0.3).all()


def test_scores_edge_case_rows_and_drops_only_toxic_row(spark, model):
    rows = [*make_edge_case_rows(), (7, "ka dimwit lo")]
    scores_df = score_toxicity(table(spark, rows), model)
    assert_same_rows(
        scores_df.select("doc_id", "predicted"),
        [(row[0], int(row == rows[-1])) for row in rows],
    )
    assert all(0 <= row.score <= 1 for row in scores_df.collect())
    assert_same_rows(
        drop_toxic(table(spark, rows), model),
        [(*row, *CLASHING_COLUMNS) for row in rows[:-1]],
    )
    assert score_toxicity(table(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 0.5)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    constant_model = ToxicityLearner().fit(
        table(spark, [(1, "ka lo")]), table(spark, labels, LABEL_SCHEMA)
    )
    assert constant_model.scores([b"ka lo", b""]) == pytest.approx([score, score])


def test_sampling_respects_row_and_byte_limits(spark):
    rows = [
        (doc_id, generate_text(20, doc_id).encode(), doc_id % 2 == 0)
        for doc_id in range(200)
    ]
    labelled_df = create_local_dataframe(
        spark, rows, "id long, data binary, toxic boolean"
    )
    row_limited_sizes, byte_limited_sizes = (
        learner._sample(labelled_df.drop("toxic"), labelled_df.drop("data"))
        .to_pandas()
        .groupby("toxic")["size"]
        for learner in (
            ToxicityLearner(rows_per_class=7),
            ToxicityLearner(bytes_per_class=1000),
        )
    )
    assert row_limited_sizes.count().tolist() == [7, 7]
    assert byte_limited_sizes.sum().between(700, 1000).all()


def test_holdout_f1_exceeds_threshold_without_label_leakage(
    spark, medium_tables, tmp_path
):
    scored_rows = queries.toxicity_scores(spark, medium_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    labels = dict(read_sample_rows(medium_tables, "labels", "doc_id", "toxic"))
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.8
    )

    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in scored_rows if row.held_out]
    )
    labels_df = spark.read.parquet(f"{medium_tables}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "toxic", is_held_out.cast("int").bitwiseXOR(labels_df.toxic)
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scored_rows)
