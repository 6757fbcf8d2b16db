import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sievefold.dataset import Dataset, parse_names
from sievefold.operators import correlation
from sievefold.operators.anova import anova_screen
from sievefold.operators.audit import Audit, AuditThresholds
from sievefold.operators.correlation import to_symmetric_matrix, pair_correlations
from sievefold.operators.curves import evaluate
from sievefold.operators.encoding import dummy_encode
from sievefold.operators.metrics import train_valid_summary
from sievefold.plans import exploration
from sievefold.queries import auditing, features, scores
from sievefold.queries.tables import read_manifests, load_passenger_dataset
from sievefold.session import create_local_dataframe
from sievefold.sources.tables import read_table
from tests.helpers import assert_rows, run_sql, settings, read_csv_records
from tests.plain_models import metric

VALID_SCORES_SQL = (
    "SELECT * FROM fold_scores WHERE outcome IN (0, 1) AND isfinite(score)"
)


def test_correlations_merge_accurately_across_batches_and_partitions(spark):
    df = spark.range(0, 3000, 1, 5).selectExpr(
        "id",
        "1e9 + id + sin(id) AS far",
        "if(id % 4 = 0, null, id * cos(id / 900)) AS gappy",
        "if(id < 700, id % 13, null) AS early",
        "if(id < 700, 0.1d, 1e15 * sin(id)) AS flat_when_early",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        actual = to_symmetric_matrix(
            pair_correlations(Dataset.describe(df, "id", "y"))
        ).collect()
    pdf = df.drop("id").toPandas()
    expected = (pdf - pdf.iloc[1]).corr()
    assert len(actual) == 16
    for a, b, n, r in actual:
        assert n == (pdf[a] + pdf[b]).count()
        assert r == (
            None
            if math.isnan(expected[a][b])
            else pytest.approx(expected[a][b], abs=1e-9)
        )


def test_correlations_are_independent_of_feature_block_size(planted, monkeypatch):
    expected = pair_correlations(planted).collect()
    monkeypatch.setattr(correlation, "BLOCK_FEATURES", 2)
    assert_rows(pair_correlations(planted), expected)


def test_correlations_handle_high_cardinality_categorical(spark):
    df = spark.range(0, 2100, 1, 1).selectExpr("id", "string(id) AS kind")
    pairs_df = pair_correlations(
        dummy_encode(Dataset.describe(df, "id", "label"))
    ).where("position_a < position_b")
    assert_rows(
        pairs_df.agg(F.count("r"), F.min("r"), F.max("r")),
        [(2100 * 2099 // 2, -1 / 2099, -1 / 2099)],
    )


def test_fold_summary_matches_hand_computed_values(spark):
    correct_counts = {
        (1, "train"): 9,
        (1, "valid"): 6,
        (2, "train"): 7,
        (2, "valid"): 8,
        (3, "valid"): 1,
    }
    rows = [
        (*key, 1, *score_count)
        for key, correct in correct_counts.items()
        for score_count in ((0.9, correct), (0.5, 10 - correct))
    ]
    scores_df = create_local_dataframe(
        spark, rows, "fold int, side string, outcome int, score double, n int"
    )
    summary_df = train_valid_summary(
        evaluate(scores_df, ["fold", "side"], ["accuracy"]), []
    )
    assert_rows(
        summary_df,
        [("accuracy", 2, [0.9, 0.7], [0.6, 0.8], 0.8, 0.1, 0.7, 0.1, 0.1, [0.3, -0.1])],
    )


def test_redundant_pairs_match_hand_computed_values(spark, tmp_path):
    """`a` has one null, `b` = 2 * `a`, and `c` has r = -1 with both. `d` has r = 0.8 with `b`, too low to flag."""
    rows = [
        (1, 1, 2, 4, 1, 0),
        (2, 2, 4, 3, 3, 1),
        (3, 3, 6, 2, 2, 0),
        (4, None, 8, 1, 4, 1),
    ]
    df = create_local_dataframe(
        spark, rows, "booking_id bigint, a int, b int, c int, d int, survived int"
    )
    df.write.parquet(f"{tmp_path}/bookings_train.parquet")
    expected = [
        ("a", "b", 1.0, 1, 0, "a"),
        ("a", "c", 1.0, 1, 0, "a"),
        ("b", "c", 1.0, 0, 0, "c"),
    ]
    assert_rows(auditing.redundant_pairs(spark, str(tmp_path)), expected)


def test_anova_handles_three_classes_and_edge_cases(spark):
    labels = [0, 0, 1, 1, 2, 2]
    values = [1.0, 3.0, 2.0, 6.0, 8.0, 10.0]
    rows = [
        (i, y, x, y / 10, 0.1, None)
        for i, (y, x) in enumerate(zip(labels, values, strict=True))
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "id int, y int, spread double, pure double, flat double, empty double",
    )
    anova_df = anova_screen(Dataset.describe(df, "id", "y")).drop("position")
    expected = [
        ("pure", math.inf, 0.0, False, 1),
        ("spread", 6.5, (1 + 2 * 6.5 / 3) ** -1.5, True, 2),
        ("flat", None, None, False, 3),
        ("empty", None, None, False, 4),
    ]
    assert_rows(anova_df, expected)
    for degenerate_df in (df.where("y = 0"), df.where("id % 2 = 0")):
        assert (
            anova_screen(Dataset.describe(degenerate_df, "id", "y")).dropna().isEmpty()
        )


def test_audit_excludes_only_middle_feature_of_correlated_chain(spark):
    df = spark.range(2000).selectExpr(
        "id",
        "int(sin(id) > 0) AS y",
        "sin(id) AS a",
        "sin(id + 0.35) AS b",
        "sin(id + 0.7) AS c",
    )
    dataset = Dataset.describe(df, "id", "y")
    assert Audit.run(dataset).exclusions() == ["b"]
    assert Audit.run(dataset, AuditThresholds(correlation=0.7)).exclusions() == [
        "b",
        "c",
    ]


def test_audit_exclusions_are_usable_by_downstream_jobs(planted, tmp_path):
    exploration.suggest_features(planted).write(str(tmp_path))
    (exclusions,) = read_csv_records(tmp_path / "exclusions")
    assert {"signal", "hint", "kind"} <= set(
        planted.without(parse_names(exclusions["exclude"])).names
    )
    assert exclusions["exclude"].endswith("flat,empty")
    assert read_csv_records(tmp_path / "top_features")[0]["feature"] == "signal"


def test_inspection_includes_vocabulary_only_with_scoring_manifest(
    spark, small_tables, tmp_path
):
    train_df, scoring_df = read_manifests(spark, small_tables)
    train_only_report = exploration.inspect_manifests(train_df)
    assert {row.section for row in train_only_report.result.collect()} == {
        "shape",
        "missing",
        "target",
    }
    exploration.inspect_manifests(train_df, scoring_df).write(str(tmp_path))
    terms = [
        (row["kind"], row["term"]) for row in read_csv_records(tmp_path / "vocabulary")
    ]
    assert terms == sorted(
        row[:2] for row in features.combined_vocabulary(spark, small_tables).collect()
    )
    assert len(read_csv_records(tmp_path / "missing_sample")) == 50


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    pdf = load_passenger_dataset(spark, tables).table().toPandas()
    estimates = auditing.approx_feature_quantiles(spark, tables).collect()
    assert len(estimates) == 27
    for feature, pct, n, estimate in estimates:
        values = pdf[feature].dropna()
        assert n == len(values)
        assert (values == estimate).any()
        assert (
            (values < estimate).sum() - 1 - n / 1000
            <= n * pct / 100
            <= (values <= estimate).sum() + 1 + n / 1000
        )


def test_approx_vocabulary_sizes_are_close_to_exact_counts(spark, tables):
    estimates_df = features.approx_vocabulary_sizes(spark, tables)
    exact_counts = dict(
        features.combined_vocabulary(spark, tables).groupBy("kind").count().collect()
    )
    assert estimates_df.count() == 9
    for kind, _, estimate in estimates_df.where(F.col("source") == "both").collect():
        assert estimate == pytest.approx(exact_counts[kind], rel=0.03)


def test_approx_roc_auc_error_is_bounded_by_near_ties(spark, tables):
    groups = run_sql(tables, VALID_SCORES_SQL).df().groupby(["run_id", "fold", "side"])
    estimates = scores.approx_roc_auc(spark, tables).collect()
    assert len(estimates) == len(groups)
    for *key, n_pos, n_neg, estimate in estimates:
        group = groups.get_group(tuple(key))
        score_diffs = np.abs(
            np.subtract.outer(
                *(group.score[group.outcome == label].to_numpy() for label in (1, 0))
            )
        )
        assert score_diffs.shape == (n_pos, n_neg)
        if score_diffs.size:
            tolerance = 1e-12 + ((score_diffs > 0) & (score_diffs <= 0.001)).mean() / 2
            assert estimate == pytest.approx(
                metric("roc_auc", group.outcome, group.score), abs=tolerance
            )
        else:
            assert estimate is None


def test_approx_best_threshold_maximizes_f1_over_grid(spark, tables):
    groups = (
        run_sql(tables, f"{VALID_SCORES_SQL} AND side = 'valid'")
        .df()
        .groupby(["run_id", "fold"])
    )
    estimates = scores.approx_best_threshold(spark, tables).collect()
    assert len(estimates) == len(groups)
    for *key, n, threshold, f1 in estimates:
        group = groups.get_group(tuple(key))
        outcome, score = group.outcome.to_numpy(), group.score.to_numpy()
        assert n == len(group)
        assert 0 <= threshold <= 1
        assert outcome.any() or threshold == 0.5
        assert f1 == pytest.approx(metric("f1", outcome, score >= threshold))
        assert f1 == pytest.approx(
            max(metric("f1", outcome, score >= step / 1000) for step in range(1001))
        )
