"""Tests for running at cluster scale: query plans, data skew and executor loss."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from sievefold.models.forest import RandomForest
from sievefold.models.logistic import LogisticRegression
from sievefold.models.training import TrainingSet
from sievefold.operators.curves import precision_recall_curve, roc_auc
from sievefold.operators.lookup import salted_left_join
from sievefold.operators.ordering import BUCKET, NumberBuckets
from sievefold.queries import auditing, features, preparing, scores
from sievefold.session import materialize, get_shared_folder, repartition_small_input
from tests.helpers import assert_rows, get_query_plan, settings

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
ROW_LEVEL_QUERIES = [
    features.passenger_features,
    features.wide_features,
    features.scoring_features,
    features.combined_vocabulary,
    preparing.design_matrix,
    preparing.shuffle_feature,
    scores.roc_auc,
    scores.precision_recall_curve,
    scores.best_f1_threshold,
    scores.fold_summary,
    scores.search_leaderboard,
]


@pytest.mark.parametrize("query", ROW_LEVEL_QUERIES, ids=lambda query: query.__name__)
def test_plans_have_no_cross_joins_python_udfs_or_unpartitioned_windows(
    spark, small_tables, query
):
    plan = get_query_plan(query(spark, small_tables))
    for operator in ("CartesianProduct", "NestedLoopJoin", "Python", "InArrow"):
        assert operator not in plan
    window_lines = [
        line for line in plan.splitlines() if "windowspecdefinition" in line
    ]
    assert not [
        line
        for line in window_lines
        if "NULLS" in line.split("windowspecdefinition(")[1].split(",")[0]
    ]


@pytest.mark.parametrize(
    "query",
    [preparing.stratified_folds, preparing.holdout_split, preparing.impute_median_mode],
)
def test_exact_splits_and_imputation_do_not_shuffle(spark, small_tables, query):
    assert "Exchange" not in get_query_plan(query(spark, small_tables))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_tables):
    assert "ReadSchema: struct<full_name:string>" in get_query_plan(
        features.combined_surname_counts(spark, small_tables)
    )
    assert "EqualTo(side,valid)" in get_query_plan(
        scores.threshold_metrics(spark, small_tables)
    )
    assert "meal_plan" not in get_query_plan(
        auditing.variance_screen(spark, small_tables)
    )


def test_leaderboard_applies_partial_limit_before_shuffle(spark, small_tables):
    assert "row_number(), 10, Partial" in get_query_plan(
        scores.search_leaderboard(spark, small_tables)
    )


def test_cumulative_sums_reuse_shuffle_exchange(spark, small_tables):
    curve_df = scores.precision_recall_curve(spark, small_tables)
    curve_df.collect()
    assert "ReusedExchange" in get_query_plan(curve_df)


@pytest.mark.parametrize("hot_key", ["'7'", "'unseen'", "null"])
def test_salted_join_spreads_hot_key_across_partitions(spark, hot_key):
    skewed_df = spark.range(40_000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, string(id % 999)) AS key"
    )
    lookup_df = spark.range(500).selectExpr("string(id) AS key", "id AS entry")
    with settings(
        spark, SHUFFLE_JOIN_SETTINGS | {"spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = materialize(
            salted_left_join(skewed_df, lookup_df, "key", "id", rows_per_slice=500)
        )
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 4_000
    assert (
        sorted(joined_df.collect(), key=lambda row: row.id)
        == skewed_df.join(lookup_df, "key", "left").orderBy("id").collect()
    )


def test_skewed_run_is_split_into_buckets_and_small_runs_are_not(spark):
    scores_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id div 30) AS run",
        "if(id % 12 = 0, 0.5, 0.5 + sin(id) / 1e6) AS score",
        "int(sin(id) + cos(id * 7) > 0) AS outcome",
        "1 AS n",
    )
    distinct_df = scores_df.select("run", "score").distinct()
    bucket_sizes = (
        NumberBuckets.fit(scores_df, "score", ["run"])
        .assign(distinct_df, "score")
        .groupBy("run", BUCKET)
        .count()
        .toPandas()
    )
    assert bucket_sizes["count"].max() < 1_500
    assert (bucket_sizes.groupby("run").size() == 1).mean() > 0.9

    skewed_pdf = scores_df.where("run = 0").toPandas()
    n_pos = skewed_pdf.outcome.sum()
    n_neg = (1 - skewed_pdf.outcome).sum()
    expected_auc = (
        skewed_pdf.score.rank()[skewed_pdf.outcome == 1].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert_rows(
        roc_auc(scores_df, ["run"]).where("run = 0"), [(0, n_pos, n_neg, expected_auc)]
    )
    curve_pdf = (
        precision_recall_curve(scores_df, ["run"])
        .where("run = 0")
        .orderBy(F.desc("threshold"))
        .toPandas()
    )
    assert np.array_equal(
        curve_pdf.tp, skewed_pdf.groupby("score").outcome.sum()[::-1].cumsum()
    )


@pytest.mark.parametrize(
    "learner",
    [LogisticRegression(), RandomForest(n_estimators=5)],
    ids=["logistic", "forest"],
)
def test_cache_eviction_does_not_change_results(planted, learner):
    def compute_out_of_fold_scores():
        models = learner.fit_many(
            training_set, [learner.trial(training_set, held_out=1)]
        )
        return learner.score_many(training_set, models, ["valid"], exact=True)

    with TrainingSet.in_folds(planted) as training_set:
        expected = compute_out_of_fold_scores().collect()
        planted.spark.catalog.clearCache()
        assert_rows(compute_out_of_fold_scores(), expected)


def test_training_set_is_unpersisted_on_exit(spark, planted):
    with TrainingSet.whole(planted) as training_set:
        assert training_set.blocks.rows.is_cached
    assert not training_set.blocks.rows.is_cached


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_cluster_without_checkpoint_dir_raises():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_large_inputs_are_not_repartitioned(spark):
    large_df = spark.range(10**10)
    assert repartition_small_input(large_df) is large_df
