import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sievefold.dataset import Dataset
from sievefold.operators.ordering import with_rank
from sievefold.operators.quantiles import exact_quantiles
from sievefold.operators.splits import (
    split_holdout,
    stratified_fold,
    with_permuted_rows,
)
from sievefold.queries import preparing
from sievefold.queries.tables import read_labelled_manifest
from sievefold.session import create_local_dataframe
from tests import helpers

few_examples_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@few_examples_settings
@given(
    st.lists(
        st.sampled_from([0.0, -0.0, 1.5]) | st.floats(-1e12, 1e12),
        min_size=1,
        max_size=300,
    )
)
def test_exact_quantiles_match_numpy(spark, values):
    df = create_local_dataframe(
        spark, enumerate([*values, None, math.nan]), "id int, x double"
    )
    probabilities = [0, 0.05, 0.5, 0.95, 1]
    actual = exact_quantiles(Dataset.describe(df, "id", "y"), probabilities)
    assert actual["x"] == pytest.approx(np.quantile(values, probabilities))


def test_exact_quantiles_handle_heavily_repeated_value(spark):
    df = spark.range(30_000).select(
        "id", F.expr("if(id % 3 = 0, 0.25, sin(id))").alias("x")
    )
    probabilities = np.linspace(0, 1, 21).tolist()
    actual = exact_quantiles(Dataset.describe(df, "id", "y"), probabilities)
    assert actual["x"] == pytest.approx(
        np.quantile(df.toPandas().x, probabilities), rel=1e-12
    )


@few_examples_settings
@given(zeros=st.integers(0, 23), ones=st.integers(1, 23), folds=st.integers(2, 7))
def test_fold_sizes_differ_by_at_most_one_per_class_and_overall(
    spark, zeros, ones, folds
):
    df = create_local_dataframe(
        spark, enumerate([0] * zeros + [1] * ones + [None, 2]), "id bigint, y int"
    )
    dataset = Dataset.describe(df, "id", "y").labelled()
    assignments = dataset.rows.select("y", stratified_fold(dataset, folds)).collect()
    assert len(assignments) == zeros + ones
    for classes in ({0}, {1}, {0, 1}):
        fold_sizes = Counter(fold for label, fold in assignments if label in classes)
        assert set(fold_sizes) <= set(range(1, folds + 1))
        assert np.ptp([fold_sizes[fold] for fold in range(1, folds + 1)]) <= 1


@pytest.mark.parametrize("total", [0, 1, 4, 5, 1003])
def test_holdout_size_is_exact(spark, total):
    df = spark.range(total)
    for ceiling, size in ((True, math.ceil(total / 5)), (False, total // 5)):
        split = split_holdout(df, "id", ceiling=ceiling)
        assert (split.size, split.total, df.where(split.condition).count()) == (
            size,
            total,
            size,
        )


def test_splits_depend_on_seed_but_not_partitioning(spark):
    def collect_splits(df, seed):
        fold = stratified_fold(Dataset.describe(df, "id", "y"), seed=seed)
        is_holdout = split_holdout(df, "id", seed=seed).condition
        splits_df = with_permuted_rows(df, "id", seed=seed).select(
            "id", fold, is_holdout, "donor.id"
        )
        return list(zip(*sorted(splits_df.collect()), strict=True))[1:]

    df = spark.range(2000).select("id", (F.col("id") % 3 % 2).alias("y"))
    baseline = collect_splits(df.coalesce(1), seed=1)
    with helpers.settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_splits(df.repartition(7).sortWithinPartitions(F.desc("id")), seed=1)
            == baseline
        )
    assert all(
        a != b for a, b in zip(collect_splits(df, seed=2), baseline, strict=True)
    )


def test_fold_assignment_is_independent_of_id_order(spark, tables):
    folds_pdf = (
        preparing.stratified_folds(spark, tables).toPandas().sort_values("passenger_id")
    )
    fold_diffs = folds_pdf.groupby("survived").fold.diff().dropna()
    assert (fold_diffs == 0).mean() == pytest.approx(
        0.2, abs=2 / math.sqrt(len(fold_diffs))
    )


def test_holdout_is_evenly_distributed_across_ids(spark, tables):
    split_pdf = preparing.holdout_split(spark, tables).toPandas().sort_values("row_id")
    for source, group in split_pdf.groupby("source"):
        expected_size = (
            math.ceil(len(group) / 5)
            if source == "passengers_train"
            else len(group) // 5
        )
        assert group.is_holdout.sum() == expected_size
        assert group.is_holdout[: len(group) // 2].mean() == pytest.approx(
            0.2, abs=2 / math.sqrt(len(group))
        )


def test_shuffled_feature_is_global_random_permutation(spark, tables):
    shuffled_df = preparing.shuffle_feature(spark, tables)
    original_rows = (
        read_labelled_manifest(spark, tables).select("passenger_id", "fare").collect()
    )
    helpers.assert_rows(shuffled_df.select("donor_id", "fare"), original_rows)
    pairs_pdf = shuffled_df.toPandas().sort_values("passenger_id")
    tolerance = 1 / math.sqrt(len(pairs_pdf))
    assert pairs_pdf.passenger_id.is_unique
    assert pairs_pdf.passenger_id.rank().corr(
        pairs_pdf.donor_id.rank()
    ) == pytest.approx(0, abs=5 * tolerance)
    assert (pairs_pdf.donor_id.diff().dropna() > 0).mean() == pytest.approx(
        0.5, abs=2 * tolerance
    )


def test_rank_treats_floating_point_differences_as_ties(spark):
    values = [None, 0.5, 0.5 + 1e-12, math.inf, 0.6, math.inf]
    ranked_df = with_rank(
        create_local_dataframe(spark, enumerate(values), "place int, x double"),
        F.col("x"),
        ["place"],
    )
    assert [row.place for row in ranked_df.orderBy("rank").collect()] == [
        3,
        5,
        4,
        1,
        2,
        0,
    ]
