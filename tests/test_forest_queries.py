"""Test the full-size random forest jobs by comparing held-out accuracy with a logistic regression baseline."""

import math

import numpy as np
import pytest

from sievefold.queries import training
from sievefold.queries.tables import load_passenger_dataset
from tests.plain_models import fold_scores, to_pandas_with_folds


@pytest.fixture(scope="module")
def people(spark, odd_tables):
    dataset = load_passenger_dataset(spark, odd_tables)
    return to_pandas_with_folds(dataset), dataset.names


@pytest.fixture(scope="module")
def validated(spark, odd_tables):
    return (
        training.cross_validate_forest(spark, odd_tables).toPandas().set_index("metric")
    )


@pytest.fixture(scope="module")
def margin(people):
    return 0.01 + 1.5 / math.sqrt(len(people[0]))


def test_forest_validation_scores_are_comparable_to_logistic_baseline(
    validated, people, margin
):
    for metric_name in ("accuracy", "roc_auc"):
        assert (
            validated.valid_mean[metric_name]
            > np.mean(fold_scores(*people, metric_name, valid=False)) - margin
        )
        assert validated.gap[metric_name] > 0
    assert np.mean(validated.oob_scores["accuracy"]) == pytest.approx(
        validated.valid_mean["accuracy"], abs=margin
    )
    assert validated.oob_scores.notna().sum() == 1


def test_out_of_bag_accuracy_estimates_validation_accuracy(
    spark, odd_tables, validated, margin
):
    (summary,) = training.train_forest(spark, odd_tables).collect()
    assert summary.n_rows == summary.n_oob == validated.n["accuracy"]
    assert summary.oob_accuracy == pytest.approx(
        validated.valid_mean["accuracy"], abs=margin
    )
    assert summary.gap == pytest.approx(summary.train_accuracy - summary.oob_accuracy)


def test_tuned_threshold_matches_or_beats_fixed_thresholds_in_every_fold(
    spark, odd_tables, validated, people
):
    fixed = training.threshold_cv_forest(spark, odd_tables).orderBy("fold").toPandas()
    tuned = training.find_threshold_forest(spark, odd_tables).orderBy("fold").toPandas()
    assert (fixed.tp + fixed.fn).tolist() == people[0].groupby("fold").y.sum().tolist()
    assert tuned.n_valid.tolist() == people[0].groupby("fold").size().tolist()
    assert (fixed.recall >= validated.valid_scores["recall"]).all()
    assert (tuned.f1 >= np.maximum(fixed.f1, validated.valid_scores["f1"])).all()
    assert tuned.std_threshold.to_numpy() == pytest.approx(tuned.threshold.std(ddof=0))


def test_models_are_compared_on_the_same_folds(spark, odd_tables, validated, people):
    comparison = training.compare_models(spark, odd_tables).orderBy("fold").toPandas()
    forest, logistic = (
        comparison[comparison.model == name] for name in ("forest", "logistic")
    )
    assert forest.n_pos.tolist() == logistic.n_pos.tolist()
    assert forest.roc_auc.tolist() == pytest.approx(validated.valid_scores["roc_auc"])
    assert logistic.accuracy.tolist() == pytest.approx(fold_scores(*people))


def test_balanced_weights_improve_minority_class_recall(spark, medium_tables):
    results = (
        training.balanced_forest_comparison(spark, medium_tables)
        .toPandas()
        .set_index(["weighting", "survived"])
    )
    assert results.oob_recall["balanced", 0] > results.oob_recall["none", 0]
    assert (results.weight * results.n_rows)["balanced"].tolist() == pytest.approx(
        [results.n_rows["none"].sum() / 2] * 2
    )


def test_grid_search_reproduces_default_forest_scores(
    spark, odd_tables, validated, margin
):
    grid = training.grid_search_forest(spark, odd_tables).toPandas()
    grid = grid.set_index(list(grid.columns[:5]), verify_integrity=True)
    assert len(grid) == 216
    assert list(grid.valid_scores[300, 10, 2, 4, "sqrt"]) == list(
        validated.valid_scores["accuracy"]
    )
    assert grid.valid_mean.to_numpy() == pytest.approx(
        validated.valid_mean["accuracy"], abs=margin
    )
    assert grid.train_mean.groupby("max_depth").mean().is_monotonic_increasing


def test_random_search_evaluates_fifty_distinct_candidates(
    spark, odd_tables, validated, margin
):
    results = training.random_search_forest(spark, odd_tables).toPandas()
    assert len(results.drop_duplicates(list(results.columns[:5]))) == 50
    assert results.valid_mean.to_numpy() == pytest.approx(
        validated.valid_mean["accuracy"], abs=margin
    )
    assert (results.train_mean > results.valid_mean).all()
