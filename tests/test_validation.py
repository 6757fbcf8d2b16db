"""Test cross-validation and hyperparameter search against reference logistic regression fits on the same folds."""

import json
import math

import numpy as np
import pytest
from pyspark.ml import classification
from pyspark.sql import functions as F

from sievefold.distributions import LogUniform, Uniform
from sievefold.models.forest import RandomForest
from sievefold.models.logistic import LogisticRegression
from sievefold.models.mllib import SparkClassifier
from sievefold.operators.curves import METRICS
from sievefold.plans import modelling
from sievefold.queries import auditing, training
from sievefold.queries.tables import load_booking_dataset, load_passenger_dataset
from tests.helpers import assert_rows, read_csv_records
from tests.plain_models import (
    fold_scores,
    to_pandas_with_folds,
    predict_logistic_probabilities,
    metric,
)


@pytest.fixture(scope="module")
def people(spark, odd_tables):
    dataset = load_passenger_dataset(spark, odd_tables)
    return to_pandas_with_folds(dataset), dataset.names


def test_cross_validation_refits_pipeline_per_fold(spark, odd_tables, people):
    expected = []
    for metric_name in METRICS:
        train, valid = (
            fold_scores(*people, metric_name, valid=is_valid)
            for is_valid in (False, True)
        )
        stats = [
            np.mean(train),
            np.std(train),
            np.mean(valid),
            np.std(valid),
            np.mean(train) - np.mean(valid),
        ]
        expected.append((metric_name, len(people[0]), train, valid, *stats))
    assert_rows(
        training.cross_validate_logistic(spark, odd_tables), expected, tolerance=1e-6
    )


def test_out_of_fold_scores_use_model_trained_on_other_folds(spark, odd_tables, people):
    pdf, feature_names = people
    expected = [
        (row_id, fold_pdf.y[row_id], fold, probability)
        for fold, fold_pdf in pdf.groupby("fold")
        for row_id, probability in predict_logistic_probabilities(
            pdf[pdf.fold != fold], fold_pdf, feature_names
        ).items()
    ]
    assert_rows(
        training.out_of_fold_scores(spark, odd_tables), expected, tolerance=1e-7
    )


def test_thresholds_and_extra_metrics_use_same_folds(planted):
    extra_metrics = {
        "mean_score": F.avg("score"),
        "odd_fold": lambda model: (
            model.trial.held_out if model.trial.held_out % 2 else math.nan
        ),
    }
    report = modelling.cross_validate(
        planted,
        LogisticRegression(),
        folds=3,
        seed=5,
        threshold=0.3,
        find_threshold=True,
        extra_metrics=extra_metrics,
    )
    pdf = to_pandas_with_folds(planted, folds=3, seed=5)
    expected_recalls = []
    expected_thresholds = []
    mean_scores = []
    for fold, fold_pdf in pdf.groupby("fold"):
        scores = predict_logistic_probabilities(
            pdf[pdf.fold != fold], fold_pdf, planted.names
        )
        best_threshold = max(
            sorted(scores),
            key=lambda threshold: metric("f1", fold_pdf.y, scores >= threshold),
        )
        expected_recalls.append((fold, metric("recall", fold_pdf.y, scores >= 0.3)))
        expected_thresholds.append(
            (fold, best_threshold, metric("f1", fold_pdf.y, scores >= best_threshold))
        )
        mean_scores.append(scores.mean())
    assert_rows(
        report.tables["threshold_folds"].select("fold", "recall"), expected_recalls
    )
    assert_rows(
        report.tables["best_thresholds"].select("fold", "threshold", "f1"),
        expected_thresholds,
        tolerance=1e-7,
    )
    assert_rows(
        report.tables["extra_metrics"].select("metric", "fold_values", "mean"),
        [
            ("mean_score", mean_scores, np.mean(mean_scores)),
            ("odd_fold", [1.0, None, 3.0], 2.0),
        ],
        tolerance=1e-7,
    )


def test_best_threshold_f1_is_at_least_default_threshold_f1(spark, odd_tables, people):
    pdf, feature_names = people
    default_results = (
        training.threshold_cv_logistic(spark, odd_tables).orderBy("fold").toPandas()
    )
    best_results = (
        training.find_threshold_logistic(spark, odd_tables).orderBy("fold").toPandas()
    )
    expected = [
        metric(
            "f1",
            fold_pdf.y,
            predict_logistic_probabilities(
                pdf[pdf.fold != fold], fold_pdf, feature_names
            )
            >= 0.45,
        )
        for fold, fold_pdf in pdf.groupby("fold")
    ]
    assert default_results.f1.tolist() == pytest.approx(expected)
    assert (best_results.f1 >= default_results.f1).all()


def test_full_and_suggested_feature_sets_are_validated_on_same_folds(spark, odd_tables):
    dataset = load_booking_dataset(spark, odd_tables)
    selected = {
        row.feature
        for row in auditing.suggested_feature_set(spark, odd_tables)
        .where("keep")
        .collect()
    }
    pdf, expected = to_pandas_with_folds(dataset), []
    for name, features in (
        ("all", dataset.names),
        ("suggested", dataset.only(selected).names),
    ):
        train, valid = (
            fold_scores(pdf, features, "roc_auc", valid=is_valid)
            for is_valid in (False, True)
        )
        expected.append(
            (name, features, len(pdf), np.mean(train), np.mean(valid), np.std(valid))
        )
    assert_rows(
        training.audit_then_cross_validate(spark, odd_tables), expected, tolerance=1e-6
    )


def test_grid_search_scores_and_ranks_every_candidate(spark, odd_tables, people):
    results = (
        training.grid_search_logistic(spark, odd_tables)
        .toPandas()
        .sort_values("candidate_no")
    )
    assert results.candidate_no.tolist() == list(range(1, 25))
    assert results.equals(results.sort_values(["c", "max_iter"]))
    for c, group in results.groupby("c"):
        assert np.allclose(group.valid_scores.tolist(), fold_scores(*people, c=c))
        assert np.allclose(
            group.train_mean, np.mean(fold_scores(*people, c=c, valid=False))
        )
    assert results["rank"].tolist() == [
        1 + (results.valid_mean > mean + 1e-9).sum() for mean in results.valid_mean
    ]
    assert results.candidate_no[results.is_best].tolist() == [
        results.candidate_no[results["rank"] == 1].min()
    ]


def test_random_search_covers_l1_and_l2_penalties(spark, odd_tables, people):
    results = training.random_search_logistic(spark, odd_tables).toPandas()
    assert len(results.drop_duplicates(["c", "max_iter", "penalty"])) == 50
    assert (
        results.groupby(["c", "penalty"]).valid_scores.agg(
            lambda s: len(set(map(tuple, s)))
        )
        == 1
    ).all()
    for penalty in ("l1", "l2"):
        weakly_regularised = results[(results.penalty == penalty) & (results.c >= 1)]
        assert weakly_regularised.valid_mean.to_numpy() == pytest.approx(
            np.mean(fold_scores(*people)), abs=0.005
        )


def test_search_writes_results_and_refits_best_candidate(planted, tmp_path):
    param_grid = {
        "n_estimators": [4, 12],
        "max_depth": [1, 4, None],
        "max_features": ["sqrt", 0.7],
    }
    report = modelling.search(
        planted, RandomForest(), param_grid, folds=3, metric="roc_auc"
    ).write(str(tmp_path))
    candidates, (best_candidate,) = read_csv_records(
        tmp_path / "candidates"
    ), read_csv_records(tmp_path / "winner")
    mean_scores = [float(row["mean_test_score"]) for row in candidates]
    assert len(mean_scores) == 12
    assert mean_scores == sorted(mean_scores, reverse=True)
    assert float(candidates[0]["mean_fit_seconds"]) > 0
    assert len(read_csv_records(tmp_path / "top_ten")) == 10
    assert best_candidate["params"] == candidates[0]["params"]
    assert report.model.trial.learner == RandomForest(
        **json.loads(best_candidate["params"])
    )
    assert report.model.trial.held_out is None


@pytest.mark.parametrize(
    ("learner", "space"),
    [
        (RandomForest(), {"n_estimators": [2, 100]}),
        (LogisticRegression(), {"max_iter": [1, 100]}),
    ],
)
def test_search_reports_fit_and_score_times_per_candidate(planted, learner, space):
    fast, slow = (
        modelling.search(planted, learner, space, folds=2)
        .result.orderBy("candidate_no")
        .collect()
    )
    assert slow.mean_fit_seconds > 4 * fast.mean_fit_seconds > 0
    assert slow.mean_score_seconds >= fast.mean_score_seconds > 0


def test_custom_classifier_is_tuned_and_cross_validated(spark, small_tables):
    results = (
        training.cross_validate_custom_model(spark, small_tables)
        .toPandas()
        .set_index("metric")
    )
    assert set(results.index) == {*METRICS, "brier", "inputs_used"}
    assert (results.valid_scores.map(len) == 5).all()
    assert results.valid_mean["accuracy"] > 0.8
    assert 0 < results.valid_mean["brier"] < 0.25


def test_custom_classifier_uses_same_folds_and_preprocessing(planted):
    num_train_rows = planted.labelled().rows.count() * 2 / 3
    estimator = classification.LogisticRegression(standardization=False, tol=1e-12)
    c_values = [0.001, 1.0]
    param_grid = {"regParam": [1 / (c * num_train_rows) for c in c_values]}
    ranked_df = modelling.search(
        planted, SparkClassifier(estimator), param_grid, folds=3
    ).result
    pdf = to_pandas_with_folds(planted, folds=3)
    expected = [
        (candidate_no, fold_scores(pdf, planted.names, c=c))
        for candidate_no, c in enumerate(c_values, start=1)
    ]
    assert_rows(ranked_df.select("candidate_no", "test_scores"), expected)


@pytest.mark.parametrize(
    "arguments",
    [
        {"search_type": "clever"},
        {"space": "huge"},
        {"space": {}},
        {"space": {"c": []}},
        {"space": {"c": [-1]}},
        {"space": {"depth": [1]}},
        {"metric": "luck"},
        {"folds": 1},
        {"space": {"c": LogUniform(1, 2)}},
        {"space": {"c": Uniform(-2, -1)}, "search_type": "random"},
    ],
)
def test_search_rejects_invalid_arguments(planted, arguments):
    with pytest.raises(ValueError):
        modelling.search(planted, LogisticRegression(), **arguments)


@pytest.mark.parametrize(
    "arguments", [{"metrics": ["luck"]}, {"metrics": []}, {"threshold": 45}]
)
def test_cross_validate_rejects_invalid_arguments(planted, arguments):
    with pytest.raises(ValueError):
        modelling.cross_validate(planted, LogisticRegression(), **arguments)
