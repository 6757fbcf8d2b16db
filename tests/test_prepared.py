"""Tests that custom preprocessing is refitted on each training split, for every job type."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, VectorAssembler

from sievefold.evaluation.validation import FoldModels
from sievefold.models.logistic import LogisticRegression
from sievefold.models.prepared import PreprocessedLearner
from sievefold.models.training import TrainingSet
from sievefold.operators.stages import unit_range_pipeline
from sievefold.plans import modelling, submission
from sievefold.queries.tables import load_booking_dataset
from sievefold.queries.training import cross_validate_custom_preparation
from tests.helpers import assert_rows, read_csv_records
from tests.plain_models import (
    fit_logistic,
    to_pandas_with_folds,
    dataset_to_pandas,
    metric,
)


def reference_inputs(
    train_pdf: pd.DataFrame, pdf: pd.DataFrame, features
) -> np.ndarray:
    columns = []
    for feature in features:
        train_col = train_pdf[feature.name]
        values = pdf[feature.name]
        if feature.is_text:
            columns.append(
                values.map(repr)
                .map(train_pdf.y.groupby(train_col.map(repr)).mean())
                .fillna(train_pdf.y.mean())
            )
        elif train_col.nunique() < 2:
            columns.append(np.zeros(len(pdf)))
        else:
            columns.append(
                (values.fillna(train_col.median()) - train_col.min())
                / (train_col.max() - train_col.min())
            )
    return np.array(columns, float).T


def reference_probabilities(
    train_pdf: pd.DataFrame, pdf: pd.DataFrame, features, c: float = 1.0
) -> np.ndarray:
    weights = fit_logistic(
        reference_inputs(train_pdf, train_pdf, features), train_pdf.y, c
    )
    return 1 / (
        1
        + np.exp(
            -reference_inputs(train_pdf, pdf, features) @ weights[:-1] - weights[-1]
        )
    )


@pytest.fixture
def stock_pipeline(spark) -> Pipeline:
    imputer = Imputer(inputCol="hint", outputCol="filled")
    return Pipeline(
        stages=[
            imputer,
            VectorAssembler(inputCols=["signal", "filled"], outputCol="inputs"),
        ]
    )


def test_bookings_are_preprocessed_and_scored_out_of_fold(spark, odd_tables, tmp_path):
    dataset = load_booking_dataset(spark, odd_tables)
    pdf, expected = to_pandas_with_folds(dataset), []
    for fold, valid_pdf in pdf.groupby("fold"):
        train_pdf = pdf[pdf.fold != fold]
        train_probs, valid_probs = (
            reference_probabilities(train_pdf, split, dataset.features)
            for split in (train_pdf, valid_pdf)
        )
        aucs = metric("roc_auc", train_pdf.y, train_probs), metric(
            "roc_auc", valid_pdf.y, valid_probs
        )
        inputs = reference_inputs(train_pdf, valid_pdf, dataset.features).tolist()
        expected += [
            (i, valid_pdf.y[i], fold, *values, *aucs)
            for i, *values in zip(valid_pdf.index, inputs, valid_probs, strict=True)
        ]
    assert_rows(
        cross_validate_custom_preparation(spark, odd_tables, str(tmp_path)),
        expected,
        tolerance=1e-7,
    )
    (summary,) = read_csv_records(tmp_path / "summary")
    assert float(summary["gap"]) == pytest.approx(
        float(summary["train_mean"]) - float(summary["valid_mean"])
    )


def test_builtin_spark_ml_stages_are_refitted_per_fold(planted, stock_pipeline):
    with TrainingSet.in_folds(planted, folds=3) as training_set:
        models = FoldModels.fit(
            training_set, PreprocessedLearner(LogisticRegression(), stock_pipeline)
        ).models
    pdf = to_pandas_with_folds(planted, folds=3)
    imputed_values = [
        model.preparation.transformer.stages[0].surrogateDF.first().hint
        for model in models
    ]
    assert imputed_values == pytest.approx(
        [pdf.hint[pdf.fold != fold].mean() for fold in (1, 2, 3)]
    )


def test_search_refits_preprocessing_with_best_model_for_scoring(planted):
    learner = PreprocessedLearner(LogisticRegression(), unit_range_pipeline)
    search_result = modelling.search(planted, learner, {"c": [0.001, 10.0]}, folds=2)
    pdf = dataset_to_pandas(planted)
    expected = reference_probabilities(
        pdf.dropna(subset="y"), pdf, planted.features, c=10.0
    )
    scored_df = submission.predict(
        search_result.model, planted.with_rows(planted.rows.drop("label"))
    ).result
    assert_rows(
        scored_df.select("id", "probability"),
        zip(pdf.index, expected, strict=True),
        tolerance=1e-7,
    )
