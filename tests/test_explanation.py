"""Test feature importance, partial dependence and feature elimination against reference logistic regression fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from sievefold.models import logistic
from sievefold.models.logistic import LogisticRegression
from sievefold.models.training import TrainingSet
from tests.helpers import assert_rows
from tests.plain_models import (
    fit_logistic,
    metric,
    preprocess_features,
)


def reference_elimination_path(pdf, features: list[str]) -> list[list[str]]:
    """Return the feature subsets selected by recursive feature elimination, from one feature up to all of them."""
    path = [list(features)]
    while len(path[0]) > 1:
        weakest_index = np.abs(
            fit_logistic(preprocess_features(pdf, pdf, path[0]), pdf.y)[:-1]
        ).argmin()
        path.insert(
            0, [name for index, name in enumerate(path[0]) if index != weakest_index]
        )
    return path


def test_category_seen_once_is_encoded_in_every_fold(planted):
    rare_category_df = planted.rows.withColumn(
        "kind", F.when(F.col("id") == 1, "rare").otherwise(F.col("kind"))
    )
    with TrainingSet.in_folds(planted.with_rows(rare_category_df)) as training:
        preprocessors = [
            trial.preparation
            for trial in LogisticRegression().comparable_trials(training, False)
        ]
    assert "cat__kind_rare" in preprocessors[-1].names
    assert all(
        preprocessor.names == preprocessors[-1].names for preprocessor in preprocessors
    )
    assert len({preprocessor.inputs[0].centre for preprocessor in preprocessors}) == 6
