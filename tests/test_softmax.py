import logging
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sievefold.models.persistence import load_model, save_model
from sievefold.models.softmax import train_softmax
from sievefold.operators.metrics import multiclass_metrics
from sievefold.operators.splits import split_holdout
from sievefold.plans.digits import classify
from sievefold.queries.training import classify_digit_images, train_digit_classifier
from sievefold.session import create_local_dataframe
from tests.helpers import assert_rows, read_csv_records


@pytest.fixture(scope="module")
def vectors(spark):
    """Synthetic points clustered around each class's one-hot vector, plus a constant zero feature."""
    noise = np.random.default_rng(1).normal(0, 0.4, (603, 4))
    rows = [
        (i, i % 3, [*(np.eye(4)[i % 3] + noise[i]), 0.0]) for i in range(len(noise))
    ]
    return create_local_dataframe(spark, rows, "id bigint, label int, x array<float>")


def train(df):
    return train_softmax(df, "id", "label", "x", width=5, classes=3, epochs=4)


def test_learning_curve_matches_saved_model_metrics(spark, vectors, tmp_path):
    model, curve_df = train(vectors)
    save_model(spark, model, str(tmp_path))
    logits = load_model(spark, str(tmp_path)).logits(F.col("x"))
    scored_df = vectors.withColumns(
        {
            "logits": logits,
            "held": split_holdout(vectors, "id", ceiling=False).condition,
        }
    )
    train_row, holdout_row = (
        multiclass_metrics(scored_df, ["held"], "logits", "label", 3)
        .orderBy("held")
        .collect()
    )
    assert (train_row.n, holdout_row.n) == (483, 120)
    assert tuple(curve_df.collect()[-1]) == pytest.approx(
        (4, 483, 120, train_row.loss, holdout_row.loss, holdout_row.accuracy)
    )


def test_training_is_independent_of_holdout_rows_and_partitioning(vectors, request):
    baseline_model, _ = train(vectors)
    request.getfixturevalue("many_partitions")
    is_holdout = split_holdout(vectors, "id", ceiling=False).condition
    retrained_model, _ = train(
        vectors.withColumn("label", F.when(is_holdout, 0).otherwise(F.col("label")))
    )
    assert retrained_model.weights == pytest.approx(baseline_model.weights)


def test_digit_classifier_learns_and_logs_loss(spark, medium_tables, caplog):
    with caplog.at_level(logging.INFO, "sievefold"):
        curve_pdf = train_digit_classifier(spark, medium_tables).toPandas()
    assert curve_pdf.epoch_no.tolist() == list(range(1, 11))
    assert curve_pdf.train_loss.is_monotonic_decreasing
    assert curve_pdf.train_loss.iloc[0] < math.log(10)
    assert curve_pdf.holdout_accuracy.iloc[-1] > 0.8
    assert sum("training loss" in message for message in caplog.messages) == 10


def test_small_dataset_is_not_overfitted_in_first_epoch(spark, small_tables):
    curve_pdf = train_digit_classifier(spark, small_tables).toPandas()
    assert curve_pdf.train_loss.iloc[-1] < curve_pdf.train_loss.iloc[0] / 2
    assert curve_pdf.holdout_loss.iloc[0] < math.log(10)


def test_learning_curve_is_finite_for_edge_case_input(spark, odd_tables):
    curve_pdf = train_digit_classifier(spark, odd_tables).toPandas()
    assert (curve_pdf.n_train[0], curve_pdf.n_holdout[0]) == (5, 1)
    assert np.isfinite(curve_pdf).all(axis=None)


def test_images_are_classified_by_saved_model(spark, medium_tables, tmp_path):
    predictions_df = classify_digit_images(spark, medium_tables, str(tmp_path))
    assert predictions_df.agg(F.avg(F.col("is_correct").cast("int"))).first()[0] > 0.8
    images_df = spark.read.parquet(f"{medium_tables}/digit_images.parquet")
    assert len(read_csv_records(tmp_path / "predictions")) == images_df.count()

    pixels = [i % 256 for i in range(784)]
    invalid_images = [
        None,
        [],
        pixels[1:],
        [None, *pixels[1:]],
        [256, *pixels[1:]],
        [-1, *pixels[1:]],
    ]
    input_df = create_local_dataframe(
        spark,
        enumerate([*invalid_images, pixels]),
        "image_id bigint, pixels array<int>",
    )
    logits = (
        np.append(np.array(pixels) / 255, 1)
        @ load_model(spark, f"{tmp_path}/model").weights
    )
    expected = [
        *((image_id, False, None, None) for image_id in range(6)),
        (6, True, logits.tolist(), int(logits.argmax())),
    ]
    assert_rows(classify(input_df, f"{tmp_path}/model").result, expected)
