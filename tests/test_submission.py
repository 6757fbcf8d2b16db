import pytest
from pyspark.sql import functions as F

from sievefold.dataset import Dataset
from sievefold.models.logistic import LogisticRegression
from sievefold.plans import submission
from sievefold.plans.manifest import ManifestRecipe
from sievefold.queries import submitting, training
from sievefold.queries.tables import load_booking_dataset, read_manifests
from sievefold.session import create_local_dataframe
from tests.helpers import assert_rows, write_lines_as_files, read_csv_records
from tests.plain_models import dataset_to_pandas, predict_logistic_probabilities, metric


def expected_predictions(
    labelled: Dataset, unlabelled: Dataset, threshold: float = 0.45
) -> list[tuple]:
    scores = predict_logistic_probabilities(
        dataset_to_pandas(labelled), dataset_to_pandas(unlabelled), labelled.names
    )
    return [
        (row_id, score, int(score >= threshold)) for row_id, score in scores.items()
    ]


def transform_with_shared_recipe(manifests, **options) -> list[Dataset]:
    recipe = ManifestRecipe(**options).fit(*manifests)
    return [recipe.transform(df) for df in manifests]


@pytest.mark.parametrize(
    ("query", "wide"),
    [(submitting.submit_logistic, False), (submitting.submit_logistic_wide, True)],
)
def test_manifest_predictions_match_reference_model(spark, tables, query, wide):
    expected = expected_predictions(
        *transform_with_shared_recipe(read_manifests(spark, tables), wide=wide)
    )
    assert_rows(query(spark, tables), expected, tolerance=1e-7)


def test_custom_dataset_predictions_match_reference_model(spark, tables):
    expected = expected_predictions(
        load_booking_dataset(spark, tables),
        load_booking_dataset(spark, tables, "bookings_score"),
    )
    assert_rows(
        submitting.submit_custom_dataset(spark, tables), expected, tolerance=1e-7
    )


def test_rerunning_csv_submission_writes_one_complete_prediction_file(
    spark, small_tables, tmp_path
):
    write_lines_as_files(small_tables, "passenger_csv_lines", tmp_path)
    for threshold in (0.9, 0.45):
        submission.submit_csv_folders(
            spark,
            str(tmp_path / "train"),
            str(tmp_path / "score"),
            str(tmp_path / "out"),
            threshold=threshold,
        )
    records = read_csv_records(tmp_path / "out/submission")
    expected_df = submitting.submit_from_csv(spark, small_tables).select(
        "passenger_id", "survived"
    )
    assert list(records[0]) == ["PassengerId", "Survived"]
    assert_rows(expected_df, [map(int, row.values()) for row in records])
    assert len(read_csv_records(tmp_path / "out/first_predictions")) == 10
    assert sum(
        int(row["n"]) for row in read_csv_records(tmp_path / "out/class_counts")
    ) == len(records)
    assert not spark.read.parquet(
        f"{tmp_path}/out/quarantine/training", f"{tmp_path}/out/quarantine/scoring"
    ).isEmpty()


def test_tuned_threshold_is_mean_of_best_fold_thresholds(spark, odd_tables):
    scores_pdf = training.out_of_fold_scores(spark, odd_tables).toPandas()
    best_thresholds = [
        max(
            sorted(group.probability),
            key=lambda t: metric("f1", group.survived, group.probability >= t),
        )
        for _, group in scores_pdf.groupby("fold")
    ]
    actual_df = submitting.tuned_threshold_submission(spark, odd_tables)
    assert_rows(actual_df.select("threshold").distinct(), [(sum(best_thresholds) / 5,)])
    expected = expected_predictions(
        *transform_with_shared_recipe(read_manifests(spark, odd_tables)),
        threshold=sum(best_thresholds) / 5,
    )
    assert_rows(actual_df.drop("threshold"), expected, tolerance=1e-7)


def test_tuned_threshold_of_one_half_is_inclusive(spark, small_tables):
    passenger_df = read_manifests(spark, small_tables)[0].limit(1)
    replicated_df = passenger_df.withColumn(
        "passenger_id", F.explode(F.lit(list(range(8))))
    )
    balanced_df = replicated_df.withColumn("survived", F.col("passenger_id") % 2)
    report = submission.submit_tuned(
        balanced_df, replicated_df, LogisticRegression(), folds=2
    )
    assert_rows(
        report.result.select("probability", "threshold", "survived").distinct(),
        [(0.5, 0.5, 1)],
        tolerance=0,
    )


def test_forest_probabilities_are_close_to_logistic_model(spark, odd_tables):
    forest_pdf = (
        submitting.submit_forest(spark, odd_tables).orderBy("passenger_id").toPandas()
    )
    logistic_scores = [
        score
        for _, score, _ in expected_predictions(
            *transform_with_shared_recipe(read_manifests(spark, odd_tables))
        )
    ]
    assert (forest_pdf.probability - logistic_scores).abs().mean() < 0.13
    assert (forest_pdf.survived == (forest_pdf.probability >= 0.45)).all()


def test_baseline_predicts_majority_class_for_large_imbalanced_groups(
    spark, medium_tables
):
    labelled_pdf, unlabelled_pdf = (
        df.toPandas() for df in read_manifests(spark, medium_tables)
    )
    feature_cols = ["pclass", "sex", "sibsp", "parch"]
    predictions_pdf = unlabelled_pdf.merge(
        submitting.baseline_forest_predictions(spark, medium_tables).toPandas()
    )
    assert len(predictions_pdf) == len(unlabelled_pdf)
    assert (
        predictions_pdf.groupby(feature_cols, dropna=False).survived.nunique() == 1
    ).all()
    group_stats = (
        labelled_pdf.groupby(feature_cols).survived.agg(["mean", "count"]).reset_index()
    )
    imbalanced_pdf = predictions_pdf.merge(
        group_stats[
            (group_stats["count"] >= 150) & ~group_stats["mean"].between(0.2, 0.8)
        ]
    )
    assert len(imbalanced_pdf) > 0
    assert (imbalanced_pdf.survived == (imbalanced_pdf["mean"] > 0.5)).all()


def test_baseline_scores_rows_with_nulls_and_unseen_values(spark, odd_tables):
    unlabelled_pdf = read_manifests(spark, odd_tables)[1].toPandas()
    predictions_pdf = unlabelled_pdf.merge(
        submitting.baseline_forest_predictions(spark, odd_tables).toPandas()
    )
    assert predictions_pdf.survived.isin([0, 1]).sum() == len(unlabelled_pdf)
    assert (predictions_pdf.survived == (predictions_pdf.sex != "male")).mean() > 0.9


@pytest.mark.parametrize(
    ("threshold", "expected"),
    [(0.45, [0, 1, 1, 1]), (0.5, [0, 0, 0, 1]), (0.6, [0, 0, 0, 1])],
)
def test_threshold_is_exclusive_only_at_one_half(spark, threshold, expected):
    df = create_local_dataframe(
        spark, [(0.4,), (0.45,), (0.5,), (0.6,)], "probability double"
    )
    assert [
        row[0] for row in df.select(submission.apply_threshold(threshold)).collect()
    ] == expected


def test_submit_rejects_datasets_with_mismatched_features(planted):
    with pytest.raises(ValueError, match="same features"):
        submission.submit(planted, planted.without(["hint"]), LogisticRegression())
