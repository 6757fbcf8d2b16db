"""Queries that score unlabelled rows and write the prediction file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievefold.models.forest import RandomForest
from sievefold.models.logistic import LogisticRegression
from sievefold.plans import submission
from sievefold.plans.manifest import ID, LABEL, ManifestRecipe
from sievefold.queries.tables import (
    load_booking_dataset,
    publish_report,
    read_manifests,
    resolve_output_folder,
)
from sievefold.sources.tables import read_table


def baseline_forest_predictions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict a label for each unlabelled passenger using a small random forest on four raw columns."""
    report = submission.submit_baseline(*read_manifests(spark, folder))
    return publish_report(report, "submission", output).select(ID, LABEL)


def submit_forest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score the unlabelled manifest with the default random forest on the active features."""
    report = submission.submit_manifest(*read_manifests(spark, folder), RandomForest())
    return publish_report(report, "submission", output)


def submit_logistic(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score the unlabelled manifest with logistic regression on the active features."""
    report = submission.submit_manifest(
        *read_manifests(spark, folder), LogisticRegression()
    )
    return publish_report(report, "submission", output)


def submit_logistic_wide(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score the unlabelled manifest with logistic regression on all non-excluded features."""
    recipe = ManifestRecipe(wide=True)
    report = submission.submit_manifest(
        *read_manifests(spark, folder), LogisticRegression(), recipe=recipe
    )
    return publish_report(report, "submission", output)


def tuned_threshold_submission(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score the unlabelled manifest using a decision threshold tuned for F1 by cross-validation."""
    report = submission.submit_tuned(
        *read_manifests(spark, folder), LogisticRegression()
    )
    return publish_report(report, "submission", output).select(
        ID, "probability", "threshold", LABEL
    )


def submit_from_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train on the raw CSV lines under `train/` and score those under `score/`."""
    lines_df = read_table(spark, folder, "passenger_csv_lines")
    train_df, score_df = (
        lines_df.filter(F.col("file_name").startswith(prefix))
        for prefix in ("train/", "score/")
    )
    return submission.submit_lines(
        train_df, score_df, resolve_output_folder(spark, "submission", output)
    ).result


def submit_custom_dataset(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score the unlabelled bookings with the generic submission job, specifying only the ID and label columns."""
    train_dataset = load_booking_dataset(spark, folder)
    score_dataset = load_booking_dataset(spark, folder, "bookings_score")
    return publish_report(
        submission.submit(train_dataset, score_dataset, LogisticRegression()),
        "submission",
        output,
    )
