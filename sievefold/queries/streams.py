"""Queries that read a table as a stream, process all available data, and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from sievefold.queries.tables import read_manifests, resolve_output_folder
from sievefold.sources.tables import read_stream, table_path
from sievefold.streaming.monitoring import (
    SCORE_LOG_SCHEMA,
    count_surnames,
    monitor_missing_rates,
    monitor_validation_metrics,
)
from sievefold.streaming.scoring import (
    FEED_SCHEMA,
    Scorer,
    append_predictions,
    upsert_predictions,
)


def stream_score_passengers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append one prediction per feed event, using a logistic regression model fitted once on the manifests."""
    output = resolve_output_folder(spark, "event-predictions", output)
    scorer = Scorer.fit_once(*read_manifests(spark, folder), output)
    return append_predictions(
        _read_passenger_feed(spark, folder), scorer, output
    ).catch_up()


def stream_upsert_predictions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert predictions for the feed's new and corrected records, keeping the latest per passenger."""
    output = resolve_output_folder(spark, "current-predictions", output)
    training_df, scoring_df = read_manifests(spark, folder)
    scorer = Scorer.fit_once(training_df, scoring_df, output)
    return upsert_predictions(
        _read_passenger_feed(spark, folder), scorer, scoring_df, output
    ).catch_up()


def stream_surname_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Increment the manifests' surname counts with new passengers from the feed."""
    output = resolve_output_folder(spark, "surname-counts", output)
    return count_surnames(
        _read_passenger_feed(spark, folder), read_manifests(spark, folder), output
    ).catch_up()


def stream_missing_profile(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute the daily missing-value rate for each field in the feed."""
    return monitor_missing_rates(
        _read_passenger_feed(spark, folder),
        resolve_output_folder(spark, "daily-gaps", output),
    ).catch_up()


def stream_threshold_metrics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute validation metrics per run and fold at the default threshold from the streamed score log."""
    score_stream = read_stream(
        spark, table_path(folder, "fold_scores"), SCORE_LOG_SCHEMA
    )
    return monitor_validation_metrics(
        score_stream, resolve_output_folder(spark, "validation-metrics", output)
    ).catch_up()


def _read_passenger_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_stream(spark, table_path(folder, "passenger_feed"), FEED_SCHEMA)
