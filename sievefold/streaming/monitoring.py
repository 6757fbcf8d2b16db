"""Streaming counts and metrics, updated incrementally as records and scores arrive."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievefold.functions.numbers import finite
from sievefold.operators.lookup import count_by_key
from sievefold.operators.metrics import (
    confusion_counts,
    filter_valid_scores,
    filter_out_of_fold_scores,
    with_count_metrics,
)
from sievefold.operators.profile import MISSING_THRESHOLD
from sievefold.options import DEFAULT_THRESHOLD
from sievefold.plans.manifest import ID, RECORD_FIELDS, surname_counts, with_surname
from sievefold.sources.headed_csv import CsvField
from sievefold.streaming.job import StreamJob
from sievefold.streaming.stored_table import StoredTable

SCORE_LOG_SCHEMA = (
    "run_id bigint, fold int, side string, sample_id bigint, outcome int, score double"
)


def count_surnames(
    feed: DataFrame, manifests: Sequence[DataFrame], folder: str
) -> StreamJob:
    """Maintain `surname, n, n_added`: the manifest counts, plus 1 per distinct new (passenger, surname) pair."""
    manifest_ids = StoredTable(
        feed.sparkSession, f"{folder}/listed", f"{ID} bigint", key=ID
    )
    manifest_ids.seed(
        lambda: reduce(
            DataFrame.union, (df.select(F.col(ID).cast("bigint")) for df in manifests)
        )
    )

    def count_new_passengers(batch_df: DataFrame) -> DataFrame:
        known_ids_df = manifest_ids.matching(batch_df)
        return count_by_key(
            batch_df.join(known_ids_df, ID, "anti"), "surname"
        ).withColumn("n_added", F.col("n"))

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("surname").agg(
            F.sum("n").alias("n"), F.sum("n_added").alias("n_added")
        )

    schema = "surname string, n bigint, n_added bigint"
    table = StoredTable(
        feed.sparkSession, f"{folder}/counts", schema, sum_counts, key="surname"
    )
    table.seed(
        lambda: surname_counts(*manifests).withColumn(
            "n_added", F.lit(0).cast("bigint")
        )
    )
    surnames_df = with_surname(feed).select(ID, "surname").dropna().dropDuplicates()
    return StreamJob(
        surnames_df, table, f"{folder}/checkpoint", per_batch=count_new_passengers
    )


def monitor_missing_rates(
    feed: DataFrame, folder: str, threshold: float = MISSING_THRESHOLD
) -> StreamJob:
    """Track the daily missing-value rate of each field over deduplicated events."""
    field_names = [field.column for field in RECORD_FIELDS]

    def is_missing(field: CsvField) -> Column:
        value = F.col(field.column)
        return (
            (finite(value) if field.type == "double" else value)
            .isNull()
            .alias(field.column)
        )

    def compute_missing_rates(counts_df: DataFrame) -> DataFrame:
        rate = F.col("n_missing") / F.col("n_events")
        unpivoted_df = counts_df.unpivot(
            ["event_day", "n_events"], field_names, "field", "n_missing"
        )
        return unpivoted_df.select(
            "event_day", "field", "n_events", "n_missing"
        ).withColumns({"missing_rate": rate, "is_high": rate >= threshold})

    event_day = F.to_date(F.coalesce("recorded_at", "received_at")).alias("event_day")
    daily_counts_df = (
        feed.select("event_id", event_day, *map(is_missing, RECORD_FIELDS))
        .dropDuplicates(["event_id"])
        .groupBy("event_day")
        .agg(
            F.count("*").alias("n_events"),
            *(F.count_if(name).alias(name) for name in field_names),
        )
    )
    return _build_running_counts_job(
        daily_counts_df, ["event_day"], folder, compute_missing_rates
    )


def monitor_validation_metrics(
    score_log: DataFrame, folder: str, threshold: float = DEFAULT_THRESHOLD
) -> StreamJob:
    """Track validation metrics at `threshold` per run and fold as scores are logged."""
    keys = ["run_id", "fold"]
    counts_df = confusion_counts(
        filter_out_of_fold_scores(filter_valid_scores(score_log)), keys, threshold
    )
    return _build_running_counts_job(counts_df, keys, folder, with_count_metrics)


def _build_running_counts_job(
    counts_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    present: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Build a job that stores a streaming count aggregation. Counts never decrease, so the maximum is the latest."""

    def get_latest_counts(updates_df: DataFrame) -> DataFrame:
        max_exprs = [
            F.max(name).alias(name) for name in updates_df.columns if name not in keys
        ]
        return updates_df.groupBy(*keys).agg(*max_exprs)

    table = StoredTable(
        counts_df.sparkSession,
        f"{folder}/counts",
        counts_df.schema.toDDL(),
        get_latest_counts,
    )
    return StreamJob(counts_df, table, f"{folder}/checkpoint", present=present)
