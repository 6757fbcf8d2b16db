"""Tests that streaming results match a single batch regardless of arrival order, batch size and restarts."""

import random
from dataclasses import replace
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sievefold.plans.manifest import ManifestRecipe
from sievefold.queries import streams, submitting
from sievefold.queries.tables import read_manifests
from sievefold.sources.tables import read_stream, read_table
from sievefold.streaming.job import STATE_STORE_SETTINGS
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
from sievefold.streaming.stored_table import MAX_RUNS_PER_PARTITION, StoredTable
from tests.helpers import assert_rows, run_sql
from tests.plain_models import dataset_to_pandas, predict_logistic_probabilities


class FailingTable(StoredTable):
    """Fails the stream after a micro-batch is committed to the table but before it is checkpointed."""

    def commit(self, rows, batch_id):
        super().commit(rows, batch_id)
        raise OSError("made-up failure")


def appending(stream, listed, folder):
    return append_predictions(stream, Scorer.fit_once(*listed, folder), folder)


def upserting(stream, listed, folder):
    return upsert_predictions(
        stream, Scorer.fit_once(*listed, folder), listed[1], folder
    )


FEED = ("passenger_feed", FEED_SCHEMA)
LOG = ("fold_scores", SCORE_LOG_SCHEMA)
JOBS = [
    (streams.stream_score_passengers, *FEED, appending),
    (streams.stream_upsert_predictions, *FEED, upserting),
    (streams.stream_surname_counts, *FEED, count_surnames),
    (
        streams.stream_missing_profile,
        *FEED,
        lambda stream, _, folder: monitor_missing_rates(stream, folder),
    ),
    (
        streams.stream_threshold_metrics,
        *LOG,
        lambda stream, _, folder: monitor_validation_metrics(stream, folder),
    ),
]


@pytest.mark.parametrize(
    ("query", "table", "schema", "build"), JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_out_of_order_events_and_crash_do_not_change_results(
    spark, odd_tables, tmp_path, query, table, schema, build
):
    events = pq.read_table(f"{odd_tables}/{table}.parquet")
    shuffled_indices = random.Random(1).sample(range(len(events)), len(events))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_chunks_and_build_job(*chunk_ids):
        for chunk_id in chunk_ids:
            pq.write_table(
                events.take(shuffled_indices[chunk_id::3]),
                input_dir / f"{chunk_id}.parquet",
            )
        stream = read_stream(spark, str(input_dir), schema, files_per_batch=1)
        return build(stream, read_manifests(spark, odd_tables), str(tmp_path / "job"))

    write_chunks_and_build_job(0).catch_up()
    failing_job = write_chunks_and_build_job(1)
    with pytest.raises(StreamingQueryException):
        replace(failing_job, table=FailingTable(**vars(failing_job.table))).catch_up()
    assert_rows(
        write_chunks_and_build_job(2).catch_up(), query(spark, odd_tables).collect()
    )


def test_events_are_scored_by_model_trained_on_manifests(spark, odd_tables):
    manifests = read_manifests(spark, odd_tables)
    recipe = ManifestRecipe().fit(*manifests)
    labelled = recipe.transform(manifests[0])
    events = replace(recipe, row_id="event_id").transform(
        read_table(spark, odd_tables, "passenger_feed").distinct()
    )
    scores = predict_logistic_probabilities(
        dataset_to_pandas(labelled), dataset_to_pandas(events), labelled.names
    )
    expected = [
        (event_id, score, int(score >= 0.45)) for event_id, score in scores.items()
    ]
    assert_rows(
        streams.stream_score_passengers(spark, odd_tables).drop("passenger_id"),
        expected,
        tolerance=1e-7,
    )


def test_upsert_keeps_latest_prediction_per_passenger(spark, odd_tables):
    latest_by_passenger = {
        row[0]: (None, *row[1:])
        for row in submitting.submit_logistic(spark, odd_tables).collect()
    }
    scored_events = {
        row.event_id: row
        for row in streams.stream_score_passengers(spark, odd_tables).collect()
    }
    ordered_events_sql = (
        "SELECT event_id FROM passenger_feed ORDER BY recorded_at NULLS FIRST, event_id"
    )
    for (event_id,) in run_sql(odd_tables, ordered_events_sql).fetchall():
        latest_by_passenger[scored_events[event_id].passenger_id] = (
            event_id,
            *scored_events[event_id][2:],
        )
    expected = [
        (passenger_id, *prediction)
        for passenger_id, prediction in latest_by_passenger.items()
    ]
    assert_rows(streams.stream_upsert_predictions(spark, odd_tables), expected)


def test_restart_reuses_saved_model_when_manifests_change(spark, odd_tables, tmp_path):
    labelled_df, unlabelled_df = read_manifests(spark, odd_tables)
    original = Scorer.fit_once(labelled_df, unlabelled_df, str(tmp_path))
    reloaded = Scorer.fit_once(
        labelled_df.withColumn("survived", 1 - F.col("survived")),
        labelled_df,
        str(tmp_path),
    )
    assert reloaded.model.weights.tolist() == original.model.weights.tolist()
    assert reloaded.model.trial.preparation == original.model.trial.preparation
    assert_rows(reloaded.counts.read(), original.counts.read().collect())


def test_deduplication_state_uses_rocksdb_without_changing_session_conf(
    spark, odd_tables, tmp_path
):
    stream = read_stream(spark, f"{odd_tables}/passenger_feed.parquet", FEED_SCHEMA)
    query = monitor_missing_rates(stream, str(tmp_path)).start(availableNow=True)
    query.awaitTermination()
    assert "rocksdb" in query.lastProgress.json
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_query_resumes_from_existing_output(spark, odd_tables, tmp_path):
    events = pq.read_table(f"{odd_tables}/passenger_feed.parquet")
    input_dir = tmp_path / "passenger_feed.parquet"
    input_dir.mkdir()
    for table_name in ("passengers_train", "passengers_score"):
        (tmp_path / f"{table_name}.parquet").symlink_to(
            f"{odd_tables}/{table_name}.parquet"
        )
    for i, batch in enumerate([events[:50], events[30:]]):
        pq.write_table(batch, input_dir / f"{i}.parquet")
        counts_df = streams.stream_surname_counts(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert_rows(counts_df, streams.stream_surname_counts(spark, odd_tables).collect())
    assert len(list(tmp_path.glob("out/counts/versions/*.json"))) == 3


def test_small_commits_skip_unaffected_partitions_and_are_idempotent(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = StoredTable(
        spark,
        str(tmp_path),
        "id bigint, n bigint",
        sum_by_id,
        key="id",
        rows_per_part=25,
    )
    table.seed(lambda: spark.range(200).selectExpr("id", "0L AS n"))
    batch_df = spark.range(7, 8, 1, 1).selectExpr("id", "1L AS n")
    unaffected_files = set(table.read().inputFiles()) - set(
        table.matching(batch_df).inputFiles()
    )
    assert len(unaffected_files) == 7

    # Temporarily corrupt the other partitions to verify that the commits never read them.
    original_contents = {
        path: path.read_bytes()
        for path in (Path(unquote(urlparse(uri).path)) for uri in unaffected_files)
    }
    for path in original_contents:
        path.write_bytes(b"unreadable")
    for batch_id in [*range(40), 0, 39]:
        table.commit(batch_df, batch_id)
    assert_rows(table.matching(batch_df), [(7, 40)])
    for path, content in original_contents.items():
        path.write_bytes(content)

    assert_rows(table.read(), [(key, 40 * (key == 7)) for key in range(200)])
    assert unaffected_files < set(table.read().inputFiles())
    assert len(table.matching(batch_df).inputFiles()) <= MAX_RUNS_PER_PARTITION


def test_append_only_table_is_compacted(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    for batch_id in range(0, 40, 2):
        table.commit(spark.range(batch_id, batch_id + 2, 1, 1), batch_id)
    assert_rows(table.read(), zip(range(40)))
    assert len(table.read().inputFiles()) <= MAX_RUNS_PER_PARTITION
