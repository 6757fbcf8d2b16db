"""Checkpointed streaming jobs that write to a stored table and can stop and resume at any point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sievefold.session import materialize
from sievefold.streaming.stored_table import StoredTable

# Duplicates are dropped however late they arrive, so no watermark can expire the deduplication state.
# RocksDB keeps that state on disk, and changelog checkpointing uploads only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StreamJob:
    """A job that applies `per_batch` to new or updated rows of `stream` and commits them to `table`.

    `checkpoint` tracks the stream's progress. It determines the table's batch IDs, so the two must
    be retained or deleted together. `present` adds derived values to the stored rows at read time.
    """

    stream: DataFrame
    table: StoredTable
    checkpoint: str
    per_batch: Callable[[DataFrame], DataFrame] = _identity
    present: Callable[[DataFrame], DataFrame] = _identity

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with an optional Spark trigger, such as `processingTime="1 minute"`."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self.commit)
        if trigger:
            writer = writer.trigger(**trigger)
        with _use_rocksdb_state_store(self.stream.sparkSession):
            return writer.start(checkpointLocation=self.checkpoint)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the `result`."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return the current table contents with `present` applied."""
        return self.present(self.table.read())

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch. It is always materialized once, since even a replay must rebuild its state."""
        materialized_df = materialize(batch_df)
        if not materialized_df.isEmpty():
            self.table.commit(self.per_batch(materialized_df), batch_id)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any state store settings that are unset, so a query can copy them at startup."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
