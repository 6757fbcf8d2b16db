"""Shared helpers for row keys, sharding, anti-joins and span merging."""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from sievefold.functions.columns import column
from sievefold.session import MAX_TASKS, broadcast_if_small, stored

SHARDS_PER_TASK = 8


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(column(col_name).cast("string"), F.lit(""))


def text_as_bytes(col_name: str) -> Column:
    """Return a text column as UTF-8 bytes aliased to `data`, treating null as empty."""
    return text_or_empty(col_name).cast("binary").alias("data")


def row_key(id: str, text: str) -> Column:
    """Build a null-safe join `key` from the id and a hash of the text."""
    return F.struct(
        column(id).alias("id"), F.xxhash64(text_or_empty(text)).alias("content")
    ).alias("key")


def get_column_type(df: DataFrame, col_name: str) -> str:
    """Return a column's data type in the form used in schema strings."""
    return df.schema[col_name].dataType.simpleString()


def to_keyed_rows(documents: DataFrame, id: str, text: str) -> DataFrame:
    """Return each row's `key` and its columns nested in a `row` struct to avoid name collisions."""
    return documents.select(row_key(id, text), F.struct("*").alias("row"))


def without(documents: DataFrame, keys: DataFrame, id: str, text: str) -> DataFrame:
    """Return the documents whose `key` is not in `keys`, using a left anti join."""
    excluded_keys_df = broadcast_if_small(
        stored(keys.select("key").distinct(), "rejected")
    )
    return (
        to_keyed_rows(documents, id, text)
        .join(excluded_keys_df, "key", "left_anti")
        .select("row.*")
    )


def group_by_shard(df: DataFrame, shard_key: Column, num_shards: int) -> GroupedData:
    """Group rows by a uniformly distributed `shard_key` modulo `num_shards`, balancing shards across partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_shards,
        MAX_TASKS,
        parallelism * math.ceil(num_shards / SHARDS_PER_TASK / parallelism),
    )
    shard = F.pmod(shard_key, F.lit(num_shards))
    sharded_df = df.withColumns(
        {"task": (shard % num_partitions).cast("int"), "shard": shard}
    )
    return sharded_df.repartitionById(num_partitions, "task").groupBy("task", "shard")


def collect_spans() -> Column:
    """Aggregate the `start` and `stop` columns of a group into `spans`, for `merge_spans`."""
    return F.collect_set(F.struct("start", "stop")).alias("spans")


def merge_spans(df: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent half-open `spans` into sorted, disjoint spans.

    Starts and stops are sorted independently; a merged span ends wherever a stop is less than the next start.
    """
    merged_starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > F.get("stops", i - 1))
    )
    merged_stops = F.filter(
        "stops",
        lambda stop, i: (i == F.size("stops") - 1) | (stop < F.get("starts", i + 1)),
    )
    merged_spans = F.zip_with(
        merged_starts,
        merged_stops,
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )
    return (
        df.withColumns(
            {"starts": F.sort_array("spans.start"), "stops": F.sort_array("spans.stop")}
        )
        .withColumn("spans", merged_spans)
        .drop("starts", "stops")
    )


def array_or_empty(col_name: str) -> Column:
    """Return an array column, replacing null with an empty array."""
    return F.coalesce(col_name, F.array()).alias(col_name)


def covered_length(spans_col: str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
