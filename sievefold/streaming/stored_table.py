"""A hash-partitioned Parquet table with exactly-once micro-batch commits.

Rows are partitioned by a hash of their key. A batch adds one run of files to each partition that it
touches and leaves the others unchanged. Once a partition has many runs, the next batch that touches
it compacts its newer, smaller runs, so a row is rewritten only a logarithmic number of times.

A batch is committed by writing a small version file that lists the runs of all partitions. Replaying
a batch whose version file exists is a no-op. Runs that the latest version no longer references are
never read again and can be left to the storage retention policy.
"""

import json
import math
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievefold.session import materialize, create_local_dataframe
from sievefold.sources.folders import list_folder, exists, read_text, write_text

ROWS_PER_PARTITION = 250_000
MAX_PARTITIONS = 16_384
MAX_RUNS_PER_PARTITION = 8


class Run(NamedTuple):
    """The folder that one commit wrote for a partition, and its input row count."""

    path: str
    rows: int


# The runs of each partition, oldest first.
Layout = list[list[Run]]


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table that appends or merges micro-batches.

    `merge` reduces rows to one per key and must be associative and commutative. Without it the table
    is append-only. The seed row count determines the number of partitions; a table that is unseeded
    or has no `key` has a single partition.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    key: str | None = None
    rows_per_part: int = ROWS_PER_PARTITION

    def seed(self, build_seed: Callable[[], DataFrame]) -> None:
        """Write the initial rows, which must be unique by key, unless the table is already seeded."""
        if exists(self.spark, self._version_file(0)):
            return
        seed_df = materialize(build_seed())
        num_partitions = (
            min(MAX_PARTITIONS, max(1, math.ceil(seed_df.count() / self.rows_per_part)))
            if self.key
            else 1
        )
        self._add(seed_df, [[] for _ in range(num_partitions)], version=0)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch, unless it has already been committed."""
        if not exists(self.spark, self._version_file(batch_id + 1)):
            self._add(
                materialize(batch_df),
                self._layout(expected_version=batch_id),
                batch_id + 1,
            )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._merged(self._layout())

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key occurs in `keys_df`, pruning partitions that cannot contain them."""
        layout = self._layout()
        distinct_keys_df = keys_df.select(self.key).distinct()
        partition_ids = (
            self._part_sizes(distinct_keys_df, layout) if len(layout) > 1 else [0]
        )
        return self._merged([layout[i] for i in partition_ids]).join(
            distinct_keys_df, self.key, "semi"
        )

    def _add(self, df: DataFrame, layout: Layout, version: int) -> None:
        data_dir = f"data/{version:010d}-{uuid.uuid4().hex[:8]}"
        compacted_runs = []
        for partition_id, size in self._part_sizes(df, layout).items():
            runs = layout[partition_id]
            start = _find_compaction_start([run.rows for run in runs], size)
            compacted_runs += runs[start:]
            runs[start:] = [
                Run(
                    f"{data_dir}/part={partition_id}",
                    size + sum(run.rows for run in runs[start:]),
                )
            ]
        if compacted_runs:
            df = df.unionByName(self._scan(compacted_runs))
        if self.merge is not None and version > 0:
            df = self.merge(df)
        partitioned_df = df.withColumn("part", self._part(layout)).hint(
            "rebalance", "part"
        )
        partitioned_df.write.partitionBy("part").parquet(f"{self.folder}/{data_dir}")
        write_text(self.spark, self._version_file(version), json.dumps(layout))

    def _part(self, layout: Layout) -> Column:
        # Cast to string so that int and bigint keys hash to the same partition.
        return (
            F.pmod(F.xxhash64(F.col(self.key).cast("string")), F.lit(len(layout)))
            if self.key
            else F.lit(0)
        )

    def _part_sizes(self, df: DataFrame, layout: Layout) -> Mapping[int, int]:
        return dict(df.groupBy(self._part(layout).alias("part")).count().collect())

    def _merged(self, partitions: Layout) -> DataFrame:
        df = self._scan(run for runs in partitions for run in runs)
        return (
            self.merge(df)
            if self.merge is not None and any(len(runs) > 1 for runs in partitions)
            else df
        )

    def _scan(self, runs: Iterable[Run]) -> DataFrame:
        if paths := [f"{self.folder}/{run.path}" for run in runs]:
            return self.spark.read.schema(self.schema).parquet(*paths)
        return create_local_dataframe(self.spark, [], self.schema)

    def _layout(self, expected_version: int | None = None) -> Layout:
        """Load the latest layout, listing the version files only if the expected version is missing."""
        version = expected_version
        if version is None or not exists(self.spark, self._version_file(version)):
            matches = (
                re.fullmatch(r"(\d+)\.json", name)
                for name in list_folder(self.spark, f"{self.folder}/versions")
            )
            version = max((int(match[1]) for match in matches if match), default=None)
        if version is None:
            return [[]]
        return [
            list(map(Run._make, runs))
            for runs in json.loads(read_text(self.spark, self._version_file(version)))
        ]

    def _version_file(self, version: int) -> str:
        return f"{self.folder}/versions/{version:010d}.json"


def _find_compaction_start(run_sizes: list[int], batch_size: int) -> int:
    """Return the index of the first run to compact with the batch, or `len(run_sizes)` if there is none.

    Once a partition reaches the run limit, compaction starts at the oldest run that is no larger than
    all newer runs and the batch combined.
    """
    candidates = (
        i
        for i, size in enumerate(run_sizes)
        if size <= batch_size + sum(run_sizes[i + 1 :])
    )
    return (
        next(candidates, len(run_sizes))
        if len(run_sizes) >= MAX_RUNS_PER_PARTITION
        else len(run_sizes)
    )
