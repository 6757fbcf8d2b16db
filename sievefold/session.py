"""SparkSession setup, shared temporary storage, and size-checked collect and broadcast helpers."""

import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sievefold.sources.folders import remove_at_exit, remove_now

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SETTING_LOCK = threading.Lock()
# Cleanup callbacks for the temp tables that the current thread writes inside `temporarily`.
CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("removals", default=None)
# Row limit for broadcast joins, assuming at most a few hundred bytes per row.
MAX_BROADCAST_ROWS = 250_000
CONCURRENT_JOBS = 6
# Maximum tasks per stage. Beyond this limit, each task processes more groups instead.
MAX_TASKS = 200_000
# Spark's minimum file split size, and the minimum partition size that justifies a separate task.
SPLIT_BYTES = 4 << 20
REPARTITION_BYTES = 128 << 10

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Let Spark delete checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile longer methods, which plans with dozens of features generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A job runs hundreds of small stages, many of which share the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every expression triples the time taken to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. `spark-submit` supplies the master if none is given."""
    builder = SparkSession.builder.appName("sievefold")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, which must be accessible to every executor.

    On a cluster, it must be configured with `spark.checkpoint.dir`. Only local mode falls back
    to a temporary directory when it is unset.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not folder and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        if not folder:
            folder = f"file:{tempfile.mkdtemp(prefix='sievefold-')}"
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder so that it can be reused even after executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Like `materialize`, but use a temp Parquet table for compact storage, column pruning and size statistics."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        write_temp_table(spark, df.write, prefix)
    )


def write_temp_table(spark: SparkSession, writer: DataFrameWriter, prefix: str) -> str:
    """Write Parquet to a new path in the shared folder, register it for deletion on exit, and return the path.

    The table survives executor loss, so its upstream shuffle files are cleaned up immediately.
    """
    path = new_temp_path(spark, prefix)
    with _shuffle_cleanup_enabled(spark):
        writer.parquet(path)
    remove_at_exit(spark, path)
    if cleanup_stack := CLEANUP_STACK.get():
        cleanup_stack.callback(remove_now, spark, path)
    return path


@contextmanager
def temporarily[T](make: Callable[[], T]) -> Iterator[T]:
    """Yield the result of `make`, then delete the temp tables it wrote in this thread when the block exits."""
    with ExitStack() as cleanup_stack:
        token = CLEANUP_STACK.set(cleanup_stack)
        try:
            result = make()
        finally:
            CLEANUP_STACK.reset(token)
        yield result


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of narrow rows if it is small; otherwise joins shuffle it."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input, which Spark would scan in one or two tasks, before expensive per-row work.

    Inputs large enough to give every core a file split are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    num_partitions = min(num_cores, size_bytes // REPARTITION_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * (1 + size_bytes // SPLIT_BYTES)
        else df
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising `ValueError` rather than truncating if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"found more than {limit:,} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of settings or fitted values as a local relation, so reading it launches no tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size library object using cloudpickle, since workers may not have the package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def run_concurrently[T](
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, unless the session or another thread has already configured it."""
    with SETTING_LOCK:
        was_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        if was_unset:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
