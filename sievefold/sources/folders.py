"""File system helpers and atomic output publishing for any storage that Spark can write to.

Output is written to a staging folder next to its destination and renamed into place once complete.
An interrupted run therefore never leaves partial output, and existing data is never deleted.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession

# File name prefixes produced by Spark's writers.
OUTPUT_FILE_PREFIXES = ("part-", "_", ".part-", "._")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with Spark's default file system and working directory, so all tasks resolve it identically."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a `qualify_path` result. Supports mounted folders, HDFS, S3 and GCS."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(path, safe=":/@").replace("s3a://", "s3://", 1)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    staging_path = f"{path}.staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    _rename(spark, staging_path, path)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Register a temporary folder created by this application for deletion on exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def remove_now(spark: SparkSession, path: str) -> None:
    """Immediately delete a folder registered with `remove_at_exit`. Unregistered paths are ignored."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder to write to, and rename it to `path` on success.

    Existing output at `path` is backed up as `<path>.replaced-<time>`. If `path` contains anything
    other than Spark output, it is left unchanged and `FileExistsError` is raised. On failure, the
    previous output is restored and the staging folder is deleted.
    """
    path = path.rstrip("/")
    recover_interrupted_publish(spark, path)
    unexpected_files = [
        name
        for name in list_folder(spark, path)
        if not name.startswith(OUTPUT_FILE_PREFIXES)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{path} holds {unexpected_files[0]!r}, which is not earlier output"
        )
    suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{path}.staging-{suffix}"
    backup_path = f"{path}.replaced-{suffix}"
    try:
        yield staging_path
        if exists(spark, path):
            _rename(spark, path, backup_path)
        _rename(spark, staging_path, path)
    except BaseException:
        if exists(spark, backup_path) and not exists(spark, path):
            _rename(spark, backup_path, path)
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        fs.delete(hadoop_path, True)
        raise


def recover_interrupted_publish(spark: SparkSession, path: str) -> None:
    """Rename the staged output to `path` if a run was killed just after backing up the previous output."""
    if exists(spark, path):
        return
    parent, _, name = qualify_path(spark, path).rpartition("/")
    siblings = list_folder(spark, f"{parent}/")
    suffixes = (sibling.removeprefix(f"{name}.replaced-") for sibling in siblings)
    if interrupted_suffixes := [
        suffix for suffix in suffixes if f"{name}.staging-{suffix}" in siblings
    ]:
        _rename(spark, f"{path}.staging-{max(interrupted_suffixes)}", path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")
