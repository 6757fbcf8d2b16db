"""Batch and streaming I/O for Parquet tables, and CSV I/O with headers that preserves text exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from sievefold.functions.columns import column
from sievefold.sources.folders import is_file, publishing

# Spark's defaults would escape quotes with backslashes and trim whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the Parquet table `name` in `folder`."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(table_path(folder, name))


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Create a streaming DataFrame from a folder of incoming Parquet files or from a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        # The file stream source only accepts folders and globs, so match the single file with a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return reader.parquet(path)


def write_parquet(rows: DataFrame, path: str) -> None:
    """Publish `rows` as a Parquet folder, replacing any previous output."""
    with publishing(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Publish `rows` as CSV files with headers, replacing any previous output. Nested columns are written as JSON."""
    json_columns = {
        field.name: F.to_json(column(field.name))
        for field in rows.schema
        if not isinstance(field.dataType, AtomicType)
    }
    with publishing(rows.sparkSession, path) as staging_path:
        rows.withColumns(json_columns).write.options(**CSV_DIALECT).csv(staging_path)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files written by `write_csv`, including multiline fields."""
    return spark.read.options(**CSV_DIALECT, multiLine=True).csv(path, schema=schema)
