"""Test helpers for order-independent DataFrame comparison and query plan inspection."""

import contextlib
import csv
import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession


def run_sql(folder: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Execute DuckDB SQL with the folder's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.execute(sql)


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    expected = run_sql(folder, sql)
    assert actual.columns == [column[0] for column in expected.description]
    assert_rows(actual, expected.fetchall())


def assert_rows(
    actual: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual.collect(), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(
            row, expected_row, tolerance
        ), f"found {row}, expected {expected_row}"


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def read_csv_records(folder: Path) -> list[dict[str, str]]:
    """Read the records from a folder of CSV files with headers, in file order."""
    part_files = sorted(folder.glob("part-*"))
    return [
        record
        for path in part_files
        for record in csv.DictReader(io.StringIO(path.read_text()))
    ]


def write_lines_as_files(
    tables_folder: str, table_name: str, output_folder: Path
) -> None:
    """Reconstruct the source files from a table of numbered lines."""
    sql = f"SELECT file_name, string_agg(line_text, chr(10) ORDER BY line_no) FROM {table_name} GROUP BY 1"
    for name, text in run_sql(tables_folder, sql).fetchall():
        (output_folder / name).parent.mkdir(parents=True, exist_ok=True)
        (output_folder / name).write_bytes(text.encode())


@contextlib.contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration within a `with` block."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_key(row: tuple) -> str:
    def normalize(value: object) -> object:
        if isinstance(value, list):
            return len(value)
        return f"{value + 0.0:.4f}" if isinstance(value, int | float) else value

    return repr([normalize(value) for value in row])
