"""Tests for reading raw files and publishing output. All file contents are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sievefold.plans.manifest import MANIFEST_FIELDS
from sievefold.session import create_local_dataframe
from sievefold.sources import folders
from sievefold.sources.headed_csv import parse_csv_lines, read_inferred_csv
from sievefold.sources.tables import read_written_csv, write_csv
from tests.helpers import assert_rows, settings


def test_long_fields_are_not_truncated_and_headerless_files_are_rejected(spark):
    long_name = 'a,"' * 50_000
    escaped_name = long_name.replace('"', '""')
    lines = [
        (1, "a", 1, "PassengerId,Name"),
        (2, "a", 2, f'1,"{escaped_name}"'),
        (3, "b", 2, "2,x"),
    ]
    schema = "line_id bigint, file_name string, line_no int, line_text string"
    parsed = parse_csv_lines(
        create_local_dataframe(spark, lines, schema), MANIFEST_FIELDS
    )
    assert_rows(parsed.records.select("full_name"), [(long_name,)])
    assert_rows(parsed.rejected.select("reason"), [("file has no header",)])


def test_schema_is_inferred_after_null_markers_are_removed(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,a.b,code,note\n1,NA,12D," x, ""y"" "\n2,2.5,7,null\n'
    )
    df = read_inferred_csv(spark, str(tmp_path))
    assert df.dtypes == [
        ("id", "bigint"),
        ("a.b", "double"),
        ("code", "string"),
        ("note", "string"),
    ]
    assert_rows(df, [(1, None, "12D", ' x, "y" '), (2, 2.5, "7", None)])


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (1, ' a, "b" ', 0.1 + 0.2),
        (2, None, None),
        (3, "two\nlines\\", -1e-300),
        (4, "#a\r\nb\r", 1.0),
    ]
    df = create_local_dataframe(spark, rows, "id int, text string, number double")
    write_csv(df, str(tmp_path / "out"))
    assert_rows(
        read_written_csv(spark, str(tmp_path / "out"), df.schema), rows, tolerance=0
    )


def test_overwrite_keeps_backup_of_previous_output(spark, tmp_path):
    path = str(tmp_path / "out")
    write_csv(spark.range(5), path)
    write_csv(spark.range(7, 8), path)
    assert_rows(read_written_csv(spark, path, "id bigint"), [(7,)])
    (backup_path,) = tmp_path.glob("out.replaced-*")
    assert read_written_csv(spark, str(backup_path), "id bigint").count() == 5


def test_failed_write_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "out")
    write_csv(spark.range(1), path)
    with pytest.raises(PySparkException):
        write_csv(spark.range(9).select((1 / (F.col("id") - 8)).alias("id")), path)
    assert_rows(read_written_csv(spark, path, "id bigint"), [(0,)])


def test_failure_between_renames_rolls_back_to_previous_output(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "out")
    original_rename = folders._rename

    def fail_staging_rename(session, source, target):
        if ".staging-" in source:
            raise OSError("made-up failure")
        original_rename(session, source, target)

    write_csv(spark.range(1), path)
    monkeypatch.setattr(folders, "_rename", fail_staging_rename)
    with pytest.raises(OSError):
        write_csv(spark.range(5), path)
    assert_rows(read_written_csv(spark, path, "id bigint"), [(0,)])
    assert [entry.name for entry in tmp_path.iterdir()] == ["out"]


def test_next_run_recovers_from_crash_between_renames(spark, tmp_path):
    for dir_name, row_count in {
        "out.replaced-1": 1,
        "out.staging-1": 2,
        "out.staging-2": 3,
    }.items():
        write_csv(spark.range(row_count), str(tmp_path / dir_name))
    folders.recover_interrupted_publish(spark, str(tmp_path / "out"))
    assert read_written_csv(spark, str(tmp_path / "out"), "id bigint").count() == 2


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]
