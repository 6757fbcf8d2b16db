"""Parse typed records from CSV files that each have their own header line.

Spark's CSV reader applies one column order to all files, accepts '41d' as a number and cannot report
the location of a malformed line. These expressions validate each line against its own file's header.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievefold.functions.columns import column, require_columns
from sievefold.functions.text import parse_double, parse_integer
from sievefold.operators.lookup import salted_left_join
from sievefold.session import MAX_BROADCAST_ROWS, materialize, repartition_small_input
from sievefold.sources.lines import (
    HEADER_LINE,
    LINE_COLUMNS,
    ParsedLines,
    body_lines,
    line_content,
)
from sievefold.sources.tables import CSV_DIALECT

# Strings that represent missing values in spreadsheet and DataFrame exports.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
    "NULL",
    "null",
    "None",
)

# A valid field is either fully quoted or does not start with a quote. Possessive quantifiers keep
# matching linear-time, and \G stops matching at the first malformed field.
FIELD_AND_COMMA = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


@dataclass(frozen=True)
class CsvField:
    """Mapping from a CSV header name to an output column of type string, int, bigint or double."""

    header: str
    column: str
    type: str
    required: bool = False


def parse_csv_lines(lines_df: DataFrame, fields: Sequence[CsvField]) -> ParsedLines:
    """Parse numbered lines into `line_id`, `file_name` and one typed column per field.

    Fields missing from a file's header or from the end of a line are null. A line is rejected if
    it has malformed quoting, more fields than its header, a missing required field, or a numeric
    field that cannot be parsed as its declared type.
    """
    require_columns(lines_df, LINE_COLUMNS, "the table of lines")
    typed_df = (
        _join_header_layouts(
            repartition_small_input(body_lines(lines_df)),
            materialize(_parse_header_layouts(lines_df, fields)),
        )
        .withColumn("content", line_content())
        .withColumn("cells", _split_fields(F.col("content")))
        .withColumn(
            "texts",
            F.transform(
                "places", lambda index: _parse_cell_text(F.get("cells", index))
            ),
        )
        .withColumns(
            {
                field.column: _cast_cell(F.col("texts")[i], field.type)
                for i, field in enumerate(fields)
            }
        )
    )
    output_columns = ["line_id", "file_name", *(field.column for field in fields)]
    return ParsedLines.divide(
        typed_df.withColumn("reason", _get_rejection_reason(fields)), output_columns
    )


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share an unknown schema, inferring each column's type from all of its values.

    Missing-value markers are converted to null first, so numeric columns are not inferred as strings.
    """
    raw_df = spark.read.options(**CSV_DIALECT, enforceSchema=False).csv(path)
    text_columns = {
        name: F.when(~column(name).isin(*MISSING_MARKERS), column(name))
        for name in raw_df.columns
    }

    def infer_type(text: Column) -> Column:
        is_bigint, is_double = (
            F.count(_cast_cell(text, dtype)) == F.count(text)
            for dtype in ("bigint", "double")
        )
        return F.when(is_bigint, "bigint").when(is_double, "double").otherwise("string")

    inferred_types = raw_df.agg(*map(infer_type, text_columns.values())).first()
    return raw_df.select(*map(_cast_cell, text_columns.values(), inferred_types)).toDF(
        *text_columns
    )


def _join_header_layouts(body_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Join each line to its file's header layout, broadcasting to avoid a shuffle unless there are too many files."""
    if layouts_df.count() <= MAX_BROADCAST_ROWS:
        return body_df.join(F.broadcast(layouts_df), "file_name", "left")
    return salted_left_join(body_df, layouts_df, "file_name", "line_id")


def _parse_header_layouts(lines_df: DataFrame, fields: Sequence[CsvField]) -> DataFrame:
    """Return each file's header column count (`width`) and the index of each field (`places`, -1 if absent)."""
    headers_df = (
        lines_df.filter(F.col("line_no") == HEADER_LINE)
        .groupBy("file_name")
        .agg(
            F.min_by(F.ltrim(line_content(), F.lit(BYTE_ORDER_MARK)), "line_id").alias(
                "header"
            )
        )
        .select(
            "file_name",
            F.transform(_split_fields(F.col("header")), _unquote).alias("names"),
        )
    )
    field_indices = [
        (F.array_position("names", field.header) - 1).cast("int") for field in fields
    ]
    return headers_df.select(
        "file_name",
        F.size("names").alias("width"),
        F.array(*field_indices).alias("places"),
    )


def _split_fields(content: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(content, F.lit(",")), F.lit(FIELD_AND_COMMA), 1
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def _parse_cell_text(cell: Column) -> Column:
    null_markers = [
        variant for marker in MISSING_MARKERS for variant in (marker, f'"{marker}"')
    ]
    return F.when(~cell.isin(null_markers), _unquote(cell))


def _cast_cell(text: Column, column_type: str) -> Column:
    if column_type == "string":
        return text
    if column_type == "double":
        return parse_double(F.trim(text))
    return parse_integer(F.trim(text), column_type)


def _get_rejection_reason(fields: Sequence[CsvField]) -> Column:
    reason = (
        F.when(F.col("width").isNull(), "file has no header")
        .when(F.array_join("cells", ",") != F.col("content"), "broken quoting")
        .when(F.size("cells") > F.col("width"), "more fields than the header")
    )
    for i, field in enumerate(fields):
        text = F.col("texts")[i]
        if field.required:
            reason = reason.when(text.isNull(), f"{field.header} is missing")
        if field.type != "string":
            cast_failed = text.isNotNull() & F.col(field.column).isNull()
            reason = reason.when(
                cast_failed, f"{field.header} is not a valid {field.type}"
            )
    return reason
