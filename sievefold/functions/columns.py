"""Helpers for safely referencing columns and building SQL literals that may contain special characters."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Generating code for more expressions than this in one method takes Spark seconds and gigabytes of memory.
MAX_CODEGEN_ELEMENTS = 400


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def string_literal(text: str) -> str:
    """Return `text` as a SQL string literal, hex-encoded to prevent SQL injection."""
    return f"CAST(X'{text.encode().hex()}' AS string)"


def constant_array(elements: Sequence[str], element_type: str) -> Column:
    """Build an array of SQL literals. Parsing one expression is much faster than hundreds of `Column` calls."""
    return F.expr(
        f"array({', '.join(elements)})"
        if elements
        else f"CAST(array() AS array<{element_type}>)"
    )


def sql_array(elements: Sequence[str], element_type: str) -> Column:
    """Build an array of any number of SQL expressions. Long arrays are wrapped in `transform` to bypass codegen."""
    array = constant_array(elements, element_type)
    return (
        array
        if len(elements) <= MAX_CODEGEN_ELEMENTS
        else F.transform(array, lambda element: element)
    )


def array_of(names: Iterable[str], element_type: str) -> Column:
    """Combine the named columns into an array of `element_type`."""
    return sql_array(
        [f"CAST({quoted(name)} AS {element_type})" for name in names], element_type
    )


def string_array(strings: Iterable[str]) -> Column:
    """Build an array of string literals."""
    return constant_array([string_literal(text) for text in strings], "string")


def name_at(names: Sequence[str], position: Column) -> Column:
    """Return the element of `names` at a zero-based position."""
    return F.get(string_array(names), position)


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Raise a `ValueError` listing all missing columns, since Spark's analysis error reports only the first."""
    available_cols = df.columns
    missing_cols = [name for name in names if name not in available_cols]
    if missing_cols:
        raise ValueError(
            f"{description} lacks the columns {missing_cols}; it has {available_cols}"
        )
