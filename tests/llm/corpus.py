"""Synthetic texts and edge-case tables for the corpus tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievefold.session import create_local_dataframe

SYLLABLES = "ka lo mi ne su ta ré vo ß zen ñu par el in dra ko".split()
# The operators use all of these column names internally.
CLASHING_COLUMNS = "id key row data spans score fingerprint length rest host digest shard site lines leader".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty and very long texts, duplicate rows, a duplicate id and null ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, "One"),
        (
            5,
            f"  {generate_text(60, 5).upper()}\u00a0x\u2003y 😀 e\u0301 İ\x00\x1c <|endoftext|> #1 a&b\r\n",
        ),
        (6, generate_text(50_000, 6)),
        (7, generate_text(80, 7)),
        (7, generate_text(80, 7)),
        (7, generate_text(80, 8)),
        (None, generate_text(80, 9)),
        (None, None),
        (-8, "z" * 5_000),
    ]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal ones."""
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})
    )


def read_sample_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    values = (
        pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
        .to_pydict()
        .values()
    )
    return list(zip(*values, strict=True))


def assert_same_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicate counts, in any order."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    actual_counts = Counter(map(to_hashable, actual.collect()))
    expected_counts = Counter(map(to_hashable, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)!s:.500}\nmissing: {list(expected_counts - actual_counts)!s:.500}"


def find_contiguous_ranges(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Return the maximal half-open ranges of consecutive integers in `positions`."""
    position_set = set(positions)
    starts = sorted(pos for pos in position_set if pos - 1 not in position_set)
    return list(
        zip(
            starts,
            sorted(pos + 1 for pos in position_set if pos + 1 not in position_set),
            strict=True,
        )
    )
