"""Schema and feature engineering for passenger manifests."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievefold.dataset import Dataset
from sievefold.functions.columns import require_columns
from sievefold.functions.numbers import positive_log10
from sievefold.functions.text import (
    extract_serial_number,
    equality_flag,
    fill_constant,
    first_character,
    leading_field,
    letter_tokens,
    split_on_whitespace,
)
from sievefold.operators.encoding import (
    level_indicators,
    collect_vocabulary,
    terms,
    token_flags,
    join_tokens,
    with_indicators,
)
from sievefold.operators.lookup import (
    with_key_frequency,
    count_by_key,
    with_stored_frequency,
)
from sievefold.session import materialize, repartition_small_input
from sievefold.sources.headed_csv import CsvField, parse_csv_lines
from sievefold.sources.lines import read_lines

ID, LABEL = "passenger_id", "survived"

# Schema of a manifest CSV file.
MANIFEST_FIELDS = (
    CsvField("PassengerId", ID, "bigint", required=True),
    CsvField("Survived", LABEL, "int"),
    CsvField("Pclass", "pclass", "int"),
    CsvField("Name", "full_name", "string"),
    CsvField("Sex", "sex", "string"),
    CsvField("Age", "age", "double"),
    CsvField("SibSp", "sibsp", "int"),
    CsvField("Parch", "parch", "int"),
    CsvField("Ticket", "ticket", "string"),
    CsvField("Fare", "fare", "double"),
    CsvField("Cabin", "cabin", "string"),
    CsvField("Embarked", "embarked", "string"),
)
RECORD_FIELDS = tuple(
    field for field in MANIFEST_FIELDS if field.column not in (ID, LABEL)
)
SUBMISSION_HEADER = {ID: "PassengerId", LABEL: "Survived"}
UNKNOWN_CABIN = "Unknown"

# Feature sets. The wide set is extended with an indicator column for each ticket token and deck.
BASELINE_FEATURES = ("pclass", "sex", "sibsp", "parch")
ACTIVE_FEATURES = (
    "pclass",
    "male",
    "age",
    "name_length",
    "same_lastname_count",
    "fare",
    "ticket_number",
    "ticket_number_length",
    "deck_u",
)
WIDE_FEATURES = (
    "pclass",
    "male",
    "sibsp",
    "parch",
    "age",
    "name_length",
    "same_lastname_count",
    "fare",
    "embarked",
    "cabin_count",
    "ticket_number",
    "ticket_number_length",
)

# Features excluded from models unless the caller provides a custom list.
DEFAULT_EXCLUSIONS = (
    "sibsp",
    "deck_A",
    "deck_G",
    "deck_T",
    "ticket_token_ah",
    "ticket_token_basle",
    "ticket_token_c",
    "ticket_token_e",
    "ticket_token_fa",
    "ticket_token_line",
    "ticket_token_p",
    "ticket_token_paris",
    "ticket_token_sc",
    "ticket_token_sco",
    "ticket_token_so",
    "ticket_token_ston",
    "ticket_token_sw",
    "ticket_token_we",
)

TERM_KINDS = ("surname", "ticket_token", "deck")
ACTIVE_SOURCES = ("pclass", "full_name", "sex", "age", "ticket", "fare", "cabin")


def parse_manifest(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse each valid line into a passenger row with `line_id` and `file_name`.

    Malformed lines are written to `quarantine_path`.
    """
    return parse_csv_lines(lines, MANIFEST_FIELDS).quarantine(quarantine_path)


def read_manifest_csv(
    spark: SparkSession, folder: str, quarantine_path: str
) -> DataFrame:
    """Run `parse_manifest` on a folder of CSV files with header rows."""
    return parse_manifest(read_lines(spark, folder), quarantine_path)


def with_surname(manifest: DataFrame) -> DataFrame:
    """Add a `surname` column containing the name up to its first comma, without normalization."""
    return manifest.withColumn("surname", leading_field(F.col("full_name")))


def cabin_or_default() -> Column:
    """Return the cabin, filling missing values with a placeholder that counts as one cabin on deck U."""
    return fill_constant(F.col("cabin"), UNKNOWN_CABIN)


def surname_counts(*manifests: DataFrame) -> DataFrame:
    """Return the row count `n` per `surname` across all manifests."""
    return count_by_key(
        with_surname(_union_manifests(manifests, ["full_name"])), "surname"
    )


def extract_manifest_terms(
    *manifests: DataFrame, kinds: Sequence[str] = TERM_KINDS
) -> DataFrame:
    """Return a `kind, term` row for each occurrence of a surname, ticket token or deck in the manifests."""
    term_exprs = {
        "surname": F.array("surname"),
        "ticket_token": letter_tokens(F.col("ticket")),
        "deck": F.array(first_character(cabin_or_default())),
    }
    df = with_surname(_union_manifests(manifests, ["full_name", "ticket", "cabin"]))
    return terms(df, {kind: term_exprs[kind] for kind in kinds})


@dataclass(frozen=True)
class ManifestRecipe:
    """Derives the active or `wide` feature set, minus the features in `exclude`. No feature uses the label.

    Fit on the training and scoring manifests together so that they share a feature space.
    `row_id` names the unique row key; override it when a passenger can have multiple rows.
    """

    wide: bool = False
    exclude: Sequence[str] = DEFAULT_EXCLUSIONS
    row_id: str = ID
    counts: DataFrame | None = None
    tokens: Sequence[str] = ()
    decks: Sequence[str] = ()

    def fit(self, *manifests: DataFrame) -> Self:
        """Materialize the surname counts and, for the wide feature set, fit the token and deck vocabularies."""
        counts = materialize(surname_counts(*manifests))
        return replace(self._with_vocabularies(manifests), counts=counts)

    def transform(self, manifest: DataFrame) -> Dataset:
        """Derive features using the fitted state. Null or unseen surnames get a count of 1."""
        if self.counts is None:
            raise RuntimeError("fit the recipe before preparing new rows with it")
        df = self._row_features(manifest)
        return self._dataset(
            with_stored_frequency(
                df, self.counts, "surname", self.row_id, "same_lastname_count"
            )
        )

    def fit_transform(self, manifest: DataFrame) -> Dataset:
        """Fit on a single manifest and derive its features. Null names get a null surname count."""
        df = self._row_features(manifest)
        return self._with_vocabularies([manifest])._dataset(
            with_key_frequency(df, "surname", self.row_id, "same_lastname_count")
        )

    def _with_vocabularies(self, manifests: Sequence[DataFrame]) -> Self:
        if not self.wide:
            return self
        tokens, decks = collect_indicator_vocabularies(*manifests)
        return replace(self, tokens=tokens, decks=decks)

    def _row_features(self, manifest: DataFrame) -> DataFrame:
        source_cols = (
            [field.column for field in RECORD_FIELDS] if self.wide else ACTIVE_SOURCES
        )
        require_columns(manifest, [self.row_id, *source_cols], "the manifest")
        return with_row_features(repartition_small_input(manifest))

    def _dataset(self, df: DataFrame) -> Dataset:
        features = WIDE_FEATURES if self.wide else ACTIVE_FEATURES
        dataset = Dataset.describe(df, self.row_id, LABEL, features)
        if self.wide:
            dataset = with_ticket_and_deck_indicators(dataset, self.tokens, self.decks)
        return dataset.without(self.exclude)


def collect_indicator_vocabularies(
    *manifests: DataFrame,
) -> tuple[list[str], list[str]]:
    """Collect the sorted ticket token and deck vocabularies from the manifests."""
    vocabulary = collect_vocabulary(
        extract_manifest_terms(*manifests, kinds=["ticket_token", "deck"])
    )
    return vocabulary.get("ticket_token", []), vocabulary.get("deck", [])


def with_row_features(manifest: DataFrame) -> DataFrame:
    """Add the features that depend only on a single passenger record."""
    derived_cols = {
        "male": equality_flag(F.col("sex"), "male"),
        "name_length": F.length("full_name"),
        "ticket_pieces": split_on_whitespace(F.col("ticket")),
        "ticket_tokens": join_tokens(letter_tokens(F.col("ticket"))),
        "cabin_count": F.size(split_on_whitespace(cabin_or_default())),
        "deck": first_character(cabin_or_default()),
    }
    return (
        with_surname(manifest)
        .withColumns(derived_cols)
        .withColumn("deck_u", equality_flag(F.col("deck"), UNKNOWN_CABIN[0]))
        .withColumn("ticket_number", extract_serial_number(F.col("ticket_pieces")))
        .withColumn("ticket_number_length", positive_log10(F.col("ticket_number")))
    )


def with_ticket_and_deck_indicators(
    dataset: Dataset, tokens: Sequence[str], decks: Sequence[str]
) -> Dataset:
    """Append `ticket_token_<token>` and `deck_<deck>` indicator features. Unseen values set no indicator."""
    indicators = [
        *token_flags("ticket_token", F.col("ticket_tokens"), tokens),
        *level_indicators("deck", F.col("deck"), decks),
    ]
    return with_indicators(dataset, indicators)


def _union_manifests(
    manifests: Sequence[DataFrame], columns: Sequence[str]
) -> DataFrame:
    for manifest in manifests:
        require_columns(manifest, columns, "the manifest")
    return reduce(
        DataFrame.unionByName, (manifest.select(*columns) for manifest in manifests)
    )
