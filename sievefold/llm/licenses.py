"""License detection by canonical digest, using only built-in Spark functions.

Texts are normalized to a canonical form that ignores what the SPDX matching guidelines treat as
immaterial: case, whitespace, punctuation, list numbers, copyright lines and spelling variants.
The SHA-256 of that form is then hash-joined to the digests of known licenses. Each document is
matched both in full, to detect license files, and line by line, to detect embedded notices.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievefold.llm.license_texts import LONG_TEXT_DIGESTS, get_known_license_texts
from sievefold.llm.rows import row_key, text_or_empty
from sievefold.session import broadcast_if_small, create_local_dataframe, stored

# Matches a copyright statement at the start of a lowercased line, up to "all rights reserved" if present.
COPYRIGHT_PATTERN = r"(?:copyright:?\h*+(?:©|\(c\)|\d{4}|[<\[{]y)|©|\(c\)\h*+\d{4}).*?(?=all rights reserved|$)"
# Matches a standalone "2." or "(b)" anywhere in a line, since rewrapping moves these to and from line starts.
LIST_NUMBER_PATTERN = (
    r"(?=(?:[a-z]|\d\d?)[.)](?!\S))(?<![^\s(])(?<!version\W{1,20})\w++"
)
PUNCTUATION_PATTERN = r"[^a-z\n\p{L}\p{N}]++"
# Match list numbers only where a word can start, to avoid testing the pattern at every letter.
IGNORED_TEXT_PATTERN = rf"(?m)^(?:[\h#*/;%!<>-]*+{COPYRIGHT_PATTERN}|{LIST_NUMBER_PATTERN})|{PUNCTUATION_PATTERN}(?:{LIST_NUMBER_PATTERN})?+"
RIGHTS_RESERVED_PHRASE = "allrightsreserved"

# Spelling variants mapped to their canonical forms. Applied after spaces and hyphens are removed.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}


def canonicalize_lines(text: Column) -> Column:
    """Split a text into canonical lines containing only letters and digits, dropping empty lines."""
    stripped = F.regexp_replace(
        F.replace(F.lower(text), F.lit("&"), F.lit("and")), IGNORED_TEXT_PATTERN, ""
    )
    normalized = reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        SPELLING_VARIANTS.items(),
        stripped,
    )
    return F.array_remove(F.split(normalized, "\n"), "")


def full_text_digest(lines: Column) -> Column:
    """Hash the concatenated canonical lines, ignoring "all rights reserved" unless it is the only content."""
    body = F.replace(F.array_join(lines, ""), F.lit(RIGHTS_RESERVED_PHRASE))
    fallback = F.when(F.size(lines) > 0, RIGHTS_RESERVED_PHRASE).otherwise("")
    return F.sha2(F.coalesce(F.nullif(body, F.lit("")), fallback), 256)


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue: each row has a `license` and either its `text` or, if long, its `digest`."""
    rows = [(name, text, None) for name, text in get_known_license_texts()]
    rows += [
        (name, None, digest)
        for name, digests in LONG_TEXT_DIGESTS.items()
        for digest in digests
    ]
    return create_local_dataframe(
        spark, rows, "license string, text string, digest string"
    )


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory with one file per license, named `<license>` or `<license>.txt`."""
    files_df = spark.read.text(directory, wholetext=True)
    return files_df.select(
        F.regexp_replace("_metadata.file_name", r"\.txt$", ""), "value"
    ).toDF("license", "text")


def scan_licenses(
    documents: DataFrame,
    catalogue: DataFrame | None = None,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's `id`, its canonical `digest`, and the licenses it matches in `catalogue`.

    Each catalogue row has a `license` and either its `text` or, in an optional column, its canonical `digest`.
    `text_license` is the license that matches the entire document, or null; ties resolve to the
    first name in sort order. `licenses` is a sorted array of all licenses that match the entire
    document or an entire line. Null, empty and wordless texts get the empty-string digest and no license.
    Duplicate rows are preserved, catalogue rows with no license name or with neither words nor a digest
    are ignored, and empty input produces an empty result.
    """
    if catalogue is None:
        catalogue = builtin_catalogue(documents.sparkSession)
    lookup_df = (
        _catalogue_digests(catalogue)
        .groupBy("digest")
        .agg(F.collect_set("license").alias("found"))
    )
    lookup_df = broadcast_if_small(stored(lookup_df, "licenses"))

    digests = F.array_prepend(
        F.transform("lines", lambda line: F.sha2(line, 256)),
        full_text_digest(F.col("lines")),
    )
    is_full_text = F.col("place") == 0
    return (
        documents.select(
            row_key(id, text), canonicalize_lines(text_or_empty(text)).alias("lines")
        )
        .select("key", F.posexplode_outer(digests).alias("place", "digest"))
        .join(lookup_df, "digest", "left")
        .filter(is_full_text | F.col("found").isNotNull())
        .groupBy("key")
        .agg(
            F.count_if(is_full_text).alias("copies"),
            F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.min(F.when(is_full_text, F.array_min("found"))).alias("text_license"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("found")))).alias(
                "licenses"
            ),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(F.col("key.id").alias(id), "digest", "text_license", "licenses")
    )


def _catalogue_digests(catalogue: DataFrame) -> DataFrame:
    provided_digest = (
        F.lower("digest")
        if "digest" in catalogue.columns
        else F.lit(None).cast("string")
    )
    entries_df = catalogue.select(
        "license",
        provided_digest.alias("given"),
        canonicalize_lines(text_or_empty("text")).alias("lines"),
    )
    digest = F.when(F.size("lines") > 0, full_text_digest(F.col("lines"))).otherwise(
        F.col("given")
    )
    return entries_df.select("license", digest.alias("digest")).dropna()
