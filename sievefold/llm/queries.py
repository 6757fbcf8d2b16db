"""Queries that run the corpus operators with default settings on a directory of Parquet tables.

The tables are `documents`, `labels` (document annotations), `benchmark` (test items) and `pages` (crawled pages).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievefold.llm import warc
from sievefold.llm.decontamination import find_contamination
from sievefold.llm.extraction import extract_main_text
from sievefold.llm.licenses import scan_licenses
from sievefold.llm.packing import pack_documents
from sievefold.llm.repetition import apply_repetition_rules
from sievefold.llm.reputation import HostReputation, classify_urls
from sievefold.llm.rows import covered_length
from sievefold.llm.simhash import find_near_duplicate_groups
from sievefold.llm.substring_dedup import remove_repeats
from sievefold.llm.tokens import get_tokenizer_path
from sievefold.llm.toxicity import ToxicityLearner, ToxicityModel, score_toxicity
from sievefold.llm.urls import Rule, url_path
from sievefold.session import new_temp_path
from sievefold.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    pieces_df = pack_documents(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(TOKENIZER)
    )
    return with_checksums(pieces_df).drop("token_ids")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licenses each document matches, as a full text or a notice."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scores_df = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scores_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, plus a count and digest of the matched items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        covered_length("spans").alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    flagged_df = apply_repetition_rules(read_table(spark, data_dir, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return flagged_df.select(*leading_cols, *flagged_df.drop(*leading_cols).columns)


def archived_pages(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the pages as WARC to `output_path` (default: a new shared temp directory) and read the records back."""
    pages_df = read_table(spark, data_dir, "pages")
    output_path = output_path or new_temp_path(spark, "archive")
    id_type = pages_df.schema["page_id"].dataType
    return warc.read_records(
        warc.write_archive(pages_df, output_path), output_path
    ).select(
        F.col("page_id").cast(id_type),
        F.coalesce(F.length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to_page").cast(id_type).alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to host reputation.

    Pages are joined to labels on the document id at the end of the URL path. Each page with a
    label becomes a training example, marked bad if the document is toxic or of low quality.
    """
    pages_df = read_table(spark, data_dir, "pages")
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/([0-9]+)(?:/|\.html)?\z", 1
    ).try_cast("long")
    labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "greatest(toxic = 1, quality = 0) AS bad"
    )
    labeled_pages_df = pages_df.select("url", doc_id.alias("doc_id")).join(
        labels_df, "doc_id"
    )
    return classify_urls(pages_df, HostReputation.fit(labeled_pages_df), URL_RULES)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document substring deduplication removes, with a digest of the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        covered_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the `labels` table, excluding the 25% held out for evaluation."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return ToxicityLearner().fit(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum to packed pieces so that readers can verify their `token_ids`."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
