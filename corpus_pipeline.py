"""Pipeline that turns raw documents into packed training sequences in five `sievefold.llm` stages.

Each stage takes the Spark session, the previous stage's output, and the table directory, which
provides the toxicity labels and the benchmark. All stages except the last preserve their input
columns, regardless of column names. Null and empty texts are treated as clean and as near duplicates
of one another; duplicate rows are reduced to one; a null id is treated like any other id; and an
empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from sievefold.llm.decontamination import drop_contaminated
from sievefold.llm.packing import pack_documents
from sievefold.llm.queries import TOKENIZER, toxicity_model, with_checksums
from sievefold.llm.simhash import drop_near_duplicates
from sievefold.llm.substring_dedup import drop_repeated_passages
from sievefold.llm.tokens import get_tokenizer_path
from sievefold.llm.toxicity import drop_toxic
from sievefold.session import stored
from sievefold.sources.tables import read_table


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated passages, drop documents left empty, and recompute character counts."""
    return drop_repeated_passages(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk, with its ids, to a position in a training sequence."""
    return with_checksums(pack_documents(docs, get_tokenizer_path(TOKENIZER)))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
