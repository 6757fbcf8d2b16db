"""Build vocabularies and encode their terms as binary indicator features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievefold.dataset import Dataset, Feature
from sievefold.functions.columns import column, string_array
from sievefold.functions.text import equality_flag
from sievefold.operators.ordering import with_running_totals, with_range_buckets
from sievefold.session import collect_at_most

# Every level becomes a column, so larger vocabularies are rejected.
MAX_LEVELS = 10_000
TOO_MANY_LEVELS_MESSAGE = (
    "distinct values to turn into indicators; exclude or coarsen the feature"
)
INDICATOR_PREFIX = "_indicator_"
# HyperLogLog sketches with 2**14 registers estimate a distinct count to within about 1%.
SKETCH_BITS = 14


def terms(rows: DataFrame, kinds: Mapping[str, Column]) -> DataFrame:
    """Explode each kind's array into `kind, term` rows in a single scan, dropping null terms."""
    structs = [
        F.struct(F.lit(kind).alias("kind"), array_col.alias("terms"))
        for kind, array_col in kinds.items()
    ]
    return (
        rows.select(F.inline(F.array(*structs)))
        .select("kind", F.explode("terms").alias("term"))
        .filter(F.col("term").isNotNull())
    )


def build_indexed_vocabulary(found: DataFrame) -> DataFrame:
    """Deduplicate `terms` and assign a 1-based `term_no` per kind in code point order, with no size limit."""
    bucketed_df = with_range_buckets(found.distinct(), "kind", "term").withColumn(
        "terms", F.lit(1)
    )
    indexed_df = with_running_totals(bucketed_df, ["kind"], ["term"], ["terms"])
    return indexed_df.select("kind", "term", F.col("terms_so_far").alias("term_no"))


def collect_vocabulary(found: DataFrame) -> dict[str, list[str]]:
    """Collect each kind's distinct `terms` to the driver in code point order, for building indicator columns."""
    vocabulary: dict[str, list[str]] = {}
    for kind, term in sorted(
        collect_at_most(found.distinct(), MAX_LEVELS, TOO_MANY_LEVELS_MESSAGE)
    ):
        vocabulary.setdefault(kind, []).append(term)
    return vocabulary


def estimate_vocabulary_sizes(found: DataFrame, together: str) -> DataFrame:
    """Estimate distinct term counts per `kind` and `source`, plus an all-sources rollup labelled `together`."""
    # Hash the terms first, because HLL sketches ignore empty strings.
    sketches_df = found.groupBy("kind", "source").agg(
        F.hll_sketch_agg(F.xxhash64("term"), SKETCH_BITS).alias("sketch")
    )
    return (
        sketches_df.withColumn("source", F.explode(F.array("source", F.lit(together))))
        .groupBy("kind", "source")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"))
    )


def with_indicators(dataset: Dataset, flags: Sequence[tuple[str, Column]]) -> Dataset:
    """Append named 0/1 features. Their columns are numbered because the feature names come from the data."""
    start_index = sum(
        name.startswith(INDICATOR_PREFIX) for name in dataset.rows.columns
    )
    new_features = [
        Feature(name, f"{INDICATOR_PREFIX}{i}", is_indicator=True)
        for i, (name, _) in enumerate(flags, start_index)
    ]
    columns = [
        flag.alias(feature.column)
        for feature, (_, flag) in zip(new_features, flags, strict=True)
    ]
    encoded = dataset.with_rows(dataset.rows.select("*", *columns))
    return encoded.with_features([*dataset.features, *new_features])


def level_indicators(
    prefix: str, text: Column, levels: Sequence[str]
) -> list[tuple[str, Column]]:
    """Build a `<prefix>_<level>` indicator for each level. Null and unseen values encode as all zeros."""
    return [(f"{prefix}_{level}", equality_flag(text, level)) for level in levels]


def join_tokens(tokens: Column) -> Column:
    """Join tokens into a string with spaces around each, which is cheaper to move and search than an array."""
    return F.concat_ws(" ", F.lit(""), tokens, F.lit(""))


def token_flags(
    prefix: str, text: Column, tokens: Sequence[str]
) -> list[tuple[str, Column]]:
    """Build a `<prefix>_<token>` indicator for each token, set when `text` (from `join_tokens`) contains it."""
    return [
        (f"{prefix}_{token}", text.contains(f" {token} ").cast("int"))
        for token in tokens
    ]


def collect_text_levels(dataset: Dataset) -> dict[str, list[str]]:
    """Collect the distinct values of each text feature in code point order, omitting all-null features."""
    text_dataset = dataset.text()
    if not text_dataset.features:
        return {}
    cells_df = text_dataset.cells(element_type="string").dropna()
    return collect_vocabulary(cells_df.select(text_dataset.name_at(), "value"))


def dummy_encode(
    dataset: Dataset, levels: Mapping[str, Sequence[str]] | None = None
) -> Dataset:
    """One-hot encode the text features and append the indicators after the numeric features.

    Pass the training table's `collect_text_levels` result to apply the same encoding to another table.
    """
    if levels is None:
        levels = collect_text_levels(dataset)
    flags = [
        flag
        for feature in dataset.text().features
        for flag in level_indicators(
            feature.name, column(feature.column), levels.get(feature.name, ())
        )
    ]
    return with_indicators(dataset.numeric(), flags)


def active_indicator_names(
    names: Sequence[str], vector_col: str, first: int = 0
) -> Column:
    """Return the names whose indicator is 1, in order. The indicators start at index `first` of `vector_col`."""
    return F.filter(
        string_array(names),
        lambda _, position: F.get(vector_col, first + position) == 1,
    )
