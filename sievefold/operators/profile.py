"""Dataset profiling: shape, missing values, class balance, cardinality and variance."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievefold.dataset import FLOAT_TYPES, Dataset
from sievefold.functions.columns import column, quoted
from sievefold.functions.text import split_on_whitespace

MISSING_THRESHOLD = 0.5
VARIANCE_THRESHOLD = 0.01
# Numeric features above these cardinalities are non-binary and continuous, respectively.
BINARY_CARDINALITY = 2
MAX_DISCRETE_CARDINALITY = 10
POLYNOMIAL_CANDIDATES = 5


def preview(df: DataFrame, id_col: str, num_rows: int) -> DataFrame:
    """Return the first `num_rows` rows, ordered by id."""
    return df.orderBy(column(id_col)).limit(num_rows)


def missing_counts(dataset: Dataset) -> DataFrame:
    """Count the nulls in each feature, returning `position, feature, n_rows, n_missing`."""
    null_counts_sql = ", ".join(
        f"count(*) - count({quoted(f.column)})" for f in dataset.features
    )
    totals_df = dataset.rows.selectExpr(
        "count(*) AS n_rows", f"CAST(array({null_counts_sql}) AS array<bigint>) AS gaps"
    )
    return totals_df.select(
        "n_rows", F.posexplode("gaps").alias("position", "n_missing")
    ).select("position", dataset.name_at().alias("feature"), "n_rows", "n_missing")


def missing_profile(
    counts_df: DataFrame, threshold: float = MISSING_THRESHOLD
) -> DataFrame:
    """Rank the features with nulls in `missing_counts` output, flagging rates at or above `threshold`."""
    missing_rate = F.col("n_missing") / F.col("n_rows")
    return counts_df.filter(F.col("n_missing") > 0).select(
        "feature",
        "n_missing",
        missing_rate.alias("missing_rate"),
        (missing_rate >= threshold).alias("is_high"),
        F.row_number()
        .over(Window.orderBy(F.desc("n_missing"), "position"))
        .alias("rank"),
    )


def table_shape(counts_df: DataFrame) -> DataFrame:
    """Aggregate `missing_counts` output into row, column, cell and null totals as `item, n, pct`."""
    totals_df = counts_df.agg(
        F.max("n_rows").alias("rows"),
        F.count("*").alias("columns"),
        F.sum("n_rows").alias("cells"),
        F.sum("n_missing").alias("missing_cells"),
        F.count_if(F.col("n_missing") > 0).alias("columns_with_missing"),
        F.count_if(F.col("n_missing") == 0).alias("columns_without_missing"),
    )
    missing_pct = F.try_divide(100 * F.col("missing_cells"), F.col("cells"))
    items_df = totals_df.withColumn("pct", missing_pct).unpivot(
        "pct", totals_df.columns, "item", "n"
    )
    pct = F.when(F.col("item") == "missing_cells", F.col("pct"))
    return items_df.select("item", "n", pct.alias("pct"))


def missing_sample(
    dataset: Dataset, counts_df: DataFrame, num_features: int = 5, num_rows: int = 10
) -> DataFrame:
    """Return the first rows, null or not, of the features with the most nulls in `missing_counts` output."""
    top_missing_df = missing_profile(counts_df).filter(F.col("rank") <= num_features)
    preview_dataset = dataset.with_rows(preview(dataset.table(), dataset.id, num_rows))
    element_type = "string" if dataset.text().features else "double"
    cells_df = preview_dataset.cells(
        column(dataset.id).alias("row_id"), element_type=element_type
    )
    return (
        cells_df.withColumn("feature", dataset.name_at())
        .join(F.broadcast(top_missing_df), "feature")
        .select(
            F.col("row_id").alias(dataset.id),
            "feature",
            F.col("rank").alias("feature_rank"),
            F.col("value").alias("feature_value"),
        )
    )


def class_distribution(df: DataFrame, label_col: str) -> DataFrame:
    """Return each non-null label's row count `n` and its `pct` of all rows, including unlabelled ones."""
    counts_df = df.groupBy(column(label_col).alias("label")).agg(
        F.count("*").alias("n")
    )
    pct = 100 * F.col("n") / F.sum("n").over(Window.partitionBy())
    return (
        counts_df.withColumn("pct", pct)
        .filter(F.col("label").isNotNull())
        .orderBy("label")
    )


def variance_screen(
    dataset: Dataset, threshold: float = VARIANCE_THRESHOLD
) -> DataFrame:
    """Return `position, feature`, exact `n_distinct`, sample `variance` and `verdict` per numeric feature."""
    numeric_dataset = dataset.numeric()
    stats_df = (
        numeric_dataset.cells()
        .filter(F.col("value").isNotNull())
        .groupBy("position")
        .agg(
            F.count_distinct("value").alias("n_distinct"),
            F.var_samp("value").alias("variance"),
        )
    )
    feature_stats_df = numeric_dataset.per_feature(stats_df).fillna({"n_distinct": 0})
    return with_variance_verdict(feature_stats_df, F.col("n_distinct") <= 1, threshold)


def with_variance_verdict(
    stats_df: DataFrame, is_constant: Column, threshold: float = VARIANCE_THRESHOLD
) -> DataFrame:
    """Classify each `variance` as 'constant', 'low_variance' or 'ok'.

    The variance of a constant feature is set to exactly 0 unless it is null.
    """
    variance = F.col("variance")
    verdict = F.when(is_constant, "constant").when(variance < threshold, "low_variance")
    return stats_df.withColumns(
        {
            "variance": F.when(is_constant & variance.isNotNull(), 0.0).otherwise(
                variance
            ),
            "verdict": verdict.otherwise("ok"),
        }
    )


def distinct_counts(dataset: Dataset) -> DataFrame:
    """Return each feature's exact count of distinct non-null values as `position, feature, n_distinct`."""

    def count_distinct_values(subset: Dataset, element_type: str) -> DataFrame:
        positions = F.lit(
            [dataset.features.index(feature) for feature in subset.features]
        )
        return (
            subset.cells(element_type=element_type)
            .groupBy("position")
            .agg(F.count_distinct("value").alias("n_distinct"))
            .withColumn("position", F.get(positions.cast("array<int>"), "position"))
        )

    counts_df = count_distinct_values(dataset.numeric(), "double").unionByName(
        count_distinct_values(dataset.text(), "string")
    )
    return dataset.per_feature(counts_df).fillna({"n_distinct": 0})


def with_polynomial_candidates(counts_df: DataFrame, is_numeric: Column) -> DataFrame:
    """Flag continuous features by distinct count, and mark the first few as candidates for squared terms."""
    is_continuous = is_numeric & (F.col("n_distinct") > MAX_DISCRETE_CARDINALITY)
    continuous_rank = F.count_if(is_continuous).over(Window.orderBy("position"))
    return counts_df.withColumns(
        {
            "is_continuous": is_continuous,
            "polynomial_advice": is_continuous
            & (continuous_rank <= POLYNOMIAL_CANDIDATES),
        }
    )


def column_roles(dataset: Dataset) -> DataFrame:
    """Return flags describing how each feature is preprocessed and which analyses apply to it."""
    numeric_dataset = dataset.numeric()
    schema = dataset.rows.schema
    float_names = [
        f.name
        for f in numeric_dataset.features
        if isinstance(schema[f.column].dataType, FLOAT_TYPES)
    ]
    is_numeric = F.col("feature").isin(numeric_dataset.names)
    return with_polynomial_candidates(distinct_counts(dataset), is_numeric).select(
        "feature",
        (F.col("position") + 1).alias("feature_no"),
        F.col("feature").isin(float_names).alias("is_float"),
        is_numeric.alias("is_numeric"),
        "n_distinct",
        (is_numeric & (F.col("n_distinct") > BINARY_CARDINALITY)).alias(
            "for_dependence"
        ),
        "is_continuous",
        "polynomial_advice",
    )


def token_count_distribution(df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Count each field's non-null values by number of tokens, returning `field, pieces, n_rows, is_max`."""
    token_counts = [
        F.struct(
            F.lit(name).alias("field"),
            F.array_size(split_on_whitespace(text)).alias("pieces"),
        )
        for name, text in fields.items()
    ]
    return (
        df.select(F.inline(F.array(*token_counts)))
        .filter(F.col("pieces").isNotNull())
        .groupBy("field", "pieces")
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "is_max",
            F.col("pieces") == F.max("pieces").over(Window.partitionBy("field")),
        )
    )
