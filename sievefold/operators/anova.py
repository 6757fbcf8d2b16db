"""One-way ANOVA for univariate feature selection: how well each feature separates the classes."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievefold.dataset import Dataset
from sievefold.functions.columns import column, constant_array, quoted, sql_array
from sievefold.functions.numbers import f_tail_probability, finite
from sievefold.operators.ordering import with_rank
from sievefold.operators.profile import with_variance_verdict
from sievefold.operators.quantiles import exact_medians

WEAK_P_VALUE = 0.05
NEGLIGIBLE_P_VALUE = 1e-12
TOP_FEATURES = 10


def anova_screen(
    dataset: Dataset, p_value_threshold: float = WEAK_P_VALUE
) -> DataFrame:
    """Run an F-test per numeric feature and return `position, feature, f_value, p_value, is_weak, rank`.

    Missing values are imputed with the median over all rows before unlabelled rows are dropped.
    """
    numeric = dataset.numeric()
    moments_df = _class_moments(_impute_labelled_cells(numeric))
    if any(feature.is_indicator for feature in numeric.features):
        moments_df = moments_df.unionByName(_indicator_moments(numeric))
    p_value = f_tail_probability(
        F.col("f_value"), F.col("classes") - 1, F.col("n") - F.col("classes")
    )
    f_test_df = _compute_f_statistics(moments_df).select(
        "position", "f_value", p_value.alias("p_value")
    )
    p_value = F.col("p_value")
    anova_df = numeric.per_feature(f_test_df).withColumns(
        {
            "p_value": F.when(p_value < NEGLIGIBLE_P_VALUE, 0.0).otherwise(p_value),
            "is_weak": (p_value > p_value_threshold).eqNullSafe(True),
        }
    )
    return with_rank(anova_df, F.col("f_value"), ["position"], relative=True)


def top_features(anova_df: DataFrame, top_n: int = TOP_FEATURES) -> DataFrame:
    """Return the features with the highest F-statistic from an `anova_screen` result."""
    top_df = anova_df.filter(F.col("f_value").isNotNull() & (F.col("rank") <= top_n))
    return top_df.select("feature", "f_value", "p_value", "rank")


def screen_vector_elements(
    df: DataFrame, vector_col: str, label_col: str, divisor: float = 1.0
) -> DataFrame:
    """Return `position, variance, verdict, f_value` for each element of labelled arrays with no missing values.

    The variance is that of the elements divided by `divisor`; the F-statistic is scale-invariant.
    """
    cells_df = df.select(
        F.col(label_col).alias("label"),
        F.posexplode(vector_col).alias("position", "value"),
    )
    variance = (
        F.try_divide(F.col("between") + F.col("within"), F.col("n") - 1) / divisor**2
    )
    stats_df = _compute_f_statistics(_class_moments(cells_df)).withColumn(
        "variance", variance
    )
    screened_df = with_variance_verdict(stats_df, F.col("is_constant"))
    return screened_df.select("position", "variance", "verdict", "f_value")


def _impute_labelled_cells(numeric: Dataset) -> DataFrame:
    """Return the labelled cells of non-indicator features, imputed with and centred on the median."""
    non_indicators, position = _part(numeric, indicators=False)
    medians = exact_medians(non_indicators)
    median = F.get(
        F.lit([medians.get(name) for name in non_indicators.names]).cast(
            "array<double>"
        ),
        "position",
    )
    # Centring does not change the F-statistic and preserves precision when large means differ only slightly.
    return (
        non_indicators.cells(column(numeric.label).alias("label"))
        .withColumns(
            {
                "value": F.coalesce("value", median) - F.zeroifnull(median),
                "position": position,
            }
        )
        .dropna(subset=["label", "value"])
    )


def _indicator_moments(numeric: Dataset) -> DataFrame:
    """Derive the `_class_moments` of indicator features from the count of ones in each class."""
    indicators, position = _part(numeric, indicators=True)
    indicator_sums = sql_array(
        [f"sum({quoted(feature.column)})" for feature in indicators.features], "bigint"
    )
    return (
        indicators.rows.groupBy(column(numeric.label).alias("label"))
        .agg(F.count("*").alias("n"), indicator_sums.alias("ones"))
        .dropna(subset="label")
        .select(
            "label",
            "n",
            F.posexplode(F.col("ones").cast("array<double>")).alias("position", "ones"),
        )
        .withColumn("position", position)
        .selectExpr(
            "position",
            "label",
            "n",
            "double(ones = n) AS low",
            "double(ones > 0) AS high",
            "ones / n AS mean",
            "ones * (n - ones) / n / n AS variance",
        )
    )


def _part(numeric: Dataset, indicators: bool) -> tuple[Dataset, Column]:
    """Return the indicator or non-indicator subset and a column mapping its `position` back to `numeric`."""
    indices = [
        index
        for index, feature in enumerate(numeric.features)
        if feature.is_indicator == indicators
    ]
    position = F.get(constant_array(list(map(str, indices)), "int"), "position")
    return numeric.with_features(numeric.features[index] for index in indices), position


def _class_moments(cells_df: DataFrame) -> DataFrame:
    """Compute count, min, max, mean and variance per `position` and `label` in one map-side aggregation."""
    value = F.col("value")
    is_constant = F.min(value) == F.max(value)
    return cells_df.groupBy("position", "label").agg(
        F.count("*").alias("n"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.avg(value).alias("mean"),
        F.when(is_constant, 0.0).otherwise(F.var_pop(value)).alias("variance"),
    )


def _compute_f_statistics(moments_df: DataFrame) -> DataFrame:
    """Compute the sums of squares and F-statistic per `position` from the per-class moments."""
    n = F.col("n")
    feature_window = Window.partitionBy("position")
    grand_mean = F.sum(n * F.col("mean")).over(feature_window) / F.sum(n).over(
        feature_window
    )
    return (
        moments_df.withColumn("offset", F.col("mean") - grand_mean)
        .groupBy("position")
        .agg(
            F.sum(n).alias("n"),
            F.count("*").alias("classes"),
            (F.min("low") == F.max("high")).alias("is_constant"),
            F.sum(n * F.col("offset") ** 2).alias("between"),
            F.sum(n * F.col("variance")).alias("within"),
        )
        .withColumn("f_value", _f_value())
    )


def _f_value() -> Column:
    n = F.col("n")
    n_classes = F.col("classes")
    ss_within = F.col("within")
    ratio = F.try_divide(
        F.col("between") * (n - n_classes), ss_within * (n_classes - 1)
    )
    is_defined = ~F.col("is_constant") & (n_classes >= 2) & (n > n_classes)
    return F.when(is_defined, F.when(ss_within == 0, math.inf).otherwise(finite(ratio)))
