"""Metrics that sweep the decision threshold: precision-recall curves, ROC AUC and best F1.

The exact versions count rows per distinct score and compute running totals within score buckets,
which spreads one large group across many tasks. The approximate versions first quantize
probabilities to about 1,000 values, so they need only one scan and a minimal shuffle.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievefold.functions.numbers import population_std
from sievefold.operators.metrics import (
    COUNT_METRICS,
    DEFAULT_DECISION_THRESHOLD,
    Metric,
    confusion_counts,
    unpivot_metrics,
    precision_recall_f1,
    predicted_class,
    count_where,
    with_count_metrics,
)
from sievefold.operators.ordering import (
    BUCKET,
    NumberBuckets,
    with_running_totals,
    cumulative_window,
)
from sievefold.options import validate_choice

METRICS = (*COUNT_METRICS, "roc_auc")
GRID_STEPS = 1000
# For a group with no positive labels, the best possible result is to predict no positives.
NO_POSITIVES_DEFAULTS = {
    "threshold": DEFAULT_DECISION_THRESHOLD,
    "precision": 1.0,
    "recall": 0.0,
    "f1": 0.0,
}


def precision_recall_curve(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return `tp, fp, fn, precision, recall, f1` per group, using each distinct score as a `threshold`."""
    curve_df = _exact_threshold_sweep(scores_df, group_cols).withColumns(
        precision_recall_f1()
    )
    return curve_df.select(
        *group_cols, "threshold", "tp", "fp", "fn", "precision", "recall", "f1"
    )


def roc_auc(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return `n_pos`, `n_neg` and the exact `roc_auc` per group. The AUC is null if a class is absent."""
    return _exact_roc_auc(scores_df, group_cols).select(
        *group_cols, "n_pos", "n_neg", "roc_auc"
    )


def estimated_roc_auc(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Approximate `roc_auc` by treating probabilities that round to the same multiple of 0.001 as ties."""
    counts_df = _count_by_threshold(
        scores_df, group_cols, F.rint(F.col("score") * GRID_STEPS)
    )
    bands_df = counts_df.withColumn("won", F.col("pos") / 2 * F.col("neg"))
    return _roc_auc_from_bands(bands_df, group_cols, F.desc("threshold")).select(
        *group_cols, "n_pos", "n_neg", "roc_auc"
    )


def best_f1_thresholds(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the lowest `threshold` that maximizes F1 per group, with its metrics and the row count `n`."""
    return _select_best_f1(_exact_threshold_sweep(scores_df, group_cols), group_cols)


def approx_best_f1_thresholds(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Approximate `best_f1_thresholds` by searching only multiples of 0.001. The reported F1 is exact."""
    score = F.col("score")
    nearest_step = F.rint(F.least(score, F.lit(1.0)) * GRID_STEPS)
    floored_score = (
        F.when(nearest_step / GRID_STEPS <= score, nearest_step).otherwise(
            nearest_step - 1
        )
        / GRID_STEPS
    )
    # Negative scores are below every threshold: they count towards the totals but never as true positives.
    sweep_df = _grid_threshold_sweep(
        scores_df, group_cols, F.when(score >= 0, floored_score)
    )
    tp = F.when(F.col("threshold").isNotNull(), F.col("tp")).otherwise(0)
    return _select_best_f1(
        sweep_df.withColumn("tp", tp).fillna({"threshold": 0.0}), group_cols
    )


def with_fold_averages(best_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each group's cross-fold means and threshold standard deviation to the per-fold best thresholds."""
    folds = F.collect_list(
        F.struct(*(name for name in best_df.columns if name not in group_cols))
    )
    aggregates = {
        "mean_threshold": F.avg("threshold"),
        "std_threshold": population_std(F.col("threshold")),
        "mean_precision": F.avg("precision"),
        "mean_recall": F.avg("recall"),
        "mean_f1": F.avg("f1"),
    }
    grouped_df = best_df.groupBy(*group_cols).agg(
        folds.alias("folds"), *(c.alias(n) for n, c in aggregates.items())
    )
    return grouped_df.select(*group_cols, F.inline("folds"), *aggregates)


def validate_metrics(metrics: Sequence[str | Metric]) -> None:
    """Reject an empty metric list, names that are not in `METRICS`, and different metrics with the same name."""
    if not metrics:
        raise ValueError("name at least one metric")
    for metric in metrics:
        if not isinstance(metric, Metric):
            validate_choice("metric", metric, METRICS)
    if len(set(map(str, metrics))) < len(set(metrics)):
        raise ValueError("different metrics need different names")


def evaluate(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str | Metric] = METRICS,
) -> DataFrame:
    """Compute the metrics per group and return them in long format as `metric, value` rows."""
    validate_metrics(metrics)
    custom_metrics = [
        metric for metric in dict.fromkeys(metrics) if isinstance(metric, Metric)
    ]
    metric_dfs = []
    if builtin_metrics := [
        metric for metric in dict.fromkeys(metrics) if metric not in custom_metrics
    ]:
        counts_df = (
            _exact_roc_auc(scores_df, group_cols)
            if "roc_auc" in builtin_metrics
            else confusion_counts(scores_df, group_cols)
        )
        metric_dfs.append(
            unpivot_metrics(with_count_metrics(counts_df), group_cols, builtin_metrics)
        )
    if custom_metrics:
        aggregates = [
            metric.aggregate(F.col("outcome"), F.col("score")).cast("double")
            for metric in custom_metrics
        ]
        metric_map = F.map_from_arrays(
            F.lit(list(map(str, custom_metrics))), F.array(*aggregates)
        ).alias("by_name")
        metric_dfs.append(
            scores_df.groupBy(*group_cols)
            .agg(metric_map)
            .select(*group_cols, F.explode("by_name").alias("metric", "value"))
        )
    return reduce(DataFrame.unionByName, metric_dfs)


def _count_by_threshold(
    scores_df: DataFrame, group_cols: Sequence[str], threshold: Column
) -> DataFrame:
    return scores_df.groupBy(*group_cols, threshold.alias("threshold")).agg(
        count_where(F.col("outcome") == 1).alias("pos"),
        count_where(F.col("outcome") == 0).alias("neg"),
    )


def _bucketed_threshold_counts(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    buckets = NumberBuckets.fit(scores_df, "score", group_cols)
    return buckets.assign(
        _count_by_threshold(scores_df, group_cols, F.col("score")),
        "threshold",
        descending=True,
    )


def _exact_threshold_sweep(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return _to_confusion_counts(
        with_running_totals(
            _bucketed_threshold_counts(scores_df, group_cols),
            group_cols,
            [F.desc("threshold")],
            ["pos", "neg"],
        )
    )


def _grid_threshold_sweep(
    scores_df: DataFrame, group_cols: Sequence[str], quantized_score: Column
) -> DataFrame:
    window = Window.partitionBy(*group_cols)
    totals = {}
    for name in ("pos", "neg"):
        totals[f"{name}_so_far"] = F.sum(name).over(window.orderBy(F.desc("threshold")))
        totals[f"{name}_total"] = F.sum(name).over(window)
    return _to_confusion_counts(
        _count_by_threshold(scores_df, group_cols, quantized_score).withColumns(totals)
    )


def _to_confusion_counts(totals_df: DataFrame) -> DataFrame:
    renames = {
        "pos_so_far": "tp",
        "neg_so_far": "fp",
        "pos_total": "n_pos",
        "neg_total": "n_neg",
    }
    return totals_df.withColumnsRenamed(renames).withColumn(
        "fn", F.col("n_pos") - F.col("tp")
    )


def _exact_roc_auc(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC AUC and confusion counts by aggregating distinct scores per bucket, then per group."""
    prediction = predicted_class(F.col("threshold"))
    pos = F.col("pos")
    neg = F.col("neg")
    per_score_df = _bucketed_threshold_counts(scores_df, group_cols).withColumns(
        {"won": pos / 2 * neg, "tp": prediction * pos, "fp": prediction * neg}
    )
    per_bucket_df = _merge_score_bands(
        per_score_df, [*group_cols, BUCKET], F.desc("threshold"), "tp", "fp"
    )
    return _roc_auc_from_bands(
        per_bucket_df, group_cols, F.col(BUCKET), "tp", "fp"
    ).withColumns(
        {"fn": F.col("n_pos") - F.col("tp"), "tn": F.col("n_neg") - F.col("fp")}
    )


def _merge_score_bands(
    bands_df: DataFrame, group_cols: Sequence[str], desc_order: Column, *extra_cols: str
) -> DataFrame:
    """Aggregate score bands per group. `won` is the Mann-Whitney U statistic.

    It counts the positive-negative pairs in which the positive scores higher, with ties counted as half.
    The merged value adds the pairs of each negative with the positives in higher bands to the within-band counts.
    """
    positives_above = F.sum("pos").over(
        cumulative_window(group_cols, [desc_order])
    ) - F.col("pos")
    return (
        bands_df.withColumn(
            "won", F.col("won") + positives_above.cast("double") * F.col("neg")
        )
        .groupBy(*group_cols)
        .agg(*(F.sum(name).alias(name) for name in ("pos", "neg", "won", *extra_cols)))
    )


def _roc_auc_from_bands(
    bands_df: DataFrame, group_cols: Sequence[str], desc_order: Column, *extra_cols: str
) -> DataFrame:
    totals_df = _merge_score_bands(
        bands_df, group_cols, desc_order, *extra_cols
    ).withColumnsRenamed({"pos": "n_pos", "neg": "n_neg"})
    return totals_df.withColumn(
        "roc_auc", F.try_divide("won", F.col("n_pos").cast("double") * F.col("n_neg"))
    )


def _select_best_f1(sweep_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    best_point = F.min(F.struct(-F.col("f1"), *NO_POSITIVES_DEFAULTS))
    best_df = (
        sweep_df.withColumns(precision_recall_f1())
        .groupBy(*group_cols, "n_pos", "n_neg")
        .agg(best_point.alias("point"))
    )
    return best_df.select(
        *group_cols,
        (F.col("n_pos") + F.col("n_neg")).alias("n"),
        *(
            F.when(F.col("n_pos") > 0, F.col("point")[name])
            .otherwise(fallback)
            .alias(name)
            for name, fallback in NO_POSITIVES_DEFAULTS.items()
        ),
    )
