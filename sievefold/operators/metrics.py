"""Classification metrics computed from scored rows, across any number of runs and folds.

Binary metrics take a scores table with the true label `outcome`, the class 1 `score`, and the row
count `n` that each record represents. This lets models report pre-aggregated scores.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievefold.functions.numbers import (
    finite,
    collect_ordered_list,
    population_std,
    ratio_or_zero,
)
from sievefold.functions.vectors import argmax, cross_entropy, is_valid_vector
from sievefold.options import validate_fraction

# The split in which a row was scored: training, validation or out-of-bag.
TRAIN, VALID, OUT_OF_BAG = "train", "valid", "oob"
COUNT_METRICS = ("accuracy", "precision", "recall", "f1")
DEFAULT_DECISION_THRESHOLD = 0.5
# Log loss clips the true class probability to this lower bound.
MIN_PROBABILITY = 1e-15


@dataclass(frozen=True)
class Metric:
    """A custom metric, accepted by any job that takes a built-in metric name.

    `aggregate` takes the true label and class 1 probability columns, with one row per scored row
    (not pre-aggregated), and returns a Spark aggregate expression.
    """

    name: str
    aggregate: Callable[[Column, Column], Column]
    higher_is_better: bool = True

    def __str__(self) -> str:
        return self.name


def log_loss(outcome: Column, score: Column) -> Column:
    """Return an aggregate for the mean negative log probability of the true class."""
    true_class_prob = F.when(outcome == 1, score).otherwise(1 - score)
    return F.avg(-F.log(F.greatest(true_class_prob, F.lit(MIN_PROBABILITY))))


def brier_score(outcome: Column, score: Column) -> Column:
    """Return an aggregate for the mean squared error of the predicted probability."""
    return F.avg((score - outcome) ** 2)


def balanced_accuracy(outcome: Column, score: Column) -> Column:
    """Return an aggregate for the mean per-class recall, which is null if either class is absent."""
    is_correct = (predicted_class(score) == outcome).cast("int")
    return sum(F.avg(F.when(outcome == label, is_correct)) for label in (0, 1)) / 2


LOG_LOSS = Metric("log_loss", log_loss, higher_is_better=False)
BRIER = Metric("brier", brier_score, higher_is_better=False)
BALANCED_ACCURACY = Metric("balanced_accuracy", balanced_accuracy)


def is_higher_better(metric: str | Metric) -> bool:
    """Return whether higher values are better. Always true for built-in metric names."""
    return not isinstance(metric, Metric) or metric.higher_is_better


def filter_valid_scores(score_log_df: DataFrame) -> DataFrame:
    """Keep rows with an outcome of 0 or 1 and a finite score, and set their count `n` to 1."""
    is_valid = F.col("outcome").isin(0, 1) & finite(F.col("score")).isNotNull()
    return score_log_df.filter(is_valid).withColumn("n", F.lit(1))


def filter_out_of_fold_scores(scores_df: DataFrame) -> DataFrame:
    """Keep validation scores, which come from models that were not trained on the scored row."""
    return scores_df.filter(F.col("side") == VALID)


def predicted_class(score: Column, threshold: float | None = None) -> Column:
    """Return 1 if `score >= threshold`, else 0. Defaults to the model's own rule, `score > 0.5`."""
    if threshold is None:
        return (score > DEFAULT_DECISION_THRESHOLD).cast("int")
    validate_fraction("threshold", threshold)
    return (score >= threshold).cast("int")


def count_where(condition: Column) -> Column:
    """Return an aggregate that counts the rows matching a condition, weighted by `n`."""
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def precision_recall_f1() -> dict[str, Column]:
    """Return class 1 metrics from the `tp`, `fp` and `fn` columns. Division by zero yields 0."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def confusion_counts(
    scores_df: DataFrame, group_cols: Sequence[str], threshold: float | None = None
) -> DataFrame:
    """Compute `tp, fp, fn, tn` per group, with 1 as the positive class. Supports streaming input."""
    predicted_positive = predicted_class(F.col("score"), threshold) == 1
    actual_positive = F.col("outcome") == 1
    return scores_df.groupBy(*group_cols).agg(
        count_where(predicted_positive & actual_positive).alias("tp"),
        count_where(predicted_positive & ~actual_positive).alias("fp"),
        count_where(~predicted_positive & actual_positive).alias("fn"),
        count_where(~predicted_positive & ~actual_positive).alias("tn"),
    )


def with_count_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to the output of `confusion_counts`."""
    num_correct = F.col("tp") + F.col("tn")
    num_incorrect = F.col("fp") + F.col("fn")
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(num_correct, num_correct + num_incorrect),
            **precision_recall_f1(),
        }
    )


def binary_metrics(
    scores_df: DataFrame, group_cols: Sequence[str], threshold: float | None = None
) -> DataFrame:
    """Compute confusion counts, accuracy, and class 1 precision, recall and F1 per group."""
    return with_count_metrics(confusion_counts(scores_df, group_cols, threshold))


def unpivot_metrics(
    df: DataFrame, group_cols: Sequence[str], metric_cols: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into `metric, value` rows."""
    metric_structs = [
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metric_cols
    ]
    return df.select(*group_cols, F.inline(F.array(*metric_structs)))


def summarize_folds(metrics_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate per-fold `unpivot_metrics` output into `n_folds, fold_values, mean, std`.

    All folds are weighted equally.
    """
    value = F.col("value")
    return metrics_df.groupBy(*group_cols, "metric").agg(
        F.count(value).cast("int").alias("n_folds"),
        collect_ordered_list(value, F.col("fold")).alias("fold_values"),
        F.avg(value).alias("mean"),
        population_std(value).alias("std"),
    )


def train_valid_summary(metrics_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compare training and validation metrics, given `unpivot_metrics` output per `fold` and `side`.

    Only folds with both values are included. A positive `gap` indicates overfitting.
    """
    split_aggs = [
        F.max(F.when(F.col("side") == s, F.col("value"))).alias(s)
        for s in (TRAIN, VALID)
    ]
    folds_df = (
        metrics_df.groupBy(*group_cols, "metric", "fold")
        .agg(*split_aggs)
        .dropna(subset=[TRAIN, VALID])
    )
    train = F.col(TRAIN)
    valid = F.col(VALID)
    fold = F.col("fold")
    return folds_df.groupBy(*group_cols, "metric").agg(
        F.count("*").cast("int").alias("n_folds"),
        collect_ordered_list(train, fold).alias("train_scores"),
        collect_ordered_list(valid, fold).alias("valid_scores"),
        F.avg(train).alias("train_mean"),
        population_std(train).alias("train_std"),
        F.avg(valid).alias("valid_mean"),
        population_std(valid).alias("valid_std"),
        (F.avg(train) - F.avg(valid)).alias("gap"),
        collect_ordered_list(train - valid, fold).alias("fold_gaps"),
    )


def predicted_label(logits: Column, num_classes: int) -> Column:
    """Return the class with the highest logit, or null unless every class has a finite logit."""
    return F.when(is_valid_vector(logits, num_classes), argmax(logits))


def multiclass_metrics(
    df: DataFrame,
    group_cols: Sequence[str],
    logits_col: str,
    label_col: str,
    num_classes: int,
) -> DataFrame:
    """Compute the valid row count `n`, `n_skipped`, mean cross-entropy `loss` and `accuracy` per group."""
    logits = F.col(logits_col)
    label = F.col(label_col)
    is_valid = F.col("usable")
    valid_condition = is_valid_vector(logits, num_classes) & label.between(
        0, num_classes - 1
    ).eqNullSafe(True)
    return (
        df.withColumn("usable", valid_condition)
        .groupBy(*group_cols)
        .agg(
            F.count_if(is_valid).alias("n"),
            F.count_if(~is_valid).alias("n_skipped"),
            F.avg(F.when(is_valid, cross_entropy(logits, label))).alias("loss"),
            F.avg(F.when(is_valid, (argmax(logits) == label).cast("int"))).alias(
                "accuracy"
            ),
        )
    )
