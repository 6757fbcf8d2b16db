"""Queries on logs of earlier runs: fold scores, hyperparameter search fits and logits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievefold.functions.numbers import finite
from sievefold.operators import curves, metrics
from sievefold.operators.search_results import (
    as_sheet,
    from_sheet,
    leaderboard,
    ranked_candidates,
)
from sievefold.options import DEFAULT_THRESHOLD
from sievefold.queries.tables import resolve_output_folder
from sievefold.sources.pixel_csv import NUM_DIGIT_CLASSES
from sievefold.sources.tables import read_table, read_written_csv, write_csv

FOLD_KEYS = ("run_id", "fold")
FOLD_SIDE_KEYS = (*FOLD_KEYS, "side")


def threshold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each validation score using three rules: >= the default threshold, >= 0.5 and > 0.5."""
    score = finite(F.col("score"))
    return metrics.filter_out_of_fold_scores(
        read_table(spark, folder, "fold_scores")
    ).select(
        *FOLD_KEYS,
        "sample_id",
        metrics.predicted_class(score, DEFAULT_THRESHOLD).alias("at_default"),
        metrics.predicted_class(score, metrics.DEFAULT_DECISION_THRESHOLD).alias(
            "at_half"
        ),
        metrics.predicted_class(score).alias("by_model"),
    )


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 per run, fold and side."""
    return metrics.binary_metrics(_read_valid_scores(spark, folder), FOLD_SIDE_KEYS)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC per run, fold and side."""
    return curves.roc_auc(_read_valid_scores(spark, folder), FOLD_SIDE_KEYS)


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the ROC AUC per run, fold and side in a single pass."""
    estimates_df = curves.estimated_roc_auc(
        _read_valid_scores(spark, folder), FOLD_SIDE_KEYS
    )
    return estimates_df.withColumnRenamed("roc_auc", "estimate")


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 at every distinct validation score of each run and fold."""
    return curves.precision_recall_curve(
        _read_validation_scores(spark, folder), FOLD_KEYS
    )


def threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's validation metrics at the default threshold, per fold and aggregated."""
    fold_metrics_df = metrics.binary_metrics(
        _read_validation_scores(spark, folder), FOLD_KEYS, DEFAULT_THRESHOLD
    )
    return metrics.summarize_folds(
        metrics.unpivot_metrics(fold_metrics_df, FOLD_KEYS, metrics.COUNT_METRICS),
        ["run_id"],
    )


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the threshold that maximises F1 for each validation fold, with per-run averages."""
    best_thresholds_df = curves.best_f1_thresholds(
        _read_validation_scores(spark, folder), FOLD_KEYS
    )
    return curves.with_fold_averages(best_thresholds_df.drop("n"), ["run_id"])


def approx_best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find each validation fold's best F1 threshold among multiples of 0.001, in a single pass."""
    best_thresholds_df = curves.approx_best_f1_thresholds(
        _read_validation_scores(spark, folder), FOLD_KEYS
    )
    return best_thresholds_df.select(*FOLD_KEYS, "n", "threshold", "f1")


def fold_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each run's training and validation scores on five metrics, with the overfitting gap."""
    metrics_df = curves.evaluate(_read_valid_scores(spark, folder), FOLD_SIDE_KEYS)
    return metrics.train_valid_summary(metrics_df, ["run_id"]).drop(
        "train_scores", "valid_scores"
    )


def search_results_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each search's candidates to CSV, best first, and return the data read back from the files."""
    export_df = as_sheet(ranked_candidates(read_table(spark, folder, "search_fits")))
    path = resolve_output_folder(spark, "search-results", output)
    write_csv(export_df, path)
    return from_sheet(
        read_written_csv(spark, path, export_df.schema).fillna({"params": ""})
    )


def search_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten candidates per search, with their score standard deviation and overfitting gap."""
    return leaderboard(ranked_candidates(read_table(spark, folder, "search_fits")))


def logit_argmax(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted digit for each logit vector and whether it matches the label."""
    predicted = metrics.predicted_label(F.col("logits"), NUM_DIGIT_CLASSES)
    predictions_df = read_table(spark, folder, "digit_logits").withColumn(
        "predicted", predicted
    )
    is_correct = F.col("predicted") == F.col("digit")
    return predictions_df.select(
        "sample_id", "epoch_no", "predicted", is_correct.alias("is_correct")
    )


def multiclass_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a digit model's learning curve from its logged logits: mean cross-entropy and accuracy per epoch."""
    logits_df = read_table(spark, folder, "digit_logits")
    return metrics.multiclass_metrics(
        logits_df, ["epoch_no"], "logits", "digit", NUM_DIGIT_CLASSES
    )


def _read_valid_scores(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.filter_valid_scores(read_table(spark, folder, "fold_scores"))


def _read_validation_scores(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.filter_out_of_fold_scores(_read_valid_scores(spark, folder))
