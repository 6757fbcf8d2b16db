"""Queries that train, cross-validate, compare and tune models."""

from pyspark.ml import classification
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievefold.distributions import LogUniform
from sievefold.evaluation.validation import FoldModels
from sievefold.models.forest import RandomForest
from sievefold.models.logistic import LogisticRegression
from sievefold.models.mllib import SparkClassifier
from sievefold.models.persistence import save_model
from sievefold.models.prepared import PreprocessedLearner
from sievefold.models.training import TrainingSet
from sievefold.operators.curves import METRICS
from sievefold.operators.metrics import LOG_LOSS, log_loss
from sievefold.operators.stages import unit_range_pipeline
from sievefold.plans import digits, modelling
from sievefold.plans.report import Report
from sievefold.queries.tables import (
    load_booking_dataset,
    publish_report,
    resolve_output_folder,
    load_passenger_dataset,
)
from sievefold.sources.tables import read_table

SUMMARY_STAT_COLUMNS = ("train_mean", "train_std", "valid_mean", "valid_std", "gap")
FOREST_PARAMETER_SCHEMA = "n_estimators int, max_depth int, min_samples_leaf int, min_samples_split int, max_features string"


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Train logistic regression and return its coefficients on standardised features and its training accuracy."""
    report = modelling.train(
        load_passenger_dataset(spark, folder), LogisticRegression()
    )
    summary = report.result.first()
    return report.tables["coefficients"].withColumns(
        {
            "n_rows": F.lit(summary.n_rows).cast("bigint"),
            "train_accuracy": F.lit(summary.train_accuracy),
        }
    )


def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Train the default random forest and return its training and out-of-bag accuracy."""
    return modelling.train(load_passenger_dataset(spark, folder), RandomForest()).result


def train_digit_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a linear digit classifier on raw pixel CSV lines and return per-epoch losses and accuracy."""
    lines_df = read_table(spark, folder, "digit_csv_lines")
    return digits.train_on_lines(
        lines_df, resolve_output_folder(spark, "quarantine", output)
    ).result


def classify_digit_images(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train the digit classifier on raw CSV lines, save it, and classify every image with the saved model."""
    output = resolve_output_folder(spark, "digits", output)
    training_report = digits.train_on_lines(
        read_table(spark, folder, "digit_csv_lines"), f"{output}/quarantine"
    )
    save_model(spark, training_report.model, f"{output}/model")
    predictions_df = (
        digits.classify(read_table(spark, folder, "digit_images"), f"{output}/model")
        .write(output)
        .result
    )
    is_correct = (F.col("predicted") == F.col("digit")).alias("is_correct")
    return predictions_df.select(
        "image_id", "digit", "is_usable", "logits", "predicted", is_correct
    )


def cross_validate_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Return five-fold training and validation scores for logistic regression on five metrics."""
    report = modelling.cross_validate(
        load_passenger_dataset(spark, folder), LogisticRegression(), metrics=METRICS
    )
    return report.result.select(
        "metric", "n", "train_scores", "valid_scores", *SUMMARY_STAT_COLUMNS
    )


def cross_validate_forest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return five-fold training, validation and out-of-bag scores for the default random forest."""
    report = modelling.cross_validate(
        load_passenger_dataset(spark, folder), RandomForest(), metrics=METRICS
    )
    return publish_report(report, "cross-validation", output).select(
        "metric",
        "n",
        "train_scores",
        "valid_scores",
        "oob_scores",
        *SUMMARY_STAT_COLUMNS,
    )


def threshold_cv_logistic(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return per-fold validation metrics for logistic regression at the default decision threshold."""
    report = modelling.validate_threshold(
        load_passenger_dataset(spark, folder), LogisticRegression()
    )
    return publish_report(report, "threshold", output)


def threshold_cv_forest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return per-fold validation metrics for the default random forest at the default decision threshold."""
    report = modelling.validate_threshold(
        load_passenger_dataset(spark, folder), RandomForest()
    )
    return publish_report(report, "threshold", output)


def find_threshold_logistic(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find the decision threshold that maximises F1 for logistic regression in each validation fold."""
    return _publish_threshold_report(
        modelling.tune_threshold(
            load_passenger_dataset(spark, folder), LogisticRegression()
        ),
        output,
    )


def find_threshold_forest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find the decision threshold that maximises F1 for the default random forest in each validation fold."""
    return _publish_threshold_report(
        modelling.tune_threshold(load_passenger_dataset(spark, folder), RandomForest()),
        output,
    )


def out_of_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the out-of-fold logistic regression probability for each labelled passenger."""
    with TrainingSet.in_folds(load_passenger_dataset(spark, folder)) as training_set:
        return FoldModels.fit(training_set, LogisticRegression()).out_of_fold()


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare accuracy and ROC AUC of the default random forest and logistic regression on the same five folds."""
    learners = {"forest": RandomForest(), "logistic": LogisticRegression()}
    return modelling.compare_learners(
        load_passenger_dataset(spark, folder), learners
    ).result


def balanced_forest_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare per-class out-of-bag recall with and without balanced class weights on the imbalanced bookings."""
    return modelling.compare_class_weights(load_booking_dataset(spark, folder)).result


def audit_then_cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Compare logistic regression ROC AUC on all booking features and on those selected by the audit."""
    return modelling.cross_validate_suggested_features(
        load_booking_dataset(spark, folder), LogisticRegression()
    ).result.select(
        "feature_set",
        "features",
        "n",
        F.col("train_mean").alias("train_auc"),
        F.col("valid_mean").alias("valid_auc"),
        "valid_std",
    )


def grid_search_logistic(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rank every candidate in the default logistic regression search space and refit the best."""
    report = modelling.search(
        load_passenger_dataset(spark, folder), LogisticRegression(), "default"
    )
    is_best = F.col("candidate_no") == report.tables["winner"].first().candidate_no
    return _publish_search_report(report, "c double, max_iter int", output).withColumn(
        "is_best", is_best
    )


def random_search_logistic(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rank 50 random candidates from the wide logistic regression search space and refit the best."""
    report = modelling.search(
        load_passenger_dataset(spark, folder), LogisticRegression(), "wide", "random"
    )
    return _publish_search_report(
        report, "c double, max_iter int, penalty string", output
    ).drop("candidate_no")


def grid_search_forest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rank every candidate in the narrow random forest search space and refit the best."""
    report = modelling.search(
        load_passenger_dataset(spark, folder), RandomForest(), "narrow"
    )
    return _publish_search_report(report, FOREST_PARAMETER_SCHEMA, output).drop(
        "candidate_no"
    )


def random_search_forest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rank 50 random candidates from the default random forest search space and refit the best."""
    report = modelling.search(
        load_passenger_dataset(spark, folder), RandomForest(), "default", "random"
    )
    return _publish_search_report(report, FOREST_PARAMETER_SCHEMA, output).drop(
        "candidate_no"
    )


def cross_validate_custom_model(spark: SparkSession, folder: str) -> DataFrame:
    """Tune a plugged-in MLlib elastic net on the bookings, then cross-validate the winner.

    One row per metric, with the winning `params`. Next to the five standard metrics stand two
    custom ones: the Brier score of each validation fold, and how many inputs its model uses.
    """
    dataset = load_booking_dataset(spark, folder)
    elastic_net = SparkClassifier(classification.LogisticRegression(tol=1e-4))
    param_grid = {"regParam": [0.001, 0.03], "elasticNetParam": [0.2, 0.8]}
    search_report = modelling.search(dataset, elastic_net, param_grid, metric="roc_auc")
    extra_metrics = {
        "brier": F.avg((F.col("score") - F.col("outcome")) ** 2),
        "inputs_used": lambda model: model.fitted.coefficients.numNonzeros(),
    }
    report = modelling.cross_validate(
        dataset,
        search_report.model.trial.learner,
        metrics=METRICS,
        extra_metrics=extra_metrics,
    )
    extra_metrics_df = report.tables["extra_metrics"].withColumnsRenamed(
        {"fold_values": "valid_scores", "mean": "valid_mean", "std": "valid_std"}
    )
    best_params = F.lit(search_report.tables["winner"].first().params).alias("params")
    return report.result.unionByName(extra_metrics_df, allowMissingColumns=True).select(
        best_params,
        "metric",
        "valid_scores",
        "valid_mean",
        "valid_std",
        "train_mean",
        "gap",
    )


def cross_validate_custom_preparation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each booking's out-of-fold inputs and probability, refitting the preprocessing pipeline per fold."""
    learner = PreprocessedLearner(LogisticRegression(), unit_range_pipeline)
    predictions_df = publish_report(
        modelling.cross_validate_preprocessor(
            load_booking_dataset(spark, folder), learner
        ),
        "cross-validation",
        output,
    )
    auc_columns = [
        F.col(f"{split}_roc_auc").alias(f"{split}_auc") for split in ("train", "valid")
    ]
    return predictions_df.select(
        "booking_id", "survived", "fold", "inputs", "probability", *auc_columns
    )


def tune_on_custom_metric(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rank 50 log-uniform samples of the logistic regression parameter `c` by log loss and refit the best."""
    dataset = load_passenger_dataset(spark, folder).labelled()
    report = modelling.search(
        dataset,
        LogisticRegression(),
        {"c": LogUniform(0.001, 100)},
        "random",
        metric=LOG_LOSS,
    )
    predictions_df = report.model.transform(dataset.rows)
    row_count, refit_loss = predictions_df.agg(
        F.count("*"), log_loss(dataset.outcome(), F.col("probability"))
    ).first()
    is_best = F.col("candidate_no") == report.tables["winner"].first().candidate_no
    score_columns = ("valid_scores", "valid_mean", "valid_std", "train_mean", "rank")
    return _publish_search_report(report, "c double", output).select(
        "candidate_no",
        "c",
        F.lit(row_count).cast("bigint").alias("n"),
        *score_columns,
        F.when(is_best, refit_loss).alias("refit_loss"),
    )


def _publish_threshold_report(report: Report, output: str | None) -> DataFrame:
    """Write a threshold search report and return its result. Mean precision, recall and F1 stay in the file only."""
    thresholds_df = publish_report(report, "threshold", output).withColumnRenamed(
        "n", "n_valid"
    )
    return thresholds_df.drop("mean_precision", "mean_recall", "mean_f1")


def _publish_search_report(
    report: Report, param_schema: str, output: str | None
) -> DataFrame:
    """Write a hyperparameter search report and return its candidates with one typed column per parameter."""
    ranked_df = publish_report(report, "search", output).withColumn(
        "params", F.from_json("params", param_schema)
    )
    return ranked_df.select(
        "candidate_no",
        "params.*",
        F.col("test_scores").alias("valid_scores"),
        F.col("mean_test_score").alias("valid_mean"),
        F.col("std_test_score").alias("valid_std"),
        F.col("mean_train_score").alias("train_mean"),
        "rank",
    )
