"""Jobs that train on labelled rows, score unlabelled rows and produce the submission file."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievefold.dataset import Dataset
from sievefold.functions.columns import column
from sievefold.models.base import Learner, Model
from sievefold.models.forest import RandomForest
from sievefold.models.logistic import LogisticRegression
from sievefold.operators.encoding import dummy_encode, collect_text_levels
from sievefold.operators.metrics import DEFAULT_DECISION_THRESHOLD, predicted_class
from sievefold.operators.profile import class_distribution, preview
from sievefold.options import (
    DEFAULT_FOLDS,
    DEFAULT_SEED,
    DEFAULT_THRESHOLD,
    validate_fraction,
)
from sievefold.plans.manifest import (
    BASELINE_FEATURES,
    ID,
    LABEL,
    SUBMISSION_HEADER,
    ManifestRecipe,
    parse_manifest,
)
from sievefold.plans.modelling import tune_threshold
from sievefold.plans.report import Report
from sievefold.session import run_concurrently, materialize
from sievefold.sources.lines import read_lines

BASELINE_FOREST = RandomForest(
    n_estimators=100, max_depth=5, min_samples_leaf=1, min_samples_split=2, seed=1
)
PREVIEW_PREDICTIONS = 10
PREVIEW_ROWS = 5


def apply_threshold(threshold: float) -> Column:
    """Predict 1 where `probability` >= `threshold`. At a threshold of 0.5 the comparison is strict (>)."""
    return predicted_class(
        F.col("probability"),
        None if threshold == DEFAULT_DECISION_THRESHOLD else threshold,
    )


def predict(
    model: Model,
    scoring: Dataset,
    threshold: float = DEFAULT_THRESHOLD,
    header: Mapping[str, str] | None = None,
) -> Report:
    """Score each row once and return its ID, `probability` and predicted label.

    The `submission` table contains the ID and label, or the columns selected and renamed by `header`.
    """
    return _build_prediction_report(model, scoring, apply_threshold(threshold), header)


def submit(
    training: Dataset,
    scoring: Dataset,
    learner: Learner,
    threshold: float = DEFAULT_THRESHOLD,
    header: Mapping[str, str] | None = None,
) -> Report:
    """Fit on the labelled rows of one dataset, and `predict` another that has the same features."""
    validate_fraction("threshold", threshold)
    if training.features != scoring.features:
        raise ValueError(
            "the training and the scoring data must have the same features"
        )
    return predict(learner.fit(training), scoring, threshold, header)


def submit_manifest(
    training: DataFrame,
    scoring: DataFrame,
    learner: Learner,
    threshold: float = DEFAULT_THRESHOLD,
    recipe: ManifestRecipe = ManifestRecipe(),
) -> Report:
    """Run `submit` on two manifests, fitting surname counts and vocabularies on their union."""
    fitted_recipe = recipe.fit(training, scoring)
    return submit(
        fitted_recipe.transform(training),
        fitted_recipe.transform(scoring),
        learner,
        threshold,
        SUBMISSION_HEADER,
    )


def submit_tuned(
    training: DataFrame,
    scoring: DataFrame,
    learner: Learner,
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
    recipe: ManifestRecipe = ManifestRecipe(),
) -> Report:
    """Like `submit_manifest`, but use the mean of the per-fold best F1 thresholds and add it as a column.

    To match tuning, a probability equal to the threshold predicts 1, even at 0.5.
    """
    fitted_recipe = recipe.fit(training, scoring)
    tuning_report, model = run_concurrently(
        training.sparkSession,
        [
            lambda: tune_threshold(
                recipe.fit_transform(training), learner, folds, seed
            ),
            lambda: learner.fit(fitted_recipe.transform(training)),
        ],
    )
    threshold = tuning_report.result.first().mean_threshold
    prediction_expr = predicted_class(F.col("probability"), threshold)
    report = _build_prediction_report(
        model, fitted_recipe.transform(scoring), prediction_expr, SUBMISSION_HEADER
    )
    predictions = report.result.withColumn("threshold", F.lit(threshold))
    return Report(predictions, {**report.tables, **tuning_report.tables}, report.model)


def submit_lines(
    training: DataFrame,
    scoring: DataFrame,
    output: str,
    learner: Learner = LogisticRegression(),
    threshold: float = DEFAULT_THRESHOLD,
    recipe: ManifestRecipe = ManifestRecipe(),
) -> Report:
    """Parse the numbered lines of raw manifests, train, and write one prediction per valid scoring line.

    Malformed lines do not affect the results and are written under `<output>/quarantine`.
    """

    def parse_lines(lines: DataFrame, name: str) -> DataFrame:
        return parse_manifest(lines, f"{output}/quarantine/{name}")

    manifests = run_concurrently(
        training.sparkSession,
        [
            lambda: parse_lines(training, "training"),
            lambda: parse_lines(scoring, "scoring"),
        ],
    )
    line_keyed_recipe = replace(recipe, row_id="line_id")
    return submit_manifest(*manifests, learner, threshold, line_keyed_recipe).write(
        output
    )


def submit_csv_folders(
    spark: SparkSession,
    training_path: str,
    scoring_path: str,
    output: str,
    learner: Learner = LogisticRegression(),
    threshold: float = DEFAULT_THRESHOLD,
) -> Report:
    """Run `submit_lines` on two folders of CSV files with header rows."""
    return submit_lines(
        read_lines(spark, training_path),
        read_lines(spark, scoring_path),
        output,
        learner,
        threshold,
    )


def submit_baseline(training: DataFrame, scoring: DataFrame) -> Report:
    """Build a baseline submission: a small random forest on four raw columns, encoded with the training levels."""
    labelled = Dataset.describe(training, ID, LABEL, BASELINE_FEATURES).labelled()
    unlabelled = Dataset.describe(scoring, ID, LABEL, BASELINE_FEATURES)
    levels = collect_text_levels(labelled)
    encoded = [dummy_encode(dataset, levels) for dataset in (labelled, unlabelled)]
    report = submit(
        *encoded, BASELINE_FOREST, DEFAULT_DECISION_THRESHOLD, SUBMISSION_HEADER
    )
    previews = {
        "first_training_rows": preview(training, ID, PREVIEW_ROWS),
        "first_scoring_rows": preview(scoring, ID, PREVIEW_ROWS),
        "first_predictions": preview(report.result, ID, PREVIEW_ROWS),
    }
    return replace(report, tables={**report.tables, **previews})


def _build_prediction_report(
    model: Model,
    scoring: Dataset,
    prediction_expr: Column,
    header: Mapping[str, str] | None,
) -> Report:
    header = header or {scoring.id: scoring.id, scoring.label: scoring.label}
    id_cols = [
        column(name)
        for name in dict.fromkeys([scoring.id, *header])
        if name != scoring.label
    ]
    predictions = materialize(
        model.transform(scoring.rows).select(
            *id_cols, "probability", prediction_expr.alias(scoring.label)
        )
    )
    tables = {
        "submission": predictions.select(
            *(column(old).alias(new) for old, new in header.items())
        ),
        "first_predictions": preview(predictions, scoring.id, PREVIEW_PREDICTIONS),
        "class_counts": class_distribution(predictions, scoring.label),
    }
    return Report(predictions, tables, model)
