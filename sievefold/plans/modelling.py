"""Jobs that train, cross-validate, compare and tune classifiers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievefold.dataset import Dataset
from sievefold.evaluation.search import (
    RANDOM_CANDIDATES,
    list_candidates,
    validate_candidates,
)
from sievefold.evaluation.validation import (
    ExtraMetric,
    FoldModels,
    evaluate_models,
    needs_exact_scores,
    score_models,
)
from sievefold.functions.columns import name_at
from sievefold.models.base import Learner, SearchSpace, Trial
from sievefold.models.forest import RandomForest
from sievefold.models.logistic import LogisticModel
from sievefold.models.prepared import INPUTS, PreprocessedLearner
from sievefold.models.training import TrainingSet
from sievefold.operators.audit import Audit, AuditThresholds
from sievefold.operators.curves import (
    best_f1_thresholds,
    validate_metrics,
    evaluate,
    with_fold_averages,
)
from sievefold.operators.metrics import (
    COUNT_METRICS,
    OUT_OF_BAG,
    TRAIN,
    VALID,
    Metric,
    summarize_folds,
    binary_metrics,
    is_higher_better,
    unpivot_metrics,
    predicted_class,
    count_where,
    train_valid_summary,
    filter_out_of_fold_scores,
)
from sievefold.operators.search_results import as_sheet, leaderboard, ranked_candidates
from sievefold.operators.splits import balanced_weights
from sievefold.options import (
    DEFAULT_FOLDS,
    DEFAULT_SEED,
    DEFAULT_THRESHOLD,
    validate_fraction,
)
from sievefold.plans.report import Report
from sievefold.session import run_concurrently, materialize, create_local_dataframe


def train(dataset: Dataset, learner: Learner) -> Report:
    """Fit on all labelled rows and report training accuracy, compared with out-of-bag accuracy if available."""
    splits = [TRAIN, OUT_OF_BAG] if learner.has_out_of_bag else [TRAIN]
    with TrainingSet.whole(dataset) as training:
        (model,) = learner.fit_many(training, [learner.trial(training)])
        scores = score_models(training, [model], splits, exact=False)
    is_correct = predicted_class(F.col("score")) == F.col("outcome")
    agg_exprs = []
    for split, count_col in zip(splits, ["n_rows", "n_oob"], strict=False):
        in_split = F.col("side") == split
        accuracy = F.try_divide(
            count_where(in_split & is_correct), count_where(in_split)
        )
        agg_exprs += [
            count_where(in_split).alias(count_col),
            accuracy.alias(f"{split}_accuracy"),
        ]
    fit_metrics = scores.agg(*agg_exprs)
    if learner.has_out_of_bag:
        fit_metrics = fit_metrics.withColumn(
            "gap", F.col("train_accuracy") - F.col("oob_accuracy")
        )
    tables = {"fit": fit_metrics}
    if isinstance(model, LogisticModel):
        tables["coefficients"] = model.coefficients(
            dataset.spark, also=dataset.numeric().names
        )
    return Report(fit_metrics, tables, model)


def cross_validate(
    dataset: Dataset,
    learner: Learner,
    folds: int = DEFAULT_FOLDS,
    metrics: Sequence[str | Metric] = ("accuracy",),
    seed: int = DEFAULT_SEED,
    threshold: float | None = None,
    find_threshold: bool = False,
    extra_metrics: Mapping[str, ExtraMetric] | None = None,
) -> Report:
    """Report each metric's per-fold training and validation scores, their spread and the overfitting gap.

    Optionally reuse the fitted models to evaluate at `threshold`, find the best threshold and
    compute `extra_metrics`. Each option adds its own output tables.
    """
    validate_metrics(metrics)
    if threshold is not None:
        validate_fraction("threshold", threshold)
    exact = (
        needs_exact_scores(metrics)
        or threshold is not None
        or find_threshold
        or bool(extra_metrics)
    )
    splits = [TRAIN, VALID, OUT_OF_BAG] if learner.has_out_of_bag else [TRAIN, VALID]
    with TrainingSet.in_folds(dataset, folds, seed) as training:
        fold_models = FoldModels.fit(training, learner)
        scores = fold_models.scores(splits, exact)

    is_out_of_bag = F.col("side") == OUT_OF_BAG
    metric_values = evaluate(scores.filter(~is_out_of_bag), ["fold", "side"], metrics)
    summary = train_valid_summary(metric_values, []).withColumn(
        "n", F.lit(training.size()).cast("bigint")
    )
    tables = {}
    if learner.has_out_of_bag:
        oob_accuracies = evaluate(scores.filter(is_out_of_bag), ["fold"], ["accuracy"])
        tables["out_of_bag"] = materialize(summarize_folds(oob_accuracies, []))
        oob_scores = tables["out_of_bag"].select(
            "metric", F.col("fold_values").alias("oob_scores")
        )
        summary = summary.join(F.broadcast(oob_scores), "metric", "left")
    if threshold is not None:
        tables |= _at_threshold(scores, threshold).tables
    if find_threshold:
        tables |= _build_best_threshold_report(scores).tables
    if extra_metrics:
        tables["extra_metrics"] = summarize_folds(
            fold_models.extra_values(scores, extra_metrics), []
        )
    summary = materialize(summary)
    return Report(summary, {"summary": summary, **tables})


def cross_validate_preprocessor(
    dataset: Dataset,
    learner: PreprocessedLearner,
    folds: int = DEFAULT_FOLDS,
    metrics: Sequence[str | Metric] = ("roc_auc",),
    seed: int = DEFAULT_SEED,
) -> Report:
    """Cross-validate a learner with a custom preprocessor and report the transformed rows.

    The result contains each row's `fold`, its out-of-fold `inputs` and `probability`, and its fold's
    `train_<metric>` and `valid_<metric>`. The `summary` table is the summary described in `cross_validate`.
    """
    validate_metrics(metrics)
    with TrainingSet.in_folds(dataset, folds, seed) as training:
        fold_models = FoldModels.fit(training, learner)
        metric_values = materialize(
            evaluate(fold_models.scores([TRAIN, VALID]), ["fold", "side"], metrics)
        )
    metric_cols = [
        f"{split}_{metric}"
        for metric in dict.fromkeys(metrics)
        for split in (TRAIN, VALID)
    ]
    named_values = metric_values.withColumn("name", F.concat_ws("_", "side", "metric"))
    fold_metrics = (
        named_values.groupBy("fold").pivot("name", metric_cols).agg(F.first("value"))
    )
    predictions = fold_models.out_of_fold(INPUTS).join(
        F.broadcast(fold_metrics), "fold"
    )
    return Report(predictions, {"summary": train_valid_summary(metric_values, [])})


def validate_threshold(
    dataset: Dataset,
    learner: Learner,
    threshold: float = DEFAULT_THRESHOLD,
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Report per-fold validation metrics, predicting 1 when the probability is at least `threshold`."""
    validate_fraction("threshold", threshold)
    return _at_threshold(_validation_scores(dataset, learner, folds, seed), threshold)


def tune_threshold(
    dataset: Dataset,
    learner: Learner,
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Find the threshold that maximizes validation F1 in each fold, and report the means across folds."""
    return _build_best_threshold_report(
        _validation_scores(dataset, learner, folds, seed)
    )


def search(
    dataset: Dataset,
    learner: Learner,
    space: str | SearchSpace = "default",
    search_type: str = "grid",
    draws: int = RANDOM_CANDIDATES,
    folds: int = DEFAULT_FOLDS,
    metric: str | Metric = "accuracy",
    seed: int = DEFAULT_SEED,
) -> Report:
    """Cross-validate and rank the hyperparameter candidates in `space`, then refit the best on all rows."""
    validate_metrics([metric])
    candidates = list_candidates(learner, space, search_type, draws, seed)
    with TrainingSet.in_folds(dataset, folds, seed) as training:
        cv_results = validate_candidates(training, learner, candidates, metric)
        ranked = materialize(ranked_candidates(cv_results, is_higher_better(metric)))
        top_ten = materialize(leaderboard(ranked))
        best_df = top_ten.filter(F.col("place") == 1)
        best_row = best_df.first()
        if best_row is None:
            raise ValueError(f"no candidate has a {metric} in every fold")
        best_learner = learner.with_options(**candidates[best_row.candidate_no - 1])
        (model,) = best_learner.fit_many(training, [best_learner.trial(training)])
    return Report(
        ranked,
        {"candidates": as_sheet(ranked), "top_ten": top_ten, "winner": best_df},
        model,
    )


def compare_learners(
    dataset: Dataset,
    learners: Mapping[str, Learner],
    metrics: Sequence[str | Metric] = ("accuracy", "roc_auc"),
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Report validation metrics per `model` and fold, using identical folds for all learners."""
    validate_metrics(metrics)
    with TrainingSet.in_folds(dataset, folds, seed) as training:
        score_dfs = [
            FoldModels.fit(training, learner)
            .scores([VALID])
            .withColumn("model", F.lit(name))
            for name, learner in learners.items()
        ]
    scores = reduce(DataFrame.unionByName, score_dfs)
    group_cols = ["model", "fold"]
    fold_sizes = scores.groupBy(*group_cols).agg(
        F.sum("n").alias("n_valid"), count_where(F.col("outcome") == 1).alias("n_pos")
    )
    metric_values = (
        evaluate(scores, group_cols, metrics)
        .groupBy(*group_cols)
        .pivot("metric", list(map(str, metrics)))
        .agg(F.first("value"))
    )
    comparison = F.broadcast(fold_sizes).join(metric_values, group_cols)
    return Report(comparison, {"comparison": comparison})


def compare_class_weights(
    dataset: Dataset, forest: RandomForest = RandomForest()
) -> Report:
    """Compare a random forest's per-class out-of-bag recall with and without balanced class weights."""
    weightings = {"none": None, "balanced": "balanced"}
    with TrainingSet.whole(dataset) as training:
        trials = [
            forest.with_options(class_weight=w).trial(training)
            for w in weightings.values()
        ]
        scores = score_models(
            training, forest.fit_many(training, trials), [OUT_OF_BAG], exact=False
        )
    class_sizes = training.class_sizes()
    class_rows = [
        (
            name,
            outcome,
            size,
            balanced_weights(class_sizes)[outcome] if weighting else 1.0,
        )
        for name, weighting in weightings.items()
        for outcome, size in sorted(class_sizes.items())
    ]
    recall = count_where(predicted_class(F.col("score")) == F.col("outcome")) / F.sum(
        "n"
    )
    weighting = name_at(list(weightings), F.col("trial")).alias("weighting")
    recalls = scores.groupBy(weighting, "outcome").agg(recall.alias("oob_recall"))
    comparison = (
        create_local_dataframe(
            dataset.spark,
            class_rows,
            "weighting string, outcome int, n_rows bigint, weight double",
        )
        .join(F.broadcast(recalls), ["weighting", "outcome"], "left")
        .withColumnRenamed("outcome", dataset.label)
    )
    return Report(comparison, {"comparison": comparison})


def cross_validate_suggested_features(
    dataset: Dataset,
    learner: Learner,
    thresholds: AuditThresholds = AuditThresholds(),
    metric: str | Metric = "roc_auc",
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Cross-validate the full feature set ('all') and the audit's selection ('suggested') on the same folds."""
    validate_metrics([metric])
    dropped_features, training = run_concurrently(
        dataset.spark,
        [
            lambda: Audit.run(dataset, thresholds).exclusions(),
            lambda: TrainingSet.in_folds(dataset, folds, seed),
        ],
    )
    trial_metadata, trials = [], []
    for name, excluded in (("all", []), ("suggested", dropped_features)):
        for fold in training.folds:
            trial_metadata.append(
                (
                    len(trials),
                    name,
                    dataset.without(excluded).names,
                    training.size(),
                    fold,
                )
            )
            trials.append(
                Trial(
                    learner,
                    learner.trial(training, fold).preparation.without(*excluded),
                    fold,
                )
            )
    with training:
        metric_values = evaluate_models(
            training, learner.fit_many(training, trials), metric, [TRAIN, VALID]
        )
    schema = "trial int, feature_set string, features array<string>, n bigint, fold int"
    trial_results = metric_values.join(
        F.broadcast(create_local_dataframe(dataset.spark, trial_metadata, schema)),
        "trial",
    )
    comparison = train_valid_summary(
        trial_results.withColumn("metric", F.lit(metric)),
        ["feature_set", "features", "n"],
    )
    return Report(comparison, {"comparison": comparison})


def _validation_scores(
    dataset: Dataset, learner: Learner, folds: int, seed: int
) -> DataFrame:
    with TrainingSet.in_folds(dataset, folds, seed) as training:
        return FoldModels.fit(training, learner).scores([VALID])


def _at_threshold(scores: DataFrame, threshold: float) -> Report:
    fold_metrics = materialize(
        binary_metrics(filter_out_of_fold_scores(scores), ["fold"], threshold)
    )
    summary = summarize_folds(
        unpivot_metrics(fold_metrics, ["fold"], COUNT_METRICS), []
    )
    return Report(
        fold_metrics, {"threshold_folds": fold_metrics, "threshold_summary": summary}
    )


def _build_best_threshold_report(scores: DataFrame) -> Report:
    best_thresholds = materialize(
        with_fold_averages(
            best_f1_thresholds(filter_out_of_fold_scores(scores), ["fold"]), []
        )
    )
    return Report(best_thresholds, {"best_thresholds": best_thresholds})
