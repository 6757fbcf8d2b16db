"""Cross-validation that refits both the preprocessing and the model for each held-out fold."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievefold.functions.columns import column
from sievefold.functions.numbers import finite
from sievefold.models.base import Learner, Model
from sievefold.models.training import TrainingSet
from sievefold.operators.curves import evaluate
from sievefold.operators.metrics import (
    COUNT_METRICS,
    Metric,
    unpivot_metrics,
    filter_out_of_fold_scores,
)
from sievefold.session import materialize, create_local_dataframe

# A custom metric: an aggregate over a fold's validation rows (`outcome`, `score`), or a function of its model.
ExtraMetric = Column | Callable[[Model], float]


def score_models(
    training_set: TrainingSet,
    models: Sequence[Model],
    splits: Sequence[str],
    exact: bool,
) -> DataFrame:
    """Score models of the same type and materialize `trial, side, outcome, score, n` for reuse."""
    return materialize(
        models[0].trial.learner.score_many(training_set, models, splits, exact)
    )


def needs_exact_scores(metrics: Sequence[str | Metric]) -> bool:
    """Return whether any metric requires more than the confusion matrix counts."""
    return any(metric not in COUNT_METRICS for metric in metrics)


def evaluate_models(
    training_set: TrainingSet,
    models: Sequence[Model],
    metric: str | Metric,
    splits: Sequence[str],
) -> DataFrame:
    """Compute the metric's `value` per split (`side`) and model index (`trial`).

    Only ROC AUC reads the scores twice and needs them materialized. Other metrics aggregate them in one pass.
    """
    scores_df = models[0].trial.learner.score_many(
        training_set, models, splits, needs_exact_scores([metric])
    )
    if metric == "roc_auc":
        scores_df = materialize(scores_df)
    return materialize(evaluate(scores_df, ["trial", "side"], [metric]).drop("metric"))


@dataclass(frozen=True)
class FoldModels:
    """One model per fold, fitted with that fold held out. Scoring uses the same fold assignments."""

    training: TrainingSet
    models: Sequence[Model]

    @classmethod
    def fit(cls, training_set: TrainingSet, learner: Learner) -> Self:
        """Fit the models for all folds in one batch."""
        trials = [learner.trial(training_set, fold) for fold in training_set.folds]
        return cls(training_set, learner.fit_many(training_set, trials))

    def scores(self, splits: Sequence[str], exact: bool = True) -> DataFrame:
        """Return `fold, side, outcome, score, n`, the schema that the metric operators expect."""
        fold_col = F.get(F.lit(self.training.folds), "trial").alias("fold")
        scores_df = score_models(self.training, self.models, splits, exact)
        return scores_df.select(fold_col, "side", "outcome", "score", "n")

    def out_of_fold(self, *extra_cols: str) -> DataFrame:
        """Return out-of-fold predictions: each row's id, label, `fold`, `extra_cols` and `probability`."""
        dataset = self.training.dataset

        def predict_held_out_fold(model: Model) -> DataFrame:
            fold = model.trial.held_out
            return model.transform(self.training.fold_rows(fold)).select(
                column(dataset.id),
                column(dataset.label),
                F.lit(fold).alias("fold"),
                *extra_cols,
                "probability"
            )

        return reduce(DataFrame.unionByName, map(predict_held_out_fold, self.models))

    def extra_values(
        self, scores_df: DataFrame, extra_metrics: Mapping[str, ExtraMetric]
    ) -> DataFrame:
        """Compute `fold, metric, value` for custom metrics, given exact scores. NaN becomes null."""
        aggregate_metrics = {
            name: metric
            for name, metric in extra_metrics.items()
            if isinstance(metric, Column)
        }
        model_metric_rows = [
            (model.trial.held_out, name, float(metric(model)))
            for name, metric in extra_metrics.items()
            if name not in aggregate_metrics
            for model in self.models
        ]
        metrics_df = create_local_dataframe(
            scores_df.sparkSession,
            model_metric_rows,
            "fold int, metric string, value double",
        )
        if aggregate_metrics:
            agg_exprs = [
                metric.cast("double").alias(name)
                for name, metric in aggregate_metrics.items()
            ]
            aggregated_df = (
                filter_out_of_fold_scores(scores_df).groupBy("fold").agg(*agg_exprs)
            )
            metrics_df = metrics_df.unionByName(
                unpivot_metrics(aggregated_df, ["fold"], list(aggregate_metrics))
            )
        return metrics_df.withColumn("value", finite(F.col("value")))
