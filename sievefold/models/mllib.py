"""Adapter for using any `pyspark.ml` probabilistic classifier as a learner in validation, search and explanation."""

import time
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import starmap
from typing import Self

import numpy as np
from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievefold.models.base import ComputeCost, Learner, Model, Trial
from sievefold.models.training import TrainingSet
from sievefold.operators.metrics import TRAIN, VALID
from sievefold.operators.preparation import Preprocessor
from sievefold.options import validate_choice
from sievefold.session import run_concurrently

INPUTS = "_inputs"
OUTCOME = "_outcome"
PROBABILITIES = "_probabilities"
OUTPUT_COLUMN_PARAMS = {
    "probabilityCol": PROBABILITIES,
    "rawPredictionCol": "_margins",
    "predictionCol": "_prediction",
}
COLUMN_PARAMS = {"featuresCol": INPUTS, "labelCol": OUTCOME, **OUTPUT_COLUMN_PARAMS}


@dataclass(frozen=True)
class SparkClassifier(Learner):
    """Fits `estimator` on the preprocessed inputs. Options map to the estimator's own params."""

    estimator: ProbabilisticClassifier

    def with_options(self, **options: object) -> Self:
        params_by_name = {param.name: param for param in self.estimator.params}
        for name in options:
            validate_choice("option", name, params_by_name)
        try:
            param_map = {
                params_by_name[name]: params_by_name[name].typeConverter(v)
                for name, v in options.items()
            }
        except TypeError as error:
            raise ValueError(f"ill-typed option in {options}: {error}") from error
        return type(self)(self.estimator.copy(param_map))

    def with_seed(self, seed: int) -> Self:
        return self.with_options(seed=seed) if self.estimator.hasParam("seed") else self

    @classmethod
    def fit_many(cls, training: TrainingSet, trials: Sequence[Trial]) -> list[Model]:
        """Fit all trials, preprocessing and caching each training split once. A few splits run concurrently."""
        trials_by_split = defaultdict(list)
        for trial in trials:
            trials_by_split[trial.preparation, trial.held_out].append(trial)

        def fit_trial(trial: Trial, train_df: DataFrame) -> Model:
            start_time = time.perf_counter()
            fitted = trial.learner.with_options(**COLUMN_PARAMS).estimator.fit(train_df)
            return SparkModel(trial, fitted, time.perf_counter() - start_time)

        def fit_split(preprocessor: Preprocessor, held_out: int | None) -> list[Model]:
            df = _with_input_vector(training.fitted_rows(held_out), preprocessor)
            train_df = df.select(
                INPUTS, training.outcome.cast("double").alias(OUTCOME)
            ).persist()
            try:
                return [
                    fit_trial(trial, train_df)
                    for trial in trials_by_split[preprocessor, held_out]
                ]
            finally:
                train_df.unpersist()

        results = run_concurrently(
            training.dataset.spark,
            [partial(fit_split, *split) for split in trials_by_split],
        )
        models = {
            model.trial: model for split_models in results for model in split_models
        }
        return [models[trial] for trial in trials]

    @classmethod
    def score_many(
        cls,
        training: TrainingSet,
        models: Sequence[Model],
        splits: Sequence[str],
        exact: bool,
    ) -> DataFrame:
        """Score all models, using a single scan for those that share a training split."""
        groups = defaultdict(dict)
        for index, model in enumerate(models):
            groups[model.trial.preparation, model.trial.held_out][index] = model

        def score_group(preprocessor: Preprocessor, held_out: int | None) -> DataFrame:
            split = F.when(training.fold.eqNullSafe(held_out), VALID).otherwise(TRAIN)
            df = _with_input_vector(
                training.dataset.rows.filter(split.isin(*splits)), preprocessor
            )
            df = df.select(
                INPUTS, split.alias("side"), training.outcome.alias("outcome")
            )
            score_structs = []
            for index, model in groups[preprocessor, held_out].items():
                df = model.apply(df, f"score_{index}")
                score_structs.append(
                    F.struct(
                        F.lit(index).alias("trial"),
                        F.col(f"score_{index}").alias("score"),
                    )
                )
            return df.select(
                F.inline(F.array(*score_structs)),
                "side",
                "outcome",
                F.lit(1).alias("n"),
            )

        return reduce(DataFrame.unionByName, starmap(score_group, groups))

    @classmethod
    def efforts(cls, models: Sequence[Model]) -> list[ComputeCost]:
        return [
            ComputeCost(model.seconds, len(model.trial.preparation.inputs) + 1)
            for model in models
        ]


@dataclass(frozen=True, eq=False)
class SparkModel(Model):
    """A `fitted` MLlib model with its preprocessor and its training time in `seconds`."""

    fitted: ProbabilisticClassificationModel
    seconds: float

    def transform(self, df: DataFrame) -> DataFrame:
        return self.apply(
            _with_input_vector(df, self.trial.preparation), "probability"
        ).drop(INPUTS)

    def apply(self, preprocessed_df: DataFrame, output_col: str) -> DataFrame:
        """Add the class-1 probability as `output_col` to a DataFrame that already has the input vector."""
        probability = 1 - vector_to_array(F.col(PROBABILITIES))[0]
        return (
            self.fitted.transform(preprocessed_df)
            .withColumn(output_col, probability)
            .drop(*OUTPUT_COLUMN_PARAMS.values())
        )

    def importances(self) -> np.ndarray:
        for name in ("featureImportances", "coefficients"):
            if hasattr(self.fitted, name):
                return np.abs(getattr(self.fitted, name).toArray())
        raise TypeError(
            f"{type(self.fitted).__name__} does not say how important its inputs are"
        )


def _with_input_vector(df: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    return df.withColumn(INPUTS, array_to_vector(preprocessor.vector()))
