"""Wraps any learner with user-supplied preprocessing that is refitted on each training split."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievefold.dataset import Dataset, Feature
from sievefold.functions.columns import column
from sievefold.models.base import ComputeCost, Learner, Model, SearchSpace, Trial
from sievefold.models.training import TrainingSet
from sievefold.operators.preparation import ModelInput, Preprocessor
from sievefold.operators.stages import INPUTS
from sievefold.session import run_concurrently, materialize


@dataclass(frozen=True)
class PreprocessedLearner(Learner):
    """Fits `learner` directly on the `inputs` column produced by `preparation`, instead of on the standard inputs.

    `preparation` is an unfitted `pyspark.ml` estimator, such as a `Pipeline`, or a factory that
    builds one from a dataset. It is fitted on the training split's features and label, and `inputs`
    must be a vector or an array of finite numbers. When a job excludes features, a factory receives
    the dataset without them, while a fixed estimator receives constant placeholder columns. The
    searchable options are those of `learner`.
    """

    learner: Learner
    preparation: Estimator | Callable[[Dataset], Estimator]

    @property
    def search_spaces(self) -> Mapping[str, SearchSpace]:
        return self.learner.search_spaces

    @property
    def has_out_of_bag(self) -> bool:
        return self.learner.has_out_of_bag

    def with_options(self, **options: object) -> Self:
        return type(self)(self.learner.with_options(**options), self.preparation)

    def with_seed(self, seed: int) -> Self:
        return type(self)(self.learner.with_seed(seed), self.preparation)

    def trial(self, training: TrainingSet, held_out: int | None = None) -> Trial:
        """Create a trial whose preprocessor only lists the features to use, with one input per feature."""
        return Trial(self, _identity_preprocessor(training.dataset.features), held_out)

    def comparable_trials(self, training: TrainingSet, keep_empty: bool) -> list[Trial]:
        return [self.trial(training, fold) for fold in [*training.folds, None]]

    @classmethod
    def fit_many(cls, training: TrainingSet, trials: Sequence[Trial]) -> list[Model]:
        """Fit all trials, fitting the preprocessor once for those with the same training split and features."""

        def fit_group(group: list[Trial]) -> list[Model]:
            preprocessor, preprocessed = _preprocess_fold(training, group[0])
            passthrough = _identity_preprocessor(preprocessed.dataset.features)
            inner_trials = [
                Trial(trial.learner.learner, passthrough, trial.held_out)
                for trial in group
            ]
            models = inner_trials[0].learner.fit_many(preprocessed, inner_trials)
            return [
                PreprocessedModel(trial, preprocessor, model)
                for trial, model in zip(group, models, strict=True)
            ]

        tasks = [
            partial(fit_group, [trials[index] for index in indices])
            for indices in _group_by_preprocessing_key(trials)
        ]
        models = {
            model.trial: model
            for group_models in run_concurrently(training.dataset.spark, tasks)
            for model in group_models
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
        def score_group(indices: list[int]) -> DataFrame:
            _, preprocessed = _preprocess_fold(training, models[indices[0]].trial)
            inner_models = [models[index].inner for index in indices]
            scores_df = inner_models[0].trial.learner.score_many(
                preprocessed, inner_models, splits, exact
            )
            return scores_df.withColumn("trial", F.get(F.lit(indices), "trial"))

        return reduce(
            DataFrame.unionByName,
            map(
                score_group,
                _group_by_preprocessing_key([model.trial for model in models]),
            ),
        )

    @classmethod
    def efforts(cls, models: Sequence[Model]) -> list[ComputeCost]:
        return models[0].inner.trial.learner.efforts([model.inner for model in models])


@dataclass(frozen=True, eq=False)
class FittedPreprocessor:
    """A fitted `transformer` and its input feature columns. The label is not passed to it after fitting."""

    shown: Sequence[Column]
    transformer: Transformer

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `inputs` as an array of doubles, discarding any other column changes made by the stages."""
        transformed_df = self.transformer.transform(
            df.select(F.struct("*").alias("_row"), *self.shown)
        )
        is_vector = isinstance(transformed_df.schema[INPUTS].dataType, VectorUDT)
        inputs = (
            vector_to_array(F.col(INPUTS))
            if is_vector
            else F.col(INPUTS).cast("array<double>")
        )
        return transformed_df.select(
            F.col("_row").withField(INPUTS, inputs).alias("_row")
        ).select("_row.*")


@dataclass(frozen=True, eq=False)
class PreprocessedModel(Model):
    """A fitted preprocessor (`preparation`) and the `inner` model trained on its output."""

    preparation: FittedPreprocessor
    inner: Model

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the preprocessed `inputs` and the class-1 `probability` columns."""
        features = [
            model_input.feature for model_input in self.inner.trial.preparation.inputs
        ]
        scored_df = self.inner.transform(
            _expand_input_columns(self.preparation.apply(df), features)
        )
        return scored_df.drop(*(feature.column for feature in features))

    def importances(self) -> np.ndarray:
        if len(self.inner.trial.preparation.inputs) != len(
            self.trial.preparation.inputs
        ):
            raise TypeError(
                "ranking features by their inputs needs a preparation that gives one input for each"
            )
        return self.inner.importances()


def _identity_preprocessor(features: Sequence[Feature]) -> Preprocessor:
    return Preprocessor(tuple(map(ModelInput, features)))


def _preprocessing_key(trial: Trial) -> tuple:
    return trial.learner.preparation, trial.preparation, trial.held_out


def _group_by_preprocessing_key(trials: Sequence[Trial]) -> list[list[int]]:
    indices_by_key = defaultdict(list)
    for index, trial in enumerate(trials):
        indices_by_key[_preprocessing_key(trial)].append(index)
    return list(indices_by_key.values())


def _expand_input_columns(df: DataFrame, inputs: Sequence[Feature]) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"{INPUTS}[{index}] AS {feature.column}"
            for index, feature in enumerate(inputs)
        ),
    )


def _preprocess_fold(
    training: TrainingSet, trial: Trial
) -> tuple[FittedPreprocessor, TrainingSet]:
    """Fit the preprocessor without the held-out fold and return it with all rows transformed, keeping their folds."""

    def fit_transform() -> tuple[FittedPreprocessor, TrainingSet]:
        dataset = training.dataset
        estimator = trial.learner.preparation
        used_features = [
            model_input.feature for model_input in trial.preparation.inputs
        ]
        feature_cols = [column(feature.column) for feature in used_features]
        if isinstance(estimator, Estimator):
            feature_cols += [
                F.lit("-" if f.is_text else 0.0).alias(f.column)
                for f in dataset.features
                if f not in used_features
            ]
        id_and_label_cols = [column(dataset.id), dataset.outcome().alias(dataset.label)]
        train_df = training.fitted_rows(trial.held_out).select(
            *id_and_label_cols, *feature_cols
        )
        if not isinstance(estimator, Estimator):
            estimator = estimator(
                dataset.with_rows(train_df).with_features(used_features)
            )
        preprocessor = FittedPreprocessor(feature_cols, estimator.fit(train_df))

        df = materialize(
            preprocessor.apply(dataset.rows).select(
                *id_and_label_cols, training.fold.alias("_fold"), INPUTS
            )
        )
        num_inputs = df.select(F.size(INPUTS)).first()[0]
        inputs = tuple(
            Feature(f"input_{index}", f"_input_{index}") for index in range(num_inputs)
        )
        return preprocessor, TrainingSet(
            dataset.with_rows(_expand_input_columns(df, inputs)).with_features(inputs),
            F.col("_fold"),
        )

    return training.derived(
        _preprocessing_key(trial), fit_transform, lambda result: result[1].release()
    )
