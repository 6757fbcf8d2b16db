"""Save and load fitted models, so that another job or a restarted stream can score with the same model."""

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from sievefold.dataset import Feature
from sievefold.models.base import Model, Trial
from sievefold.models.forest import ForestModel, RandomForest
from sievefold.models.forest.splitting import ForestSpec
from sievefold.models.forest.storage import create_tree_writer
from sievefold.models.forest.trees import Binning
from sievefold.models.logistic import LogisticModel, LogisticRegression
from sievefold.models.softmax import SoftmaxModel
from sievefold.operators.preparation import ModelInput, Preprocessor
from sievefold.session import create_local_dataframe
from sievefold.sources.folders import (
    exists,
    recover_interrupted_publish,
    publishing,
    qualify_path,
)
from sievefold.sources.tables import write_parquet

LEARNERS = {"forest": RandomForest, "logistic": LogisticRegression}


def has_model(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a fully saved model."""
    recover_interrupted_publish(spark, f"{folder}/description")
    return exists(spark, f"{folder}/description")


def save_model(spark: SparkSession, model: Model | SoftmaxModel, folder: str) -> None:
    """Write a model as JSON metadata and, for a forest, a Parquet table of its trees."""
    match model:
        case SoftmaxModel():
            metadata = {"kind": "softmax", "weights": model.weights}
        case LogisticModel():
            metadata = {
                "kind": "logistic",
                "weights": model.weights,
                **_serialize_trial(model.trial),
            }
        case ForestModel():
            with publishing(spark, f"{folder}/trees") as staging_path:
                create_tree_writer(model.pieces()).parquet(staging_path)
            metadata = {
                "kind": "forest",
                "growth": asdict(model.growth),
                **_serialize_trial(model.trial),
            }
        case _:
            raise TypeError(f"a {type(model).__name__} cannot be saved here")
    metadata_json = json.dumps(metadata, default=lambda array: array.tolist())
    write_parquet(
        create_local_dataframe(spark, [(metadata_json,)], "json string"),
        f"{folder}/description",
    )


def load_model(spark: SparkSession, folder: str) -> Model | SoftmaxModel:
    """Load a model written by `save_model`."""
    metadata = json.loads(
        spark.read.schema("json string").parquet(f"{folder}/description").first().json
    )
    if metadata["kind"] == "softmax":
        return SoftmaxModel(np.array(metadata["weights"]))
    inputs = tuple(
        ModelInput(**i | {"feature": Feature(**i["feature"])})
        for i in metadata["inputs"]
    )
    trial = Trial(
        LEARNERS[metadata["kind"]](**metadata["options"]), Preprocessor(inputs)
    )
    if metadata["kind"] == "logistic":
        return LogisticModel(trial, np.array(metadata["weights"]))
    return ForestModel(
        trial,
        spark,
        qualify_path(spark, f"{folder}/trees"),
        _deserialize_forest_spec(metadata["growth"]),
    )


def _serialize_trial(trial: Trial) -> dict:
    return {
        "options": asdict(trial.learner),
        "inputs": list(map(asdict, trial.preparation.inputs)),
    }


def _deserialize_forest_spec(serialized: dict) -> ForestSpec:
    fill_values, edges = serialized["binning"]
    arrays = {
        name: np.array(serialized[name])
        for name in ("columns", "max_depth", "min_split")
    }
    arrays["tree_keys"] = np.array(serialized["tree_keys"], np.uint64)
    return ForestSpec(
        **serialized
        | arrays
        | {"binning": Binning(np.array(fill_values), list(map(np.array, edges)))}
    )
