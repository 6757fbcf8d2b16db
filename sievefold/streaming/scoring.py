"""Streaming inference on passenger records with a model that is fitted once."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievefold.models.base import Learner, Model
from sievefold.models.logistic import LogisticRegression
from sievefold.models.persistence import has_model, load_model, save_model
from sievefold.options import DEFAULT_THRESHOLD
from sievefold.plans.manifest import (
    ID,
    LABEL,
    RECORD_FIELDS,
    ManifestRecipe,
    surname_counts,
    with_surname,
)
from sievefold.plans.submission import apply_threshold
from sievefold.streaming.job import StreamJob
from sievefold.streaming.stored_table import StoredTable

FEED_SCHEMA = ", ".join(
    [
        f"event_id bigint, recorded_at timestamp_ntz, received_at timestamp_ntz, {ID} bigint",
        *(f"{field.column} {field.type}" for field in RECORD_FIELDS),
    ]
)
PREDICTION_SCHEMA = f"probability double, {LABEL} int"


@dataclass(frozen=True)
class Scorer:
    """Scores records using persisted surname counts and a persisted model. Incoming records update neither."""

    counts: StoredTable
    model: Model
    threshold: float = DEFAULT_THRESHOLD

    @classmethod
    def fit_once(
        cls,
        training_df: DataFrame,
        scoring_df: DataFrame,
        folder: str,
        learner: Learner = LogisticRegression(),
        threshold: float = DEFAULT_THRESHOLD,
    ) -> Self:
        """Fit a scorer from the two manifests and save it to `folder`, or load the saved one after a restart."""
        spark = training_df.sparkSession
        model_path = f"{folder}/model"
        counts = StoredTable(
            spark, f"{folder}/surnames", "surname string, n bigint", key="surname"
        )
        counts.seed(lambda: surname_counts(training_df, scoring_df))
        if has_model(spark, model_path):
            return cls(counts, load_model(spark, model_path), threshold)
        model = learner.fit(ManifestRecipe(counts=counts.read()).transform(training_df))
        save_model(spark, model, model_path)
        return cls(counts, model, threshold)

    def score(self, records_df: DataFrame, row_id: str) -> DataFrame:
        """Add `probability` and the predicted label to passenger records."""
        matched_counts_df = self.counts.matching(with_surname(records_df))
        features = ManifestRecipe(row_id=row_id, counts=matched_counts_df).transform(
            records_df
        )
        return self.model.transform(features.rows).withColumn(
            LABEL, apply_threshold(self.threshold)
        )


def append_predictions(feed: DataFrame, scorer: Scorer, folder: str) -> StreamJob:
    """Append exactly one prediction per event, even with late or duplicate deliveries."""
    schema = f"event_id bigint, {ID} bigint, {PREDICTION_SCHEMA}"
    return StreamJob(
        stream=feed.dropDuplicates(["event_id"]),
        table=StoredTable(feed.sparkSession, f"{folder}/predictions", schema),
        checkpoint=f"{folder}/checkpoint",
        per_batch=lambda batch_df: scorer.score(batch_df, "event_id").select(
            "event_id", ID, "probability", LABEL
        ),
    )


def upsert_predictions(
    feed: DataFrame, scorer: Scorer, manifest: DataFrame, folder: str
) -> StreamJob:
    """Upsert one prediction per passenger from their latest event, falling back to `manifest`.

    Selecting the latest record is idempotent and order-independent, so the stream is stateless.
    """
    version_cols = ("recorded_at", "event_id", "probability", LABEL)

    def get_latest_predictions(predictions_df: DataFrame) -> DataFrame:
        latest_df = predictions_df.groupBy(ID).agg(
            F.max(F.struct(*version_cols)).alias("latest")
        )
        return latest_df.select(ID, "latest.*")

    def score_manifest() -> DataFrame:
        null_event_cols = {
            "recorded_at": F.lit(None).cast("timestamp_ntz"),
            "event_id": F.lit(None).cast("bigint"),
        }
        return (
            scorer.score(manifest, ID)
            .withColumns(null_event_cols)
            .select(ID, *version_cols)
        )

    schema = (
        f"{ID} bigint, recorded_at timestamp_ntz, event_id bigint, {PREDICTION_SCHEMA}"
    )
    table = StoredTable(
        feed.sparkSession,
        f"{folder}/predictions",
        schema,
        get_latest_predictions,
        key=ID,
    )
    table.seed(score_manifest)
    return StreamJob(
        stream=feed,
        table=table,
        checkpoint=f"{folder}/checkpoint",
        per_batch=lambda batch_df: get_latest_predictions(
            scorer.score(batch_df, "event_id")
        ),
        present=lambda df: df.drop("recorded_at"),
    )
