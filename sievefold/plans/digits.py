"""Jobs that train a digit classifier on raw pixel files and use it to classify images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievefold.functions.columns import column
from sievefold.functions.vectors import is_valid_vector
from sievefold.models.persistence import load_model
from sievefold.models.softmax import DEFAULT_EPOCHS, SoftmaxModel, train_softmax
from sievefold.operators.metrics import predicted_label
from sievefold.options import DEFAULT_SEED
from sievefold.plans.report import Report
from sievefold.session import stored
from sievefold.sources.lines import read_lines
from sievefold.sources.pixel_csv import (
    NUM_DIGIT_CLASSES,
    MAX_PIXEL_VALUE,
    NUM_PIXELS,
    parse_pixel_lines,
)


def train_on_lines(
    lines: DataFrame,
    quarantine_path: str,
    epochs: int = DEFAULT_EPOCHS,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Train a digit classifier and report losses and holdout accuracy per epoch.

    Malformed lines are written to `quarantine_path`.
    """
    images = parse_pixel_lines(lines).quarantine(quarantine_path)
    model, curve = train_softmax(
        images,
        "line_id",
        "digit",
        "pixels",
        NUM_PIXELS,
        NUM_DIGIT_CLASSES,
        epochs,
        seed,
    )
    return Report(curve, {"learning_curve": curve.coalesce(1)}, model)


def train_on_folder(
    spark: SparkSession,
    folder: str,
    quarantine_path: str,
    epochs: int = DEFAULT_EPOCHS,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Run `train_on_lines` on a folder of CSV files with header rows."""
    return train_on_lines(read_lines(spark, folder), quarantine_path, epochs, seed)


def classify(
    images: DataFrame,
    model_folder: str,
    id_col: str = "image_id",
    pixels_col: str = "pixels",
) -> Report:
    """Classify images with a saved model, replacing `pixels_col` with `is_usable`, `logits` and `predicted`.

    A usable image has exactly 784 values in [0, 255]; other images get null logits and predictions.
    The `predictions` table contains the ID and the predicted digit.
    """
    model = load_model(images.sparkSession, model_folder)
    if not isinstance(model, SoftmaxModel) or model.weights.shape != (
        NUM_PIXELS + 1,
        NUM_DIGIT_CLASSES,
    ):
        raise ValueError(f"{model_folder} does not hold a digit classifier")
    pixels = column(pixels_col)
    is_usable = (
        is_valid_vector(pixels, NUM_PIXELS)
        & (F.array_min(pixels) >= 0)
        & (F.array_max(pixels) <= MAX_PIXEL_VALUE)
    )
    # The Python UDF is evaluated on every row of a batch, so replace unusable images with zeros.
    safe_pixels = F.when(F.col("is_usable"), pixels).otherwise(
        F.array_repeat(F.lit(0), NUM_PIXELS)
    )
    scored = images.withColumn("is_usable", is_usable).withColumn(
        "logits",
        F.when(F.col("is_usable"), model.logits(safe_pixels, divisor=MAX_PIXEL_VALUE)),
    )
    predictions = stored(scored.drop(pixels_col), "logits").withColumn(
        "predicted", predicted_label(F.col("logits"), NUM_DIGIT_CLASSES)
    )
    return Report(
        predictions, {"predictions": predictions.select(column(id_col), "predicted")}
    )
