"""Helpers for loading query input tables and writing query output."""

import logging

from pyspark.sql import DataFrame, SparkSession

from sievefold.dataset import Dataset
from sievefold.plans.manifest import ManifestRecipe
from sievefold.plans.report import Report
from sievefold.session import new_temp_path
from sievefold.sources.tables import read_table

LOGGER = logging.getLogger(__name__)


def read_labelled_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labelled passenger training table."""
    return read_table(spark, folder, "passengers_train")


def read_manifests(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the labelled training manifest and the unlabelled scoring manifest."""
    return read_labelled_manifest(spark, folder), read_table(
        spark, folder, "passengers_score"
    )


def load_passenger_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Build a dataset with the nine active features of the labelled manifest."""
    return ManifestRecipe().fit_transform(read_labelled_manifest(spark, folder))


def load_wide_passenger_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Build a dataset with all features of the labelled manifest, with no exclusions."""
    return ManifestRecipe(wide=True, exclude=()).fit_transform(
        read_labelled_manifest(spark, folder)
    )


def load_booking_dataset(
    spark: SparkSession, folder: str, table_name: str = "bookings_train"
) -> Dataset:
    """Load a bookings table, treating every column except the ID and label as a precomputed feature."""
    return Dataset.describe(
        read_table(spark, folder, table_name), id="booking_id", label="survived"
    )


def resolve_output_folder(spark: SparkSession, prefix: str, output: str | None) -> str:
    """Return `output` if given, otherwise a new temporary path in the shared folder."""
    folder = output or new_temp_path(spark, prefix)
    LOGGER.info("writing to %s", folder)
    return folder


def publish_report(report: Report, prefix: str, output: str | None) -> DataFrame:
    """Write a report's tables to the folder given by `resolve_output_folder` and return its result."""
    return report.write(
        resolve_output_folder(report.result.sparkSession, prefix, output)
    ).result
