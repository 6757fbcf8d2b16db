"""Queries for feature profiling and feature selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievefold.functions.vectors import is_valid_vector
from sievefold.operators import anova, audit, profile
from sievefold.operators.correlation import (
    to_symmetric_matrix,
    pair_correlations,
    find_strong_pairs,
)
from sievefold.operators.encoding import dummy_encode, collect_text_levels
from sievefold.operators.quantiles import approx_percentiles
from sievefold.plans import exploration
from sievefold.queries.tables import (
    load_booking_dataset,
    publish_report,
    read_labelled_manifest,
    read_manifests,
    load_passenger_dataset,
    load_wide_passenger_dataset,
)
from sievefold.session import repartition_small_input
from sievefold.sources.pixel_csv import NUM_DIGIT_CLASSES, MAX_PIXEL_VALUE, NUM_PIXELS
from sievefold.sources.tables import read_table


def inspect_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the shape, missing values, class balance and vocabulary sizes of the passenger data."""
    return publish_report(
        exploration.inspect_manifests(*read_manifests(spark, folder)),
        "inspection",
        output,
    )


def inspect_custom_dataset(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the shape, missing values and class balance of the bookings using the generic inspection job."""
    return publish_report(
        exploration.inspect(load_booking_dataset(spark, folder)), "inspection", output
    )


def correlation_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the correlation matrix of the active features, with strongly correlated pairs ranked."""
    return publish_report(
        exploration.correlate(load_passenger_dataset(spark, folder)),
        "correlation",
        output,
    )


def suggest_features_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report all audit findings for the active features, with a keep or drop decision per feature."""
    return publish_report(
        exploration.suggest_features(load_passenger_dataset(spark, folder)),
        "audit",
        output,
    )


def missing_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten passengers' values for the five active features with the most missing values."""
    dataset = load_passenger_dataset(spark, folder).materialized()
    return profile.missing_sample(dataset, profile.missing_counts(dataset))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the 5th, 50th and 95th percentiles of each active feature in a single pass."""
    return approx_percentiles(load_passenger_dataset(spark, folder), [5, 50, 95])


def strong_correlations_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return strongly correlated pairs of all passenger features, strongest first, with ports dummy-encoded."""
    dataset = load_wide_passenger_dataset(spark, folder)
    # The recipe leaves ports unchanged, so collect their levels from the manifest to avoid its joins.
    port_levels = collect_text_levels(
        dataset.with_rows(read_labelled_manifest(spark, folder))
    )
    return find_strong_pairs(pair_correlations(dummy_encode(dataset, port_levels)))


def top_univariate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten numeric passenger features that best separate the classes in a univariate ANOVA."""
    return anova.top_features(
        anova.anova_screen(load_wide_passenger_dataset(spark, folder).materialized())
    )


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each booking feature as numeric, continuous, and a candidate for nonlinear or polynomial terms."""
    return profile.column_roles(load_booking_dataset(spark, folder))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return booking features with missing values, highest rate first. Rates of 50% or more are flagged as high."""
    return profile.missing_profile(
        profile.missing_counts(load_booking_dataset(spark, folder))
    )


def variance_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Flag numeric booking features that are constant or have low variance."""
    return profile.variance_screen(load_booking_dataset(spark, folder)).drop("position")


def anova_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ANOVA F statistic and p-value of each numeric booking feature against the label."""
    return anova.anova_screen(load_booking_dataset(spark, folder)).drop("position")


def encoded_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the correlation matrix of the booking features, with text features dummy-encoded."""
    return to_symmetric_matrix(
        pair_correlations(dummy_encode(load_booking_dataset(spark, folder)))
    )


def redundant_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return highly correlated booking feature pairs and the feature to drop from each."""
    dataset = load_booking_dataset(spark, folder)
    redundant = audit.find_redundant_pairs(pair_correlations(dataset))
    return audit.with_drop_recommendation(
        redundant, profile.missing_counts(dataset.numeric())
    )


def interaction_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three moderately correlated booking feature pairs as candidate interaction terms."""
    return audit.find_interaction_candidates(
        pair_correlations(load_booking_dataset(spark, folder))
    )


def suggested_feature_set(spark: SparkSession, folder: str) -> DataFrame:
    """Flag which booking features to keep after dropping constant, redundant and very weak features."""
    return (
        audit.Audit.run(load_booking_dataset(spark, folder))
        .suggested_features()
        .drop("position")
    )


def feature_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all seven types of recommendation for the booking features, one row per finding."""
    return audit.Audit.run(load_booking_dataset(spark, folder)).findings()


def pixel_feature_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pixel's variance and ANOVA score against the digit label, using only valid images."""
    is_usable = F.col("digit").between(0, NUM_DIGIT_CLASSES - 1) & is_valid_vector(
        F.col("pixels"), NUM_PIXELS
    )
    images = repartition_small_input(read_table(spark, folder, "digit_images")).filter(
        is_usable
    )
    pixel_stats = anova.screen_vector_elements(
        images, "pixels", "digit", divisor=MAX_PIXEL_VALUE
    )
    return pixel_stats.withColumnRenamed("position", "pixel_no")
