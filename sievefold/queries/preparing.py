"""Queries that impute, encode, scale, split and weight rows for modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievefold.dataset import Dataset
from sievefold.evaluation.dependence import grid_to_df, build_grid
from sievefold.operators import encoding
from sievefold.operators.imputation import (
    fill_missing,
    compute_mean_mode_fills,
    compute_median_mode_fills,
)
from sievefold.operators.preparation import Preprocessor
from sievefold.operators.splits import (
    split_holdout,
    stratified_fold,
    with_balanced_weights,
    with_permuted_rows,
)
from sievefold.plans.manifest import ID, LABEL
from sievefold.queries.tables import load_booking_dataset, read_labelled_manifest
from sievefold.session import run_concurrently
from sievefold.sources.tables import read_table


def dummy_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Return each booking's numeric and one-hot encoded features as one array, with `names` in its metadata."""
    dataset = load_booking_dataset(spark, folder)
    encoded = encoding.dummy_encode(dataset)
    n_numeric = len(dataset.numeric().features)
    vectors_df = encoded.rows.select(
        encoded.id, encoded.vector().alias("encoded", metadata={"names": encoded.names})
    )
    return vectors_df.withColumn(
        "levels_set",
        encoding.active_indicator_names(
            encoded.names[n_numeric:], "encoded", first=n_numeric
        ),
    )


def impute_mean_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values in the scoring bookings with the training means and modes."""
    fill_values = compute_mean_mode_fills(load_booking_dataset(spark, folder))
    return fill_missing(
        load_booking_dataset(spark, folder, "bookings_score"), fill_values
    ).table()


def impute_median_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values in the training bookings with exact medians and modes."""
    dataset = load_booking_dataset(spark, folder)
    return (
        fill_missing(dataset, compute_median_mode_fills(dataset))
        .table()
        .drop(dataset.label)
    )


def preparation_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name and fitted statistics of every model input derived from the bookings."""
    return Preprocessor.fit(load_booking_dataset(spark, folder)).describe(spark)


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Transform the scoring bookings into feature vectors, with the input `names` in the column metadata."""
    preprocessor = Preprocessor.fit(load_booking_dataset(spark, folder))
    scoring_dataset = load_booking_dataset(spark, folder, "bookings_score")
    inputs_col = preprocessor.vector().alias(
        "inputs", metadata={"names": preprocessor.names}
    )
    return scoring_dataset.rows.select(scoring_dataset.id, inputs_col)


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labelled passenger to one of five stratified folds."""
    dataset = Dataset(read_labelled_manifest(spark, folder), ID, LABEL, ()).labelled()
    return dataset.rows.select(ID, LABEL, stratified_fold(dataset).alias("fold"))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out a random 20% of the passengers (rounded up) and of the images (rounded down)."""

    def split_table(table: str, id_col: str, ceiling: bool) -> DataFrame:
        df = read_table(spark, folder, table)
        return df.select(
            F.lit(table).alias("source"),
            F.col(id_col).alias("row_id"),
            split_holdout(df, id_col, ceiling=ceiling).condition.alias("is_holdout"),
        )

    passengers_df, images_df = run_concurrently(
        spark,
        [
            lambda: split_table("passengers_train", ID, ceiling=True),
            lambda: split_table("digit_images", "image_id", ceiling=False),
        ],
    )
    return passengers_df.unionByName(images_df)


def shuffle_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly permute fares across passengers; each passenger appears exactly once as `donor_id`."""
    permuted_df = with_permuted_rows(
        read_labelled_manifest(spark, folder).select(ID, "fare"), ID
    )
    return permuted_df.select(ID, F.col("donor")[ID].alias("donor_id"), "donor.fare")


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight the labelled bookings so that every class has the same total weight."""
    dataset = load_booking_dataset(spark, folder)
    return with_balanced_weights(
        dataset.rows.select(dataset.id, dataset.label), dataset.label
    )


def dependence_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the partial dependence grid values for each non-binary numeric booking feature."""
    return grid_to_df(spark, build_grid(load_booking_dataset(spark, folder)))
