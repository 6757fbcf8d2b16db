"""Queries that derive features and vocabularies from the passenger manifests."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievefold.dataset import Dataset, parse_names
from sievefold.operators.encoding import (
    estimate_vocabulary_sizes,
    active_indicator_names,
    build_indexed_vocabulary,
)
from sievefold.operators.lookup import with_stored_frequency
from sievefold.operators.profile import token_count_distribution
from sievefold.plans.manifest import (
    ID,
    LABEL,
    TERM_KINDS,
    WIDE_FEATURES,
    ManifestRecipe,
    collect_indicator_vocabularies,
    cabin_or_default,
    extract_manifest_terms,
    surname_counts,
    with_row_features,
    with_surname,
    with_ticket_and_deck_indicators,
)
from sievefold.queries.tables import (
    read_labelled_manifest,
    read_manifests,
    load_passenger_dataset,
    load_wide_passenger_dataset,
)
from sievefold.session import create_local_dataframe


def passenger_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each passenger's ID, label and the nine active features the models use by default."""
    return load_passenger_dataset(spark, folder).table()


def exclude_features(
    spark: SparkSession,
    folder: str,
    exclude: str = "fare, ticket_number ,Age,no_such_feature",
) -> DataFrame:
    """Return the active features except those in the comma-separated `exclude`; unknown names are ignored."""
    recipe = ManifestRecipe(exclude=parse_names(exclude))
    return recipe.fit_transform(read_labelled_manifest(spark, folder)).table()


def scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return features for the union of both manifests, tagged by `source`; surname counts span both."""
    training_df, scoring_df = read_manifests(spark, folder)
    combined_df = training_df.withColumn("source", F.lit("train")).unionByName(
        scoring_df.withColumn("source", F.lit("score")), allowMissingColumns=True
    )
    dataset = ManifestRecipe().fit(training_df, scoring_df).transform(combined_df)
    return dataset.rows.select("source", ID, LABEL, *dataset.names)


def wide_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return all features, with an array of token and deck indicators and the names of the active ones."""
    dataset = load_wide_passenger_dataset(spark, folder)
    indicators = dataset.without(WIDE_FEATURES)
    features_df = dataset.rows.select(
        ID, LABEL, *WIDE_FEATURES, indicators.vector("int").alias("indicators")
    )
    return features_df.withColumn(
        "indicators_set", active_indicator_names(indicators.names, "indicators")
    )


def scoring_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Encode unlabelled passengers using the token and deck vocabularies of the labelled manifest.

    The metadata of both array columns lists the indicator `names` in order.
    """
    training_df, scoring_df = read_manifests(spark, folder)
    tokens, decks = collect_indicator_vocabularies(training_df)
    dataset = with_ticket_and_deck_indicators(
        Dataset(with_row_features(scoring_df), ID, LABEL, ()), tokens, decks
    )
    indicator_groups = {
        "token_flags": dataset.with_features(dataset.features[: len(tokens)]),
        "deck_flags": dataset.with_features(dataset.features[len(tokens) :]),
    }
    flag_cols = [
        group.vector("int").alias(name, metadata={"names": group.names})
        for name, group in indicator_groups.items()
    ]
    return dataset.rows.select(ID, *flag_cols)


def combined_surname_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count passengers per surname across both manifests."""
    return surname_counts(*read_manifests(spark, folder))


def surname_count_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each unlabelled passenger's surname count in the labelled manifest, defaulting to 1."""
    training_df, scoring_df = read_manifests(spark, folder)
    surnames_df = with_surname(scoring_df).select(ID, "surname")
    enriched_df = with_stored_frequency(
        surnames_df, surname_counts(training_df), "surname", ID, "same_lastname_count"
    )
    return enriched_df.select(ID, "surname", "same_lastname_count")


def combined_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the surnames, ticket tokens and decks of both manifests, indexed in sorted order per kind."""
    return build_indexed_vocabulary(
        extract_manifest_terms(*read_manifests(spark, folder))
    )


def approx_vocabulary_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each vocabulary's cardinality, per manifest and combined, before encoding it as columns."""
    training_terms_df, scoring_terms_df = (
        extract_manifest_terms(manifest_df).withColumn("source", F.lit(source))
        for manifest_df, source in zip(
            read_manifests(spark, folder), ["train", "score"], strict=True
        )
    )
    estimates_df = estimate_vocabulary_sizes(
        training_terms_df.unionByName(scoring_terms_df), together="both"
    )
    expected_keys = product(TERM_KINDS, ["train", "score", "both"])
    return (
        create_local_dataframe(spark, expected_keys, "kind string, source string")
        .join(F.broadcast(estimates_df), ["kind", "source"], "left")
        .fillna({"estimate": 0})
    )


def explore_cabins_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the token count distribution of cabins and tickets, which shows how to parse them."""
    fields = {"cabin": cabin_or_default(), "ticket": F.col("ticket")}
    return token_count_distribution(read_labelled_manifest(spark, folder), fields)
