"""Exploratory data analysis jobs to run before fitting a model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievefold.dataset import Dataset
from sievefold.functions.numbers import collect_ordered_list
from sievefold.operators.anova import top_features
from sievefold.operators.audit import Audit, AuditThresholds
from sievefold.operators.correlation import (
    to_symmetric_matrix,
    pair_correlations,
    find_strong_pairs,
)
from sievefold.operators.profile import (
    class_distribution,
    missing_counts,
    missing_profile,
    missing_sample,
    table_shape,
)
from sievefold.plans.manifest import TERM_KINDS, ManifestRecipe, extract_manifest_terms
from sievefold.plans.report import Report
from sievefold.session import run_concurrently, materialize


def inspect(dataset: Dataset) -> Report:
    """Summarize shape, missing values and class balance as `section, item, n, pct`.

    The `missing_sample` table previews the features with the most missing values.
    """
    dataset = dataset.materialized()
    counts = materialize(missing_counts(dataset))
    missing_stats = missing_profile(counts)
    class_counts = class_distribution(dataset.rows, dataset.label)
    summary = materialize(
        _to_report_section("shape", table_shape(counts), "item", "n", F.col("pct"))
        .union(
            _to_report_section(
                "missing",
                missing_stats,
                "feature",
                "n_missing",
                100 * F.col("missing_rate"),
            )
        )
        .union(_to_report_section("target", class_counts, "label", "n", F.col("pct")))
    )
    sample = missing_sample(dataset, counts).orderBy(1, "feature_rank")
    return Report(summary, {"summary": summary, "missing_sample": sample})


def inspect_manifests(
    training: DataFrame,
    scoring: DataFrame | None = None,
    recipe: ManifestRecipe = ManifestRecipe(),
) -> Report:
    """Run `inspect` on the training features. If `scoring` is given, also report the combined vocabularies."""
    if scoring is None:
        return inspect(recipe.fit_transform(training))
    report, vocabulary = run_concurrently(
        training.sparkSession,
        [
            lambda: inspect(recipe.fit_transform(training)),
            lambda: materialize(extract_manifest_terms(training, scoring).distinct()),
        ],
    )
    sizes = vocabulary.agg(
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in TERM_KINDS)
    )
    sizes_by_kind = sizes.unpivot([], list(TERM_KINDS), "kind", "n")
    summary = report.result.union(
        _to_report_section("vocabulary", sizes_by_kind, "kind", "n", F.lit(None))
    )
    tables = {"summary": summary, "vocabulary": vocabulary.orderBy("kind", "term")}
    return Report(summary, {**report.tables, **tables})


def correlate(dataset: Dataset) -> Report:
    """Compute the numeric features' correlation matrix in long format for a heatmap, and rank the strong pairs."""
    pairs = materialize(pair_correlations(dataset))
    strong_pairs = find_strong_pairs(pairs)
    ranks = strong_pairs.select(
        "feature_a", "feature_b", F.col("rank").alias("strong_rank")
    )
    matrix = to_symmetric_matrix(pairs).join(
        F.broadcast(ranks), ["feature_a", "feature_b"], "left"
    )
    return Report(
        matrix, {"correlation_matrix": matrix, "strong_correlations": strong_pairs}
    )


def suggest_features(
    dataset: Dataset, thresholds: AuditThresholds = AuditThresholds()
) -> Report:
    """Audit the features and report all findings, plus a 'keep' or 'drop_<reason>' decision per feature.

    The `exclusions` table lists the dropped features in the comma-separated format that jobs accept.
    """
    audit = Audit.run(dataset.materialized(), thresholds)
    findings, suggested = run_concurrently(
        dataset.spark,
        [
            lambda: materialize(audit.findings()),
            lambda: materialize(audit.suggested_features()),
        ],
    )
    decisions = suggested.select(
        F.coalesce(F.concat(F.lit("drop_"), "reason"), F.lit("keep")).alias("kind"),
        "feature",
        F.lit("").alias("other_feature"),
    )
    recommendations = findings.unionByName(decisions, allowMissingColumns=True)
    dropped_names = F.array_join(
        collect_ordered_list(F.col("feature"), F.col("position")), ","
    )
    exclusions = suggested.filter(~F.col("keep")).agg(dropped_names.alias("exclude"))
    tables = {
        "advice": recommendations,
        "top_features": top_features(audit.anova),
        "exclusions": exclusions,
    }
    return Report(recommendations, tables)


def _to_report_section(
    name: str, df: DataFrame, item_col: str, count_col: str, pct: Column
) -> DataFrame:
    return df.select(
        F.lit(name).alias("section"),
        F.col(item_col).cast("string").alias("item"),
        F.col(count_col).alias("n"),
        pct.cast("double").alias("pct"),
    )
