"""URL filtering by empirical Bayes host reputation, using only built-in Spark functions.

The model is hierarchical: a host's bad-page rate has a beta prior centered on the rate of its
registered domain, the domain's on that of its public suffix, and the suffix's on the global rate.
The strength of each prior is estimated from the labeled pages by the method of moments
(Kleinman, 1973). A host with many labels stays close to its observed rate, one with few is shrunk
toward related hosts, and an unseen host inherits their estimate along with its uncertainty.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievefold.functions.columns import column
from sievefold.functions.numbers import regularized_beta
from sievefold.llm.rows import text_or_empty
from sievefold.llm.urls import (
    COMPOUND_SUFFIXES,
    Rule,
    match_longest_rule,
    public_suffix,
    registered_domain,
    normalize_host,
    url_host,
    url_path,
)
from sievefold.operators.lookup import count_by_key, salted_left_join
from sievefold.session import stored

LEVELS = ("site", "domain", "suffix")
MAX_BAD_RATE = 0.5
CONFIDENCE = 0.95
QUANTILE_BITS = 20
# Prior strength is a pseudo-count of pages. The default applies when no parent has at least two children.
MIN_STRENGTH = 2.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 1000.0


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: the effective `pages` and `bad` counts per key, and the prior strength."""

    name: str
    evidence: DataFrame
    strength: float


@dataclass(frozen=True)
class HostReputation:
    """Fitted reputation model: per-level counts from site to suffix, and global effective page and bad-page counts."""

    levels: tuple[Level, ...]
    pages: float
    bad: float
    compound_suffixes: Sequence[str]

    @classmethod
    def fit(
        cls,
        labeled_pages: DataFrame,
        url: str = "url",
        bad: str = "bad",
        compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
    ) -> Self:
        """Fit the model on labeled pages, ignoring rows with no host or a null label."""
        site_counts_df = (
            labeled_pages.select(
                normalize_host(url_host(text_or_empty(url))).alias("site"),
                column(bad).cast("boolean").alias("bad"),
            )
            .filter("site <> '' AND bad IS NOT NULL")
            .groupBy("site")
            .agg(
                F.count("*").cast("double").alias("pages"),
                F.count_if("bad").cast("double").alias("bad"),
            )
        )
        evidence_df = _with_domain_and_suffix(site_counts_df, compound_suffixes)
        levels = []
        for depth, name in enumerate(LEVELS, 1):
            evidence_df = stored(evidence_df, f"{name}-evidence")
            levels.append(
                Level(
                    name,
                    evidence_df,
                    _estimate_prior_strength(evidence_df, LEVELS[depth:]),
                )
            )
            # Pages within a child are correlated, so downweight large children to their effective sample size.
            weight = (levels[-1].strength + 1) / (levels[-1].strength + F.col("pages"))
            weighted_sums = (
                F.sum(weight * F.col(col_name)).alias(col_name)
                for col_name in ("pages", "bad")
            )
            evidence_df = evidence_df.groupBy(*LEVELS[depth:]).agg(*weighted_sums)
        return cls(tuple(levels), *evidence_df.fillna(0).first(), compound_suffixes)

    def posteriors(self, sites: DataFrame) -> DataFrame:
        """Return the mean `bad_rate` and the `strength` of the beta posterior for each distinct `site`.

        Priors are computed top-down and leave-one-out: each excludes the counts of the branch it applies to.
        """
        hierarchy_df = joined_df = _with_domain_and_suffix(
            sites, self.compound_suffixes
        )
        for level in self.levels:
            count_cols = [f"{level.name}_pages", f"{level.name}_bad"]
            evidence_df = level.evidence.select(level.name, "pages", "bad").toDF(
                level.name, *count_cols
            )
            joined_df = salted_left_join(
                joined_df,
                evidence_df,
                level.name,
                "site",
                count_by_key(hierarchy_df, level.name),
            ).fillna(0, count_cols)

        # The global rate uses the Jeffreys prior, Beta(0.5, 0.5).
        alpha = F.lit(self.bad + 0.5)
        strength = F.lit(self.pages + 1.0)
        for level in reversed(self.levels):
            level_pages = F.col(f"{level.name}_pages")
            level_bad = F.col(f"{level.name}_bad")
            weight = (level.strength + 1) / (level.strength + level_pages)
            joined_df = joined_df.withColumns(
                {
                    "others_bad": alpha - weight * level_bad,
                    "others": strength - weight * level_pages,
                }
            )
            prior_strength = (
                level.strength
                * F.col("others")
                / (level.strength + F.col("others") + 1)
            )
            alpha = level_bad + prior_strength * F.col("others_bad") / F.col("others")
            strength = level_pages + prior_strength
        return joined_df.select(
            "site", (alpha / strength).alias("bad_rate"), strength.alias("strength")
        )


def classify_urls(
    pages: DataFrame,
    reputation: HostReputation,
    rules: Sequence[Rule] = (),
    id: str = "page_id",
    url: str = "url",
    max_bad_rate: float = MAX_BAD_RATE,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return each page's `id`, `host`, `path`, matched `rule`, `verdict`, and host `bad_rate` and `bad_rate_bound`.

    The longest matching rule takes precedence. If none matches, a page is blocked when the lower credible
    bound on its host's bad-page rate, at `confidence`, exceeds `max_bad_rate`. The bound is a quantile of
    the beta posterior itself, since a normal approximation is poor for hosts with few or one-sided labels.

    A null URL or one without `://` has an empty host and path, and is treated as an unseen host.
    With no labels, nothing is blocked by reputation. Duplicate rows are preserved, and empty
    input produces an empty result.
    """
    page_url = text_or_empty(url)
    parsed_df = pages.select(
        column(id).alias("id"),
        url_host(page_url).alias("host"),
        url_path(page_url).alias("path"),
    )
    parsed_df = parsed_df.withColumns(
        {"site": normalize_host(F.col("host")), "page": F.xxhash64("id", "path")}
    )
    site_counts_df = stored(count_by_key(parsed_df, "site"), "sites")

    lower_bound = beta_quantile(
        1 - confidence,
        F.expr("strength * bad_rate"),
        F.expr("strength * (1 - bad_rate)"),
    )
    site_rates_df = reputation.posteriors(site_counts_df.select("site")).select(
        "site", "bad_rate", lower_bound.alias("bad_rate_bound")
    )

    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    return (
        salted_left_join(
            parsed_df,
            stored(site_rates_df, "rated-sites"),
            "site",
            "page",
            site_counts_df,
        )
        .withColumn("rule", match_longest_rule(F.col("host"), F.col("path"), rules))
        .select(
            F.col("id").alias(id),
            "host",
            "path",
            F.col("rule.name").alias("rule"),
            F.coalesce("rule.verdict", reputation_verdict).alias("verdict"),
            "bad_rate",
            "bad_rate_bound",
        )
    )


def beta_quantile(probability: float, a: Column, b: Column) -> Column:
    """Compute the `probability` quantile of Beta(a, b) by bisection, rounded down to `QUANTILE_BITS` bits."""

    def bisect_step(low: Column, bit: Column) -> Column:
        midpoint = low + F.pow(F.lit(0.5), bit)
        return F.when(
            regularized_beta(midpoint, a, b) <= probability, midpoint
        ).otherwise(low)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(QUANTILE_BITS)), F.lit(0.0), bisect_step
    )


def _with_domain_and_suffix(
    sites: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    with_suffix_df = sites.withColumn(
        "suffix", public_suffix(F.col("site"), compound_suffixes)
    )
    return with_suffix_df.withColumn(
        "domain", registered_domain(F.col("site"), F.col("suffix"))
    )


def _estimate_prior_strength(
    child_counts: DataFrame, parent_cols: Sequence[str]
) -> float:
    """Estimate the prior strength from the variance of sibling rates, using the method of moments.

    For each parent, the variance among its children is compared with the expected binomial variance. The
    excess, pooled over all parents, estimates the intraclass correlation, which is 1 / (strength + 1).
    """
    parent_stats_df = child_counts.groupBy(*parent_cols).agg(
        F.expr("count(*) - 1").alias("freedom"),
        F.expr("sum(bad * bad / pages) - pow(sum(bad), 2) / sum(pages)").alias(
            "scatter"
        ),
        F.expr("sum(bad) * sum(pages - bad) / pow(sum(pages), 2)").alias("variance"),
        F.expr("sum(pages) - sum(pages * pages) / sum(pages)").alias("leverage"),
    )
    excess_variance, scale = parent_stats_df.selectExpr(
        "sum(scatter - variance * freedom)", "sum(variance * (leverage - freedom))"
    ).first()
    if scale is None or scale < 1e-6:
        return DEFAULT_STRENGTH
    return (
        MAX_STRENGTH
        if excess_variance <= 0
        else min(max(scale / excess_variance - 1, MIN_STRENGTH), MAX_STRENGTH)
    )
