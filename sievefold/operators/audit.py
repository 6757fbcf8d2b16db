"""Feature audit: report feature quality issues and recommend which features to keep.

The audit runs four aggregations over the data and derives every finding from their results.
These have one row per feature or feature pair, so they are small enough to broadcast.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievefold.dataset import Dataset
from sievefold.operators.anova import WEAK_P_VALUE, anova_screen
from sievefold.operators.correlation import pair_correlations
from sievefold.operators.ordering import with_rank
from sievefold.operators.profile import (
    MISSING_THRESHOLD,
    VARIANCE_THRESHOLD,
    missing_counts,
    missing_profile,
    variance_screen,
    with_polynomial_candidates,
)
from sievefold.options import validate_fraction
from sievefold.session import run_concurrently, materialize

REDUNDANT_CORRELATION = 0.9
MODERATE_CORRELATION = 0.3
INTERACTION_CANDIDATES = 3
# Weak features are only flagged, unless their p-value exceeds this, in which case they are dropped.
VERY_WEAK_P_VALUE = 0.2


@dataclass(frozen=True)
class AuditThresholds:
    """Reporting thresholds for correlation, variance, missing rate and univariate p-value."""

    correlation: float = REDUNDANT_CORRELATION
    variance: float = VARIANCE_THRESHOLD
    missing: float = MISSING_THRESHOLD
    univariate: float = WEAK_P_VALUE

    def __post_init__(self) -> None:
        for name in ("correlation", "missing", "univariate"):
            validate_fraction(f"the {name} threshold", getattr(self, name))


def find_redundant_pairs(
    pairs_df: DataFrame, threshold: float = REDUNDANT_CORRELATION
) -> DataFrame:
    """Filter `pair_correlations` to pairs of distinct features whose `abs_r` is at least `threshold`."""
    return _distinct_pairs(pairs_df).filter(F.col("abs_r") >= threshold)


def with_drop_recommendation(
    redundant_df: DataFrame, missing_df: DataFrame
) -> DataFrame:
    """Recommend dropping the feature with more missing values in each pair, or the later one on a tie."""
    for side in "ab":
        counts_df = missing_df.selectExpr(
            f"feature AS feature_{side}", f"n_missing AS missing_{side}"
        )
        redundant_df = redundant_df.join(F.broadcast(counts_df), f"feature_{side}")
    feature_to_drop = F.when(
        F.col("missing_a") > F.col("missing_b"), F.col("feature_a")
    )
    return redundant_df.select(
        "feature_a",
        "feature_b",
        "abs_r",
        "missing_a",
        "missing_b",
        feature_to_drop.otherwise(F.col("feature_b")).alias("advised_drop"),
    )


def find_interaction_candidates(
    pairs_df: DataFrame, upper_bound: float = REDUNDANT_CORRELATION
) -> DataFrame:
    """Return the top moderately correlated, non-redundant pairs as candidates for interaction terms."""
    abs_r = F.col("abs_r")
    moderate_df = _distinct_pairs(pairs_df).filter(
        (abs_r >= MODERATE_CORRELATION) & (abs_r < upper_bound)
    )
    ranked_df = with_rank(moderate_df, abs_r, ["position_b", "position_a"])
    top_df = ranked_df.filter(F.col("rank") <= INTERACTION_CANDIDATES)
    return top_df.select("feature_a", "feature_b", "abs_r", "rank")


@dataclass(frozen=True)
class Audit:
    """Feature statistics for a dataset and the recommendations derived from them."""

    thresholds: AuditThresholds
    anova: DataFrame
    pairs: DataFrame
    variances: DataFrame
    missing: DataFrame

    @classmethod
    def run(
        cls, dataset: Dataset, thresholds: AuditThresholds = AuditThresholds()
    ) -> Self:
        """Compute and materialize the statistics, so that subsequent reports are cheap."""
        aggregations = [
            lambda: materialize(anova_screen(dataset, thresholds.univariate)),
            lambda: materialize(pair_correlations(dataset)),
            lambda: materialize(variance_screen(dataset, thresholds.variance)),
            lambda: materialize(missing_counts(dataset)),
        ]
        return cls(thresholds, *run_concurrently(dataset.spark, aggregations))

    def findings(self) -> DataFrame:
        """Return one row per finding: `kind, feature, other_feature, measure`."""
        corr_threshold = self.thresholds.correlation
        verdict = F.col("verdict")
        missing_df = missing_profile(self.missing, self.thresholds.missing)
        polynomial_df = with_polynomial_candidates(
            self.variances, is_numeric=F.lit(True)
        )
        finding_dfs = [
            _to_findings(
                "correlated", find_redundant_pairs(self.pairs, corr_threshold), "abs_r"
            ),
            _to_findings(
                "interaction",
                find_interaction_candidates(self.pairs, corr_threshold),
                "abs_r",
            ),
            _to_findings("weak", self.anova.filter("is_weak"), "p_value"),
            _to_findings(
                "constant", self.variances.filter(verdict == "constant"), "n_distinct"
            ),
            _to_findings(
                "low_variance",
                self.variances.filter(verdict == "low_variance"),
                "variance",
            ),
            _to_findings("high_missing", missing_df.filter("is_high"), "missing_rate"),
            _to_findings(
                "polynomial", polynomial_df.filter("polynomial_advice"), "n_distinct"
            ),
        ]
        return reduce(DataFrame.unionByName, finding_dfs)

    def suggested_features(self) -> DataFrame:
        """Return one row per feature: `position, feature`, a `keep` flag and the `reason` if dropped.

        Constant features are dropped first, then the later feature of each redundant pair unless
        the earlier one was already dropped, and finally very weak features.
        """
        pair = F.struct("position_b", "position_a", "feature_a", "feature_b")
        input_dfs = [
            self.missing.select(F.struct("position", "feature").alias("features")),
            self.variances.filter(F.col("verdict") == "constant").selectExpr(
                "feature AS constant"
            ),
            find_redundant_pairs(self.pairs, self.thresholds.correlation).select(
                pair.alias("pairs")
            ),
            self.anova.filter(F.col("p_value") > VERY_WEAK_P_VALUE).selectExpr(
                "feature AS weak"
            ),
        ]
        union_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), input_dfs
        )
        arrays_df = union_df.agg(
            *(F.sort_array(F.collect_list(c)).alias(c) for c in union_df.columns)
        )

        def drop_later_feature(dropped: Column, pair: Column) -> Column:
            is_earlier_dropped = F.array_contains(dropped, pair.feature_a)
            return F.when(is_earlier_dropped, dropped).otherwise(
                F.array_union(dropped, F.array(pair.feature_b))
            )

        dropped = F.array_union(
            F.aggregate("pairs", "constant", drop_later_feature), "weak"
        )
        correlated = F.array_union("pairs.feature_a", "pairs.feature_b")
        selection_df = arrays_df.select(
            "features", "constant", dropped.alias("dropped"), correlated.alias("paired")
        )

        def is_in(array_col: str) -> Column:
            return F.array_contains(array_col, F.col("feature"))

        reason = F.when(is_in("constant"), "constant").when(
            is_in("paired"), "correlated"
        )
        return selection_df.select("*", F.inline("features")).select(
            "position",
            "feature",
            (~is_in("dropped")).alias("keep"),
            F.when(is_in("dropped"), reason.otherwise("weak")).alias("reason"),
        )

    def exclusions(self) -> list[str]:
        """Return the feature names to drop, ordered by position, for use with `Dataset.without` and the jobs."""
        dropped_rows = self.suggested_features().filter(~F.col("keep")).collect()
        return [row.feature for row in sorted(dropped_rows)]


def _distinct_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.filter(F.col("position_a") < F.col("position_b")).withColumn(
        "abs_r", F.abs("r")
    )


def _to_findings(kind: str, df: DataFrame, measure_col: str) -> DataFrame:
    is_pair = "feature_a" in df.columns
    return df.select(
        F.lit(kind).alias("kind"),
        F.col("feature_a" if is_pair else "feature").alias("feature"),
        (F.col("feature_b") if is_pair else F.lit("")).alias("other_feature"),
        F.col(measure_col).cast("double").alias("measure"),
    )
