"""Numeric expressions and aggregates with well-defined results for edge cases."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark has no built-in distribution functions, but it bundles Apache Commons Math.
BETA_CLASS = "org.apache.commons.math3.special.Beta"
# Beyond these degrees of freedom, changes in the F distribution are too small for double precision.
MAX_DEGREES_OF_FREEDOM = 1e9


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def positive_log10(number: Column) -> Column:
    """Return the base-10 logarithm of a positive number, otherwise null."""
    return F.when(number > 0, F.log10(number))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_mean(score: Column) -> Column:
    """Aggregate: return the mean score, rounded so that floating-point summation order cannot break ties."""
    return F.avg(score).cast("decimal(20, 13)").cast("double")


def population_std(number: Column) -> Column:
    """Aggregate: return the population standard deviation, exactly 0 when all values are equal."""
    return F.when(F.min(number) == F.max(number), 0.0).otherwise(F.stddev_pop(number))


def collect_ordered_list(value: Column, sort_key: Column) -> Column:
    """Aggregate: collect a small group's values (such as a run's folds) in `sort_key` order, keeping nulls."""
    pairs = F.collect_list(F.struct(sort_key.alias("order"), value.alias("value")))
    return F.sort_array(pairs)["value"]


def f_tail_probability(
    f_value: Column, between_dof: Column, within_dof: Column
) -> Column:
    """Return the probability that an F-distributed variable exceeds `f_value` (the survival function).

    Small values are computed as 1 - CDF because, on large tables, the argument of the direct form
    is too close to 1 to represent as a double.
    """
    between_dof = between_dof.cast("double")
    within_dof = F.least(within_dof, F.lit(MAX_DEGREES_OF_FREEDOM))
    scaled_f = between_dof * f_value
    lower_tail = regularized_beta(
        scaled_f / (within_dof + scaled_f), between_dof / 2, within_dof / 2
    )
    upper_tail = regularized_beta(
        within_dof / (within_dof + scaled_f), within_dof / 2, between_dof / 2
    )
    return (
        F.when(f_value == math.inf, 0.0)
        .when(f_value < 1, 1 - lower_tail)
        .when(f_value >= 1, upper_tail)
    )


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Return the regularized incomplete beta function, which is the CDF of Beta(a, b) at `x`."""
    return F.java_method(F.lit(BETA_CLASS), F.lit("regularizedBeta"), x, a, b).cast(
        "double"
    )
