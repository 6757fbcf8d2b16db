"""Expressions on numeric arrays, such as pixels and class scores."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def scale_vector(vector: Column, divisor: float) -> Column:
    """Divide each element by `divisor` and cast the result to single precision."""
    return F.transform(vector, lambda element: (element / divisor).cast("float"))


def has_null(vector: Column) -> Column:
    """Check for null elements, which make `array_contains` return null when the searched value is absent."""
    return F.array_contains(F.array_remove(vector, 0), 0).isNull()


def is_valid_vector(vector: Column, length: int) -> Column:
    """Check that the array has exactly `length` elements, all finite. Never returns null."""
    is_valid = (
        (F.size(vector) == length)
        & ~has_null(vector)
        & (F.array_min(vector) > -math.inf)
        & (F.array_max(vector) < math.inf)
    )
    return is_valid.eqNullSafe(True)


def argmax(vector: Column) -> Column:
    """Return the zero-based index of the largest element, using the first occurrence on ties."""
    return (F.array_position(vector, F.array_max(vector)) - 1).cast("int")


def cross_entropy(logits: Column, label: Column) -> Column:
    """Compute the softmax cross-entropy loss, subtracting the maximum logit to prevent overflow."""
    max_logit = F.array_max(logits).cast("double")
    sum_exp = F.aggregate(
        logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    return F.log(sum_exp) + (max_logit - F.get(logits, label))
