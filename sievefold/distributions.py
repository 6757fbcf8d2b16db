"""Distributions for sampling hyperparameter values in a random search."""

import math
from dataclasses import dataclass
from random import Random
from typing import Protocol, runtime_checkable

from sievefold.options import validate_positive, is_number


@runtime_checkable
class Distribution(Protocol):
    """Interface for sampling values with a given random number generator."""

    def draw(self, rng: Random) -> object:
        """Sample one value."""


@dataclass(frozen=True)
class Uniform:
    """Uniform distribution between `low` and `high`."""

    low: float
    high: float

    def __post_init__(self) -> None:
        if not (is_number(self.low) and is_number(self.high) and self.low < self.high):
            raise ValueError(
                f"a range needs a finite low end below its high end, got {self.low!r} and {self.high!r}"
            )

    def draw(self, rng: Random) -> float:
        """Sample one value."""
        return rng.uniform(self.low, self.high)


@dataclass(frozen=True)
class LogUniform(Uniform):
    """Log-uniform distribution, for positive hyperparameters that span orders of magnitude."""

    def __post_init__(self) -> None:
        super().__post_init__()
        validate_positive("the low end", self.low)

    def draw(self, rng: Random) -> float:
        return math.exp(rng.uniform(math.log(self.low), math.log(self.high)))
