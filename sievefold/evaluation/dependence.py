"""Partial dependence: a model's mean predicted probability as one feature varies and the others are held fixed."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievefold.dataset import Dataset
from sievefold.models.base import Grid, Model
from sievefold.models.training import TrainingSet
from sievefold.operators.profile import BINARY_CARDINALITY
from sievefold.operators.quantiles import exact_quantiles
from sievefold.session import run_concurrently, create_local_dataframe

GRID_POINTS = 100
GRID_RANGE = (0.05, 0.95)
# approx_count_distinct has about 5% error, so an estimate this many times the limit is safely above it.
SKETCH_SAFETY_FACTOR = 4
POINT_SCHEMA = "feature string, point_no int, probe double"
CURVE_SCHEMA = f"{POINT_SCHEMA}, mean_probability double"


def build_grid(dataset: Dataset, num_points: int = GRID_POINTS) -> Grid:
    """Build the evaluation grid for each numeric feature with more than two distinct values.

    A feature with fewer than `num_points` distinct values uses those values. Any other feature
    uses evenly spaced points from its 5th to its 95th percentile.
    """
    numeric_dataset = dataset.numeric()
    discrete_values, ranges = run_concurrently(
        dataset.spark,
        [
            lambda: _get_low_cardinality_values(numeric_dataset, num_points),
            lambda: exact_quantiles(numeric_dataset, GRID_RANGE),
        ],
    )
    grid = {}
    for feature in numeric_dataset.only(ranges).features:
        if feature not in discrete_values:
            grid[feature] = np.linspace(*ranges[feature.name], num_points).tolist()
        elif len(discrete_values[feature]) > BINARY_CARDINALITY:
            grid[feature] = discrete_values[feature]
    return grid


def grid_to_df(spark: SparkSession, grid: Grid) -> DataFrame:
    """Convert the grid to a DataFrame with one row per grid point: `feature, point_no, probe`."""
    return create_local_dataframe(spark, _flatten_grid(grid), POINT_SCHEMA)


def partial_dependence(
    training_set: TrainingSet, model: Model, grid: Grid
) -> DataFrame:
    """Compute `mean_probability` over all training rows with the feature set to each of its grid values."""
    means = model.mean_probabilities(training_set, grid)
    rows = [
        (*point, mean) for point, mean in zip(_flatten_grid(grid), means, strict=True)
    ]
    return create_local_dataframe(training_set.dataset.spark, rows, CURVE_SCHEMA)


def _get_low_cardinality_values(dataset: Dataset, limit: int) -> Grid:
    """Return the sorted distinct values of each feature whose cardinality is below `limit`.

    An approximate distinct count first excludes high-cardinality features to avoid shuffling their values.
    """
    approx_counts = (
        dataset.cells()
        .groupBy("position")
        .agg(F.approx_count_distinct("value"))
        .collect()
    )
    candidates = dataset.with_features(
        dataset.features[p]
        for p, n in approx_counts
        if n < SKETCH_SAFETY_FACTOR * limit
    )
    distinct_values = (
        candidates.cells()
        .dropna()
        .distinct()
        .groupBy("position")
        .agg(F.collect_list("value"))
        .collect()
    )
    return {
        candidates.features[position]: sorted(values)
        for position, values in distinct_values
        if len(values) < limit
    }


def _flatten_grid(grid: Grid) -> list[tuple[str, int, float]]:
    return [
        (feature.name, *point)
        for feature in grid
        for point in enumerate(grid[feature], start=1)
    ]
