"""Connected components using alternating large-star and small-star operations (Kiveris et al., 2014).

Edges point from the larger `node` to the smaller `root`. Each step is a min aggregation with map-side
combine and a join that Spark can split on skew, so high-degree nodes do not create oversized tasks.
"""

from collections.abc import Callable
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievefold.session import stored

EDGES_PER_TASK = 2_000_000


def connected_components(pairs_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected `node` to `root`, the smallest node in its component. Roots themselves have no row."""
    directed_edges = pairs_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = stored(directed_edges.filter("node <> root").distinct(), "links")
    # The edge count never grows, and is usually far below what the session's shuffle partitions are sized for.
    num_partitions = max(
        pairs_df.sparkSession.sparkContext.defaultParallelism,
        edges.count() // EDGES_PER_TASK,
    )

    def run_step(
        star_op: Callable[[DataFrame, DataFrame], DataFrame], current_edges: DataFrame
    ) -> DataFrame:
        # Write out the minima because Spark does not split a skewed join that reuses an aggregation's shuffle.
        min_neighbours = stored(
            current_edges.groupBy("node")
            .agg(F.min("root").alias("smallest"))
            .coalesce(num_partitions),
            "minima",
        )
        return stored(
            star_op(current_edges, min_neighbours).distinct().coalesce(num_partitions),
            "links",
        )

    star_ops = cycle([_large_star, _small_star])
    while not _is_star_forest(edges, num_partitions):
        edges = run_step(next(star_ops), edges)
    return edges


def _large_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Redirect each edge to its root's smallest neighbour, if that is smaller than the root."""
    root_min_neighbours = smallest.withColumnRenamed("node", "root")
    return edges.join(root_min_neighbours, "root", "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Connect each node and its other roots to the smallest of its roots."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.join(smallest, "node").select(
        source_node.alias("node"), F.col("smallest").alias("root")
    )


def _is_star_forest(edges: DataFrame, num_partitions: int) -> bool:
    """Check for convergence: every node has at most one root, and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (end, pointing)")
    degrees = endpoints.groupBy("end").agg(
        F.sum("pointing").alias("roots"), F.count("*").alias("edges")
    )
    return degrees.filter("roots > 0 AND edges > 1").coalesce(num_partitions).isEmpty()
