"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014).

The near-duplicate edges emitted by each task already form stars, so the algorithm converges in one or two iterations.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, greatest, posexplode


def contract_to_stars(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Rewrite edges from ``node`` to a smaller ``root`` until each node has a single edge to its component's minimum.

    Neighbors are pre-aggregated before each shuffle, and adaptive query execution splits skewed joins on high-degree
    nodes. ``checkpoint`` materializes each iteration to truncate the lineage.
    """
    while not _is_star_forest(edges):
        large_star = edges.join(
            _link_to_min_roots(edges).toDF("root", "least"), "root", "left"
        )
        large_star = large_star.select("node", coalesce("least", "root").alias("root"))
        small_star = large_star.join(_link_to_min_roots(large_star), "node").select(
            explode(array("node", "root")), "least"
        )
        edges = checkpoint(
            small_star.toDF("node", "root").filter("node != root").distinct()
        )
    return edges


def _link_to_min_roots(edges: DataFrame) -> DataFrame:
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    # Spark splits a skewed join only if both sides come directly from a shuffle, which a computed join key ensures.
    return min_roots.withColumn("node", greatest("node", "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("root", "node")).alias("upward", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("upward").alias("upward"), count("*").alias("degree")
    )
    return degrees.filter("upward = 1 AND degree > 1").isEmpty()
