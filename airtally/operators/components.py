"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from airtally.folders import ScratchFolder, materialize
from airtally.operators.joins import skew_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` in the edges (``a``, ``b``) with its ``component``, identified by one member.

    Each iteration maps every node to the lowest-hashing node in its neighbourhood and relabels the edges. On average
    this removes a constant fraction of the nodes for any graph shape, so even a long chain needs only a logarithmic
    number of progressively smaller iterations. Neighbours are partially aggregated before the shuffle, and skew joins
    handle high-degree nodes. Each iteration is materialized to truncate the lineage.
    """
    with ScratchFolder(edges.sparkSession) as scratch:
        edges = scratch.keep(_deduplicate_edges(edges))
        mappings = []
        while not mappings or not edges.isEmpty():
            mappings.append(scratch.keep(_choose_neighbours(edges, seed=len(mappings))))
            edges = scratch.keep(
                _deduplicate_edges(
                    _relabel_nodes(
                        _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
                    )
                )
            )

        components = mappings.pop()
        while mappings:
            components = _relabel_nodes(mappings.pop(), "component", components)
            if mappings:
                components = scratch.keep(components)
        return materialize(components)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    hashed_endpoints = (
        struct(xxhash64(lit(seed), column).alias("draw"), col(column).alias("node"))
        for column in ("a", "b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(*hashed_endpoints).alias("choice"),
        )
        .groupBy("node")
        .agg(F.min("choice")["node"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmapped nodes unchanged."""
    mapping = components.select(
        col("node").alias(column), col("component").alias("_merged")
    )
    relabelled = skew_join(df, mapping, [column], "left").withColumn(
        column, coalesce("_merged", column)
    )
    return relabelled.select(*df.columns)
