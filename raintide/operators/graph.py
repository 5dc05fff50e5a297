"""Connected components of a graph given as an edge list.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations grows with the logarithm of a component's size rather than
with its diameter, and the edge count never increases. A node's smallest neighbour is aggregated
and joined back, so the edges of a high-degree node are never collected into a single group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintide.operators.joins import lookup_join
from raintide.storage import materialize, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the endpoints of the edges ``(node, other)`` with their component's smallest node.

    Returns ``(node, component)``. The smallest nodes themselves are omitted, so left join the
    nodes to the result and treat an unmatched node as its own component.
    """
    oriented_edges = edges.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    )
    with scratch_tables(edges.sparkSession) as checkpoint:
        oriented_edges = checkpoint(oriented_edges.distinct())
        while not _is_star_forest(oriented_edges):
            oriented_edges = checkpoint(_large_star(_small_star(oriented_edges)))
        return materialize(oriented_edges.toDF("node", "component"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node, and each of its smaller neighbours, to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return lookup_join(edges, _min_neighbours(edges), "high").select(
        new_high.alias("high"), F.col("lowest").alias("low")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return (
        lookup_join(edges, min_neighbours, "low", "left")
        .select("high", F.coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    has_extra_edges = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
