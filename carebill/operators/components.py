"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and in practice the iteration count is logarithmic in the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count

from carebill.operators.joins import skew_safe_join
from carebill.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``(high, low)`` edges, where ``high > low``, to one edge from each node to its root.

    A component's root is its lowest node and has no row of its own.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its lowest neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_safe_join(edges, min_neighbours, ["low"]).select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    joined = skew_safe_join(edges, _find_min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has no other neighbour."""
    nodes = (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            count("*").alias("neighbours"),
            bool_or(col("end") == "high").alias("has_lower"),
        )
    )
    return nodes.where("has_lower AND neighbours > 1").isEmpty()
