"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neighbours are only
aggregated and joined, so a high-degree node's adjacency list never has to fit in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from playfactor.llm.scratch import ScratchDirectory
from playfactor.runtime import broadcast_if_small


def connected_components(pairs: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return ``(node, component)`` for the graph given by the ``(a, b)`` edges in ``pairs``.

    Each component is identified by its smallest node, which has no row of its own in the result.
    """
    edges = scratch.table(_orient_edges(pairs, "a", "b"))
    while not _is_star_forest(edges):
        edges = scratch.table(_small_star(scratch.table(_large_star(edges))))
    return edges.toDF("node", "component")


def _orient_edges(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    edges = pairs.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    return edges.where(col("high") != col("low")).distinct()


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return broadcast_if_small(
        edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    new_src = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _orient_edges(joined.withColumn("moved", new_src), "moved", "least")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("n"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees.where(col("is_leaf") & (col("n") > 1)).isEmpty()
