"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations is logarithmic in a chain's length, the edge count never grows, and a
node's neighbours are only aggregated to their minimum, never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from subtally.functions.columns import alias_columns
from subtally.operators.joins import skew_safe_join
from subtally.session import checkpoint


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node ID that it is connected to.

    ``node_pairs`` is an edge list with two columns of node IDs. The smallest node of each
    component is omitted from the result.
    """
    node_cols = node_pairs.columns
    edges = node_pairs.select(
        *alias_columns(high=greatest(*node_cols), low=least(*node_cols))
    )
    edges = checkpoint(edges.where(col("high") != col("low")).distinct())
    while not _has_converged(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.select(*alias_columns(node="high", component="low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = skew_safe_join(
        edges, min_neighbours.withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        skew_safe_join(edges, min_neighbours, "high")
        .select(*alias_columns(high=new_high, low="smallest"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether all components are stars: every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        *alias_columns(edges=count("*"), has_smaller=bool_or(col("end") == "high"))
    )
    return degrees.where(col("has_smaller") & (col("edges") > 1)).isEmpty()
