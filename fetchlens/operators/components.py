"""Connected components, using the alternating large-star/small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014).

The number of iterations is logarithmic in the path length, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from fetchlens.operators.joins import null_safe_join
from fetchlens.sources.scratch import IterativeMaterializer


def find_connected_components(
    memberships: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Return each member with its ``group_id``, the smallest member of its connected component.

    Members are connected if they share a non-null ``link_col`` value. Each gets an edge to the
    smallest member with that value, so a link shared by n members yields O(n) edges, not O(n^2).
    """
    linked = memberships.filter(col(link_col).isNotNull())
    min_member_by_link = (
        linked.groupBy(link_col)
        .agg(F.min(member_col).alias("low"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    edges = null_safe_join(linked, min_member_by_link, [link_col]).select(
        col(member_col).alias("high"), "low"
    )
    roots = contract_to_stars(edges).withColumnRenamed("high", member_col)
    members = memberships.select(member_col).distinct().join(roots, member_col, "left")
    return members.select(member_col, coalesce("low", member_col).alias("group_id"))


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire ``high`` -> ``low`` edges until each points to its component's minimum node."""
    materializer = IterativeMaterializer(edges.sparkSession)
    edges = materializer.advance(_build_edges(edges, "high", "low"))
    while not _is_star_forest(edges):
        edges = materializer.advance(_small_star(_large_star(edges)))
    return edges


def _build_edges(df: DataFrame, high_col: str, low_col: str) -> DataFrame:
    pairs = df.select(col(high_col).alias("high"), col(low_col).alias("low"))
    return pairs.filter(col("high") != col("low")).distinct()


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = null_safe_join(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return _build_edges(
        joined.withColumn("lowest", coalesce("lowest", "low")), "high", "lowest"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = null_safe_join(edges, _find_min_neighbours(edges, "high"), ["high"])
    rewired_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _build_edges(joined.withColumn("moved", rewired_node), "moved", "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()
