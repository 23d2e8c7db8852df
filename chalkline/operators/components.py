"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and each iteration roughly halves the length of a path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from chalkline.operators.joins import join_skewed
from chalkline.session import checkpoint_df


def group_by_shared_values(
    pairs: DataFrame, member_column: str, value_column: str
) -> DataFrame:
    """Add `group_id` to `pairs`: the smallest member reachable through shared values.

    Members that share a value are connected only to the smallest of them, rather than pairwise.
    """
    min_members = (
        pairs.groupBy(value_column)
        .agg(F.min(member_column).alias("low"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = join_skewed(pairs, min_members, value_column).select(
        col(member_column).alias("high"), "low"
    )
    roots = find_connected_components(edges).select(
        col("high").alias(member_column), "low"
    )
    return pairs.join(roots, member_column, "left").select(
        *pairs.columns, coalesce("low", member_column).alias("group_id")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce `high` -> `low` edges to one edge from each node to its component's minimum node.

    The minimum node has no row of its own.
    """
    edges = _deduplicate_and_checkpoint(edges)
    while not _is_star_forest(edges):
        edges = _deduplicate_and_checkpoint(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_skewed(edges, min_neighbours, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return join_skewed(edges, _min_neighbours(edges), "high").select(
        source_node.alias("high"), col("lowest").alias("low")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _deduplicate_and_checkpoint(edges: DataFrame) -> DataFrame:
    return checkpoint_df(edges.filter(col("high") != col("low")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("links_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("links_down").alias("down"), count("*").alias("all")
    )
    return degrees.filter((col("down") == 1) & (col("all") > 1)).isEmpty()
