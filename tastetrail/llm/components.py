"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from tastetrail.llm.skew import with_group_aggregates
from tastetrail.session import checkpoint


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    The input is undirected edges in two integer columns. Roots have no output row of their own. The edge
    count never grows, and a path of ``n`` nodes takes about ``log(n)`` iterations. No task needs all the
    neighbours of a node.
    """
    graph_df = edges_df.select(
        greatest(*edges_df.columns).alias("node"),
        least(*edges_df.columns).alias("other"),
    )
    graph_df = checkpoint(graph_df.where("node != other").distinct())
    while not _is_star_forest(graph_df):
        graph_df = checkpoint(_small_star(_large_star(graph_df)))
    return graph_df.withColumnRenamed("other", "root")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return nodes_df.where("least < node AND degree > 1").count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_df = with_group_aggregates(
        _symmetrize_edges(edges_df), "node", "other", least=F.min("other")
    )
    return with_min_df.where("other > node").select(
        col("other").alias("node"), least("node", "least").alias("other")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    with_min_df = with_group_aggregates(edges_df, "node", "other", least=F.min("other"))
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return with_min_df.select(
        source_node.alias("node"), col("least").alias("other")
    ).distinct()
