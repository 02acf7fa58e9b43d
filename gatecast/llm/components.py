"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least

from gatecast.storage.shared import Materializer, materialize, scratch


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of a two-column edge list.

    The root is the smallest node in the component. Large-star and small-star steps alternate
    until every component is a star (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014), which takes about log n rounds even for chains. Each step is a min aggregation
    and a join that never collects adjacency lists, so node degree is unbounded. The minima are
    materialized first because Spark only splits skewed keys in a join of two plain tables.
    """
    src, dst = edge_list.columns
    with scratch(edge_list.sparkSession) as materializer:
        edges = materializer(
            _normalize_edges(edge_list.select(greatest(src, dst), least(src, dst)))
        )
        while not _is_star_forest(edges):
            edges = materializer(
                _small_star(
                    materializer(_large_star(edges, materializer)), materializer
                )
            )
        return materialize(edges.toDF("node", "root"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, which must point from ``node`` to a smaller ``other``."""
    return edges.toDF("node", "other").filter(col("node") != col("other")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _large_star(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("other")).agg(
        F.min("other").alias("lowest")
    )
    joined_df = edges.join(materializer(min_neighbours), "other", "left")
    return joined_df.select("node", coalesce("lowest", "other").alias("other"))


def _small_star(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materializer(
        edges.groupBy("node").agg(F.min("other").alias("lowest"))
    )
    return _normalize_edges(
        edges.join(min_neighbours, "node")
        .select("other", "lowest")
        .union(min_neighbours)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    has_smaller_neighbour = bool_or(col("other") < col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_smaller_neighbour & (count("*") > 1)).alias("open"))
    )
    return nodes.filter("open").count() == 0
