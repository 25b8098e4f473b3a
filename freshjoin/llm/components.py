"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each round rewires edges towards smaller ids without adding any, until every component is a star
centred on its smallest id. Minima use map-side aggregation and are materialized before being joined
back, so Spark can broadcast them when small and otherwise split the skewed partitions of
high-degree nodes.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshjoin.sources.scratch import snapshot


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected graph given as a two-column edge list.

    Returns ``node`` and ``component`` (the smallest reachable id) for every node except the root
    of each component. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = snapshot(edges.filter("high != low").distinct())
    steps = cycle([_large_star, _small_star])
    while not _is_star_forest(edges, parents := _find_parents(edges)):
        edges = snapshot(next(steps)(edges, parents))
    return edges.toDF("node", "component")


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return the minimum and count of the smaller neighbours of each node that has any."""
    by_node = edges.groupBy(F.col("high").alias("node"))
    return snapshot(
        by_node.agg(F.min("low").alias("parent"), F.count("*").alias("n_smaller"))
    )


def _is_star_forest(edges: DataFrame, parents: DataFrame) -> bool:
    if parents.filter("n_smaller > 1").count():
        return False
    return not edges.join(parents, F.col("low") == F.col("node"), "left_semi").count()


def _large_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Attach the larger neighbours of each node to its parent."""
    joined = edges.join(parents, F.col("low") == F.col("node"), "left")
    return joined.select("high", F.coalesce("parent", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to its parent."""
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(parents, F.col("high") == F.col("node"))
    return joined.select(child.alias("high"), F.col("parent").alias("low")).distinct()
