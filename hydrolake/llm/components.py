"""Connected components using iterative joins (Algorithm A of Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.operators.joins import null_safe_join, salted_join
from hydrolake.sources.storage import ScratchFolder


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Roots themselves are omitted. The edge count never grows, and even long chains converge in few
    iterations. Each iteration is checkpointed to shared storage, so losing an executor costs at
    most one iteration.
    """
    spark = input_edges.sparkSession
    folder = ScratchFolder(spark, "components")
    edges = folder.store(_canonicalize_edges(input_edges))
    while not _is_star_forest(edges):
        previous_folder = folder
        folder = ScratchFolder(spark, "components")
        edges = folder.store(_compress_paths(edges))
        previous_folder.discard()
    return edges.toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from `high` to `low`, and deduplicate."""
    pairs = edges.toDF("one", "other").filter("one != other")
    return pairs.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    ).distinct()


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Link each node to its grandparent and replace other edges' endpoints with their parents.

    A node's parent is its smallest neighbour, or the node itself if that is smaller.
    """
    parents = edges.groupBy("high").agg(F.min("low"))
    # Salt the join to handle skew: edges in a large component converge on the same `low` key.
    joined = salted_join(edges, parents.toDF("low", "low_parent"), ["low"], "left")
    joined = null_safe_join(
        joined, parents.toDF("high", "high_parent"), ["high"], "inner"
    )
    new_high = F.expr("IF(low = high_parent, high, high_parent)")
    return _canonicalize_edges(joined.select(new_high, F.coalesce("low_parent", "low")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("is_high") & (F.count("*") > 1)).alias("is_inner")
    )
    return nodes.filter("is_inner").count() == 0
