"""Algorithms on undirected graphs stored as an edge list ``(a, b)`` with ``a < b``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    when,
)

from moodgrid.operators.joins import skew_aware_join
from moodgrid.session import iterate, materialize


def _get_min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("b").alias(node_column)).agg(F.min("a").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = skew_aware_join(edges, _get_min_neighbours(edges, "a"), "a", "left")
    return joined.select(coalesce("least", "a").alias("a"), "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    joined = skew_aware_join(edges, _get_min_neighbours(edges, "b"), "b")
    target = when(col("a") == col("least"), col("b")).otherwise(col("a"))
    return joined.select(col("least").alias("a"), target.alias("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("a", "b")).alias("is_greater", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_greater").alias("is_greater"), count("*").alias("degree")
    )
    return nodes.filter((col("is_greater") == 1) & (col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by the component's minimum node.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) until each component is a star. Paths shrink geometrically, and no node's adjacency list is
    ever collected in a single task.
    """
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.select(
                explode(array("a", "b")).alias("node"), col("a").alias("component")
            ).distinct()


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score each ``node`` in ``edges`` by its proximity to the ``seeds``, using each edge's ``weight``.

    The seeds present in the graph share a base score of 1. In each iteration, every node distributes its score
    across its edges by weight. Its new score is ``damping`` times the incoming contributions plus
    ``1 - damping`` times its base score.
    """
    directed_edges = edges.selectExpr(
        "stack(2, a, b, b, a) AS (source, node)", "weight"
    )
    nodes = directed_edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    flagged = nodes.join(
        seeds.select("node", lit(True).alias("is_seed")).distinct(), "node", "left"
    )
    nodes = materialize(flagged.fillna({"is_seed": False}))
    base_score = col("is_seed").cast("double") / max(nodes.filter("is_seed").count(), 1)
    # Denormalize target node attributes onto the edges to avoid a join with the nodes in every iteration.
    directed_edges = materialize(directed_edges.join(nodes, "node"))
    share = (col("score") / col("strength")).alias("share")
    new_score = (
        damping * F.sum(col("share") * col("weight")) + (1 - damping) * base_score
    ).alias("score")

    def propagate_scores(scores: DataFrame) -> DataFrame:
        contributions = directed_edges.join(
            scores.select(col("node").alias("source"), share), "source"
        )
        return contributions.groupBy("node", "strength", "is_seed").agg(new_score)

    return iterate(
        propagate_scores, nodes.withColumn("score", base_score), iterations
    ).drop("strength")
