"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; the component is its smallest node.

    Each pass points every node at its smallest neighbour (or itself), follows
    two such pointers, and contracts the edges to the nodes reached. Edges
    inside one contracted node vanish, so few passes are left to do. Hot nodes
    cost little: minima are combined before the shuffle, and joins on the
    nodes of edges can be split where one node has many. Edges with a null end
    and loops are ignored.
    """
    edges = edges.select("a", "b").where("a <> b")
    chain = []
    while True:
        edges = materialize(edges.distinct())
        if edges.isEmpty():
            break
        both = edges.union(edges.select("b", "a"))
        step = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("next")))
        further = step.select(F.col("node").alias("next"), F.col("next").alias("after"))
        step = materialize(step.join(further, "next").select("node", F.col("after").alias("component")))
        chain.append(step)
        edges = (
            edges.join(step.select(F.col("node").alias("a"), F.col("component").alias("to_a")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("component").alias("to_b")), "b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
            .where("a <> b")
        )
    if not chain:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = chain.pop()
    while chain:
        later = labels.select(F.col("node").alias("component"), F.col("component").alias("final"))
        labels = chain.pop().join(later, "component", "left").select("node", F.coalesce("final", "component").alias("component"))
    return labels
