"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored


def _roots(parents: DataFrame) -> DataFrame:
    """Follow each node's label until it labels itself, twice as far in each round."""
    while True:
        above = parents.select(F.col("node").alias("label"), F.col("label").alias("above"))
        jumped = stored(parents.join(above, "label").select(
            "node", F.col("above").alias("label"), (F.col("above") != F.col("label")).alias("moved")), "parents")
        parents = jumped.select("node", "label")
        if jumped.filter("moved").isEmpty():
            return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with a node that its whole component shares.

    Each round hooks every node to its smallest neighbour, shrinks each tree that this
    gives to its root, and goes on with the edges between different roots.  All tables
    stay distributed; the driver only learns whether edges are left.
    Returns node, label.
    """
    kind = edges.schema["a"].dataType.simpleString()
    edges = stored(edges.filter("a != b").distinct(), "edges")
    labels = edges.sparkSession.createDataFrame([], f"node {kind}, label {kind}")
    while not edges.isEmpty():
        ends = edges.select(F.col("a").alias("node"), "b").union(edges.select("b", "a"))
        parents = _roots(stored(ends.groupBy("node").agg(F.min("b").alias("b"))
                                .select("node", F.least("node", "b").alias("label")), "parents"))
        higher = parents.select(F.col("node").alias("label"), F.col("label").alias("higher"))
        labels = stored(labels.join(higher, "label", "left").select("node", F.coalesce("higher", "label").alias("label"))
                        .union(parents.join(labels, "node", "left_anti")), "labels")
        edges = stored(edges.join(parents.select(F.col("node").alias("a"), F.col("label").alias("x")), "a")
                       .join(parents.select(F.col("node").alias("b"), F.col("label").alias("y")), "b")
                       .filter("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "edges")
    return labels
