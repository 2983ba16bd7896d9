"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest
    node reachable.

    In each round a node takes the smallest label among its neighbours and then that
    label's own label, so the distance covered grows quickly. Rounds are checkpointed.
    Labels of a node with many neighbours are reduced before they are shuffled.
    """
    both = links.select("a", "b").where("a != b").unionByName(links.selectExpr("b AS a", "a AS b").where("a != b"))
    both = both.distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")).checkpoint()
    while True:
        beside = (
            both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("beside"))
        )
        nearer = labels.join(beside, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "beside").alias("label")
        )
        higher = labels.select(F.col("node").alias("label"), F.col("component").alias("higher"))
        moved = (
            nearer.join(higher, "label", "left")
            .select("node", "before", F.least("label", "higher").alias("component"))
            .checkpoint()
        )
        labels = moved.select("node", "component")
        if moved.where("before != component").isEmpty():
            return labels
