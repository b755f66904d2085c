"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links(a, b)``; the component is its smallest node.

    Every round gives each node the smallest label among its neighbours and then that label's own
    label, so the rounds grow with the logarithm of the longest chain. Each round is checkpointed.
    """
    edges = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    edges = edges.union(edges.select("other", "node")).distinct().checkpoint()
    labels = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")).checkpoint()
    while True:
        near = (
            edges.join(labels.select(F.col("node").alias("other"), "component"), "other")
            .groupBy("node").agg(F.min("component").alias("near"))
        )
        nearest = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jumped = nearest.join(labels.select(F.col("node").alias("via"), "component"), "via").select(
            "node", "old", F.least("via", "component").alias("component")
        ).checkpoint()
        labels = jumped.select("node", "component")
        if jumped.filter("component < old").isEmpty():
            return labels
