"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns a and b); a component is its least node.

    Every node takes the least label among its neighbours', then its label's label, until nothing
    changes. The second step halves the distance to the least node, so long chains need few rounds.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).where("a != b").distinct()
    both = checkpointed(both)
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        least = labels.join(near, labels["node"] == near["a"]).select("node", F.col("component").alias("old"), F.least("component", "near").alias("up"))
        above = labels.select(F.col("node").alias("up"), F.col("component").alias("component"))
        found = checkpointed(least.join(above, "up").select("node", "old", F.least("up", "component").alias("component")))
        changed = found.where("old != component").limit(1).count()
        labels = found.select("node", "component")
        if not changed:
            return labels


def joined_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` as found by connected_components, after further ``links`` (columns a and b) between any nodes."""

    def end(side: str) -> DataFrame:
        return groups.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))

    ends = links.join(end("a"), "a", "left").join(end("b"), "b", "left")
    between = ends.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    joined = connected_components(between)
    renamed = groups.join(joined.select(F.col("node").alias("component"), F.col("component").alias("least")), "component", "left")
    return renamed.select("node", F.coalesce("least", "component").alias("component")).union(joined.join(groups, "node", "left_anti"))
