"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zwatch.sources.staging import broadcast_if_small, stored


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it can reach) for every node in links (a, b).

    Each round takes the smallest label among a node's neighbours and then that
    label's own label, so that distances halve; it ends when nothing changes.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.distinct(), "edges")
    labels = stored(edges.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("component")), "labels")
    while True:
        known = broadcast_if_small(labels.select(F.col("node").alias("b"), "component"))
        near = stored(edges.join(known, "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
                      .join(labels, "node").select("node", "component", F.least("near", "component").alias("next")),
                      "near-labels")
        jump = broadcast_if_small(near.select(F.col("node").alias("next"), F.col("next").alias("jump")))
        moved = stored(near.join(jump, "next", "left").select(
            "node", F.least("next", F.coalesce("jump", "next")).alias("component"), F.col("component").alias("old")),
            "labels")
        labels = moved.select("node", "component")
        if moved.filter("component < old").isEmpty():
            return labels
