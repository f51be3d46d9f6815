"""Runs of rows that follow each other closely in time.

``join_close`` merges spans of one key whose gap is short. It works in two
steps, first within each hour and then across hours, so that no task sorts
all rows of a busy key: the second step sees at most a few spans per hour.

``link_close`` pairs each row with the one before it instead, with the same
split by clock hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zwatch.functions.time import hour_start


def _merge(spans: DataFrame, keys: Sequence[str], gap: Column, aggregates: Sequence[Column]) -> DataFrame:
    """Merge disjoint spans (started, ended) of equal keys that lie at most ``gap`` apart."""
    ordered = Window.partitionBy(*keys).orderBy("started")
    apart = F.coalesce(F.col("started") > F.lag("ended").over(ordered) + gap, F.lit(True))
    runs = spans.withColumn("_apart", apart.cast("int")).withColumn("_run", F.sum("_apart").over(ordered))
    return runs.groupBy(*keys, "_run").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), *aggregates).drop("_run")


def join_close(points: DataFrame, keys: Sequence[str], gap: Column, aggregates: Sequence[Column]) -> DataFrame:
    """``keys, started, ended`` and the aggregates of every run of points at most ``gap`` apart.

    ``points`` has one row per key and ``timestamp`` (not NULL). The aggregates
    must give the same result over partial results as over points, under the
    same names. NULL keys equal each other.
    """
    spans = points.withColumns({"started": F.col("timestamp"), "ended": F.col("timestamp"),
                                "_hour": hour_start("timestamp")})
    hourly = _merge(spans, [*keys, "_hour"], gap, aggregates)
    return _merge(hourly, keys, gap, aggregates)


def link_close(points: DataFrame, keys: Sequence[str], node: str, gap: Column) -> DataFrame:
    """Links (a, b) that connect the nodes of every run of points at most ``gap`` apart."""
    timed = points.select(*keys, "timestamp", node, hour_start("timestamp").alias("_hour"))
    ordered = Window.partitionBy(*keys, "_hour").orderBy("timestamp", node)
    close = F.col("timestamp") <= F.lag("timestamp").over(ordered) + gap
    within = timed.select(F.when(close, F.lag(node).over(ordered)).alias("a"), F.col(node).alias("b"))
    at = F.struct("timestamp", node)
    hours = timed.groupBy(*keys, "_hour").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    by_hour = Window.partitionBy(*keys).orderBy("_hour")
    before = F.lag("last").over(by_hour)
    across = hours.select(
        F.when(F.col("first.timestamp") <= before["timestamp"] + gap, before[node]).alias("a"),
        F.col(f"first.{node}").alias("b"))
    return within.unionByName(across).where("a is not null and a != b").distinct()
