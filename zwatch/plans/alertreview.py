"""Reviewing alerts: incidents for people on call, differences between runs, drift of the baselines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.operators.combine import union_all
from zwatch.operators.drift import group_drift
from zwatch.operators.sessions import join_close
from zwatch.plans.crossdomain import raw_tables, unified_alerts
from zwatch.plans.domains import DOMAINS
from zwatch.plans.iot import iot_alerts, iot_sensor_alerts
from zwatch.sources.io import save_table
from zwatch.sources.tables import READINGS, read_table

#: What makes two alerts of different runs the same; scores depend on the run's baseline.
ALERT_IDENTITY = ["timestamp", "sensor_id", "temperature", "humidity", "location"]


def alert_incidents(feed: DataFrame, quiet_minutes: int = 5) -> DataFrame:
    """One row per burst of an entity's alerts: a gap of more than ``quiet_minutes`` ends it.

    ``feed`` has the columns of ``unified_alerts``. Alerts without a time
    belong to no incident; alerts without an entity form one group per domain.
    """
    keys = ["domain", "entity"]
    parts = feed.where(F.col("timestamp").isNotNull()).select(
        *keys, "timestamp", F.lit(1).cast("long").alias("alerts"), F.array("rule").alias("rules"),
        F.col("score").alias("peak_score"))
    merged = [F.sum("alerts").alias("alerts"),
              F.array_sort(F.array_distinct(F.flatten(F.collect_set("rules")))).alias("rules"),
              F.max("peak_score").alias("peak_score")]
    points = parts.groupBy(*keys, "timestamp").agg(*merged)
    return join_close(points, keys, F.make_dt_interval(mins=F.lit(quiet_minutes)), merged).select(
        *keys, "started", "ended", "alerts", "rules", "peak_score")


def save_incidents(raws: dict[str, DataFrame], table: str) -> DataFrame:
    """Write the incidents of all domains as a table, replacing earlier contents, and return its rows."""
    return save_table(alert_incidents(unified_alerts(raws)), table)


def compare_alerts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sensor alerts that occur a different number of times in two runs, with both counts."""
    sides = [run.select(*ALERT_IDENTITY, F.lit(int(run is a)).alias("_a"), F.lit(int(run is b)).alias("_b"))
             for run in (a, b)]
    counts = union_all(sides).groupBy(*ALERT_IDENTITY).agg(F.sum("_a").alias("a_rows"), F.sum("_b").alias("b_rows"))
    return counts.where("a_rows != b_rows")


def baseline_drift(raws: dict[str, DataFrame]) -> DataFrame:
    """How far each day's values of every scored metric lie from those of all other days.

    ``drift`` is the Kolmogorov-Smirnov distance: 0 for equal distributions,
    1 for ranges that don't meet, NULL without another day.
    """
    parts = []
    for name, domain in DOMAINS.items():
        metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                            for m in domain.saved_metrics])
        parts.append(domain.conform(raws[name]).where(F.col("timestamp").isNotNull()).select(
            F.lit(name).alias("domain"), F.col("timestamp").cast("date").alias("day"), F.inline(metrics)))
    values = union_all(parts).where(F.col("value").isNotNull())
    drift = group_drift(values.select(F.struct("domain", "metric").alias("series"), "day", "value"), "day")
    return drift.select("series.domain", "series.metric", "day", "n", "mean", "drift")


# Entry points over a data folder.

def run_alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return save_incidents(raw_tables(spark, folder), "alert_incidents_" + uuid.uuid4().hex[:12])


def run_compare_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts by one baseline over all sensors against alerts by a baseline per sensor."""
    raw = read_table(spark, folder, READINGS)
    return compare_alerts(iot_alerts(raw), iot_sensor_alerts(raw))


def run_baseline_drift(spark: SparkSession, folder: str) -> DataFrame:
    return baseline_drift(raw_tables(spark, folder))
