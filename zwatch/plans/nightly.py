"""Nightly sensor alerts: each day's arrivals are scored against earlier arrivals only.

One aggregation per arrival day yields partial statistics; the baseline of a
day combines those of all earlier days, so the whole history is replayed in
two scans. Deviations are combined around the mean of the first day, which
keeps them accurate when a measure is large against its spread.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zwatch.operators.baseline import attach_group_baseline, score_columns, stat_columns
from zwatch.plans.domains import IOT
from zwatch.session import work_dir
from zwatch.sources.staging import stored
from zwatch.sources.tables import READINGS, read_table


def earlier_baselines(typed: DataFrame) -> DataFrame:
    """``day, readings`` and each metric's mean and deviation over all earlier days; one row per day."""
    aggregates = [F.count(F.lit(1)).alias("readings")]
    for prefix, column in IOT.metrics.items():
        aggregates += [F.count(column).alias(f"{prefix}_n"), F.avg(column).alias(f"{prefix}_avg"),
                       (F.var_pop(column) * F.count(column)).alias(f"{prefix}_squares")]
    days = stored(typed.groupBy("day").agg(*aggregates), "arrival-days")
    # One row per calendar day: a single task can order them.
    by_day = Window.orderBy(F.col("day").asc_nulls_last())
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)

    def baseline(prefix: str) -> list[Column]:
        n, avg = F.col(f"{prefix}_n"), F.col(f"{prefix}_avg")
        shifted = avg - F.col(f"{prefix}_first")
        count, total = F.sum(n).over(earlier), F.sum(n * shifted).over(earlier)
        squares = F.sum(F.col(f"{prefix}_squares") + n * shifted * shifted).over(earlier) - total * total / count
        return [F.when(count > 0, F.col(f"{prefix}_first") + total / count).alias(f"{prefix}_mean"),
                F.when(count > 1, F.sqrt(F.greatest(squares, F.lit(0.0)) / (count - 1))).alias(f"{prefix}_std")]

    firsts = {f"{p}_first": F.first(f"{p}_avg", ignorenulls=True).over(by_day) for p in IOT.metrics}
    return days.withColumns(firsts).select("day", "readings", *[c for p in IOT.metrics for c in baseline(p)])


def nightly_alerts(raw: DataFrame, output: str, only: date | None = None, threshold: float = 3.0) -> DataFrame:
    """Write each arrival day's alert rows under ``<output>/day=...`` and return one summary row per day.

    With ``only``, just that day's alerts are written and replace its earlier
    ones; other days stay as they are. Readings without an arrival time come
    after all others.
    """
    typed = IOT.conform(raw).withColumn("day", F.col("received_at").cast("date"))
    days = stored(earlier_baselines(typed), "arrival-baselines")
    baselines = days.select("day", *stat_columns(IOT.metrics))
    wanted = typed if only is None else typed.where(F.col("day") == F.lit(only))
    scored = attach_group_baseline(wanted, baselines, ["day"]).withColumns(score_columns(IOT.metrics))
    alerts = stored(scored.where(IOT.alert_test(threshold)).select("day", *IOT.alert_columns), "nightly-alerts")
    if only is None:
        alerts.write.mode("overwrite").partitionBy("day").parquet(output)
    else:
        alerts.drop("day").write.mode("overwrite").parquet(f"{output.rstrip('/')}/day={only.isoformat()}")
        days = days.where(F.col("day") == F.lit(only))
    counts = alerts.groupBy(F.col("day").alias("_day")).agg(F.count(F.lit(1)).alias("alerts"))
    return days.join(counts, F.col("day").eqNullSafe(F.col("_day")), "left").select(
        "day", "readings", F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"), *stat_columns(IOT.metrics))


def run_nightly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return nightly_alerts(read_table(spark, folder, READINGS), work_dir(spark, f"nightly_alerts/{uuid.uuid4().hex}"))
