"""Event-time window counts on streams.

Event times are ``timestamp_ntz`` wall-clock values; watermarks need the
``timestamp`` type, so the wall clock is read as UTC for the watermark and
the window, while the reported bucket start stays the wall-clock value.
Windows are emitted once, in append mode, after the watermark passes them.

A finite replay ends with the windows of the last watermark delay still
open. Once the whole input has been consumed, they are counted in batch from
``rows_still_open``, the rows past the final watermark.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zwatch.functions.time import as_event_time, bucket_start
from zwatch.operators.rules import holds
from zwatch.plans.domains import IOT, LOGS, score


def windowed_counts(scored: DataFrame, key: str, minutes: int, delay: str, counters: dict[str, Column],
                    bucket_name: str) -> DataFrame:
    """Counts per key and clock window of ``minutes``, with a watermark ``delay`` behind the latest event."""
    timed = scored.where(F.col("timestamp").isNotNull()).select(
        "*", as_event_time("timestamp").alias("_event"), bucket_start("timestamp", minutes).alias(bucket_name))
    grouped = timed.withWatermark("_event", delay).groupBy(
        F.col(key), F.window("_event", f"{minutes} minutes").alias("_window"), F.col(bucket_name))
    agg = grouped.agg(*[c.alias(n) for n, c in counters.items()])
    return agg.select(key, bucket_name, *counters)


def incident_counters() -> dict[str, Column]:
    return {
        "requests": F.count(F.lit(1)),
        "not_found": F.count_if(holds(F.col("status_code") == 404)),
        "server_errors": F.count_if(holds(F.col("status_code").between(500, 599))),
        "latency_alerts": F.count_if(holds(F.col("rt_zscore") > 3)),
    }


def incident_windows(stream_raw: DataFrame, baseline: DataFrame, delay: str = "24 hours") -> DataFrame:
    """Per-server five-minute incident counts on a log stream."""
    scored = score(LOGS, LOGS.conform(stream_raw), baseline)
    return windowed_counts(scored, "server_id", 5, delay, incident_counters(), "bucket_start")


def sensor_alert_windows(stream_raw: DataFrame, baseline: DataFrame, delay: str = "48 hours",
                         threshold: float = 3.0) -> DataFrame:
    """Hourly readings and alert rows per sensor on a reading stream."""
    scored = score(IOT, IOT.conform(stream_raw), baseline)
    counters = {"readings": F.count(F.lit(1)), "alerts": F.count_if(IOT.alert_test(threshold))}
    return windowed_counts(scored, "sensor_id", 60, delay, counters, "hour_start")


def first_open_window(query: StreamingQuery, minutes: int) -> str:
    """Start of the earliest window that a finished query has not emitted, in the form of raw event times.

    Windows are emitted once they end at or before the watermark. Empty, which sorts
    before every time, if the query had no watermark yet.
    """
    marks = [p.eventTime["watermark"] for p in query.recentProgress if "watermark" in p.eventTime]
    if not marks:
        return ""
    last = datetime.fromisoformat(max(marks))
    return last.replace(minute=last.minute // minutes * minutes, second=0).strftime("%Y-%m-%d %H:%M:%S")


def rows_still_open(raw: DataFrame, query: StreamingQuery, minutes: int) -> DataFrame:
    """Raw rows of the windows that a finished query has not emitted.

    Valid event times sort as text in order of time, so the filter reaches the scan.
    """
    return raw.where(F.col("timestamp") >= first_open_window(query, minutes))
