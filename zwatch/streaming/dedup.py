"""Dropping redelivered rows from a stream with bounded state."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zwatch.functions.time import as_event_time


def dedup_stream(stream_raw: DataFrame, arrival: str = "received_at", delay: str = "10 minutes") -> DataFrame:
    """Emit each distinct row once (all columns equal, NULLs equal).

    Copies carry the same arrival time, so state for a row can be dropped
    once the watermark on arrival time has passed it. All copies of a row meet
    in one task, which holds the row once and lets them pass one by one.
    """
    columns = stream_raw.columns
    timed = stream_raw.withColumn("_arrival", as_event_time(arrival)).withWatermark("_arrival", delay)
    return timed.dropDuplicates([*columns, "_arrival"]).select(*columns)
