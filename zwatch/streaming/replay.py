"""Replaying a stored table through the streaming queries.

Each function fits and saves the streamed domain's baseline rows (as
``baseline_save`` does, over the whole stored table), streams the table
into a Parquet sink with a checkpoint, and returns the sink's rows. Queries
with state get the rows in many micro-batches in their order of arrival. Outputs of a run go to a fresh folder under
the session's warehouse folder.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.functions.parse import parse_timestamp
from zwatch.functions.time import hour_start
from zwatch.plans import logs as logs_plan
from zwatch.plans.crossdomain import save_baselines
from zwatch.plans.domains import DOMAINS, IOT, LOGS, score
from zwatch.session import work_dir
from zwatch.sources.tables import read_table, stream_table
from zwatch.streaming.alerts import alert_stream, frozen_baseline, run_to_sink
from zwatch.streaming.arrivals import in_order_of_arrival
from zwatch.streaming.dedup import dedup_stream
from zwatch.streaming.windows import incident_windows, rows_still_open, sensor_alert_windows

# Files per micro-batch when a stored table is replayed through a query without
# state: a backlog of any size is split into bounded batches (about 128 GB at
# 128 MB per file). Queries with state take it in order of arrival.
FILES_PER_TRIGGER = 1000


def _source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return stream_table(spark, folder, table, max_files_per_trigger=FILES_PER_TRIGGER)


def _saved_baseline(spark: SparkSession, folder: str, domain_name: str) -> DataFrame:
    raw = read_table(spark, folder, DOMAINS[domain_name].table)
    return save_baselines({domain_name: raw}, f"{domain_name}_stream_baseline_{uuid.uuid4().hex[:12]}")


def _run_folder(spark: SparkSession, name: str) -> tuple[str, str, str]:
    """Where a run keeps its input in order of arrival, its output and its checkpoint."""
    root = work_dir(spark, f"{name}/{uuid.uuid4().hex}")
    return root + "/landing", root + "/sink", root + "/checkpoint"


def replay_alerts(spark: SparkSession, folder: str, domain_name: str) -> DataFrame:
    domain = DOMAINS[domain_name]
    saved = _saved_baseline(spark, folder, domain_name)
    _, sink, checkpoint = _run_folder(spark, f"{domain_name}_stream_alerts")
    alert_stream(spark, _source(spark, folder, domain.table), domain, saved, sink, checkpoint)
    return spark.read.parquet(sink)


def run_iot_stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return replay_alerts(spark, folder, "iot")


def run_trade_stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return replay_alerts(spark, folder, "trades")


def run_order_stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return replay_alerts(spark, folder, "orders")


def run_log_stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return replay_alerts(spark, folder, "logs")


def run_post_stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return replay_alerts(spark, folder, "posts")


def replay_incidents(spark: SparkSession, folder: str, slices: int | None = None) -> DataFrame:
    """Incident counts of the logs' stream, the windows still open at its end included."""
    raw = read_table(spark, folder, LOGS.table)
    baseline = frozen_baseline(_saved_baseline(spark, folder, "logs"), LOGS)
    landing, sink, checkpoint = _run_folder(spark, "log_incidents_stream")
    arrivals = in_order_of_arrival(raw, landing, parse_timestamp("timestamp"), slices=slices)
    windows = incident_windows(arrivals.stream(), baseline, arrivals.delay(timedelta(hours=24)))
    query = run_to_sink(windows, sink, checkpoint)
    open_rows = rows_still_open(raw, query, logs_plan.INCIDENT_MINUTES)
    last = logs_plan.incident_counts(score(LOGS, LOGS.conform(open_rows), baseline))
    return spark.read.schema(last.schema).parquet(sink).unionByName(last)


def run_log_incidents_stream(spark: SparkSession, folder: str) -> DataFrame:
    return replay_incidents(spark, folder)


def replay_sensor_windows(spark: SparkSession, folder: str, slices: int | None = None) -> DataFrame:
    """Hourly counts of the readings' stream, the windows still open at its end included."""
    raw = read_table(spark, folder, IOT.table)
    baseline = frozen_baseline(_saved_baseline(spark, folder, "iot"), IOT)
    landing, sink, checkpoint = _run_folder(spark, "sensor_alert_windows_stream")
    arrivals = in_order_of_arrival(raw, landing, parse_timestamp("timestamp"), slices=slices)
    windows = sensor_alert_windows(arrivals.stream(), baseline, arrivals.delay(timedelta(hours=48)))
    query = run_to_sink(windows, sink, checkpoint)
    scored = score(IOT, IOT.conform(rows_still_open(raw, query, 60)), baseline).where(F.col("timestamp").isNotNull())
    last = scored.groupBy("sensor_id", hour_start("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(IOT.alert_test()).alias("alerts"))
    return spark.read.schema(last.schema).parquet(sink).unionByName(last)


def run_sensor_alert_windows_stream(spark: SparkSession, folder: str) -> DataFrame:
    return replay_sensor_windows(spark, folder)


def replay_dedup(spark: SparkSession, folder: str, slices: int | None = None) -> DataFrame:
    """The distinct readings of the stream."""
    raw = read_table(spark, folder, IOT.table)
    landing, sink, checkpoint = _run_folder(spark, "readings_stream_dedup")
    arrivals = in_order_of_arrival(raw, landing, F.col("received_at"), slices=slices)
    run_to_sink(dedup_stream(arrivals.stream()), sink, checkpoint)
    return spark.read.schema(raw.schema).parquet(sink)


def run_readings_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return replay_dedup(spark, folder)
