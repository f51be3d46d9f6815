"""What was up and what was silent: server outages and sensor coverage of factory sites."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zwatch.functions.scores import percent
from zwatch.functions.time import as_event_time, bucket_start
from zwatch.operators.rules import holds
from zwatch.plans.domains import IOT, LOGS
from zwatch.sources.io import save_table
from zwatch.sources.staging import stored
from zwatch.sources.tables import READINGS, RETIREMENTS, SENSORS, read_table

BUCKET_MINUTES = 5


def server_runs(raw: DataFrame) -> DataFrame:
    """Per server, one row per outage and one (``started`` NULL) for all time that it was up.

    A bucket of five minutes is down when at least half of its requests fail
    with a server error; an outage is a run of adjacent down buckets.
    """
    requests = LOGS.conform(raw).where(F.col("timestamp").isNotNull())
    buckets = requests.groupBy("server_id", bucket_start("timestamp", BUCKET_MINUTES).alias("bucket")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(holds(F.col("status_code").between(500, 599))).alias("server_errors"),
    ).withColumn("down", 2 * F.col("server_errors") >= F.col("requests"))
    number = F.floor(F.unix_seconds(as_event_time("bucket")) / (60 * BUCKET_MINUTES))
    # Adjacent buckets have equal differences between their number and their rank.
    rank = F.row_number().over(Window.partitionBy("server_id", "down").orderBy("bucket"))
    return buckets.withColumn("_run", F.when(F.col("down"), number - rank)).groupBy("server_id", "_run").agg(
        F.min(F.when(F.col("down"), F.col("bucket"))).alias("started"), F.count(F.lit(1)).alias("buckets"),
        F.sum("requests").alias("requests"), F.sum("server_errors").alias("server_errors")).drop("_run")


def server_uptime(raw: DataFrame, table: str) -> DataFrame:
    """Write the outages as a table, replacing earlier contents, and return one report row per server."""
    runs = stored(server_runs(raw), "server-runs")
    length = F.make_dt_interval(mins=(BUCKET_MINUTES * F.col("buckets")).cast("int"))
    save_table(runs.where(F.col("started").isNotNull()).select(
        "server_id", "started", (F.col("started") + length).alias("ended"), "requests", "server_errors"), table)
    down = F.col("started").isNotNull()
    outage = F.when(down, F.struct(-F.col("buckets"), "started"))
    per_server = runs.groupBy("server_id").agg(
        F.sum("requests").alias("requests"), F.sum("server_errors").alias("server_errors"),
        F.sum("buckets").alias("_all"), F.sum(F.when(down, 0).otherwise(F.col("buckets"))).alias("_up"),
        F.count("started").alias("outages"),
        F.coalesce(F.max(F.when(down, BUCKET_MINUTES * F.col("buckets"))), F.lit(0)).cast("long").alias("longest_outage_min"),
        F.min_by("started", outage).alias("longest_outage_start"))
    return per_server.select("server_id", "requests", "server_errors", percent("_up", "_all").alias("uptime_pct"),
                             "outages", "longest_outage_min", "longest_outage_start")


def site_coverage(readings_raw: DataFrame, sensors: DataFrame, retirements: DataFrame) -> DataFrame:
    """Per site and day: sensors in service, silent ones, and the hours without a reading.

    Only sensors of the registry count, at the site that it gives. A sensor is
    in service from its install date until the day before it retires.
    """
    hours = IOT.conform(readings_raw).where(F.col("timestamp").isNotNull() & F.col("sensor_id").isNotNull()).groupBy(
        "sensor_id", F.col("timestamp").cast("date").alias("day")).agg(
        F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(timestamp))"))).alias("hours"))
    heard = stored(hours.join(sensors.select("sensor_id"), "sensor_id", "left_semi"), "sensor-hours")
    # One row per calendar day.
    days = F.broadcast(heard.select("day").distinct())
    service = sensors.join(retirements.select("sensor_id", "retired_on"), "sensor_id", "left").select(
        "sensor_id", "location", "installed_on", "retired_on")
    in_service = service.join(days, F.coalesce(F.col("installed_on") <= F.col("day"), F.lit(True))
                              & F.coalesce(F.col("day") < F.col("retired_on"), F.lit(True)))
    per_site = in_service.join(heard, ["sensor_id", "day"], "left").groupBy("location", "day").agg(
        F.count(F.lit(1)).alias("in_service"), F.count_if(F.col("hours").isNull()).alias("silent_sensors"),
        F.sum(24 - F.coalesce("hours", F.lit(0))).cast("long").alias("silent_hours"))
    return per_site.withColumn("coverage_pct", 100 * (1 - F.col("silent_hours") / (24 * F.col("in_service"))))


# Entry points over a data folder.

def run_server_uptime(spark: SparkSession, folder: str) -> DataFrame:
    return server_uptime(read_table(spark, folder, LOGS.table), "server_outages_" + uuid.uuid4().hex[:12])


def run_site_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return site_coverage(*(read_table(spark, folder, table) for table in (READINGS, SENSORS, RETIREMENTS)))
