"""Data-quality reports on the raw tables.

These explain what the alert jobs see: how much text fails to parse, how
late rows arrive behind their event time (which sizes stream watermarks),
and which reporting sensors the registry does not know.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.functions.scores import percent
from zwatch.operators.combine import union_all
from zwatch.operators.baseline import BROADCAST_MAX_ROWS
from zwatch.plans.crossdomain import raw_tables
from zwatch.functions.parse import is_cast_failure
from zwatch.operators.rules import holds
from zwatch.plans.domains import DOMAINS, IOT, score
from zwatch.sources.conform import cast_failures as table_cast_failures
from zwatch.sources.conform import conform
from zwatch.sources.tables import READINGS, SENSORS, read_table


def cast_failures(raws: dict[str, DataFrame]) -> DataFrame:
    """``domain, column_name, rows, failures, failure_pct`` for every parsed column (one pass per table)."""
    out = union_all([table_cast_failures(raws[name], domain.spec).select(F.lit(name).alias("domain"), "*")
                     for name, domain in DOMAINS.items()])
    return out.withColumn("failure_pct", percent("failures", "rows"))


def arrival_lateness(raws: dict[str, DataFrame], accuracy: int = 10_000) -> DataFrame:
    """Minutes by which arrival trails event time, per domain whose rows carry an arrival time."""
    parts = []
    for name, domain in DOMAINS.items():
        if "received_at" not in domain.spec.names:
            continue
        typed = domain.conform(raws[name])
        late = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("received_at")) / F.lit(60e6)
        timed = typed.select(late.alias("late")).where(F.col("late").isNotNull())
        parts.append(timed.agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("late").alias("mean_minutes"),
            F.percentile_approx("late", 0.99, accuracy).alias("p99_minutes"),
            F.max("late").alias("max_minutes"),
        ).select(F.lit(name).alias("domain"), "*"))
    out = union_all(parts)
    return out


def sensor_registry_gaps(readings_raw: DataFrame, sensors: DataFrame) -> DataFrame:
    """``sensor_id, readings, gap``: reporting sensors missing from the registry
    ('unregistered') and registry sensors with no readings ('silent', 0 readings)."""
    per_sensor = readings_raw.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"))
    registry = sensors.select("sensor_id").distinct()
    if registry.count() <= BROADCAST_MAX_ROWS:
        registry = F.broadcast(registry)
    unregistered = per_sensor.join(registry, "sensor_id", "left_anti").withColumn("gap", F.lit("unregistered"))
    silent = registry.join(per_sensor.select("sensor_id"), "sensor_id", "left_anti").select(
        "sensor_id", F.lit(0).cast("long").alias("readings"), F.lit("silent").alias("gap"))
    return unregistered.unionByName(silent)


CAST_FAILURES_SQL_IOT = """select 'temperature' column_name, count(*) filter (where temperature is not null
  and trim(temperature) <> '' and not regexp_full_match(trim(temperature), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
  failures from sensor_readings"""

SENSOR_REGISTRY_GAPS_SQL = """with p as (select sensor_id, count(*) readings from sensor_readings
  where sensor_id is not null group by 1)
select sensor_id, readings, 'unregistered' gap from p where sensor_id not in (select sensor_id from sensors)
union all
select sensor_id, 0::bigint, 'silent' from (select distinct sensor_id from sensors)
where sensor_id not in (select sensor_id from p)"""


def run_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    return cast_failures(raw_tables(spark, folder))


def run_arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_lateness(raw_tables(spark, folder))


def run_sensor_registry_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_registry_gaps(read_table(spark, folder, READINGS), read_table(spark, folder, SENSORS))


MEASURE_TEXT = ("timestamp", "temperature", "humidity", "pressure")


def sensor_health(readings_raw: DataFrame, late_minutes: int = 10) -> DataFrame:
    """Per sensor: readings and the share that failed to parse, arrived late or alerted.

    ``failed``: any of the time or measure texts is non-empty and does not
    parse. ``late``: arrival trails event time by more than
    ``late_minutes``. ``alerts``: rows of the global sensor alert rule.
    Sensors come worst first (by the sum of the three shares). One
    aggregation with partial aggregation per sensor; the baseline is the
    usual one-row broadcast.
    """
    carried = {f"_text_{c}": c for c in MEASURE_TEXT}
    typed = conform(readings_raw, IOT.spec, carried)
    failed = None
    for c in MEASURE_TEXT:
        term = is_cast_failure(F.col(f"_text_{c}"), F.col(c))
        failed = term if failed is None else failed | term
    late = holds(F.timestamp_diff("MINUTE", F.col("timestamp"), F.col("received_at")) > late_minutes)
    scored = score(IOT, typed).select("sensor_id", failed.alias("_failed"), late.alias("_late"),
                                      IOT.alert_test().alias("_alert"))
    per_sensor = scored.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("_failed").alias("failed"),
        F.count_if("_late").alias("late"),
        F.count_if("_alert").alias("alerts"),
    )
    shares = per_sensor.select(
        "sensor_id", "readings", "failed", "late", "alerts",
        percent("failed", "readings").alias("failed_pct"),
        percent("late", "readings").alias("late_pct"),
        percent("alerts", "readings").alias("alert_pct"),
    )
    badness = F.col("failed_pct") + F.col("late_pct") + F.col("alert_pct")
    return shares.orderBy(badness.desc(), F.col("sensor_id").asc_nulls_last())


def run_sensor_health(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_health(read_table(spark, folder, READINGS))
