"""Factory sensor readings: global and per-sensor temperature and humidity alerts.

Every query takes the raw ``sensor_readings`` table (text measures) and
conforms it first. Global scores use one baseline over all rows; per-sensor
scores use each sensor's own baseline, guarded to 0.0 where a sensor's
deviation is zero or undefined.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.functions.scores import percent
from zwatch.operators.baseline import fit_baseline, fit_group_baseline, group_zscores, zscores
from zwatch.operators.inject import inject_shift, recall_report
from zwatch.operators.profile import profile
from zwatch.operators.quantiles import approx_quartiles, exact_quartiles
from zwatch.operators.ranking import top_counts
from zwatch.operators.rules import flag_rows, holds, rule_counts, rule_rates
from zwatch.plans import sql
from zwatch.plans.domains import IOT, alerts, saved_baseline_row, score
from zwatch.sources.conform import READINGS_SPEC, cast_failures, conform
from zwatch.sources.report import report
from zwatch.sources.tables import READINGS, read_table

MEASURES = ["temperature", "humidity", "pressure"]


def readings(raw: DataFrame) -> DataFrame:
    """Typed readings: one row per raw row, unparseable text as NULL."""
    return conform(raw, READINGS_SPEC)


def readings_cast_failures(raw: DataFrame) -> DataFrame:
    return cast_failures(raw, READINGS_SPEC)


def iot_profile(raw: DataFrame) -> DataFrame:
    return profile(readings(raw), ["sensor_id", *MEASURES], text_columns=["sensor_id"])


def iot_quartiles(raw: DataFrame) -> DataFrame:
    return exact_quartiles(readings(raw), MEASURES)


def iot_quartiles_approx(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    return approx_quartiles(readings(raw), MEASURES, accuracy)


def iot_baseline(raw: DataFrame) -> DataFrame:
    return fit_baseline(readings(raw), IOT.metrics)


def iot_alerts(raw: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings whose temperature or humidity lies more than ``threshold`` deviations from the mean."""
    return alerts(IOT, readings(raw), threshold=threshold)


FLAG_RULES = {"is_temp_anomaly": "temp_zscore", "is_humid_anomaly": "humid_zscore"}


def iot_flags(raw: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Every reading with its global scores, one boolean per rule and their OR."""
    scored = score(IOT, readings(raw)).select(*READINGS_SPEC.names, "temp_zscore", "humid_zscore")
    rules = {flag: F.col(z) > threshold for flag, z in FLAG_RULES.items()}
    return flag_rows(scored, rules, any_name="is_anomaly")


def iot_summary(raw: DataFrame) -> DataFrame:
    """Totals and percentages of temperature, humidity and combined alerts (one pass)."""
    flags = iot_flags(raw)
    counted = {"temp_alerts": F.col("is_temp_anomaly"), "humid_alerts": F.col("is_humid_anomaly"),
               "total_alerts": F.col("is_anomaly")}
    counts = rule_counts(flags, counted, total_name="total")
    rates = {"temp_alerts": "temp_pct", "humid_alerts": "humid_pct", "total_alerts": "total_pct"}
    return rule_rates(counts, rates, total_name="total")


def iot_top_sensors(raw: DataFrame, k: int = 5) -> DataFrame:
    return top_counts(iot_alerts(raw), "sensor_id", "alerts", k)


def iot_guarded_scores(raw: DataFrame) -> DataFrame:
    scored = zscores(readings(raw), IOT.metrics, guard=True)
    return scored.select("timestamp", "sensor_id", "temperature", "humidity", "temp_zscore", "humid_zscore")


def iot_guarded_alerts(raw: DataFrame) -> DataFrame:
    """Guarded global scores (0.0 for a zero deviation); written without location."""
    scores = iot_guarded_scores(raw)
    return scores.where((F.col("temp_zscore") > 3) | (F.col("humid_zscore") > 3))


def iot_pressure_alerts(raw: DataFrame, threshold: float = 3.0) -> DataFrame:
    scored = zscores(readings(raw), {"pressure": "pressure"})
    return scored.where(F.col("pressure_zscore") > threshold).select(
        "timestamp", "sensor_id", "pressure", "pressure_zscore", "location"
    )


def iot_alerts_saved_baseline(raw: DataFrame, saved: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score a batch against a saved baseline table instead of refitting."""
    return alerts(IOT, readings(raw), baseline=saved_baseline_row(saved, IOT), threshold=threshold)


def iot_sensor_baseline(raw: DataFrame) -> DataFrame:
    return fit_group_baseline(readings(raw), IOT.metrics, ["sensor_id"]).drop("_rows")


def iot_sensor_scores(raw: DataFrame) -> DataFrame:
    """Every reading scored against its own sensor's baseline (guarded)."""
    return group_zscores(readings(raw), IOT.metrics, ["sensor_id"], guard=True)


def iot_sensor_alerts(raw: DataFrame) -> DataFrame:
    scored = iot_sensor_scores(raw)
    return scored.where((F.col("temp_zscore") > 3) | (F.col("humid_zscore") > 3)).select(*IOT.alert_columns)


def iot_sensor_summary(raw: DataFrame) -> DataFrame:
    scored = iot_sensor_scores(raw)
    t, h = F.col("temp_zscore") > 3, F.col("humid_zscore") > 3
    counted = {"total_anomalies": t | h, "temp_anomalies": t, "humid_anomalies": h}
    counts = rule_counts(scored, counted, total_name="total_readings")
    rates = {"temp_anomalies": "temp_pct", "humid_anomalies": "humid_pct", "total_anomalies": "total_pct"}
    return rule_rates(counts, rates, total_name="total_readings")


def iot_sensor_ranking(raw: DataFrame, k: int = 5) -> DataFrame:
    return top_counts(iot_sensor_alerts(raw), "sensor_id", "anomaly_count", k)


def location_alerts(raw: DataFrame) -> DataFrame:
    """Readings, alerts, alert rate and distinct reporting sensors per site.

    Two-level aggregation: first per (location, sensor), then per location,
    so the distinct count needs no extra expansion of the rows.
    """
    scored = score(IOT, readings(raw)).withColumn("_alert", IOT.alert_test())
    per_sensor = scored.groupBy("location", "sensor_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_alert").alias("_a")
    )
    per_site = per_sensor.groupBy("location").agg(
        F.sum("_n").alias("readings"), F.sum("_a").alias("alerts"), F.count("sensor_id").alias("sensors")
    )
    return per_site.select("location", "readings", "alerts",
                           percent("alerts", "readings").alias("alert_pct"), "sensors")


def readings_dedup(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (NULLs equal); copies collapse map-side."""
    return raw.dropDuplicates()


# Reference SQL (DuckDB dialect) over the raw tables.

_BASE = f"""with r as ({sql.READINGS_TYPED}),
b as (select avg(temperature) tm, stddev_samp(temperature) tsd, avg(humidity) hm, stddev_samp(humidity) hsd from r),
s as (select r.*, {sql.zs('temperature', 'tm', 'tsd')} as temp_zscore, {sql.zs('humidity', 'hm', 'hsd')} as humid_zscore
      from r, b)"""

IOT_ALERTS_SQL = _BASE + """
select "timestamp", sensor_id, temperature, humidity, temp_zscore, humid_zscore, location
from s where temp_zscore > 3 or humid_zscore > 3"""

IOT_BASELINE_SQL = f"""with r as ({sql.READINGS_TYPED})
select avg(temperature) temp_mean, stddev_samp(temperature) temp_std,
       avg(humidity) humid_mean, stddev_samp(humidity) humid_std from r"""

IOT_SUMMARY_SQL = _BASE + """,
f as (select coalesce(temp_zscore > 3, false) t, coalesce(humid_zscore > 3, false) h from s),
c as (select count(*) total, count(*) filter (where t) temp_alerts, count(*) filter (where h) humid_alerts,
             count(*) filter (where t or h) total_alerts from f)
select total, temp_alerts, humid_alerts, total_alerts,
  case when total > 0 then 100.0 * temp_alerts / total end temp_pct,
  case when total > 0 then 100.0 * humid_alerts / total end humid_pct,
  case when total > 0 then 100.0 * total_alerts / total end total_pct from c"""

IOT_TOP_SENSORS_SQL = _BASE + """
select sensor_id, count(*) alerts from s where temp_zscore > 3 or humid_zscore > 3
group by sensor_id order by alerts desc, sensor_id asc nulls last limit 5"""

IOT_PRESSURE_ALERTS_SQL = f"""with r as ({sql.READINGS_TYPED}),
b as (select avg(pressure) pm, stddev_samp(pressure) psd from r),
s as (select r.*, {sql.zs('pressure', 'pm', 'psd')} pressure_zscore from r, b)
select "timestamp", sensor_id, pressure, pressure_zscore, location from s where pressure_zscore > 3"""

_GROUPED = f"""with r as ({sql.READINGS_TYPED}),
b as (select sensor_id bid, avg(temperature) tm, stddev_samp(temperature) tsd,
             avg(humidity) hm, stddev_samp(humidity) hsd from r group by sensor_id),
s as (select r.*,
        case when temperature is null then null when tsd > 0 then abs(temperature - tm) / tsd else 0.0 end temp_zscore,
        case when humidity is null then null when hsd > 0 then abs(humidity - hm) / hsd else 0.0 end humid_zscore
      from r left join b on r.sensor_id is not distinct from b.bid)"""

IOT_SENSOR_ALERTS_SQL = _GROUPED + """
select "timestamp", sensor_id, temperature, humidity, temp_zscore, humid_zscore, location
from s where temp_zscore > 3 or humid_zscore > 3"""

IOT_SENSOR_RANKING_SQL = _GROUPED + """
select sensor_id, count(*) anomaly_count from s where temp_zscore > 3 or humid_zscore > 3
group by sensor_id order by anomaly_count desc, sensor_id asc nulls last limit 5"""

IOT_SENSOR_BASELINE_SQL = f"""with r as ({sql.READINGS_TYPED})
select sensor_id, avg(temperature) temp_mean, stddev_samp(temperature) temp_std,
       avg(humidity) humid_mean, stddev_samp(humidity) humid_std from r group by sensor_id"""

LOCATION_ALERTS_SQL = _BASE + """
select location, count(*) readings, count(*) filter (where temp_zscore > 3 or humid_zscore > 3) alerts,
  100.0 * count(*) filter (where temp_zscore > 3 or humid_zscore > 3) / count(*) alert_pct,
  count(distinct sensor_id) sensors
from s group by location"""

READINGS_DEDUP_SQL = "select distinct * from sensor_readings"

READINGS_CONFORM_SQL = sql.READINGS_TYPED


# Entry points over a data folder.

IOT_PROFILE_SQL = sql.profile_sql(sql.READINGS_TYPED, ["sensor_id", "temperature", "humidity", "pressure"], ["sensor_id"])

IOT_QUARTILES_SQL = sql.quartiles_sql(sql.READINGS_TYPED, MEASURES)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, READINGS)


def run_readings_conform(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    report("sensor_readings cast failures", readings_cast_failures(raw))
    return readings(raw)


def run_iot_profile(spark: SparkSession, folder: str) -> DataFrame:
    return iot_profile(_raw(spark, folder))


def run_iot_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return iot_quartiles(_raw(spark, folder))


def run_iot_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return iot_quartiles_approx(_raw(spark, folder))


def run_iot_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return iot_baseline(_raw(spark, folder))


def run_iot_flags(spark: SparkSession, folder: str) -> DataFrame:
    return iot_flags(_raw(spark, folder))


def run_iot_summary(spark: SparkSession, folder: str) -> DataFrame:
    return iot_summary(_raw(spark, folder))


def run_iot_top_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return iot_top_sensors(_raw(spark, folder))


def run_iot_guarded_scores(spark: SparkSession, folder: str) -> DataFrame:
    return iot_guarded_scores(_raw(spark, folder))


def run_iot_pressure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return iot_pressure_alerts(_raw(spark, folder))


def run_iot_sensor_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return iot_sensor_baseline(_raw(spark, folder))


def run_iot_sensor_summary(spark: SparkSession, folder: str) -> DataFrame:
    return iot_sensor_summary(_raw(spark, folder))


def run_iot_sensor_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return iot_sensor_ranking(_raw(spark, folder))


def run_location_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return location_alerts(_raw(spark, folder))


def run_readings_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return readings_dedup(_raw(spark, folder))


def inject_anomalies(raw: DataFrame, rate: float = 0.02, shift: float = 15.0, seed: int = 42) -> DataFrame:
    """Readings with overheating planted into a ``rate`` share of rows, labelled ``injected``."""
    return inject_shift(readings(raw), "temperature", rate, shift, seed)


def injection_recall(raw: DataFrame, rate: float = 0.02, shift: float = 15.0, seed: int = 42) -> DataFrame:
    """Precision and recall of the temperature rule (refitted on the injected rows) against the labels."""
    planted = inject_anomalies(raw, rate, shift, seed)
    scored = zscores(planted, {"temp": "temperature"})
    return recall_report(scored.withColumn("_flagged", holds(F.col("temp_zscore") > 3)), "injected", "_flagged")


def run_inject_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return inject_anomalies(_raw(spark, folder))


def run_injection_recall(spark: SparkSession, folder: str) -> DataFrame:
    return injection_recall(_raw(spark, folder))


def run_iot_score_saved_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the readings' baseline rows, then score the readings against the saved table."""
    from zwatch.plans.crossdomain import save_baselines

    saved = save_baselines({"iot": _raw(spark, folder)}, f"iot_saved_baseline_{uuid.uuid4().hex[:12]}")
    return iot_alerts_saved_baseline(_raw(spark, folder), saved)
