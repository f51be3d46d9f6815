"""Whole alert jobs: load raw rows, report, score and write the alert rows.

A job reads its table twice, whatever it reports:

1. one aggregation pass computes the profile, the baseline and any extra
   counters together; its one-row result is checkpointed;
2. one scoring pass filters the alert rows, which are staged in the shared
   folder (they are a small share of the input); the headered CSV folder and
   every alert report (counts, rates, rankings) come from there.

Reports over all rows that group by a column (category revenue, hashtag
ranking) add their own aggregation pass. Writes replace earlier output, so
a rerun after a failure leaves exactly one copy of the result.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.functions.scores import percent
from zwatch.operators.baseline import (
    attach_baseline,
    baseline_aggregates,
    group_zscores,
    score_columns,
    stat_columns,
)
from zwatch.operators.profile import group_statistics, profile_aggregates, profile_from_groups, profile_rows
from zwatch.operators.ranking import desc_ties_asc, top_counts, top_k
from zwatch.operators.rules import holds
from zwatch.operators.tags import tag_totals
from zwatch.plans.crossdomain import domain_summary, raw_tables
from zwatch.plans.domains import DOMAINS, IOT, Domain, alerts
from zwatch.session import materialize, work_dir
from zwatch.sources.conform import conform
from zwatch.sources.io import save_table, write_csv
from zwatch.sources.report import report, write_report
from zwatch.sources.staging import stored
from zwatch.sources.tables import read_raw, read_table, table_path

log = logging.getLogger("zwatch")

PROFILE_COLUMNS = {
    "iot": (["sensor_id", "temperature", "humidity", "pressure"], ["sensor_id"]),
    "trades": (["ticker", "price", "volume", "price_change_pct"], ["ticker"]),
    "orders": (["category", "quantity", "unit_price", "discount_pct", "total_amount"], ["category"]),
    "logs": (["server_id", "endpoint", "status_code", "response_time_ms"], ["server_id", "endpoint"]),
    "posts": (["hashtags", "likes", "retweets", "is_bot"], ["hashtags", "is_bot"]),
}

# Columns profiled as their raw text rather than their parsed value.
RAW_PROFILED = {"posts": ["is_bot"]}


@dataclass
class JobResult:
    domain: str
    output: str
    records: int
    alert_count: int
    alerts: DataFrame
    reports: dict[str, list] = field(default_factory=dict)


def _extra_counters(domain: Domain) -> dict[str, Column]:
    """Counters a domain's baseline report adds to the one aggregation pass."""
    if domain.name == "logs":
        return {"error_count": F.count_if(holds(F.col("status_code") >= 400))}
    if domain.name == "posts":
        return {"bot_count": F.count_if(holds(F.col("is_bot"))),
                "viral_count": F.count_if(holds(F.col("likes") > 1000)),
                "retweets_mean": F.avg("retweets")}
    return {}


def run_domain_job(domain: Domain, raw: DataFrame, output: str, threshold: float = 3.0,
                   extra_reports: Callable[[DataFrame, DataFrame, int, float], dict[str, DataFrame]] | None = None) -> JobResult:
    """Profile, fit, score and write one domain's alerts; return counts and reports.

    The alert CSV replaces what ``output`` held before, as a rerun of the
    job should.
    """
    cols, text = PROFILE_COLUMNS[domain.name]
    counters = _extra_counters(domain)
    # Raw-text columns ride along in the same pass under their own names.
    raw_text = {c: f"_text_{c}" for c in RAW_PROFILED.get(domain.name, [])}
    typed = conform(raw, domain.spec, {n: c for c, n in raw_text.items()})
    profile_cols = [raw_text.get(c, c) for c in cols]
    profile_text = [raw_text.get(c, c) for c in text]
    wide = materialize(typed.agg(*profile_aggregates(profile_cols, profile_text),
                                 *baseline_aggregates(domain.metrics),
                                 *[c.alias(n) for n, c in counters.items()]))
    prof = profile_rows(wide, profile_cols, profile_text).withColumn(
        "column_name", F.regexp_replace("column_name", "^_text_", ""))
    reports = {"profile": report(f"{domain.name} profile", prof)}
    rates = [percent(c, "_rows").alias(c.replace("_count", "_pct")) for c in ("error_count", "bot_count")
             if c in counters]
    baseline_cols = [F.col(c) for c in stat_columns(domain.metrics) + list(counters)] + rates
    reports["baseline"] = report(f"{domain.name} baseline", wide.select(*baseline_cols))
    records = wide.select("_rows").first()[0]

    rows = stored(alerts(domain, typed, baseline=wide, threshold=threshold), f"{domain.name}-alerts")
    write_csv(rows, output)
    alert_count = rows.count()
    rate = 100.0 * alert_count / records if records else None
    log.info("%s: %d records, %d alerts (%s%%)", domain.name, records, alert_count, rate)
    reports["alert_rate"] = [{"records": records, "alerts": alert_count, "alert_pct": rate}]
    if extra_reports:
        for title, frame in extra_reports(typed, rows, records, threshold).items():
            reports[title] = report(f"{domain.name} {title}", frame)
    for title, frame in GROWING_REPORTS.get(domain.name, lambda _: {})(typed).items():
        reports[title] = write_report(f"{domain.name} {title}", frame, f"{output.rstrip('/')}_{title}")
    return JobResult(domain.name, output, records, alert_count, rows, reports)


def _with_rates(counts: DataFrame, records: int, total: str) -> DataFrame:
    """The counts of alert rows, with all records as ``total`` and each count's percentage of them."""
    rates = [percent(F.col(c), F.lit(records)).alias(c.rsplit("_", 1)[0] + "_pct") for c in counts.columns]
    return counts.select(F.lit(records).cast("long").alias(total), "*", *rates)


def _iot_reports(typed: DataFrame, rows: DataFrame, records: int, threshold: float) -> dict[str, DataFrame]:
    t, h = holds(F.col("temp_zscore") > threshold), holds(F.col("humid_zscore") > threshold)
    summary = rows.agg(F.count_if(t).alias("temp_alerts"), F.count_if(h).alias("humid_alerts"),
                       F.count(F.lit(1)).alias("total_alerts"))
    return {"summary": _with_rates(summary, records, "total"),
            "top_sensors": top_counts(rows, "sensor_id", "alerts", 5)}


def _trade_reports(typed: DataFrame, rows: DataFrame, records: int, threshold: float) -> dict[str, DataFrame]:
    order = desc_ties_asc("price_zscore", ["timestamp", "ticker", "price", "volume", "price_change_pct",
                                           "volume_zscore"])
    return {"top_moves": top_k(rows, order, 20)}


def _order_reports(typed: DataFrame, rows: DataFrame, records: int, threshold: float) -> dict[str, DataFrame]:
    cols = ["timestamp", "customer_id", "product", "quantity", "discount_pct", "total_amount",
            "qty_zscore", "disc_zscore", "amt_zscore"]
    ties = [c for c in cols if c != "qty_zscore"]
    return {"top_fraud": top_k(rows.select(*cols), desc_ties_asc("qty_zscore", ties), 20)}


def _order_growing_reports(typed: DataFrame) -> dict[str, DataFrame]:
    revenue = typed.groupBy("category").agg(F.sum("total_amount").alias("total_revenue"),
                                            F.count(F.lit(1)).alias("order_count"),
                                            F.avg("total_amount").alias("avg_order_value"))
    return {"category_revenue": revenue.orderBy(F.col("total_revenue").desc_nulls_last())}


def _log_reports(typed: DataFrame, rows: DataFrame, records: int, threshold: float) -> dict[str, DataFrame]:
    cols = ["timestamp", "server_id", "endpoint", "status_code", "response_time_ms", "rt_zscore"]
    critical = rows.where(holds(F.col("status_code") >= 400) | holds(F.col("rt_zscore") > 5)).select(*cols)
    return {"critical": top_k(critical, desc_ties_asc("rt_zscore", cols[:-1]), 10)}


def _post_reports(typed: DataFrame, rows: DataFrame, records: int, threshold: float) -> dict[str, DataFrame]:
    cols = ["timestamp", "user_id", "hashtags", "likes", "retweets", "likes_zscore"]
    viral = rows.where(F.col("likes_zscore") > threshold).select(*cols)
    tags = tag_totals(typed, "hashtags", "likes")
    return {"top_viral": top_k(viral, desc_ties_asc("likes_zscore", cols[:-1]), 10),
            "hashtags": top_k(tags, [F.col("total_engagement").desc_nulls_last(), F.col("hashtag")], 10)}


EXTRA_REPORTS = {"iot": _iot_reports, "trades": _trade_reports, "orders": _order_reports,
                 "logs": _log_reports, "posts": _post_reports}
# Reports with a row per value of a column: written beside the alerts instead of logged.
GROWING_REPORTS = {"orders": _order_growing_reports}


def alert_job(domain_name: str, raw: DataFrame, output: str, threshold: float = 3.0) -> JobResult:
    domain = DOMAINS[domain_name]
    return run_domain_job(domain, raw, output, threshold, EXTRA_REPORTS[domain_name])


def iot_sensor_alert_job(raw: DataFrame, output: str) -> JobResult:
    """Per-sensor job: each reading against its own sensor's guarded baseline.

    One grouped pass yields the per-sensor baseline and, combined, the
    profile of the whole table; a second pass scores and writes the alerts.
    """
    typed = IOT.conform(raw)
    measures = ["temperature", "humidity", "pressure"]
    groups = materialize(typed.groupBy("sensor_id").agg(*group_statistics(measures)))
    reports = {"profile": report("iot profile", profile_from_groups(groups, "sensor_id", measures))}
    records = groups.agg(F.sum("_rows")).first()[0] or 0
    baseline = groups.select("sensor_id", F.col("temperature_mean").alias("temp_mean"),
                             F.col("temperature_std").alias("temp_std"), F.col("humidity_mean").alias("humid_mean"),
                             F.col("humidity_std").alias("humid_std"), "_rows")
    scored = group_zscores(typed, IOT.metrics, ["sensor_id"], guard=True, baseline=baseline)
    t, h = holds(F.col("temp_zscore") > 3), holds(F.col("humid_zscore") > 3)
    rows = stored(scored.where(t | h).select(*IOT.alert_columns), "sensor-alerts")
    write_csv(rows, output)
    summary = rows.agg(F.count(F.lit(1)).alias("total_anomalies"), F.count_if(t).alias("temp_anomalies"),
                       F.count_if(h).alias("humid_anomalies"))
    reports["baseline"] = write_report("iot per-sensor baseline", baseline.drop("_rows"),
                                       f"{output.rstrip('/')}_baseline")
    reports["summary"] = report("iot per-sensor summary", _with_rates(summary, records, "total_readings"))
    reports["ranking"] = report("iot per-sensor ranking", top_counts(rows, "sensor_id", "anomaly_count", 5))
    return JobResult("iot", output, records, rows.count(), rows, reports)


def iot_guarded_alert_job(raw: DataFrame, output: str) -> JobResult:
    """Global job with guarded scores (0.0 for a zero deviation); alerts without location."""
    typed = IOT.conform(raw)
    wide = materialize(typed.agg(F.count(F.lit(1)).alias("_rows"), *baseline_aggregates(IOT.metrics)))
    records = wide.select("_rows").first()[0]
    scored = attach_baseline(typed, wide.select(*stat_columns(IOT.metrics))).withColumns(
        score_columns(IOT.metrics, guard=True))
    t, h = holds(F.col("temp_zscore") > 3), holds(F.col("humid_zscore") > 3)
    rows = stored(scored.where(t | h).select("timestamp", "sensor_id", "temperature", "humidity",
                                             "temp_zscore", "humid_zscore"), "guarded-alerts")
    write_csv(rows, output)
    summary = rows.agg(F.count_if(t).alias("temp_alerts"), F.count_if(h).alias("humid_alerts"),
                       F.count(F.lit(1)).alias("total_alerts"))
    summary = summary.select("*", *[percent(F.col(c), F.lit(records)).alias(c.replace("alerts", "pct"))
                                    for c in ("temp_alerts", "humid_alerts", "total_alerts")])
    reports = {"summary": report("iot guarded summary", summary),
               "top_sensors": report("iot guarded top sensors", top_counts(rows, "sensor_id", "alerts", 5))}
    return JobResult("iot", output, records, rows.count(), rows, reports)


def dashboard_job(raws: dict[str, DataFrame], table: str, output: str, threshold: float = 3.0) -> DataFrame:
    """Records and alerts per domain plus a total, saved as a catalog table and a CSV folder."""
    summary = materialize(domain_summary(raws, threshold))
    write_csv(summary, output, single_file=True)
    return save_table(summary, table)


def validate_job_parameters(domain: str, threshold) -> float:
    """Check a job request before any data is read."""
    if domain not in DOMAINS:
        raise ValueError(f"unknown domain {domain!r}; expected one of {', '.join(DOMAINS)}")
    try:
        t = float(threshold)
    except (TypeError, ValueError):
        raise ValueError(f"threshold must be a positive number, got {threshold!r}") from None
    if not math.isfinite(t) or t <= 0:
        raise ValueError(f"threshold must be a positive number, got {threshold!r}")
    return t


def alert_job_entry(spark: SparkSession, domain: str, input_path: str, output: str, threshold=3.0,
                    fmt: str = "parquet") -> DataFrame:
    """Run one domain's alert job on a raw table (Parquet or CSV export); one report row
    ``domain, threshold, records, alerts``."""
    t = validate_job_parameters(domain, threshold)
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unknown input format {fmt!r}; expected parquet or csv")
    raw = read_raw(spark, input_path, fmt)
    result = alert_job(domain, raw, output, t)
    return spark.createDataFrame([(domain, t, result.records, result.alert_count)],
                                 "domain string, threshold double, records bigint, alerts bigint")


# Entry points over a data folder. Each call writes to a fresh folder under
# the session's warehouse folder, so no earlier output is ever replaced here.

def _fresh(spark: SparkSession, name: str) -> str:
    return work_dir(spark, f"{name}/{uuid.uuid4().hex}")


def _job(domain: str, spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, DOMAINS[domain].table)
    return alert_job(domain, raw, _fresh(spark, f"{domain}_alerts")).alerts


def run_iot_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    return _job("iot", spark, folder)


def run_trade_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    return _job("trades", spark, folder)


def run_order_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    return _job("orders", spark, folder)


def run_log_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    return _job("logs", spark, folder)


def run_post_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return _job("posts", spark, folder)


def run_iot_sensor_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, IOT.table)
    return iot_sensor_alert_job(raw, _fresh(spark, "iot_sensor_alerts")).alerts


def run_iot_guarded_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, IOT.table)
    return iot_guarded_alert_job(raw, _fresh(spark, "iot_guarded_alerts")).alerts


def run_domain_dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard_job(raw_tables(spark, folder), "domain_dashboard", _fresh(spark, "domain_dashboard"))


def run_alert_job_entry(spark: SparkSession, folder: str) -> DataFrame:
    return alert_job_entry(spark, "iot", table_path(folder, IOT.table), _fresh(spark, "alert_job_entry"), 3.0)
