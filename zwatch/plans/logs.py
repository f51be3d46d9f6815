"""Web server logs: slow, failed or oversized requests, endpoints and incidents.

A request alerts when its latency or size lies more than three deviations
from the mean of all requests, or when its status is 400 or above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.functions.scores import percent
from zwatch.functions.time import bucket_start
from zwatch.operators.baseline import group_zscores
from zwatch.operators.profile import profile
from zwatch.operators.ranking import desc_ties_asc, top_k
from zwatch.operators.rules import holds
from zwatch.plans import sql
from zwatch.plans.domains import LOGS, alerts, score
from zwatch.session import materialize
from zwatch.sources.conform import LOGS_SPEC, cast_failures, conform
from zwatch.sources.report import report
from zwatch.sources.tables import LOGS as LOGS_TABLE
from zwatch.sources.tables import read_table

INCIDENT_MINUTES = 5


def logs(raw: DataFrame) -> DataFrame:
    return conform(raw, LOGS_SPEC)


def log_profile(raw: DataFrame) -> DataFrame:
    cols = ["server_id", "endpoint", "status_code", "response_time_ms"]
    return profile(logs(raw), cols, text_columns=["server_id", "endpoint"])


def is_error() -> F.Column:
    return holds(F.col("status_code") >= 400)


def is_server_error() -> F.Column:
    return holds(F.col("status_code").between(500, 599))


def log_baseline(raw: DataFrame) -> DataFrame:
    typed = logs(raw)
    c = typed.agg(
        F.avg("response_time_ms").alias("rt_mean"),
        F.stddev_samp("response_time_ms").alias("rt_std"),
        F.avg("bytes_sent").alias("bytes_mean"),
        F.stddev_samp("bytes_sent").alias("bytes_std"),
        F.count_if(is_error()).alias("error_count"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return c.withColumn("error_pct", percent("error_count", "_rows")).drop("_rows")


def log_alerts(raw: DataFrame, threshold: float = 3.0) -> DataFrame:
    return alerts(LOGS, logs(raw), threshold=threshold)


def log_critical(raw: DataFrame, k: int = 10, latency_threshold: float = 5.0) -> DataFrame:
    """The slowest alerts among failed requests or latency beyond five deviations."""
    rows = log_alerts(raw).where(is_error() | holds(F.col("rt_zscore") > latency_threshold))
    cols = ["timestamp", "server_id", "endpoint", "status_code", "response_time_ms", "rt_zscore"]
    return top_k(rows.select(*cols), desc_ties_asc("rt_zscore", cols[:-1]), k)


def log_endpoint_errors(raw: DataFrame) -> DataFrame:
    """Requests, errors and worst latency score per endpoint path (query string removed)."""
    scored = score(LOGS, logs(raw)).withColumn("path", F.substring_index("endpoint", "?", 1))
    per_path = scored.groupBy("path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_error()).alias("errors"),
        F.count_if(is_server_error()).alias("server_errors"),
        F.max("rt_zscore").alias("max_rt_zscore"),
    )
    return per_path.select("path", "requests", "errors", percent("errors", "requests").alias("error_pct"),
                           "server_errors", "max_rt_zscore")


def incident_counts(scored: DataFrame, minutes: int = INCIDENT_MINUTES) -> DataFrame:
    """Requests, 404s, 5xx and latency alerts per server and clock bucket."""
    timed = scored.where(F.col("timestamp").isNotNull()).withColumn(
        "bucket_start", bucket_start("timestamp", minutes))
    return timed.groupBy("server_id", "bucket_start").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(holds(F.col("status_code") == 404)).alias("not_found"),
        F.count_if(is_server_error()).alias("server_errors"),
        F.count_if(holds(F.col("rt_zscore") > 3)).alias("latency_alerts"),
    )


def log_incidents(raw: DataFrame, minutes: int = INCIDENT_MINUTES) -> DataFrame:
    """Incident buckets with a per-server error-spike score.

    The latency baseline covers every request (also those without a valid
    time). The bucket table is materialized once; its per-server baseline is
    fitted and attached from it.
    """
    buckets = materialize(incident_counts(score(LOGS, logs(raw)), minutes))
    spiked = group_zscores(buckets, {"spike": "server_errors"}, ["server_id"], guard=True)
    return spiked.select("server_id", "bucket_start", "requests", "not_found", "server_errors",
                         "latency_alerts", "spike_zscore")


# Reference SQL (DuckDB dialect) over the raw tables.

_BASE = f"""with r as ({sql.LOGS_TYPED}),
b as (select avg(response_time_ms) rm, stddev_samp(response_time_ms) rsd, avg(bytes_sent) bm,
             stddev_samp(bytes_sent) bsd from r),
s as (select r.*, {sql.zs('response_time_ms', 'rm', 'rsd')} rt_zscore, {sql.zs('bytes_sent', 'bm', 'bsd')} bytes_zscore
      from r, b)"""

LOG_ALERTS_SQL = _BASE + """
select * from s where rt_zscore > 3 or status_code >= 400 or bytes_zscore > 3"""

LOG_BASELINE_SQL = f"""with r as ({sql.LOGS_TYPED})
select avg(response_time_ms) rt_mean, stddev_samp(response_time_ms) rt_std, avg(bytes_sent) bytes_mean,
  stddev_samp(bytes_sent) bytes_std, count(*) filter (where status_code >= 400) error_count,
  case when count(*) > 0 then 100.0 * count(*) filter (where status_code >= 400) / count(*) end error_pct from r"""

LOG_CRITICAL_SQL = _BASE + """
select "timestamp", server_id, endpoint, status_code, response_time_ms, rt_zscore from s
where (rt_zscore > 3 or status_code >= 400 or bytes_zscore > 3) and (status_code >= 400 or rt_zscore > 5)
order by rt_zscore desc nulls last, "timestamp" nulls last, server_id nulls last, endpoint nulls last,
  status_code nulls last, response_time_ms nulls last limit 10"""

LOG_ENDPOINT_ERRORS_SQL = _BASE + """
select split_part(endpoint, '?', 1) path, count(*) requests, count(*) filter (where status_code >= 400) errors,
  100.0 * count(*) filter (where status_code >= 400) / count(*) error_pct,
  count(*) filter (where status_code between 500 and 599) server_errors, max(rt_zscore) max_rt_zscore
from s group by 1"""

LOG_INCIDENTS_SQL = _BASE + """,
k as (select server_id, time_bucket(interval 5 minute, "timestamp") bucket_start, count(*) requests,
        count(*) filter (where status_code = 404) not_found,
        count(*) filter (where status_code between 500 and 599) server_errors,
        count(*) filter (where rt_zscore > 3) latency_alerts
      from s where "timestamp" is not null group by 1, 2),
g as (select server_id gid, avg(server_errors) m, stddev_samp(server_errors) sd from k group by 1)
select server_id, bucket_start, requests, not_found, server_errors, latency_alerts,
  case when sd > 0 then abs(server_errors - m) / sd else 0.0 end spike_zscore
from k join g on k.server_id is not distinct from g.gid"""

LOGS_CONFORM_SQL = sql.LOGS_TYPED


LOG_PROFILE_SQL = sql.profile_sql(sql.LOGS_TYPED, ["server_id", "endpoint", "status_code", "response_time_ms"], ["server_id", "endpoint"])


# Entry points over a data folder: read the raw table and run the query.

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOGS_TABLE)


def run_logs_conform(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    report("server_logs cast failures", cast_failures(raw, LOGS_SPEC))
    return logs(raw)


def run_log_profile(spark: SparkSession, folder: str) -> DataFrame:
    return log_profile(_raw(spark, folder))


def run_log_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return log_baseline(_raw(spark, folder))


def run_log_critical(spark: SparkSession, folder: str) -> DataFrame:
    return log_critical(_raw(spark, folder))


def run_log_endpoint_errors(spark: SparkSession, folder: str) -> DataFrame:
    return log_endpoint_errors(_raw(spark, folder))


def run_log_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return log_incidents(_raw(spark, folder))
