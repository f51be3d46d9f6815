"""Queries across the five domains: rule rates, one alert feed, dashboards.

Each domain is scored with its own baseline and rules (see ``domains``);
the per-domain results are reduced first (counts, per-hour or per-entity
aggregates) and only then unioned, so the union carries small partial
results rather than rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.functions.scores import percent
from zwatch.operators.combine import union_all
from zwatch.functions.time import hour_start
from zwatch.operators.ranking import top_k
from zwatch.operators.store import keep_max, merge_into_table
from zwatch.plans import sql
from zwatch.plans.domains import DOMAINS, Domain, alerts, flagged
from zwatch.sources.io import save_table
from zwatch.sources.tables import read_table

ALERT_TABLES = {"iot": "iot_alerts", "trades": "trade_alerts", "orders": "order_alerts",
                "logs": "log_alerts", "posts": "post_alerts"}


def raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, d.table) for name, d in DOMAINS.items()}


def _typed(domain: Domain, raws: dict[str, DataFrame]) -> DataFrame:
    return domain.conform(raws[domain.name])


def rule_hit_rates(raws: dict[str, DataFrame], threshold: float = 3.0) -> DataFrame:
    """Rows matched by every rule of every domain, and by any rule, in one pass per domain."""
    parts = []
    for domain in DOMAINS.values():
        rows = flagged(domain, _typed(domain, raws), threshold=threshold)
        names = [r.name for r in domain.rules]
        counts = rows.agg(F.count(F.lit(1)).alias("rows"),
                          *[F.count_if(f"_hit_{n}").alias(n) for n in names],
                          F.count_if("_alert").alias("any"))
        entries = [F.struct(F.lit(n).alias("rule"), F.col(n).alias("matches")) for n in [*names, "any"]]
        parts.append(counts.select(F.lit(domain.name).alias("domain"), "rows", F.inline(F.array(*entries))))
    out = union_all(parts)
    return out.select("domain", "rule", "rows", "matches", percent("matches", "rows").alias("match_pct"))


def _feed(domain: Domain, typed: DataFrame, threshold: float) -> DataFrame:
    rows = flagged(domain, typed, threshold=threshold).where("_alert")
    fired = F.array_compact(F.array(*[
        F.when(F.col(f"_hit_{r.name}"), F.struct(
            F.lit(r.name).alias("rule"),
            (F.col(r.score).cast("double") if r.score else F.lit(None).cast("double")).alias("score")))
        for r in domain.rules
    ]))
    return rows.select(F.lit(domain.name).alias("domain"), "timestamp",
                       F.col(domain.entity).alias("entity"), F.inline(fired))


def unified_alerts(raws: dict[str, DataFrame], threshold: float = 3.0) -> DataFrame:
    """One feed row per alert row and rule that fired: ``domain, timestamp, entity, rule, score``."""
    parts = [_feed(d, _typed(d, raws), threshold) for d in DOMAINS.values()]
    out = union_all(parts)
    return out


def _domain_alerts(raws: dict[str, DataFrame], threshold: float) -> list[tuple[Domain, DataFrame]]:
    return [(d, flagged(d, _typed(d, raws), threshold=threshold).where("_alert")) for d in DOMAINS.values()]


def domain_alert_timeline(raws: dict[str, DataFrame], threshold: float = 3.0) -> DataFrame:
    """Alert rows per domain and wall-clock hour (NULL times in one NULL hour)."""
    parts = [rows.groupBy(hour_start("timestamp").alias("hour_start")).agg(F.count(F.lit(1)).alias("alerts"))
             .select(F.lit(d.name).alias("domain"), "hour_start", "alerts")
             for d, rows in _domain_alerts(raws, threshold)]
    out = union_all(parts)
    return out


def entity_alert_ranking(raws: dict[str, DataFrame], k: int = 10, threshold: float = 3.0) -> DataFrame:
    """The ``k`` entities with the most alert rows across all domains."""
    parts = [rows.groupBy(F.col(d.entity).alias("entity")).agg(F.count(F.lit(1)).alias("alerts"))
             .select(F.lit(d.name).alias("domain"), "entity", "alerts")
             for d, rows in _domain_alerts(raws, threshold)]
    out = union_all(parts)
    order = [F.col("alerts").desc(), F.col("domain").asc(), F.col("entity").asc_nulls_last()]
    return top_k(out, order, k)


def domain_summary(raws: dict[str, DataFrame], threshold: float = 3.0) -> DataFrame:
    """Records and alerts per domain plus a total row (domain NULL)."""
    parts = []
    for domain in DOMAINS.values():
        rows = flagged(domain, _typed(domain, raws), threshold=threshold)
        parts.append(rows.agg(F.count(F.lit(1)).alias("records"), F.count_if("_alert").alias("alerts"))
                     .select(F.lit(domain.name).alias("domain"), "records", "alerts"))
    per_domain = union_all(parts)
    # Five rows: the total is a rollup over them.
    summary = per_domain.rollup("domain").agg(F.sum("records").alias("records"), F.sum("alerts").alias("alerts"))
    return summary.select("domain", F.col("records").cast("long").alias("records"),
                          F.col("alerts").cast("long").alias("alerts"),
                          percent("alerts", "records").alias("alert_pct"))


def hourly_means(df: DataFrame, measure: str) -> DataFrame:
    timed = df.where(F.col("timestamp").isNotNull() & F.col(measure).isNotNull())
    return timed.groupBy(hour_start("timestamp").alias("hour")).agg(F.avg(measure).alias("mean"))


def cross_domain_correlation(readings_raw: DataFrame, trades_raw: DataFrame) -> DataFrame:
    """Pearson correlation of hourly mean temperature and hourly mean price change.

    Both sides are reduced to one row per hour before the join. Computed as
    covariance over the product of deviations so that a constant side gives
    NULL rather than a division error; rounding is clamped to [-1, 1].
    """
    a = hourly_means(DOMAINS["iot"].conform(readings_raw), "temperature").withColumnRenamed("mean", "a")
    b = hourly_means(DOMAINS["trades"].conform(trades_raw), "price_change_pct").withColumnRenamed("mean", "b")
    both = a.join(b, "hour")
    stats = both.agg(
        F.count(F.lit(1)).alias("buckets"),
        F.covar_samp("a", "b").alias("_cov"),
        F.stddev_samp("a").alias("_sa"),
        F.stddev_samp("b").alias("_sb"),
        F.max(F.abs("a")).alias("_ma"),
        F.max(F.abs("b")).alias("_mb"),
    )
    # Means of a constant differ in their last bits, which is no variation.
    varies = [F.col(f"_s{x}") > 1e-12 * F.col(f"_m{x}") for x in "ab"]
    r = F.when((F.col("buckets") >= 2) & varies[0] & varies[1],
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_cov") / (F.col("_sa") * F.col("_sb")))))
    return stats.select(F.lit("temperature").alias("metric_a"), F.lit("price_change_pct").alias("metric_b"),
                        "buckets", r.alias("correlation"))


def domain_baselines(raws: dict[str, DataFrame]) -> DataFrame:
    """``domain, metric, n, mean, stddev`` for every saved metric of the given domains (one pass each)."""
    parts = []
    for domain in [d for name, d in DOMAINS.items() if name in raws]:
        typed = _typed(domain, raws)
        aggs = []
        for i, m in enumerate(domain.saved_metrics):
            v = F.col(m).cast("double")
            aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}")]
        entries = [F.struct(F.lit(m).alias("metric"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("mean"),
                            F.col(f"s{i}").alias("stddev")) for i, m in enumerate(domain.saved_metrics)]
        parts.append(typed.agg(*aggs).select(F.lit(domain.name).alias("domain"), F.inline(F.array(*entries))))
    out = union_all(parts)
    return out


def save_baselines(raws: dict[str, DataFrame], table: str) -> DataFrame:
    """Fit and save every domain's baseline as a catalog table; returns the saved rows."""
    return save_table(domain_baselines(raws), table)


def save_alert_tables(raws: dict[str, DataFrame], threshold: float = 3.0) -> DataFrame:
    """Save each domain's alert rows as a catalog table and count them back by name."""
    counts = []
    for name, domain in DOMAINS.items():
        table = ALERT_TABLES[name]
        saved = save_table(alerts(domain, _typed(domain, raws), threshold=threshold), table)
        counts.append(saved.sparkSession.table(table).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(table).alias("table_name"), "row_count"))
    out = union_all(counts)
    return out


STORE_KEY = ["domain", "entity", "timestamp", "rule"]


def merge_alert_store(raws: dict[str, DataFrame], table: str, threshold: float = 3.0) -> DataFrame:
    """Merge the unified feed into a keyed alert store; rerunning changes nothing."""
    spark = next(iter(raws.values())).sparkSession
    feed = unified_alerts(raws, threshold).select("domain", "timestamp", "entity", "rule", "score")
    return merge_into_table(spark, table, feed, STORE_KEY, keep_max("score"))


# Reference SQL (DuckDB dialect).

RULE_HIT_RATES_SQL = f"""with
ri as ({sql.READINGS_TYPED}),
bi as (select avg(temperature) tm, stddev_samp(temperature) tsd, avg(humidity) hm, stddev_samp(humidity) hsd from ri),
si as (select coalesce({sql.zs('temperature', 'tm', 'tsd')} > 3, false) a, coalesce({sql.zs('humidity', 'hm', 'hsd')} > 3, false) b
       from ri, bi),
rt as ({sql.TRADES_TYPED}),
bt as (select avg(price_change_pct) pm, stddev_samp(price_change_pct) psd, avg(volume) vm, stddev_samp(volume) vsd from rt),
st as (select coalesce({sql.zs('price_change_pct', 'pm', 'psd')} > 3, false) a, coalesce({sql.zs('volume', 'vm', 'vsd')} > 3, false) b
       from rt, bt),
ro as ({sql.ORDERS_TYPED}),
bo as (select avg(quantity) qm, stddev_samp(quantity) qsd, avg(discount_pct) dm, stddev_samp(discount_pct) dsd,
              avg(total_amount) am, stddev_samp(total_amount) asd from ro),
so as (select coalesce({sql.zs('quantity', 'qm', 'qsd')} > 3, false) a, coalesce({sql.zs('discount_pct', 'dm', 'dsd')} > 3, false) b,
              coalesce({sql.zs('total_amount', 'am', 'asd')} > 3, false) c from ro, bo),
rl as ({sql.LOGS_TYPED}),
bl as (select avg(response_time_ms) rm, stddev_samp(response_time_ms) rsd, avg(bytes_sent) bm, stddev_samp(bytes_sent) bsd from rl),
sl as (select coalesce({sql.zs('response_time_ms', 'rm', 'rsd')} > 3, false) a, coalesce(status_code >= 400, false) b,
              coalesce({sql.zs('bytes_sent', 'bm', 'bsd')} > 3, false) c from rl, bl),
rp as ({sql.POSTS_TYPED}),
bp as (select avg(likes) lm, stddev_samp(likes) lsd from rp),
sp as (select coalesce({sql.zs('likes', 'lm', 'lsd')} > 3, false) a, coalesce(is_bot, false) b,
              coalesce(case when follower_count + 1 <> 0 then (0.7 * likes + 0.3 * retweets) / (follower_count + 1) end
                       > 2 * lm, false) c from rp, bp),
counts as (
  select 'iot' domain, 'temp_zscore' rule, count(*) rows, count(*) filter (where a) matches from si
  union all select 'iot', 'humid_zscore', count(*), count(*) filter (where b) from si
  union all select 'iot', 'any', count(*), count(*) filter (where a or b) from si
  union all select 'trades', 'price_zscore', count(*), count(*) filter (where a) from st
  union all select 'trades', 'volume_zscore', count(*), count(*) filter (where b) from st
  union all select 'trades', 'any', count(*), count(*) filter (where a or b) from st
  union all select 'orders', 'qty_zscore', count(*), count(*) filter (where a) from so
  union all select 'orders', 'disc_zscore', count(*), count(*) filter (where b) from so
  union all select 'orders', 'amt_zscore', count(*), count(*) filter (where c) from so
  union all select 'orders', 'any', count(*), count(*) filter (where a or b or c) from so
  union all select 'logs', 'rt_zscore', count(*), count(*) filter (where a) from sl
  union all select 'logs', 'status_error', count(*), count(*) filter (where b) from sl
  union all select 'logs', 'bytes_zscore', count(*), count(*) filter (where c) from sl
  union all select 'logs', 'any', count(*), count(*) filter (where a or b or c) from sl
  union all select 'posts', 'likes_zscore', count(*), count(*) filter (where a) from sp
  union all select 'posts', 'bot', count(*), count(*) filter (where b) from sp
  union all select 'posts', 'engagement', count(*), count(*) filter (where c) from sp
  union all select 'posts', 'any', count(*), count(*) filter (where a or b or c) from sp)
select domain, rule, rows, matches, case when rows > 0 then 100.0 * matches / rows end match_pct from counts"""

CROSS_DOMAIN_CORRELATION_SQL = f"""with
ri as ({sql.READINGS_TYPED}), rt as ({sql.TRADES_TYPED}),
a as (select date_trunc('hour', "timestamp") h, avg(temperature) a from ri
      where "timestamp" is not null and temperature is not null group by 1),
b as (select date_trunc('hour', "timestamp") h, avg(price_change_pct) b from rt
      where "timestamp" is not null and price_change_pct is not null group by 1),
j as (select a, b from a join b using (h))
select 'temperature' metric_a, 'price_change_pct' metric_b, count(*) buckets,
  case when count(*) >= 2 and stddev_samp(a) > 0 and stddev_samp(b) > 0 then corr(a, b) end correlation from j"""


def run_rule_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    return rule_hit_rates(raw_tables(spark, folder))


def run_unified_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return unified_alerts(raw_tables(spark, folder))


def run_domain_alert_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return domain_alert_timeline(raw_tables(spark, folder))


def run_entity_alert_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return entity_alert_ranking(raw_tables(spark, folder))


def run_cross_domain_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return cross_domain_correlation(*(read_table(spark, folder, DOMAINS[d].table) for d in ("iot", "trades")))


def run_baseline_save(spark: SparkSession, folder: str) -> DataFrame:
    return save_baselines(raw_tables(spark, folder), "domain_baselines")


def run_alerts_catalog_write(spark: SparkSession, folder: str) -> DataFrame:
    return save_alert_tables(raw_tables(spark, folder))


def run_alert_store_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into a fresh store table (a new name per call) and return its rows."""
    table = "alert_store_" + uuid.uuid4().hex[:12]
    return merge_alert_store(raw_tables(spark, folder), table)
