"""Stock trades: percentage-change and volume alerts, per market and per ticker.

The global baseline covers all tickers; ``trade_ticker_alerts`` scores each
ticker against its own history instead. Trades arrive with redeliveries and
later corrections; alert queries count rows as delivered, while
``trade_latest`` resolves each trade to its current version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zwatch.functions.scores import signed_zscore
from zwatch.functions.time import as_event_time, bucket_start
from zwatch.operators.baseline import fit_baseline, group_zscores
from zwatch.operators.dedup import latest_by_key
from zwatch.operators.profile import profile
from zwatch.operators.store import keep_latest, merge_into_table
from zwatch.operators.quantiles import exact_quartiles
from zwatch.operators.ranking import desc_ties_asc, top_k
from zwatch.plans import sql
from zwatch.plans.domains import TRADES, alerts, score
from zwatch.sources.conform import TRADES_SPEC, cast_failures, conform
from zwatch.sources.io import save_table
from zwatch.sources.report import report
from zwatch.sources.staging import broadcast_if_small, stored
from zwatch.sources.tables import TRADES as TRADES_TABLE
from zwatch.sources.tables import read_table

MEASURES = ["price", "volume", "price_change_pct"]


def trades(raw: DataFrame) -> DataFrame:
    return conform(raw, TRADES_SPEC)


def trade_profile(raw: DataFrame) -> DataFrame:
    return profile(trades(raw), ["ticker", *MEASURES], text_columns=["ticker"])


def trade_quartiles(raw: DataFrame) -> DataFrame:
    return exact_quartiles(trades(raw), MEASURES)


def trade_baseline(raw: DataFrame) -> DataFrame:
    return fit_baseline(trades(raw), TRADES.metrics)


def trade_alerts(raw: DataFrame, threshold: float = 3.0) -> DataFrame:
    return alerts(TRADES, trades(raw), threshold=threshold)


def trade_top_moves(raw: DataFrame, k: int = 20) -> DataFrame:
    order = desc_ties_asc("price_zscore", ["timestamp", "ticker", "price", "volume", "price_change_pct", "volume_zscore"])
    return top_k(trade_alerts(raw), order, k)


def trade_ticker_alerts(raw: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Each trade scored against its own ticker's baseline (exact ticker text)."""
    scored = group_zscores(trades(raw), TRADES.metrics, ["ticker"], guard=True)
    hit = (F.col("price_zscore") > threshold) | (F.col("volume_zscore") > threshold)
    return scored.where(hit).select(*TRADES.alert_columns)


def trade_patterns(raw: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Alerts labelled crash or pump from the signed change score, else volume spike."""
    scored = score(TRADES, trades(raw))
    change = signed_zscore("price_change_pct", "price_mean", "price_std")
    labelled = scored.where(TRADES.alert_test(threshold)).withColumn("change_score", change)
    pattern = (
        F.when(F.col("change_score") < -threshold, F.lit("crash"))
        .when(F.col("change_score") > threshold, F.lit("pump"))
        .otherwise(F.lit("volume_spike"))
    )
    return labelled.select("timestamp", "ticker", "price_change_pct", "volume", "change_score", "volume_zscore",
                           pattern.alias("pattern"))


def trade_latest(raw: DataFrame) -> DataFrame:
    """Current version of every trade: the row with the latest ``received_at``."""
    return latest_by_key(raw, ["trade_id"], "received_at")


# Reference SQL (DuckDB dialect) over the raw tables.

_BASE = f"""with r as ({sql.TRADES_TYPED}),
b as (select avg(price_change_pct) pm, stddev_samp(price_change_pct) psd, avg(volume) vm, stddev_samp(volume) vsd from r),
s as (select r.*, {sql.zs('price_change_pct', 'pm', 'psd')} price_zscore, {sql.zs('volume', 'vm', 'vsd')} volume_zscore,
             case when psd > 0 then (price_change_pct - pm) / psd end change_score from r, b)"""

TRADE_ALERTS_SQL = _BASE + """
select "timestamp", ticker, price, volume, price_change_pct, price_zscore, volume_zscore
from s where price_zscore > 3 or volume_zscore > 3"""

TRADE_BASELINE_SQL = f"""with r as ({sql.TRADES_TYPED})
select avg(price_change_pct) price_mean, stddev_samp(price_change_pct) price_std,
       avg(volume) volume_mean, stddev_samp(volume) volume_std from r"""

TRADE_TOP_MOVES_SQL = TRADE_ALERTS_SQL + """
order by price_zscore desc nulls last, "timestamp" asc nulls last, ticker asc nulls last, price asc nulls last,
  volume asc nulls last, price_change_pct asc nulls last, volume_zscore asc nulls last limit 20"""

TRADE_PATTERNS_SQL = _BASE + """
select "timestamp", ticker, price_change_pct, volume, change_score, volume_zscore,
  case when change_score < -3 then 'crash' when change_score > 3 then 'pump' else 'volume_spike' end pattern
from s where price_zscore > 3 or volume_zscore > 3"""

TRADE_TICKER_ALERTS_SQL = f"""with r as ({sql.TRADES_TYPED}),
b as (select ticker bt, avg(price_change_pct) pm, stddev_samp(price_change_pct) psd,
             avg(volume) vm, stddev_samp(volume) vsd from r group by ticker),
s as (select r.*,
  case when price_change_pct is null then null when psd > 0 then abs(price_change_pct - pm) / psd else 0.0 end price_zscore,
  case when volume is null then null when vsd > 0 then abs(volume - vm) / vsd else 0.0 end volume_zscore
  from r left join b on r.ticker is not distinct from b.bt)
select "timestamp", ticker, price, volume, price_change_pct, price_zscore, volume_zscore
from s where price_zscore > 3 or volume_zscore > 3"""

TRADE_LATEST_SQL = """select trade_id, "timestamp", ticker, price, volume, price_change_pct, received_at from (
  select *, row_number() over (partition by trade_id order by received_at desc) rn from trades) where rn = 1"""

TRADES_CONFORM_SQL = sql.TRADES_TYPED


TRADE_PROFILE_SQL = sql.profile_sql(sql.TRADES_TYPED, ["ticker", "price", "volume", "price_change_pct"], ["ticker"])

TRADE_QUARTILES_SQL = sql.quartiles_sql(sql.TRADES_TYPED, MEASURES)


# Entry points over a data folder: read the raw table and run the query.

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRADES_TABLE)


def run_trades_conform(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    report("trades cast failures", cast_failures(raw, TRADES_SPEC))
    return trades(raw)


def run_trade_profile(spark: SparkSession, folder: str) -> DataFrame:
    return trade_profile(_raw(spark, folder))


def run_trade_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return trade_quartiles(_raw(spark, folder))


def run_trade_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return trade_baseline(_raw(spark, folder))


def run_trade_top_moves(spark: SparkSession, folder: str) -> DataFrame:
    return trade_top_moves(_raw(spark, folder))


def run_trade_ticker_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return trade_ticker_alerts(_raw(spark, folder))


def run_trade_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return trade_patterns(_raw(spark, folder))


def upsert_latest_trades(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Merge trades into a table keyed by ``trade_id``, keeping the latest version of each."""
    return merge_into_table(spark, table, raw, ["trade_id"], keep_latest("received_at"))


def run_trade_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the trades into a fresh keyed table and return its rows."""
    return upsert_latest_trades(spark, _raw(spark, folder), "trades_latest_" + uuid.uuid4().hex[:12])


def trade_corrections(raw: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Trades delivered in more than one version: first against latest version.

    Versions are distinct arrival times of a trade (redelivered copies are
    one version). Both versions are scored as the trades job scores them
    (one baseline over all delivered rows), so the report shows whether a
    correction changed the alert decision. A first aggregation of ids and
    arrival times finds the few corrected trades; only their rows are compared.
    """
    corrected = stored(raw.groupBy("trade_id").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
                       .where("first < last").select("trade_id"), "corrected-trades")
    scored = score(TRADES, trades(raw)).withColumn("_alert", TRADES.alert_test(threshold))
    version = F.struct("price", "price_change_pct", "volume", "_alert")
    per_trade = scored.join(broadcast_if_small(corrected), "trade_id", "left_semi").groupBy("trade_id").agg(
        F.count_distinct("received_at").alias("versions"),
        F.min_by(version, "received_at").alias("_first"),
        F.max_by(version, "received_at").alias("_latest"),
    )
    return per_trade.select(
        "trade_id", "versions",
        F.col("_first.price").alias("first_price"), F.col("_latest.price").alias("latest_price"),
        (F.col("_latest.price") - F.col("_first.price")).alias("price_change"),
        F.col("_first._alert").alias("first_alert"), F.col("_latest._alert").alias("latest_alert"),
        (F.col("_first._alert") != F.col("_latest._alert")).alias("alert_changed"),
    )


def run_trade_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return trade_corrections(_raw(spark, folder))


def trade_bars(raw: DataFrame, minutes: int = 5) -> DataFrame:
    """Price bars per ticker on the current version of every trade.

    ``max_fall_pct`` is the deepest fall from a price of the bar to a later one.
    Trades without a time or a positive price are left out.
    """
    priced = trades(trade_latest(raw)).where(F.col("timestamp").isNotNull() & (F.col("price") > 0)).withColumn(
        "bar_start", bucket_start("timestamp", minutes))
    order = F.struct("timestamp", "trade_id")
    so_far = F.max("price").over(Window.partitionBy("ticker", "bar_start").orderBy("timestamp", "trade_id"))
    weighted = F.sum(F.col("price") * F.col("volume"))
    return priced.withColumn("fall", 100 * (so_far - F.col("price")) / so_far).groupBy("ticker", "bar_start").agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.count(F.lit(1)).alias("trades"), F.sum("volume").alias("volume"),
        F.try_divide(weighted, F.sum("volume")).alias("vwap"), F.max("fall").alias("max_fall_pct"))


TRADE_BARS_SQL = f"""with r as ({sql.TRADES_TYPED}),
t as (select * exclude (rn), time_bucket(interval 5 minutes, "timestamp") bar_start from (
        select *, row_number() over (partition by trade_id order by received_at desc) rn from r)
      where rn = 1 and "timestamp" is not null and price > 0),
f as (select *, max(price) over (partition by ticker, bar_start order by "timestamp", trade_id) top from t)
select ticker, bar_start, arg_min(price, ("timestamp", trade_id)) open, max(price) high, min(price) low,
  arg_max(price, ("timestamp", trade_id)) "close", count(*) trades, sum(volume)::bigint volume,
  case when sum(volume) <> 0 then sum(price * volume) / sum(volume) end vwap, max(100 * (top - price) / top) max_fall_pct
from f group by 1, 2"""


def flash_crashes(raw: DataFrame, minutes: int = 30, fall_pct: float = 10.0, recovered_pct: float = 50.0) -> DataFrame:
    """Trades at the bottom of a sharp fall that was soon made up for.

    A crash is lower than every price of the ``minutes`` before it and no higher
    than any of those after it. Prices are reduced to the extremes of each second
    before the look around, and each second is laid into all hours that it can
    be seen from, so a busy ticker spreads over as many tasks as it has hours.
    """
    reach = 60 * minutes
    priced = trades(trade_latest(raw)).where(F.col("timestamp").isNotNull() & (F.col("price") > 0)).select(
        "trade_id", "ticker", "timestamp", "price", F.unix_seconds(as_event_time("timestamp")).alias("_second"))
    hour = F.floor(F.col("_second") / 3600)
    seen_from = F.array_distinct(F.array(*[F.floor((F.col("_second") + s) / 3600) for s in (-reach, 0, reach)]))
    seconds = priced.groupBy("ticker", "_second").agg(F.max("price").alias("_high"), F.min("price").alias("_low")).select(
        "*", F.explode(seen_from).alias("_hour"))
    in_hour = Window.partitionBy("ticker", "_hour").orderBy("_second")
    in_second = Window.partitionBy("ticker", "_hour", "_second").orderBy("trade_id")
    frames = {"before": (in_hour.rangeBetween(-reach, -1), in_second.rowsBetween(Window.unboundedPreceding, -1)),
              "after": (in_hour.rangeBetween(1, reach), in_second.rowsBetween(1, Window.unboundedFollowing))}
    around = seconds.select("ticker", "_second", "_hour", *[
        f(c).over(frames[side][0]).alias(f"{c}_{side}") for side in frames for f, c in ((F.max, "_high"), (F.min, "_low"))])
    seen = priced.withColumn("_hour", hour).join(around, ["ticker", "_hour", "_second"]).withColumns({
        f"{name}_{side}": pick(f"{name}_{side}", f("price").over(frames[side][1]))
        for side in frames for name, pick, f in (("_high", F.greatest, F.max), ("_low", F.least, F.min))})
    drop = F.col("_high_before") - F.col("price")
    fall, recovered = 100 * drop / F.col("_high_before"), 100 * (F.col("_high_after") - F.col("price")) / drop
    lowest = (F.col("_low_before") > F.col("price")) & (F.col("_low_after") >= F.col("price"))
    return seen.where(lowest).select(
        "trade_id", "ticker", F.col("timestamp").alias("low_at"), F.col("_high_before").alias("high_before"),
        F.col("price").alias("low"), F.col("_high_after").alias("high_after"), fall.alias("fall_pct"),
        recovered.alias("recovered_pct")).where((F.col("fall_pct") >= fall_pct) & (F.col("recovered_pct") >= recovered_pct))


def run_flash_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the crashes as a table, replacing earlier contents, and return its rows."""
    return save_table(flash_crashes(_raw(spark, folder)), "flash_crashes_" + uuid.uuid4().hex[:12])


def run_trade_bars(spark: SparkSession, folder: str) -> DataFrame:
    return trade_bars(_raw(spark, folder))
