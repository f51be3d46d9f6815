"""The five anomaly domains as configuration.

Each domain names its raw table and typed schema, the metrics scored
against a baseline, its alert rules, the entity that raises alerts, and the
columns written for an alert row. ``score`` turns typed rows into scored
rows in one lazy plan: fit (one aggregation), broadcast the one-row
baseline, add scores and derived columns. Rules are evaluated over the
scored rows, so every query that needs alerts reuses the same plan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zwatch.functions.scores import weighted_ratio
from zwatch.operators.baseline import attach_baseline, fit_baseline, score_columns, stat_columns
from zwatch.operators.rules import any_rule, filter_rules, holds
from zwatch.sources.conform import (
    LOGS_SPEC,
    ORDERS_SPEC,
    POSTS_SPEC,
    READINGS_SPEC,
    TRADES_SPEC,
    TableSpec,
    conform,
)

DEFAULT_THRESHOLD = 3.0


@dataclass(frozen=True)
class Rule:
    """An alert rule: its name, its test given the z threshold, and the score it reports."""

    name: str
    test: Callable[[float], Column]
    score: str | None = None


def z_rule(score_column: str) -> Rule:
    return Rule(score_column, lambda t, c=score_column: F.col(c) > F.lit(t), score_column)


@dataclass(frozen=True)
class Domain:
    name: str
    spec: TableSpec
    metrics: dict[str, str]
    rules: tuple[Rule, ...]
    entity: str
    alert_columns: tuple[str, ...]
    saved_metrics: tuple[str, ...]
    derived: Callable[[], dict[str, Column]] = field(default=lambda: {})

    @property
    def table(self) -> str:
        return self.spec.name

    def conform(self, raw: DataFrame) -> DataFrame:
        return conform(raw, self.spec)

    def rule_tests(self, threshold: float = DEFAULT_THRESHOLD) -> dict[str, Column]:
        return {r.name: r.test(threshold) for r in self.rules}

    def alert_test(self, threshold: float = DEFAULT_THRESHOLD) -> Column:
        return any_rule(self.rule_tests(threshold))


def _engagement() -> dict[str, Column]:
    # Likes weigh 0.7 and reposts 0.3, per follower (plus one, so no follower is not a zero divisor).
    return {"engagement_score": weighted_ratio({"likes": 0.7, "retweets": 0.3}, "follower_count", 1.0)}


IOT = Domain(
    name="iot",
    spec=READINGS_SPEC,
    metrics={"temp": "temperature", "humid": "humidity"},
    rules=(z_rule("temp_zscore"), z_rule("humid_zscore")),
    entity="sensor_id",
    alert_columns=("timestamp", "sensor_id", "temperature", "humidity", "temp_zscore", "humid_zscore", "location"),
    saved_metrics=("temperature", "humidity", "pressure"),
)

TRADES = Domain(
    name="trades",
    spec=TRADES_SPEC,
    # The price score measures the percentage change, not the price level.
    metrics={"price": "price_change_pct", "volume": "volume"},
    rules=(z_rule("price_zscore"), z_rule("volume_zscore")),
    entity="ticker",
    alert_columns=("timestamp", "ticker", "price", "volume", "price_change_pct", "price_zscore", "volume_zscore"),
    saved_metrics=("price_change_pct", "volume"),
)

ORDERS = Domain(
    name="orders",
    spec=ORDERS_SPEC,
    metrics={"qty": "quantity", "disc": "discount_pct", "amt": "total_amount"},
    rules=(z_rule("qty_zscore"), z_rule("disc_zscore"), z_rule("amt_zscore")),
    entity="customer_id",
    alert_columns=(*ORDERS_SPEC.names, "qty_zscore", "disc_zscore", "amt_zscore"),
    saved_metrics=("quantity", "discount_pct", "total_amount"),
)

LOGS = Domain(
    name="logs",
    spec=LOGS_SPEC,
    metrics={"rt": "response_time_ms", "bytes": "bytes_sent"},
    rules=(
        z_rule("rt_zscore"),
        Rule("status_error", lambda t: F.col("status_code") >= 400),
        z_rule("bytes_zscore"),
    ),
    entity="server_id",
    alert_columns=(*LOGS_SPEC.names, "rt_zscore", "bytes_zscore"),
    saved_metrics=("response_time_ms", "bytes_sent"),
)

POSTS = Domain(
    name="posts",
    spec=POSTS_SPEC,
    metrics={"likes": "likes"},
    rules=(
        z_rule("likes_zscore"),
        Rule("bot", lambda t: F.col("is_bot")),
        # Over-engaged: the per-follower engagement exceeds twice the mean likes.
        Rule("engagement", lambda t: F.col("engagement_score") > F.lit(2.0) * F.col("likes_mean"), "engagement_score"),
    ),
    entity="user_id",
    alert_columns=(*POSTS_SPEC.names, "engagement_score", "likes_zscore"),
    saved_metrics=("likes", "retweets"),
    derived=_engagement,
)

DOMAINS: dict[str, Domain] = {d.name: d for d in (IOT, TRADES, ORDERS, LOGS, POSTS)}


def score(domain: Domain, typed: DataFrame, baseline: DataFrame | None = None) -> DataFrame:
    """Typed rows plus ``<prefix>_mean/_std``, ``<prefix>_zscore`` and derived columns.

    ``baseline`` is a one-row frame of ``<prefix>_mean, <prefix>_std``; when
    absent it is fitted on ``typed`` itself (outliers included).
    """
    stats = baseline if baseline is not None else fit_baseline(typed, domain.metrics)
    scored = attach_baseline(typed, stats.select(*stat_columns(domain.metrics)))
    return scored.withColumns(score_columns(domain.metrics)).withColumns(domain.derived())


def alerts(domain: Domain, typed: DataFrame, baseline: DataFrame | None = None,
           threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Alert rows of the domain's job: rows where any rule holds, in its output columns."""
    scored = score(domain, typed, baseline)
    return filter_rules(scored, domain.rule_tests(threshold)).select(*domain.alert_columns)


def flagged(domain: Domain, typed: DataFrame, baseline: DataFrame | None = None,
            threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Scored rows with one ``_hit_<rule>`` boolean per rule and ``_alert``."""
    scored = score(domain, typed, baseline)
    hits = {f"_hit_{name}": holds(test) for name, test in domain.rule_tests(threshold).items()}
    return scored.withColumns(hits).withColumn("_alert", any_rule({n: F.col(n) for n in hits}))


def saved_baseline_row(saved: DataFrame, domain: Domain) -> DataFrame:
    """The domain's one-row baseline from a table written by ``baseline_save``.

    A global aggregate over the saved rows always yields exactly one row.
    """
    rows = saved.where(F.col("domain") == domain.name)
    aggs = []
    for prefix, column in domain.metrics.items():
        match = F.col("metric") == column
        aggs.append(F.max(F.when(match, F.col("mean"))).alias(f"{prefix}_mean"))
        aggs.append(F.max(F.when(match, F.col("stddev"))).alias(f"{prefix}_std"))
    return rows.agg(*aggs)
