"""Typed schemas of the five raw tables and the casts that conform them.

A table spec lists each column with how its text is parsed. ``conform``
returns one typed row per raw row (nothing is dropped or added), and
``cast_failures`` counts, per column, the non-empty texts that did not parse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zwatch.functions.parse import (
    is_cast_failure,
    parse_decimal,
    parse_flag,
    parse_timestamp,
    parse_whole,
)

KEEP = "keep"
DECIMAL = "decimal"
INT = "int"
LONG = "long"
TIMESTAMP = "timestamp"
FLAG = "flag"
TIMESTAMP_EXACT = "timestamp_exact"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def parsed_columns(self) -> list[str]:
        return [c for c, kind in self.columns if kind != KEEP]


def parse_column(name: str, kind: str) -> Column:
    raw = F.col(name)
    if kind == KEEP:
        return raw
    if kind == DECIMAL:
        return parse_decimal(raw)
    if kind == INT:
        return parse_whole(raw, "int")
    if kind == LONG:
        return parse_whole(raw, "bigint")
    if kind == TIMESTAMP:
        return parse_timestamp(raw)
    if kind == FLAG:
        return parse_flag(raw)
    if kind == TIMESTAMP_EXACT:
        return raw.try_cast("timestamp_ntz")
    raise ValueError(f"unknown column kind {kind!r}")


READINGS_SPEC = TableSpec(
    "sensor_readings",
    (
        ("timestamp", TIMESTAMP),
        ("sensor_id", KEEP),
        ("temperature", DECIMAL),
        ("humidity", DECIMAL),
        ("pressure", DECIMAL),
        ("location", KEEP),
        ("received_at", KEEP),
    ),
)

TRADES_SPEC = TableSpec(
    "trades",
    (
        ("trade_id", KEEP),
        ("timestamp", TIMESTAMP),
        ("ticker", KEEP),
        ("price", DECIMAL),
        ("volume", LONG),
        ("price_change_pct", DECIMAL),
        ("received_at", KEEP),
    ),
)

ORDERS_SPEC = TableSpec(
    "shop_orders",
    (
        ("order_id", KEEP),
        ("timestamp", TIMESTAMP),
        ("customer_id", KEEP),
        ("product", KEEP),
        ("category", KEEP),
        ("quantity", INT),
        ("unit_price", DECIMAL),
        ("discount_pct", DECIMAL),
        ("total_amount", DECIMAL),
    ),
)

LOGS_SPEC = TableSpec(
    "server_logs",
    (
        ("timestamp", TIMESTAMP),
        ("server_id", KEEP),
        ("endpoint", KEEP),
        ("method", KEEP),
        ("status_code", INT),
        ("response_time_ms", DECIMAL),
        ("bytes_sent", DECIMAL),
        ("user_agent", KEEP),
        ("ip_address", KEEP),
        ("received_at", KEEP),
    ),
)

POSTS_SPEC = TableSpec(
    "posts",
    (
        ("post_id", KEEP),
        ("timestamp", TIMESTAMP),
        ("user_id", KEEP),
        ("text", KEEP),
        ("hashtags", KEEP),
        ("likes", INT),
        ("retweets", INT),
        ("is_bot", FLAG),
        ("follower_count", DECIMAL),
    ),
)


# Columns that stored tables already keep typed; in a text export they are parsed.
TYPED_IN_STORAGE = {"received_at": TIMESTAMP_EXACT, "trade_id": LONG, "order_id": LONG, "post_id": LONG}


def _kind_for(raw: DataFrame, name: str, kind: str) -> str:
    if kind == KEEP and name in TYPED_IN_STORAGE and dict(raw.dtypes).get(name) == "string":
        return TYPED_IN_STORAGE[name]
    return kind


def conform(raw: DataFrame, spec: TableSpec, extra: dict[str, str] | None = None) -> DataFrame:
    """Typed columns in the spec's order; one output row per input row.

    ``extra`` maps new names to raw columns carried along unparsed.
    """
    typed = [parse_column(name, _kind_for(raw, name, kind)).alias(name) for name, kind in spec.columns]
    carried = [F.col(source).alias(name) for name, source in (extra or {}).items()]
    return raw.select(*typed, *carried)


def cast_failures(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per parsed column: ``column_name, rows, failures`` in a single pass."""
    counts = [
        F.count_if(is_cast_failure(F.col(name), parse_column(name, kind))).alias(name)
        for name, kind in spec.columns
        if kind != KEEP
    ]
    wide = raw.agg(F.count(F.lit(1)).alias("rows"), *counts)
    pairs = ", ".join(f"'{c}', `{c}`" for c in spec.parsed_columns())
    return wide.selectExpr("`rows`", f"stack({len(spec.parsed_columns())}, {pairs}) as (column_name, failures)").select(
        "column_name", "rows", "failures")
