"""Synthetic tables sized like the real ones.

Each entry point reads the real table for its dimension values and
generates as many rows as the real table holds, so the generated volume
grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zwatch.sources import synthetic
from zwatch.sources.tables import LOGS, ORDERS, POSTS, READINGS, SENSORS, TRADES, read_table


def run_synth_iot(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    n = read_table(spark, folder, READINGS).count()
    return synthetic.synth_iot(read_table(spark, folder, SENSORS), n, seed)


def run_synth_trades(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    trades = read_table(spark, folder, TRADES)
    return synthetic.synth_trades(trades, trades.count(), seed)


def run_synth_orders(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    orders = read_table(spark, folder, ORDERS)
    return synthetic.synth_orders(orders, orders.count(), seed)


def run_synth_logs(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    logs = read_table(spark, folder, LOGS)
    return synthetic.synth_logs(logs, logs.count(), seed)


def run_synth_posts(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    posts = read_table(spark, folder, POSTS)
    return synthetic.synth_posts(posts, posts.count(), seed)
