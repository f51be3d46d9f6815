"""What was known when an order came in: the customer's history, and which servers were failing at that time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zwatch.functions.time import as_event_time, hour_start
from zwatch.operators.rules import holds
from zwatch.operators.running import running
from zwatch.plans.domains import LOGS, ORDERS
from zwatch.sources.io import save_table
from zwatch.sources.staging import stored
from zwatch.sources.tables import read_table


def state_changes(logs_raw: DataFrame) -> DataFrame:
    """Per second with requests, how many servers appeared (``servers``) and how the number of failing ones changed.

    A server's state is that of its latest second. It is compared with the
    second before within each hour, and across hours by their last seconds, so
    that a busy server spreads over as many tasks as it has hours.
    """
    requests = LOGS.conform(logs_raw).where(F.col("timestamp").isNotNull())
    seconds = requests.groupBy("server_id", "timestamp").agg(
        F.max(holds(F.col("status_code").between(500, 599)).cast("int")).alias("failing")).withColumn(
        "_hour", hour_start("timestamp"))
    in_hour = Window.partitionBy("server_id", "_hour").orderBy("timestamp")
    by_hour = Window.partitionBy("server_id").orderBy("_hour")
    last = seconds.groupBy("server_id", "_hour").agg(F.max_by("failing", "timestamp").alias("_last"))
    carried = last.select(F.col("server_id").alias("_server"), F.col("_hour").alias("_of"),
                          F.lag("_last").over(by_hour).alias("_carried"))
    same = F.col("server_id").eqNullSafe(F.col("_server")) & (F.col("_hour") == F.col("_of"))
    before = F.coalesce(F.lag("failing").over(in_hour), F.when(F.row_number().over(in_hour) == 1, F.col("_carried")))
    steps = seconds.join(carried, same).withColumn("_before", before)
    return steps.groupBy("timestamp").agg(
        F.count_if(F.col("_before").isNull()).alias("servers"),
        F.sum(F.col("failing") - F.coalesce("_before", F.lit(0))).alias("failing_servers"))


def order_server_state(orders_raw: DataFrame, logs_raw: DataFrame) -> DataFrame:
    """Servers seen, servers failing and the latest request, as of each order's second.

    Changes and orders are laid on one time line, reduced to one row per second,
    and added up; the orders then take the totals of their second.
    """
    orders = ORDERS.conform(orders_raw).where(F.col("timestamp").isNotNull()).select("order_id", "timestamp").distinct()
    changes = state_changes(logs_raw).withColumn("request", F.col("timestamp"))
    line = changes.unionByName(orders.select("timestamp").distinct(), allowMissingColumns=True).groupBy("timestamp").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("servers", "failing_servers")],
        F.max("request").alias("request")).withColumn("_hour", hour_start("timestamp"))
    totals = running(line.withColumnsRenamed({"servers": "_new", "failing_servers": "_change"}), [], "_hour", ["timestamp"], {
        "servers": ("sum", F.col("_new")), "failing_servers": ("sum", F.col("_change")),
        "last_request": ("max", F.col("request"))})
    return orders.join(totals, "timestamp").select("order_id", "timestamp", "servers", "failing_servers", "last_request")


def order_history(orders_raw: DataFrame) -> DataFrame:
    """Each order with what its customer had ordered in earlier seconds.

    Orders are reduced to one row per customer and second, whose running totals
    leave out the second itself. A product counts in the second of its first order.
    """
    orders = stored(ORDERS.conform(orders_raw).dropDuplicates(["order_id"]).where(
        F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull()), "customer-orders")
    firsts = orders.groupBy("customer_id", "product").agg(F.min("timestamp").alias("timestamp")).groupBy(
        "customer_id", "timestamp").agg(F.count(F.lit(1)).alias("new_products"))
    seconds = orders.groupBy("customer_id", "timestamp").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"), F.sum("total_amount").alias("amount"),
        F.count("total_amount").alias("amounts"), F.max("discount_pct").alias("discount")).join(
        firsts, ["customer_id", "timestamp"], "left").withColumn("_day", F.col("timestamp").cast("date"))
    totals = running(stored(seconds, "customer-seconds"), ["customer_id"], "_day", ["timestamp"], {
        "prior_orders": ("sum", F.col("orders")), "prior_units": ("sum", F.col("units")),
        "_amount": ("sum", F.col("amount")), "_amounts": ("sum", F.col("amounts")),
        "prior_discount_max": ("max", F.col("discount")), "prior_products": ("sum", F.col("new_products")),
        "_latest": ("max", F.col("timestamp"))}, own_row=False)
    since = F.unix_seconds(as_event_time("timestamp")) - F.unix_seconds(as_event_time("_latest"))
    return orders.select("order_id", "customer_id", "timestamp").join(totals, ["customer_id", "timestamp"]).select(
        "order_id", "customer_id", "timestamp", "prior_orders", "prior_units",
        F.try_divide("_amount", "_amounts").alias("prior_amount_mean"), "prior_discount_max", "prior_products",
        since.alias("seconds_since_prior"))


def run_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the histories as a table by order, replacing earlier contents, and return its rows."""
    return save_table(order_history(read_table(spark, folder, ORDERS.table)), "order_history_" + uuid.uuid4().hex[:12])


def run_order_server_state(spark: SparkSession, folder: str) -> DataFrame:
    return order_server_state(*(read_table(spark, folder, domain.table) for domain in (ORDERS, LOGS)))
