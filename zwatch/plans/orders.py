"""E-commerce orders: bulk, coupon-abuse and high-value fraud alerts, and revenue.

Quantity, discount and amount are each scored against one baseline over all
orders; flagged orders stay in the baseline and in the revenue roll-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zwatch.functions.time import as_event_time
from zwatch.operators.baseline import attach_baseline, fit_baseline
from zwatch.operators.profile import profile
from zwatch.operators.quantiles import exact_quartiles
from zwatch.operators.ranking import desc_ties_asc, top_k
from zwatch.plans import sql
from zwatch.plans.domains import ORDERS, alerts, score
from zwatch.sources.conform import ORDERS_SPEC, cast_failures, conform
from zwatch.sources.report import report
from zwatch.sources.staging import broadcast_if_small, stored
from zwatch.sources.tables import ORDERS as ORDERS_TABLE
from zwatch.sources.tables import read_table

MEASURES = ["quantity", "unit_price", "discount_pct", "total_amount"]


def orders(raw: DataFrame) -> DataFrame:
    return conform(raw, ORDERS_SPEC)


def order_profile(raw: DataFrame) -> DataFrame:
    return profile(orders(raw), ["category", *MEASURES], text_columns=["category"])


def order_quartiles(raw: DataFrame) -> DataFrame:
    return exact_quartiles(orders(raw), MEASURES)


def order_baseline(raw: DataFrame) -> DataFrame:
    return fit_baseline(orders(raw), ORDERS.metrics)


def order_alerts(raw: DataFrame, threshold: float = 3.0) -> DataFrame:
    return alerts(ORDERS, orders(raw), threshold=threshold)


TOP_FRAUD_COLUMNS = ["timestamp", "customer_id", "product", "quantity", "discount_pct", "total_amount",
                     "qty_zscore", "disc_zscore", "amt_zscore"]


def order_top_fraud(raw: DataFrame, k: int = 20) -> DataFrame:
    ties = [c for c in TOP_FRAUD_COLUMNS if c != "qty_zscore"]
    return top_k(order_alerts(raw).select(*TOP_FRAUD_COLUMNS), desc_ties_asc("qty_zscore", ties), k)


def category_revenue(raw: DataFrame) -> DataFrame:
    """Revenue per exact category text over all orders, largest first."""
    totals = orders(raw).groupBy("category").agg(
        F.sum("total_amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.avg("total_amount").alias("avg_order_value"),
    )
    return totals.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last())


def order_patterns(raw: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Each alert with the fraud patterns that fired, in a fixed order."""
    scored = score(ORDERS, orders(raw)).where(ORDERS.alert_test(threshold))
    labels = F.array_compact(F.array(
        F.when(F.col("qty_zscore") > threshold, F.lit("bulk")),
        F.when(F.col("disc_zscore") > threshold, F.lit("coupon_abuse")),
        F.when(F.col("amt_zscore") > threshold, F.lit("high_value")),
    ))
    return scored.select("order_id", "timestamp", "customer_id", "quantity", "discount_pct", "total_amount",
                         labels.alias("patterns"))


def split_bulk_orders(raw: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Small orders that reach a bulk order's quantity with others of the last 24 hours.

    Orders count together when customer and product are equal. Each order is
    also laid into the next day, so that a day holds all that its orders look
    back on and a busy customer's orders spread over as many tasks as days.
    """
    limit = order_baseline(raw).select((F.col("qty_mean") + threshold * F.col("qty_std")).alias("limit"))
    small = attach_baseline(orders(raw.dropDuplicates()), limit).where(
        (F.col("quantity") <= F.col("limit")) & F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
    second = F.unix_seconds(as_event_time("timestamp"))
    laid = small.select("order_id", "customer_id", "product", "timestamp", "quantity", "limit", second.alias("_second"),
                        F.explode(F.array(F.lit(0), F.lit(1))).alias("_later")).withColumn(
        "_day", F.date_add(F.col("timestamp").cast("date"), F.col("_later")))
    last_day = Window.partitionBy("customer_id", "product", "_day").orderBy("_second").rangeBetween(-86_400, 0)
    summed = laid.withColumns({"orders_24h": F.count(F.lit(1)).over(last_day),
                               "units_24h": F.sum("quantity").over(last_day)})
    return summed.where((F.col("_later") == 0) & (F.col("units_24h") > F.col("limit"))).select(
        "order_id", "customer_id", "product", "timestamp", "quantity", "orders_24h", "units_24h")


def coupon_combinations(raw: DataFrame, threshold: float = 3.0, least: int = 2) -> DataFrame:
    """Pairs and triples of products that customers bought with abused coupons, with how often and how typically.

    A customer's basket holds all products of such orders. Combinations grow
    from frequent ones only: a triple is counted where all its pairs are frequent.
    """
    abused = score(ORDERS, orders(raw)).where((F.col("disc_zscore") > threshold) & F.col("customer_id").isNotNull())
    items = stored(abused.select("customer_id", "product").distinct(), "coupon-items")
    item = {name: items.select("customer_id", F.col("product").alias(name)) for name in ("a", "b", "c")}
    in_pairs = stored(item["a"].join(item["b"], "customer_id").where("a < b"), "coupon-pairs")
    pairs = stored(in_pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= least),
                   "frequent-pairs")
    known = broadcast_if_small(pairs.select("a", "b"))
    triples = in_pairs.join(known, ["a", "b"], "left_semi").join(item["c"], "customer_id").where("b < c")
    for first, second in ("ac", "bc"):
        triples = triples.join(known.select(F.col("a").alias(first), F.col("b").alias(second)), [first, second], "left_semi")
    frequent = triples.groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= least)
    found = pairs.select("a", "b", F.lit(None).cast("string").alias("c"), "baskets").unionByName(frequent)
    total = items.agg(F.count_distinct("customer_id").alias("total"))
    shares = stored(items.groupBy("product").agg(F.count(F.lit(1)).alias("n")).crossJoin(F.broadcast(total)).select(
        "product", (F.col("n") / F.col("total")).alias("share"), "total"), "product-shares")
    lift = F.col("baskets") / F.max("total")
    per_product = found.withColumn("product", F.explode(F.array_compact(F.array("a", "b", "c")))).join(shares, "product")
    product = F.aggregate(F.array_sort(F.collect_list("share")), F.lit(1.0), lambda all_, share: all_ * share)
    return per_product.groupBy("a", "b", "c", "baskets").agg((lift / product).alias("lift")).select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("c").alias("product_c"), "baskets", "lift")


# Reference SQL (DuckDB dialect) over the raw tables.

_BASE = f"""with r as ({sql.ORDERS_TYPED}),
b as (select avg(quantity) qm, stddev_samp(quantity) qsd, avg(discount_pct) dm, stddev_samp(discount_pct) dsd,
             avg(total_amount) am, stddev_samp(total_amount) asd from r),
s as (select r.*, {sql.zs('quantity', 'qm', 'qsd')} qty_zscore, {sql.zs('discount_pct', 'dm', 'dsd')} disc_zscore,
             {sql.zs('total_amount', 'am', 'asd')} amt_zscore from r, b)"""

ORDER_ALERTS_SQL = _BASE + """
select * from s where qty_zscore > 3 or disc_zscore > 3 or amt_zscore > 3"""

ORDER_BASELINE_SQL = f"""with r as ({sql.ORDERS_TYPED})
select avg(quantity) qty_mean, stddev_samp(quantity) qty_std, avg(discount_pct) disc_mean,
  stddev_samp(discount_pct) disc_std, avg(total_amount) amt_mean, stddev_samp(total_amount) amt_std from r"""

ORDER_TOP_FRAUD_SQL = _BASE + """
select "timestamp", customer_id, product, quantity, discount_pct, total_amount, qty_zscore, disc_zscore, amt_zscore
from s where qty_zscore > 3 or disc_zscore > 3 or amt_zscore > 3
order by qty_zscore desc nulls last, "timestamp" nulls last, customer_id nulls last, product nulls last,
  quantity nulls last, discount_pct nulls last, total_amount nulls last, disc_zscore nulls last, amt_zscore nulls last
limit 20"""

CATEGORY_REVENUE_SQL = f"""with r as ({sql.ORDERS_TYPED})
select category, sum(total_amount) total_revenue, count(*) order_count, avg(total_amount) avg_order_value
from r group by category order by total_revenue desc nulls last, category asc nulls last"""

ORDER_PATTERNS_SQL = _BASE + """
select order_id, "timestamp", customer_id, quantity, discount_pct, total_amount,
  list_filter([case when qty_zscore > 3 then 'bulk' end, case when disc_zscore > 3 then 'coupon_abuse' end,
               case when amt_zscore > 3 then 'high_value' end], lambda x: x is not null) patterns
from s where qty_zscore > 3 or disc_zscore > 3 or amt_zscore > 3"""

ORDERS_CONFORM_SQL = sql.ORDERS_TYPED


ORDER_PROFILE_SQL = sql.profile_sql(sql.ORDERS_TYPED, ["category", "quantity", "unit_price", "discount_pct", "total_amount"], ["category"])

ORDER_QUARTILES_SQL = sql.quartiles_sql(sql.ORDERS_TYPED, MEASURES)


# Entry points over a data folder: read the raw table and run the query.

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDERS_TABLE)


def run_orders_conform(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    report("shop_orders cast failures", cast_failures(raw, ORDERS_SPEC))
    return orders(raw)


def run_order_profile(spark: SparkSession, folder: str) -> DataFrame:
    return order_profile(_raw(spark, folder))


def run_order_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return order_quartiles(_raw(spark, folder))


def run_order_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return order_baseline(_raw(spark, folder))


def run_order_top_fraud(spark: SparkSession, folder: str) -> DataFrame:
    return order_top_fraud(_raw(spark, folder))


def run_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return category_revenue(_raw(spark, folder))


def run_order_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return order_patterns(_raw(spark, folder))


def run_split_bulk_orders(spark: SparkSession, folder: str) -> DataFrame:
    return split_bulk_orders(_raw(spark, folder))


def run_coupon_combinations(spark: SparkSession, folder: str) -> DataFrame:
    return coupon_combinations(_raw(spark, folder))
