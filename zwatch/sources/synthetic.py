"""Synthetic domain tables of any size, generated on the cluster.

Rows are column expressions over ``spark.range(n)``; every random draw
hashes the row number with the seed and a stream tag (see
``functions.random``), so the same parameters give the same rows on any
cluster and partitioning. Dimension values (sensors, tickers, products,
servers, users) come from the real tables: each distinct value is given a
dense index by a distributed row numbering, and generated rows join to it
on that index (broadcast when the dimension is small, after a size check).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.functions import random as R
from zwatch.operators.baseline import BROADCAST_MAX_ROWS
from zwatch.operators.ranking import row_numbers

SENSOR_BLOCK = 14_400  # consecutive one-minute readings per sensor before the next sensor

METHODS = ["GET", "POST"]
N_ENDPOINTS, N_AGENTS = 10, 4
# Tags of normal posts; viral posts use the first of them and one more, pump posts two others.
N_NORMAL_TAGS = 10


def commonest(values: DataFrame, column: str, k: int) -> list[str]:
    """The k commonest values of a text column, filled up with numbered names if it has fewer."""
    counts = values.where(F.length(column) > 0).groupBy(column).count()
    found = [row[0] for row in counts.orderBy(F.desc("count"), column).limit(k).collect()]
    return found + [f"{column}{i}" for i in range(len(found), k)]


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def _plus(ts: Column, days: Column | int = 0, hours: Column | int = 0, minutes: Column | int = 0,
          seconds: Column | int = 0) -> Column:
    def c(v):
        return v if isinstance(v, Column) else F.lit(v)
    return ts + F.make_dt_interval(c(days), c(hours), c(minutes), c(seconds))


def indexed_values(values: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Distinct values of ``column`` numbered 0.. in ascending order, and their count."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    numbered = row_numbers(distinct, [column], "_idx")
    return numbered, numbered.count()


def _lookup(rows: DataFrame, dim: DataFrame, size: int, key: str = "_idx") -> DataFrame:
    side = F.broadcast(dim) if size <= BROADCAST_MAX_ROWS else dim
    return rows.join(side, key)


def _base(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    return spark.range(0, n, 1, partitions) if partitions else spark.range(n)


def synth_iot(sensors: DataFrame, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """Sensor-by-minute readings for the registry's sensors; 1% overheated, 1% dry."""
    spark = sensors.sparkSession
    dim, size = indexed_values(sensors.select("sensor_id"), "sensor_id")
    dim = dim.join(sensors.select("sensor_id", "location"), "sensor_id")
    block = F.col("id") / SENSOR_BLOCK
    rows = _base(spark, n, partitions).select(
        "id",
        (F.floor(block) % size).cast("long").alias("_idx"),
        (F.floor(F.floor(block) / size) * SENSOR_BLOCK + F.col("id") % SENSOR_BLOCK).cast("int").alias("_minute"),
    )
    regime = R.uniform(seed, "regime", "id")
    hot = regime < 0.01
    dry = (regime >= 0.01) & (regime < 0.02)
    temperature = R.normal(25, 2, seed, "temp", "id") + F.when(hot, R.normal(15, 2, seed, "heat", "id")).otherwise(0.0)
    humidity = F.when(dry, R.uniform_between(10, 20, seed, "dry", "id")).otherwise(R.normal(50, 10, seed, "hum", "id"))
    out = _lookup(rows, dim, size).select(
        _plus(_ts("2026-03-01 00:00:00"), minutes=F.col("_minute")).alias("timestamp"),
        "sensor_id",
        F.greatest(temperature, F.lit(0.0)).alias("temperature"),
        F.greatest(humidity, F.lit(0.0)).alias("humidity"),
        R.normal(1013, 10, seed, "pressure", "id").alias("pressure"),
        "location",
    )
    return out


def synth_trades(trades: DataFrame, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """Weekday trades over the tickers seen in ``trades``; 2% price and volume shocks."""
    spark = trades.sparkSession
    tickers = trades.select(F.upper(F.trim("ticker")).alias("ticker")).where(F.col("ticker") != "")
    dim, size = indexed_values(tickers, "ticker")
    minute = F.floor(F.col("id") / 1440)
    day = F.floor(minute / 360)
    calendar_day = F.floor(day / 5) * 7 + day % 5
    base = R.uniform_between(50, 500, seed, "base", "id")
    change = R.normal(0, 1, seed, "change", "id") * base * 0.01
    shock = R.uniform(seed, "shock", "id") < 0.02
    sign = F.when(R.uniform(seed, "sign", "id") < 0.5, F.lit(5.0)).otherwise(F.lit(-5.0))
    spike = F.when(R.uniform(seed, "spike", "id") < 0.5, F.lit(3)).otherwise(F.lit(10))
    lot = R.weighted_choice([100, 500, 1000, 5000, 10000], [0.40, 0.30, 0.20, 0.08, 0.02], seed, "lot", "id")
    rows = _base(spark, n, partitions).select(
        "id",
        R.choice_index(size, seed, "ticker", "id").alias("_idx"),
        _plus(_ts("2026-03-16 00:00:00"), days=calendar_day.cast("int"),
              minutes=(minute % 360).cast("int")).alias("timestamp"),
        base.alias("_base"),
        F.when(shock, change * sign).otherwise(change).alias("_change"),
        F.when(shock, lot * spike).otherwise(lot).cast("long").alias("volume"),
    )
    return _lookup(rows, dim, size).select(
        (F.col("id") + 1).alias("trade_id"),
        "timestamp",
        "ticker",
        F.round(F.greatest(F.col("_base") + F.col("_change"), F.lit(0.01)), 2).alias("price"),
        "volume",
        F.round(F.lit(100.0) * F.col("_change") / F.col("_base"), 2).alias("price_change_pct"),
    )


def canonical_categories(orders: DataFrame) -> DataFrame:
    """Trimmed categories with case variants merged into their commonest spelling (ties: smallest)."""
    trimmed = orders.select(F.trim("category").alias("category")).where(F.col("category").isNotNull())
    spelled = trimmed.groupBy("category").agg(F.count(F.lit(1)).alias("_n"))
    best = spelled.groupBy(F.lower("category").alias("_folded")).agg(
        F.min_by("category", F.struct((-F.col("_n")).alias("n"), F.col("category").alias("c"))).alias("category"))
    return best.select("category")


def synth_orders(orders: DataFrame, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """Discounted orders over the products and categories seen; 2% bulk, coupon and refund fraud."""
    spark = orders.sparkSession
    products, n_products = indexed_values(orders.select("product"), "product")
    categories, n_categories = indexed_values(canonical_categories(orders), "category")
    i = F.col("id")
    d = R.uniform_between(0, 0.3, seed, "discount", "id")
    price = R.uniform_between(10, 800, seed, "price", "id") * (F.lit(1.0) - d)
    fraud = R.uniform(seed, "fraud", "id") < 0.02
    qty = R.weighted_choice([1, 2, 3, 5, 10], [0.50, 0.30, 0.15, 0.04, 0.01], seed, "qty", "id")
    bulk = F.when(R.uniform(seed, "bulk", "id") < 0.5, F.lit(5)).otherwise(F.lit(10))
    coupon = F.when(R.uniform(seed, "coupon", "id") < 0.5, F.lit(0.8)).otherwise(F.lit(0.9))
    rows = _base(spark, n, partitions).select(
        "id",
        R.choice_index(n_products, seed, "product", "id").alias("_idx"),
        R.choice_index(n_categories, seed, "category", "id").alias("_cat"),
        _plus(_ts("2026-03-01 00:00:00"), days=F.floor(i / 48000).cast("int"),
              hours=F.floor((i % 48000) / 2000).cast("int"),
              minutes=F.floor((i % 2000) / 60).cast("int")).alias("timestamp"),
        F.format_string("CUST_%06d", R.choice_index(50_000, seed, "customer", "id") + 1).alias("customer_id"),
        F.when(fraud, qty * bulk).otherwise(qty).cast("int").alias("quantity"),
        F.when(fraud, coupon).otherwise(d).alias("_d"),
        F.when(fraud, price * 0.1).otherwise(price).alias("_price"),
    )
    with_product = _lookup(rows, products, n_products)
    with_category = _lookup(with_product, categories.withColumnRenamed("_idx", "_cat"), n_categories, "_cat")
    return with_category.select(
        (F.col("id") + 1).alias("order_id"), "timestamp", "customer_id", "product", "category", "quantity",
        F.round("_price", 2).alias("unit_price"),
        F.round(F.col("_d") * 100, 1).alias("discount_pct"),
        F.round(F.col("_price") * F.col("quantity"), 2).alias("total_amount"),
    )


def synth_logs(logs: DataFrame, n: int, seed: int = 42, start: str = "2026-03-17 00:00:00",
               span: dt.timedelta = dt.timedelta(days=10), partitions: int | None = None) -> DataFrame:
    """Requests for the servers seen in ``logs``: 1% attack, 0.495% outage, the rest normal."""
    spark = logs.sparkSession
    servers, size = indexed_values(logs.select("server_id"), "server_id")
    endpoints, agents = commonest(logs, "endpoint", N_ENDPOINTS), commonest(logs, "user_agent", N_AGENTS)
    seconds = int(span.total_seconds())
    regime = R.uniform(seed, "regime", "id")
    attack = regime < 0.01
    outage = (regime >= 0.01) & (regime < 0.01495)
    status = (
        F.when(attack, R.weighted_choice([404, 500, 503], [1, 1, 1], seed, "attack", "id"))
        .when(outage, F.lit(503))
        .otherwise(F.when(R.uniform(seed, "ok", "id") < 0.95, F.lit(200)).otherwise(F.lit(404)))
    )
    latency = (
        F.when(attack, R.exponential(5000, seed, "lat", "id"))
        .when(outage, R.exponential(10000, seed, "lat", "id"))
        .otherwise(R.exponential(200, seed, "lat", "id"))
    )
    rows = _base(spark, n, partitions).select(
        "id",
        R.choice_index(size, seed, "server", "id").alias("_idx"),
        _plus(_ts(start), seconds=R.choice_index(seconds, seed, "time", "id").cast("int")).alias("timestamp"),
        F.element_at(F.array(*[F.lit(e) for e in endpoints]),
                     (R.choice_index(len(endpoints), seed, "endpoint", "id") + 1).cast("int")).alias("endpoint"),
        F.element_at(F.array(*[F.lit(m) for m in METHODS]),
                     (R.choice_index(2, seed, "method", "id") + 1).cast("int")).alias("method"),
        status.cast("int").alias("status_code"),
        F.round(latency, 2).alias("response_time_ms"),
        R.normal(5000, 2000, seed, "bytes", "id").alias("bytes_sent"),
        F.element_at(F.array(*[F.lit(a) for a in agents]),
                     (R.choice_index(len(agents), seed, "agent", "id") + 1).cast("int")).alias("user_agent"),
        F.format_string("192.168.%d.%d", R.choice_index(255, seed, "ip_a", "id") + 1,
                        R.choice_index(255, seed, "ip_b", "id") + 1).alias("ip_address"),
    )
    return _lookup(rows, servers, size).select(
        "timestamp", "server_id", "endpoint", "method", "status_code", "response_time_ms", "bytes_sent",
        "user_agent", "ip_address")


def _draw_tags(tags: list[str], count: Column, seed: int, stream: str) -> Column:
    options = F.array(*[F.lit(t) for t in tags])
    return F.transform(
        F.sequence(F.lit(1), count),
        lambda j: F.element_at(options, (R.choice_index(len(tags), seed, stream, "id", j) + 1).cast("int")),
    )


def synth_posts(posts: DataFrame, n: int, seed: int = 42, start: str = "2026-03-20 00:00:00",
                span: dt.timedelta = dt.timedelta(days=7), partitions: int | None = None) -> DataFrame:
    """Posts by the users seen in ``posts``: 2% viral, 0.98% bot pump, the rest normal."""
    spark = posts.sparkSession
    users, size = indexed_values(posts.select("user_id"), "user_id")
    known = commonest(posts.select(F.explode(F.split("hashtags", r"\|")).alias("tag")), "tag", N_NORMAL_TAGS + 3)
    normal_tags, viral_tags, pump_tags = known[:N_NORMAL_TAGS], [known[0], known[-3]], known[-2:]
    topics = [tag.lstrip("#").lower() for tag in normal_tags]
    # Between two common words of the posts: longer ones, so that they are not all articles.
    words = commonest(posts.select(F.explode(F.regexp_extract_all("text", F.lit(r"(\p{L}{5,})"))).alias("word")), "word", 20)
    seconds = int(span.total_seconds())
    regime = R.uniform(seed, "regime", "id")
    viral = regime < 0.02
    pump = (regime >= 0.02) & (regime < 0.0298)
    tags = (
        F.when(viral, _draw_tags(viral_tags, F.lit(3), seed, "viral_tag"))
        .when(pump, F.array(*[F.lit(t) for t in pump_tags]))
        .otherwise(_draw_tags(normal_tags, (R.choice_index(4, seed, "n_tags", "id") + 1).cast("int"), seed, "tag"))
    )
    likes = (
        F.when(viral, R.exponential(5000, seed, "likes", "id"))
        .when(pump, R.exponential(100, seed, "likes", "id"))
        .otherwise(R.exponential(50, seed, "likes", "id"))
    )
    bot_draw = R.uniform(seed, "bot", "id")
    is_bot = F.when(viral, bot_draw < 0.3).when(pump, F.lit(True)).otherwise(bot_draw < 0.05)

    def drawn(options: list[str], stream: str) -> Column:
        """One of the options; an empty text if there are none."""
        return F.element_at(F.array(*[F.lit(t) for t in options or [""]]),
                            (R.choice_index(len(options) or 1, seed, stream, "id") + 1).cast("int"))

    rows = _base(spark, n, partitions).select(
        "id",
        R.choice_index(size, seed, "user", "id").alias("_idx"),
        _plus(_ts(start), seconds=R.choice_index(seconds, seed, "time", "id").cast("int")).alias("timestamp"),
        tags.alias("_tags"),
        drawn(topics, "topic").alias("_topic"), drawn(words, "word_before").alias("_before"),
        drawn(words, "word_after").alias("_after"),
        F.floor(likes).cast("int").alias("likes"),
        F.floor(R.exponential(10, seed, "retweets", "id")).cast("int").alias("retweets"),
        is_bot.alias("is_bot"),
        R.exponential(1000, seed, "followers", "id").alias("follower_count"),
    )
    return _lookup(rows, users, size).select(
        "timestamp", "user_id",
        F.concat_ws(" ", "_before", "_topic", "_after", F.array_join("_tags", " ")).alias("text"),
        F.array_join("_tags", "|").alias("hashtags"),
        "likes", "retweets", "is_bot", "follower_count",
    )
