"""Request floods per server, and who sends them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zwatch.functions.scores import percent
from zwatch.functions.time import as_event_time, bucket_start
from zwatch.operators.rules import holds
from zwatch.plans.domains import LOGS
from zwatch.sources.io import save_table
from zwatch.sources.staging import broadcast_if_small, stored
from zwatch.sources.tables import read_table

BUCKET_MINUTES = 5
#: Addresses that sent at least so many percent of a surge's requests are listed.
LISTED_PERCENT = 1


def most_frequent(name: str) -> Column:
    """Of rows with a count ``requests``, the value of a column with the most; the smallest text on ties."""
    return F.min_by(name, F.struct(-F.col("requests"), name))


def traffic_surges(raw: DataFrame, table: str, deviations: float = 3.0) -> DataFrame:
    """Write each surge's addresses and the surges as tables, replacing earlier contents; returns the surges.

    A bucket of five minutes surges when its requests exceed the server's mean by
    more than ``deviations`` deviations; adjacent ones form one surge. Requests are
    counted by bucket, address and path first, and everything else is computed
    from those counts.
    """
    requests = LOGS.conform(raw.dropDuplicates()).where(F.col("timestamp").isNotNull())
    counts = stored(requests.groupBy(
        "server_id", bucket_start("timestamp", BUCKET_MINUTES).alias("bucket"), "ip_address",
        F.substring_index("endpoint", "?", 1).alias("path")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(holds(F.col("status_code") >= 400)).alias("failed")), "request-counts")
    buckets = stored(counts.groupBy("server_id", "bucket").agg(F.sum("requests").alias("requests")), "request-buckets")
    usual = buckets.groupBy("server_id").agg(F.avg("requests").alias("mean"), F.stddev_samp("requests").alias("std"))
    busy = buckets.join(broadcast_if_small(stored(usual, "usual-requests")), "server_id").where(
        F.col("requests") > F.col("mean") + deviations * F.col("std"))
    number = F.floor(F.unix_seconds(as_event_time("bucket")) / (60 * BUCKET_MINUTES))
    # Adjacent buckets have equal differences between their number and their rank.
    run = number - F.row_number().over(Window.partitionBy("server_id").orderBy("bucket"))
    surging = stored(busy.select("server_id", "bucket", "mean", run.alias("run")), "surging-buckets")
    spans = surging.groupBy("server_id", "run").agg(
        F.min("bucket").alias("started"), F.count(F.lit(1)).alias("buckets"), F.first("mean").alias("mean"))
    surge = ["server_id", "run"]
    inside = stored(counts.join(broadcast_if_small(surging.drop("mean")), ["server_id", "bucket"]), "surge-requests")
    by_address = stored(inside.groupBy(*surge, "ip_address").agg(F.sum("requests").alias("requests")), "surge-addresses")
    totals = inside.groupBy(*surge).agg(F.sum("requests").alias("total"), F.sum("failed").alias("failed"))
    addresses = by_address.groupBy(*surge).agg(F.count(F.lit(1)).alias("addresses"), F.max("requests").alias("top_address_requests"),
                                               most_frequent("ip_address").alias("top_address"))
    paths = inside.groupBy(*surge, "path").agg(F.sum("requests").alias("requests")).groupBy(*surge).agg(
        most_frequent("path").alias("top_path"))
    whole = stored(spans.join(totals, surge).join(addresses, surge).join(paths, surge), "surges")
    share = 100 * F.col("requests") >= LISTED_PERCENT * F.col("total")
    save_table(by_address.join(broadcast_if_small(whole.select(*surge, "started", "total")), surge).where(share).select(
        "server_id", "started", "ip_address", "requests"), f"{table}_addresses")
    return save_table(whole.select(
        "server_id", "started", (BUCKET_MINUTES * F.col("buckets")).alias("minutes"), F.col("total").alias("requests"),
        (F.col("mean") * F.col("buckets")).alias("usual_requests"), percent("failed", "total").alias("failed_pct"),
        "addresses", "top_address", "top_address_requests", "top_path"), table)


def run_traffic_surges(spark: SparkSession, folder: str) -> DataFrame:
    return traffic_surges(read_table(spark, folder, LOGS.table), "traffic_surges_" + uuid.uuid4().hex[:12])
