"""Running quartiles of every scored metric, as a baseline that outliers cannot widen.

Each day is reduced to one quantile sketch per metric. Sketches are kept in a
table and merge, so a new day is added without reading earlier rows again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.operators.combine import union_all
from zwatch.operators.store import keep_latest, merge_into_table
from zwatch.plans.crossdomain import raw_tables
from zwatch.plans.domains import DOMAINS, Domain

#: Size of a sketch: the ranks of its quantiles are off by about a quarter of a percent.
ACCURACY = 2000
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def daily_sketches(domain: Domain, raw: DataFrame) -> DataFrame:
    """domain, metric, day, n and sketch, for every day with a value of the metric."""
    timed = domain.conform(raw).where(F.col("timestamp").isNotNull())
    sketches = {m: F.kll_sketch_agg_double(F.col(m).cast("double"), ACCURACY) for m in domain.saved_metrics}
    days = timed.groupBy(F.col("timestamp").cast("date").alias("day")).agg(
        *[F.count(m).alias(f"n_{m}") for m in sketches], *[s.alias(m) for m, s in sketches.items()])
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"n_{m}").alias("n"), F.col(m).alias("sketch"))
                        for m in sketches])
    return days.select(F.lit(domain.name).alias("domain"), "day", F.inline(entries)).where("n > 0").select(
        "domain", "metric", "day", "n", "sketch")


def add_days(raws: dict[str, DataFrame], table: str) -> DataFrame:
    """Add the days of the given tables to the stored sketches and return them all.

    A day that comes again replaces its sketch if it has grown, and else changes nothing.
    """
    fresh = union_all([daily_sketches(DOMAINS[name], raw) for name, raw in raws.items()])
    return merge_into_table(fresh.sparkSession, table, fresh, ["domain", "metric", "day"], keep_latest("n"))


def running_quartiles(sketches: DataFrame) -> DataFrame:
    """Count and quartiles of all values up to each day."""
    so_far = sketches.select("domain", "metric", F.col("day").alias("_day"), F.col("n").alias("_n"), "sketch")
    merged = sketches.select("domain", "metric", "day").join(so_far, ["domain", "metric"]).where("_day <= day").groupBy(
        "domain", "metric", "day").agg(F.sum("_n").alias("n"), F.kll_merge_agg_double("sketch", ACCURACY).alias("all"))
    return merged.select("domain", "metric", "day", "n", *[
        F.kll_sketch_get_quantile_double("all", F.lit(share)).alias(name) for name, share in QUARTILES.items()])


def run_robust_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return running_quartiles(add_days(raw_tables(spark, folder), "quantile_sketches_" + uuid.uuid4().hex[:12]))
