"""When hashtags burst, judged by their share of all posts at the time.

In a burst, a tag's odds have doubled. Every hour gives evidence for or against
that, and a two-state model picks the runs of hours that are best explained by
bursts, each of which must earn the price of its start.
"""

from __future__ import annotations

import math
import sys
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zwatch.functions.time import as_event_time, hour_start
from zwatch.operators.tags import explode_tags
from zwatch.plans.domains import POSTS
from zwatch.sources.io import save_table
from zwatch.sources.staging import broadcast_if_small, stored
from zwatch.sources.tables import read_table

# The model travels to executors by value, so workers don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def best_bursts(hours: list[dict], share: float, price: float) -> list[tuple[int, int, int, float]]:
    """First hour, last hour, posts and gain of the runs of hours with the greatest gain after their price.

    ``hours`` are the hours with posts of the tag, in order: their number, these
    posts, all posts of the hour and all posts of earlier hours. Hours between
    them only cost, so bursts begin and end in given hours.
    """
    cost = math.log1p(share)
    closed, closed_runs = 0.0, None
    running, start, tagged, before = -math.inf, 0, 0, (0.0, None)
    last_end = 0
    for i, hour in enumerate(hours):
        gain = hour["tagged"] * math.log(2) - hour["posts"] * cost
        stay = running - (hour["earlier"] - last_end) * cost
        if stay >= closed - price:
            running, tagged = stay + gain, tagged + hour["tagged"]
        else:
            running, start, tagged, before = closed - price + gain, i, hour["tagged"], (closed, closed_runs)
        last_end = hour["earlier"] + hour["posts"]
        if running > closed:
            run = (hours[start]["hour_no"], hour["hour_no"], tagged, running - before[0] + price)
            closed, closed_runs = running, (before[1], run)
    runs = []
    while closed_runs:
        closed_runs, run = closed_runs
        runs.append(run)
    return runs[::-1]


def trend_bursts(posts_raw: DataFrame, table: str) -> DataFrame:
    """Write all bursts as a table, replacing earlier contents, and return one report row per hashtag."""
    posts = POSTS.conform(posts_raw).where(F.col("timestamp").isNotNull()).dropDuplicates(["post_id"])
    timed = stored(posts.select("hashtags", hour_start("timestamp").alias("hour")), "timed-posts")
    # One row per hour, so a single task may number them.
    by_hour = Window.orderBy("hour")
    hours = stored(timed.groupBy("hour").agg(F.count(F.lit(1)).alias("posts")).select(
        "hour", "posts", F.row_number().over(by_hour).alias("hour_no"),
        (F.sum("posts").over(by_hour) - F.col("posts")).alias("earlier")), "post-hours")
    n_hours, n_posts = hours.agg(F.count(F.lit(1)), F.sum("posts")).first()
    counts = explode_tags(timed, "hashtags", distinct=True).groupBy("hashtag", "hour").agg(F.count(F.lit(1)).alias("tagged"))
    series = stored(counts.join(broadcast_if_small(hours), "hour").groupBy("hashtag").agg(
        F.sum("tagged").alias("posts"),
        F.array_sort(F.collect_list(F.struct("hour_no", "tagged", "posts", "earlier"))).alias("hours")), "tag-hours")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(tag, *run) for tag, posts, hours in zip(batch.hashtag, batch.posts, batch.hours)
                                for run in best_bursts(list(hours), posts / n_posts, math.log(n_hours))],
                               columns=["hashtag", "first_no", "last_no", "posts", "gain"])

    found = series.mapInPandas(find, "hashtag string, first_no int, last_no int, posts long, gain double")
    for side in ("first", "last"):
        named = hours.select(F.col("hour_no").alias(f"{side}_no"), F.col("hour").alias(f"{side}_hour"))
        found = found.join(broadcast_if_small(named), f"{side}_no")
    bursts = save_table(found.select("hashtag", "first_hour", "last_hour", "posts", "gain",
                                     (F.col("last_no") - F.col("first_no") + 1).alias("hours")), table)
    top = F.max_by(F.struct("first_hour", "last_hour"), F.struct("gain", -F.unix_seconds(as_event_time("first_hour"))))
    per_tag = bursts.groupBy("hashtag").agg(F.count(F.lit(1)).alias("bursts"), F.sum("hours").alias("burst_hours"),
                                            top.alias("top"))
    return series.select("hashtag", "posts").join(per_tag, "hashtag", "left").select(
        "hashtag", "posts", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("bursts", "burst_hours")],
        F.col("top.first_hour").alias("top_start"), F.col("top.last_hour").alias("top_end"))


def run_trend_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return trend_bursts(read_table(spark, folder, POSTS.table), "trend_bursts_" + uuid.uuid4().hex[:12])
