"""Delimited tag lists: flattening, rankings and per-tag activity.

Tags arrive as one text column joined by a separator. Splitting keeps
repeats and empty tokens (empty text gives one empty tag; NULL gives none).
Per-tag aggregates use partial aggregation, so a tag carried by a third of
all rows still sends one partial row per task through the shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zwatch.operators.rules import holds


def split_tags(c: Column | str, sep: str = "|") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.split(col, re.escape(sep), -1)


def explode_tags(df: DataFrame, column: str, sep: str = "|", distinct: bool = False, name: str = "hashtag",
                 position: str | None = None) -> DataFrame:
    """One row per token; with ``position``, its 1-based place in the row."""
    tokens = split_tags(column, sep)
    if distinct:
        tokens = F.array_distinct(tokens)
    others = [c for c in df.columns]
    if position:
        return df.select(*others, F.posexplode(tokens).alias("_pos", name)).withColumn(
            position, (F.col("_pos") + 1).cast("int")).drop("_pos")
    return df.select(*others, F.explode(tokens).alias(name))


def tag_totals(df: DataFrame, column: str, measure: str, distinct: bool = False, sep: str = "|") -> DataFrame:
    """``hashtag, post_count, avg_likes, total_engagement`` over token occurrences."""
    tags = explode_tags(df.select(column, measure), column, sep, distinct)
    return tags.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.avg(measure).alias("avg_likes"),
        F.sum(F.col(measure).cast("long")).alias("total_engagement"),
    )


def tag_activity(df: DataFrame, column: str, flag: str, account: str, sep: str = "|") -> DataFrame:
    """Rows, flagged rows, their share and distinct flagged accounts per tag.

    Aggregated first per (tag, account) and then per tag, so the distinct
    count needs no expansion of the rows.
    """
    tags = explode_tags(df.select(column, flag, account), column, sep, distinct=True)
    flagged = holds(F.col(flag))
    per_account = tags.groupBy("hashtag", account).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(flagged).alias("_b"))
    per_tag = per_account.groupBy("hashtag").agg(
        F.sum("_n").alias("posts"),
        F.sum("_b").alias("bot_posts"),
        F.count_if((F.col("_b") > 0) & F.col(account).isNotNull()).alias("bot_accounts"),
    )
    return per_tag.select("hashtag", "posts", "bot_posts",
                          (F.col("bot_posts") / F.col("posts")).alias("bot_share"), "bot_accounts")


def tag_activity_approx(df: DataFrame, column: str, flag: str, account: str, rsd: float = 0.01,
                        sep: str = "|") -> DataFrame:
    """Exact flagged rows and a HyperLogLog++ estimate of distinct flagged accounts per tag."""
    tags = explode_tags(df.select(column, flag, account), column, sep, distinct=True)
    flagged = holds(F.col(flag))
    return tags.groupBy("hashtag").agg(
        F.count_if(flagged).alias("bot_posts"),
        F.approx_count_distinct(F.when(flagged, F.col(account)), rsd).alias("approx_bot_accounts"),
    )
