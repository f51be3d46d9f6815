"""Social posts: viral, bot-labelled and over-engaged posts, and hashtag trends.

``is_bot`` is an input label, parsed from text. Hashtags are a ``|``-joined
list in which a tag may repeat; rankings count occurrences unless asked to
count each tag once per post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.functions.scores import percent
from zwatch.operators.components import components
from zwatch.operators.profile import profile
from zwatch.operators.ranking import desc_ties_asc, top_k
from zwatch.operators.rules import holds
from zwatch.operators.sessions import link_close
from zwatch.operators.tags import explode_tags, tag_activity, tag_activity_approx, tag_totals
from zwatch.plans import sql
from zwatch.plans.domains import POSTS, alerts, score
from zwatch.sources.conform import KEEP, POSTS_SPEC, TableSpec, cast_failures, conform
from zwatch.sources.report import report
from zwatch.sources.staging import broadcast_if_small, stored
from zwatch.sources.tables import POSTS as POSTS_TABLE
from zwatch.sources.tables import read_table

VIRAL_LIKES = 1000


def posts(raw: DataFrame) -> DataFrame:
    return conform(raw, POSTS_SPEC)


def post_profile(raw: DataFrame) -> DataFrame:
    """Profile with the bot label as its raw text."""
    spec = TableSpec(POSTS_SPEC.name, tuple((c, KEEP if c == "is_bot" else k) for c, k in POSTS_SPEC.columns))
    typed = conform(raw, spec)
    return profile(typed, ["hashtags", "likes", "retweets", "is_bot"], text_columns=["hashtags", "is_bot"])


def post_baseline(raw: DataFrame, viral_likes: int = VIRAL_LIKES) -> DataFrame:
    c = posts(raw).agg(
        F.avg("likes").alias("likes_mean"),
        F.stddev_samp("likes").alias("likes_std"),
        F.avg("retweets").alias("rt_mean"),
        F.count_if(holds(F.col("is_bot"))).alias("bot_count"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(holds(F.col("likes") > viral_likes)).alias("viral_count"),
    )
    return c.select("likes_mean", "likes_std", "rt_mean", "bot_count",
                    percent("bot_count", "_rows").alias("bot_pct"), "viral_count")


def post_alerts(raw: DataFrame, threshold: float = 3.0) -> DataFrame:
    return alerts(POSTS, posts(raw), threshold=threshold)


def post_top_viral(raw: DataFrame, k: int = 10, threshold: float = 3.0) -> DataFrame:
    cols = ["timestamp", "user_id", "hashtags", "likes", "retweets", "likes_zscore"]
    viral = score(POSTS, posts(raw)).where(F.col("likes_zscore") > threshold).select(*cols)
    return top_k(viral, desc_ties_asc("likes_zscore", cols[:-1]), k)


def hashtag_ranking(raw: DataFrame, k: int = 10, distinct: bool = False) -> DataFrame:
    """Top tags by total likes; ``distinct`` counts a tag once per post."""
    totals = tag_totals(posts(raw), "hashtags", "likes", distinct=distinct)
    return top_k(totals, [F.col("total_engagement").desc_nulls_last(), F.col("hashtag").asc_nulls_last()], k)


def post_hashtags_exploded(raw: DataFrame) -> DataFrame:
    flat = explode_tags(raw.select("post_id", "hashtags"), "hashtags", position="position")
    return flat.select("post_id", "position", "hashtag")


def bot_activity(raw: DataFrame) -> DataFrame:
    return tag_activity(posts(raw), "hashtags", "is_bot", "user_id")


def bot_accounts_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    return tag_activity_approx(posts(raw), "hashtags", "is_bot", "user_id", rsd)


# Reference SQL (DuckDB dialect) over the raw tables.

_BASE = f"""with r as ({sql.POSTS_TYPED}),
b as (select avg(likes) lm, stddev_samp(likes) lsd from r),
s as (select r.*, case when follower_count + 1 <> 0 then (0.7 * likes + 0.3 * retweets) / (follower_count + 1) end
             engagement_score, {sql.zs('likes', 'lm', 'lsd')} likes_zscore, lm from r, b)"""

POST_ALERTS_SQL = _BASE + """
select post_id, "timestamp", user_id, text, hashtags, likes, retweets, is_bot, follower_count, engagement_score,
  likes_zscore from s where likes_zscore > 3 or is_bot or engagement_score > 2 * lm"""

POST_BASELINE_SQL = f"""with r as ({sql.POSTS_TYPED})
select avg(likes) likes_mean, stddev_samp(likes) likes_std, avg(retweets) rt_mean,
  count(*) filter (where is_bot) bot_count,
  case when count(*) > 0 then 100.0 * count(*) filter (where is_bot) / count(*) end bot_pct,
  count(*) filter (where likes > 1000) viral_count from r"""

POST_TOP_VIRAL_SQL = _BASE + """
select "timestamp", user_id, hashtags, likes, retweets, likes_zscore from s where likes_zscore > 3
order by likes_zscore desc, "timestamp" nulls last, user_id nulls last, hashtags nulls last, likes nulls last,
  retweets nulls last limit 10"""

_TAGS = f"""with r as ({sql.POSTS_TYPED}),
t as (select unnest(string_split(hashtags, '|')) hashtag, likes from r where hashtags is not null)"""

HASHTAG_RANKING_SQL = _TAGS + """
select hashtag, count(*) post_count, avg(likes) avg_likes, sum(likes)::bigint total_engagement from t
group by hashtag order by total_engagement desc nulls last, hashtag limit 10"""

HASHTAG_RANKING_DISTINCT_SQL = f"""with r as ({sql.POSTS_TYPED}),
t as (select unnest(list_distinct(string_split(hashtags, '|'))) hashtag, likes from r where hashtags is not null)
select hashtag, count(*) post_count, avg(likes) avg_likes, sum(likes)::bigint total_engagement from t
group by hashtag order by total_engagement desc nulls last, hashtag limit 10"""

POST_HASHTAGS_EXPLODED_SQL = """select post_id, cast(generate_subscripts(string_split(hashtags, '|'), 1) as integer)
  position, unnest(string_split(hashtags, '|')) hashtag from posts where hashtags is not null"""

BOT_ACTIVITY_SQL = f"""with r as ({sql.POSTS_TYPED}),
t as (select unnest(list_distinct(string_split(hashtags, '|'))) hashtag, is_bot, user_id from r
      where hashtags is not null)
select hashtag, count(*) posts, count(*) filter (where is_bot) bot_posts,
  count(*) filter (where is_bot) / count(*) bot_share,
  count(distinct case when is_bot then user_id end) bot_accounts from t group by hashtag"""

POSTS_CONFORM_SQL = sql.POSTS_TYPED


POST_PROFILE_SQL = sql.profile_sql(sql.POSTS_TYPED.replace(
    "case when lower(is_bot) = 'true' then true when lower(is_bot) = 'false' then false end as is_bot", "is_bot"),
    ["hashtags", "likes", "retweets", "is_bot"], ["hashtags", "is_bot"])


# Entry points over a data folder: read the raw table and run the query.

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POSTS_TABLE)


def run_posts_conform(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    report("posts cast failures", cast_failures(raw, POSTS_SPEC))
    return posts(raw)


def run_post_profile(spark: SparkSession, folder: str) -> DataFrame:
    return post_profile(_raw(spark, folder))


def run_post_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return post_baseline(_raw(spark, folder))


def run_post_top_viral(spark: SparkSession, folder: str) -> DataFrame:
    return post_top_viral(_raw(spark, folder))


def run_hashtag_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return hashtag_ranking(_raw(spark, folder))


def run_hashtag_ranking_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return hashtag_ranking(_raw(spark, folder), distinct=True)


def run_post_hashtags_exploded(spark: SparkSession, folder: str) -> DataFrame:
    return post_hashtags_exploded(_raw(spark, folder))


def run_bot_activity(spark: SparkSession, folder: str) -> DataFrame:
    return bot_activity(_raw(spark, folder))


def run_bot_accounts_approx(spark: SparkSession, folder: str) -> DataFrame:
    return bot_accounts_approx(_raw(spark, folder))


def post_bot_model(raw: DataFrame, folds: int = 3) -> DataFrame:
    """Bot probability for every distinct post from content and engagement."""
    from zwatch.operators.botmodel import score_bots

    return score_bots(posts(raw), folds)


def run_post_bot_model(spark: SparkSession, folder: str) -> DataFrame:
    return post_bot_model(_raw(spark, folder))


def bot_networks(raw: DataFrame, window_minutes: int = 10) -> DataFrame:
    """Bot-labelled accounts and the network that each belongs to.

    Accounts are tied together by posting the same text at most
    ``window_minutes`` apart, over any number of such links. A network is named
    after its smallest ``user_id``; an account without links is one of its own.
    """
    bots = posts(raw).where(F.col("is_bot") & F.col("timestamp").isNotNull() & F.col("text").isNotNull())
    # Texts can be long: their digests are compared instead.
    points = stored(bots.select(F.unhex(F.sha2("text", 256)).alias("digest"), "timestamp", "user_id").distinct(),
                    "bot-posts")
    links = stored(link_close(points, ["digest"], "user_id", F.make_dt_interval(mins=F.lit(window_minutes))), "bot-links")
    found = broadcast_if_small(components(links).withColumnRenamed("node", "user_id"))
    accounts = stored(points.select("user_id").distinct().join(found, "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("network_id")), "bot-accounts")
    sizes = accounts.groupBy("network_id").agg(F.count(F.lit(1)).alias("accounts"))
    return accounts.join(sizes, "network_id").select("user_id", "network_id", "accounts")


def run_bot_networks(spark: SparkSession, folder: str) -> DataFrame:
    return bot_networks(_raw(spark, folder))
