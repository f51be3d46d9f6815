"""Recognising bot posts with a cross-fitted logistic regression (Spark ML).

Features come from the post's engagement (likes, reposts, followers and
their ratio, as logarithms), its text length and its hashtags (hashed
token counts). Posts are split into folds by a hash of ``post_id``; each
fold is scored by a model trained on the other folds, so a post's own label
never feeds its own score. Unlabelled posts are scored by the model of
their fold too. Training is Spark ML's distributed L-BFGS over the whole
table; no rows are sampled.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zwatch.functions.scores import weighted_ratio
from zwatch.operators.tags import split_tags
from zwatch.sources.staging import stored

NUMERIC = ["log_likes", "log_retweets", "log_followers", "log_engagement", "text_length", "n_tags",
           "no_followers", "no_likes"]


def post_features(posts: DataFrame) -> DataFrame:
    """Model inputs per post; NULL inputs become 0 plus a missing indicator."""
    def log1p(c):
        return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))
    engagement = weighted_ratio({"likes": 0.7, "retweets": 0.3}, "follower_count", 1.0)
    tags = F.coalesce(split_tags("hashtags"), F.array().cast("array<string>"))
    return posts.select(
        "post_id", "is_bot",
        log1p("likes").alias("log_likes"),
        log1p("retweets").alias("log_retweets"),
        log1p("follower_count").alias("log_followers"),
        F.log1p(F.greatest(F.coalesce(engagement, F.lit(0.0)), F.lit(0.0))).alias("log_engagement"),
        F.log1p(F.coalesce(F.length("text"), F.lit(0)).cast("double")).alias("text_length"),
        F.size(tags).cast("double").alias("n_tags"),
        F.col("follower_count").isNull().cast("double").alias("no_followers"),
        F.col("likes").isNull().cast("double").alias("no_likes"),
        tags.alias("tags"),
    )


def _pipeline() -> Pipeline:
    hashed = HashingTF(inputCol="tags", outputCol="tag_features", numFeatures=1 << 12)
    assembled = VectorAssembler(inputCols=[*NUMERIC, "tag_features"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100)
    return Pipeline(stages=[hashed, assembled, model])


def score_bots(posts: DataFrame, folds: int = 3, seed: int = 42) -> DataFrame:
    """``post_id, bot_probability, predicted_bot`` for every distinct post."""
    distinct = posts.dropDuplicates(["post_id"])
    # Read by every fold's training and scoring.
    feats = stored(post_features(distinct).withColumn(
        "_fold", F.pmod(F.xxhash64(F.lit(seed), F.col("post_id")), F.lit(folds)).cast("int")), "post-features")
    labelled = feats.where(F.col("is_bot").isNotNull()).withColumn("label", F.col("is_bot").cast("double"))
    # The labelled features are read by every fold's fit; keep them while training only.
    labelled = labelled.persist()
    try:
        models = [_pipeline().fit(labelled.where(F.col("_fold") != k)) for k in range(folds)]
    finally:
        labelled.unpersist()
    scored = None
    for k, model in enumerate(models):
        part = model.transform(feats.where(F.col("_fold") == k)).select(
            "post_id", vector_to_array("probability")[1].alias("bot_probability"))
        scored = part if scored is None else scored.unionByName(part)
    return scored.withColumn("predicted_bot", F.col("bot_probability") >= 0.5)
