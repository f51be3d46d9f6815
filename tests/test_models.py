from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from zwatch.plans import iot, posts
from zwatch.sources.tables import read_table


def test_bot_model_quality(spark, sf001):
    raw = read_table(spark, sf001, "posts")
    scored = posts.post_bot_model(raw)
    assert scored.count() == raw.select("post_id").distinct().count()
    labels = posts.posts(raw).dropDuplicates(["post_id"]).where("is_bot is not null").select(
        "post_id", F.col("is_bot").cast("double").alias("label"))
    joined = scored.join(labels, "post_id").cache()
    auc = BinaryClassificationEvaluator(rawPredictionCol="bot_probability", labelCol="label").evaluate(joined)
    acc, base = joined.agg(F.avg((F.col("predicted_bot").cast("double") == F.col("label")).cast("double")),
                           F.avg((F.col("label") == 0).cast("double"))).first()
    assert auc >= 0.90
    assert acc >= base
    assert scored.where((F.col("bot_probability") < 0) | (F.col("bot_probability") > 1)).count() == 0


def test_injection_is_reproducible_and_labelled(spark, odd):
    raw = read_table(spark, odd, "sensor_readings")
    a = iot.inject_anomalies(raw, seed=3)
    b = iot.inject_anomalies(raw.repartition(7), seed=3)
    key = [c for c in a.columns]
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)
    plain = iot.readings(raw)
    assert a.count() == plain.count()
    shifted = a.where("injected and temperature is not null").count()
    assert shifted > 0
    assert key[-1] == "injected"


def test_injection_recall_bounds(spark, sf001):
    r = iot.injection_recall(read_table(spark, sf001, "sensor_readings")).first()
    assert r.recall >= 0.9 and r.precision >= 0.5
    assert r.precision == r.true_positives / r.flagged
