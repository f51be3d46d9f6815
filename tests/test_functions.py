import pytest
from pyspark.sql import functions as F

from zwatch.functions import random as R
from zwatch.functions.time import bucket_start


def test_stream_command_line_rejects_bad_parameters():
    from zwatch.streaming.__main__ import main

    args = ["--source", "s", "--baseline", "b", "--sink", "k", "--checkpoint", "c"]
    assert main(["--domain", "web", *args]) == 2
    assert main(["--domain", "iot", "--threshold", "0", *args]) == 2


def test_unknown_input_format_is_rejected(spark):
    from zwatch.sources.tables import read_raw

    with pytest.raises(ValueError):
        read_raw(spark, "/nonexistent", "json")


def test_bucket_minutes_must_divide_an_hour():
    with pytest.raises(ValueError):
        bucket_start("timestamp", 7)


def test_draws_stay_in_range_and_follow_weights(spark):
    df = spark.range(200_000).select(
        R.uniform(1, "u", "id").alias("u"),
        R.choice_index(7, 1, "c", "id").alias("c"),
        R.weighted_choice([1, 2, 3], [0.5, 0.3, 0.2], 1, "w", "id").alias("w"),
        R.normal(10, 2, 1, "n", "id").alias("n"),
        R.exponential(5, 1, "e", "id").alias("e"),
    ).cache()
    r = df.agg(F.min("u"), F.max("u"), F.min("c"), F.max("c"), F.avg("n"), F.stddev("n"), F.avg("e"),
               F.min("e")).first()
    assert 0 <= r[0] and r[1] < 1 and r[2] == 0 and r[3] == 6
    assert abs(r[4] - 10) < 0.05 and abs(r[5] - 2) < 0.05 and abs(r[6] - 5) < 0.1 and r[7] >= 0
    shares = {row.w: row["count"] / 200_000 for row in df.groupBy("w").count().collect()}
    assert abs(shares[1] - 0.5) < 0.01 and abs(shares[2] - 0.3) < 0.01 and abs(shares[3] - 0.2) < 0.01
    df.unpersist()
