from pyspark.sql import functions as F

from zwatch.operators import baseline as B
from zwatch.operators.ranking import row_numbers
from zwatch.plans import iot
from zwatch.session import materialize


def _scores(df):
    return sorted(((r.sensor_id, r.temperature, r.temp_zscore) for r in df.select(
        "sensor_id", "temperature", "temp_zscore").collect()), key=str)


def test_hot_key_split_matches_broadcast_join(spark, odd):
    typed = iot.readings(iot._raw(spark, odd))
    metrics = {"temp": "temperature"}
    stats = materialize(B.fit_group_baseline(typed, metrics, ["sensor_id"]))
    keep = ["sensor_id", "temp_mean", "temp_std", B.ROWS]
    broadcast = B.attach_group_baseline(typed, stats.select(*keep), ["sensor_id"])
    split = B.attach_group_baseline(typed, stats.select(*keep), ["sensor_id"], max_broadcast_rows=1,
                                    hot_key_share=0.05)
    score = B.score_columns(metrics, guard=True)
    a, b = broadcast.withColumns(score), split.withColumns(score)
    assert a.count() == b.count() == typed.count()
    assert _scores(a) == _scores(b)
    # The hot sensor (a tenth of all readings) takes the broadcast side of the split.
    hot = stats.where(F.col(B.ROWS) > 0.05 * typed.count()).count()
    assert hot >= 1


def test_row_numbers_are_dense_and_ordered(spark):
    df = spark.createDataFrame([(f"k{i:04d}",) for i in range(997)], "k string").repartition(5)
    got = row_numbers(df, ["k"], partitions=7).orderBy("index").collect()
    assert [r["index"] for r in got] == list(range(997))
    assert [r.k for r in got] == sorted(r.k for r in got)


def test_baseline_ignores_nulls_and_needs_two_values(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,)], "x double")
    row = B.fit_baseline(df, {"x": "x"}, count=True).first()
    assert row.x_mean == 2.0 and row.x_n == 2 and abs(row.x_std - 2 ** 0.5) < 1e-12
    one = B.fit_baseline(spark.createDataFrame([(1.0,)], "x double"), {"x": "x"}).first()
    assert one.x_std is None
