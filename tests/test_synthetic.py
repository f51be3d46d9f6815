import pytest
from pyspark.sql import functions as F

from zwatch.plans.domains import IOT, LOGS, ORDERS, POSTS, TRADES, score
from zwatch.sources import synthetic
from zwatch.sources.tables import read_table

N = 1_440_000


def _alerts(domain, df):
    return score(domain, df).where(domain.alert_test()).count()


def _moments(df, c):
    r = df.agg(F.avg(c), F.stddev_samp(c)).first()
    return r[0], r[1]


def test_synth_iot_distribution(spark, sf001):
    df = synthetic.synth_iot(read_table(spark, sf001, "sensors"), N).cache()
    assert df.count() == N
    assert df.select("sensor_id", "timestamp").distinct().count() == N
    m, s = _moments(df, "temperature")
    assert abs(m - 25.15) <= 0.02 and abs(s - 2.50) <= 0.02
    m, s = _moments(df, "humidity")
    assert abs(m - 49.65) <= 0.05 and abs(s - 10.55) <= 0.05
    assert abs(_alerts(IOT, df) - 28_300) <= 0.03 * 28_300
    df.unpersist()


def test_synth_trades_distribution(spark, sf001):
    df = synthetic.synth_trades(read_table(spark, sf001, "trades"), N).cache()
    m, s = _moments(df, "price_change_pct")
    assert abs(m) <= 0.01 and abs(s - 1.217) <= 0.01
    m, s = _moments(df, "volume")
    assert abs(m - 1099) <= 15 and abs(s - 2766) <= 40
    assert abs(_alerts(TRADES, df) - 45_100) <= 0.03 * 45_100
    assert df.where(F.dayofweek("timestamp").isin(1, 7)).count() == 0
    df.unpersist()


def test_synth_orders_distribution(spark, sf001):
    df = synthetic.synth_orders(read_table(spark, sf001, "shop_orders"), N).cache()
    m, s = _moments(df, "quantity")
    assert abs(m - 2.09) <= 0.02 and abs(s - 2.63) <= 0.03
    m, _ = _moments(df, "total_amount")
    assert abs(m - 634) <= 5
    assert 50_800 <= _alerts(ORDERS, df) <= 59_200
    df.unpersist()


def test_synth_logs_distribution(spark, sf001):
    df = synthetic.synth_logs(read_table(spark, sf001, "server_logs"), N).cache()
    m, s = _moments(df, "response_time_ms")
    assert abs(m - 297) <= 5 and abs(s - 1217) <= 40
    share = df.where("status_code >= 400").count() / N * 100
    assert abs(share - 6.42) <= 0.1
    assert abs(_alerts(LOGS, df) - 96_100) <= 0.03 * 96_100
    df.unpersist()


def test_synth_posts_distribution(spark, sf001):
    df = synthetic.synth_posts(read_table(spark, sf001, "posts"), N).cache()
    m, s = _moments(df, "likes")
    assert abs(m - 149) <= 5 and abs(s - 991) <= 40
    share = df.where("is_bot").count() / N * 100
    assert abs(share - 6.43) <= 0.1
    assert abs(_alerts(POSTS, df) - 103_400) <= 0.03 * 103_400
    df.unpersist()


@pytest.mark.parametrize("make,table", [
    (synthetic.synth_iot, "sensors"), (synthetic.synth_trades, "trades"), (synthetic.synth_orders, "shop_orders"),
    (synthetic.synth_logs, "server_logs"), (synthetic.synth_posts, "posts")])
def test_same_rows_on_any_partitioning(spark, sf001, make, table):
    src = read_table(spark, sf001, table)
    a = make(src, 5000, 7, partitions=1)
    b = make(src, 5000, 7, partitions=13)

    def digest(df):
        return df.select(F.bit_xor(F.xxhash64(*df.columns)).alias("h"), F.count(F.lit(1)).alias("n")).first()

    assert digest(a) == digest(b)
    assert digest(a) != digest(make(src, 5000, 8, partitions=1))
