import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from zwatch.plans import iot, logs, orders, posts, trades

CASES = [
    ("iot_profile", iot.run_iot_profile, iot.IOT_PROFILE_SQL),
    ("trade_profile", trades.run_trade_profile, trades.TRADE_PROFILE_SQL),
    ("order_profile", orders.run_order_profile, orders.ORDER_PROFILE_SQL),
    ("log_profile", logs.run_log_profile, logs.LOG_PROFILE_SQL),
    ("post_profile", posts.run_post_profile, posts.POST_PROFILE_SQL),
    ("iot_quartiles", iot.run_iot_quartiles, iot.IOT_QUARTILES_SQL),
    ("trade_quartiles", trades.run_trade_quartiles, trades.TRADE_QUARTILES_SQL),
    ("order_quartiles", orders.run_order_quartiles, orders.ORDER_QUARTILES_SQL),
]


@pytest.mark.parametrize("name,query,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profiles_match_reference_sql(spark, request, folder, name, query, reference):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), path, reference)


def test_approx_quartiles_rank_error(spark, sf001):
    got = {r.column_name: r for r in iot.run_iot_quartiles_approx(spark, sf001).collect()}
    typed = iot.readings(iot._raw(spark, sf001))
    for c in iot.MEASURES:
        values = sorted(v[0] for v in typed.select(c).where(F.col(c).isNotNull()).collect())
        n = len(values)
        r = got[c]
        assert r["count"] == n and r.q25 <= r.q50 <= r.q75
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i for i, v in enumerate(values) if v == q]
            assert ranks, "quartile must be a value of the column"
            assert min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_bot_accounts_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {r.hashtag: r for r in posts.run_bot_activity(spark, path).collect()}
    approx = {r.hashtag: r for r in posts.run_bot_accounts_approx(spark, path).collect()}
    assert set(exact) == set(approx)
    for tag, e in exact.items():
        a = approx[tag]
        assert a.bot_posts == e.bot_posts
        if e.bot_accounts == 0:
            assert a.approx_bot_accounts == 0
        else:
            assert abs(a.approx_bot_accounts - e.bot_accounts) <= 0.05 * e.bot_accounts


def test_quartiles_of_tiny_columns(spark):
    from zwatch.operators.quantiles import exact_quartiles

    df = spark.createDataFrame([(5.0, None, 1.0), (None, None, 2.0), (None, None, 3.0), (None, None, 10.0)],
                               "a double, b double, c double")
    got = {r.column_name: r for r in exact_quartiles(df, ["a", "b", "c"]).collect()}
    assert (got["a"].q25, got["a"].q50, got["a"].q75) == (5.0, 5.0, 5.0)
    assert got["b"]["count"] == 0 and got["b"].q50 is None
    assert (got["c"].q25, got["c"].q50, got["c"].q75) == (1.75, 2.5, 4.75)


def test_quartiles_keep_only_values_near_them_apart(spark):
    from pyspark.sql import functions as F

    from zwatch.operators.quantiles import QUARTILES, exact_quartiles, moments_and_brackets, value_frequencies

    # Values spread evenly, values of which a third are equal, and few values.
    df = spark.range(60_001).select(
        F.pmod(F.col("id") * 7919, F.lit(60_001)).cast("double").alias("spread"),
        F.greatest(F.col("id") - 20_000, F.lit(0)).cast("double").alias("tied"),
        F.when(F.col("id") < 5, F.col("id").cast("double")).alias("few"))
    got = {r.column_name: (r.q25, r.q50, r.q75) for r in exact_quartiles(df, df.columns).collect()}
    assert got == {"spread": (15_000, 30_000, 45_000), "tied": (0, 10_000, 25_000), "few": (1, 2, 3)}
    frequencies = value_frequencies(df, moments_and_brackets(df, df.columns, QUARTILES))
    assert frequencies.agg(F.sum("_freq")).first()[0] == 2 * 60_001 + 5
    assert frequencies.count() < 300


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_from_group_statistics_equals_direct_profile(spark, request, folder):
    from zwatch.operators.profile import group_statistics, profile_from_groups

    path = request.getfixturevalue(folder)
    raw = iot._raw(spark, path)
    typed = iot.readings(raw)
    measures = ["temperature", "humidity", "pressure"]
    groups = typed.groupBy("sensor_id").agg(*group_statistics(measures))
    got = {r.column_name: r for r in profile_from_groups(groups, "sensor_id", measures).collect()}
    want = {r.column_name: r for r in iot.iot_profile(raw).collect()}
    assert set(got) == set(want)
    for name, w in want.items():
        g = got[name]
        assert (g.rows, g["count"], g.min, g.max, g.min_text, g.max_text) == (
            w.rows, w["count"], w.min, w.max, w.min_text, w.max_text)
        for field in ("mean", "stddev"):
            a, b = g[field], w[field]
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b)), (name, field, a, b)


def test_profile_from_groups_edge_cases(spark):
    from zwatch.operators.profile import group_statistics, profile, profile_from_groups

    # Made-up rows: a NULL key, a one-value group, NULL measures and an empty table.
    rows = [("a", 1.0), ("a", 3.0), (None, 10.0), ("b", None), ("c", 7.0), (None, None)]
    df = spark.createDataFrame(rows, "k string, x double")
    for data in (df, df.limit(0)):
        groups = data.groupBy("k").agg(*group_statistics(["x"]))
        got = {r.column_name: r for r in profile_from_groups(groups, "k", ["x"]).collect()}
        want = {r.column_name: r for r in profile(data, ["k", "x"], text_columns=["k"]).collect()}
        for name in ("k", "x"):
            g, w = got[name], want[name]
            assert (g.rows, g["count"], g.min, g.max, g.min_text, g.max_text) == (
                w.rows, w["count"], w.min, w.max, w.min_text, w.max_text)
            assert (g.mean is None) == (w.mean is None) and (g.stddev is None) == (w.stddev is None)
            if w.stddev is not None:
                assert abs(g.stddev - w.stddev) < 1e-12 and abs(g.mean - w.mean) < 1e-12
