"""Small hand-built tables with odd rows; expected values worked out by hand.

All rows here are made up for the tests, including the deliberately malformed
texts (NaN, ERR, empty, padded or impossible values).
"""

import datetime as dt

import pytest

from zwatch.operators.baseline import fit_group_baseline, group_zscores
from zwatch.plans import iot, logs, posts
from zwatch.plans.crossdomain import domain_summary
from zwatch.plans.domains import DOMAINS

T0 = dt.datetime(2026, 3, 1)
READINGS = "timestamp string, sensor_id string, temperature string, humidity string, pressure string, " \
           "location string, received_at timestamp_ntz"


def readings(spark, temps, sensors=None, humidity="50"):
    sensors = sensors or ["S1"] * len(temps)
    rows = [("2026-03-01 00:00:00", s, t, humidity, "1013", "001", T0) for t, s in zip(temps, sensors)]
    return spark.createDataFrame(rows, READINGS)


def temp_scores(df):
    return [r.temp_zscore for r in iot.iot_flags(df).select("temp_zscore").collect()]


def test_strict_threshold_is_not_an_alert(spark):
    df = readings(spark, ["0"] * 17 + ["3", "-3"])
    base = iot.iot_baseline(df).first()
    assert base.temp_mean == pytest.approx(0.0) and base.temp_std == pytest.approx(1.0)
    assert max(temp_scores(df)) == pytest.approx(3.0)
    assert iot.iot_alerts(df).count() == 0


def test_smallest_group_that_alerts(spark):
    df = readings(spark, ["0"] * 10 + ["100"])
    assert iot.iot_baseline(df).first().temp_std == pytest.approx(30.151134, abs=1e-6)
    assert max(temp_scores(df)) == pytest.approx(3.015113, abs=1e-6)
    assert iot.iot_alerts(df).count() == 1


def test_group_too_small(spark):
    df = readings(spark, ["0"] * 9 + ["100"])
    assert max(temp_scores(df)) == pytest.approx(2.846050, abs=1e-6)
    assert iot.iot_alerts(df).count() == 0


def test_grouped_against_global(spark):
    df = readings(spark, ["0"] * 10 + ["100"] + ["1000"] * 11, ["A"] * 11 + ["B"] * 11)
    assert max(temp_scores(df)) == pytest.approx(0.994099, abs=1e-6)
    assert iot.iot_alerts(df).count() == 0
    grouped = iot.iot_sensor_alerts(df).collect()
    assert [(r.sensor_id, r.temperature) for r in grouped] == [("A", 100.0)]


def test_constant_and_single_values(spark):
    for temps in (["5", "5", "5"], ["5"]):
        df = readings(spark, temps)
        assert set(temp_scores(df)) == {None}
        guarded = iot.iot_guarded_scores(df).select("temp_zscore").collect()
        assert {r[0] for r in guarded} == {0.0}
        per_sensor = iot.iot_sensor_scores(df).select("temp_zscore").collect()
        assert {r[0] for r in per_sensor} == {0.0}


def test_nan_and_malformed_measures_are_null(spark):
    df = readings(spark, ["0"] * 10 + ["100", "NaN", "ERR", "", " 0 ", None])
    scores = iot.iot_flags(df).select("temperature", "temp_zscore").collect()
    assert sum(1 for r in scores if r.temperature is None) == 4
    assert all(r.temp_zscore is None for r in scores if r.temperature is None)
    assert iot.iot_alerts(df).count() == 1


def test_null_key_is_its_own_group_and_unseen_key_scores_zero(spark):
    df = readings(spark, ["1", "2", "3", "10", "20"], [None, None, None, "S2", "S3"])
    typed = iot.readings(df)
    scored = {(r.sensor_id, r.temperature): r.temp_zscore
              for r in group_zscores(typed, {"temp": "temperature"}, ["sensor_id"]).collect()}
    assert scored[(None, 2.0)] == pytest.approx(0.0) and scored[(None, 3.0)] == pytest.approx(1.0)
    known = fit_group_baseline(typed.where("sensor_id is null"), {"temp": "temperature"}, ["sensor_id"])
    unseen = group_zscores(typed, {"temp": "temperature"}, ["sensor_id"], baseline=known)
    assert {r.temp_zscore for r in unseen.where("sensor_id = 'S2'").collect()} == {0.0}


LOGS = "timestamp string, server_id string, endpoint string, method string, status_code string, " \
       "response_time_ms string, bytes_sent string, user_agent string, ip_address string, received_at timestamp_ntz"


def test_status_rules_and_null_latency(spark):
    rows = [("2026-03-17 00:00:00", "web01", "/a", "GET", s, rt, "5000", "ua", "10.0.0.1", T0)
            for s, rt in [("500", None), ("200", None), ("399", "10"), ("400", "10"), ("-", "10"), (" 404 ", "10")]]
    df = spark.createDataFrame(rows, LOGS)
    got = sorted(r.status_code for r in logs.log_alerts(df).collect())
    assert got == [400, 404, 500]


def test_casts(spark):
    df = readings(spark, ["abc"], ["007"])
    row = iot.readings(df).first()
    assert row.sensor_id == "007" and row.temperature is None
    posts_raw = spark.createDataFrame(
        [(1, "2026-02-30 10:00:00", "u", "t", "#a", "1.5", "2", "True", "0"),
         (2, "2026-03-20 10:00:00", "u", "t", "#a", "3", "2", "FALSE", "0"),
         (3, "2026-03-20 10:00:00", "u", "t", "#a", "3", "2", "yes", "0")],
        "post_id long, timestamp string, user_id string, text string, hashtags string, likes string, "
        "retweets string, is_bot string, follower_count string")
    typed = {r.post_id: r for r in posts.posts(posts_raw).collect()}
    assert typed[1].likes is None and typed[1].is_bot is True and typed[1].timestamp is None
    assert typed[2].is_bot is False and typed[3].is_bot is None
    assert typed[2].timestamp == dt.datetime(2026, 3, 20, 10)


POSTS = "post_id long, timestamp string, user_id string, text string, hashtags string, likes string, " \
        "retweets string, is_bot string, follower_count string"


def test_engagement_score(spark):
    df = spark.createDataFrame([(1, "2026-03-20 00:00:00", "u", "t", "#a", "100", "10", "False", "0")], POSTS)
    from zwatch.plans.domains import POSTS as POSTS_DOMAIN, score

    assert score(POSTS_DOMAIN, posts.posts(df)).first().engagement_score == pytest.approx(73.0)


def test_hashtag_counting(spark):
    df = spark.createDataFrame([
        (1, "2026-03-20 00:00:00", "u", "t", "#a|#a|#b", "10", "0", "False", "1"),
        (2, "2026-03-20 00:00:00", "u", "t", "#b", "20", "0", "False", "1"),
        (3, "2026-03-20 00:00:00", "u", "t", None, "7", "0", "False", "1"),
        (4, "2026-03-20 00:00:00", "u", "t", "", "1", "0", "False", "1"),
    ], POSTS)
    occ = {r.hashtag: (r.post_count, r.avg_likes, r.total_engagement) for r in posts.hashtag_ranking(df).collect()}
    assert occ["#b"] == (2, 15.0, 30) and occ["#a"] == (2, 10.0, 20) and occ[""] == (1, 1.0, 1)
    dis = {r.hashtag: (r.post_count, r.avg_likes, r.total_engagement)
           for r in posts.hashtag_ranking(df, distinct=True).collect()}
    assert dis["#b"] == (2, 15.0, 30) and dis["#a"] == (1, 10.0, 10)
    flat = posts.post_hashtags_exploded(df).collect()
    assert sorted((r.post_id, r.position, r.hashtag) for r in flat) == [
        (1, 1, "#a"), (1, 2, "#a"), (1, 3, "#b"), (2, 1, "#b"), (4, 1, "")]


def test_ties_break_on_lowest_ids(spark):
    temps = (["0"] * 40 + ["100"]) * 3
    sensors = ["C"] * 41 + ["A"] * 41 + ["B"] * 41
    top = iot.iot_top_sensors(readings(spark, temps, sensors), k=2).collect()
    assert [(r.sensor_id, r.alerts) for r in top] == [("A", 1), ("B", 1)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], READINGS)
    assert iot.iot_alerts(empty).count() == 0
    s = iot.iot_summary(empty).first()
    assert s.total == 0 and s.total_alerts == 0 and s.total_pct is None
    prof = {r.column_name: r for r in iot.iot_profile(empty).collect()}
    assert prof["temperature"]["count"] == 0 and prof["temperature"].mean is None
    q = {r.column_name: r for r in iot.iot_quartiles(empty).collect()}
    assert q["humidity"]["count"] == 0 and q["humidity"].q50 is None
    raws = {name: spark.createDataFrame([], ", ".join(
        f"{c} {'timestamp_ntz' if c == 'received_at' else ('bigint' if c in ('trade_id', 'order_id', 'post_id') else 'string')}"
        for c in d.spec.names)) for name, d in DOMAINS.items()}
    summary = {r.domain: r for r in domain_summary(raws).collect()}
    assert all(summary[n].records == 0 and summary[n].alerts == 0 and summary[n].alert_pct is None for n in DOMAINS)
    assert summary[None].records == 0


def test_scores_survive_rescaling(spark):
    temps = [str(v) for v in [1, 2, 3, 4, 50, 6, 7, 8, 9, 10, 11, 12]]
    scaled = [str(float(v) * 7.5) for v in temps]
    a = [r.temp_zscore for r in iot.iot_guarded_scores(readings(spark, temps)).collect()]
    b = [r.temp_zscore for r in iot.iot_guarded_scores(readings(spark, scaled)).collect()]
    assert a == pytest.approx(b)
    assert all(x >= 0 for x in a)


def test_higher_threshold_only_removes_alerts(spark, sf001):
    raw = iot._raw(spark, sf001)
    low = {tuple(r) for r in iot.iot_alerts(raw, 3.0).collect()}
    high = {tuple(r) for r in iot.iot_alerts(raw, 4.0).collect()}
    assert high <= low and len(high) < len(low)
