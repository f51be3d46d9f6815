"""Laws that tie queries to each other, and brute-force checks in pandas."""

import pytest
from pyspark.sql import functions as F

from zwatch.plans import iot, logs, orders, posts, trades
from zwatch.plans.domains import IOT


@pytest.fixture(scope="module")
def readings_raw(spark, odd):
    return iot._raw(spark, odd)


def test_flags_keep_every_row_and_mark_the_alerts(readings_raw):
    flags = iot.iot_flags(readings_raw)
    assert flags.count() == readings_raw.count()
    assert flags.where("is_anomaly is null").count() == 0
    flagged = flags.where("is_anomaly").select(*IOT.alert_columns)
    assert sorted(flagged.collect(), key=str) == sorted(iot.iot_alerts(readings_raw).collect(), key=str)


def test_guarded_scores_equal_plain_scores_where_defined(readings_raw):
    plain = iot.iot_flags(readings_raw).select("temp_zscore").collect()
    guarded = iot.iot_guarded_scores(readings_raw).select("temp_zscore").collect()
    assert len(plain) == len(guarded)
    assert all(g[0] >= 0 for g in guarded if g[0] is not None)
    assert sorted(p[0] for p in plain if p[0] is not None) == pytest.approx(
        sorted(g[0] for g in guarded if g[0] is not None))


def test_sensor_summary_matches_pandas(readings_raw):
    pdf = iot.readings(readings_raw).select("sensor_id", "temperature", "humidity").toPandas()
    pdf["key"] = pdf["sensor_id"].fillna("\0null")

    def z(col):
        g = pdf.groupby("key")[col]
        mean, std = g.transform("mean"), g.transform("std")
        score = ((pdf[col] - mean).abs() / std).where(std > 0, 0.0)
        return score.where(pdf[col].notna())

    t, h = z("temperature") > 3, z("humidity") > 3
    got = iot.iot_sensor_summary(readings_raw).first()
    assert got.total_readings == len(pdf)
    assert got.temp_anomalies == int(t.sum()) and got.humid_anomalies == int(h.sum())
    assert got.total_anomalies == int((t | h).sum())
    ranking = iot.iot_sensor_ranking(readings_raw).collect()
    counts = pdf[t | h].groupby("key").size()
    best = sorted(((-n, k) for k, n in counts.items()))[:5]
    assert [(r.sensor_id or "\0null", r.anomaly_count) for r in ranking] == [(k, -n) for n, k in best]


def test_location_rollup_adds_up(readings_raw):
    rows = iot.location_alerts(readings_raw).collect()
    assert sum(r.readings for r in rows) == readings_raw.count()
    assert sum(r.alerts for r in rows) == iot.iot_alerts(readings_raw).count()


def test_trade_patterns_law(spark, odd):
    raw = trades._raw(spark, odd)
    pats = trades.trade_patterns(raw)
    price_hits = trades.trade_alerts(raw).where("price_zscore > 3").count()
    assert pats.where("pattern in ('crash', 'pump')").count() == price_hits
    assert pats.count() == trades.trade_alerts(raw).count()


def test_order_patterns_never_empty(spark, odd):
    pats = orders.order_patterns(orders._raw(spark, odd))
    assert pats.count() > 0 and pats.where(F.size("patterns") == 0).count() == 0


def test_incident_requests_add_up(spark, odd):
    raw = logs._raw(spark, odd)
    inc = logs.log_incidents(raw)
    timed = logs.logs(raw).where("timestamp is not null").count()
    assert inc.agg(F.sum("requests")).first()[0] == timed
    assert inc.where("spike_zscore < 0 or spike_zscore is null").count() == 0


def test_bot_activity_counts_posts_per_tag(spark, odd):
    raw = posts._raw(spark, odd)
    pdf = posts.posts(raw).select("hashtags", "is_bot", "user_id").toPandas()
    expected = {}
    for tags, bot, user in pdf.itertuples(index=False):
        if tags is None:
            continue
        for tag in set(tags.split("|")):
            e = expected.setdefault(tag, [0, 0, set()])
            e[0] += 1
            if bot is True:
                e[1] += 1
                e[2].add(user)
    got = {r.hashtag: r for r in posts.bot_activity(raw).collect()}
    assert set(got) == set(expected)
    for tag, (n, b, users) in expected.items():
        assert (got[tag].posts, got[tag].bot_posts, got[tag].bot_accounts) == (n, b, len(users))


def test_trade_corrections_match_pandas(spark, odd):
    raw = trades._raw(spark, odd)
    got = {r.trade_id: r for r in trades.trade_corrections(raw).collect()}
    pdf = trades.trades(raw).toPandas()

    def z(col):
        values = pdf[col].astype("float64")
        return ((values - values.mean()) / values.std(ddof=1)).abs()

    pdf["alert"] = ((z("price_change_pct") > 3) | (z("volume") > 3)).fillna(False)
    want = {}
    for tid, g in pdf.groupby("trade_id"):
        versions = g.drop_duplicates("received_at").sort_values("received_at")
        if len(versions) < 2:
            continue
        first, latest = versions.iloc[0], versions.iloc[-1]
        want[tid] = (len(versions), first.price, latest.price, bool(first.alert), bool(latest.alert))
    assert set(got) == set(want) and got
    for tid, (n, p0, p1, a0, a1) in want.items():
        r = got[tid]
        assert r.versions == n
        assert (r.first_price is None and p0 != p0) or r.first_price == p0
        assert (r.latest_price is None and p1 != p1) or r.latest_price == p1
        assert (r.first_alert, r.latest_alert, r.alert_changed) == (a0, a1, a0 != a1)
