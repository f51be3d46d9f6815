"""Incidents, drift, loads, outages, coverage, split orders, networks and bars against plain versions of themselves."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from zwatch.plans import alertreview, availability, nightly, orders, posts, rawload, trades
from zwatch.plans.crossdomain import raw_tables, run_unified_alerts
from zwatch.plans.domains import IOT, LOGS
from zwatch.sources.tables import READINGS, RETIREMENTS, SENSORS, read_table


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_incidents_join_alerts_at_most_five_minutes_apart(spark, folder):
    by_entity = defaultdict(list)
    for r in run_unified_alerts(spark, folder).where("timestamp is not null").collect():
        by_entity[r.domain, r.entity].append((r.timestamp, r.rule, r.score))
    want = []
    for (domain, entity), alerts in by_entity.items():
        alerts.sort(key=lambda a: a[0])
        runs = [[alerts[0]]]
        for alert in alerts[1:]:
            if alert[0] - runs[-1][-1][0] > timedelta(minutes=5):
                runs.append([])
            runs[-1].append(alert)
        want += [(domain, entity, run[0][0], run[-1][0], len(run), sorted({a[1] for a in run}),
                  max((a[2] for a in run if a[2] is not None), default=None)) for run in runs]
    got = alertreview.run_alert_incidents(spark, folder).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, want))


def test_compared_runs_explain_their_difference(spark, folder):
    raw = read_table(spark, folder, READINGS)
    a, b = alertreview.iot_alerts(raw), alertreview.iot_sensor_alerts(raw)
    there, back = (alertreview.compare_alerts(*pair).collect() for pair in ((a, b), (b, a)))
    assert sum(r.a_rows - r.b_rows for r in there) == a.count() - b.count()
    assert sorted(str((*r[:5], r.b_rows, r.a_rows)) for r in there) == sorted(str(tuple(r)) for r in back)
    assert alertreview.compare_alerts(a, alertreview.iot_alerts(raw)).isEmpty()


def test_drift_is_the_largest_gap_between_shares(spark, folder):
    typed = IOT.conform(read_table(spark, folder, READINGS)).where("timestamp is not null and pressure is not null")
    by_day = defaultdict(list)
    for r in typed.select("timestamp", "pressure").collect():
        by_day[r.timestamp.date()].append(r.pressure)
    drift = alertreview.run_baseline_drift(spark, folder)
    got = {r.day: r for r in drift.where("metric = 'pressure'").collect()}
    assert set(got) == set(by_day) and drift.where("drift < 0 or drift > 1").isEmpty()
    for day, values in by_day.items():
        own, rest = np.sort(values), np.sort(np.concatenate([v for d, v in by_day.items() if d != day]))
        at = np.concatenate([own, rest])
        gap = abs(np.searchsorted(own, at, "right") / len(own) - np.searchsorted(rest, at, "right") / len(rest)).max()
        assert got[day].n == len(own) and got[day].drift == pytest.approx(gap) and got[day].mean == pytest.approx(own.mean())


def test_load_accounts_for_every_row(spark, folder):
    raws = raw_tables(spark, folder)
    first = rawload.load_raw_tables(raws, "load_test").collect()
    assert {r.domain: (r.received, r.repeats) for r in first} == {
        d: (raw.count(), raw.count() - raw.distinct().count()) for d, raw in raws.items()}
    assert sorted(first) == sorted(rawload.load_raw_tables(raws, "load_test").collect())
    for r in first:
        assert r.received == r.repeats + r.rejected + r.loaded
        loaded, rejected = spark.table(f"load_test_{r.domain}"), spark.table(f"load_test_{r.domain}_rejected")
        assert (loaded.count(), rejected.count()) == (r.loaded, r.rejected)
        assert loaded.where("timestamp is null or event_date != date(timestamp)").isEmpty()
        assert rejected.where("size(bad_columns) = 0").isEmpty()


def test_nights_know_earlier_arrivals_only(spark, folder, scratch_dir):
    raw, output = read_table(spark, folder, READINGS), scratch_dir + "/nights"
    typed = IOT.conform(raw).withColumn("day", F.to_date("received_at")).toPandas()
    got = {r.day: r for r in nightly.nightly_alerts(raw, output).collect()}
    assert sum(r.readings for r in got.values()) == len(typed) and got[min(got)].alerts == 0
    for day, row in got.items():
        earlier, own, hit = typed[typed["day"] < day], typed[typed["day"] == day], False
        for column, mean, std in (("temperature", row.temp_mean, row.temp_std), ("humidity", row.humid_mean, row.humid_std)):
            if len(earlier):
                assert (mean, std) == pytest.approx((earlier[column].mean(), earlier[column].std()))
                hit = hit | ((own[column] - mean).abs() / std > 3)
        assert row.alerts == np.sum(hit)
    day, before = max(d for d in got if got[d].alerts), spark.read.parquet(output).count()
    one = nightly.nightly_alerts(raw, output, only=day).collect()
    assert one == [got[day]] and spark.read.parquet(output).count() == before == sum(r.alerts for r in got.values())
    # With no alert left, the day's earlier ones go.
    nightly.nightly_alerts(raw, output, only=day, threshold=1e9)
    assert spark.read.schema("day date").parquet(output).count() == before - got[day].alerts


def test_outages_are_runs_of_failing_buckets(spark, folder):
    buckets = defaultdict(lambda: defaultdict(list))
    for r in LOGS.conform(read_table(spark, folder, LOGS.table)).where("timestamp is not null").collect():
        start = r.timestamp.replace(minute=r.timestamp.minute // 5 * 5, second=0)
        buckets[r.server_id][start].append(500 <= (r.status_code or 0) <= 599)
    got = {r.server_id: r for r in availability.server_uptime(read_table(spark, folder, LOGS.table), "outages_test").collect()}
    assert set(got) == set(buckets)
    outages = Counter(r.server_id for r in spark.table("outages_test").collect())
    for server, at in buckets.items():
        down, runs = sorted(b for b, errors in at.items() if 2 * sum(errors) >= len(errors)), []
        for bucket in down:
            if runs and bucket - runs[-1][-1] == timedelta(minutes=5):
                runs[-1].append(bucket)
            else:
                runs.append([bucket])
        longest = max(runs, key=len, default=[])
        row = got[server]
        assert (row.requests, row.server_errors) == (sum(map(len, at.values())), sum(map(sum, at.values())))
        assert row.outages == len(runs) == outages[server] and row.uptime_pct == pytest.approx(100 * (1 - len(down) / len(at)))
        assert (row.longest_outage_min, row.longest_outage_start) == (5 * len(longest), longest[0] if longest else None)


def test_coverage_counts_silent_hours_of_sensors_in_service(spark, folder):
    heard = defaultdict(set)
    for r in IOT.conform(read_table(spark, folder, READINGS)).where("timestamp is not null").collect():
        heard[r.sensor_id, r.timestamp.date()].add(r.timestamp.hour)
    sensors = read_table(spark, folder, SENSORS).collect()
    gone = {r.sensor_id: r.retired_on for r in read_table(spark, folder, RETIREMENTS).collect()}
    days, want = {day for s, day in heard if s in {r.sensor_id for r in sensors}}, defaultdict(lambda: [0, 0, 0])
    for s in sensors:
        for day in days:
            if (s.installed_on or date.min) <= day < gone.get(s.sensor_id, date.max):
                n = len(heard.get((s.sensor_id, day), ()))
                for i, x in enumerate((1, n == 0, 24 - n)):
                    want[s.location, day][i] += x
    got = availability.run_site_coverage(spark, folder).collect()
    assert {(r.location, r.day): [r.in_service, r.silent_sensors, r.silent_hours] for r in got} == want
    assert all(0 <= r.coverage_pct <= 100 for r in got)


def test_split_orders_exceed_the_limit_together(spark, folder):
    raw = read_table(spark, folder, "shop_orders")
    base = orders.order_baseline(raw).first()
    limit, groups = base.qty_mean + 3 * base.qty_std, defaultdict(list)
    for r in orders.orders(raw.distinct()).where("customer_id is not null and timestamp is not null").collect():
        if r.quantity is not None and r.quantity <= limit:
            groups[r.customer_id, r["product"]].append(r)
    want = {}
    for group in groups.values():
        for r in group:
            last = [o.quantity for o in group if timedelta(0) <= r.timestamp - o.timestamp <= timedelta(days=1)]
            if sum(last) > limit:
                want[r.order_id] = (len(last), sum(last))
    assert {r.order_id: (r.orders_24h, r.units_24h) for r in orders.split_bulk_orders(raw).collect()} == want


def test_bot_networks_chain_over_texts_and_hours(spark):
    # Invented posts: a, b and c follow each other across an hour; d is late by a second; e posts another text.
    rows = [("a", "x", "2026-03-20 08:52:00"), ("b", "x", "2026-03-20 09:00:00"), ("c", "x", "2026-03-20 09:08:00"),
            ("d", "x", "2026-03-20 09:18:01"), ("e", "X", "2026-03-20 09:08:00"), ("f", "y", "2026-03-20 10:00:00"),
            ("c", "y", "2026-03-20 10:10:00"), ("f", "y", "2026-03-20 10:00:00"), ("g", None, "2026-03-20 10:00:00")]
    table = spark.createDataFrame(rows, "user_id string, text string, timestamp string").selectExpr(
        "1L post_id", "*", "'' hashtags", "'1' likes", "'1' retweets", "'True' is_bot", "'1' follower_count")
    got = {r.user_id: (r.network_id, r.accounts) for r in posts.bot_networks(table).collect()}
    assert got == {**{u: ("a", 4) for u in "abcf"}, "d": ("d", 1), "e": ("e", 1)}
    assert {r.accounts for r in posts.bot_networks(table, 11).where("user_id = 'd'").collect()} == {5}


def test_trade_bars_match_reference_sql(spark, folder):
    assert assert_same_rows(trades.run_trade_bars(spark, folder), folder, trades.TRADE_BARS_SQL)
