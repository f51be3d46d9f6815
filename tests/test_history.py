"""Shifts, outliers, crashes, surges, bursts, baskets and states against plain versions of themselves."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from zwatch.plans import orders, orderstate, robust, surges, trades, trends
from zwatch.plans.domains import IOT, LOGS, ORDERS, POSTS, TRADES, score
from zwatch.sources.tables import read_table


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def typed(spark, folder, domain):
    return domain.conform(read_table(spark, folder, domain.table))


def close(got, want):
    """Equal rows in any order; numbers within rounding."""
    rows = [sorted((tuple(r) for r in side), key=lambda r: str(r[:4])) for side in (got, want)]
    assert len(rows[0]) == len(rows[1])
    for a, b in zip(*rows):
        for x, y in zip(a, b, strict=True):
            assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(y, float) else x == y, (a, b)


def test_server_states_as_of_each_order(spark, folder):
    states = defaultdict(lambda: defaultdict(bool))
    for r in typed(spark, folder, LOGS).where("timestamp is not null").collect():
        states[r.server_id][r.timestamp] |= 500 <= (r.status_code or 0) <= 599
    want = set()
    for r in typed(spark, folder, ORDERS).where("timestamp is not null").collect():
        latest = {server: max(t for t in times if t <= r.timestamp) for server, times in states.items()
                  if min(times) <= r.timestamp}
        want.add((r.order_id, r.timestamp, len(latest), sum(states[s][t] for s, t in latest.items()),
                  max(latest.values(), default=None)))
    close(orderstate.run_order_server_state(spark, folder).collect(), want)


def test_order_history_looks_at_earlier_seconds_only(spark, folder):
    by_customer = defaultdict(list)
    for r in typed(spark, folder, ORDERS).where("customer_id is not null and timestamp is not null").dropDuplicates(
            ["order_id"]).collect():
        by_customer[r.customer_id].append(r)
    want = []
    for customer, rows in by_customer.items():
        for r in rows:
            prior = [o for o in rows if o.timestamp < r.timestamp]
            amounts = [o.total_amount for o in prior if o.total_amount is not None]
            want.append((r.order_id, customer, r.timestamp, len(prior), sum(o.quantity or 0 for o in prior),
                         float(np.mean(amounts)) if amounts else None,
                         max((o.discount_pct for o in prior if o.discount_pct is not None), default=None),
                         len({o["product"] for o in prior}),
                         int((r.timestamp - max(o.timestamp for o in prior)).total_seconds()) if prior else None))
    got = {r.order_id: tuple(r) for r in orderstate.run_order_history(spark, folder).collect()}
    assert got.keys() == {w[0] for w in want}
    for row in want:
        assert got[row[0]] == tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)


def test_flash_crashes_equal_a_look_around_every_trade(spark, folder):
    by_ticker = defaultdict(list)
    for r in TRADES.conform(trades.trade_latest(read_table(spark, folder, TRADES.table))).where("price > 0").collect():
        if r.timestamp:
            by_ticker[r.ticker].append((r.timestamp, r.trade_id, r.price))
    want, reach = [], timedelta(minutes=30)
    for ticker, rows in by_ticker.items():
        rows.sort()
        for i, (time, trade_id, low) in enumerate(rows):
            before = [p for t, _, p in rows[:i] if time - t <= reach]
            after = [p for t, _, p in rows[i + 1:] if t - time <= reach]
            if before and after and min(before) > low and min(after) >= low:
                fall, back = 100 * (max(before) - low) / max(before), 100 * (max(after) - low) / (max(before) - low)
                if fall >= 3 and back >= 50:
                    want.append((trade_id, ticker, time, max(before), low, max(after), fall, back))
    close(trades.flash_crashes(read_table(spark, folder, TRADES.table), fall_pct=3).collect(), want)
    assert want


def test_surges_equal_plain_counting(spark, folder):
    counts, rows = defaultdict(Counter), defaultdict(list)
    for r in typed(spark, folder, LOGS).where("timestamp is not null").distinct().collect():
        bucket = r.timestamp.replace(minute=r.timestamp.minute // 5 * 5, second=0)
        counts[r.server_id][bucket] += 1
        rows[r.server_id, bucket].append(r)
    want = []
    for server, buckets in counts.items():
        n = list(buckets.values())
        limit = np.mean(n) + np.std(n, ddof=1) if len(n) > 1 else math.inf
        runs = []
        for bucket in sorted(b for b, c in buckets.items() if c > limit):
            if not runs or bucket - runs[-1][-1] > timedelta(minutes=5):
                runs.append([])
            runs[-1].append(bucket)
        for run in runs:
            hits = [r for bucket in run for r in rows[server, bucket]]
            tops = [min(Counter(values).items(), key=lambda i: (-i[1], i[0])) for values in (
                [r.ip_address for r in hits], [r.endpoint.split("?")[0] for r in hits])]
            want.append((server, run[0], 5 * len(run), len(hits), float(np.mean(n) * len(run)),
                         100 * sum((r.status_code or 0) >= 400 for r in hits) / len(hits),
                         len({r.ip_address for r in hits}), *tops[0], tops[1][0]))
    close(surges.traffic_surges(read_table(spark, folder, LOGS.table), "surges_test", 1.0).collect(), want)
    listed = spark.table("surges_test_addresses").groupBy("server_id", "started").agg(F.max("requests").alias("most"))
    assert {tuple(r) for r in listed.collect()} == {(w[0], w[1], w[8]) for w in want}


def test_bursts_equal_the_best_of_all_choices():
    """Every way to mark hours as bursting, on short series that are made up for the test."""
    draw = np.random.default_rng(3)
    for _ in range(60):
        posts = draw.integers(1, 30, 9)
        tagged = np.minimum(posts, draw.integers(0, 12, 9) * draw.integers(0, 2, 9))
        share, price = tagged.sum() / posts.sum(), math.log(9)
        gains = tagged * math.log(2) - posts * math.log1p(share)
        best = max(sum(g for g, m in zip(gains, marks) if m) - price * sum(
            m and not b for m, b in zip(marks, (0, *marks))) for marks in product((0, 1), repeat=9))
        hours = [{"hour_no": i, "tagged": int(t), "posts": int(p), "earlier": int(posts[:i].sum())}
                 for i, (t, p) in enumerate(zip(tagged, posts)) if t]
        found = trends.best_bursts(hours, share, price)
        assert sum(run[3] - price for run in found) == pytest.approx(best)
        for first, last, n, gain in found:
            assert n == tagged[first:last + 1].sum() and gain == pytest.approx(gains[first:last + 1].sum())


def test_burst_report_covers_every_tag(spark, folder):
    report = {r.hashtag: r for r in trends.trend_bursts(read_table(spark, folder, POSTS.table), "bursts_test").collect()}
    tags = Counter(tag for r in typed(spark, folder, POSTS).where("timestamp is not null").dropDuplicates(["post_id"]).collect()
                   if r.hashtags is not None for tag in set(r.hashtags.split("|")))
    assert {tag: r.posts for tag, r in report.items()} == tags
    by_tag = defaultdict(list)
    for r in spark.table("bursts_test").collect():
        by_tag[r.hashtag].append((-r.gain, r.first_hour, r.last_hour))
    for tag, r in report.items():
        assert r.bursts == len(by_tag[tag]) and (r.top_start, r.top_end) == (min(by_tag[tag])[1:] if by_tag[tag] else (None, None))


def test_coupon_combinations_equal_all_pairs_and_triples(spark, folder):
    raw = read_table(spark, folder, ORDERS.table)
    baskets = defaultdict(set)
    for r in score(ORDERS, ORDERS.conform(raw)).where("disc_zscore > 1 and customer_id is not null").collect():
        baskets[r.customer_id].add(r["product"])
    n, want = len(baskets), Counter()
    for basket in baskets.values():
        want.update(c for size in (1, 2, 3) for c in combinations(sorted(basket), size))
    rows = [(*(c + (None,))[:3], k, (k / n) / math.prod(want[p,] / n for p in c)) for c, k in want.items() if len(c) > 1 and k > 1]
    close(orders.coupon_combinations(raw, 1.0).collect(), rows)


def test_running_quartiles_stay_within_their_error(spark, folder):
    table = robust.run_robust_baseline(spark, folder)
    got = {r.day: r for r in table.where("domain = 'iot' and metric = 'humidity'").collect()}
    values = typed(spark, folder, IOT).where("timestamp is not null and humidity is not null").select(
        F.col("timestamp").cast("date").alias("day"), "humidity").collect()
    assert set(got) == {v.day for v in values}
    for day, r in got.items():
        known = np.sort([v.humidity for v in values if v.day <= day])
        assert r.n == len(known)
        for q, p in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            assert q in known and (known < q).mean() <= p + 0.01 and (known <= q).mean() >= p - 0.01


def test_a_day_that_comes_again_changes_no_sketch(spark, odd):
    raws = {"iot": read_table(spark, odd, IOT.table)}
    first = robust.add_days({"iot": raws["iot"].where("timestamp < '2026-03-04'")}, "sketches_test")
    whole = robust.add_days(raws, "sketches_test")
    again = robust.add_days({"iot": raws["iot"].where("timestamp < '2026-03-04'")}, "sketches_test")
    assert 0 < first.count() < whole.count()
    assert sorted(whole.collect(), key=str) == sorted(again.collect(), key=str)
