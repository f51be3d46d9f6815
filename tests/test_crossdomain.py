import uuid

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, run_sql
from zwatch.plans import crossdomain as cd
from zwatch.plans.domains import DOMAINS, alerts


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rule_hit_rates_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(cd.run_rule_hit_rates(spark, path), path, cd.RULE_HIT_RATES_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_correlation_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = cd.run_cross_domain_correlation(spark, path).first()
    assert got.buckets > 1 and -1.0 <= got.correlation <= 1.0
    assert_same_rows(cd.run_cross_domain_correlation(spark, path), path, cd.CROSS_DOMAIN_CORRELATION_SQL, rel=1e-7)


@pytest.fixture(scope="module")
def rates(spark, sf001):
    return {(r.domain, r.rule): r for r in cd.run_rule_hit_rates(spark, sf001).collect()}


def test_feed_rows_equal_rule_hits(spark, sf001, rates):
    feed = cd.run_unified_alerts(spark, sf001)
    per_rule = {(r.domain, r.rule): r["count"] for r in feed.groupBy("domain", "rule").count().collect()}
    for (domain, rule), r in rates.items():
        if rule != "any":
            assert per_rule.get((domain, rule), 0) == r.matches
    assert feed.where((F.col("rule").isin("bot", "status_error")) & F.col("score").isNotNull()).count() == 0


def test_timeline_and_dashboard_agree_with_alert_counts(spark, sf001, rates):
    timeline = cd.run_domain_alert_timeline(spark, sf001)
    sums = {r.domain: r.total for r in timeline.groupBy("domain").agg(F.sum("alerts").alias("total")).collect()}
    summary = {r.domain: r for r in cd.domain_summary(cd.raw_tables(spark, sf001)).collect()}
    for name in DOMAINS:
        assert sums[name] == rates[(name, "any")].matches
        assert summary[name].alerts == rates[(name, "any")].matches
        assert summary[name].records == rates[(name, "any")].rows
    assert summary[None].records == sum(summary[n].records for n in DOMAINS)
    assert summary[None].alerts == sum(summary[n].alerts for n in DOMAINS)


def test_entity_ranking_matches_brute_force(spark, sf001):
    raws = cd.raw_tables(spark, sf001)
    counts = {}
    for name, d in DOMAINS.items():
        for row in alerts(d, d.conform(raws[name])).select(d.entity).collect():
            counts[(name, row[0])] = counts.get((name, row[0]), 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1] is None, kv[0][1] or ""))[:10]
    got = [((r.domain, r.entity), r.alerts) for r in cd.run_entity_alert_ranking(spark, sf001).collect()]
    assert got == want


def test_saved_baselines_match_reference_sql(spark, sf001):
    got = cd.run_baseline_save(spark, sf001)
    assert got.count() == 12
    reference = run_sql(sf001, "select stddev_samp(try_cast(trim(temperature) as double)) from sensor_readings "
                               "where regexp_full_match(trim(temperature), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')")
    row = got.where("domain = 'iot' and metric = 'temperature'").first()
    assert row.stddev == pytest.approx(float(reference.iloc[0, 0]), rel=1e-9)


def test_alert_tables_count_back(spark, sf001, rates):
    got = {r.table_name: r.row_count for r in cd.run_alerts_catalog_write(spark, sf001).collect()}
    for name, table in cd.ALERT_TABLES.items():
        assert got[table] == rates[(name, "any")].matches
    again = {r.table_name: r.row_count for r in cd.run_alerts_catalog_write(spark, sf001).collect()}
    assert again == got


def test_alert_store_merge_is_idempotent(spark, sf001):
    raws = cd.raw_tables(spark, sf001)
    table = "store_" + uuid.uuid4().hex[:8]
    first = sorted(cd.merge_alert_store(raws, table).collect(), key=str)
    second = sorted(cd.merge_alert_store(raws, table).collect(), key=str)
    assert first == second
    feed = cd.unified_alerts(raws)
    assert len(first) == feed.select(*cd.STORE_KEY).distinct().count()


def test_trade_upsert_applies_corrections_incrementally(spark, odd):
    from zwatch.plans import trades

    raw = trades._raw(spark, odd)
    table = "latest_" + uuid.uuid4().hex[:8]
    early, late = raw.randomSplit([0.6, 0.4], seed=11)
    trades.upsert_latest_trades(spark, early, table)
    got = trades.upsert_latest_trades(spark, late, table)
    want = trades.trade_latest(raw)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    again = trades.upsert_latest_trades(spark, late, table)
    assert again.count() == want.count()
