import os

import pytest

from zwatch.plans import jobs
from zwatch.plans.domains import DOMAINS, alerts
from zwatch.sources.io import read_csv
from zwatch.sources.tables import read_table


@pytest.mark.parametrize("domain", list(DOMAINS))
def test_job_writes_exactly_its_alert_rows(spark, odd, scratch_dir, domain):
    raw = read_table(spark, odd, DOMAINS[domain].table)
    out = os.path.join(scratch_dir, domain)
    result = jobs.alert_job(domain, raw, out)
    expected = alerts(DOMAINS[domain], DOMAINS[domain].conform(raw))
    assert result.alert_count == expected.count() > 0
    back = read_csv(spark, out, expected.schema)
    assert sorted(back.collect(), key=str) == sorted(expected.collect(), key=str)
    # A rerun replaces the output rather than adding to it.
    jobs.alert_job(domain, raw, out)
    assert read_csv(spark, out, expected.schema).count() == result.alert_count
    assert result.records == raw.count()


def test_entry_threshold_only_removes_alerts(spark, sf001, scratch_dir):
    path = os.path.join(sf001, "server_logs.parquet")
    low = jobs.alert_job_entry(spark, "logs", path, os.path.join(scratch_dir, "a"), 3).first()
    high = jobs.alert_job_entry(spark, "logs", path, os.path.join(scratch_dir, "b"), 4.5).first()
    assert high.alerts <= low.alerts
    assert low.records == high.records


@pytest.mark.parametrize("domain,threshold", [("IoT", 3), ("iot", 0), ("iot", -1), ("iot", "abc"), ("web", 3)])
def test_entry_rejects_bad_parameters_before_reading(spark, scratch_dir, domain, threshold):
    with pytest.raises(ValueError):
        jobs.alert_job_entry(spark, domain, "/nonexistent/path.parquet", os.path.join(scratch_dir, "x"), threshold)
    assert not os.path.exists(os.path.join(scratch_dir, "x"))


def test_cli_exit_status_on_bad_domain(capsys):
    from zwatch.cli import main

    assert main(["--domain", "nope", "--input", "x", "--output", "y"]) == 2


def test_sensor_and_guarded_jobs(spark, sf001, scratch_dir):
    raw = read_table(spark, sf001, "sensor_readings")
    per_sensor = jobs.iot_sensor_alert_job(raw, os.path.join(scratch_dir, "s"))
    guarded = jobs.iot_guarded_alert_job(raw, os.path.join(scratch_dir, "g"))
    plain = alerts(DOMAINS["iot"], DOMAINS["iot"].conform(raw)).drop("location")
    assert per_sensor.alert_count > 0
    from zwatch.plans import iot

    want = iot.iot_sensor_alerts(raw)
    assert sorted(per_sensor.alerts.collect(), key=str) == sorted(want.collect(), key=str)
    assert per_sensor.records == raw.count()
    assert sorted(guarded.alerts.collect(), key=str) == sorted(plain.collect(), key=str)


def test_dashboard_job_saves_table(spark, sf001, scratch_dir):
    from zwatch.plans.crossdomain import raw_tables

    got = jobs.dashboard_job(raw_tables(spark, sf001), "dash_test", os.path.join(scratch_dir, "dash"))
    rows = {r.domain: r for r in got.collect()}
    assert set(rows) == {*DOMAINS, None}


@pytest.mark.parametrize("domain", list(DOMAINS))
def test_job_on_csv_export_equals_job_on_parquet(spark, odd, scratch_dir, domain):
    from zwatch.sources.tables import read_raw_csv

    raw = read_table(spark, odd, DOMAINS[domain].table)
    export = os.path.join(scratch_dir, "export")
    # The export writes every column as text, the way delimited exports arrive.
    from pyspark.sql import functions as F

    raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns]).write.option(
        "header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(export)
    from_csv = jobs.alert_job(domain, read_raw_csv(spark, export), os.path.join(scratch_dir, "a"))
    from_parquet = alerts(DOMAINS[domain], DOMAINS[domain].conform(raw))
    assert sorted(from_csv.alerts.collect(), key=str) == sorted(from_parquet.collect(), key=str)


def test_reports_with_a_row_per_value_are_whole(spark, scratch_dir):
    readings = spark.range(400).selectExpr(
        "'2026-03-01 00:00:00' timestamp", "concat('S', id % 100) sensor_id", "string(20 + id % 7) temperature",
        "string(50 + id % 5) humidity", "'1013' pressure", "'001' location", "timestamp_ntz'2026-03-01' received_at")
    per_sensor = jobs.iot_sensor_alert_job(readings, os.path.join(scratch_dir, "sensors"))
    assert per_sensor.reports["baseline"].count() == 100
    assert per_sensor.reports["summary"][0].total_readings == 400
    orders = spark.range(400).selectExpr(
        "id order_id", "'2026-03-01 00:00:00' timestamp", "'C1' customer_id", "'P' product",
        "concat('K', id % 80) category", "'1' quantity", "'2.5' unit_price", "'0' discount_pct", "'2.5' total_amount")
    assert jobs.alert_job("orders", orders, os.path.join(scratch_dir, "orders")).reports["category_revenue"].count() == 80


@pytest.mark.parametrize("threshold", [2.0, 4.0])
def test_sensor_summary_follows_the_threshold(spark, sf0001, scratch_dir, threshold):
    raw = read_table(spark, sf0001, "sensor_readings")
    result = jobs.alert_job("iot", raw, os.path.join(scratch_dir, "iot"), threshold)
    summary = result.reports["summary"][0]
    assert summary.total == raw.count() and summary.total_alerts == result.alert_count
    assert summary.temp_alerts == result.alerts.where(f"temp_zscore > {threshold}").count()


def test_local_warehouse_is_refused_on_a_cluster(scratch_dir):
    from types import SimpleNamespace

    from zwatch.session import warehouse_dir

    def session(master, folder, seen=()):
        tasks = SimpleNamespace(map=lambda look: SimpleNamespace(collect=lambda: list(seen)))
        context = SimpleNamespace(master=master, defaultParallelism=2, parallelize=lambda items, slices: tasks)
        return SimpleNamespace(conf={"spark.sql.warehouse.dir": folder}, sparkContext=context)

    assert warehouse_dir(session("local[8]", "file:/tmp/w/")) == "file:/tmp/w"
    assert warehouse_dir(session("yarn", "hdfs://data/w")) == "hdfs://data/w"
    for seen in ([False, False], [True, False]):
        with pytest.raises(ValueError, match="spark.sql.warehouse.dir"):
            warehouse_dir(session("yarn", f"file:{scratch_dir}/w", seen))
    assert warehouse_dir(session("yarn", f"file:{scratch_dir}/w", [True, True])) == f"file:{scratch_dir}/w"
    assert os.listdir(f"{scratch_dir}/w") == []
