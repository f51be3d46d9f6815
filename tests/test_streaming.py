import os
from datetime import timedelta
from unittest.mock import MagicMock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from zwatch.plans import iot, logs
from zwatch.plans.crossdomain import raw_tables, save_baselines
from zwatch.plans.domains import DOMAINS, alerts
from zwatch.sources.tables import read_table, stream_table
from zwatch.streaming import replay
from zwatch.streaming.alerts import alert_stream


def _same(a, b):
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)


@pytest.mark.parametrize("domain", list(DOMAINS))
def test_stream_alerts_equal_batch_alerts(spark, sf001, domain):
    got = replay.replay_alerts(spark, sf001, domain)
    d = DOMAINS[domain]
    want = alerts(d, d.conform(read_table(spark, sf001, d.table)))
    assert got.count() > 0
    _same(got.select(*want.columns), want)


def test_incident_windows_equal_batch_buckets(spark, odd):
    got = replay.run_log_incidents_stream(spark, odd)
    want = logs.log_incidents(read_table(spark, odd, "server_logs")).drop("spike_zscore")
    _same(got.select(*want.columns), want)


def test_sensor_windows_equal_batch_counts(spark, odd):
    got = replay.run_sensor_alert_windows_stream(spark, odd)
    scored = iot.iot_flags(read_table(spark, odd, "sensor_readings")).where("timestamp is not null")
    want = scored.groupBy("sensor_id", F.window("timestamp", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("is_anomaly").alias("alerts"))
    _same(got.select(*want.columns), want)


def test_stream_dedup_equals_batch_dedup(spark, odd):
    got = replay.run_readings_stream_dedup(spark, odd)
    want = iot.readings_dedup(read_table(spark, odd, "sensor_readings"))
    _same(got, want)


def test_many_micro_batches_lose_no_row(spark, odd):
    raw = read_table(spark, odd, "sensor_readings")
    _same(replay.replay_dedup(spark, odd, slices=25), iot.readings_dedup(raw))
    want = logs.log_incidents(read_table(spark, odd, "server_logs")).drop("spike_zscore")
    _same(replay.replay_incidents(spark, odd, slices=12).select(*want.columns), want)


def test_late_rows_end_a_stream_with_an_error(spark, scratch_dir):
    """A late row in an early micro-batch, with a session that keeps few progress reports."""
    from zwatch.streaming.alerts import REPORTS_SETTING, run_to_sink
    from zwatch.streaming.dedup import dedup_stream

    spark.conf.set(REPORTS_SETTING, "2")
    for minute in (0, 60, 70, 1, 120, 180, 240):
        row = spark.range(1).selectExpr("id", f"timestamp_ntz'2026-03-01' + make_dt_interval(0, 0, {minute}) received_at")
        row.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/rows.parquet")
    stream = stream_table(spark, scratch_dir, "rows", max_files_per_trigger=1)
    with pytest.raises(RuntimeError, match="1 rows came after the watermark"):
        run_to_sink(dedup_stream(stream), scratch_dir + "/sink", scratch_dir + "/ck")


def test_restart_emits_every_alert_once(spark, odd, scratch_dir):
    raw = read_table(spark, odd, "sensor_readings")
    saved = save_baselines(raw_tables(spark, odd), "restart_baselines")
    source = os.path.join(scratch_dir, "source")
    parts = raw.randomSplit([0.5, 0.5], seed=7)
    parts[0].write.parquet(os.path.join(source, "sensor_readings.parquet"))
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")
    alert_stream(spark, stream_table(spark, source, "sensor_readings"), DOMAINS["iot"], saved, sink, ck)
    first = spark.read.parquet(sink).count()
    # New files arrive while the query is stopped; the restart picks up only those.
    parts[1].write.mode("append").parquet(os.path.join(source, "sensor_readings.parquet"))
    alert_stream(spark, stream_table(spark, source, "sensor_readings"), DOMAINS["iot"], saved, sink, ck)
    got = spark.read.parquet(sink)
    want = alerts(DOMAINS["iot"], DOMAINS["iot"].conform(raw))
    assert 0 < first < got.count()
    _same(got.select(*want.columns), want)


def test_windows_across_many_batches_are_emitted_once(spark, odd, scratch_dir):
    from zwatch.streaming.alerts import frozen_baseline, run_to_sink
    from zwatch.streaming.windows import first_open_window, sensor_alert_windows

    raw = read_table(spark, odd, "sensor_readings")
    saved = save_baselines({"iot": raw}, "many_batches_baseline")
    baseline = frozen_baseline(saved, DOMAINS["iot"])
    # Rows arrive in received_at order, split into files that stream one per micro-batch.
    source = os.path.join(scratch_dir, "arrivals", "sensor_readings.parquet")
    ordered = raw.withColumn("_slice", F.ntile(6).over(Window.orderBy("received_at")))
    for k in range(1, 7):
        ordered.where(F.col("_slice") == k).drop("_slice").coalesce(1).write.mode("append").parquet(source)
    stream = stream_table(spark, os.path.join(scratch_dir, "arrivals"), "sensor_readings", max_files_per_trigger=1)
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")
    query = run_to_sink(sensor_alert_windows(stream, baseline), sink, ck)
    assert len(query.recentProgress) >= 6
    emitted = spark.read.parquet(sink)
    assert emitted.count() > 0
    assert emitted.groupBy("sensor_id", "hour_start").count().where("count > 1").count() == 0
    want = iot.iot_flags(raw).where("timestamp is not null").groupBy(
        "sensor_id", F.window("timestamp", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("is_anomaly").alias("alerts"))
    still_open = want.where(F.col("hour_start") >= F.lit(first_open_window(query, 60)).cast("timestamp_ntz"))
    assert still_open.count() > 0
    _same(emitted.select(*want.columns).unionAll(still_open), want)
    # Emitted windows are final: they already hold every row of their hour.
    closed = emitted.join(want, ["sensor_id", "hour_start"]).where(
        (emitted["readings"] != want["readings"]) | (emitted["alerts"] != want["alerts"]))
    assert closed.count() == 0


def test_windows_after_a_restart_are_found_once(spark, odd, scratch_dir):
    from zwatch.streaming.alerts import frozen_baseline, run_to_sink
    from zwatch.streaming.windows import incident_windows, rows_still_open

    raw = read_table(spark, odd, "server_logs")
    baseline = frozen_baseline(save_baselines({"logs": raw}, "restarted_windows_baseline"), DOMAINS["logs"])
    halves = raw.withColumn("_half", F.ntile(2).over(Window.orderBy("timestamp")))
    source, sink, ck = (os.path.join(scratch_dir, name) for name in ("source", "sink", "ck"))
    emitted = []
    for half in (1, 2):
        halves.where(F.col("_half") == half).drop("_half").write.mode("append").parquet(
            os.path.join(source, "server_logs.parquet"))
        stream = stream_table(spark, source, "server_logs")
        query = run_to_sink(incident_windows(stream, baseline), sink, ck)
        emitted.append(spark.read.parquet(sink).count())
    assert 0 < emitted[0] < emitted[1]
    last = logs.incident_counts(logs.score(logs.LOGS, logs.logs(rows_still_open(raw, query, 5)), baseline))
    want = logs.log_incidents(raw).drop("spike_zscore")
    _same(spark.read.parquet(sink).unionByName(last).select(*want.columns), want)


def test_deduplication_goes_on_after_a_restart(spark, odd, scratch_dir):
    from zwatch.streaming.alerts import run_to_sink
    from zwatch.streaming.dedup import dedup_stream

    raw = read_table(spark, odd, "sensor_readings")
    halves = raw.withColumn("_half", F.ntile(2).over(Window.orderBy("received_at")))
    source, sink, ck = (os.path.join(scratch_dir, name) for name in ("source", "sink", "ck"))
    for half in (1, 2):
        part = halves.where(F.col("_half") == half).drop("_half")
        if half == 2:
            # The latest rows of the first delivery come again.
            again = halves.where("_half = 1").drop("_half").orderBy(F.desc("received_at")).limit(3)
            part = part.unionAll(again)
        part.write.mode("append").parquet(os.path.join(source, "sensor_readings.parquet"))
        run_to_sink(dedup_stream(stream_table(spark, source, "sensor_readings")), sink, ck)
    _same(spark.read.parquet(sink), iot.readings_dedup(raw))


def test_state_stores_share_bounded_memory(spark, scratch_dir):
    from zwatch.streaming import alerts as streams

    seen = []
    frame = MagicMock(sparkSession=spark)
    writer = frame.writeStream.format().option().option().outputMode()
    writer.start.side_effect = lambda: seen.append(
        spark.conf.get("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage"))
    streams.run_to_sink(frame, scratch_dir + "/sink", scratch_dir + "/ck", available_now=False)
    assert seen == ["true"]


def test_slices_share_one_pass_for_event_times(spark, scratch_dir):
    """A slice costs its own write only; rows that come late are found across all slices."""
    from zwatch.streaming.arrivals import in_order_of_arrival

    rows = spark.range(200).selectExpr(
        "if(id % 50 = 7, null, timestamp_ntz'2026-03-01' + make_dt_interval(0, 0, id)) received_at",
        "timestamp_ntz'2026-03-01' + make_dt_interval(0, 0, if(id = 150, 30, id)) event")
    path = scratch_dir + "/rows.parquet"
    rows.write.parquet(path)
    jobs = {}
    for slices in (2, 12):
        spark.sparkContext.setJobGroup(f"{scratch_dir} {slices}", "slices")
        got = in_order_of_arrival(spark.read.parquet(path), f"{scratch_dir}/{slices}", F.col("event"), slices=slices)
        jobs[slices] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{scratch_dir} {slices}"))
        _same(spark.read.parquet(got.path), rows)
        # Rows without an arrival time come first, one of them with minute 157; a later slice has minute 30 or earlier.
        assert got.lateness >= timedelta(minutes=127)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[12] - jobs[2] <= 2 * 10
