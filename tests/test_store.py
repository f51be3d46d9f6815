"""Keyed stores keep every row over several merges, whatever the catalog knows."""

import uuid

import pytest
from pyspark.sql import functions as F

from zwatch.functions.parse import parse_timestamp
from zwatch.operators.store import keep_latest, merge_into_table
from zwatch.plans.crossdomain import cross_domain_correlation
from zwatch.sources.io import read_csv, read_saved, save_table, table_location, write_csv
from zwatch.streaming import replay


def test_later_merges_keep_earlier_rows(spark):
    table = "store_" + uuid.uuid4().hex[:8]
    rows = spark.range(40).select(F.col("id").alias("k"), F.lit(1).alias("version"), F.lit("new").alias("v"))
    merge = lambda part: merge_into_table(spark, table, part, ["k"], keep_latest("version"))
    assert merge(rows.where("k < 2")).count() == 2
    assert merge(rows.where("k >= 2")).count() == 40
    assert spark.table(table).count() == 40
    spark.sql(f"drop table {table}")
    older = rows.where("k = 5").withColumns({"version": F.lit(0), "v": F.lit("old")})
    got = merge(older)
    assert got.count() == 40 and got.where("v = 'old'").count() == 0
    assert spark.table(table).count() == 40


def test_results_outlive_later_saves(spark):
    name = "saved_" + uuid.uuid4().hex[:8]
    first = save_table(spark.range(3), name)
    by_name = spark.table(name)
    second = save_table(spark.range(5), name)
    other = save_table(spark.range(7).withColumn("day", F.lit(1)), name, ["day"])
    assert [df.count() for df in (first, by_name, second, other, spark.table(name))] == [3, 3, 5, 7, 7]
    spark.sql(f"drop table {name}")
    assert read_saved(spark, table_location(spark, name)).count() == 7


def test_a_merge_that_dies_changes_nothing(spark, monkeypatch):
    table = "store_" + uuid.uuid4().hex[:8]
    merge = lambda rows: merge_into_table(spark, table, rows, ["k"], keep_latest("version"))
    rows = spark.range(30).select(F.col("id").alias("k"), F.lit(1).alias("version"))
    before = merge(rows)

    def dies(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr("zwatch.operators.store.switch_parts", dies)
        with pytest.raises(KeyboardInterrupt):
            merge(rows.withColumn("version", F.lit(2)))
    versions = lambda df: [tuple(r) for r in df.groupBy("version").count().orderBy("version").collect()]
    assert versions(before) == versions(spark.table(table)) == versions(read_saved(spark, table_location(spark, table)).select(*before.columns)) == [(1, 30)]
    after = merge(rows.where("k < 4").withColumn("version", F.lit(3)))
    assert versions(after) == versions(spark.table(table)) == [(1, 26), (3, 4)] and versions(before) == [(1, 30)]
    assert merge(rows.limit(0)).count() == 30


def test_timestamp_with_a_line_feed_is_malformed(spark):
    df = spark.createDataFrame([("2026-03-01 00:00:00\n",), ("2026-03-01 00:00:00",)], "t string")
    assert df.where(parse_timestamp("t").isNotNull()).count() == 1


def test_correlation_with_a_constant_side_is_null(spark):
    hours = spark.range(300).selectExpr("string(timestamp_ntz'2026-03-01' + make_dt_interval(0, int(id % 10))) t", "id")
    readings = hours.selectExpr("t timestamp", "'S' sensor_id", "'0.1' temperature", "'1' humidity", "'1' pressure",
                                "'1' location", "timestamp_ntz'2026-03-01' received_at")
    trades = hours.selectExpr("id trade_id", "t timestamp", "'T' ticker", "'1' price", "'1' volume",
                              "string(id % 10) price_change_pct", "timestamp_ntz'2026-03-01' received_at")
    assert cross_domain_correlation(readings, trades).first().correlation is None


def test_csv_keeps_empty_text_apart_from_null(spark, scratch_dir):
    df = spark.createDataFrame([(1, ""), (2, None), (3, " x ")], "a int, b string")
    write_csv(df, scratch_dir + "/out")
    assert sorted(read_csv(spark, scratch_dir + "/out", df.schema).collect()) == sorted(df.collect())


def test_stateful_replay_counts_no_file_as_late(spark, sf0001, scratch_dir):
    """Files written out of time order, in a folder with this one table only."""
    raw = spark.read.parquet(f"{sf0001}/sensor_readings.parquet")
    raw.repartition(5).write.parquet(f"{scratch_dir}/sensor_readings.parquet")
    assert replay.run_readings_stream_dedup(spark, scratch_dir).count() == raw.distinct().count()
    windows = replay.run_sensor_alert_windows_stream(spark, scratch_dir)
    assert windows.agg(F.sum("readings")).first()[0] == raw.where(parse_timestamp("timestamp").isNotNull()).count()
