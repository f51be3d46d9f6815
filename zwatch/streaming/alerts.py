"""Scoring a stream against a saved baseline."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zwatch.plans.domains import Domain, alerts, saved_baseline_row

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # All stores of an executor share one bounded buffer; else each of them holds its newest rows in memory.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the stored rows costs a lookup for every row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
REPORTS_SETTING = "spark.sql.streaming.numRecentProgressUpdates"
KEPT_REPORTS = 100
SECONDS_BETWEEN_LOOKS = 1


def frozen_baseline(saved: DataFrame, domain: Domain) -> DataFrame:
    """The domain's one-row baseline, read once and held as a local relation.

    A static side of a stream-static join is otherwise re-read on every
    micro-batch. The baseline is one row of a few numbers, so it is
    collected and rebuilt in the driver.
    """
    row = saved_baseline_row(saved, domain)
    values = row.collect()
    return row.sparkSession.createDataFrame(values, row.schema)


def score_stream(stream_raw: DataFrame, domain: Domain, baseline: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Alert rows of a raw stream: conform, score against ``baseline``, keep rows where a rule holds."""
    return alerts(domain, domain.conform(stream_raw), baseline=baseline, threshold=threshold)


def follow(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query to end; stop it and raise as soon as rows came after its watermark.

    Spark drops such rows and goes on. It keeps the reports of the last
    ``KEPT_REPORTS`` micro-batches at least, far more than can end between two
    looks, so none goes unseen.
    """
    ended = False
    while not ended:
        ended = query.awaitTermination(SECONDS_BETWEEN_LOOKS)
        late = sum(state.numRowsDroppedByWatermark for report in query.recentProgress for state in report.stateOperators)
        if late:
            query.stop()
            raise RuntimeError(f"{late} rows came after the watermark and were dropped; the sink lacks them")
    return query


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Session settings for the length of a block."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_to_sink(df: DataFrame, sink: str, checkpoint: str, output_mode: str = "append",
                available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Write a streaming frame to a Parquet folder with a checkpoint.

    With ``available_now`` the query processes everything present and stops
    (a replay or a scheduled catch-up run); otherwise it keeps running, and the
    caller should ``follow`` it. State is kept on disk, so it may outgrow the
    executors' memory.
    """
    spark = df.sparkSession
    writer = (df.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode(output_mode))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if int(spark.conf.get(REPORTS_SETTING)) < KEPT_REPORTS:
        spark.conf.set(REPORTS_SETTING, str(KEPT_REPORTS))
    with settings(spark, STATE_ON_DISK):
        query = writer.start()
    return follow(query) if available_now else query


def alert_stream(spark: SparkSession, stream_raw: DataFrame, domain: Domain, saved: DataFrame, sink: str,
                 checkpoint: str, threshold: float = 3.0, available_now: bool = True):
    """Start (or resume) the alert stream of one domain; returns the streaming query."""
    scored = score_stream(stream_raw, domain, frozen_baseline(saved, domain), threshold)
    return run_to_sink(scored, sink, checkpoint, available_now=available_now)
