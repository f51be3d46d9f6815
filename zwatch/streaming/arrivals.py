"""Stored tables as streams in their order of arrival.

A file stream takes files by their time of change, and the files of a stored
table may have been written in any order. So that a watermark can drop state
while a table is replayed, its rows are written again in slices of arrival
time, one after another; each slice becomes one micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a slice at most, for tables of more than ``MIN_SLICES`` slices, and of a file.
SLICE_ROWS, FILE_ROWS = 100_000_000, 500_000
MIN_SLICES = 4


@dataclass(frozen=True)
class Arrivals:
    """Rows that wait in ``path`` to be streamed in order of arrival.

    ``lateness`` is how far an event time lies at most behind one of an earlier
    slice: a watermark that trails by more drops no row.
    """

    raw: DataFrame
    path: str
    slice_files: int
    lateness: timedelta

    def stream(self) -> DataFrame:
        reader = self.raw.sparkSession.readStream.schema(self.raw.schema)
        return reader.option("maxFilesPerTrigger", self.slice_files).parquet(self.path)

    def delay(self, least: timedelta) -> str:
        """The watermark delay that suits these rows, ``least`` or more."""
        return f"{int(max(least, self.lateness + timedelta(seconds=1)).total_seconds())} seconds"


def in_order_of_arrival(raw: DataFrame, path: str, event_time: Column, arrival: str = "received_at",
                        slices: int | None = None) -> Arrivals:
    """Write ``raw`` to ``path`` in slices of arrival time; rows without one come first.

    Rows that arrived at the same instant stay together.
    """
    rows = raw.count()
    slices = slices or max(MIN_SLICES, -(-rows // SLICE_ROWS))
    # Each file of a slice gets rows, since rows are dealt out in turn and there are far more than files.
    files = max(1, -(-rows // (slices * FILE_ROWS)))
    shares = [k / slices for k in range(1, slices)]
    cuts = raw.agg(F.percentile_approx(arrival, shares, 10 * slices + 10_000)).first()[0] if shares else []
    cuts = sorted(set(cuts or []))
    # The slice of a row is the number of cuts before its arrival: one pass finds the event times of all slices.
    number = sum([F.coalesce(F.col(arrival) > F.lit(cut), F.lit(False)).cast("int") for cut in cuts], F.lit(0))
    spans = raw.groupBy(number.alias("slice")).agg(F.min(event_time), F.max(event_time)).orderBy("slice").collect()
    latest, lateness = None, timedelta(0)
    for _, first, last in spans:
        if first and latest:
            lateness = max(lateness, latest - first)
        latest = max(filter(None, (latest, last)), default=None)
    for low, high in zip([None, *cuts], [*cuts, None]):
        above = F.lit(True) if low is None else F.col(arrival) > F.lit(low)
        below = F.lit(True) if high is None else F.col(arrival) <= F.lit(high)
        wanted = above & below if low is not None else F.coalesce(below, F.lit(True))
        raw.where(wanted).repartition(files).write.mode("append").parquet(path)
    return Arrivals(raw, path, files, lateness)
