"""Quartile profiles, exact and approximate.

Exact quantiles need the values at given ranks. A first pass takes the moments
of every column and a Greenwald-Khanna sketch, whose rank error is bounded, so
that two of its values enclose each quantile. A second pass counts the values
that lie outside these brackets in one group for each gap and keeps only those
inside apart, as (value, frequency) pairs. The pairs are range-partitioned and
given cumulative frequencies from per-partition prefix sums. Quantile p is
interpolated linearly at position p * (count - 1).

The approximate form returns the sketch's own values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from zwatch.operators.ranking import partition_offsets, range_partition

QUARTILES = (0.25, 0.5, 0.75)
#: The sketch's values lie at most count / ACCURACY ranks off.
ACCURACY = 10_000


def _long_values(columns: Mapping[str, Column]) -> Column:
    """One row ``column_name, value, outside`` per column."""
    return F.inline(F.array(*[F.struct(F.lit(name).alias("column_name"), entry.getField("value").alias("value"),
                                       entry.getField("outside").alias("outside"))
                              for name, entry in columns.items()]))


def _entry(value: Column, outside: Column) -> Column:
    return F.struct(value.alias("value"), outside.alias("outside"))


def moments_and_brackets(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]) -> dict[str, Row]:
    """Per column with values: count, mean, stddev, min, max and ``edges``, the sketch's values
    two rank errors below and above each quantile."""
    edges = [min(1.0, max(0.0, p + side * 2 / ACCURACY)) for p in probabilities for side in (-1, 1)]
    values = df.select(_long_values({c: _entry(F.col(c).cast("double"), F.lit(False)) for c in columns}))
    value = F.col("value")
    stats = values.where(value.isNotNull()).groupBy("column_name").agg(
        F.count(value).alias("count"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("stddev"),
        F.min(value).alias("min"), F.max(value).alias("max"),
        F.percentile_approx(value, edges, ACCURACY).alias("edges"))
    return {row["column_name"]: row for row in stats.collect()}


def _bracketed(name: str, stats: Row) -> Column:
    """The value itself inside a bracket, else the nearest bracket end below it.

    With fewer values than ACCURACY, a bracket may span less than one rank, so all values count as inside.
    """
    value = F.col(name).cast("double")
    if stats["count"] < ACCURACY:
        return _entry(value, F.lit(False))
    brackets = sorted(zip(stats["edges"][::2], stats["edges"][1::2]))
    inside, below = F.lit(False), F.lit(stats["min"])
    for low, high in brackets:
        inside = inside | value.between(low, high)
        below = F.when(value > high, F.lit(high)).otherwise(below)
    return _entry(F.when(inside | value.isNull(), value).otherwise(below), ~inside)


def value_frequencies(df: DataFrame, stats: Mapping[str, Row]) -> DataFrame:
    """``column_name, value, _freq, _outside, _part``: values inside the brackets with their counts,
    range-partitioned and materialized. ``_outside`` counts what lies between this value and the next."""
    values = df.select(_long_values({name: _bracketed(name, row) for name, row in stats.items()}))
    freq = values.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_freq"), F.count_if("outside").alias("_outside"))
    return range_partition(freq, ["column_name", "value"])


def values_at_ranks(ranged: DataFrame, targets: Sequence[tuple[str, int]]) -> dict[tuple[str, int], float]:
    """The value at each target (column name, 0-based rank); ``ranged`` comes from ``value_frequencies``."""
    offsets = partition_offsets(ranged, ["column_name"], F.col("_freq"))
    running = F.sum("_freq").over(
        Window.partitionBy("_part", "column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative = (
        ranged.withColumn("_local_end", running)
        .join(F.broadcast(offsets), ["_part", "column_name"])
        .withColumn("_end", F.col("_offset") + F.col("_local_end"))
    )
    wanted = ranged.sparkSession.createDataFrame(list(targets), "column_name string, rank long")
    hit = cumulative.join(F.broadcast(wanted), "column_name").where(
        (F.col("_end") - F.col("_freq") <= F.col("rank")) & (F.col("rank") < F.col("_end") - F.col("_outside")))
    return {(r["column_name"], r["rank"]): r["value"] for r in hit.select("column_name", "rank", "value").collect()}


def exact_quartiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = QUARTILES) -> DataFrame:
    """``column_name, count, mean, stddev, min, q25, q50, q75, max`` with interpolated quartiles.

    Columns without values get count 0 and NULLs. Only one row per column and
    one value per quantile come to the driver.
    """
    stats = moments_and_brackets(df, columns, probabilities)
    at = {(name, p): p * (row["count"] - 1) for name, row in stats.items() for p in probabilities}
    targets = sorted({(name, end(x)) for (name, _), x in at.items() for end in (math.floor, math.ceil)})
    found = values_at_ranks(value_frequencies(df, stats), targets) if targets else {}

    def quantile(name: str, p: float) -> float:
        position = at[name, p]
        low, high = found[name, math.floor(position)], found[name, math.ceil(position)]
        return low + (position - math.floor(position)) * (high - low)

    rows = []
    for name in columns:
        row = stats.get(name)
        rows.append((name, 0, *[None] * (4 + len(probabilities))) if row is None else
                    (name, row["count"], row["mean"], row["stddev"], row["min"],
                     *[quantile(name, p) for p in probabilities], row["max"]))
    names = ["mean", "stddev", "min", *[f"q{int(round(p * 100))}" for p in probabilities], "max"]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, count long, " + ", ".join(f"{n} double" for n in names))


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = ACCURACY,
                     probabilities: Sequence[float] = QUARTILES) -> DataFrame:
    """``column_name, count, q25, q50, q75``; each quartile is a value of the column whose
    rank is within ``count / accuracy`` of the exact rank. Count is exact."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"),
                 F.percentile_approx(v, list(probabilities), accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                 *[F.col(f"q{i}")[j].alias(n) for j, n in enumerate(names)])
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*entries)))
