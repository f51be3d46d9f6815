"""Describe-style profiles: count, mean, deviation, minimum and maximum.

All columns are profiled in one aggregation pass and reshaped to one row
per column. Number columns report numeric min and max; text columns report
them as text, by plain code-point order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["column_name", "rows", "count", "mean", "stddev", "min", "max", "min_text", "max_text"]


def profile_aggregates(columns: Sequence[str], text_columns: Sequence[str] = ()) -> list:
    """The aggregates of a profile, to combine with others in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        value = F.col(c)
        aggs.append(F.count(value).alias(f"_n{i}"))
        if c in text_columns:
            aggs += [F.min(value).alias(f"_lo{i}"), F.max(value).alias(f"_hi{i}")]
        else:
            number = value.cast("double")
            aggs += [
                F.avg(number).alias(f"_mean{i}"),
                F.stddev_samp(number).alias(f"_sd{i}"),
                F.min(number).alias(f"_lo{i}"),
                F.max(number).alias(f"_hi{i}"),
            ]
    return aggs


def profile_rows(wide: DataFrame, columns: Sequence[str], text_columns: Sequence[str] = ()) -> DataFrame:
    """Reshape the one-row result of ``profile_aggregates`` to one row per column."""
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    entries = []
    for i, c in enumerate(columns):
        text = c in text_columns
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"_n{i}").alias("count"),
                (null_d if text else F.col(f"_mean{i}")).alias("mean"),
                (null_d if text else F.col(f"_sd{i}")).alias("stddev"),
                (null_d if text else F.col(f"_lo{i}")).alias("min"),
                (null_d if text else F.col(f"_hi{i}")).alias("max"),
                (F.col(f"_lo{i}") if text else null_s).alias("min_text"),
                (F.col(f"_hi{i}") if text else null_s).alias("max_text"),
            )
        )
    return wide.select(F.inline(F.array(*entries)))


def profile(df: DataFrame, columns: Sequence[str], text_columns: Sequence[str] = ()) -> DataFrame:
    """One row per column in ``columns`` order; those in ``text_columns`` are profiled as text."""
    return profile_rows(df.agg(*profile_aggregates(columns, text_columns)), columns, text_columns)


def group_statistics(measures: Sequence[str]) -> list:
    """Per-group aggregates from which both a per-group baseline and the
    whole table's profile can be derived: ``_rows`` and, per measure,
    ``<m>_n, <m>_mean, <m>_std, <m>_min, <m>_max``."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for m in measures:
        v = F.col(m).cast("double")
        aggs += [F.count(v).alias(f"{m}_n"), F.avg(v).alias(f"{m}_mean"), F.stddev_samp(v).alias(f"{m}_std"),
                 F.min(v).alias(f"{m}_min"), F.max(v).alias(f"{m}_max")]
    return aggs


def profile_from_groups(groups: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """The whole table's profile of ``key`` (as text) and ``measures`` from per-group statistics.

    ``groups`` has one row per key (see ``group_statistics``). Means combine
    weighted by counts; deviations combine exactly through the within-group
    and between-group sums of squares, so no pass over the rows is needed.
    """
    first = groups.agg(
        F.sum("_rows").alias("_rows"),
        F.sum(F.when(F.col(key).isNotNull(), F.col("_rows"))).alias("_key_n"),
        F.min(key).alias("_key_lo"), F.max(key).alias("_key_hi"),
        *[F.sum(f"{m}_n").alias(f"_n_{m}") for m in measures],
        *[(F.sum(F.col(f"{m}_n") * F.col(f"{m}_mean")) / F.sum(f"{m}_n")).alias(f"_mean_{m}") for m in measures],
        *[F.min(f"{m}_min").alias(f"_lo_{m}") for m in measures],
        *[F.max(f"{m}_max").alias(f"_hi_{m}") for m in measures],
    )
    within = {m: F.coalesce(F.col(f"{m}_std") ** 2 * (F.col(f"{m}_n") - 1), F.lit(0.0)) for m in measures}
    between = {m: F.col(f"{m}_n") * (F.col(f"{m}_mean") - F.col(f"_mean_{m}")) ** 2 for m in measures}
    squares = groups.crossJoin(F.broadcast(first.select(*[f"_mean_{m}" for m in measures]))).agg(
        *[F.sum(F.when(F.col(f"{m}_n") > 0, within[m] + between[m])).alias(f"_m2_{m}") for m in measures])
    both = first.crossJoin(squares)
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("long")
    entries = [F.struct(F.lit(key).alias("column_name"), rows.alias("rows"),
                        F.coalesce(F.col("_key_n"), F.lit(0)).cast("long").alias("count"),
                        null_d.alias("mean"), null_d.alias("stddev"), null_d.alias("min"), null_d.alias("max"),
                        F.col("_key_lo").alias("min_text"), F.col("_key_hi").alias("max_text"))]
    for m in measures:
        n = F.coalesce(F.col(f"_n_{m}"), F.lit(0)).cast("long")
        std = F.when(n >= 2, F.sqrt(F.col(f"_m2_{m}") / (n - 1)))
        entries.append(F.struct(F.lit(m).alias("column_name"), rows.alias("rows"), n.alias("count"),
                                F.col(f"_mean_{m}").alias("mean"), std.alias("stddev"),
                                F.col(f"_lo_{m}").alias("min"), F.col(f"_hi_{m}").alias("max"),
                                null_s.alias("min_text"), null_s.alias("max_text")))
    return both.select(F.inline(F.array(*entries)))
