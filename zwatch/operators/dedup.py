"""Removing redelivered copies and resolving versions.

Both are aggregations, so copies of one row, or versions of one key,
collapse in the map-side partial aggregation before any shuffle: a key or
a group of copies holding a third of the table still moves one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """The row with the greatest ``version`` for each key, columns unchanged.

    ``max_by`` keeps one candidate per key and task during partial
    aggregation, so the shuffle carries at most one row per key per task.
    """
    rest = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in rest])
    latest = df.groupBy(*key).agg(F.max_by(packed, F.col(version)).alias("_row"))
    return latest.select(*[F.col(c) for c in key], *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)
