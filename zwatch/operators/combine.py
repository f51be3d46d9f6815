"""Combining per-domain results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Rows of all parts, matched by column name (UNION ALL)."""
    return reduce(lambda a, b: a.unionByName(b), parts)
