"""Named alert rules and their counts.

A rule is a name and a boolean column. A NULL test never passes, so every
flag is coalesced to false; a row alerts when any rule holds.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zwatch.functions.scores import percent


def holds(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def any_rule(rules: Mapping[str, Column]) -> Column:
    expr = None
    for predicate in rules.values():
        expr = holds(predicate) if expr is None else expr | holds(predicate)
    return expr if expr is not None else F.lit(False)


def flag_rows(df: DataFrame, rules: Mapping[str, Column], any_name: str = "is_anomaly") -> DataFrame:
    """One boolean per rule plus their OR; every row is kept."""
    flags = {name: holds(pred) for name, pred in rules.items()}
    return df.withColumns(flags).withColumn(any_name, any_rule({n: F.col(n) for n in flags}))


def filter_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows where at least one rule holds."""
    return df.where(any_rule(rules))


def rule_counts(df: DataFrame, rules: Mapping[str, Column], total_name: str = "rows") -> DataFrame:
    """One row: the total row count and, per rule, its matches (one pass)."""
    return df.agg(
        F.count(F.lit(1)).alias(total_name),
        *[F.count_if(holds(pred)).alias(name) for name, pred in rules.items()],
    )


def rule_rates(counts: DataFrame, names: Mapping[str, str], total_name: str = "rows") -> DataFrame:
    """Add ``100 * matches / total`` per counted rule, named by ``names`` (count -> rate column);
    NULL for an empty table."""
    return counts.withColumns({rate: percent(F.col(n), F.col(total_name)) for n, rate in names.items()})
