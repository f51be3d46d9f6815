"""Planting labelled anomalies into real rows, and measuring their recovery.

Which rows are changed is decided by a hash of the row's own values and the
seed, so identical rows are chosen together and the choice does not depend
on partitioning or order. The label column makes precision and recall of
an alert rule measurable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zwatch.functions.random import uniform


def inject_shift(df: DataFrame, column: str, rate: float = 0.02, shift: float = 15.0, seed: int = 42,
                 label: str = "injected") -> DataFrame:
    """Add ``shift`` to ``column`` in a ``rate`` share of rows, flagged by ``label``."""
    chosen = uniform(seed, "inject", *df.columns) < F.lit(rate)
    value = F.col(column)
    return df.withColumn(label, chosen).withColumn(
        column, F.when(F.col(label) & value.isNotNull(), value + F.lit(shift)).otherwise(value))


def recall_report(df: DataFrame, label: str, flagged: str) -> DataFrame:
    """``injected, flagged, true_positives, precision, recall`` in one pass."""
    counts = df.agg(
        F.count_if(F.col(label)).alias("injected"),
        F.count_if(F.col(flagged)).alias("flagged"),
        F.count_if(F.col(label) & F.col(flagged)).alias("true_positives"),
    )
    return counts.select(
        "injected", "flagged", "true_positives",
        F.try_divide(F.col("true_positives").cast("double"), F.col("flagged")).alias("precision"),
        F.try_divide(F.col("true_positives").cast("double"), F.col("injected")).alias("recall"),
    )
