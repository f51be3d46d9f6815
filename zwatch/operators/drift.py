"""Exact Kolmogorov-Smirnov distance between one group of values and all others.

Values are collapsed to (series, value, group, count) by partial aggregation
and range-partitioned by value. Cumulative counts are taken inside each
partition and shifted by the totals of earlier partitions, so no task holds a
whole series. Between two values of a group its own share stands still while
the share of the others only grows, so the largest difference lies at or just
below one of the group's values: nothing else needs to be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zwatch.operators.ranking import range_partition


def _before(partition: list[str], size: str) -> Column:
    """Sum of ``size`` over all earlier partitions."""
    earlier = Window.partitionBy(*partition).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(size).over(earlier), F.lit(0))


def group_drift(values: DataFrame, group: str) -> DataFrame:
    """``series, <group>, n, mean, drift`` for rows of ``series, <group>, value``; values are not NULL.

    ``drift`` is NULL where no other group of the series has a value.
    """
    counted = range_partition(
        values.groupBy("series", "value", group).agg(F.count(F.lit(1)).alias("_n")), ["series", "value"])
    # One row per partition, series and group: small, whatever the number of values.
    sizes = counted.groupBy("_part", "series", group).agg(
        F.sum("_n").alias("_size"), F.sum(F.col("_n") * F.col("value")).alias("_sum"))
    series_sizes = sizes.groupBy("_part", "series").agg(F.sum("_size").alias("_size"))
    own_before = sizes.select("_part", "series", group, _before(["series", group], "_size").alias("_own_before"))
    all_before = series_sizes.select("_part", "series", _before(["series"], "_size").alias("_all_before"))
    totals = sizes.groupBy("series", group).agg(F.sum("_size").alias("n"), F.sum("_sum").alias("_sum"))
    totals = totals.withColumn("_others", F.sum("n").over(Window.partitionBy("series")) - F.col("n"))

    in_part = Window.partitionBy("_part", "series").orderBy("value")
    in_group = Window.partitionBy("_part", "series", group).orderBy("value")
    at_value = Window.partitionBy("_part", "series", "value")
    ranked = counted.withColumns({"_all": F.sum("_n").over(in_part), "_same": F.sum("_n").over(at_value)}).withColumn(
        "_own", F.sum("_n").over(in_group))
    placed = (ranked.join(own_before, ["_part", "series", group]).join(all_before, ["_part", "series"])
              .join(totals, ["series", group]))
    own, everyone = F.col("_own") + F.col("_own_before"), F.col("_all") + F.col("_all_before")

    def difference(own: Column, everyone: Column) -> Column:
        return F.abs(own / F.col("n") - F.try_divide(everyone - own, F.col("_others")))

    largest = F.greatest(difference(own, everyone), difference(own - F.col("_n"), everyone - F.col("_same")))
    return placed.groupBy("series", group).agg(
        F.first("n").alias("n"), (F.first("_sum") / F.first("n")).alias("mean"), F.max(largest).alias("drift"))
