"""Sorting, top-k and global row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in a total order.

    ``orderBy`` next to ``limit`` plans as TakeOrderedAndProject: each task
    keeps its own k best rows, so no full sort or shuffle of the input.
    """
    return df.orderBy(*order).limit(k)


def desc_ties_asc(score: str, tiebreak: Sequence[str]) -> list[Column]:
    """Score descending with NULLs last, then each tie-break column ascending, NULLs last."""
    return [F.col(score).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak]]


def partition_offsets(ranged: DataFrame, keys: Sequence[str], weight: Column | None = None) -> DataFrame:
    """Row count (or weight) of all earlier partitions, per partition and key.

    ``ranged`` carries a ``_part`` column from range partitioning. The sizes
    table has one row per partition and key, bounded by the partition count
    times the number of keys, so its prefix sums are taken on the driver.
    """
    spark = ranged.sparkSession
    amount = F.count(F.lit(1)) if weight is None else F.sum(weight)
    sizes = ranged.groupBy("_part", *keys).agg(amount.alias("_size")).collect()
    running: dict[tuple, int] = {}
    rows = []
    for row in sorted(sizes, key=lambda r: r["_part"]):
        key = tuple(row[k] for k in keys)
        before = running.get(key, 0)
        rows.append((row["_part"], *key, before))
        running[key] = before + row["_size"]
    schema = ranged.select("_part", *keys).schema.add("_offset", "long")
    return spark.createDataFrame(rows, schema)


def range_partition(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Range-partition on ``order`` and tag each row with its partition number.

    Partition numbers follow the order, so partition i holds the i-th range.
    The result is materialized so that sizes and rows see one partitioning.
    """
    from zwatch.session import materialize

    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id())
    return materialize(ranged)


def row_numbers(df: DataFrame, order: Sequence[str], name: str = "index", partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in ascending ``order`` without a one-task sort.

    Rows are range-partitioned on the order columns, numbered inside their
    partition, and shifted by the row count of all earlier partitions. The
    order columns must make rows distinct (ties would number arbitrarily).
    """
    ranged = range_partition(df, order, partitions)
    offsets = partition_offsets(ranged, [])
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    numbered = ranged.withColumn("_local", local).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset")


def top_counts(rows: DataFrame, entity: str, name: str, k: int) -> DataFrame:
    """Rows per entity, the ``k`` largest counts first; ties by entity, NULL entity last.

    The count is a partial (map-side) aggregation, so a hot entity does not
    load one task, and only k rows per task reach the final top-k.
    """
    counts = rows.groupBy(entity).agg(F.count(F.lit(1)).alias(name))
    return top_k(counts, [F.col(name).desc(), F.col(entity).asc_nulls_last()], k)
