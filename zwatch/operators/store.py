"""Keyed upserts into catalog tables.

Plain Parquet tables have no MERGE statement, so an upsert is expressed as
an aggregation: stored and incoming rows are grouped by key and each group
resolves to one row (the latest version, or the largest score). Grouping
treats NULL keys as equal, and the aggregates are partial, so a hot key is
pre-aggregated before the shuffle.

The store is split into hash buckets of the key, each in a folder of its own.
A merge reads only the buckets that incoming keys fall into and writes them
anew elsewhere, so its cost follows the incoming batch rather than the size of
the store. One entry in the table's log then makes the new buckets current,
all at once: a merge that dies before leaves the store as it was.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.sources.io import current_parts, new_folder, switch_parts, table_location

BUCKET = "_bucket"
# Buckets of a store; size them so that one bucket holds roughly 1 GB.
DEFAULT_BUCKETS = 16


def bucket_of(key: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def _show_in_catalog(name: str, location: str, rows: DataFrame, parts: dict[str, str], fresh: dict[str, str]) -> None:
    """Point the catalog table at the current buckets, one partition each."""
    spark = rows.sparkSession
    known = spark.catalog.tableExists(name)
    if not known:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(f"create table {name} ({columns}) using parquet partitioned by ({BUCKET}) "
                  f"location '{location}'")
    if parts:
        places = " ".join(f"partition ({BUCKET} = {bucket.split()[0]}) location '{location}/{part}'"
                          for bucket, part in parts.items())
        spark.sql(f"alter table {name} add if not exists {places}")
    for bucket, part in fresh.items() if known else ():
        spark.sql(f"alter table {name} partition ({BUCKET} = {bucket.split()[0]}) set location '{location}/{part}'")
    spark.catalog.refreshTable(name)


def merge_into_table(
    spark: SparkSession,
    name: str,
    incoming: DataFrame,
    key: Sequence[str],
    resolve: Callable[[list[str]], list[Column]],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge ``incoming`` into table ``name`` by ``key`` and return the stored rows.

    ``resolve`` gets the non-key column names and returns one aggregate per
    column, aliased to that column. Merging the same rows again changes
    nothing as long as the aggregates are idempotent (max, max_by). A store
    keeps the number of buckets of its first merge.
    """
    location = table_location(spark, name)
    number, parts = current_parts(spark, location)
    # The log names each bucket by its own number and that of all buckets.
    buckets = int(next(iter(parts)).split(" of ")[1]) if parts else buckets
    columns = incoming.columns
    rest = [c for c in columns if c not in key]
    combined = incoming.withColumn(BUCKET, bucket_of(key, buckets))
    # At most ``buckets`` values, none of them computed for a new store.
    touched = [f"{r[0]} of {buckets}" for r in combined.select(BUCKET).distinct().collect()] if parts else []
    stored = [f"{location}/{parts[b]}" for b in touched if b in parts]
    if stored:
        rows = spark.read.schema(incoming.schema).parquet(*stored)
        combined = combined.unionByName(rows.withColumn(BUCKET, bucket_of(key, buckets)))
    merged = combined.groupBy(BUCKET, *key).agg(*resolve(rest)).select(*columns, BUCKET)
    # Each task writes its buckets one after another: one file per bucket it holds.
    folder = new_folder()
    merged.sortWithinPartitions(BUCKET).write.partitionBy(BUCKET).parquet(f"{location}/{folder}")
    written = spark.read.schema(merged.schema).parquet(f"{location}/{folder}").select(BUCKET).distinct().collect()
    fresh = {f"{row[0]} of {buckets}": f"{folder}/{BUCKET}={row[0]}" for row in written}
    parts |= fresh
    switch_parts(spark, location, number + 1, parts)
    _show_in_catalog(name, location, merged, parts, fresh)
    paths = [f"{location}/{part}" for part in parts.values()]
    return spark.read.schema(incoming.schema).parquet(*paths) if paths else incoming.limit(0)


def keep_latest(version: str) -> Callable[[list[str]], list[Column]]:
    """Resolve each key to the row with the greatest ``version``."""
    def resolve(rest: list[str]) -> list[Column]:
        packed = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(version))
        return [packed.getField(c).alias(c) for c in rest]
    return resolve


def keep_max(column: str) -> Callable[[list[str]], list[Column]]:
    """Resolve each key to the largest ``column`` (NULL only when all are NULL)."""
    def resolve(rest: list[str]) -> list[Column]:
        return [F.max(c).alias(c) if c == column else F.first(c).alias(c) for c in rest]
    return resolve
