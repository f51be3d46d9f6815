"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A table of at most so many thin rows (ids and numbers) may be broadcast.
BROADCAST_ROWS = 1_000_000


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path under ``spark.checkpoint.dir``, or under the session's checkpoint folder.

    Only a local session may do without either; it gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="zwatch-shared-")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of df, written once to the shared folder and read back.

    Later steps neither recompute them nor depend on the executor that made
    them, and the optimizer knows their size.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored`` whose tables are removed at the end of the block.

    Whatever is made from them must be stored before.
    """
    folder = shared_folder(spark, name)

    def keep(df: DataFrame, table: str) -> DataFrame:
        df.write.parquet(f"{folder}/{table}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{table}")

    try:
        yield keep
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """df, marked for broadcast if a count shows that it is small; any other join still works."""
    return F.broadcast(df) if df.count() <= max_rows else df
