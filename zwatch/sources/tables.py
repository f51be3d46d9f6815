"""Reading the raw tables of a data folder.

Each table is Parquet at ``<folder>/<name>.parquet`` (one file, or a folder
of part files). Batch reads let Spark push filters and prune columns; the
stream reader watches the same path with Structured Streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zwatch.sources.io import NO_TEXT

READINGS = "sensor_readings"
SENSORS = "sensors"
RETIREMENTS = "sensor_retirements"
TRADES = "trades"
ORDERS = "shop_orders"
LOGS = "server_logs"
POSTS = "posts"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV export with every column read as text.

    Columns bind by header name and nothing is inferred, so ``007`` stays
    ``007``; the conform step casts by name afterwards.
    """
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("multiLine", True).option("nullValue", NO_TEXT).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A raw table from Parquet or from a CSV export."""
    if fmt == "csv":
        return read_raw_csv(spark, path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unknown input format {fmt!r}; expected parquet or csv")


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a file stream, in stored order.

    The file source watches folders, so the path is given as a one-match
    glob: it then works for a single Parquet file and for a folder of parts.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
