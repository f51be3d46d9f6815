"""Writing results: CSV folders and catalog tables.

Writes replace earlier output. Spark's commit protocol publishes the files
of a write only when every task has finished, so a rerun after a failure
leaves exactly the output of the successful run.

A table's rows lie in folders of their own, one for every save, and a small
log says which of them are current. A save writes its rows first and adds its
log entry last: readers keep the rows that they opened, and a save that dies
halfway changes nothing. Folders of earlier saves stay, since results may
still read them; give the tables' folder an expiry rule. Each table takes one
writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.session import warehouse_dir

# Times are written with full microsecond precision, and text keeps its
# surrounding spaces (Spark's CSV writer trims them by default), so that
# every value reads back exactly.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": CSV_TIME_FORMAT,
    "timestampFormat": CSV_TIME_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Given as the null marker when reading, so that quoted empty text stays empty
# text; only fields with nothing between the commas are NULL.
NO_TEXT = "\0"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headered CSV folder, replacing earlier output.

    Parts are written in parallel; ``single_file`` gathers the (filtered,
    small) result into one part, which is only sensible for reports.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a folder written by ``write_csv`` with its typed schema."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
            .option("nullValue", NO_TEXT).csv(path))


def table_location(spark: SparkSession, name: str) -> str:
    """Where a table's files and its log lie: a fixed folder under the warehouse.

    A session whose catalog does not know the table (a new session on an
    in-memory catalog) finds it there all the same.
    """
    return f"{warehouse_dir(spark)}/zwatch_tables/{name}"


LOG_SCHEMA = "number long, parts map<string, string>"


def new_folder() -> str:
    """The name of a folder for the rows of a table's next save."""
    return f"rows-{uuid.uuid4().hex}"


def current_parts(spark: SparkSession, location: str) -> tuple[int, dict[str, str]]:
    """The number of a table's latest save (0: none) and the folder of each of its parts."""
    try:
        last = spark.read.schema(LOG_SCHEMA).json(f"{location}/log").orderBy(F.desc("number")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return (last.number, last.parts) if last else (0, {})


def switch_parts(spark: SparkSession, location: str, number: int, parts: Mapping[str, str]) -> None:
    """Make ``parts`` the table's current rows, as its save ``number``: one log entry, written as a whole."""
    entry = spark.createDataFrame([(number, dict(parts))], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").json(f"{location}/log")


def read_saved(spark: SparkSession, location: str) -> DataFrame:
    """The current rows of a saved table, given its folder; later saves don't change them."""
    _, parts = current_parts(spark, location)
    if not parts:
        raise ValueError(f"there is no saved table at {location}")
    return spark.read.parquet(*[f"{location}/{part}" for part in parts.values()])


def save_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Save as a catalog table, replacing earlier contents; returns the saved rows.

    The rows returned stay readable when the table is saved again.
    """
    spark, location = df.sparkSession, table_location(df.sparkSession, name)
    folder = new_folder()
    path = f"{location}/{folder}"
    df.write.partitionBy(*partition_by).parquet(path)
    switch_parts(spark, location, current_parts(spark, location)[0] + 1, {"": folder})
    saved = spark.read.parquet(path)
    if not partition_by and spark.catalog.tableExists(name) and spark.table(name).schema == saved.schema:
        spark.sql(f"alter table {name} set location '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"drop table if exists {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
        if partition_by:
            spark.catalog.recoverPartitions(name)
    return saved
