"""Session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

import os
import tempfile
from urllib.parse import urlsplit
from urllib.request import url2pathname

from pyspark.sql import SparkSession


def build_session(app_name: str = "zwatch", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution and skew-join handling switched on.

    On a cluster, ``master`` and memory come from ``spark-submit``; locally
    pass ``master="local[*]"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Remove checkpoint files once nothing references them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    return spark.sparkContext.getCheckpointDir()


def materialize(df):
    """Compute a small intermediate result once and cut its lineage.

    With a shared checkpoint folder the result is written there (it survives
    the loss of any executor). It is persisted while it is written, since an
    eager checkpoint otherwise computes its input a second time for the
    write. Without a checkpoint folder it stays persisted, and lost blocks
    are recomputed from lineage.
    """
    if checkpoint_dir(df.sparkSession):
        cached = df.persist()
        written = cached.checkpoint(eager=True)
        cached.unpersist()
        return written
    cached = df.persist()
    cached.count()
    return cached


def executors_see(spark: SparkSession, folder: str) -> bool:
    """Whether a local folder is one that the executors share, such as a mounted one.

    A new folder is made in it, and as many tasks as there are cores look for that.
    """
    path = url2pathname(urlsplit(folder).path) if folder.startswith("file:") else folder
    os.makedirs(path, exist_ok=True)
    mark = tempfile.mkdtemp(prefix=".zwatch-", dir=path)
    try:
        cores = spark.sparkContext.defaultParallelism
        return all(spark.sparkContext.parallelize([mark] * cores, cores).map(os.path.isdir).collect())
    finally:
        os.rmdir(mark)


def warehouse_dir(spark: SparkSession) -> str:
    """The folder of catalog tables and job outputs, which all executors must share.

    Spark's default is a folder of the machine that starts the session, so a
    local folder is refused if executors of a cluster don't see it.
    """
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    local = root.startswith(("file:", "/"))
    if local and not spark.sparkContext.master.startswith("local") and not executors_see(spark, root):
        raise ValueError(f"{root} is a local folder; set spark.sql.warehouse.dir to one that all executors share")
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for a job's outputs under the session's warehouse folder."""
    return f"{warehouse_dir(spark)}/zwatch_runs/{name}"
