"""Job reports: small ones are logged, those that grow with the data are written out."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from zwatch.sources.io import read_csv, write_csv

log = logging.getLogger("zwatch")


def report(title: str, df: DataFrame) -> list:
    """Collect a small report frame, log it and return its rows.

    Only for aggregates and top-k results whose size does not grow with the
    table; anything else goes through ``write_report``.
    """
    rows = df.collect()
    log.info("%s:\n%s", title, "\n".join(str(r.asDict()) for r in rows))
    return rows


def write_report(title: str, df: DataFrame, path: str) -> DataFrame:
    """Write a report of any size as a CSV folder, log where it is, and return its rows as read back."""
    write_csv(df, path)
    log.info("%s: written to %s", title, path)
    return read_csv(df.sparkSession, path, df.schema)
