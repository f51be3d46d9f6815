"""Loading the raw tables: typed tables by event date, with bad rows set aside.

Every received row is accounted for: it is a repeat of another, rejected, or
loaded. Repeats are removed once and the outcome is staged, so both outputs
and the counts come from the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.functions.parse import is_cast_failure
from zwatch.operators.combine import union_all
from zwatch.plans.crossdomain import raw_tables
from zwatch.plans.domains import DOMAINS, Domain
from zwatch.sources.conform import parse_column
from zwatch.sources.io import save_table
from zwatch.sources.staging import stored


def judged_rows(domain: Domain, raw: DataFrame) -> DataFrame:
    """The distinct raw rows with ``bad_columns``: the names of the columns that reject them.

    A row needs a time; any other text must parse unless it is missing (NULL,
    empty or white space).
    """
    bad = []
    for name, kind in domain.spec.columns:
        if name in domain.spec.parsed_columns():
            parsed = parse_column(name, kind)
            fails = parsed.isNull() if name == "timestamp" else is_cast_failure(name, parsed)
            bad.append(F.when(fails, F.lit(name)))
    return raw.dropDuplicates().withColumn("bad_columns", F.array_compact(F.array(*bad)))


def load_domain(domain: Domain, raw: DataFrame, prefix: str) -> DataFrame:
    """Write ``<prefix>_<domain>`` and ``<prefix>_<domain>_rejected``, replacing earlier ones; one row of counts."""
    judged = stored(judged_rows(domain, raw), f"judged-{domain.name}")
    good = F.size("bad_columns") == 0
    loaded = domain.conform(judged.where(good)).withColumn("event_date", F.col("timestamp").cast("date"))
    # Ranges of time give each date few files, and a busy date several tasks.
    save_table(loaded.repartitionByRange("event_date", "timestamp"), f"{prefix}_{domain.name}", ["event_date"])
    save_table(judged.where(~good), f"{prefix}_{domain.name}_rejected")
    kinds = judged.agg(F.count_if(~good).alias("rejected"), F.count_if(good).alias("loaded"))
    return raw.agg(F.count(F.lit(1)).alias("received")).crossJoin(F.broadcast(kinds)).select(
        F.lit(domain.name).alias("domain"), "received",
        (F.col("received") - F.col("rejected") - F.col("loaded")).alias("repeats"), "rejected", "loaded")


def load_raw_tables(raws: dict[str, DataFrame], prefix: str) -> DataFrame:
    """Load all domains; ``domain, received, repeats, rejected, loaded``."""
    return union_all([load_domain(domain, raws[name], prefix) for name, domain in DOMAINS.items()])


def run_load_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    return load_raw_tables(raw_tables(spark, folder), "load_" + uuid.uuid4().hex[:12])
