"""Mix sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix should take it. Of all
rates that meet each source's token target and take no document more than
``MAX_COPIES`` times, entropy balancing picks those closest to 1 in relative
entropy. They are exponentially tilted by document size,
``rate = min(MAX_COPIES, exp(multiplier * size / mean size))``, with one
multiplier per source, which Newton steps on the convex dual find. Each step
is one Spark aggregation over the distinct (source, size) pairs.

Rates are then rounded to whole copies. All documents of one source and size
share a rate, so only the copies per size are chosen, from the largest size
down, each making up for the rounding of the ones before.

A null text has size 0 and is taken 0 tokens; documents without a source form
a source of their own, the last one. Repeated rows count as often as they
occur. Results depend on ids, sizes and texts alone, not on partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zwatch.sources.staging import stored
from zwatch.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
#: The mix's size as a share of all tokens.
MIX_SHARE = 1.5
MAX_COPIES = 2
#: Newton stops when every source is this close to its target, as a share of it.
TOLERANCE = 1e-4
MAX_STEPS = 60
#: Documents of one source and size are ranked in groups of about this many.
RANK_GROUP = 500
#: A multiplier that takes every rate to its bound.
UNBOUNDED = 1e15


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def token_targets(sizes: Sequence[int], weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE,
                  cap: float = MAX_COPIES) -> list[float]:
    """Targets that split share * total by the repeating weights, none above cap times its source's size."""
    targets, left = [0.0] * len(sizes), share * sum(sizes)
    open_ = [i for i, size in enumerate(sizes) if size]
    while open_:
        unit = left / sum(weights[i % len(weights)] for i in open_)
        above = [i for i in open_ if unit * weights[i % len(weights)] > cap * sizes[i]]
        for i in above or open_:
            targets[i] = cap * sizes[i] if above else unit * weights[i % len(weights)]
            left -= targets[i]
        open_ = [i for i in open_ if i not in above] if above else []
    return targets


def _rate(multiplier: Column, scale: float) -> Column:
    return F.exp(F.least(multiplier * F.col("size") / F.lit(scale), F.lit(math.log(MAX_COPIES))))


def balance(cells: DataFrame, sizes: Sequence[int], targets: Sequence[float], scale: float) -> list[float]:
    """The dual multiplier of every source; cells hold source_no, size and n_docs.

    Newton steps are kept inside the bracket that earlier steps have found,
    so that they converge where capped rates make the dual piecewise.
    """
    spark = cells.sparkSession
    fixed = {i: UNBOUNDED * (1 if t else -1) for i, t in enumerate(targets) if t >= MAX_COPIES * sizes[i] or not t}
    now = {i: 0.0 for i in range(len(sizes)) if i not in fixed}
    low, high = dict.fromkeys(now, -math.inf), dict.fromkeys(now, math.inf)
    active = set(now)
    for _ in range(MAX_STEPS):
        if not active:
            break
        trial = spark.createDataFrame([(i, now[i]) for i in sorted(active)], "source_no int, multiplier double")
        rate = _rate(F.col("multiplier"), scale)
        tokens = F.col("n_docs") * F.col("size") * rate
        sums = (cells.join(F.broadcast(trial), "source_no").groupBy("source_no")
                .agg(F.sum(tokens).alias("taken"),
                     F.sum(F.when(rate < MAX_COPIES, tokens * F.col("size") / scale)).alias("slope")))
        for row in sums.collect():
            i, excess = row["source_no"], row["taken"] - targets[row["source_no"]]
            if abs(excess) <= TOLERANCE * targets[i]:
                active.discard(i)
                continue
            (high if excess > 0 else low)[i] = now[i]
            step = now[i] - excess / row["slope"] if row["slope"] else math.inf
            if not low[i] < step < high[i]:
                known = [x for x in (low[i], high[i]) if math.isfinite(x)]
                step = sum(known) / 2 if len(known) == 2 else known[0] - math.copysign(1 + abs(known[0]), excess)
            now[i] = step
    return [fixed.get(i, now.get(i)) for i in range(len(sizes))]


def _round_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for every size of one source, from the largest down."""
    cells = cells.sort_values("size", ascending=False, ignore_index=True)
    owed, copies = 0.0, []
    for size, n, rate in zip(cells["size"], cells["n_docs"], cells["rate"]):
        owed += n * rate * size
        took = min(MAX_COPIES * n, max(0, math.floor(owed / size + 0.5))) if size else n
        copies.append(took)
        owed -= took * size
    return cells.assign(copies=copies).drop(columns="rate")


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE,
                  carried: Sequence[str] = ()) -> DataFrame:
    """Per row: doc_id, source, size, source_size, target, copies, taken (copies times size) and the carried columns."""
    spark = docs.sparkSession
    size, text_hash = word_count(F.col("text")), F.xxhash64("text")
    # Rows without an id are drawn by their text. Those without words are all taken once, so any number will do.
    drawn_by = F.coalesce("doc_id", F.when(size > 0, text_hash), F.monotonically_increasing_id())
    sized = stored(docs.select("doc_id", "source", size.alias("size"), drawn_by.alias("drawn_by"),
                               text_hash.alias("text_hash"), *carried), "sizes")
    # One row per source: the dual has one variable for each.
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect(),
                     key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = [row["size"] for row in sources]
    scale = max(1.0, sum(sizes) / max(1, sum(row["n"] for row in sources)))
    targets = token_targets(sizes, weights, share)
    known = F.broadcast(spark.createDataFrame(
        [(row["source"], i, sizes[i], float(targets[i])) for i, row in enumerate(sources)],
        "known_source string, source_no int, source_size long, target double"))
    placed = sized.join(known, F.col("source").eqNullSafe(F.col("known_source"))).drop("known_source")
    cells = stored(placed.groupBy("source_no", "size").agg(F.count("*").alias("n_docs")), "size-counts")
    multipliers = spark.createDataFrame(list(enumerate(balance(cells, sizes, targets, scale))),
                                        "source_no int, multiplier double")
    rates = cells.join(F.broadcast(multipliers), "source_no").withColumn("rate", _rate(F.col("multiplier"), scale))
    copies = stored(rates.drop("multiplier").groupBy("source_no").applyInPandas(
        _round_cells, "source_no int, size long, n_docs long, copies long"), "size-copies")
    draw = F.xxhash64("drawn_by", "size")
    group = F.pmod(draw, F.greatest(F.lit(1), (F.col("n_docs") / RANK_GROUP).cast("long")))
    ranked = placed.join(copies, ["source_no", "size"]).withColumn("draw", draw).withColumn("rank_group", group)
    peers = Window.partitionBy("source_no", "size", "rank_group")
    every = F.floor(F.col("copies") / F.col("n_docs"))
    extra = F.round(F.count("*").over(peers) * (F.col("copies") - every * F.col("n_docs")) / F.col("n_docs"))
    own = every + (F.row_number().over(peers.orderBy("draw", "doc_id", "text_hash")) <= extra).cast("long")
    return (ranked.withColumn("own", own)
            .select("doc_id", "source", "size", "source_size", "target", F.col("own").alias("copies"),
                    (F.col("own") * F.col("size")).alias("taken"), *carried))


def mixed_rows(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE) -> DataFrame:
    """The mix itself: every row as many times as the mix takes it, whether or not its id is null or repeated."""
    mix = mix_documents(docs.withColumn("document", F.struct(*docs.columns)), weights, share, ["document"])
    repeated = mix.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("document.*")


def run_mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes each document of a folder, and how many of its words."""
    mix = mix_documents(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
