"""Remove lines that many documents share, reversibly.

A line index counts the documents that hold each line. It can take in new
documents and give up deleted ones at any time, and consists of three tables:

    postings  (key, doc_id, change): +1 when a document comes, -1 when it goes
    counts    exact number of documents per line, and the largest id among them
    filters   one cuckoo filter per shard of keys, holding the shared lines

An update adds rows to the first two tables for the lines it touches; of several
counts of a line, that of the latest batch holds. Every ``MERGE_BATCHES`` updates
the tables are written anew without outdated rows.

To clean documents, their distinct lines are first held against the filters,
which are small; only the few lines that a filter knows are looked up in the
exact counts. A filter never misses a shared line, and the exact counts undo
its rare false hits, so results are exact.

A line's key is the line without ASCII white space at both ends, A-Z as a-z.
Keys shorter than ``MIN_CHARS`` are never shared. Null and empty texts are one
empty line. Rows with the same doc_id count as one document; rows without an id
do too.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.sources.staging import BROADCAST_ROWS, broadcast_if_small, stored
from zwatch.sources.tables import read_table

FILTERS = "shard int, tables array<binary>"

MIN_CHARS = 40
MIN_DOCS = 5
#: Distinct lines per shard when an index is created; later batches keep its shards.
SHARD_LINES = 30_000
#: After so many batches the tables of an index are merged.
MERGE_BATCHES = 16
#: A shard whose filter has more tables than this is built anew from the exact counts.
MAX_TABLES = 4


class CuckooFilter:
    """16-bit fingerprints in buckets of four, each at one of two places.

    Keys are rows of two 64-bit numbers. A full table is followed by another one
    of the same size, so insertion always succeeds. Removing a key that was
    inserted takes out one equal fingerprint. As all tables have the same size,
    keys with equal fingerprints at one place share the other place too, so it
    doesn't matter whose fingerprint goes: the remaining keys are still found.
    """

    SLOTS, KICKS = 4, 200

    def __init__(self, tables: Iterable[bytes] = ()):
        self.tables = [np.frombuffer(t, "<u2").reshape(-1, self.SLOTS).copy() for t in tables]

    @staticmethod
    def _fingerprints(keys: np.ndarray) -> np.ndarray:
        return (keys[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)

    @staticmethod
    def _other(bucket, fingerprint, size: int):
        """The second place of a fingerprint; applied twice, it gives the first again."""
        return bucket ^ (fingerprint.astype(np.int64) * 0x5BD1E995 & (size - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, found = self._fingerprints(keys), np.zeros(len(keys), bool)
        for table in self.tables:
            first = (keys[:, 0] & np.uint64(len(table) - 1)).astype(np.int64)
            for place in (first, self._other(first, marks, len(table))):
                found |= (table[place] == marks[:, None]).any(axis=1)
        return found

    def insert(self, keys: np.ndarray) -> None:
        for key, mark in zip(keys, self._fingerprints(keys)):
            if not self.tables or not self._put(self.tables[-1], key, mark):
                size = len(self.tables[-1]) if self.tables else 1 << max(8, int(len(keys) / 3).bit_length())
                self.tables.append(np.zeros((size, self.SLOTS), np.uint16))
                self._put(self.tables[-1], key, mark)

    def _put(self, table: np.ndarray, key: np.ndarray, mark: np.uint16) -> bool:
        before, at = [], int(key[0]) & (len(table) - 1)
        for kick in range(self.KICKS):
            for place in (at, int(self._other(at, mark, len(table)))):
                free = np.flatnonzero(table[place] == 0)
                if len(free):
                    table[place, free[0]] = mark
                    return True
            at, slot = place, kick % self.SLOTS
            before.append((at, slot, table[at, slot]))
            table[at, slot], mark = mark, table[at, slot]
        for at, slot, mark in reversed(before):
            table[at, slot] = mark
        return False

    def remove(self, keys: np.ndarray) -> None:
        for key, mark in zip(keys, self._fingerprints(keys)):
            for table in self.tables:
                at = int(key[0]) & (len(table) - 1)
                held = [(p, s) for p in (at, int(self._other(at, mark, len(table))))
                        for s in np.flatnonzero(table[p] == mark)]
                if held:
                    table[held[0]] = 0
                    break


@dataclass(frozen=True)
class LineIndex:
    postings: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    batches: int = 1


def line_key(line: Column) -> Column:
    lower = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.btrim(lower, F.lit(" \t\n\x0b\x0c\r"))


def _digest(key: Column) -> Column:
    return F.unhex(F.md5(key))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def document_lines(docs: DataFrame) -> DataFrame:
    """The digests of all lines that could be shared: doc_id and key."""
    keys = docs.select("doc_id", F.explode(text_lines(F.col("text"))).alias("line")).select(
        "doc_id", line_key(F.col("line")).alias("key"))
    return keys.filter(F.length("key") >= MIN_CHARS).select("doc_id", _digest(F.col("key")).alias("key"))


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def _key_numbers(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)


def _count(postings: DataFrame) -> DataFrame:
    held = postings.groupBy("key", "doc_id").agg(F.sum("change").alias("held")).filter("held > 0")
    return held.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))


def _latest(counts: DataFrame) -> DataFrame:
    """key, n_docs and keeper from the latest batch that counted the line."""
    latest = F.max_by(F.struct("n_docs", "keeper"), "batch")
    return counts.groupBy("key").agg(latest.alias("latest")).select("key", "latest.*")


def line_counts(index: LineIndex) -> DataFrame:
    """key, n_docs and keeper (the largest doc_id) of every line that a document holds."""
    counts = index.counts.drop("batch") if index.batches == 1 else _latest(index.counts)
    return counts.filter("n_docs > 0")


def _change_filters(filters: DataFrame, turned: DataFrame, shards: int) -> DataFrame:
    """The filters after lines became shared (turn 1) or ceased to be (turn -1)."""

    def apply(key: tuple, old: pd.DataFrame, turns: pd.DataFrame) -> pd.DataFrame:
        cuckoo = CuckooFilter(old["tables"].iloc[0] if len(old) else ())
        for turn, act in ((-1, cuckoo.remove), (1, cuckoo.insert)):
            if (turns["turn"] == turn).any():
                act(_key_numbers(turns["key"][turns["turn"] == turn]))
        return pd.DataFrame({"shard": [key[0]], "tables": [[t.tobytes() for t in cuckoo.tables]]})

    return stored(filters.groupBy("shard").cogroup(turned.withColumn("shard", _shard(shards)).groupBy("shard"))
                  .applyInPandas(apply, FILTERS), "line-filters")


def create_index(lines: DataFrame) -> LineIndex:
    """The index of documents, given their lines."""
    shards, postings = max(1, lines.count() // SHARD_LINES), lines.withColumn("change", F.lit(1))
    counts = stored(_count(postings).withColumn("batch", F.lit(1)), "line-counts")
    shared = counts.filter(F.col("n_docs") >= MIN_DOCS).select("key", F.lit(1).alias("turn"))
    filters = _change_filters(lines.sparkSession.createDataFrame([], FILTERS), shared, shards)
    return LineIndex(postings, counts, filters, shards)


def update_index(index: LineIndex, lines: DataFrame, change: int = 1) -> LineIndex:
    """The index after documents came (change 1) or went (change -1), given their lines.

    Only lines of these documents are counted again. A line that reaches
    ``MIN_DOCS`` documents enters its shard's filter; one that falls below
    leaves it.
    """
    shards, batches = index.shards, index.batches + 1
    touched = stored(lines.select("key").distinct(), "touched-lines")
    postings = index.postings.unionByName(stored(lines.withColumn("change", F.lit(change)), "line-postings"))
    fresh = stored(touched.join(_count(postings.join(touched, "key", "left_semi")), "key", "left").select(
        "key", F.coalesce("n_docs", F.lit(0)).alias("n_docs"), "keeper", F.lit(batches).alias("batch")), "line-counts")
    before = _latest(index.counts.join(touched, "key", "left_semi")).select("key", F.col("n_docs").alias("before"))
    turn = ((F.col("n_docs") >= MIN_DOCS).cast("int")
            - (F.coalesce("before", F.lit(0)) >= MIN_DOCS).cast("int"))
    turned = fresh.join(before, "key", "left").select("key", turn.alias("turn")).filter("turn != 0")
    updated = LineIndex(postings, index.counts.unionByName(fresh), _change_filters(index.filters, turned, shards),
                        shards, batches)
    return _merge_batches(_rebuild_full_filters(updated))


def _rebuild_full_filters(index: LineIndex) -> LineIndex:
    full = index.filters.filter(F.size("tables") > MAX_TABLES).select("shard")
    if full.isEmpty():
        return index
    shared = line_counts(index).filter(F.col("n_docs") >= MIN_DOCS).withColumn("shard", _shard(index.shards))
    lines = shared.join(full, "shard", "left_semi").select("key", F.lit(1).alias("turn"))
    anew = _change_filters(index.filters.limit(0), lines, index.shards)
    return replace(index, filters=index.filters.join(full, "shard", "left_anti").unionByName(anew))


def _merge_batches(index: LineIndex) -> LineIndex:
    if index.batches < MERGE_BATCHES:
        return index
    postings = index.postings.groupBy("key", "doc_id").agg(F.sum("change").alias("change")).filter("change != 0")
    return LineIndex(stored(postings, "line-postings"),
                     stored(line_counts(index).withColumn("batch", F.lit(1)), "line-counts"),
                     stored(index.filters, "line-filters"), index.shards)


def shared_lines(lines: DataFrame, index: LineIndex) -> DataFrame:
    """Of the given lines, those to drop: shared, and not in the largest document that holds them."""

    def probe(old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        if old.empty or keys.empty:
            return keys.iloc[:0][["key"]]
        return keys.loc[CuckooFilter(old["tables"].iloc[0]).contains(_key_numbers(keys["key"])), ["key"]]

    distinct = lines.select("key").distinct().withColumn("shard", _shard(index.shards))
    hits = index.filters.groupBy("shard").cogroup(distinct.groupBy("shard")).applyInPandas(probe, "key binary")
    exact = stored(line_counts(index).filter(F.col("n_docs") >= MIN_DOCS).join(hits, "key", "left_semi"), "shared-lines")
    return (lines.join(broadcast_if_small(exact.select("key", "keeper")), "key")
            .filter(~F.col("doc_id").eqNullSafe(F.col("keeper"))).select("doc_id", "key"))


def drop_lines(docs: DataFrame, drops: DataFrame) -> DataFrame:
    """docs with cleaned text, and n_lines and n_dropped; drops has doc_id and key."""

    @F.pandas_udf("array<int>")
    def places(digests: pd.Series, dropped: pd.Series) -> pd.Series:
        """Where the dropped lines stand; null for texts that keep all lines."""
        found = []
        for line_digests, keys in zip(digests, dropped):
            keys = None if keys is None else set(keys)
            found.append(keys and [i for i, digest in enumerate(line_digests) if digest in keys])
        return pd.Series(found, dtype=object)

    per_doc = stored(drops.groupBy("doc_id").agg(F.collect_set("key").alias("dropped_keys"))
                     .withColumnRenamed("doc_id", "dropped_id"), "dropped-lines")
    n_keys = per_doc.agg(F.sum(F.size("dropped_keys"))).first()[0] or 0
    joined = docs.join(F.broadcast(per_doc) if n_keys <= BROADCAST_ROWS else per_doc,
                       F.col("doc_id").eqNullSafe(F.col("dropped_id")), "left")
    lines = text_lines(F.col("text"))

    def digest(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.length(key) >= MIN_CHARS, _digest(key))

    def kept_before(place: Column, i: Column) -> Column:
        """The lines between the dropped line before this one and this one."""
        start = F.coalesce(F.get("places", i - 1), F.lit(-1)) + 1
        return F.slice("lines", start + 1, place - start)

    kept = F.flatten(F.transform(F.concat("places", F.array(F.size("lines"))), kept_before))
    return (joined.withColumn("lines", lines)
            .withColumn("places", places(F.when(F.col("dropped_keys").isNotNull(), F.transform("lines", digest)),
                                         F.col("dropped_keys")))
            .withColumns({"n_lines": F.size("lines").cast("long"),
                          "n_dropped": F.coalesce(F.size("places"), F.lit(0)),
                          "text": F.when(F.col("places").isNull(), F.coalesce("text", F.lit("")))
                          .otherwise(F.array_join(kept, "\n"))})
            .select(*docs.columns, "n_lines", "n_dropped"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Index all documents and drop the lines they share, keeping each in its largest document."""
    lines = stored(document_lines(docs), "document-lines")
    return drop_lines(docs, shared_lines(lines, create_index(lines)))


def run_dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the digest of the cleaned text for every document of a folder."""
    cleaned = dedup_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256)
                          .alias("kept_sha256"))
