"""Passages that occur again in any document, found through a sample of their suffixes.

Every string of ``MATCH`` bytes that also starts earlier is a repeat. Comparing
all suffixes would take many times the size of the texts, so, as with a
difference cover, only a sample of them is named and sorted, chosen so that two
equal strings always have sampled suffixes at the same distance:

1. Of the ``GRAM``-byte pieces in a string, the one with the smallest hash is its
   sample. Neighbouring strings mostly share it, and together form a stretch.
2. Stretches are named by their content. Of those with equal names, all but the
   first are repeats as a whole.
3. What remains are first stretches that share their sample with another name, at
   the borders of repeated passages. They are cut into blocks of strings and
   named again, and the borders of these string by string.

Pieces that occur only once take part in nothing; a first pass finds them. Names
are digests of 128 bits, so that nothing but equal bytes meets.

Documents are ordered by doc_id (NULL first), those with equal ids by a checksum
of their text; equal rows count as one document. NULL texts are empty, and texts
of fewer than ``MATCH`` bytes have no repeats. Only the columns doc_id and text are
read, whatever other columns there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.llm.bitmaps import bitmap, known
from zwatch.operators.combine import union_all
from zwatch.sources.staging import BROADCAST_ROWS, passing_tables, stored
from zwatch.sources.tables import read_table

MATCH, GRAM = 100, 32
#: Strings that are sampled at once; their places must fit into 24 bits.
SEGMENT = 1 << 22
_PLACE = np.uint64((1 << 24) - 1)
#: Strings of a block, in the order in which borders are named again.
WIDTHS = (8, 1)

KEY = ["doc_id", "text_key"]
#: Runs of strings: the first, their number, how far after the first their sample starts, a core that all of them
#: hold, and a name.
RUNS = "doc_id long, text_key long, first long, n long, ahead long, core long, name binary"
SPANS = "array<struct<first: long, n: long>>"


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    hashes, width = text.astype(np.uint64) + np.uint64(1), 1
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:] * np.uint64(0xC2B2AE3D27D4EB4F)
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    return hashes


def stretches(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of strings with one sample: first string, number of strings, place of the sample and its hash."""
    whole = np.frombuffer(text, np.uint8)
    for start in range(0, len(whole) - MATCH + 1, SEGMENT):
        hashes = gram_hashes(whole[start:start + SEGMENT + MATCH - 1])
        least, width, window = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), 1, MATCH - GRAM + 1
        while width < window:
            step = min(width, window - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        sample = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(sample, prepend=-1))
        place = sample[first]
        yield first + start, np.diff(first, append=len(sample)), place + start, hashes[place]


def _name(content: bytes, distance: int, size: int = 16) -> bytes:
    """A digest of content that begins at some distance before its sample."""
    return hashlib.blake2b(content, digest_size=size, salt=distance.to_bytes(8, "little", signed=True)).digest()


def _runs(texts: DataFrame, rows: Callable[[bytes, dict], Iterator[tuple]]) -> DataFrame:
    """The runs that a function of each text and its record makes, as columns first, n, ahead, core and name."""
    names = ["first", "n", "ahead", "core", "name"]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in (row for part in range(0, batch.num_rows, 100) for row in batch.slice(part, 100).to_pylist()):
                for found in rows(record["text"].encode(), record):
                    key = {k: pa.repeat(pa.scalar(record[k], pa.int64()), len(found[0])) for k in KEY}
                    yield pa.record_batch(key | dict(zip(names, found)))

    return texts.mapInArrow(convert, RUNS)


def repeated_samples(texts: DataFrame) -> np.ndarray:
    """A bitmap of the samples that occur more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashes for text in batch["text"] for *_, hashes in stretches(text.as_py().encode())]
            if found:
                numbers, n = np.unique(np.concatenate(found) >> np.uint64(1), return_counts=True)
                yield pa.record_batch([numbers.astype(np.int64), n], ["number", "n"])

    counted = texts.select("text").mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n").alias("n"))
    return bitmap(counted.where("n > 1"))


def named_stretches(texts: DataFrame) -> DataFrame:
    """All stretches whose sample may occur elsewhere; the sample is their core."""
    shared = texts.sparkSession.sparkContext.broadcast(repeated_samples(texts))

    def rows(text: bytes, record: dict) -> Iterator[tuple]:
        for found in stretches(text):
            may = known(shared.value, found[3] >> np.uint64(1))
            first, n, at, core = [column[may].astype(np.int64) for column in found]
            if len(first):
                ends, ahead = first + n + MATCH - 1, at - first
                yield first, n, ahead, core, [_name(text[start:end], distance) for start, end, distance in
                                              zip(first.tolist(), ends.tolist(), ahead.tolist())]

    return _runs(texts, rows)


def named_blocks(texts: DataFrame, width: int) -> DataFrame:
    """The runs of each text (column ``runs``) in blocks of ``width`` strings, cut by their distance from the sample.

    Equal strings have the same distance, so they lie in blocks with the same core.
    """

    def rows(text: bytes, record: dict) -> Iterator[tuple]:
        blocks = []
        for run in record["runs"]:
            first, end, at = run["first"], run["first"] + run["n"], run["first"] + run["ahead"]
            while first < end:
                last = at - (at - first) // width * width
                core = _name(text[last:last + MATCH - width + 1], at - last, 8)
                after = min(end, last + 1)
                blocks.append((first, after - first, at - first, int.from_bytes(core, "little", signed=True),
                               _name(text[first:after + MATCH - 1], at - first)))
                first = after
        yield tuple(zip(*blocks))

    return _runs(texts, rows)


def later_ones(places: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The first run of every name that shares its core with another, and all runs that aren't the first of theirs."""
    place = F.struct(*KEY, "first")
    homes = keep(places.groupBy("name").agg(F.min(place).alias("home"), *[F.first(c).alias(c) for c in ("n", "core")],
                                            F.min_by("ahead", place).alias("ahead"), F.count("*").alias("places")), "names")
    again = places.join(homes.where("places > 1").select("name", "home"), "name").where(place != F.col("home"))
    shared = homes.groupBy("core").agg(F.count("*").alias("names")).where("names > 1")
    return homes.join(shared, "core", "left_semi").select("home.*", "n", "ahead"), again.select(*KEY, "first", "n")


def gathered(spans: DataFrame) -> DataFrame:
    """All spans of a document in one row, joined where they touch; there are no more than it has bytes."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            joined = []
            for spans in batch["spans"].to_pylist():
                runs = []
                for span in sorted(spans, key=lambda s: s["first"]):
                    if runs and span["first"] <= runs[-1]["first"] + runs[-1]["n"]:
                        runs[-1]["n"] = max(runs[-1]["n"], span["first"] + span["n"] - runs[-1]["first"])
                    else:
                        runs.append(span)
                joined.append(runs)
            yield batch.set_column(2, "spans", pa.array(joined, batch.schema.field("spans").type))

    per_text = spans.groupBy(*KEY).agg(F.collect_list(F.struct("first", "n")).cast(SPANS).alias("spans"))
    return stored(per_text.mapInArrow(join, f"doc_id long, text_key long, spans {SPANS}"), "spans")


def with_runs(texts: DataFrame, runs: DataFrame, column: str, how: str) -> DataFrame:
    """texts with a column of their runs; texts are moved only if there are more runs than may be broadcast."""
    few = (runs.agg(F.sum(F.size(column))).first()[0] or 0) <= 2 * BROADCAST_ROWS
    other = runs.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), column)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return texts.join(F.broadcast(other) if few else other, same, how).drop("_id", "_key")


def repeated_strings(texts: DataFrame) -> DataFrame:
    """doc_id, text_key and ``spans``: where strings of ``MATCH`` bytes start that also start earlier.

    Runs and their names take more room than the texts, so those of one round are removed before the next.
    """
    runs, repeats = named_stretches(texts), []
    for width in (*WIDTHS, None):
        with passing_tables(texts.sparkSession, "runs") as keep:
            borders, more = later_ones(keep(runs, "places"), keep)
            repeats.append(stored(more, "repeats"))
            if width:
                per_text = borders.groupBy(*KEY).agg(F.collect_list(F.struct("first", "n", "ahead")).alias("runs"))
                runs = named_blocks(with_runs(texts, stored(per_text, "borders"), "runs", "inner"), width)
    return gathered(union_all(repeats))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes of each document that no repeat covers."""
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(start, 100) for start in range(0, batch.num_rows, 100)):
                rows = []
                for whole, spans in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                    whole, kept, at, n = whole.encode(), [], 0, 0
                    for span in spans or []:
                        # Strings that start apart may still cover touching bytes.
                        n += not (n and span["first"] <= at)
                        kept.append(whole[at:span["first"]])
                        at = span["first"] + span["n"] + MATCH - 1
                    kept = b"".join([*kept, whole[at:]])
                    rows.append((len(whole), len(whole) - len(kept), n, kept))
                sizes, removed, spans, kept = zip(*rows)
                yield pa.record_batch([part["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                       pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                      ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_runs(texts, repeated_strings(texts), "spans", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def run_cut_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every document of a folder, and the digest of the rest."""
    return cut_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
