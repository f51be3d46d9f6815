"""Groups of near-identical documents, by MinHash bands and odd sketches.

1. Every document becomes its set of shingles (runs of words), ``SAMPLES``
   MinHash values and one key per band of them. Documents with equal sets are one
   class from here on, however many they are.
2. Classes that share a band key form families, which no link can leave.
3. Within a family, MinHash values are folded into odd sketches: bitmaps in
   which every value flips one bit. The bits in which two sketches differ tell
   how many values differ, most precisely at high similarity. Pairs that may
   reach the threshold are checked on their full shingle sets, closest first,
   and pairs that are already connected are skipped.
4. The links found join classes into components.

Families are cut into blocks that are compared pair by pair in separate tasks,
so a family of any size fits in memory, and only links that join two groups
leave a task.

Texts shorter than a shingle have their word sequence as their one shingle.
Null texts and texts without words have none and are linked with nothing. Ids
should be unique; repeated rows are in one class. Rows without an id can join
others but never name a component.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.llm.words import mix, shingle_sets
from zwatch.operators.components import components
from zwatch.sources.staging import broadcast_if_small, stored
from zwatch.sources.tables import read_table

SHINGLE_WORDS = 3
#: Link documents whose intersection is at least this many percent of their union.
MIN_PERCENT = 85
SAMPLES = 192
#: Two sets at the threshold may miss each other in all bands with at most this chance.
MISSED = 3e-7
SKETCH_BITS = 1024
#: Pairs are checked exactly if their sketches put them at most so many standard errors below the threshold.
SCREEN_ERRORS = 4
#: Smallest and largest number of documents in a block of a family.
BLOCK_ROWS = (128, 4096)

_draws = np.random.default_rng(20260101).integers(0, 1 << 32, (2, SAMPLES), np.uint32)
_FACTORS, _MASKS = _draws[0] | np.uint32(1), _draws[1]


def band_shape(min_percent: int) -> tuple[int, int]:
    """Number of bands and samples in each: the longest bands that SAMPLES has enough of for this threshold."""
    similarity = min(min_percent, 99) / 100
    for rows in range(SAMPLES, 0, -1):
        bands = math.ceil(math.log(MISSED) / math.log1p(-similarity ** rows))
        if bands * rows <= SAMPLES:
            return bands, rows
    return SAMPLES, 1


def screen(min_percent: int) -> float:
    """The similarity whose estimate from SAMPLES values reaches the threshold by SCREEN_ERRORS standard errors."""
    similarity, spread = min_percent / 100, SCREEN_ERRORS ** 2 / SAMPLES
    error = math.sqrt(spread * similarity * (1 - similarity) + spread ** 2 / 4)
    return (similarity + spread / 2 - error) / (1 + spread)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest of all shingles under each of SAMPLES hash functions."""
    low, least = shingles.astype(np.uint32), np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for first in range(0, len(low), 128):
        hashed = low[first:first + 128, None] ^ _MASKS
        hashed *= _FACTORS
        np.minimum(least, hashed.min(axis=0), out=least)
    return least


def band_keys(samples: np.ndarray, bands: int, rows: int) -> np.ndarray:
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in samples[:bands * rows].reshape(bands, rows).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """A bitmap with the parity of how many samples fall on each bit."""
    tagged = samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))
    flips = np.bincount((mix(tagged) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.uint64)


def expected_difference(similarity: float) -> float:
    """Differing bits to expect in the sketches of two sets of this similarity."""
    return SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS))


def _utf8(column: pa.Array) -> list[bytes]:
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def signatures(docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets, null for empty ones) and the band keys."""
    shape = band_shape(min_percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for shingles in shingle_sets(_utf8(batch["text"]), shingle_words):
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                bands.append(band_keys(min_hashes(shingles), *shape) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_key", "bands"])

    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def families(classes: DataFrame) -> DataFrame:
    """node and component of all classes (doc_id, bands) that share a band key with another."""
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                    .filter("n > 1").drop("n"), "shared-bands")
    # A document and the firsts of all its bands hang on the smallest of them: members of
    # a family mostly name the same few firsts, so each adds about one link, not one per band.
    named = banded.join(broadcast_if_small(shared), "band").groupBy("doc_id").agg(
        F.min("first").alias("b"), F.collect_set("first").alias("firsts"))
    links = named.select(F.explode(F.array_union("firsts", F.array("doc_id"))).alias("a"), "b")
    return components(links.filter("a != b").distinct())


def _blocks(members: DataFrame) -> DataFrame:
    """doc_id, family, block and blocks: larger families have more and larger blocks."""
    low, high = BLOCK_ROWS
    sizes = stored(members.groupBy("component").agg(F.count("*").alias("n")), "family-sizes")
    rows = F.least(F.lit(high), F.greatest(F.lit(low), 4 * F.sqrt("n")))
    return members.join(broadcast_if_small(sizes), "component").withColumn(
        "blocks", F.ceil(F.col("n") / rows).cast("int")).select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"), "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))


def similar(a: np.ndarray, b: np.ndarray, min_percent: int) -> bool:
    """Whether the intersection of two sorted shingle sets is at least min_percent of their union."""
    place = np.searchsorted(b, a)
    place[place == len(b)] = 0
    both = int((b[place] == a).sum())
    return 100 * both >= min_percent * (len(a) + len(b) - both)


def link_block(ids: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray], sketches: np.ndarray,
               across: bool, min_percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """Links that connect all that is connected among these documents; across: only between the two blocks."""
    sizes, most = np.array([len(s) for s in sets]), expected_difference(screen(min_percent))
    found = []
    for i in range(len(ids) - 1):
        differ = np.bitwise_count(sketches[i + 1:] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        other = sizes[i + 1:]
        near = ((differ <= most) & (100 * np.minimum(other, sizes[i]) >= min_percent * np.maximum(other, sizes[i])))
        if across:
            near &= blocks[i + 1:] != blocks[i]
        found += [(int(differ[j]), i, i + 1 + int(j)) for j in np.flatnonzero(near)]
    root, links = list(range(len(ids))), []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for _, i, j in sorted(found):
        if top(i) != top(j) and similar(sets[i], sets[j], min_percent):
            root[top(j)] = top(i)
            links.append((int(ids[i]), int(ids[j])))
    return links


def family_links(docs: DataFrame, members: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Links (a, b) that connect the similar documents of every family."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = list(shingle_sets(_utf8(batch["text"]), shingle_words))
            sketches = [odd_sketch(min_hashes(s)).tobytes() for s in shingles]
            columns = [batch[n] for n in ("doc_id", "family", "blocks", "block")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([s.tobytes() for s in shingles], pa.binary()), pa.array(sketches, pa.binary())],
                names=["doc_id", "family", "blocks", "block", "shingles", "sketch"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for (_, one, two), part in rows.groupby(["family", "one", "two"]):
            part = part.drop_duplicates("doc_id")
            links += link_block(part["doc_id"].to_numpy(), part["block"].to_numpy(),
                                [np.frombuffer(s, np.uint64) for s in part["shingles"]],
                                np.frombuffer(b"".join(part["sketch"]), np.uint64).reshape(len(part), -1), one != two,
                                min_percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    schema = "doc_id long, family long, blocks int, block int, shingles binary, sketch binary"
    located = stored(_blocks(members), "families")
    batches = max(1, located.count() // BLOCK_ROWS[0])
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # Small families share a task; each pair of blocks of a large one has its own.
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(batches))).otherwise(
        F.xxhash64("family", "one", "two"))
    return (docs.select("doc_id", "text").join(broadcast_if_small(located), "doc_id")
            .select("doc_id", "text", "family", "blocks", "block").mapInArrow(sets, schema)
            .withColumn("partner", partner)
            .withColumns({"one": F.least("block", "partner"), "two": F.greatest("block", "partner")})
            .withColumn("task", task).groupBy("task").applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest id it can reach) and kept.

    Documents are linked if their sets of shingles of so many words have at
    least min_percent of their union in common.
    """
    signed = stored(signatures(docs, shingle_words, min_percent), "signatures")
    first = stored(signed.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first")),
                   "classes")
    named = broadcast_if_small(first.select(F.col("first").alias("doc_id")).filter("doc_id is not null"))
    classes = signed.join(named, "doc_id", "left_semi")
    found = components(stored(family_links(docs, families(classes), shingle_words, min_percent), "links"))
    joined = stored(first.join(broadcast_if_small(found), F.col("first") == F.col("node"), "left")
                    .select("set_key", F.coalesce("component", "first").alias("component_id")), "class-components")
    return (signed.select("doc_id", "n_shingles", "set_key").join(broadcast_if_small(joined), "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document of a folder."""
    return near_duplicates(read_table(spark, folder, "documents"))
