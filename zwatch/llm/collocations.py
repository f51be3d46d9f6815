"""Phrases whose words occur together more often than apart, per language.

Word sequences are counted in tries whose leaves are hash tables: each task
holds one trie over the words of its texts, hands over its largest subtrees as
sorted runs when it grows too large, and Spark adds up the runs by prefix.

Most sequences occur once or twice, so the tries count only those that may be
frequent. To find these, every sequence becomes a 63-bit number, first the pairs
of frequent words, then longer sequences of frequent pairs, and the numbers are
counted. Tasks know the frequent ones from a bitmap of fixed size. Equal numbers
of different sequences and the bitmap may let others pass but miss none, and the
tries count exactly.

Texts are split at ``.,;:!?`` and line ends into pieces, and those at spaces and
tabs into words, with A-Z as a-z. NULL and empty texts have no words, rows without
a language count as ``und``, and repeated rows count each. Only the columns text
and lang are read, whatever other columns there are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zwatch.llm.bitmaps import bitmap, known
from zwatch.llm.words import mix
from zwatch.sources.staging import stored
from zwatch.sources.tables import read_table

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2000
#: A phrase goes if one longer phrase around it makes up at least so many percent of it.
COVERED_PERCENT = 80

CHUNK_BYTES = 8 << 20
BATCH_ROWS = 20_000

PIECE_ENDS = b".,;:!?\n\v\f\r"
_BREAKS = bytes.maketrans(PIECE_ENDS + b"\t", b"\n" * len(PIECE_ENDS) + b" ")
COUNTS = "lang string, words int, phrase string, count long"


class Node:
    """A node of the trie: sequences with their counts, until there are so many that they move to nodes below."""

    __slots__ = ("held", "below")
    BURST = 10_000

    def __init__(self):
        self.held, self.below = {}, None

    def add(self, sequence: tuple, count: int) -> bool:
        """Count a sequence; True if it is new."""
        node, depth = self, 0
        while node.below is not None and depth < len(sequence):
            node, depth = node.below.setdefault(sequence[depth], Node()), depth + 1
        rest = sequence[depth:]
        before = node.held.get(rest, 0)
        node.held[rest] = before + count
        if node.below is None and len(node.held) > self.BURST:
            node.burst()
        return not before

    def burst(self) -> None:
        held, self.held, self.below = self.held, {}, {}
        for sequence, count in held.items():
            self.add(sequence, count)

    def size(self) -> int:
        return len(self.held) + sum(node.size() for node in (self.below or {}).values())

    def items(self, prefix: tuple = ()) -> Iterator[tuple[tuple, int]]:
        for rest, count in self.held.items():
            yield prefix + rest, count
        for first, node in (self.below or {}).items():
            yield from node.items((*prefix, first))


class PhraseTrie:
    """Counts of word sequences below their first word, within a limit of memory."""

    LIMIT = 1_000_000

    def __init__(self):
        self.root, self.size = Node(), 0
        self.root.below = {}

    def add(self, sequences: Sequence[tuple], counts: Sequence[int]) -> Iterator[list[tuple[tuple, int]]]:
        """Count sequences; yields the runs that must leave."""
        add = self.root.add
        for sequence, count in zip(sequences, counts):
            self.size += add(sequence, count)
            if self.size > self.LIMIT:
                yield from self.spill(self.LIMIT // 2)

    def spill(self, keep: int = 0) -> Iterator[list[tuple[tuple, int]]]:
        """Remove whole subtrees, the largest first, until ``keep`` sequences are left; each is a sorted run."""
        sizes = {first: node.size() for first, node in self.root.below.items()}
        for first in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= keep:
                return
            self.size -= sizes[first]
            yield sorted(self.root.below.pop(first).items((first,)))


class Vocabulary(dict):
    """Numbers for the words of one language, as a task meets them, and a code for each that all tasks share."""

    EMPTY, END = 0, 1

    def __init__(self, lang: str):
        super().__init__({b"": self.EMPTY, b"\n": self.END})
        self.seed = zlib.crc32(lang.encode())
        self.words, self.codes = [b"", b"\n"], np.zeros(1 << 12, np.uint64)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.words)
        self.words.append(word)
        if number == len(self.codes):
            self.codes = np.concatenate([self.codes, np.zeros_like(self.codes)])
        self.codes[number] = zlib.crc32(word, self.seed)
        return number


def phrase_numbers(codes: Sequence[np.ndarray]) -> np.ndarray:
    """A number below 2^63 for each phrase, given the codes of its first words, its second words and so on."""
    mixed = np.zeros(len(codes[0]), np.uint64)
    for code in codes:
        mixed = mix(mixed + code + np.uint64(1))
    return mixed >> np.uint64(1)


def distinct(columns: Sequence[np.ndarray]) -> tuple[list[tuple], list[int]]:
    """The distinct rows of equally long columns of small numbers, and how often each occurs."""
    key = columns[0]
    for i, column in enumerate(columns[1:]):
        if i:
            key = np.unique(key, return_inverse=True)[1]
        key = key << 32 | column
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return list(zip(*[column[first].tolist() for column in columns])), counts.tolist()


def chunks(texts: Iterable[str]) -> Iterator[bytes]:
    """The texts in lower case with one ``\\n`` at the end of each piece, joined and cut between pieces."""
    held, size = [], 0
    for text in [*texts, None]:
        if held and (text is None or size > CHUNK_BYTES):
            joined = "\n".join(held).encode().lower().translate(_BREAKS) + b"\n"
            start = 0
            while start < len(joined):
                end = joined.find(b"\n", start + CHUNK_BYTES) + 1 or len(joined)
                yield joined[start:end]
                start = end
            held, size = [], 0
        if text is not None:
            held.append(text)
            size += len(text)


def tokens(text: bytes, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The words of a chunk and the ends of its pieces, as the task's numbers and as shared codes."""
    found = text.replace(b"\n", b" \n ").split(b" ")
    words = np.fromiter(map(vocabulary.__getitem__, found), np.int64, len(found))
    words = words[words != Vocabulary.EMPTY]
    return words, vocabulary.codes[words]


def starts(words: np.ndarray, codes: np.ndarray, length: int, part: int, frequent: np.ndarray | None) -> np.ndarray:
    """Where sequences of ``length`` words begin that lie in one piece and have only frequent parts of ``part`` words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.int64)
    inside = words != Vocabulary.END
    fits = np.logical_and.reduce([inside[i:i + n + length - part] for i in range(part)])
    if frequent is not None:
        at = np.flatnonzero(fits)
        fits[at] = known(frequent, phrase_numbers([codes[at + i] for i in range(part)]))
    return np.flatnonzero(np.logical_and.reduce([fits[i:i + n] for i in range(length - part + 1)]))


def by_language(batch: pa.RecordBatch) -> dict[str, list[str]]:
    groups: dict[str, list[str]] = {}
    for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
        groups.setdefault(lang, []).append(text)
    return groups


def frequent_numbers(texts: DataFrame, lengths: Sequence[int], part: int, frequent: np.ndarray, least: int) -> DataFrame:
    """The numbers of all sequences of these lengths that occur at least so often, and perhaps of a few others.

    ``frequent`` is a bitmap of the frequent sequences of ``part`` words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies: dict[str, Vocabulary] = {}
        for batch in batches:
            for lang, group in by_language(batch).items():
                vocabulary = vocabularies.setdefault(lang, Vocabulary(lang))
                for chunk in chunks(group):
                    words, codes = tokens(chunk, vocabulary)
                    for length in lengths:
                        at = starts(words, codes, length, part, shared.value)
                        numbers, counts = np.unique(phrase_numbers([codes[at + i] for i in range(length)]),
                                                    return_counts=True)
                        yield pa.record_batch([numbers.astype(np.int64), counts.astype(np.int64)], ["number", "count"])

    return (texts.mapInArrow(count, "number long, count long").groupBy("number").agg(F.sum("count").alias("count"))
            .where(F.col("count") >= least).select("number"))


def count_phrases(texts: DataFrame, lengths: Sequence[int], frequent: np.ndarray | None = None) -> DataFrame:
    """Exact counts of the word sequences of the given lengths: lang, words, phrase and count.

    With ``frequent``, a bitmap of sequences, only those in it are sure to be there.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, tuple[Vocabulary, PhraseTrie]] = {}

        def rows(lang: str, runs: Iterable[list[tuple[tuple, int]]]) -> Iterator[pa.RecordBatch]:
            """The runs as rows, many of the mostly short runs in one batch."""
            words, held = tries[lang][0].words, []
            for run in chain(runs, [None]):
                if held and (run is None or len(held) >= BATCH_ROWS):
                    phrases = [b" ".join([words[i] for i in sequence]).decode() for sequence, _ in held]
                    yield pa.record_batch([pa.array([lang] * len(held)), pa.array([len(s) for s, _ in held], pa.int32()),
                                           pa.array(phrases, pa.string()), pa.array([n for _, n in held], pa.int64())],
                                          ["lang", "words", "phrase", "count"])
                    held = []
                held += run or ()

        for batch in batches:
            for lang, group in by_language(batch).items():
                vocabulary, trie = tries.setdefault(lang, (Vocabulary(lang), PhraseTrie()))
                for chunk in chunks(group):
                    words, codes = tokens(chunk, vocabulary)
                    for length in lengths:
                        at = starts(words, codes, length, length, shared.value)
                        if len(at):
                            yield from rows(lang, trie.add(*distinct([words[at + i] for i in range(length)])))
        for lang, (_, trie) in tries.items():
            yield from rows(lang, trie.spill())

    # Runs meet by the first two words, since many phrases may begin with the same one.
    prefix = F.substring_index("phrase", " ", 2)
    runs = texts.mapInArrow(count, COUNTS).withColumn("prefix", prefix).repartition("lang", "prefix")
    return runs.groupBy("lang", "prefix", "phrase").agg(F.first("words").alias("words"), F.sum("count").alias("count")
                                                       ).select("lang", "words", "phrase", "count")


def numbers_of(phrases: DataFrame) -> DataFrame:
    """The number of every phrase (lang, phrase), the same that ``phrase_numbers`` gives."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [[zlib.crc32(word, zlib.crc32(lang.encode())) for word in phrase.encode().split(b" ")]
                     for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist())]
            if codes:
                yield pa.record_batch([phrase_numbers(np.array(codes, np.uint64).T).astype(np.int64)], ["number"])

    return phrases.select("lang", "phrase").mapInArrow(convert, "number long")


def sub_phrases(start: int, length: Column | int) -> Column:
    """``length`` words of the column ``phrase`` from word ``start`` (from 0)."""
    return F.array_join(F.slice(F.split("phrase", " "), start + 1, length), " ")


def weakest_cut(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """candidates with ``l`` and ``r``, the counts of both sides of the cut with the lowest ``score``."""
    cuts = F.array(*[F.when(F.col("words") > k, F.struct(
        F.lit(k).alias("k"), sub_phrases(0, k).alias("left"), sub_phrases(k, F.col("words") - k).alias("right")))
        for k in range(1, MAX_WORDS)])
    split = candidates.select("lang", "phrase", "words", "count", F.inline(F.array_compact(cuts)))
    for side, name in (("left", "l"), ("right", "r")):
        split = split.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    exact = [F.col(c).cast("decimal(19, 0)") for c in ("count", "l", "r")]
    scored = split.withColumn("score", F.call_function("div", F.lit(2_000_000) * exact[0], exact[1] + exact[2]))
    lowest = F.min(F.struct("score", "k", "l", "r"))
    return scored.groupBy("lang", "phrase", "words", "count").agg(lowest.alias("cut")).select(
        "lang", "phrase", "words", "count", "cut.l", "cut.r", "cut.score")


def covered(candidates: DataFrame) -> DataFrame:
    """For every phrase inside a longer candidate, the greatest count of such a candidate."""
    inner = F.array(*[F.when(F.col("words") > max(length, start + length - 1), sub_phrases(start, length))
                      for length in range(2, MAX_WORDS) for start in range(MAX_WORDS - length + 1)])
    return candidates.where("words > 2").select("lang", "count", F.explode(F.array_compact(inner)).alias("phrase")
                                                ).groupBy("lang", "phrase").agg(F.max("count").alias("around"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The best ``top`` phrases of every language: lang, rank, phrase, a, l, r, n and score."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text != ''")
    words = stored(count_phrases(texts, [1]), "word-counts")
    frequent = words.where(F.col("count") >= min_count)
    pairs = stored(frequent_numbers(texts, [2], 1, bitmap(numbers_of(frequent)), min_count), "pair-numbers")
    longer = frequent_numbers(texts, range(3, MAX_WORDS + 1), 2, bitmap(pairs), min_count)
    counted = count_phrases(texts, range(2, MAX_WORDS + 1), bitmap(pairs.unionByName(longer)))
    candidates = stored(counted.where(F.col("count") >= min_count), "phrase-counts")
    around = covered(candidates)
    free = (candidates.join(around, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (F.col("around").cast("decimal(19, 0)") * 100
                                               < F.col("count").cast("decimal(19, 0)") * COVERED_PERCENT)).drop("around"))
    scored = weakest_cut(free, frequent.unionByName(candidates))
    order = [F.desc("score"), F.desc("count"), F.asc("phrase")]
    # The best of each share of a language's phrases first, so that no task ranks all of them.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = (scored.withColumn("_share", share)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_share").orderBy(*order)))
            .where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top))
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", F.col("count").alias("a"), "l", "r", "n", "score")


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    return collocations(read_table(spark, folder, "documents"))
