"""Pack tokenized documents into fixed-length sequences by the sum-of-squares rule.

Every document becomes its token ids and an end id. Documents longer than a
sequence are cut into full sequences, of which only the first may be shorter.
Each piece goes into the open sequence that leaves the squared counts of open
sequences per remaining gap smallest, so that no gap size piles up and later
pieces find exact fits. A new sequence starts only when no open one has room.

Pieces are dealt by hash into groups of about ``GROUP_PIECES``, and each group
is packed by itself; only piece lengths cross the shuffle.

Null texts count as empty and become the end id alone. Repeated rows and null
ids are packed like any others. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from base64 import b64decode
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from zwatch.sources.staging import stored
from zwatch.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
GROUP_PIECES = 8192

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text before merging, and its one special token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _WordIds(dict):
    """Token ids (as little-endian bytes) of a word, with the space before it if there is one.

    No token spans a single space, so words can be encoded once and reused.
    """

    LIMIT, LONGEST = 400_000, 40

    def __init__(self, encode: Callable[[str], bytes], before: str):
        self.encode, self.before = encode, before

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(self.before + word)
        if len(word) <= self.LONGEST:
            if len(self) >= self.LIMIT:
                self.clear()
            self[word] = ids
        return ids


class Tokenizer:
    """Byte-level BPE from a rank file; ``ids`` gives a text's token ids as little-endian uint32 bytes."""

    #: Where white space continues across a space, its split depends on both sides.
    RUNS = re.compile(r"\s \s")

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        self.model = tiktoken.Encoding(VOCABULARY, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.first, self.later = _WordIds(self._encode, ""), _WordIds(self._encode, " ")

    def _encode(self, text: str) -> bytes:
        return array("I", self.model.encode_ordinary(text)).tobytes()

    def ids(self, text: str) -> bytes:
        if SPECIAL in text:
            return np.array([SPECIAL_ID], "<u4").tobytes().join(map(self.ids, text.split(SPECIAL)))
        if not text or self.RUNS.search(text):
            return self._encode(text)
        first, *later = text.split(" ")
        return (self.first[first] if first else b"") + b"".join(map(self.later.__getitem__, later))


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of n tokens: full ones, after a first one that may be shorter."""
    first = n % capacity or min(n, capacity)
    return [(0, first)] + [(start, capacity) for start in range(first, n, capacity)]


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY,
                 keep_ids: bool = False) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length and the ids' CRC-32.

    keep_ids adds the column ids, from which ``sequences`` builds the training rows.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(folder)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = tokenizer.ids(text.as_py() or "") + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    part = memoryview(ids)[4 * start:4 * (start + length)]
                    row = (doc_id, piece, start, length, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<i4")) if keep_ids else row)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:6 if keep_ids else 5]
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names=names)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES + (", ids array<int>" if keep_ids else ""))


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest first by the sum-of-squares rule.

    With N(g) open sequences of gap g, putting a piece of length s into gap g
    changes the sum of squares by 2 (N(g-s) - N(g)) + 2, or by 1 - 2 N(g) if it
    fills the sequence. Ties go to the tightest gap.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    counts = np.zeros(capacity + 1, np.int64)
    never = np.iinfo(np.int64).max
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        s = int(lengths[i])
        change = 2 * (counts[:capacity + 1 - s] - counts[s:]) + 2
        change[counts[s:] == 0] = never
        if s < capacity:
            change[0] = 1 - 2 * counts[s] if counts[s] else never
        change[-1] = never - 1
        left = int(np.argmin(change))
        gap = left + s
        if gap == capacity:
            chosen, used = used, used + 1
        else:
            chosen = waiting[gap].pop()
            counts[gap] -= 1
        if left:
            waiting[left].append(chosen)
            counts[left] += 1
        sequence[i], offset[i] = chosen, capacity - gap
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The pieces with sequence_id and offset, gapless from 0 in every sequence."""
    groups = max(1, pieces.count() // group_pieces)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=False, ignore_index=True)
        sequence, offset = place(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=sequence * groups + rows["packing_group"], offset=offset)

    out = pieces.schema.names + ["sequence_id", "offset"]
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    schema = StructType([*dealt.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return dealt.groupBy("packing_group").applyInPandas(run, schema).select(*out)


def sequences(packed: DataFrame) -> DataFrame:
    """The training rows: sequence_id and its ids, from packed pieces that kept theirs."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack documents: one row per piece with its sequence and offset."""
    return pack(stored(token_pieces(docs, tokenizer_dir, capacity), "pieces"), capacity)


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder packed into 2048-token sequences."""
    return pack_documents(read_table(spark, folder, "documents"))
