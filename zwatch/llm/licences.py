"""Licence notices in documents, found by rare words and their positions.

Notices are known by templates. An index holds, for the rarest words of every
template, the template and the word's place in it; how rare a word is comes
from its document frequency over the whole corpus. Each file's licence words
are looked up there, and every hit says where a template would have to begin.
A beginning counts if the template's key phrase stands at its place in the
file. Every key phrase has its own rarest word in the index, so no place of a
phrase is missed.

Words are runs of ASCII letters and digits and of all non-ASCII characters,
A-Z as a-z. Null and empty texts have no words and no labels, and a score of 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.sources.tables import read_table

#: Label, key phrase, and opening of the notice, which holds the key phrase.
TEMPLATES = [
    ("cc-by", "cc by", "licensed under cc by"),
    ("gpl", "general public license", "under the terms of the gnu general public license as published by the"),
    ("reserved", "all rights reserved", "all rights reserved"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa"),
    ("cc-by-nd", "cc by nd", "licensed under cc by nd"),
    ("cc0", "cc0 1 0", "licensed under cc0 1 0 universal"),
    ("creative-commons", "creative commons attribution", "licensed under a creative commons attribution"),
    ("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license"),
    ("agpl", "affero general public license", "under the terms of the gnu affero general public license"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    ("mpl-2.0", "mozilla public license", "subject to the terms of the mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted"),
    ("unlicense", "unencumbered software released into the public domain",
     "this is free and unencumbered software released into the public domain"),
]
#: Labels whose phrases count as base places.
BASE_LABELS = ("cc-by", "gpl", "reserved")
#: Words of each template that the index holds, besides the rarest of its key phrase.
INDEX_WORDS = 2

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
VOCABULARY = frozenset(word.encode() for _, _, text in TEMPLATES for word in text.split())


def split_words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def document_frequencies(docs: DataFrame) -> dict[bytes, int]:
    """In how many documents each word of the templates occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(VOCABULARY.intersection(split_words(text.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array([w.decode() for w in counts], pa.string()), pa.array(counts.values(), pa.int64())],
            names=["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row["word"].encode(): row["n"] for row in counted.collect()}


def build_index(frequencies: Mapping[bytes, int]) -> dict[bytes, list[tuple[int, int]]]:
    """Postings (template, position) of the rarest words of every template and key phrase."""
    index = defaultdict(list)
    for number, (_, phrase, text) in enumerate(TEMPLATES):
        words, key = text.encode().split(), phrase.encode().split()
        begin = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        rarity = lambda i: (frequencies.get(words[i], 0), i)
        chosen = {min(range(begin, begin + len(key)), key=rarity), *sorted(range(len(words)), key=rarity)[:INDEX_WORDS]}
        for position in chosen:
            index[words[position]].append((number, position))
    return dict(index)


def find_notices(words: list[bytes], index: Mapping[bytes, list[tuple[int, int]]]) -> dict[tuple[int, int], float]:
    """(template, place of its key phrase) to the share of the template's words that stand in their places."""
    begins = {(number, at - position) for at, word in enumerate(words) if word in index
              for number, position in index[word]}
    found = {}
    for number, begin in begins:
        template, key, offset = _PARSED[number]
        place = begin + offset
        if place >= 0 and words[place:place + len(key)] == key:
            same = sum(0 <= begin + i < len(words) and words[begin + i] == w for i, w in enumerate(template))
            found[number, place] = same / len(template)
    return found


def _parse(phrase: str, text: str) -> tuple[list[bytes], list[bytes], int]:
    words, key = text.encode().split(), phrase.encode().split()
    return words, key, next(i for i in range(len(words)) if words[i:i + len(key)] == key)


_PARSED = [_parse(phrase, text) for _, phrase, text in TEMPLATES]
_BASE = {number for number, (label, _, _) in enumerate(TEMPLATES) if label in BASE_LABELS}


def scan_licences(docs: DataFrame) -> DataFrame:
    """Per document: places of licence phrases, their labels, and how complete the best notice is.

    n_base, first_word and last_word tell of the base phrases alone; labels
    has those of all templates. The score is the largest share of a found
    template's words that stand in their places.
    """
    rarest = build_index(document_frequencies(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = split_words(text.as_py())
                found = find_notices(words, rarest) if not rarest.keys().isdisjoint(words) else {}
                base = sorted(place for number, place in found if number in _BASE)
                names = [",".join(sorted({TEMPLATES[n][0] for n, _ in found if n in which}))
                         for which in (_BASE, range(len(TEMPLATES)))]
                rows.append((len(words), len(base), base[0] if base else None, base[-1] if base else None, *names,
                             max(found.values(), default=0.0)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = zip(*rows) if rows else [[] for _ in kinds]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(list(c), k) for c, k in zip(columns, kinds))],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
             "labels string, score double")


def run_scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document of a folder."""
    return scan_licences(read_table(spark, folder, "documents"))
