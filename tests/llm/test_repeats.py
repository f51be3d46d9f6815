"""Removed passages against a search for every string, on texts that are made up for the test."""

import os
from urllib.parse import urlsplit

import numpy as np

from zwatch.llm import repeats
from zwatch.sources.staging import shared_folder


def prose(seed, n):
    return "".join(np.random.default_rng(seed).choice(list("abcdefgh é\n"), n))


def plain(rows):
    """The bytes that stay of each text, taking texts in order of their id."""
    seen = set()
    for doc_id, text in rows:
        text = (text or "").encode()
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 99):
            string = text[at:at + 100]
            gone[at:at + 100] |= string in seen
            seen.add(string)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        yield doc_id, len(text), int(gone.sum()), spans, bytes(np.frombuffer(text, np.uint8)[~gone])


def test_removal_equals_a_search_for_every_string(spark, monkeypatch):
    base, other = prose(1, 900), prose(2, 300)
    near = base[:200] + "X" + base[201:400] + base[430:]
    texts = [None, "", "a", base, near, base, prose(3, 99), prose(3, 100), prose(3, 101), other + base[50:190] + other,
             "a" * 700, "ab" * 200 + other[:99], other[:99] + "Z" + other[99:], base[100:199], near + near]
    rows = list(enumerate(texts, -2))
    # A column of this name belongs to the caller, and repeated rows are one document.
    docs = spark.createDataFrame([(*row, 5) for row in [*rows, rows[6]]], "doc_id long, text string, first int")
    want = [*plain(rows), *[row for row in plain(rows) if row[0] == rows[6][0]]]
    for segment in (repeats.SEGMENT, 250):
        monkeypatch.setattr(repeats, "SEGMENT", segment)
        got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.cut_repeats(docs).collect()]
        assert sorted(got) == sorted(want)


def test_documents_without_an_id_come_first(spark):
    text = prose(5, 150)
    docs = spark.createDataFrame([(1, text), (None, text), (None, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_removed) for r in repeats.cut_repeats(docs).collect()} == {(1, len(text.encode())), (None, 0)}
    assert repeats.cut_repeats(docs.limit(0)).count() == 0


def test_only_what_is_found_stays_on_disk(spark):
    shared = os.path.dirname(urlsplit(shared_folder(spark, "any")).path)
    before = set(os.listdir(shared))
    docs = spark.createDataFrame([(1, prose(6, 400)), (2, prose(6, 300) + prose(7, 90))], "doc_id long, text string")
    assert repeats.cut_repeats(docs).where("n_removed > 0").count() == 1
    assert {name.split("-")[0] for name in set(os.listdir(shared)) - before} == {"repeats", "borders", "spans"}
