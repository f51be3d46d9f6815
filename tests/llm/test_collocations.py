"""Phrase counts and ranks against plain counting, on texts that are made up for the test."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from zwatch.llm import collocations


def texts():
    draw = np.random.default_rng(4)
    words = ["New", "york", "the", "a\x00b", "Éa", "of", "x-y", "(z"]
    ends = [" ", "  ", "\t", ". ", ",", "\n", "\r\n", " \x85 "]
    prose = ["".join(words[i] + ends[min(j, 40) % 8 if j < 12 else 0] for i, j in draw.integers(0, (8, 40), (60, 2)))
             for _ in range(40)]
    return [None, "", " ", "one", "...", *prose, *["the new york times again"] * 40, "the " * 3000]


def plain(rows, least, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        n, found = sum(c for p, c in f.items() if len(p) == 1), []
        candidates = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        for phrase, a in candidates.items():
            around = [c for p, c in candidates.items() if len(p) > len(phrase)
                      and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))]
            if not around or 100 * max(around) < 80 * a:
                score, _, l, r = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                     for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, n, -score


@pytest.mark.parametrize("limit", [collocations.PhraseTrie.LIMIT, 50])
def test_ranks_equal_plain_counting(spark, monkeypatch, limit):
    """Also with tries that burst and hand over runs all the time."""
    monkeypatch.setattr(collocations.PhraseTrie, "LIMIT", limit)
    monkeypatch.setattr(collocations.Node, "BURST", min(limit, collocations.Node.BURST))
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 100 * limit)
    rows = [([None, "en", "fr"][i % 3], text) for i, text in enumerate(texts())]
    # Columns of these names belong to the caller.
    docs = spark.createDataFrame([(*row, "own", 1) for row in rows], "lang string, text string, phrase string, words int")
    got = collocations.collocations(docs, 10, 25)
    assert sorted(tuple(r) for r in got.collect()) == sorted(plain(rows, 10, 25)) != []
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_trie_gives_back_every_count():
    draw, trie, want, got = np.random.default_rng(1), collocations.PhraseTrie(), Counter(), Counter()
    trie.LIMIT = 700
    for _ in range(20):
        found = [tuple(row[:n]) for row, n in zip(draw.integers(0, 9, (400, 4)).tolist(), draw.integers(1, 5, 400))]
        want.update(found)
        for run in trie.add(found, [1] * len(found)):
            assert run == sorted(run)
            got.update(dict(run))
    for run in trie.spill():
        got.update(dict(run))
    assert got == want and trie.size == 0
