"""Each operator against a plain version of itself, on small rows that are made up for the test."""

import base64
import gzip
import hashlib
import io
import math
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from zwatch.llm import extract, licences, linededup, mixing, neardup, packing, quality, topk, toxicity, warc
from zwatch.sources.staging import shared_folder

SCHEMA = "doc_id long, text string, source string, text_sha string"
LONG = "This line is long enough to be shared by several documents."


def prose(seed, n):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    texts = [None, "", " \n\t ", "one", "a a", base, base, base.upper(), base + " tail", base.replace(" ", "\n", 3),
             *[f"{prose(i, 60)}\n  {LONG.upper()} \n{LONG}" for i in range(10, 17)], prose(3, 5000),
             "Licensed under CC BY-NC 4.0. All rights reserved.", "GNU General Public License, all rights  reserved"]
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}", "other") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def texts_of(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


def test_line_dedup_equals_plain_counting(docs):
    texts, key = texts_of(docs), lambda line: line.strip(" \t\n\v\f\r").lower()
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    want = {i: "\n".join(line for line in text.split("\n") if not (
        len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and max(holders[key(line)]) != i))
        for i, text in texts.items()}
    assert texts_of(linededup.dedup_lines(docs)) == want != texts


def test_line_index_forgets_deleted_documents(docs):
    lines = linededup.document_lines(docs)
    late = lines.filter("doc_id > 12")
    index = linededup.create_index(lines.filter("doc_id <= 12"))
    assert linededup.shared_lines(lines, index).count() == 0
    index = linededup.update_index(index, late)
    assert linededup.shared_lines(lines, index).select("doc_id").distinct().count() == 6
    index = linededup.update_index(index, late, -1)
    assert linededup.shared_lines(lines, index).count() == 0


def test_cuckoo_filter_grows_and_removes():
    keys = np.random.default_rng(5).integers(0, 1 << 63, (3000, 2)).astype(np.uint64)
    cuckoo = linededup.CuckooFilter()
    cuckoo.insert(keys[:10])
    cuckoo.insert(keys[10:2000])
    assert cuckoo.contains(keys[:2000]).all() and cuckoo.contains(keys[2000:]).mean() < 0.01
    cuckoo.remove(keys[:1000])
    assert cuckoo.contains(keys[1000:2000]).all() and cuckoo.contains(keys[:1000]).mean() < 0.01


def test_cuckoo_filter_finds_all_that_remain():
    """Many keys have equal fingerprints here; removing some must not hide the others."""
    keys = np.random.default_rng(6).integers(0, 1 << 63, (60_000, 2)).astype(np.uint64)
    cuckoo = linededup.CuckooFilter()
    for first in range(0, 60_000, 20_000):
        cuckoo.insert(keys[first:first + 20_000])
    cuckoo.remove(keys[:30_000])
    assert len(cuckoo.tables) > 1 and cuckoo.contains(keys[30_000:]).all()


def test_line_index_equals_a_new_one_after_many_updates(spark, monkeypatch):
    """With filters that fill up and tables that are merged on the way."""
    monkeypatch.setattr(linededup, "MERGE_BATCHES", 3)
    monkeypatch.setattr(linededup, "MAX_TABLES", 1)
    shared = [f"{LONG} Number {i}." for i in range(3000)]
    text = lambda i: "\n".join(shared[i % 3::3] if i < 20 else shared[:1000])
    docs = spark.createDataFrame([(i, text(i)) for i in range(30)], "doc_id long, text string")
    lines = linededup.document_lines(docs)
    index = linededup.create_index(lines.filter("doc_id < 12"))
    for condition, change in (("doc_id between 12 and 24", 1), ("doc_id < 9", -1), ("doc_id > 24", 1)):
        index = linededup.update_index(index, lines.filter(condition), change)
    rest = lines.filter("doc_id >= 9")
    anew = linededup.create_index(rest)
    table = lambda df: sorted(map(tuple, df.select("key", "n_docs", "keeper").collect()))
    assert table(linededup.line_counts(index)) == table(linededup.line_counts(anew))
    drops = lambda held: sorted(map(tuple, linededup.shared_lines(rest, held).distinct().collect()))
    assert drops(index) == drops(anew) != []


def test_texts_of_many_dropped_lines_take_linear_time(spark):
    text = "\n".join(f"{LONG} Number {i}." for i in range(100_000))
    docs = spark.createDataFrame([(i, f"own {i}\n{text}\nend") for i in range(5)], "doc_id long, text string")
    start = time.monotonic()
    got = {r.doc_id: (r.n_dropped, r.text) for r in linededup.dedup_lines(docs).collect()}
    assert got == {i: (100_000, f"own {i}\nend") if i < 4 else (0, f"own 4\n{text}\nend") for i in range(5)}
    assert time.monotonic() - start < 60


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for i, text in texts_of(docs).items():
        words = text.lower().split()
        sets[i] = {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = neardup.near_duplicates(docs.select("*", F.lit(0).alias("component"))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_pipeline_drops_extended_copies_and_keeps_edited_ones(spark):
    base, other = prose(31, 1000), prose(32, 1000)
    edited = " ".join(f"new{i}" if i % 40 == 20 else word for i, word in enumerate(other.split()))
    docs = spark.createDataFrame([(1, base), (2, f"{base} {prose(33, 200)}"), (3, other), (4, edited)],
                                 "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3, 4}


def test_pipeline_keeps_one_of_equal_rows_and_rows_without_id(spark):
    a, b, c = (prose(i, 100) for i in (41, 42, 43))
    docs = spark.createDataFrame([(7, a), (7, a), (3, a), (None, a), (None, b), (None, b), (None, c), (8, None), (8, None),
                                  (9, ""), (None, None)], "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(3, a), (None, b), (None, c), (8, None), (9, ""), (None, None)], key=str)


def test_bands_and_screen_follow_the_threshold():
    assert neardup.band_shape(85) == (32, 6) and neardup.band_shape(80) == (38, 5)
    assert round(neardup.screen(85), 2) == 0.72 and round(neardup.screen(80), 2) == 0.66


def test_blocks_of_a_family_find_the_same_links():
    rng = np.random.default_rng(2)
    core = rng.integers(0, 1 << 62, 400).astype(np.uint64)
    sets = [np.unique(np.r_[core[: 400 - 5 * i], rng.integers(0, 1 << 62, 3).astype(np.uint64)]) for i in range(12)]
    sketches = np.array([neardup.odd_sketch(neardup.min_hashes(s)) for s in sets])
    ids = np.arange(12)
    assert len(neardup.link_block(ids, ids * 0, sets, sketches, False)) == 11
    assert all(a % 2 != b % 2 for a, b in neardup.link_block(ids, ids % 2, sets, sketches, True))


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 90)), None if i % 10 == 9 else f"s{i % 3}") for i in range(3000)]
    mix = mixing.mix_documents(spark.createDataFrame([*rows, (3000, None, "s0"), (3001, "", "new")],
                                                     "doc_id long, text string, source string"))
    by = mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                   F.first("source_size").alias("size")).collect()
    assert len(by) == 5 and all(abs(r.taken - r.target) <= 0.01 * r.target + 2 and r.target <= 2 * r["size"] for r in by)
    assert mix.filter("taken > 2 * size").count() == 0
    assert sorted(mix.collect(), key=str) == sorted(mix.collect(), key=str)
    assert mixing.token_targets([100, 100, 10], share=1.5) == [200, 95, 20]


def test_mix_takes_rows_with_null_and_repeated_ids(spark):
    rows = [(None, prose(50, 30), "a"), (None, prose(51, 30), "a"), (1, prose(52, 30), "a"), (1, prose(52, 30), "a"),
            (None, None, "a"), (2, prose(53, 300), "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # The target of source a is above twice its size, so that all its rows with words are taken twice.
    got = Counter(map(tuple, mixing.mixed_rows(docs, weights=(9.0, 1.0)).filter("source = 'a'").collect()))
    assert got == {rows[0]: 2, rows[1]: 2, rows[2]: 4, rows[4]: 1}


def test_packing_is_whole_and_tight(docs):
    packed = packing.pack_documents(docs).orderBy("sequence_id", "offset").collect()
    ends = defaultdict(int)
    for piece in packed:
        assert piece.offset == ends[piece.sequence_id]
        ends[piece.sequence_id] += piece.length
    assert max(ends.values()) <= packing.CAPACITY
    assert len(ends) <= math.ceil(sum(ends.values()) / packing.CAPACITY) + 1
    by_doc = defaultdict(list)
    for piece in sorted(packed, key=lambda p: (p.doc_id, p.piece)):
        assert piece.start == sum(by_doc[piece.doc_id])
        by_doc[piece.doc_id].append(piece.length)
    assert by_doc[0] == [1] and all(n == packing.CAPACITY for pieces in by_doc.values() for n in pieces[1:])


def test_word_cache_gives_the_tokenizer_s_ids():
    import os

    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    ours, theirs = packing.Tokenizer(folder), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ["", "  a", "a   b\n \n c", "x\n \ny  ", "<|endoftext|> hi<|endoftext|>", "it's  'll\t\tz", "日本語 🎉 ok", prose(4, 50)]:
        assert np.frombuffer(ours.ids(text), "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_archives_round_trip(spark):
    pages = [(3, "http://a/3", "same"), (1, "http://a/1", "same"), (2, None, None), (5, "http://a/5", ""),
             (7, "http://a/7", "é\r\n\r\nWARC/1.1\r\n\0"), (8, "u", "x" * (17 << 20))]
    path = shared_folder(spark, "test-archives")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.archive_pages(frame, path)
    got = {r.page_id: r for r in warc.read_archives(spark, path, with_payload=True).collect()}
    first = {1: None, 3: 1, 2: None, 5: 2, 7: None, 8: None}
    for page_id, url, text in pages:
        payload, row = (text or "").encode(), got[page_id]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.payload_bytes, row.payload_digest, row.refers_to) == (len(payload), digest, first[page_id])
        assert row.payload == (payload if first[page_id] is None else None)
    records = {}
    for file in spark.read.format("binaryFile").load(path).collect():
        for fields, _ in warc.parse_records(gzip.open(io.BytesIO(file.content))):
            records[int(fields["X-Page-ID"])] = fields
    assert records[3]["WARC-Refers-To"] == records[1]["WARC-Record-ID"]
    assert records[3]["WARC-Refers-To-Target-URI"] == "http://a/1" and "WARC-Refers-To-Target-URI" not in records[5]


def test_extraction_leaves_out_what_is_no_article():
    paragraphs = [f"Sentence {i}, with some more words; it ends here &amp; now. Another one follows it." for i in range(6)]
    page = ("<!DOCTYPE html><html><head><title>T</title><script>if (a < b) {}</script></head><body><header><h1>Site</h1>"
            "</header><nav><ul><li><a href=/>Home</a><li>News</ul></nav><div class='cookie-notice'>We use cookies, yes.</div>"
            "<article><h1>Head\n line</h1><p>" + "<p>".join(paragraphs) + "</article><aside>More. To read, now.</aside>"
            "<section id=comments><p>First comment, a long one. It has two sentences.</p></section>"
            "<form><p>Name, please.</p></form><footer>Us</footer>")
    assert extract.main_text(page) == "\n".join(["Head line", *(p.replace("&amp;", "&") for p in paragraphs)])
    assert extract.main_text("") == "" == extract.main_text("<nav>a</nav><!-- open")


def test_extraction_reads_articles_inside_marked_wrappers():
    # Pages that are made up for the test.
    paragraphs = [f"Sentence {i}, with some more words; it ends here now. Another one follows it." for i in range(6)]
    body, want = "<p>" + "</p><p>".join(paragraphs) + "</p>", "\n".join(paragraphs)
    side = "<div class=sidebar><p>More to read, here. And there, too.</p></div>"
    comments = "<section id=comments>" + "<article><p>A comment, quite long. It goes on, and on.</p></article>" * 40 + "</section>"
    for page in (f"<div class='layout has-sidebar'>{side}<article>{body}</article></div>",
                 f"<div class='layout has-sidebar'>{side}<div>{body}</div></div>",
                 f"<form id=aspnet>{side}<div>{body}</div></form>",
                 f"<div class='layout has-sidebar'>{side}<main>{body}</main></div>{comments}",
                 f"<div class='layout has-sidebar'>{side}<article>{body}{comments}</article></div>",
                 f"<article>{body}</article>{comments}", f"<div>{body}</div>{comments}"):
        assert extract.main_text(f"<html><body><nav>Menu</nav>{page}<footer>Us</footer></body></html>") == want, page


def test_extraction_keeps_lists_of_articles_directly_in_the_body():
    paragraphs = [(f"Sentence {i}, with some more words; it ends here. " * 10).strip() for i in range(6)]
    items = [f"Item {i}" for i in range(8)]
    menu = "<div><ul><li>Home<li>News<li>Contact</ul></div>"
    page = (f"<html><body>{menu}<h1>Title</h1><p>{'<p>'.join(paragraphs[:3])}<ul><li>{'<li>'.join(items)}</ul>"
            f"<p>{'<p>'.join(paragraphs[3:])}</p>{menu}</body></html>")
    want = "\n".join(["Title", *paragraphs[:3], *items, *paragraphs[3:]])
    assert extract.main_text(page) == extract.main_text(page.replace("<body>", "<body><form>")) == want


def test_licence_places_equal_plain_search(docs):
    got = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    last, gpl = sorted(got)[-2:]
    assert (got[last].n_base, got[last].first_word, got[last].last_word) == (2, 2, 7)
    assert (got[last].base_labels, got[last].labels) == ("cc-by,reserved", "cc-by,cc-by-nc,reserved")
    assert (got[gpl].base_labels, got[gpl].n_base) == ("gpl,reserved", 2)
    assert (got[0].n_words, got[0].first_word, got[0].labels, got[0].score) == (0, None, "", 0.0)


def test_toxicity_is_learned_and_leaves_clean_texts(spark):
    # Insults are invented words, and all other words are spelled in letters.
    words = lambda seed, n: prose(seed, n).translate(str.maketrans("0123456789", "abcdefghij"))
    rows = [(i, f"{words(i, 40)}. You are a {'grumblex' if i % 3 else 'snarvid'}. {words(i + 9999, 5)}" if i % 6 == 0
             else words(i, 50), int(i % 6 == 0)) for i in range(600)]
    table = spark.createDataFrame([*rows, (600, None, 0)], "doc_id long, text string, toxic int")
    kept = toxicity.remove_toxic(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    ids = {r.doc_id for r in kept.collect()}
    assert not any(i in ids for i in range(0, 600, 6)) and len(ids) >= 495 and 600 in ids


def test_insults_are_learned_from_texts_of_two_words(spark):
    # The insult is an invented word.
    rows = [(f"w{chr(97 + i % 26)}{chr(97 + i // 26)} grumblex", 1) for i in range(100)]
    rows += [(prose(i, 20).translate(str.maketrans("0123456789", "abcdefghij")), 0) for i in range(300)]
    assert "grumblex$" in toxicity.learn_insults(spark.createDataFrame(rows, "text string, toxic int"))


def test_grammar_marks_hits_by_context():
    tagger, grammar = toxicity.Tagger({"grumblex$": 9.0}), toxicity.build_grammar()
    hits = toxicity.clause_hits("You grumblex. She said: not a grumblex! grumblex", tagger, grammar)
    assert hits == [{"aimed insult"}, {"denied insult"}, {"insult"}]


def test_quality_counts_and_verdict(spark):
    good = [(i, prose(i, 80), 1) for i in range(200)]
    bad = [(i, " ".join(f"{w}###" for w in prose(i, 80).split()), 0) for i in range(200, 260)]
    odd = [(300, None, None), (301, "a b c a b c\na b c\na b c", None)]
    table = spark.createDataFrame(good + bad + odd, "doc_id long, text string, quality int")
    got = {r.doc_id: r for r in quality.judge_documents(table.select("doc_id", "text"), table).collect()}
    assert sum(got[i].kept for i in range(200)) >= 198 and not any(got[i].kept for i in range(200, 260))
    assert (got[301].n_words, got[301].n_repeat_words, got[301].n_dup_lines, got[301].word_chars) == (12, 12, 1, 12)
    assert (got[300].n_words, got[300].base_failed, got[300].kept) == (0, True, False)


def test_ngrams_are_tokens_and_neighbouring_pairs_hashed_in_compiled_code(spark):
    docs = spark.createDataFrame([(1, "One two, one two"), (2, "one"), (3, ""), (4, None)], "doc_id long, text string")
    ngrams = quality.hashed_ngrams(docs, 1 << 40)
    buckets = defaultdict(list)
    for row in ngrams.collect():
        buckets[row.doc_id].append(row.bucket)
    # one, two, the comma, and the pairs "one two" (twice), "two ," and ", one"
    assert {k: sorted(Counter(v).values()) for k, v in buckets.items()} == {1: [1, 1, 1, 2, 2, 2], 2: [1]}
    assert buckets[2][0] in buckets[1]
    plan = ngrams._jdf.queryExecution().executedPlan().toString()
    steps = [line for line in plan.splitlines() if "Generate " in line]
    assert steps and all("*(" in line for line in steps)


def test_quality_model_grows_with_corpus_and_labels(spark):
    texts = spark.range(100).select(F.expr("repeat('word ', 1000000)").alias("text"))
    assert quality.bucket_count(texts.limit(1)) == 1 << 16 and quality.bucket_count(texts) == 195_312
    labels = spark.range(250_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    assert quality.labelled_halves(labels).count() == 250_000


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.normal(size=24)]) for i in range(300)] + [(300, None), (301, [float("nan")] * 24)]
    rows += [(400 + i, rows[7][1]) for i in range(30)]
    table = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = defaultdict(list)
    for r in topk.top_k(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    vectors = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows if v and v[0] == v[0]}
    for q in (i for i in vectors if i % 20 == 0):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:20]
        assert got[q] == [(i, -score) for score, i in best]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (linededup.dedup_lines(none), neardup.near_duplicates(none), mixing.mix_documents(none),
                   packing.pack_documents(none), licences.scan_licences(none), toxicity.remove_toxic(none, labels),
                   quality.judge_documents(none, labels), extract.extract_text(pages),
                   warc.archive_pages(pages, shared_folder(spark, "test-archives")),
                   topk.top_k(topk.integer_vectors(vectors), F.col("vec_id") % 20 == 0)):
        assert result.count() == 0
