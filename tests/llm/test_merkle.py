"""Manifests against a plain tree, on small rows that are made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from zwatch.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes, fanout):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout", [2, 3])
def test_roots_and_proofs_equal_a_plain_tree(spark, fanout):
    rows = [(i, ["de", None, "", "é", "z"][min(i % 7, 4)], f"text {i % 5}" if i % 4 else None) for i in range(23)]
    rows += [(7, "de", "text 2"), (7, "de", "text 2"), (None, "de", "x")]
    # Columns of these names belong to the caller, not to the tree.
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumns(
        {name: F.lit("own") for name in ("tree", "position", "digest", "size")})
    got = merkle.manifest(table, "lang", "doc_id", merkle.leaf_digest([F.col("doc_id"), F.col("text")]), fanout=fanout)
    folded = got.select("doc_id", *[merkle.as_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
                        merkle.as_text(merkle.fold(F.col("leaf"), F.col("steps"))).alias("folded")).collect()

    leaf = lambda i, text: sha(*["-" if v is None else f"{len(str(v))}:{v}" for v in (i, text)])
    subroots = {}
    for lang in sorted({r[1] for r in rows}, key=lambda k: (k is not None, (k or "").encode())):
        nodes = sorted((i is not None, i or 0, leaf(i, text)) for i, l, text in rows if l == lang)
        subroots[lang] = plain_root([n[2] for n in nodes], fanout)
    root = plain_root(list(subroots.values()), fanout)
    assert sorted((str(r.doc_id), r.leaf, r.subroot) for r in folded) == sorted(
        (str(i), leaf(i, text), subroots[lang]) for i, lang, text in rows)
    assert {r.root for r in folded} == {r.folded for r in folded} == {root}


def test_changed_rows_fail_and_an_empty_table_has_none(spark, scratch_dir):
    docs = spark.range(60).selectExpr("id doc_id", "'s' source", "if(id % 3 = 0, null, 'en') lang",
                                      "if(id % 5 = 0, null, int(id)) n_chars", "'a' text")
    docs.write.parquet(scratch_dir + "/documents.parquet")
    checked = merkle.run_document_manifest(spark, scratch_dir).withColumn(
        "changed", F.expr("crc32(cast(string(doc_id) as binary)) % 7 = 0 and doc_id % 5 != 0"))
    assert checked.count() == 60 and checked.where("changed = verified").count() == 0
    docs.limit(0).write.mode("overwrite").parquet(scratch_dir + "/documents.parquet")
    assert merkle.run_document_manifest(spark, scratch_dir).count() == 0
