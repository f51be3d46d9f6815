"""Columns of other people's making, pages that never end and vectors without components, all made up for the test."""

import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from zwatch.llm import extract, topk

PARAGRAPHS = "".join(f"<p>{'Some words of an article, with commas and stops. ' * 8}</p>" for _ in range(6))


def test_stages_keep_columns_with_clashing_names(spark, scratch_dir):
    names = ["row_no", "n_lines", "n_dropped", "toxicity", "row", "document", "copies", "component_id"]
    lines = "A line of more than forty characters, found in all documents.\n"
    docs = spark.range(12).select(
        F.col("id").alias("doc_id"), F.concat(F.lit(lines), F.expr("repeat(string(id), 3 + int(id))")).alias("text"),
        F.lit("en").alias("lang"), F.lit("s").alias("source"), F.lit(0).alias("n_chars"),
        *[F.concat(F.lit(name), F.col("id")).alias(name) for name in names])
    spark.createDataFrame([(0, 0, 0), (1, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(
        scratch_dir + "/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch_dir)
        rows = after.collect()
        assert after.columns == docs.columns and rows, name
        assert all(row[c] == f"{c}{row.doc_id}" for row in rows for c in names), name


def test_menus_beside_a_plain_article_go():
    menu = "<div>" + "".join(f"<ul><li>Item {i}</li></ul>" for i in range(8)) + "</div>"
    text = extract.main_text(f"<html><body>{menu}<div><h1>Title</h1>{PARAGRAPHS}<ul><li>kept</li></ul></div>{menu}</body></html>")
    assert text.startswith("Title\nSome words") and text.endswith("kept") and "Item" not in text


@pytest.mark.parametrize("page", ["<a " * 330_000, '<a "' * 250_000, "<div>" * 200_000, "<b>x" * 250_000])
def test_a_megabyte_of_open_tags_takes_seconds(page):
    start = time.process_time()
    extract.main_text(page)
    assert time.process_time() - start < 10


def test_empty_vectors_and_repeated_ids(spark):
    rows = [(1, []), (2, []), (3, None), (4, [1.0, 0.0]), (4, [1.0, 0.0]), (5, [0.5, 1.0]), (5, [0.5, 1.0]), (6, [2.0, 0.0])]
    vectors = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = topk.top_k(vectors, F.col("vec_id").isin(1, 4), k=5)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 2, 0), (4, 1, 6, 8192), (4, 2, 5, 2048)]
