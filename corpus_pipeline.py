"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read back as the next stage's documents. All stages but
the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.llm.linededup import dedup_lines
from zwatch.llm.mixing import mixed_rows
from zwatch.llm.neardup import near_duplicates
from zwatch.llm.packing import pack_documents
from zwatch.llm.toxicity import remove_toxic
from zwatch.sources.staging import broadcast_if_small, stored
from zwatch.sources.tables import read_table

#: Near copies share at least so many percent of their runs of so many words. Longer runs than three
#: keep a document with changes all over its text apart from one with text added at an end.
SHINGLE_WORDS, MIN_PERCENT = 5, 80


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``row``, all other columns, so that none clashes with those that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of docs from packed rows, with the given ones changed."""
    own = {c: F.col("text") if c == "text" else F.col("row").getField(c) for c in docs.columns} | changed
    return rows.select(*[own[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity grammar doesn't reject; it learns from the folder's labels."""
    return unpacked(remove_toxic(packed(docs), read_table(spark, folder, "labels")), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the long lines that later documents repeat; n_chars follows the text."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return unpacked(dedup_lines(packed(docs)), docs, n_chars=length)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-identical ones, the one with the smallest id.

    Rows are told apart by a number of their own, since ids may be null or
    repeated. Texts without words are like no other, but repeated rows of them
    are one document.
    """
    rows = stored(packed(docs).withColumn("row_no", F.monotonically_increasing_id()), "numbered-rows")
    near = near_duplicates(rows.select(F.col("row_no").alias("doc_id"), "text"), SHINGLE_WORDS, MIN_PERCENT)
    groups = near.select(F.col("doc_id").alias("row_no"), "component_id", "n_shingles")
    blank_id = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_no"))
    kept = stored(groups.join(rows.select("row_no", "doc_id"), "row_no")
                  .groupBy(blank_id.alias("blank_id"), F.when(blank_id.isNull(), F.col("component_id")).alias("component"))
                  .agg(smallest["row_no"].alias("row_no")).select("row_no"), "kept-rows")
    return rows.join(broadcast_if_small(kept), "row_no", "left_semi").transform(unpacked, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as many times as its source's token target asks for."""
    return mixed_rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
