"""Merkle manifests: one digest for a table, and a proof for every row.

Rows are hashed into leaves, which form one tree per group; the groups' roots,
in the order of their keys, form the last tree. Within a tree, a run of
``fanout`` nodes becomes their parent. The levels are built by self-joins:
every node meets the nodes in the other slots of its run (for a fanout of two,
its position XOR 1), and the node in slot zero emits the parent. The tables of a
level hold digests and numbers only, never a row's values.

The same levels, read from the top, give every leaf the siblings on its way to
the root, which is all that is needed to check a row against the root.

Order within a group is that of the order column (NULL first); equal ones are
ordered by their digest, so repeated rows give the same root wherever they lie.
A NULL group key comes first. An empty table has no trees and gives no rows.
Only the named columns are read: others may have any name.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.sources.staging import stored
from zwatch.sources.tables import read_table

FANOUT = 2
LEVELS_PER_PLAN = 4
#: A step of a proof: the siblings before and after the node, one digest after another.
STEPS = "array<struct<before: binary, after: binary>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts' text, one after another."""
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def as_text(digests: Column) -> Column:
    """Digests as lower-case hexadecimal text."""
    return F.lower(F.hex(digests))


def leaf_digest(values: Sequence[Column]) -> Column:
    """A row's digest: ``-`` for each NULL, else the value's length in UTF-8 bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """rows with ``position`` (from 0) and ``size`` within their tree, in the given order.

    The whole table is sorted by ranges, so that a large tree spreads over many
    tasks; each range then starts counting where the one before it ended.
    """
    ordered = stored(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                     .withColumn("_row", F.monotonically_increasing_id()), "ordered-nodes")
    # One row per tree and range.
    place = F.shiftright("_row", 33)
    ranges = ordered.groupBy(tree, place.alias("_range")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    starts = ranges.alias("a").join(ranges.alias("b"), tree).groupBy(tree, F.col("a._range"), F.col("a._first")).agg(
        F.sum("b._n").alias("size"),
        F.sum(F.when(F.col("b._range") < F.col("a._range"), F.col("b._n")).otherwise(0)).alias("_before"))
    return (ordered.withColumn("_range", place).join(starts, [tree, "_range"])
            .withColumn("position", F.col("_row") - F.col("_first") + F.col("_before"))
            .drop("_row", "_range", "_first", "_before"))


def levels(leaves: DataFrame, fanout: int = FANOUT) -> list[DataFrame]:
    """All levels of the trees over ``leaves`` (tree, position, size, digest), leaves first.

    Each has ``before`` and ``after``, the siblings of the node; a tree's last
    node has a size of 1.
    """
    built, level = [], leaves
    height = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        nodes = level.withColumns({"before": F.lit(b""), "after": F.lit(b"")})
        for offset in range(1, fanout):
            # The node whose slot lies offset further, counted around the run.
            run = F.col("position") - F.col("position") % fanout
            place = run + (F.col("position") % fanout + offset) % fanout
            other = level.select("tree", F.col("position").alias("_place"), F.col("digest").alias("_other"))
            met = nodes.withColumn("_place", place).join(other, ["tree", "_place"], "left")
            later = F.col("_place") > F.col("position")
            found = F.coalesce("_other", F.lit(b""))
            # Later slots are met in ascending order, then earlier ones.
            nodes = met.withColumns({"after": F.when(later, F.concat("after", found)).otherwise(F.col("after")),
                                     "before": F.when(later, F.col("before")).otherwise(F.concat("before", found))}
                                    ).drop("_place", "_other")
        if height <= 1:
            return [*built, nodes]
        built.append(stored(nodes, "tree-level"))
        level = built[-1].where(f"size > 1 and position % {fanout} = 0").select(
            "tree", (F.col("position") / fanout).cast("long").alias("position"),
            F.ceil(F.col("size") / fanout).alias("size"),
            digest(as_text(F.col("digest")), as_text(F.col("after"))).alias("digest"))
        height = -(-height // fanout)


def proofs(built: list[DataFrame], fanout: int = FANOUT) -> DataFrame:
    """tree, position and digest of every leaf, with its tree's ``root`` and the ``steps`` to it."""
    above = None
    for height, level in enumerate(reversed(built), 1):
        top = level.where("size = 1").select("tree", "position", "digest", F.col("digest").alias("root"),
                                             F.array().cast(STEPS).alias("steps"))
        if above is not None:
            parent = above.select("tree", F.col("position").alias("_parent"), "root", F.col("steps").alias("_steps"))
            lower = level.where("size > 1").withColumn("_parent", (F.col("position") / fanout).cast("long"))
            step = F.array(F.struct("before", "after"))
            top = top.unionByName(lower.join(parent, ["tree", "_parent"]).select(
                "tree", "position", "digest", "root", F.concat(step, "_steps").alias("steps")))
        # Many joins in one plan would weigh on the driver.
        above = top if height % LEVELS_PER_PLAN else stored(top, "proofs")
    return above


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(steps, leaf, lambda node, step: digest(
        as_text(step["before"]), as_text(node), as_text(step["after"])))


def manifest(rows: DataFrame, group: str, order: str, leaf: Column, keep: dict[str, Column] | None = None,
             fanout: int = FANOUT) -> DataFrame:
    """For every row: the order column, ``keep``, ``leaf``, ``subroot``, ``root`` and ``steps``, all digests binary.

    ``subroot`` is the root of the row's group, and ``steps`` lead from the leaf
    to the root of all.
    """
    # Texts keep their order behind a common first letter, and NULL comes before them.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    columns = [value.alias(name) for name, value in (keep or {}).items()]
    leaves = stored(rows.select(tree.alias("tree"), F.col(order).alias("_order"), leaf.alias("digest"), *columns),
                    "leaves")
    placed = stored(numbered(leaves, "tree", ["_order", "digest"]), "numbered-leaves")
    nodes = ["tree", "position", "size", "digest"]
    low = proofs(levels(placed.select(nodes), fanout), fanout)
    groups = stored(low.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("_group"),
                                                     F.col("root").alias("digest")), "subroots")
    tops = stored(numbered(groups, "tree", ["_group"]), "numbered-subroots")
    high = proofs(levels(tops.select(nodes), fanout), fanout).select(
        "position", F.col("root").alias("_root"), F.col("steps").alias("_steps"))
    per_group = tops.select(F.col("_group").alias("tree"), "position").join(high, "position").drop("position")
    return placed.drop("digest").join(low, ["tree", "position"]).join(per_group, "tree").select(
        F.col("_order").alias(order), *(keep or {}), F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
        F.col("_root").alias("root"), F.concat("steps", "_steps").alias("steps"))


def run_document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf, proof and check; one in seven is checked with a changed n_chars, which must fail."""
    docs = read_table(spark, folder, "documents")
    fields = {name: F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")}
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    claimed = F.when(changed, leaf_digest(list((fields | {"n_chars": F.col("n_chars") + 1}).values())))
    rows = manifest(docs, "lang", "doc_id", leaf_digest(list(fields.values())), {"claimed": claimed})
    siblings = F.aggregate("steps", F.lit(b""), lambda all_, step: F.concat(all_, step["before"], step["after"]))
    folded = rows.withColumn("folded", fold(F.coalesce("claimed", "leaf"), F.col("steps")))
    return folded.select("doc_id", *[as_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
                         F.sha2(as_text(siblings).cast("binary"), 256).alias("proof_sha256"),
                         as_text(F.col("folded")).alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
