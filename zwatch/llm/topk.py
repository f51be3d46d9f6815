"""Exact nearest neighbours by inner product, by branch and bound over columns.

Vectors are held dimension by dimension. For each query, inner products are
summed up over one block of dimensions after another. What the remaining
dimensions can still add is at most the product of the remaining lengths, so
candidates that can no longer reach the best k are dropped after each block,
and the next block is read for the survivors alone.

Queries and candidates are dealt into blocks, every pair of blocks is searched
by one task, and each query keeps its best k over all blocks.

Components become integers, floor(scale * x). Vectors that are null or hold
null or non-finite components take no part; vectors are compared only with
those of their own length, and empty ones score 0. Ties go to the smaller id.
Rows with equal ids and lengths count as one, the one whose vector sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zwatch.sources.staging import stored
from zwatch.sources.tables import read_table

SCALE = 64
K = 20
#: Every so many ids, one is a query.
QUERY_STEP = 20
DIMENSIONS_AT_ONCE = 8
CANDIDATE_ROWS, QUERY_ROWS = 8192, 1024


def integer_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, vector (array of long) and length of all usable vectors."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("embedding").isNotNull() & F.forall("embedding", finite) & F.col("vec_id").isNotNull()
    return table.filter(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.size("embedding").alias("length"))


def one_per_id(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows with the first vector of every id; equal ids always lie in one block."""
    again = rows["vec_id"].duplicated(keep=False)
    if not again.any():
        return rows
    first = rows[again].assign(order=rows["vector"][again].map(tuple)).sort_values("order").drop_duplicates("vec_id")
    return pd.concat([rows[~again], first.drop(columns="order")])


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, its id and the ids and scores of its best k among the vectors, its own id excepted."""
    length = vectors.shape[1]
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * length
    kind = np.float64 if largest < 2 ** 52 else np.int64
    order = np.argsort(-(vectors.astype(np.float64) ** 2).sum(axis=0), kind="stable")
    columns, queries = np.ascontiguousarray(vectors[:, order].T.astype(kind)), queries[:, order].astype(kind)
    starts = range(0, length, DIMENSIONS_AT_ONCE)
    # Lengths of what remains after each block, rounded up.
    remains = lambda rows, after: np.sqrt((rows[after:].astype(np.float64) ** 2).sum(axis=0)) * (1 + 1e-9)
    left = [remains(columns, start + DIMENSIONS_AT_ONCE) for start in starts]
    query_left = [remains(queries.T, start + DIMENSIONS_AT_ONCE) for start in starts]
    for q, (query_id, query) in enumerate(zip(query_ids, queries)):
        alive = np.flatnonzero(ids != query_id)
        scores = np.zeros(len(alive), kind)
        for block, start in enumerate(starts):
            part = columns[start:start + DIMENSIONS_AT_ONCE]
            part = part[:, alive] if len(alive) < len(ids) / 2 else (part, alive)
            here = query[start:start + DIMENSIONS_AT_ONCE]
            scores = scores + ((here @ part[0])[alive] if isinstance(part, tuple) else here @ part)
            if len(alive) > k and block + 1 < len(starts):
                slack = left[block][alive] * query_left[block][q] + 1e-6 * (1 + abs(scores))
                reach = np.partition(scores - slack, len(alive) - k)[len(alive) - k]
                stays = scores + slack >= reach
                alive, scores = alive[stays], scores[stays]
        if len(alive):
            best = np.lexsort((ids[alive], -scores))[:k]
            yield int(query_id), ids[alive][best], scores[best].astype(np.int64)


def top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """query_id, rank, vec_id and score of the k best candidates of every query.

    vectors has vec_id, vector and length; all of them are candidates.
    """
    vectors = stored(vectors.withColumn("is_query", is_query), "vectors")
    sizes = vectors.agg(F.count("*").alias("all"), F.count_if("is_query").alias("queries")).first()
    across, down = (-(-max(1, n) // rows) for n, rows in ((sizes["all"], CANDIDATE_ROWS), (sizes["queries"], QUERY_ROWS)))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return rows.select("vec_id", "vector", "length", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            candidates, queries = one_per_id(candidates), one_per_id(queries)
            rows = [np.stack(side["vector"].to_numpy()) for side in (candidates, queries)]
            for query_id, ids, scores in search_block(candidates["vec_id"].to_numpy(), rows[0],
                                                      queries["vec_id"].to_numpy(), rows[1], k):
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({n: pd.Series(dtype="int64")
                                                            for n in ("query_id", "vec_id", "score")})

    keys = ["length", "across", "down"]
    found = (dealt(vectors, "across", across, "down", down).groupBy(*keys)
             .cogroup(dealt(vectors.filter("is_query"), "down", down, "across", across).groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector of a folder, among all its vectors."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"))
    return top_k(vectors, F.col("vec_id") % QUERY_STEP == 0)
