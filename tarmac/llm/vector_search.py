"""Exact top-k search by inner product over vector-approximation files.

Each component of a vector is quantised to one byte.  A scan of these cells gives
an upper and a lower bound of every score.  Exact vectors are then read in the order
of their upper bounds until the k-th best score is above all bounds that are left.

Queries and vectors are dealt into blocks of bounded size, and a task searches one
block of vectors for one block of queries; the best k of each block are merged.

Vectors that are null or empty or hold a null or a non-finite component take no part, nor do
queries and vectors of different length meet.  Ties go to the smaller id.  Rows with
equal ids are one id to a query: none of them answers its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

RESULT = "query_id long, vec_id long, score long"


class ApproximationFile:
    """One-byte cells of a block of whole-number vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.low = vectors.min(axis=0)
        self.width = np.maximum((vectors.max(axis=0) - self.low) / 255, 1e-9)
        self.cells = np.clip(np.rint((vectors - self.low) / self.width), 0, 255).astype(np.uint8)
        # how far any vector lies from the middle of its cell, by component
        self.slack = np.abs(self.middle(slice(None)) - vectors).max(axis=0)

    def middle(self, rows: slice) -> np.ndarray:
        return self.low + self.cells[rows] * self.width

    def bounds(self, queries: np.ndarray, step: int = 4096):
        """Blocks of estimated scores, with the largest error of each query's estimates."""
        error = np.abs(queries) @ self.slack
        error += 1e-9 * (np.abs(queries) @ np.abs(self.vectors).max(axis=0)) + 1e-9
        scores = np.concatenate([queries @ self.middle(slice(i, i + step)).T
                                 for i in range(0, len(self.vectors), step)], axis=1)
        return scores, error


def search_block(query_ids, queries, ids, vectors, k: int, read: int = 64):
    """The k best (query, vector, score) of a block for each query."""
    file, found = ApproximationFile(vectors), []
    exact = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1] < 2.0 ** 53
    for at in range(0, len(queries), 256):
        scores, errors = file.bounds(queries[at:at + 256])
        for query_id, query, score, error in zip(query_ids[at:at + 256], queries[at:at + 256], scores, errors):
            score[ids == query_id] = -np.inf
            # no vector below the k-th lower bound can be among the best k
            floor = np.partition(score, -k)[-k] - error if len(score) > k else -np.inf
            near = np.flatnonzero((score + error >= floor) & (score > -np.inf))
            near = near[np.argsort(-score[near], kind="stable")]
            best, best_ids = np.zeros(0, object if not exact else np.int64), np.zeros(0, np.int64)
            for start in range(0, len(near), read):
                if len(best) == k and best[-1] > score[near[start]] + error:
                    break
                rows = near[start:start + read]
                if exact:
                    values = np.rint(vectors[rows] @ query).astype(np.int64)
                else:
                    values = np.array([sum(int(a) * int(b) for a, b in zip(v, query)) for v in vectors[rows]], object)
                best, best_ids = np.concatenate([best, values]), np.concatenate([best_ids, ids[rows]])
                order = sorted(range(len(best)), key=lambda i: (-best[i], best_ids[i]))[:k] if not exact \
                    else np.lexsort((best_ids, -best))[:k]
                best, best_ids = best[order], best_ids[order]
            found.append((np.full(len(best), query_id), best_ids, best))
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, id_: str = "vec_id",
          vector: str = "embedding", query_block: int = 2048, vector_block: int = 16384) -> DataFrame:
    """Each query's ``k`` best of all other rows: query_id, rank from 1, vec_id, score.

    Components become floor(scale * x), so scores are whole numbers.  Rows without an id take
    no part.  Queries that share an id share one ranking, and never find each other.
    """
    whole = F.transform(F.col(f"`{vector}`"), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.col(f"`{id_}`").isNotNull() & (F.size(vector) > 0) & F.forall(F.col(f"`{vector}`"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(finite).withColumn("is_query", is_query)
            .select(F.col(f"`{id_}`").cast("long").alias("id"), whole.alias("v"), F.size(vector).alias("dim"), "is_query"))
    total, asked = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    slabs, groups = max(1, -(-total // vector_block)), max(1, -(-asked // query_block))
    block = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = rows.where("is_query").select("id", "v", "dim", block(groups, "q").alias("q")).withColumn("s", every(slabs))
    searched = rows.select("id", "v", "dim", block(slabs, "s").alias("s")).withColumn("q", every(groups))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            (query_ids, queries), (ids, inside) = (
                (t["id"].to_numpy(), t["v"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1))
                for t in (left, right))
            found = search_block(query_ids, queries, ids, inside, k)
        parts = [np.concatenate(x) for x in zip(*found)] or [[], [], []]
        return pa.table([pa.array(x, pa.int64()) for x in parts], ["query_id", "vec_id", "score"])

    best = (asking.groupBy("dim", "q", "s").cogroup(searched.groupBy("dim", "q", "s")).applyInArrow(search, RESULT))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
