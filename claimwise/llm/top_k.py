"""Exact top-k search by inner product, with MaxScore pruning.

Vectors are read as weighted terms: dimension d is a term, a row's component its
weight.  Each shard keeps the postings and the range of weights per term.  For a
query, a term's largest possible contribution is its bound.  Terms with large
bounds are essential: their postings are traversed in full.  The others are
probed only for rows that could still beat the k-th best score, and the best of
every shard are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.vectors import answer_in_blocks, column, matrix, shards, whole_components

LEADING_TERMS = 8


class Shard:
    """Postings of a block of rows: one array of weights per term."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.postings = np.ascontiguousarray(weights[order].T)
        self.low, self.high = self.postings.min(axis=1), self.postings.max(axis=1)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows but the query's own, ties to the smaller id."""
        most, least = np.maximum(query * self.low, query * self.high), np.minimum(query * self.low, query * self.high)
        terms = np.argsort(least - most, kind="stable")  # those that tell rows apart best come first
        rest = np.append(np.cumsum(most[terms][::-1])[::-1], 0)  # the most that terms from i on can add
        rows = np.flatnonzero(self.ids != query_id)
        done = min(LEADING_TERMS, len(terms))
        partial = query[terms[:done]] @ self.postings[terms[:done]]
        if len(rows) > k:
            # The rows that lead after a few terms set the score to beat.
            lead = rows[np.argpartition(-partial[rows], k - 1)[:k]]
            to_beat = (query @ self.postings[:, lead]).min()
            # Terms from here on can't lift a row that scores least in all before them.
            reach = np.append(0, np.cumsum(least[terms])) + rest
            essential = max(done, int(np.argmax(reach < to_beat)) if (reach < to_beat).any() else len(terms))
            partial += query[terms[done:essential]] @ self.postings[terms[done:essential]]
            done = essential
            while done < len(terms):
                rows = rows[partial[rows] + rest[done] >= to_beat]
                upto = min(len(terms), done + 8)
                partial[rows] += query[terms[done:upto]] @ self.postings[np.ix_(terms[done:upto], rows)]
                done = upto
            rows = rows[partial[rows] >= to_beat]
        else:
            partial = query @ self.postings
        best = rows[np.lexsort((self.ids[rows], -partial[rows]))[:k]]
        return self.ids[best], partial[best]


def quantise(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, weights``: each component as ``floor(scale * x)``.

    Vectors that are null, or hold a null, infinite or NaN component, are left out.
    """
    whole = whole_components("embedding", scale)
    return vectors.select(F.col("vec_id").cast("long"), whole.alias("weights")).where(F.col("weights").isNotNull())


def search(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` best rows, all if fewer.

    Both tables hold ``vec_id, weights``.  A row never answers a query of its own
    id; equal scores go to the smaller id.  Vectors of unlike length compare as
    if padded with zeros.  Of queries that share an id, the one with the largest
    weights is asked; rows without an id take no part.  Queries travel to the shards
    in blocks, and each block is answered before the next is fetched.
    """
    rows = rows.where(F.col("vec_id").isNotNull()).select("vec_id", "weights")
    queries = queries.where(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.max("weights").alias("weights"))
    width = rows.agg(F.max(F.size("weights")).alias("w")).first()["w"] or 1
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def answer(asked: pa.Table) -> DataFrame:
        return (_search_block(rows, asked, width, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    return answer_in_blocks(queries, "vec_id", answer)


def _search_block(rows: DataFrame, asked: pa.Table, width: int, k: int) -> DataFrame:
    ids, queries = column(asked, "vec_id").to_numpy(zero_copy_only=False), matrix(column(asked, "weights"), width)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in shards(batches):
            shard = Shard(column(table, "vec_id").to_numpy(), matrix(column(table, "weights"), width))
            hits = [shard.search(i, q, k) for i, q in zip(ids, queries)]
            if hits:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, [len(h[0]) for h in hits])), pa.array(np.concatenate([h[0] for h in hits])),
                     pa.array(np.concatenate([h[1] for h in hits]))], names=["query_id", "vec_id", "score"])

    return rows.mapInArrow(answer, "query_id long, vec_id long, score long")
