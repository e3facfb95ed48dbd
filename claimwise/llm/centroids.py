"""k-means over integer vectors, with centroids ruled out by Ptolemy's inequality.

For two fixed pivots p and s, a vector x and a centroid c, the four distances obey
``d(x,c) * d(p,s) >= |d(c,p) * d(x,s) - d(c,s) * d(x,p)|``.  The distances of a vector
to the pivots never change, so they are computed once and stored beside it; every
iteration only needs those of the centroids.  The largest bound over all pivot pairs,
rounded down, rules out centroids that can't be nearest.  The others are compared by
their exact squared distance in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.vectors import column, matrix, shards
from claimwise.session import materialize

PIVOTS = 6
BLOCK_ROWS = 8_192


def _squared(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = rows - point
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([_squared(rows, p) for p in pivots], axis=1).astype(np.float64))


class PtolemaicAssigner:
    """Assigns vectors to their nearest centroid, given their distances to the pivots."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids = centroids
        self.to_pivots = pivot_distances(centroids, pivots)
        between = pivot_distances(pivots, pivots)
        self.pairs = [(i, j, between[i, j]) for i, j in combinations(range(len(pivots)), 2) if between[i, j] > 0]

    def lower_bounds(self, cached: np.ndarray) -> np.ndarray:
        """Squared distances that no vector-centroid pair falls below, rows by centroids."""
        bound = np.zeros((len(cached), len(self.centroids)))
        for i, j, apart in self.pairs:
            one, other = np.outer(cached[:, j], self.to_pivots[:, i]), np.outer(cached[:, i], self.to_pivots[:, j])
            # The products carry a relative error of a few units in the last place.
            np.maximum(bound, (np.abs(one - other) - 1e-14 * (one + other)) / apart, out=bound)
        return bound * bound * (1 - 1e-12)

    def nearest(self, rows: np.ndarray, cached: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Number of the nearest centroid, squared distance to it, and how many distances that took.

        Of equally near centroids the one with the smaller number is taken.
        """
        bounds = self.lower_bounds(cached)
        cluster = bounds.argmin(axis=1)
        apart = rows - self.centroids[cluster]
        distance, compared = np.einsum("ij,ij->i", apart, apart), len(rows)
        for number, centroid in enumerate(self.centroids):
            open_ = np.flatnonzero((bounds[:, number] <= distance) & (cluster != number))
            exact = _squared(rows[open_], centroid)
            nearer = (exact < distance[open_]) | ((exact == distance[open_]) & (number < cluster[open_]))
            cluster[open_[nearer]], distance[open_[nearer]] = number, exact[nearer]
            compared += len(open_)
        return cluster, distance, compared


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    for table in shards(batches, BLOCK_ROWS):
        cached = column(table, "to_pivots").flatten().to_numpy(zero_copy_only=False)
        yield table, matrix(column(table, "weights"), width), cached.reshape(len(table), -1)


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ``seed:id`` has the smallest SHA-256, in that order; null ids come last."""
    text = F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string"))
    picked = vectors.orderBy(F.sha2(text, 256).asc_nulls_last(), "weights").limit(k).select("weights").collect()
    return np.array([r["weights"] for r in picked], np.int64)


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every vector.

    ``vectors`` holds ``vec_id`` and ``weights``, integer vectors of one length
    without nulls.  Each round assigns every vector to its nearest centroid and moves
    each centroid to the floor of its vectors' mean; a centroid without vectors stays.
    Then the vectors are assigned once more.  ``distance`` is squared, the inertias sum
    it over the cluster and over all.

    Repeated ids and vectors are clustered row by row.  With fewer than ``k`` vectors
    each starts a centroid; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "weights")
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return vectors.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia",
                                  "'' AS centroid_sha256")
    width = centroids.shape[1]
    pivots = centroids[:PIVOTS].copy()

    def with_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            to_pivots = pivot_distances(matrix(batch.column(1), width), pivots)
            ends = np.arange(len(to_pivots) + 1, dtype=np.int32) * len(pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, to_pivots.ravel())],
                                             names=["vec_id", "weights", "to_pivots"])

    id_type = dict(vectors.dtypes)["vec_id"]
    points = materialize(vectors.mapInArrow(with_distances, f"vec_id {id_type}, weights array<bigint>, to_pivots array<double>"))

    for _ in range(rounds):
        centroids = _moved(points, centroids, pivots)

    assigner = PtolemaicAssigner(centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, rows, cached in _blocks(batches, width):
            number, distance, _ = assigner.nearest(rows, cached)
            yield pa.RecordBatch.from_arrays([column(table, "vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    assigned = materialize(points.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"))
    sums = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    facts = spark.createDataFrame(
        [(number, total, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest())
         for number, total in sorted(sums.items())],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each of at most k clusters.
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _moved(points: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: floors of the means of the vectors nearest to them."""
    assigner, (k, width) = PtolemaicAssigner(centroids, pivots), centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for _, rows, cached in _blocks(batches, width):
            number, _, _ = assigner.nearest(rows, cached)
            order = np.argsort(number, kind="stable")
            present, starts = np.unique(number[order], return_index=True)
            sums[present] += np.add.reduceat(rows[order], starts)
            counts += np.bincount(number, minlength=k)
        here = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(here, width)), pa.array(np.tile(np.arange(width), len(here))), pa.array(sums[here].ravel()),
             pa.array(np.repeat(counts[here], width))], names=["cluster", "place", "total", "n"])

    # A task sends one row for each cluster and component; their sums are k * width rows.
    parts = (points.mapInArrow(add_up, "cluster long, place long, total long, n long").groupBy("cluster", "place")
             .agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    moved = centroids.copy()
    for r in parts.collect():
        moved[r["cluster"], r["place"]] = r["total"] // r["n"]
    return moved
