"""Hard negatives: rows of another label that score nearly as high as a positive.

The rows are searched in shards with Fagin's threshold algorithm.  A shard keeps
one list of its rows per dimension, sorted by component.  An anchor reads every
list from the end that its own component's sign makes best, and scores each row
that it meets for the first time.  What the lists hold at the current depth bounds
the score of every row not met yet.  The search ends once that threshold falls
strictly below the k-th best score of each window of wanted scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.vectors import answer_in_blocks, column, matrix, shards
from claimwise.session import materialize

FIRST_DEPTH = 16
ANY_SCORE = (-2**62, 2**62)


class SortedLists:
    """Rows with one list per dimension, in ascending order of the component."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        self.ids, self.weights = ids, weights
        self.order = np.argsort(weights, axis=0, kind="stable").astype(np.int32)

    def best(self, anchor: np.ndarray, windows: list[tuple[int, int]], k: int,
             allowed: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window ``(low, high)`` of scores, the rows and scores of its ``k`` best allowed rows.

        Higher scores come first, equal ones by smaller id.
        """
        size = len(self.ids)
        terms = np.flatnonzero(anchor) if anchor.any() else np.arange(min(1, len(anchor)))
        weight, rising = anchor[terms], anchor[terms] < 0
        met, rows, scores = np.zeros(size, bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, upto = 0, min(size, FIRST_DEPTH)
        while depth < size:
            places = np.arange(depth, upto)[:, None]
            read = self.order[np.where(rising, places, size - 1 - places), terms]
            new = np.unique(read[~met[read]])
            met[new] = True
            new = new[allowed[new]]
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.weights[new] @ anchor])
            threshold = int(self.weights[read[-1], terms] @ weight)
            least = [_kth_score(scores, low, high, k) for low, high in windows]
            if all(threshold < score for score in least):
                break
            # Rows below every window's k-th score can't come back.
            stay = np.zeros(len(rows), bool)
            for (_, high), score in zip(windows, least):
                stay |= (scores >= score) & (scores <= high)
            rows, scores = rows[stay], scores[stay]
            depth, upto = upto, min(size, 2 * upto)
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            first = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))[:k]]
            found.append((rows[first], scores[first]))
        return found


def _kth_score(scores: np.ndarray, low: int, high: int, k: int) -> int:
    """The ``k``-th best score within the window; its lower end while there are fewer."""
    inside = scores[(scores >= low) & (scores <= high)]
    return int(np.partition(inside, len(inside) - k)[len(inside) - k]) if len(inside) >= k else low


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80,
         high: int = 100) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables hold ``vec_id, label, weights`` (integer vectors).  An anchor's
    positives are the ``positives`` best other rows of its label.  For each, the
    ``negatives`` best rows of other labels that score from ``low`` to ``high``
    percent of the positive's score are returned, ranked from 1.  The score is the
    inner product; equal scores go to the smaller id.

    Rows with a null id, label or vector take no part.  Rows that share an id count
    as one another's copy: none answers an anchor of that id, and of several anchors
    the one with the largest label and vector is taken.  Vectors of unlike length
    compare as if padded with zeros.  A positive without negatives, an anchor without
    positives and empty tables give no rows.
    """
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("weights").isNotNull()
    rows = rows.where(whole).select(F.col("vec_id").cast("long"), "label", "weights")
    anchors = (anchors.where(whole).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max(F.struct("label", "weights")).alias("a"))
               .select("vec_id", "a.label", "a.weights"))
    width = rows.agg(F.max(F.size("weights")).alias("w")).first()["w"] or 1

    def answer(asked: pa.Table) -> DataFrame:
        near = materialize(_ranked(_find_positives(rows, asked, width, positives), ["anchor_id"], positives).select(
            "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
        wanted = near.groupBy("anchor_id").agg(F.sort_array(F.collect_set("positive_score")).alias("s"))
        scores = {r["anchor_id"]: r["s"] for r in wanted.toLocalIterator()}  # at most ``positives`` an anchor of this block
        far = _ranked(_find_negatives(rows, asked, scores, width, negatives, low, high),
                      ["anchor_id", "positive_score"], negatives)
        return near.join(far, ["anchor_id", "positive_score"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))

    return answer_in_blocks(anchors, "vec_id", answer)


def _ranked(found: DataFrame, group: list[str], k: int) -> DataFrame:
    """The best ``k`` of what the shards found; Spark keeps only ``k`` a task before it shuffles."""
    best = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _parts(asked: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (column(asked, "vec_id").to_numpy(zero_copy_only=False), column(asked, "label").to_numpy(zero_copy_only=False),
            matrix(column(asked, "weights"), width))


def _batch(hits: list[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    if hits:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*hits)], names=names)


def _find_positives(rows: DataFrame, asked: pa.Table, width: int, k: int) -> DataFrame:
    """Each shard's best rows of every anchor's own label; lists are kept per label."""
    anchor_ids, anchor_labels, anchors = _parts(asked, width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            ids, labels, weights = _parts(shard, width)
            hits = []
            for label in np.intersect1d(labels, anchor_labels):
                same = labels == label
                lists = SortedLists(ids[same], weights[same])
                for a in np.flatnonzero(anchor_labels == label):
                    (found, scores), = lists.best(anchors[a], [ANY_SCORE], k, lists.ids != anchor_ids[a])
                    hits.append((np.full(len(found), anchor_ids[a]), lists.ids[found], scores))
            yield from _batch(hits, ["anchor_id", "vec_id", "score"])

    return rows.mapInArrow(search, "anchor_id long, vec_id long, score long")


def _find_negatives(rows: DataFrame, asked: pa.Table, wanted: dict[int, list[int]], width: int, k: int, low: int,
                    high: int) -> DataFrame:
    """Each shard's best rows of other labels for every score of a positive."""
    anchor_ids, anchor_labels, anchors = _parts(asked, width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            ids, labels, weights = _parts(shard, width)
            lists, hits = SortedLists(ids, weights), []
            for anchor_id, label, anchor in zip(anchor_ids, anchor_labels, anchors):
                windows = {p: (-(-low * p // 100), high * p // 100) for p in wanted.get(int(anchor_id), [])}
                windows = {p: w for p, w in windows.items() if w[0] <= w[1]}
                if windows:
                    best = lists.best(anchor, list(windows.values()), k, (labels != label) & (ids != anchor_id))
                    hits += [(np.full(len(found), anchor_id), np.full(len(found), positive), ids[found], scores)
                             for positive, (found, scores) in zip(windows, best)]
            yield from _batch(hits, ["anchor_id", "positive_score", "vec_id", "score"])

    return rows.mapInArrow(search, "anchor_id long, positive_score long, vec_id long, score long")
