"""Join documents whose word 5-grams overlap, by a tree over count vectors.

A document's shingles are hashed into groups, and the number per group is a point
in space.  Two documents share at most the sum of the smaller coordinates, so
most pairs are ruled out without their shingles.  Points are packed into tree
nodes that keep the largest coordinates below them, which rules out whole nodes.

1. Texts become shingle sets; equal sets join at once and go on as one.
2. Documents meet where a pair of minimum hashes agrees.  A pair at the
   threshold of 0.75 misses all 16 meetings about twice in a million.
3. Within a meeting the tree finds the pairs whose bound allows a link.
4. All pairs within the clusters so found are verified on the full sets, and
   every document's links are counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.graph import components
from claimwise.llm.rows import numbered
from claimwise.session import materialize

SHINGLE_WORDS = 5
GROUPS = 64       # coordinates of a point
MEETINGS = 16     # each on a pair of minimum hashes
LEAF = 32         # points in a tree node
CHUNK = 1_024     # rows of a group that one task compares with as many others
CACHED_WORDS = 500_000

_rng = np.random.default_rng(11)
_MIX = _rng.integers(1, 2 ** 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_PERMUTE = _rng.integers(1, 2 ** 63, 2 * MEETINGS, np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: dict[bytes, int] | None = None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word 5-grams of a whole text.

    A-Z count as lower case and ASCII white space divides words.  Fewer than
    five words make one shingle, none make the empty set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = _WordHashes() if hashes is None else hashes
    w = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(w))
    h = np.full(len(w) - size + 1, size, np.uint64)
    for i in range(size):
        h += w[i:len(w) - size + 1 + i] * _MIX[i]
        h ^= h >> np.uint64(31)
    return np.unique(h * _MIX[0])


def count_vector(shingles: np.ndarray) -> np.ndarray:
    return np.bincount((shingles >> np.uint64(58)).astype(np.int64), minlength=GROUPS)


def may_link(overlap, size_a, size_b, percent: int):
    """Whether sets of these sizes with this overlap reach ``percent`` Jaccard similarity."""
    return (100 + percent) * overlap >= percent * (size_a + size_b)


def _meeting_keys(shingles: np.ndarray) -> list[int]:
    low = np.array([(shingles * p).min() for p in _PERMUTE])
    keys = (low[0::2] ^ (low[1::2] * _MIX[1])) * _MIX[2] + np.arange(MEETINGS, dtype=np.uint64)
    return keys.view(np.int64).tolist()


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, print, keys, counts`` for every row of ``docs``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sizes, prints, keys, counts = [], [], [], []
            for text in batch.column(1):
                s = shingle_set(text.as_py(), hashes)
                sizes.append(len(s))
                prints.append(xxhash.xxh3_128_digest(s.tobytes()))
                keys.append(_meeting_keys(s) if len(s) else [])
                counts.append(count_vector(s).astype("<u4").tobytes())
                if len(hashes) > CACHED_WORDS:
                    hashes.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(counts, pa.binary())],
                names=["doc_id", "n_shingles", "print", "keys", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, print binary, keys array<long>, counts binary")


class Clusters:
    """Disjoint sets of the numbers below ``n``."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)

    def roots(self) -> np.ndarray:
        while (up := self.parent[self.parent] != self.parent).any():
            self.parent[up] = self.parent[self.parent[up]]
        return self.parent


def tree_join(points: np.ndarray, sizes: np.ndarray, percent: int) -> Clusters:
    """Cluster the points whose overlap bound allows a link.

    Points are packed into nodes by size.  Two nodes are opened only if the sum
    of the smaller of their largest coordinates allows a link, and only while
    their points lie in different clusters.
    """
    n = len(points)
    clusters = Clusters(n)
    order = np.lexsort((points.argmax(axis=1), sizes))
    leaves = [order[i:i + LEAF] for i in range(0, n, LEAF)]
    tops = np.array([points[leaf].max(axis=0) for leaf in leaves])
    least = np.array([sizes[leaf].min() for leaf in leaves])
    for a, leaf in enumerate(leaves):
        bound = np.minimum(tops[a], tops[a:]).sum(axis=1)
        for b in a + np.flatnonzero(may_link(bound, least[a], least[a:], percent)):
            other = leaves[b]
            roots = clusters.roots()
            if (roots[leaf] == roots[leaf[0]]).all() and (roots[other] == roots[leaf[0]]).all():
                continue
            overlap = np.minimum(points[leaf][:, None], points[other][None]).sum(axis=2)
            allowed = may_link(overlap, sizes[leaf][:, None], sizes[other][None], percent)
            allowed &= roots[leaf][:, None] != roots[other][None]
            x, y = np.nonzero(allowed)
            for k in np.argsort(-overlap[x, y] / (sizes[leaf[x]] + sizes[other[y]]), kind="stable"):
                i, j = leaf[x[k]], other[y[k]]
                clusters.join(i, j)
    return clusters


def count_links(sets: list[np.ndarray], copies: np.ndarray, sides: np.ndarray, percent: int) -> tuple[np.ndarray, Clusters]:
    """For each of the non-empty ``sets`` the ``copies`` of all sets it links with, and the clusters of links.

    Every pair whose sizes allow a link is verified.  Pairs on the same side,
    other than side 0, are left to another group.
    """
    n, clusters = len(sets), Clusters(len(sets))
    found = np.zeros(n, np.int64)
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[k]) for k in order])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    names, codes = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    held = np.zeros(len(names), np.int32)
    ends = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    for k, end in enumerate(ends):
        if end <= k + 1:
            continue
        own, i = codes[starts[k]:starts[k + 1]], order[k]
        held[own] = 1
        shared = np.add.reduceat(held[codes[starts[k + 1]:starts[end]]], starts[k + 1:end] - starts[k + 1])
        held[own] = 0
        others = order[k + 1:end][may_link(shared, sizes[k], sizes[k + 1:end], percent)]
        others = others[(sides[i] == 0) | (sides[others] != sides[i])]
        if len(others):
            found[i] += copies[others].sum()
            found[others] += copies[i]
            for root in np.unique(clusters.roots()[others]):
                clusters.join(i, root)
    return found, clusters


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The runs of equal ``group`` in sorted batches, leaving out single rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch.column("group").to_numpy(zero_copy_only=False)
        if not len(key):
            continue
        cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[0].column("group")[0].as_py() != key[start]:
                if sum(h.num_rows for h in held) > 1:
                    yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if sum(h.num_rows for h in held) > 1:
        yield pa.Table.from_batches(held)


def _cluster_groups(rows: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that span the clusters of count vectors within each ``group`` of rows ``doc_id, data``."""
    def cluster(group: pa.Table) -> list[np.ndarray]:
        ids = group.column("doc_id").to_numpy()
        points = np.array([np.frombuffer(d.as_py(), np.uint32) for d in group.column("data")], np.int64)
        roots = tree_join(points, points.sum(axis=1), percent).roots()
        linked = roots != np.arange(len(ids))
        return [ids[linked], ids[roots[linked]]]

    return _per_group(rows.select("group", "doc_id", "data"), cluster, ["a", "b"])


def _verify_groups(rows: DataFrame, percent: int) -> DataFrame:
    """``a, b, n`` for each document ``a`` with links in a ``group`` of rows ``doc_id, side, copies, data``.

    ``n`` counts its links there, and the links ``a, b`` span the clusters.
    """
    def verify(group: pa.Table) -> list[np.ndarray]:
        ids, side, copies = (group.column(c).to_numpy() for c in ("doc_id", "side", "copies"))
        sets = [np.frombuffer(d.as_py(), np.uint64) for d in group.column("data")]
        found, clusters = count_links(sets, copies, side, percent)
        linked = found > 0
        return [ids[linked], ids[clusters.roots()[linked]], found[linked]]

    return _per_group(rows.select("group", "doc_id", "side", "copies", "data"), verify, ["a", "b", "n"])


def _per_group(rows: DataFrame, work: Callable[[pa.Table], list[np.ndarray]], names: list[str]) -> DataFrame:
    """The columns of whole numbers that ``work`` makes of each ``group`` of more than one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[list[np.ndarray]] = []
        for group in _groups(batches):
            made.append(work(group))
            if len(made) >= 5_000:
                yield _joined(made, names)
                made = []
        yield _joined(made, names)

    return (rows.repartition("group").sortWithinPartitions("group")
            .mapInArrow(run, ", ".join(f"{name} long" for name in names)))


def _joined(made: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*made)] if made else [np.zeros(0, np.int64) for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _split_groups(members: DataFrame, key: str) -> DataFrame:
    """``doc_id, group, side`` so that all members of a key meet, in tasks of bounded size.

    A key with more than ``CHUNK`` members is cut into parts, and a group is made
    for every part (side 0) and every pair of parts (sides 1 and 2).  Two members
    meet once on side 0 or on different sides.  Keys with one member are left out.
    """
    counts = members.groupBy(key).agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    partners = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    return (members.join(counts, key).select("doc_id", F.col(key).alias("_key"), own.alias("_own"), F.explode(partners).alias("_other"))
            .select("doc_id", F.xxhash64("_key", F.least("_own", "_other"), F.greatest("_own", "_other")).alias("group"),
                    F.when(F.col("_own") == F.col("_other"), 0).when(F.col("_own") < F.col("_other"), 1).otherwise(2).alias("side")))


def link_documents(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every row of ``docs``.

    Documents link when their shingle sets have at least ``percent`` Jaccard
    similarity; the component is the smallest id reachable by links, and
    ``n_links`` counts the other documents linked directly.  Texts without words
    link with nothing.  Rows that repeat an id each get a row.
    """
    found = materialize(sketches(docs))
    firsts = found.where("n_shingles > 0").groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    distinct = found.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    meetings = _split_groups(distinct.select("doc_id", F.explode("keys").alias("key")), "key")
    bounded = meetings.join(distinct.select("doc_id", F.col("counts").alias("data")), "doc_id")
    candidates = components(_cluster_groups(bounded, percent))

    suspects = materialize(_split_groups(candidates.withColumnRenamed("node", "doc_id"), "component"))
    texts = docs.join(suspects.select("doc_id").distinct(), "doc_id", "left_semi")
    copies = firsts.select(F.col("first").alias("doc_id"), "copies")
    sets = _shingle_sets(texts).join(copies, "doc_id").dropDuplicates(["doc_id"])
    links = materialize(_verify_groups(suspects.join(sets, "doc_id"), percent))
    linked = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    verified = components(links).join(linked, "node")

    joined = found.select("doc_id", "n_shingles", "print").join(firsts, "print", "left")
    worded = F.col("n_shingles") > 0
    first = F.when(worded, F.col("first")).otherwise(F.col("doc_id"))
    n_links = F.when(worded, F.col("copies") - 1 + F.coalesce("n", F.lit(0))).otherwise(0)
    return (joined.select("doc_id", "n_shingles", "copies", first.alias("first"))
            .join(verified, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"), n_links.alias("n_links")))


def _shingle_sets(docs: DataFrame) -> DataFrame:
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingle_set(t.as_py(), hashes).tobytes() for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], names=["doc_id", "data"])
                if len(hashes) > CACHED_WORDS:
                    hashes.clear()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(shingle, "doc_id long, data binary")


def keep_one(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one row of each component, the one with its smallest id; columns unchanged.

    Rows are judged one by one, by their own text: ids may repeat or be null.
    """
    rows, names = numbered(docs)
    groups = link_documents(rows.select(F.col("row").alias("doc_id"), "text"), percent).select(
        F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    stay = (groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(F.min(order).alias("first"))
            .select("first.row"))
    return rows.join(stay, "row", "left_semi").select(*names).toDF(*docs.columns)
