"""Byte-level byte-pair encoding and decoding.

Texts are split into words by the vocabulary's pattern, in Spark.  Each distinct
word of a batch is encoded once: starting from single bytes, ranked merges fold
neighbouring pieces together, lowest rank first, until none applies.  Decoding
concatenates the pieces' bytes.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The vocabulary's split pattern.  Java's \s knows ASCII only, so the other white
# space of Unicode is listed.
_SPACE = r"\s\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _SPACE + r"\p{L}\p{N}]+"
           r"|[" + _SPACE + r"]+(?![^" + _SPACE + r"])|[" + _SPACE + r"]+")
CACHED_WORDS = 300_000

_encoders: dict[int, RankEncoder] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """The merge ranks of a vocabulary file: a base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


class RankEncoder:
    """Encodes words by ranked merges and remembers them, up to a bound."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known: dict[str, bytes] = {}

    @classmethod
    def shared(cls, key: int, ranks: dict[bytes, int]) -> RankEncoder:
        """The worker process's encoder for the vocabulary ``key``, kept between tasks."""
        if key not in _encoders:
            _encoders[key] = cls(ranks)
        return _encoders[key]

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: of all neighbouring pairs the lowest-ranked merges first, leftmost on ties.

        A heap holds the pairs, so long runs take n log n steps.
        """
        ranks = self.ranks
        if word in ranks:
            return [ranks[word]]
        n = len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # piece starts; n ends the word
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = after[start]
            if middle < 0 or middle >= n or after[middle] != end:
                continue  # one of the two pieces has changed since
            after[start], after[middle] = end, -1
            if end < n:
                before[end] = start
                if (rank := ranks.get(word[start:after[end]])) is not None:
                    heapq.heappush(heap, (rank, start, after[end]))
            left = before[start]
            if left >= 0 and (rank := ranks.get(word[left:end])) is not None:
                heapq.heappush(heap, (rank, left, end))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[word[at:after[at]]])
            at = after[at]
        return ids

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word as 32-bit integers, packed to keep the memory small."""
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        out = []
        for word in words:
            ids = self.known.get(word)
            if ids is None:
                ids = self.known[word] = array("i", self.merge(word.encode("utf-8", "replace"))).tobytes()
            out.append(ids)
        return out


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) for every row of ``docs``, from its whole text.

    Null and empty texts have no ids.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    key = hash(frozenset(ranks.items()))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = RankEncoder.shared(key, vocabulary.value)
        for batch in batches:
            words = batch.column(1)
            distinct = words.flatten().dictionary_encode()
            encoded = encoder.encode(distinct.dictionary.to_pylist())
            ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
            taken = pc.take(ids, distinct.indices)
            # Word boundaries of each document become boundaries of its ids.
            ends = taken.offsets.to_numpy()[words.offsets.to_numpy() - words.offsets[0].as_py()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), taken.flatten())],
                names=["doc_id", "ids"])

    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(pattern), F.lit(0))
    return docs.select(F.col("doc_id").cast("long"), words).mapInArrow(merge, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that ``ids`` stand for."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def join(ids):
        pieces = np.empty(max(vocabulary.value.values(), default=0) + 1, object)
        for piece, rank in vocabulary.value.items():
            pieces[rank] = piece
        return ids.map(lambda x: b"" if x is None else b"".join(pieces[x].tolist()))

    return encoded.withColumn("decoded", join("ids"))
