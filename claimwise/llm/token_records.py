"""Token ids as length-delimited binary records with an offset index.

A record is

    length   uint64, bytes of data
    check    uint32, masked CRC-32 of the eight length bytes
    data     int64 document id, uint8 bytes per id (2 or 4), then the token ids
    check    uint32, masked CRC-32 of data
    newline

all little-endian.  A checksum of data that itself holds checksums is weak, so
stored ones are masked: rotated right by 15 bits and offset.  The index table
names the file, offset and length of every record, so a trainer can read them in
any order.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimwise.llm.blobs import read_blobs, write_blobs
from claimwise.session import materialize

END = "\n"
CACHED_WORDS = 450_000
SLICE_CHARS = 2_000_000
# str.split() breaks at these, the tokenizer does not.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"

_PARTS = re.compile(r"[^\W\d_]+|\d|[\W_]+")
_FULL_PATH = frozenset("'\N{SUPERSCRIPT ONE}\N{SUPERSCRIPT TWO}\N{SUPERSCRIPT THREE}\N{VULGAR FRACTION ONE QUARTER}"
                       "\N{VULGAR FRACTION ONE HALF}\N{VULGAR FRACTION THREE QUARTERS}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}")
_LATIN_END = "\N{LATIN SMALL LETTER TURNED A}"
# Byte-level vocabularies write bytes without a printable sign as letters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(256, 512)))

_encoders: dict[int, WordEncoder] = {}


class WordEncoder:
    """Encodes texts word by word and remembers the words, up to a bound.

    White space always ends a token, so a text's ids are those of its words in
    turn.  A worker process keeps the encoder between tasks.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.width = 2 if self.tokenizer.get_vocab_size() <= 65_536 else 4
        self.known: dict[str, bytes] = {}

    @classmethod
    def shared(cls, definition: str) -> WordEncoder:
        key = hash(definition)
        if key not in _encoders:
            _encoders[key] = cls(definition)
        return _encoders[key]

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [self._pack(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words.

        A word of Latin letters, digits and signs falls into the pre-tokens that
        ``_PARTS`` finds, which the merges alone encode; everything else takes the
        tokenizer's full path.
        """
        known, other = self.known, []
        for word in words:
            if max(word) >= _LATIN_END or not _FULL_PATH.isdisjoint(word):
                other.append(word)
                continue
            parts = _PARTS.findall(word)
            for part in parts:
                if part not in known:
                    spelled = part.lower().encode().decode("latin-1").translate(_BYTE_LETTERS)
                    known[part] = self._pack([t.id for t in self.tokenizer.model.tokenize(spelled)])
            if len(parts) > 1:
                known[word] = b"".join(map(known.__getitem__, parts))
        for at in range(0, len(other), 10_000):
            part = other[at:at + 10_000]
            known.update(zip(part, self._ids(part)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned integers of ``width`` bytes."""
        words = [None if any(c in t for c in _NOT_SPACE) else t.split() for t in texts]
        fresh = list(set().union(*filter(None, words)).difference(self.known))
        if len(self.known) + len(fresh) > CACHED_WORDS:
            self.known = {}
            fresh = list(set().union(*filter(None, words)))
        self._learn(fresh)
        get = self.known.__getitem__
        return [self._ids([t])[0] if w is None else b"".join(map(get, w)) for t, w in zip(texts, words)]


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))))


def frames(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and data of every record of a file; a damaged record is an error."""
    at = 0
    while at < len(content):
        (length,), (check,) = struct.unpack_from("<Q", content, at), struct.unpack_from("<I", content, at + 8)
        data = content[at + 12:at + 12 + length]
        if check != masked_crc(content[at:at + 8]) or len(data) != length \
                or struct.unpack_from("<I", content, at + 12 + length)[0] != masked_crc(data):
            raise ValueError(f"damaged record at byte {at}")
        yield at, data
        at += length + 16 + len(END)


def write_records(docs: DataFrame, path: str, definition: str, end_id: int = 1, records_per_file: int = 50_000) -> None:
    """Encode every whole text and write the records in ascending ``doc_id`` order.

    ``definition`` is the tokenizer's JSON text.  Null texts count as empty; every
    document ends with ``end_id``.  Files cover successive ranges of ids.
    As a file is read back as one value, it holds ``records_per_file`` records at most.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(vocabulary.value)
        ending = end_id.to_bytes(encoder.width, "little")
        for batch in batches:
            ids, texts, held = [], [], 0
            for i in range(batch.num_rows):
                ids.append(batch.column(0)[i].as_py())
                texts.append(batch.column(1)[i].as_py() or "")
                held += len(texts[-1])
                if held >= SLICE_CHARS or i == batch.num_rows - 1:
                    data = [struct.pack("<qB", d, encoder.width) + e + ending for d, e in zip(ids, encoder.encode(texts))]
                    yield pa.RecordBatch.from_arrays([pa.array(map(frame, data), pa.binary())], names=["blob"])
                    ids, texts, held = [], [], 0

    # Texts are put in order first: finding the ranges reads the rows twice, and
    # encoding them twice would cost far more.
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_blobs(ordered.mapInArrow(encode, "blob binary"), path, END, records_per_file)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, offset, length, doc_id, ids, before`` of every record.

    ``ids`` is the binary of unsigned 32-bit ids; ``before`` counts the ids that
    precede the record in its file.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                rows, before = [], 0
                for offset, data in frames(content.as_py()):
                    doc_id, width = struct.unpack_from("<qB", data)
                    ids = np.frombuffer(data, f"<u{width}", offset=9).astype("<u4")
                    rows.append((offset, len(data), doc_id, ids.tobytes(), before))
                    before += len(ids)
                    if len(rows) == 2_000:
                        yield _records(file.as_py(), rows)
                        rows = []
                if rows:
                    yield _records(file.as_py(), rows)

    return read_blobs(spark, path).mapInArrow(
        parse, "file string, offset long, length long, doc_id long, ids binary, before long")


def _records(file: str, rows: list[tuple]) -> pa.RecordBatch:
    offset, length, doc_id, ids, before = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array([file] * len(rows)), pa.array(offset, pa.int64()), pa.array(length, pa.int64()),
         pa.array(doc_id, pa.int64()), pa.array(ids, pa.binary()), pa.array(before, pa.int64())],
        names=["file", "offset", "length", "doc_id", "ids", "before"])


def write_index(spark: SparkSession, path: str) -> DataFrame:
    """Write the offset index of the records in ``path`` to ``path`` + ``.index`` and return it.

    Besides file, offset and length it has each record's number of ids, their
    CRC-32 and ``start``, the number of ids before it in the whole data set.
    """
    found = materialize(read_records(spark, path).select(
        "file", "offset", "length", "doc_id", "before", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")))
    # One row per file.  Files cover ranges of ids; their names don't sort in that order beyond 99,999.
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first"))
    ahead = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    (found.join(starts, "file")
     .select("doc_id", "file", "offset", "length", (F.col("ahead") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
     .write.parquet(f"{path}.index"))
    return spark.read.parquet(f"{path}.index")
