"""Write and read web archives compressed with a shared Zstandard dictionary.

Records of one archive repeat the same headers and markup, which compressing
each alone cannot use.  A dictionary built from some of the records holds what
they share.  Each file leads with it in a skippable frame, so the file needs
nothing else to be read, and every record is a frame of its own, so it can be
read alone.  Payloads seen before become ``revisit`` records without content.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.blobs import read_blobs, write_blobs

DICTIONARY_FRAME = 0x184D2A5D
# An empty skippable frame, which readers pass over, ends each row that Spark writes.
END = "P*M\x18\x00\x00\x00\x00"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; ``refers_to`` makes it a revisit of that page's response.

    The stored HTTP header gives the payload's length for both kinds.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or f"urn:page:{page_id}")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame, samples: int = 500, size: int = 65_536, date: str = "2000-01-01T00:00:00Z") -> bytes:
    """A dictionary from the records of ``samples`` pages, chosen by the hash of their id.

    Of each record the first 16 kB count.  Where the pages are too few or too
    short to build one, the samples themselves serve, as raw content.
    """
    # Ids are chosen first: ordering whole rows would send the best of every task to the driver.
    filled = pages.where("html is not null")
    chosen = filled.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(samples)
    rows = (filled.join(chosen, "page_id", "left_semi").select("page_id", "url", F.substring("html", 1, 16_384).alias("html"))
            .orderBy("page_id").limit(samples).collect())
    records = [record(r.page_id, r.url, r.html.encode("utf-8", "replace"), None, date) for r in rows]
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-size:] or b"WARC/1.1\r\nWARC-Type: "


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the smallest id with the same payload, null for that page itself.

    Payloads below ``least_bytes`` are never revisits.  Null html counts as
    empty.  Rows that repeat an id and payload are all responses.  Payloads are
    the same when their SHA-256 is; the SHA-1 that archives carry can be forged.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload.cast("binary"), 256).alias("_digest"))
    first = (keyed.where(F.octet_length("html") >= least_bytes).groupBy("_digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    return keyed.join(first, "_digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))


def write_archive(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write a record per row of ``page_id, url, html``; each partition becomes one file."""
    dictionary = train_dictionary(pages, date=date)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        lead = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500).to_pylist()
                out = [compressor.compress(record(r["page_id"], r["url"], r["html"].encode("utf-8", "replace"),
                                                  r["refers_to"], date)) for r in rows]
                out[0], lead = lead + out[0], b""
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["blob"])

    write_blobs(find_revisits(pages, least_bytes).mapInArrow(compress, "blob binary"), path, END)


def read_file(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of one archive file."""
    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the file does not lead with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(content[8:8 + size])
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        memoryview(content)[8 + size:], read_across_frames=True)
    stream = io.BufferedReader(reader, 1 << 20)
    while version := stream.readline():
        if version != b"WARC/1.1\r\n":
            raise ValueError(f"not a record: {version[:20]!r}")
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, block


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload`` of every record.

    Responses are checked against their digest.  A revisit has no payload.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in read_file(content.as_py()):
                    rows.append(_row(fields, block))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema=_ROW)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=_ROW)

    return read_blobs(spark, path).mapInArrow(
        parse, "page_id long, url string, record_type string, refers_to long, payload_digest string, "
               "payload_bytes long, payload binary")


_ROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                  ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _page(urn: str) -> int:
    return int(urn.strip("<>").rpartition(":")[2])


def _row(fields: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest, revisit = fields["WARC-Payload-Digest"].partition(":")[2], fields["WARC-Type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": _page(fields["WARC-Refers-To"]) if revisit else None, "payload_digest": digest,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload": None if revisit else payload}
