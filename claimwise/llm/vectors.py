"""Integer vectors: from table columns to numpy matrices, and queries in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.session import run_dir

SHARD_ROWS = 65_536
QUERY_BLOCK = 8_192
#: Components up to this size leave room for exact 64-bit sums of their products.
LARGEST = 2**24


def whole_components(column: str, scale: int = 256) -> Column:
    """Each component as ``floor(scale * x)``; null for vectors that are null or hold a null, infinite or NaN component.

    A component beyond ``LARGEST`` after scaling is an error: scores would not be exact.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(column, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    small = F.forall(column, lambda x: F.abs(x.cast("double")) * scale < LARGEST)
    return F.when(finite, F.when(small, scaled).otherwise(
        F.raise_error(F.lit(f"a vector holds a component beyond {LARGEST} / {scale}")).cast("array<bigint>")))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column without nulls as integers, shorter ones padded with zeros."""
    out = np.zeros((len(column), width), np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(column.offsets.to_numpy())
    row = np.repeat(np.arange(len(column)), lengths)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out


def shards(batches: Iterator[pa.RecordBatch], rows: int = SHARD_ROWS) -> Iterator[pa.Table]:
    """The batches of a task joined into tables of about ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held += [batch] if batch.num_rows else []
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def column(table: pa.Table, name: str) -> pa.Array:
    """A column of a table as one array."""
    chunks = table.column(name).combine_chunks()
    return chunks if isinstance(chunks, pa.Array) else pa.concat_arrays(chunks.chunks or [pa.array([], chunks.type)])


def answer_in_blocks(queries: DataFrame, key: str, answer: Callable[[pa.Table], DataFrame]) -> DataFrame:
    """All answers to ``queries``, asked in blocks of about ``QUERY_BLOCK``.

    Only one block is in the driver's memory at a time: its answer is written
    to the shared folder before the next block is fetched.
    """
    spark = queries.sparkSession
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    path = run_dir(spark, "answers")
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == block).toArrow()
        answer(asked).write.parquet(f"{path}/block={block}")
    return spark.read.parquet(path).drop("block")
