"""Exact deduplication through an extendible-hash index of texts.

Built from DataFrame operations only.  Rows are hashed to 64 bits; a directory
over the leading bits of the hash doubles until no bucket holds more entries
than fit, and tasks own ranges of buckets.  Texts that share a hash are chained
under it and told apart by comparing their bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.session import materialize

SLOT_BITS = 16  # the directory never doubles beyond this many bits


def _hashed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("hash"))


def text_entries(docs: DataFrame) -> DataFrame:
    """One entry per distinct text: ``hash, text_sha256, keep_id, group_size``.

    Grouping by hash and text compares whole texts, so a collision of hashes
    only lengthens a chain.  Copies are counted before the shuffle, so a text
    held by a third of all rows sends one row per task.
    """
    return (_hashed(docs).groupBy("hash", "text")
            .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))


def bucket_directory(entries: DataFrame, capacity: int) -> DataFrame:
    """The directory: ``slot, depth, bucket`` for each used slot of the hash space.

    A bucket of depth d holds the hashes that share their first d bits.  It is
    split, doubling the directory where needed, while it has more than
    ``capacity`` entries.  At most 2 ** SLOT_BITS slots exist, whatever the input.
    """
    slots = entries.groupBy(_slot().alias("slot")).agg(F.count("*").alias("n"))
    depths = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(SLOT_BITS))).alias("depth"))
    prefixed = depths.withColumn("prefix", F.expr(f"shiftright(slot, {SLOT_BITS} - depth)"))
    fits = (prefixed.groupBy("depth", "prefix").agg(F.sum("n").alias("n"), F.collect_list("slot").alias("slots"))
            .where((F.col("n") <= capacity) | (F.col("depth") == SLOT_BITS)))
    return (fits.select("depth", "prefix", F.explode("slots").alias("slot"))
            .groupBy("slot").agg(F.min(F.struct("depth", "prefix")).alias("b"))
            .select("slot", "b.depth", F.expr(f"shiftleft(b.prefix, {SLOT_BITS} - b.depth)").alias("bucket")))


def _slot():
    return F.shiftrightunsigned("hash", 64 - SLOT_BITS).cast("int")


def build_index(docs: DataFrame, capacity: int = 1_000_000) -> DataFrame:
    """Write the index to the shared folder and read it back.

    Its files are ranges of buckets, sorted by hash, so a later lookup of a few
    hashes skips most of them.
    """
    entries = materialize(text_entries(docs))
    directory = bucket_directory(entries, capacity)
    owned = entries.withColumn("slot", _slot()).join(directory, "slot").drop("slot", "depth")
    return materialize(owned.repartitionByRange("bucket", "hash").sortWithinPartitions("bucket", "hash"))


def mark_copies(docs: DataFrame, capacity: int = 1_000_000) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when identical; a null text counts as empty.  Of equal texts
    the row with the largest ``doc_id`` stays.  Rows that repeat an id and text
    get the same answer.  Other columns of ``docs`` are ignored.
    """
    index = build_index(docs, capacity).select("hash", "text_sha256", "keep_id", "group_size")
    rows = _hashed(docs).select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
    return rows.join(index, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row keeps; columns unchanged.

    Ids may repeat or be null: a row goes by its id and text together.
    """
    dropped = mark_copies(docs).where("not kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_text")).distinct()
    same_text = F.sha2(F.coalesce(docs["text"], F.lit("")), 256) == dropped["_text"]
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["_id"]) & same_text, "left_anti")
