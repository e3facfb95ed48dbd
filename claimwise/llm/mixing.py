"""Mix sources to target weights by systematic sampling.

Each document expects ``target / source size`` copies.  Laid end to end within
the source, the expected copies form a line; from one random offset on, a copy
is emitted at every integer boundary that a document crosses.  Documents are
laid out by size, so every stretch of the line holds documents of like size and
the words taken come close to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.rows import numbered
from claimwise.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS = 256  # each size class of a source is cut into so many blocks


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                   max_repeats: float = 3.0) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the total size by them.  No target exceeds ``max_repeats`` times its
    source; what is cut off is shared out again by weight.  That ends where
    every uncapped source has the same target per weight: with sources sorted by
    the level at which they fill up, one pass of running sums finds it.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    capped = totals.select("source", "source_size", weight.alias("weight"),
                           (F.col("source_size") * max_repeats).alias("cap"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("source_size").over(everything)
    level = ((total - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = capped.select("*", level.alias("level")).withColumn("full", F.col("cap") / F.col("weight") <= F.col("level"))
    # The level where the first source does not fill up holds for all after it.
    shared = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.least("cap", F.coalesce(shared * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def take_copies(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_repeats: float = 3.0,
                seed: int = 17, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` and the columns ``keep`` for every row of ``docs``.

    ``size`` counts words; null text has none.  ``copies`` is how often the
    mix takes the row.  The same rows and seed give the same mix.  Rows that
    repeat an id are separate documents.  A source without words has target 0
    and gives no copies.
    """
    sizes = materialize(docs.select(
        "doc_id", *keep, "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")))
    block = ["source", "size_class", "block"]
    # Positions on the line, level by level: classes of a source, blocks of a
    # class, rows of a block.  The first two levels are small whatever the input.
    blocks = sizes.groupBy(*block).agg(F.count("*").alias("n"))
    classes = blocks.groupBy("source", "size_class").agg(F.sum("n").alias("n"))
    class_start = _running(classes, ["source"], ["size_class"])
    block_start = _running(blocks, ["source", "size_class"], ["block"])
    starts = (_join_null_safe(block_start.withColumnRenamed("start", "block_start").drop("n"),
                              class_start.withColumnRenamed("start", "class_start").drop("n"), ["source", "size_class"]))
    starts = _join_null_safe(starts, source_targets(sizes, weights, max_repeats), ["source"])
    placed = _join_null_safe(sizes, starts, block)
    within = Window.partitionBy(*block).orderBy("doc_id", "size", *keep)
    position = F.col("class_start") + F.col("block_start") + F.row_number().over(within)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.col("source"), F.lit(seed)), F.lit(1_000_003)) / F.lit(1_000_003.0)
    line = placed.select("doc_id", *keep, "size", "source_size", "target", position.alias("position"),
                         rate.alias("rate"), offset.alias("offset"))
    crossed = (F.floor(F.col("offset") + F.col("position") * F.col("rate"))
               - F.floor(F.col("offset") + (F.col("position") - 1) * F.col("rate")))
    return line.select("doc_id", "size", "source_size", "target", *keep,
                       F.least(crossed, F.ceil("rate")).cast("long").alias("copies"))


def _running(counts: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("start", F.coalesce(F.sum("n").over(window), F.lit(0)))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys``, where a null key equals null."""
    renamed = right.select(*[F.col(k).alias(f"_{k}") if k in keys else F.col(k) for k in right.columns])
    condition = F.lit(True)
    for k in keys:
        condition = condition & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return left.join(renamed, condition).drop(*[f"_{k}" for k in keys])


def mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it; columns unchanged.

    Rows are taken one by one: ids may repeat or be null.
    """
    rows, names = numbered(docs)
    copies = take_copies(rows, keep=("row",), **options).where("copies > 0").select("row", F.col("copies").cast("int"))
    return (rows.join(copies, "row").select(*names, F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy"))
            .drop("copy").toDF(*docs.columns))
