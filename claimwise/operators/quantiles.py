"""Exact percentiles with linear interpolation, without gathering a group.

Spark's ``percentile`` keeps every distinct value of a group in one task's
memory, which fails when one group (an hour of logs, an outcome type) holds a
large share of the data.  Here a group is cut into ``buckets`` value ranges
whose edges come from a bounded-memory sketch (``percentile_approx``); bucket
counts give, for each wanted rank, the one bucket that holds it; only those
buckets are ranked exactly, each in its own task.  The q-th percentile is the
value at position q * (n - 1) of the ascending values, counted from 0,
interpolating linearly between the two neighbouring values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.session import materialize

DEFAULT_BUCKETS = 1024

def upper_bound(edges: Column, value: Column, n_edges: int) -> Column:
    """Number of edges <= value, by binary search over the sorted edge array."""
    steps = max(1, math.ceil(math.log2(n_edges + 1)) + 1)
    init = F.struct(F.lit(0).alias("lo"), F.size(edges).alias("hi"))

    def step(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        go_right = F.element_at(edges, mid + 1) <= value
        return F.when(acc["lo"] < acc["hi"],
                      F.struct(F.when(go_right, mid + 1).otherwise(acc["lo"]).alias("lo"),
                               F.when(go_right, acc["hi"]).otherwise(mid).alias("hi"))
                      ).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)["lo"]


def exact_percentiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float],
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group: ``n`` and one column per entry of ``probs`` (name -> q).

    Null values are ignored; callers drop NaN beforehand if NaN must not count.
    """
    vals = df.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # One pass over the rows: distinct values with their counts, combined
    # map-side.  Everything below reads only this (kept in the shared folder).
    counts = materialize(vals.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c")))
    fractions = [i / buckets for i in range(1, buckets)]
    # Edges split each group's distinct values evenly: the exact ranking below
    # runs over distinct values, so that is what a bucket's size is.
    stats = materialize(counts.groupBy(*groups).agg(
        F.sum("_c").alias("_n"),
        F.percentile_approx("_v", fractions, 10 * buckets).alias("_edges")))
    bucketed = (counts.join(stats, groups)
                .select(*groups, "_v", "_c", upper_bound(F.col("_edges"), F.col("_v"), buckets).alias("_bk")))

    per_bucket = bucketed.groupBy(*groups, "_bk").agg(F.sum("_c").alias("_bc"))
    running = Window.partitionBy(*groups).orderBy("_bk").rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = (per_bucket.withColumn("_end", F.sum("_bc").over(running))
                  .withColumn("_start", F.col("_end") - F.col("_bc")))

    wanted = []
    for name, q in probs.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        lo = F.floor(pos).cast("long")
        wanted.append(F.struct(F.lit(name).alias("_name"), F.lit("lo").alias("_which"), lo.alias("_rank")))
        wanted.append(F.struct(F.lit(name).alias("_name"), F.lit("hi").alias("_which"),
                               F.least(lo + 1, F.col("_n") - 1).alias("_rank")))
    targets = stats.select(*groups, F.inline(F.array(*wanted)))
    located = (targets.join(per_bucket, groups)
               .where((F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_end")))
               .select(*groups, "_name", "_which", "_rank", "_bk", "_start"))

    needed = located.select(*groups, "_bk").distinct()
    within = Window.partitionBy(*groups, "_bk").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    candidates = (bucketed.join(needed, groups + ["_bk"], "left_semi")
                  .withColumn("_ce", F.sum("_c").over(within))
                  .withColumn("_cs", F.col("_ce") - F.col("_c")))
    picked = (located.join(candidates, groups + ["_bk"])
              .where((F.col("_rank") - F.col("_start") >= F.col("_cs"))
                     & (F.col("_rank") - F.col("_start") < F.col("_ce")))
              .select(*groups, "_name", "_which", "_v"))
    cols = []
    for name in probs:
        for which in ("lo", "hi"):
            cols.append(F.max(F.when((F.col("_name") == name) & (F.col("_which") == which), F.col("_v")))
                        .alias(f"_{name}_{which}"))
    values = picked.groupBy(*groups).agg(*cols)
    out = stats.select(*groups, "_n").join(values, groups)
    result = []
    for name, q in probs.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        result.append((lo + frac * (hi - lo)).alias(name))
    return out.select(*groups, F.col("_n").alias("n"), *result)
