"""Per-key aggregates over trailing event-time intervals, without hot partitions.

A plain ``Window.partitionBy(key).orderBy(ts).rangeBetween(...)`` sends every
row of a key to one task.  One provider carries a tenth of all claims (and a
key may carry far more), so these operators partition by key *and* time slice:

* trailing interval ``(t - L, t]``: slice width ``w`` divides ``L`` (k = L/w).
  A row in slice s needs its own slice up to t (a running sum in partition
  (key, s)), the whole slices s-k+1 .. s-1 (from a small per-slice table),
  and the part of slice s-k later than t - L.  For the last part every row is
  also sent, shifted by +L, to partition (key, s+k) as a "ghost": there the
  ghosts later than t are exactly the rows of slice s-k later than t - L.
* all strictly earlier rows: the running value within the slice plus the
  cumulative value of every earlier slice from the per-slice table.

Slices are five minutes wide whatever the data.  No partition holds more than
two slices of one key, so a hot key is split by time.  Ghosts are summed in
descending time order, so every sum runs once over its partition.  Sums only
ever add partial sums, so no precision is lost to subtraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.functions.timecols import MICROS_PER_MINUTE

# Slice width of all aggregates.
DEFAULT_SLICE_MICROS = 5 * MICROS_PER_MINUTE

_KEY, _SLICE, _TIME, _KIND, _PAYLOAD = "_k", "_s", "_t", "_kind", "_p"
ROW, GHOST, SLICE_ROW = 0, 1, 2


def _prepare(df: DataFrame, key: str, ts: str, measures: dict[str, Column]):
    valid = F.col(key).isNotNull() & F.col(ts).isNotNull()
    mtypes = df.select(*[e.alias(n) for n, e in measures.items()]).schema
    payload_type = T.StructType([f for f in df.schema.fields])
    return valid, mtypes, payload_type


def _null(dtype) -> Column:
    return F.lit(None).cast(dtype)


def trailing_sums(df: DataFrame, key: str, ts: str, measures: dict[str, Column],
                  length_micros: int, slice_micros: int = DEFAULT_SLICE_MICROS) -> DataFrame:
    """Add, per measure, its sum over rows with the same key and event time in
    ``(t - length, t]``: the row itself and rows tied at t included.

    Rows with a null key or time get null measures.  Sums are 0 when no value
    is non-null; pair a sum with a count measure where that matters.

    ``slice_micros`` must divide the length.  Unless they are equal, per-slice
    totals read the input a second time, so pass a table or a materialised input.
    """
    if length_micros % slice_micros:
        raise ValueError("the slice width must divide the interval length")
    k = length_micros // slice_micros
    valid, mtypes, payload_type = _prepare(df, key, ts, measures)
    names = list(measures)
    t = F.unix_micros(F.col(ts))
    s = F.floor(t / F.lit(slice_micros)).cast("long")

    def entry(kind: int, slice_col: Column, time_col: Column, own: bool) -> Column:
        fields = [F.lit(kind).alias(_KIND), F.col(key).alias(_KEY), slice_col.alias(_SLICE),
                  time_col.alias(_TIME),
                  (F.struct(*[F.col(c) for c in df.columns]) if own else _null(payload_type)).alias(_PAYLOAD)]
        for n in names:
            m = F.when(valid, measures[n].cast(mtypes[n].dataType))
            fields.append((m if own else _null(mtypes[n].dataType)).alias(f"_m_{n}"))
            fields.append((_null(mtypes[n].dataType) if own else m).alias(f"_g_{n}"))
        return F.struct(*fields)

    # Rows without a key or time stay in the same pass (one read of the
    # input), each in a group of its own, and get null results.
    own_slice = F.when(valid, s).otherwise(-1 - F.monotonically_increasing_id())
    both = df.select(F.inline(F.when(valid, F.array(
        entry(ROW, own_slice, t, own=True),
        entry(GHOST, s + F.lit(k), t + F.lit(length_micros), own=False),
    )).otherwise(F.array(entry(ROW, own_slice, t, own=True)))))
    rows = df.where(valid)
    if k > 1:
        per_slice = rows.groupBy(F.col(key).alias(_KEY), s.alias(_SLICE)).agg(
            *[F.sum(measures[n].cast(mtypes[n].dataType)).alias(f"_tot_{n}") for n in names])
        w_slices = Window.partitionBy(_KEY).orderBy(_SLICE).rangeBetween(-(k - 1), -1)
        mids = per_slice.select(
            F.lit(SLICE_ROW).alias(_KIND), _KEY, _SLICE, _null("long").alias(_TIME),
            _null(payload_type).alias(_PAYLOAD),
            *[c for n in names for c in (
                _null(mtypes[n].dataType).alias(f"_m_{n}"),
                _null(mtypes[n].dataType).alias(f"_g_{n}"),
                F.sum(f"_tot_{n}").over(w_slices).alias(f"_f_{n}"))],
        )
        both = both.select("*", *[_null(mtypes[n].dataType).alias(f"_f_{n}") for n in names])
        both = both.unionByName(mids)
    w = Window.partitionBy(_KEY, _SLICE).orderBy(_TIME)
    up_to_t = w.rangeBetween(Window.unboundedPreceding, 0)
    after_t = Window.partitionBy(_KEY, _SLICE).orderBy(F.desc(_TIME)).rangeBetween(Window.unboundedPreceding, -1)
    totals = []
    for n in names:
        zero = F.lit(0).cast(mtypes[n].dataType)
        total = (F.coalesce(F.sum(f"_m_{n}").over(up_to_t), zero)
                 + F.coalesce(F.sum(f"_g_{n}").over(after_t), zero))
        if k > 1:
            total = total + F.coalesce(F.max(f"_f_{n}").over(up_to_t), zero)
        totals.append(total)
    has_key = F.col(_KEY).isNotNull() & F.col(_TIME).isNotNull()
    return (both.select(_KIND, _PAYLOAD, *[F.when(has_key, tot).alias(n) for tot, n in zip(totals, names)])
            .where(F.col(_KIND) == F.lit(ROW))
            .select(f"{_PAYLOAD}.*", *names))


def prior_aggregates(df: DataFrame, key: str, ts: str, measures: dict[str, tuple[Column, str]],
                     slice_micros: int = DEFAULT_SLICE_MICROS) -> DataFrame:
    """Add, per measure, its sum or max over every row of the same key with an
    event time strictly earlier than the row's; ties are not earlier.

    ``measures`` maps an output name to ``(expression, "sum" | "max")``.
    Sums of nothing are 0 and maxima of nothing are null; rows with a null key
    or time get null.
    """
    valid, _, payload_type = _prepare(df, key, ts, {n: e for n, (e, _) in measures.items()})
    mtypes = df.select(*[e.alias(n) for n, (e, _) in measures.items()]).schema
    names = list(measures)
    t = F.unix_micros(F.col(ts))
    s = F.floor(t / F.lit(slice_micros)).cast("long")
    agg_fn = {"sum": F.sum, "max": F.max}

    rows = df.where(valid)
    # Rows without a key or time stay in the pass, each in a group of its own.
    own = df.select(
        F.lit(ROW).alias(_KIND), F.col(key).alias(_KEY),
        F.when(valid, s).otherwise(-1 - F.monotonically_increasing_id()).alias(_SLICE), t.alias(_TIME),
        F.struct(*[F.col(c) for c in df.columns]).alias(_PAYLOAD),
        *[F.when(valid, measures[n][0].cast(mtypes[n].dataType)).alias(f"_m_{n}") for n in names],
        *[_null(mtypes[n].dataType).alias(f"_f_{n}") for n in names],
    )
    per_slice = rows.groupBy(F.col(key).alias(_KEY), s.alias(_SLICE)).agg(
        *[agg_fn[how](e.cast(mtypes[n].dataType)).alias(f"_tot_{n}") for n, (e, how) in measures.items()])
    earlier_slices = Window.partitionBy(_KEY).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    priors = per_slice.select(
        F.lit(SLICE_ROW).alias(_KIND), _KEY, _SLICE, _null("long").alias(_TIME),
        _null(payload_type).alias(_PAYLOAD),
        *[_null(mtypes[n].dataType).alias(f"_m_{n}") for n in names],
        *[agg_fn[measures[n][1]](f"_tot_{n}").over(earlier_slices).alias(f"_f_{n}") for n in names],
    )
    w = Window.partitionBy(_KEY, _SLICE).orderBy(_TIME)
    before_t = w.rangeBetween(Window.unboundedPreceding, -1)
    up_to_t = w.rangeBetween(Window.unboundedPreceding, 0)  # per-slice rows have no time and come first
    totals = []
    for n in names:
        how = measures[n][1]
        within = agg_fn[how](f"_m_{n}").over(before_t)
        earlier = F.max(f"_f_{n}").over(up_to_t)
        if how == "sum":
            zero = F.lit(0).cast(mtypes[n].dataType)
            totals.append(F.coalesce(within, zero) + F.coalesce(earlier, zero))
        else:
            totals.append(F.greatest(within, earlier))
    has_key = F.col(_KEY).isNotNull() & F.col(_TIME).isNotNull()
    return (own.unionByName(priors)
            .select(_KIND, _PAYLOAD, *[F.when(has_key, tot).alias(n) for tot, n in zip(totals, names)])
            .where(F.col(_KIND) == F.lit(ROW))
            .select(f"{_PAYLOAD}.*", *names))
