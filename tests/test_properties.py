"""Operators against brute-force versions on generated rows with a hot key,
ties, nulls and repeated rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimwise.operators import feature_store as fs
from claimwise.operators.quantiles import exact_percentiles
from claimwise.operators.trailing import prior_aggregates, trailing_sums

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _rows(seed, n=600):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else (None if rnd.random() < 0.05 else f"k{rnd.randrange(12)}")
        # Times on a coarse grid so that ties are common; some rows have no time.
        ts = None if rnd.random() < 0.03 else T0 + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600, 45))
        amount = None if rnd.random() < 0.1 else round(rnd.uniform(1, 500), 2)
        out.append((i, key, ts, amount))
    out += out[:20]  # repeated rows
    return out


@pytest.fixture(params=[1, 2])
def rows(spark, request):
    return spark.createDataFrame(_rows(request.param), "id int, k string, ts timestamp, amount double")


@pytest.mark.parametrize("length_min,slice_min", [(30, 5), (30, 30), (60, 5), (30, 7.5)])
def test_trailing_sums_equal_range_window(rows, length_min, slice_min):
    length, width = int(length_min * 60e6), int(slice_min * 60e6)
    got = trailing_sums(rows, "k", "ts", {"n": F.lit(1).cast("long"), "s": F.col("amount")}, length, width)
    w = Window.partitionBy("k").orderBy(F.unix_micros("ts")).rangeBetween(-(length - 1), 0)
    valid = F.col("k").isNotNull() & F.col("ts").isNotNull()
    want = rows.select("id", F.when(valid, F.count(F.lit(1)).over(w)).alias("n"),
                       F.when(valid, F.coalesce(F.sum("amount").over(w), F.lit(0.0))).alias("s"))
    a = sorted((r.id, r.n, round(r.s, 6) if r.s is not None else None) for r in got.select("id", "n", "s").collect())
    b = sorted((r.id, r.n, round(r.s, 6) if r.s is not None else None) for r in want.collect())
    assert a == b


def test_prior_aggregates_equal_range_window(rows):
    got = prior_aggregates(rows, "k", "ts", {"n": (F.lit(1).cast("long"), "sum"),
                                            "last": (F.unix_micros("ts"), "max")}, 10 * 60_000_000)
    # Rows without a time sort first in an unbounded frame, so the brute-force
    # window runs over timed rows only.
    w = Window.partitionBy("k").orderBy(F.unix_micros("ts")).rangeBetween(Window.unboundedPreceding, -1)
    valid = F.col("k").isNotNull() & F.col("ts").isNotNull()
    timed = rows.where(valid).select("id", F.count(F.lit(1)).over(w).alias("n"),
                                     F.max(F.unix_micros("ts")).over(w).alias("last"))
    want = timed.unionByName(rows.where(~valid).select("id", F.lit(None).cast("long").alias("n"),
                                                       F.lit(None).cast("long").alias("last")))
    assert sorted(got.select("id", "n", "last").collect()) == sorted(want.collect())


def test_exact_percentiles_equal_numpy(spark):
    rnd = np.random.default_rng(7)
    groups = ["hot"] * 3000 + [f"g{i % 7}" for i in range(700)] + ["one"]
    values = np.concatenate([rnd.lognormal(2, 1, 3000).round(1), rnd.integers(0, 5, 700).astype(float), [3.0]])
    df = spark.createDataFrame([(g, float(v)) for g, v in zip(groups, values)], "g string, v double")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95, "p99": 0.99},
                                             buckets=16).collect()}
    for g in set(groups):
        vs = values[np.array(groups) == g]
        assert got[g].n == len(vs)
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert getattr(got[g], name) == pytest.approx(np.quantile(vs, q, method="linear"), rel=1e-12)


def test_snapshot_folds_are_idempotent_and_order_free(spark):
    rnd = random.Random(5)
    rows = [("member_features", f"m{rnd.randrange(20)}", T0 + dt.timedelta(minutes=rnd.randrange(3000)),
             rnd.choice([None, "a", "b", "c"]), rnd.randrange(5), 1.0, 2.0) for _ in range(400)]
    views = spark.createDataFrame(rows, "view string, entity_id string, event_ts timestamp, claim_id string, "
                                        "claim_count bigint, amount_sum float, amount_avg float")
    lit = F.lit

    def rng(a, b):
        return fs.in_range(views, lit(T0 + dt.timedelta(minutes=a)), lit(T0 + dt.timedelta(minutes=b)))

    base = fs.materialize_latest(views, lit(T0), lit(T0 + dt.timedelta(minutes=1000)))
    s1, s2 = rng(900, 2000), rng(1900, 3000)
    ab = fs.fold_slice(fs.fold_slice(base, s1), s2)
    ba = fs.fold_slice(fs.fold_slice(base, s2), s1)
    again = fs.fold_slice(ab, s2)
    full = fs.materialize_latest(views, lit(T0), lit(T0 + dt.timedelta(minutes=3000)))
    key = sorted
    assert key(ab.collect()) == key(ba.collect()) == key(again.collect()) == key(full.collect())


def test_trailing_sums_stay_linear_for_a_hot_key(spark):
    # One key with 200,000 rows a millisecond apart, all within one slice.
    n = 200_000
    hot = spark.range(n, numPartitions=4).select(
        "id", F.lit("k").alias("k"), F.timestamp_micros(F.lit(1_800_000_000_000_000) + F.col("id") * 1_000).alias("ts"))
    out = trailing_sums(hot, "k", "ts", {"n": F.lit(1).cast("long")}, 60 * 1_000_000, 60 * 1_000_000)
    # A minute holds the row itself and up to 59,999 before it.
    wrong = out.where(F.col("n") != F.least(F.col("id") + 1, F.lit(60_000))).count()
    assert out.count() == n and wrong == 0


def test_slice_width_does_not_change_trailing_sums(spark, rows):
    length = 30 * 60_000_000
    one = {"n": F.lit(1).cast("long")}
    got = [sorted(trailing_sums(rows, "k", "ts", one, length, length // d).select("id", "n").collect()) for d in (1, 6)]
    assert got[0] == got[1]


def test_approximate_latency_percentiles_stay_within_rank_bound(spark):
    from claimwise.operators.monitoring import LATENCY_PROBS, latency_metrics_approx

    rnd = np.random.default_rng(11)
    hours = [T0 + dt.timedelta(hours=int(h), seconds=int(s)) for h, s in
             zip(rnd.choice([0, 0, 0, 1, 2], 6000), rnd.integers(0, 3600, 6000))]
    lat = rnd.lognormal(1.5, 0.8, 6000).round(3)
    rows = [(t, float(v)) for t, v in zip(hours, lat)] + [(T0, float("nan"))]
    logs = spark.createDataFrame(rows, "ts timestamp, latency_ms double")
    got = latency_metrics_approx(logs).collect()
    assert len(got) == 3
    for r in got:
        start = r.bucket_start.replace(tzinfo=dt.timezone.utc) if r.bucket_start.tzinfo is None else r.bucket_start
        vs = np.sort([v for t, v in rows if not np.isnan(v) and start <= t < start + dt.timedelta(hours=1)])
        assert r.n == len(vs) and r.max_ms == vs[-1]
        for name, q in LATENCY_PROBS.items():
            value = getattr(r, name)
            ranks = np.nonzero(vs == value)[0] + 1
            assert len(ranks) and min(abs(ranks - q * len(vs))) <= 0.01 * len(vs) + 1
        assert r.p50_ms <= r.p95_ms <= r.p99_ms <= r.max_ms
