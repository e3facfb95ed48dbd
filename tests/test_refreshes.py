"""The online feature store: versions, interrupted refreshes and lookups."""

import pytest
from pyspark.sql import functions as F

from claimwise.operators import feature_store as fs
from claimwise.plans import features
from claimwise.session import run_dir
from claimwise.sources.refreshes import RefreshStore
from claimwise.sources.versions import touch

ROW = "view string, entity_id string, event_ts timestamp, claim_id string, claim_count bigint, amount_sum float, amount_avg float"


def view_rows(spark, rows):
    """Rows of (entity, time on 2026-02-01, claim, count), in the member view."""
    full = [("member_features", e, None, c, n, 1.0, 1.0, f"2026-02-01 {t}") for e, t, c, n in rows]
    return spark.createDataFrame(full, f"{ROW}, t string").withColumn("event_ts", F.to_timestamp("t")).drop("t")


@pytest.fixture
def rows(spark):
    return view_rows(spark, [("a", "00:10:00", "1", 1), ("a", "01:00:00", "2", 2), ("a", "01:00:00", "1", 3),
                             ("b", "01:30:00", None, 4), ("b", "03:30:00", "9", 5)])


def held(store, version=None):
    return {r["entity_id"]: r["claim_count"] for r in store.read(version).collect()}


def test_every_refresh_is_a_version(spark, rows):
    store = RefreshStore(spark, run_dir(spark, "store"))
    assert features.refresh_hourly(store, rows, "2026-02-01 01:00:00", "2026-02-01 04:00:00") == [1, 2, 3, 4]
    assert [held(store, v) for v in (1, 2, 3, 4)] == [{"a": 2}, {"a": 2, "b": 4}, {"a": 2, "b": 4}, {"a": 2, "b": 5}]
    assert held(store) == {"a": 2, "b": 5}
    history = fs.refresh_history(store.changes(), store.commits()).orderBy("refreshed_at").collect()
    # The row of 01:00 is fresh at 01:00 and, just within its hour, at 02:00.
    assert [(r["entities"], r["changed"], r["fresh"]) for r in history] == [(1, 1, 1), (2, 1, 2), (2, 0, 0), (2, 1, 1)]


def test_hour_by_hour_equals_one_pass(spark, rows):
    one, many = (RefreshStore(spark, run_dir(spark, "store")) for _ in range(2))
    features.refresh_hourly(one, rows, "2026-02-01 01:00:00", "2026-02-01 04:00:00")
    for hour in range(1, 5):
        assert features.refresh_hourly(many, rows, f"2026-02-01 0{hour}:00:00", f"2026-02-01 0{hour}:00:00") == [hour]
    assert sorted(one.changes().drop("batch").collect()) == sorted(many.changes().drop("batch").collect())


def test_unfinished_refreshes_stay_unseen(spark, rows):
    store = RefreshStore(spark, run_dir(spark, "store"))
    features.refresh_hourly(store, rows, "2026-02-01 01:00:00", "2026-02-01 01:00:00")
    # A refresh that wrote its rows and died before its commit, and one that died within its commit.
    store.write_changes(view_rows(spark, [("z", "01:50:00", "7", 7)]).selectExpr(
        "timestamp'2026-02-01 02:00:00' AS refreshed_at", "false AS known", "*"))
    touch(spark, f"{store.root}/commits/00000002.json")
    assert held(store) == {"a": 2} and store.latest()["version"] == 1
    assert features.refresh_hourly(store, rows, "2026-02-01 01:00:00", "2026-02-01 04:00:00") == [3, 4, 5]
    assert held(store) == {"a": 2, "b": 5} and held(store, 3) == {"a": 2, "b": 4}
    assert features.refresh_hourly(store, rows, "2026-02-01 01:00:00", "2026-02-01 04:00:00") == []


def test_late_rows_never_replace_newer_ones(spark, rows):
    store = RefreshStore(spark, run_dir(spark, "store"))
    features.refresh_hourly(store, rows, "2026-02-01 01:00:00", "2026-02-01 01:00:00")
    late = view_rows(spark, [("a", "00:50:00", "8", 8), ("c", "00:50:00", "8", 8), ("d", "00:00:00", "8", 8), ("e", "23:00:00", "8", 8)])
    features.refresh_hourly(store, late, "2026-02-01 02:00:00", "2026-02-01 02:00:00")
    assert held(store) == {"a": 2, "c": 8, "d": 8}


def test_lookups_do_not_move_the_snapshot(spark, rows):
    store = RefreshStore(spark, run_dir(spark, "store"), buckets=8)
    features.refresh_hourly(store, rows, "2026-02-01 01:00:00", "2026-02-01 02:00:00")
    asked = spark.createDataFrame([("a",), ("b",), ("x",), (None,)], "member_id string")
    names = ["member_features:member_claim_count_30m"]
    before = sorted(features.online_features(store, asked, names).collect(), key=str)
    assert store.write_full() == 2
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fetched = features.online_features(store, asked, names)
        plan = fetched._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and plan.count("Exchange") == 1, plan
        assert sorted(fetched.collect(), key=str) == before
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Later refreshes build on the whole snapshot; lookups read the newest version again.
    features.refresh_hourly(store, rows, "2026-02-01 03:00:00", "2026-02-01 04:00:00")
    assert held(store) == {"a": 2, "b": 5} and held(store, 1) == {"a": 2}
    assert {r[0]: r[1] for r in features.online_features(store, asked, names).collect()} == {"a": 2, "b": 5, "x": None, None: None}
    with pytest.raises(KeyError):
        features.online_features(store, asked, ["policy_features:policy_dummy"])


def test_refreshes_run_at_full_hours(spark, rows):
    with pytest.raises(ValueError):
        features.refresh_hourly(RefreshStore(spark, run_dir(spark, "store")), rows, "2026-02-01 01:30:00", "2026-02-01 02:30:00")
