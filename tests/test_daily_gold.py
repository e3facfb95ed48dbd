"""Gold built day by day: late claims, interrupted and repeated days."""

import datetime as dt

import pytest

import support
from claimwise.operators import claim_history
from claimwise.plans import claims, gold
from claimwise.session import materialize, run_dir
from claimwise.sources import tables
from claimwise.sources.gold import GoldTable
from claimwise.sources.versions import touch

CLAIM = ("claim_id string, member_id string, provider_id string, policy_id string, event_ts timestamp, claim_amount double, "
         "log_claim_amount double, is_api int, no_attachments int, label_should_decline int")


def day_of_claims(spark, rows):
    """Claims of (id, member, provider, UTC time or None), each of 10."""
    full = [(c, m, p, "pol", t and dt.datetime.fromisoformat(f"2026-02-{t}:00+00:00"), 10.0, 2.4, 0, 0, None) for c, m, p, t in rows]
    return materialize(spark.createDataFrame(full, CLAIM))


DAYS = [
    [("a", "m1", "p1", "01 10:00"), ("b", "m1", "p2", "01 23:50"), ("c", None, None, "01 12:00"), ("d", "m1", "p1", None)],
    [("e", "m1", "p1", "02 00:10"), ("e", "m1", "p1", "02 00:10"), ("f", None, "p2", "02 09:00")],
    # Late: one before a, one at the very time of b, whose 30 minutes reach both rows of e in the next day.
    [("g", "m2", "p1", "01 09:31"), ("h", "m1", "p9", "01 23:50"), ("i", "m1", "p1", None)],
    [("j", "m9", "p9", "05 00:00"), ("k", "m2", "p1", "01 09:30")],
]
# Added, corrected (a, b, e and e on the third day; g on the fourth, a's 30 minutes start after 09:30), all rows.
HISTORY = [(4, 0, 4), (3, 0, 7), (3, 4, 10), (2, 1, 12)]


def test_late_claims_correct_earlier_rows(spark):
    table = GoldTable(spark, run_dir(spark, "gold"))
    assert table.read().count() == 0
    everything = None
    for n, rows in enumerate(DAYS, 1):
        new = day_of_claims(spark, rows)
        everything = new if everything is None else everything.unionByName(new)
        table.add_day(dt.date(2026, 2, n), new)
        support.assert_same_rows(table.read().toPandas(), claim_history.trailing_features(everything).toPandas())
    assert [(u["added"], u["corrected"], u["gold_rows"]) for u in table.updates()] == HISTORY


def test_late_claims_compute_only_the_rows_near_them(spark, monkeypatch):
    table, computed, real = GoldTable(spark, run_dir(spark, "gold")), [], claim_history.trailing_features
    monkeypatch.setattr(claim_history, "trailing_features", lambda rows, **k: computed.append(rows.count()) or real(rows, **k))
    first = day_of_claims(spark, [("near", "m1", "p1", "01 10:00")] + [(f"far{i}", "m1", "p1", f"01 {i}:00") for i in range(12, 20)])
    late = day_of_claims(spark, [("late", "m1", "p2", "01 09:50")])
    table.add_day(dt.date(2026, 2, 1), first)
    table.add_day(dt.date(2026, 2, 2), late)
    assert computed == [9, 2]
    support.assert_same_rows(table.read().toPandas(), real(first.unionByName(late)).toPandas())
    assert table.updates()[-1]["corrected"] == 1


def test_interrupted_and_repeated_days_add_nothing_twice(spark, monkeypatch):
    table = GoldTable(spark, run_dir(spark, "gold"))
    first, second = (day_of_claims(spark, rows) for rows in DAYS[:2])
    table.add_day(dt.date(2026, 2, 1), first)
    before = table.read().toPandas()
    with monkeypatch.context() as broken:
        # The job dies when all rows are written but not committed.
        broken.setattr(GoldTable, "_commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            table.add_day(dt.date(2026, 2, 2), second)
    touch(spark, f"{table.root}/commits/00000002.json")  # and once more, within its commit
    support.assert_same_rows(table.read().toPandas(), before)
    for _ in range(2):
        table.add_day(dt.date(2026, 2, 2), second)
    assert table.read().count() == 7 and [u["gold_rows"] for u in table.updates()] == [4, 7]


def test_daily_updates_end_in_the_gold_of_one_pass(spark):
    root, out = support.data_root("odd"), run_dir(spark, "daily")
    table = GoldTable(spark, f"{out}/gold")
    gold.add_arrivals(table, tables.claim_messages(spark, root), f"{out}/arrivals")
    support.assert_same_rows(table.read().toPandas(), claims.trailing_features(spark, root).toPandas())
    history = spark.createDataFrame(table.updates()).select("arrived_on", "added", "corrected", "gold_rows").toPandas()
    support.assert_same_rows(history, support.duck_frame(support.duck(root), gold.DAILY_GOLD_UPDATE_SQL))
