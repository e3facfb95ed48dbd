"""The gold table, kept current one day of arrivals at a time.

Claims can arrive days after their event time and change the features of rows that
gold already holds.  Rows lie in folders by UTC event day.  An update writes anew
only the event days that its claims reach, and computes features only for its claims
and the rows near them; then it writes one commit record, and from that moment on
readers see it.  An event day is read from the newest committed update that wrote
it.  Rows without an event time never change, so each update adds a folder of them::

    data/<update>/event_day=<day>/   gold rows, with the days they were added and last corrected
    commits/<number>.json            arrival day, folder, event days and counts of each update
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from claimwise import schemas
from claimwise.functions.timecols import MICROS_PER_MINUTE, utc_day
from claimwise.operators import claim_history
from claimwise.session import materialize
from claimwise.sources.refreshes import CommitLog
from claimwise.sources.versions import _fs

# Per key, the features that its claims determine; the first counts them.
_FEATURES = {
    "member_id": ["member_claim_count_30m", "member_claim_amount_sum_30m", "member_claim_amount_avg_30m"],
    "provider_id": ["provider_claim_count_30m", "provider_claim_amount_avg_30m"],
}
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"
_STORED = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.GOLD.fields)}, added_on date, corrected_on date"


class GoldTable:
    """Gold below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._commits = CommitLog(spark, f"{self.root}/commits", "arrived_on date, folder string, event_days array<string>, "
                                                                 "added bigint, corrected bigint, gold_rows bigint")

    def updates(self) -> list[Row]:
        """The committed updates, oldest first; one a day."""
        return self._commits.read()

    def read(self) -> DataFrame:
        """The fifteen gold columns of every row, as of the newest committed update."""
        return self._rows(_folders(self.updates())).select(*schemas.GOLD_COLUMNS)

    def _rows(self, folders: list[tuple[str, str]]) -> DataFrame:
        paths = [f"{self.root}/data/{folder}/event_day={day}" for day, folder in folders]
        if not paths:
            return self.spark.createDataFrame([], _STORED)
        return self.spark.read.schema(_STORED).parquet(*paths)

    def add_day(self, arrived_on: dt.date, claims: DataFrame) -> None:
        """Add the claims that arrived on a UTC day and correct the rows that they change.

        ``claims`` has the columns of ``operators.claims.with_claim_features``.  It is read
        more than once, so pass a table.  A day that is committed already changes nothing;
        one that was interrupted before its commit left only files that nobody reads.
        """
        updates = self.updates()
        if any(u["arrived_on"] == arrived_on for u in updates):
            return
        held = dict(f for f in _folders(updates) if f[0] != _NO_DAY)
        # One row per calendar day: those with new claims, and those that the 30 minutes after a claim reach into.
        day, reach = utc_day("event_ts"), F.make_dt_interval(mins=F.lit(claim_history.TRAILING_MINUTES))
        reached = claims.where("event_ts IS NOT NULL").select(
            day.cast("string").alias("day"), utc_day(F.col("event_ts") + reach).cast("string").alias("next"),
            F.date_sub(day, 1).cast("string").alias("before"))
        pairs = reached.distinct().collect()
        days = {p["day"] for p in pairs} | {p["next"] for p in pairs if p["next"] in held}
        # The last rows of the day before count for the first rows of a day, but are not written again.
        before = {p["before"] for p in pairs}
        rows = self._rows([(d, held[d]) for d in sorted(days | before) if d in held])
        event_day, late_day = (utc_day(t).cast("string") for t in (F.col("event_ts"), F.col("event_ts") + reach))
        days_column = F.array(*map(F.lit, sorted(days))) if days else F.array().cast("array<string>")
        written = F.array_contains(days_column, event_day)
        marked = _mark_near(rows.where(written | F.array_contains(days_column, late_day)), claims, sorted(held))
        known = marked.where("near").select(
            *schemas.GOLD_COLUMNS[:9], F.col("label").alias("label_should_decline"), "added_on", "corrected_on",
            *[F.col(c).alias(f"known_{c}") for features in _FEATURES.values() for c in features])
        new = claims.select(*schemas.GOLD_COLUMNS[:9], "label_should_decline")
        gold = _corrected(known.unionByName(new, allowMissingColumns=True), arrived_on)
        folder = uuid.uuid4().hex
        (gold.unionByName(marked.where("NOT near").select(gold.columns))
         .where(written | F.col("event_ts").isNull()).withColumn("event_day", event_day)
         .hint("rebalance", "event_day").write.partitionBy("event_day").parquet(f"{self.root}/data/{folder}"))
        self._commit(arrived_on, folder, updates)

    def _commit(self, arrived_on: dt.date, folder: str, updates: list[Row]) -> None:
        files, path, _ = _fs(self.spark, f"{self.root}/data/{folder}")
        names = [s.getPath().getName() for s in files.listStatus(path)]
        event_days = sorted(n.partition("=")[2] for n in names if n.startswith("event_day="))
        counts = self._rows([(d, folder) for d in event_days]).agg(
            F.count_if(F.col("added_on") == F.lit(arrived_on)).alias("added"),
            F.count_if(F.col("corrected_on") == F.lit(arrived_on)).alias("corrected")).first()
        self._commits.append([{"arrived_on": str(arrived_on), "folder": folder, "event_days": event_days, "added": counts["added"],
                               "corrected": counts["corrected"],
                               "gold_rows": counts["added"] + (updates[-1]["gold_rows"] if updates else 0)}])


def _mark_near(rows: DataFrame, claims: DataFrame, held: list[str]) -> DataFrame:
    """Add ``near``: whether the row's half hour is that of a claim of the same member or provider, or next to it.

    All rows whose features a claim changes are near it, and so are all that count for them or for the claim.
    """
    length = claim_history.TRAILING_MINUTES * MICROS_PER_MINUTE
    slot = F.floor(F.unix_micros("event_ts") / F.lit(length))
    places = claims.where("event_ts IS NOT NULL").select(
        F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot"), *_FEATURES)
    held_days = F.array(*map(F.lit, held)) if held else F.array().cast("array<string>")
    in_held = F.array_contains(held_days, utc_day(F.timestamp_micros(F.col("slot") * F.lit(length))).cast("string"))
    # Most claims are of a day that gold does not hold yet.  Written out, the few places left have a known size.
    places = materialize(places.where(in_held).select("slot", F.inline(F.array(*[
        F.struct(F.lit(key).alias("key"), F.col(key).alias("id")) for key in _FEATURES]))).where("id IS NOT NULL").distinct())
    marked = rows.withColumn("slot", slot)
    for key in _FEATURES:
        found = places.where(F.col("key") == key).select("slot", F.col("id").alias(key), F.lit(True).alias(f"near_{key}"))
        marked = marked.join(found, ["slot", key], "left")
    return marked.withColumn("near", F.coalesce(*[f"near_{key}" for key in _FEATURES], F.lit(False)))


def _corrected(rows: DataFrame, arrived_on: dt.date) -> DataFrame:
    """Gold of new claims and of the known rows near them, as it is stored.

    A claim that falls in a row's 30 minutes raises the row's count.  Where the count has
    not grown the known features stay: for such a row ``rows`` may lack earlier claims.
    """
    known = [f"known_{c}" for features in _FEATURES.values() for c in features]
    gold = claim_history.trailing_features(rows, keep=["added_on", "corrected_on", *known])
    stays = {key: F.col(f"known_{count}") >= F.col(count) for key, (count, *_) in _FEATURES.items()}
    features = {c: F.when(stays[key], F.col(f"known_{c}")).otherwise(F.col(c)) for key, cs in _FEATURES.items() for c in cs}
    grew = ~F.least(*stays.values())
    return gold.withColumns({**features, "added_on": F.coalesce("added_on", F.lit(arrived_on)),
                             "corrected_on": F.when(grew, F.lit(arrived_on)).otherwise(F.col("corrected_on"))}).drop(*known)


def _folders(updates: list[Row]) -> list[tuple[str, str]]:
    """Event day and folder of all that readers see."""
    newest = {day: u["folder"] for u in updates for day in u["event_days"] if day != _NO_DAY}
    return sorted(newest.items()) + [(_NO_DAY, u["folder"]) for u in updates if _NO_DAY in u["event_days"]]
