"""Feature views, latest-value snapshots and point-in-time lookups.

A feature view is a typed projection of gold rows for one entity: member,
provider or policy.  The three views are stacked in one table with columns
``view, entity_id, event_ts, claim_id, claim_count, amount_sum, amount_avg``.
Snapshots keep the newest row per view and entity: greatest ``event_ts``, then
greatest ``claim_id`` (null lowest).  Because "newest" is a max over a total
order, folding slices into a snapshot is idempotent and independent of order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise import schemas
from claimwise.functions.timecols import MICROS_PER_HOUR, MICROS_PER_MINUTE

MEMBER_VIEW = "member_features"
PROVIDER_VIEW = "provider_features"
POLICY_VIEW = "policy_features"
TTL_MICROS = MICROS_PER_HOUR
LOOKBACK_MICROS = 120 * MICROS_PER_MINUTE


@dataclass(frozen=True)
class FeatureView:
    """A declared view: its entity column, time-to-live and typed fields
    (name in the view -> (name in the stacked table, Spark type))."""

    name: str
    entity: str
    ttl_micros: int
    fields: tuple[tuple[str, str, T.DataType], ...]

    def refs(self) -> list[str]:
        return [f"{self.name}:{f}" for f, _, _ in self.fields]


VIEWS = {
    MEMBER_VIEW: FeatureView(MEMBER_VIEW, "member_id", TTL_MICROS, (
        ("member_claim_count_30m", "claim_count", T.LongType()),
        ("member_claim_amount_sum_30m", "amount_sum", T.FloatType()),
        ("member_claim_amount_avg_30m", "amount_avg", T.FloatType()),
    )),
    PROVIDER_VIEW: FeatureView(PROVIDER_VIEW, "provider_id", TTL_MICROS, (
        ("provider_claim_count_30m", "claim_count", T.LongType()),
        ("provider_claim_amount_avg_30m", "amount_avg", T.FloatType()),
    )),
    POLICY_VIEW: FeatureView(POLICY_VIEW, "policy_id", TTL_MICROS, (
        ("policy_claim_count_30m", "claim_count", T.LongType()),
        ("policy_claim_amount_sum_30m", "amount_sum", T.FloatType()),
    )),
}


def resolve_feature_refs(refs: list[str]) -> list[tuple[FeatureView, str, str]]:
    """Check ``view:feature`` references against the declared views; an
    unknown view or feature name is an error."""
    out = []
    for ref in refs:
        view_name, _, feature = ref.partition(":")
        view = VIEWS.get(view_name)
        match = [f for f in (view.fields if view else ()) if f[0] == feature]
        if not match:
            raise KeyError(f"undeclared feature {ref!r}")
        out.append((view, feature, match[0][1]))
    return out


def feature_views(gold: DataFrame, policy_activity: DataFrame) -> DataFrame:
    """Stack the member, provider and policy views with their declared types:
    counts as 64-bit integers, sums and means as 32-bit floats."""
    def view(df: DataFrame, name: str, entity: str, count: str, total: str | None,
             mean: str | None) -> DataFrame:
        return df.where(F.col(entity).isNotNull() & F.col("event_ts").isNotNull()).select(
            F.lit(name).alias("view"), F.col(entity).alias("entity_id"), "event_ts", "claim_id",
            F.col(count).cast("long").alias("claim_count"),
            (F.col(total) if total else F.lit(None)).cast("float").alias("amount_sum"),
            (F.col(mean) if mean else F.lit(None)).cast("float").alias("amount_avg"))

    return (view(gold, MEMBER_VIEW, "member_id", "member_claim_count_30m",
                 "member_claim_amount_sum_30m", "member_claim_amount_avg_30m")
            .unionByName(view(gold, PROVIDER_VIEW, "provider_id", "provider_claim_count_30m",
                              None, "provider_claim_amount_avg_30m"))
            .unionByName(view(policy_activity, POLICY_VIEW, "policy_id", "policy_claim_count_30m",
                              "policy_claim_amount_sum_30m", None)))


_VALUES = ["event_ts", "claim_id", "claim_count", "amount_sum", "amount_avg"]


def newest_per_entity(rows: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Newest row per view and entity (and ``extra_keys``).

    ``max`` over a struct led by (event_ts, claim_id) is a plain aggregate, so
    it is combined map-side and a hot entity never gathers its rows.
    """
    keys = ["view", "entity_id"] + (extra_keys or [])
    newest = rows.groupBy(*keys).agg(F.max(F.struct(*_VALUES)).alias("_n"))
    return newest.select(*keys, *[F.col(f"_n.{c}").alias(c) for c in _VALUES])


def in_range(rows: DataFrame, start: Column, end: Column) -> DataFrame:
    """Rows with ``start <= event_ts <= end`` (both ends included)."""
    return rows.where((F.col("event_ts") >= start) & (F.col("event_ts") <= end))


def materialize_latest(rows: DataFrame, start: Column, end: Column) -> DataFrame:
    """Snapshot: newest row per view and entity with event time in [start, end]."""
    return newest_per_entity(in_range(rows, start, end)).select(*schemas.FEATURE_VIEW_COLUMNS)


def fold_slice(snapshot: DataFrame, slice_rows: DataFrame) -> DataFrame:
    """Fold new rows into a snapshot: the newest of both wins, so an older row
    never replaces a newer one and folding the same slice again changes nothing."""
    cols = schemas.FEATURE_VIEW_COLUMNS
    return newest_per_entity(snapshot.select(*cols).unionByName(slice_rows.select(*cols))).select(*cols)


def refresh_changes(rows: DataFrame, before: DataFrame, first_refresh: Column, last_refresh: Column,
                    lookback_micros: int = LOOKBACK_MICROS) -> DataFrame:
    """The rows that each hourly refresh in [first, last] changes, found in one pass.

    A refresh at hour h folds the rows with event time in [h - lookback, h] into
    the snapshot of the refresh before; the first one starts from ``before``.  A
    row counts at the first refresh that folds it, since folding it again changes
    nothing.  Adds ``refreshed_at`` and ``known``: whether the entity was in the
    snapshot already.
    """
    hour = F.lit(MICROS_PER_HOUR)
    t, first, last = F.unix_micros("event_ts"), F.unix_micros(first_refresh), F.unix_micros(last_refresh)
    folded = rows.withColumn("_h", F.greatest(F.ceil(t / hour).cast("long") * hour, first)).where(
        (F.col("_h") <= last) & (t >= F.col("_h") - F.lit(lookback_micros)))
    steps = newest_per_entity(folded, ["_h"]).unionByName(
        before.select(*schemas.FEATURE_VIEW_COLUMNS, F.lit(None).cast("long").alias("_h")))
    # An entity has at most one row for each refresh here, however many claims it has.
    earlier = (Window.partitionBy("view", "entity_id").orderBy(F.col("_h").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    newest = F.max(F.struct("event_ts", "claim_id")).over(earlier)
    return (steps.withColumn("_b", newest)
            .where(F.col("_h").isNotNull() & (F.col("_b").isNull() | (F.struct("event_ts", "claim_id") > F.col("_b"))))
            .select(F.timestamp_micros("_h").alias("refreshed_at"), F.col("_b").isNotNull().alias("known"),
                    *schemas.FEATURE_VIEW_COLUMNS))


def refresh_history(changes: DataFrame, commits: DataFrame) -> DataFrame:
    """Size, changes and freshness of every view after every refresh.

    ``changes`` are the rows that the refreshes changed, ``commits`` their times, all
    on full hours.  A row is fresh for its time-to-live, unless another replaces it.
    """
    hour = F.lit(MICROS_PER_HOUR)
    at, expires = F.unix_micros("refreshed_at"), F.unix_micros("event_ts") + F.lit(TTL_MICROS)
    replaced = F.lead(at).over(Window.partitionBy("view", "entity_id").orderBy("refreshed_at"))
    ends = F.least(replaced, (F.floor(expires / hour).cast("long") + 1) * hour)
    lives = changes.select("view", "known", "event_ts", at.alias("at"), ends.alias("ends"), (expires >= at).alias("fresh"))

    def steps(df: DataFrame, when: str, changed, new, fresh, newest) -> DataFrame:
        return df.select("view", F.col(when).alias("at"), changed.cast("long").alias("changed"), new.cast("long").alias("new"),
                         fresh.cast("long").alias("fresh"), newest.cast("timestamp").alias("newest"))

    zero, none = F.lit(0), F.lit(None)
    refreshes = commits.select(F.explode(F.array(*map(F.lit, VIEWS))).alias("view"), F.unix_micros("refreshed_at").alias("h"))
    all_steps = (steps(lives, "at", F.lit(1), ~F.col("known"), F.col("fresh"), F.col("event_ts"))
                 .unionByName(steps(lives.where("fresh"), "ends", zero, zero, F.lit(-1), none))
                 .unionByName(steps(refreshes, "h", zero, zero, zero, none)))
    hours = all_steps.groupBy("view", "at").agg(F.sum("changed").alias("changed"), F.sum("new").alias("new"),
                                                F.sum("fresh").alias("fresh"), F.max("newest").alias("newest"))
    so_far = Window.partitionBy("view").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)  # one row an hour
    totals = hours.select("view", "at", "changed", F.sum("new").over(so_far).alias("entities"),
                          F.sum("fresh").over(so_far).alias("fresh"), F.max("newest").over(so_far).alias("newest_event_ts"))
    return totals.join(refreshes.withColumnRenamed("h", "at"), ["view", "at"]).where(F.col("entities") > 0).select(
        F.timestamp_micros("at").alias("refreshed_at"), "view", "entities", "changed", "fresh", "newest_event_ts")


def compact(changes: DataFrame) -> DataFrame:
    """The snapshot after all changes: newest row per view and entity."""
    return newest_per_entity(changes).select(*schemas.FEATURE_VIEW_COLUMNS)


def as_of_join(left: DataFrame, left_key: str, left_time: Column, right: DataFrame,
               right_key: str, lookback_micros: int, prefix: str,
               slice_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """For each left row, the right row with the same key and the greatest
    ``event_ts`` in [q - lookback, q] for the left time q (ties: greatest
    ``claim_id``, null lowest).  Adds ``<prefix>event_ts`` and the right value
    columns with ``prefix``; nulls when nothing qualifies.

    Partitioned by key and time slice: each right row is copied into its own
    slice and the next ceil(lookback / slice) slices, so a left row finds every
    candidate inside its own (key, slice) partition and a hot key is split by
    time.  Within a partition, rows are ordered by time with right rows before
    left rows at equal times, and each left row takes the last right row seen.
    """
    copies = -(-lookback_micros // slice_micros)
    value_cols = [c for c in right.columns if c not in (right_key,)]
    value_type = T.StructType([right.schema[c] for c in value_cols])
    q = F.unix_micros(left_time)
    t = F.unix_micros("event_ts")
    # Left rows without a key or time stay in the pass (one read of the left
    # side), each in a group of its own, and find nothing.
    has_key = F.col(left_key).isNotNull() & left_time.isNotNull()
    lefts = left.select(
        F.col(left_key).alias("_k"),
        F.when(has_key, F.floor(q / F.lit(slice_micros)).cast("long"))
        .otherwise(-1 - F.monotonically_increasing_id()).alias("_s"),
        q.alias("_t"), F.lit(1).alias("_side"), F.lit(None).cast("string").alias("_cid"),
        F.struct(*[F.col(c) for c in left.columns]).alias("_l"),
        F.lit(None).cast(value_type).alias("_r"))
    rights = right.where(F.col(right_key).isNotNull() & F.col("event_ts").isNotNull()).select(
        F.col(right_key).alias("_k"),
        F.explode(F.sequence(F.floor(t / F.lit(slice_micros)).cast("long"),
                             F.floor(t / F.lit(slice_micros)).cast("long") + F.lit(copies))).alias("_s"),
        t.alias("_t"), F.lit(0).alias("_side"), F.col("claim_id").alias("_cid"),
        F.lit(None).cast(T.StructType([left.schema[c] for c in left.columns])).alias("_l"),
        F.struct(*[F.col(c) for c in value_cols]).alias("_r"))
    w = (Window.partitionBy("_k", "_s")
         .orderBy("_t", "_side", F.col("_cid").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, 0))
    matched = (lefts.unionByName(rights)
               .select("_side", "_k", "_t", "_l", F.last("_r", ignorenulls=True).over(w).alias("_m"))
               .where(F.col("_side") == 1))
    fresh = (F.col("_k").isNotNull() & F.col("_t").isNotNull()
             & (F.unix_micros(F.col("_m.event_ts")) >= F.col("_t") - F.lit(lookback_micros)))
    return matched.select("_l.*", *[F.when(fresh, F.col(f"_m.{c}")).alias(prefix + c) for c in value_cols])


def view_rows(views: DataFrame, view: str) -> DataFrame:
    return views.where(F.col("view") == F.lit(view)).drop("view")
