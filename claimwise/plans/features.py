"""Feature-store jobs: views, snapshots, incremental refreshes and
point-in-time lookups for score requests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.timecols import utc_timestamp_literal
from claimwise.operators import claim_history, feature_store as fs, requests as rq
from claimwise.plans.claims import PARSED_CLAIMS_SQL, featured_claims_once, parsed_claims
from claimwise.session import materialize, run_dir
from claimwise.sources import tables
from claimwise.sources.refreshes import RefreshStore
from claimwise.sources.versions import SnapshotStore

# Parameters of the scheduled refreshes reproduced by the jobs below.
LATEST_END = "2026-02-15 12:00:00"
INCREMENTAL_OLD = ("2026-02-01 00:00:00", "2026-02-15 00:00:00")
INCREMENTAL_SLICE = ("2026-02-14 22:00:00", "2026-02-16 00:00:00")
REPLAY_REFRESHES = ("2026-02-01 01:00:00", "2026-03-06 00:00:00")
ONLINE_REFRESHES = ("2026-02-01 00:00:00", "2026-02-20 06:00:00")


def views(spark: SparkSession, root: str) -> DataFrame:
    """The three stacked feature views projected from gold, materialised once
    in the shared folder (the offline feature table every job reads)."""
    return views_of(materialize(claim_history.trailing_features(featured_claims_once(spark, root))))


def views_of(gold: DataFrame) -> DataFrame:
    """The stacked feature views of a gold table, which is read once per view."""
    return materialize(fs.feature_views(gold, claim_history.policy_activity(gold)))


def feature_views(spark: SparkSession, root: str) -> DataFrame:
    """The member, provider and policy feature views, stacked, with their declared types."""
    return views(spark, root)


def materialize_latest(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot of the refresh at 2026-02-15 12:00 over its 120-minute lookback."""
    end = utc_timestamp_literal(LATEST_END)
    start = end - F.expr("INTERVAL 120 MINUTES")
    return fs.materialize_latest(views(spark, root), start, end)


def materialize_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Fold an overlapping day-long slice into the snapshot of the first two
    weeks, writing the result as a new snapshot version next to the old one."""
    rows = views(spark, root)
    store = SnapshotStore(spark, run_dir(spark, "snapshots"))
    old = fs.materialize_latest(rows, *[utc_timestamp_literal(t) for t in INCREMENTAL_OLD])
    old_version = store.write(old)
    new_rows = fs.in_range(rows, *[utc_timestamp_literal(t) for t in INCREMENTAL_SLICE])
    new_version = store.write(fs.fold_slice(store.read(old_version), new_rows))
    return store.read(new_version)


def refresh_hourly(store: RefreshStore, view_rows: DataFrame, first: str, last: str) -> list[int]:
    """Refresh the online snapshot at every full hour in [first, last] (UTC text).

    A scheduler calls it every hour with ``first == last``; a longer range catches
    up on missed hours or replays a period in one pass.  Each refresh becomes a
    version of its own.  Hours up to the newest complete version are done and
    skipped, so a call repeated after a crash carries on where it stopped.
    Returns the new versions.
    """
    latest = store.latest()
    hours = [h for h in _full_hours(first, last) if latest is None or h > latest["refreshed_at"]]
    if not hours:
        return []
    times = [h.strftime("%Y-%m-%d %H:%M:%S") for h in hours]
    before = store.read() if latest else view_rows.limit(0)
    changes = fs.refresh_changes(view_rows, before, *[utc_timestamp_literal(t) for t in (times[0], times[-1])])
    return store.commit(store.write_changes(changes), times)


def _full_hours(first: str, last: str) -> list[datetime]:
    start, end = datetime.fromisoformat(first), datetime.fromisoformat(last)
    if start.minute or start.second or start.microsecond:
        raise ValueError(f"refreshes run at full hours, not at {first}")
    return [start + timedelta(hours=i) for i in range(int((end - start) / timedelta(hours=1)) + 1)]


def replayed_refreshes(spark: SparkSession, root: str) -> RefreshStore:
    """A new store with every hourly refresh of the whole period."""
    store = RefreshStore(spark, run_dir(spark, "replayed-refreshes"))
    refresh_hourly(store, views(spark, root), *REPLAY_REFRESHES)
    return store


def hourly_materialization_replay(spark: SparkSession, root: str) -> DataFrame:
    """Every hourly refresh of the period, each kept as a version; the final snapshot."""
    return replayed_refreshes(spark, root).read()


def feature_refresh_history(spark: SparkSession, root: str) -> DataFrame:
    """Per hourly refresh and view: entities held, changed and fresh, and the newest event time."""
    store = replayed_refreshes(spark, root)
    return fs.refresh_history(store.changes(), store.commits())


def publish_online_features(spark: SparkSession, root: str) -> RefreshStore:
    """A new store with the hourly refreshes up to 2026-02-20 06:00."""
    store = RefreshStore(spark, run_dir(spark, "online-features"))
    refresh_hourly(store, views(spark, root), *ONLINE_REFRESHES)
    return store


def materialize_online_features(spark: SparkSession, root: str) -> DataFrame:
    """The online snapshot as readers see it: the newest complete version."""
    return publish_online_features(spark, root).read()


def checked_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every score request with its typed fields or rejection reason."""
    return rq.validate_requests(tables.score_requests(spark, root))


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every score request checked, defaults applied, rejected ones with a reason."""
    return checked_requests(spark, root)


def looked_up(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests with the features of the hourly snapshot before each."""
    return rq.lookup_features(rq.valid_requests(checked_requests(spark, root)), views(spark, root))


def lookup_features(spark: SparkSession, root: str) -> DataFrame:
    """Member and provider features of each valid request from the snapshot of the hour before it."""
    return looked_up(spark, root).select(
        "request_id", "claim_id", "member_id", "provider_id", "received_at",
        *rq.MEMBER_LOOKUP, *rq.PROVIDER_LOOKUP)


def feature_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per day: lookups that found member features, provider features or nothing."""
    return rq.feature_coverage(looked_up(spark, root))


def _point_in_time(valid: DataFrame, rows: DataFrame, view_name: str) -> DataFrame:
    view = fs.VIEWS[view_name]
    right = fs.view_rows(rows, view_name).select(
        "entity_id", "event_ts", "claim_id", *[stored for _, stored, _ in view.fields])
    prefix = f"_{view_name}_"
    out = fs.as_of_join(valid, view.entity, F.col("received_at"), right, "entity_id", view.ttl_micros, prefix)
    for feature, stored, dtype in view.fields:
        out = out.withColumn(feature, F.col(prefix + stored).cast(dtype))
    return out.withColumnRenamed(prefix + "event_ts", f"{view_name}_event_ts").drop(
        *[prefix + c for c in ("claim_id", "claim_count", "amount_sum", "amount_avg")])


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """For each valid request, the member's newest feature row within the one-hour TTL."""
    valid = rq.valid_requests(checked_requests(spark, root))
    out = _point_in_time(valid, views(spark, root), fs.MEMBER_VIEW)
    return out.select("request_id", "member_id", "received_at",
                      F.col(f"{fs.MEMBER_VIEW}_event_ts").alias("feature_event_ts"), *rq.MEMBER_LOOKUP)


def serving_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per feature, how far the values served from the hourly snapshot lag behind those at request time."""
    names = rq.MEMBER_LOOKUP + rq.PROVIDER_LOOKUP
    rows = views(spark, root)
    served = rq.lookup_features(rq.valid_requests(checked_requests(spark, root)), rows).select(
        "request_id", "member_id", "provider_id", "received_at", *[F.col(n).alias(f"served_{n}") for n in names])
    both = _point_in_time(_point_in_time(served, rows, fs.MEMBER_VIEW), rows, fs.PROVIDER_VIEW)
    return rq.serving_skew(both, names)


def point_in_time_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Labelled requests with the member and provider features each could have
    seen at its arrival, written as a Parquet training table."""
    valid = rq.valid_requests(checked_requests(spark, root))
    labels = (parsed_claims(spark, root).where(F.col("label_should_decline").isNotNull()
                                              & F.col("claim_id").isNotNull())
              .groupBy("claim_id").agg(F.max("label_should_decline").alias("label")))
    labelled = valid.join(labels, "claim_id")
    rows = views(spark, root)
    out = _point_in_time(_point_in_time(labelled, rows, fs.MEMBER_VIEW), rows, fs.PROVIDER_VIEW)
    out = rq.request_claim_features(out)
    zero = {c: 0 for c in rq.MEMBER_LOOKUP + rq.PROVIDER_LOOKUP}
    table = out.fillna(zero).select(
        "request_id", "claim_id", "received_at", "log_claim_amount", "is_api", "no_attachments",
        *[F.col(c).cast("long" if "count" in c else "float").alias(c) for c in zero],
        F.col("label").cast("int").alias("label"))
    path = run_dir(spark, "training-set")
    table.write.parquet(path)
    return spark.read.parquet(path)


def online_features(store: RefreshStore, entity_rows: DataFrame, refs: list[str]) -> DataFrame:
    """Fetch ``view:feature`` values for entity rows from the newest complete
    snapshot version; an undeclared feature name is an error.  A miss is null."""
    resolved = fs.resolve_feature_refs(refs)
    out = entity_rows
    for view in {v.name: v for v, _, _ in resolved}.values():
        wanted = [(f, stored) for v, f, stored in resolved if v.name == view.name]
        right = store.entities(view.name).select(
            F.col("entity_id").alias(view.entity), *[F.col(s).alias(f"{view.name}__{f}") for f, s in wanted])
        out = out.join(right, view.entity, "left")
    return out


def online_feature_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Member and provider features of every valid request from the newest complete
    snapshot version, as the scoring service's online lookup reads them."""
    store = publish_online_features(spark, root)
    store.write_full()
    names = [(view, feature) for view, features in ((fs.MEMBER_VIEW, rq.MEMBER_LOOKUP), (fs.PROVIDER_VIEW, rq.PROVIDER_LOOKUP))
             for feature in features]
    requests = rq.valid_requests(checked_requests(spark, root)).select("request_id", "member_id", "provider_id", "policy_id")
    found = online_features(store, requests, [f"{view}:{feature}" for view, feature in names])
    return found.select("request_id", "member_id", "provider_id", "policy_id",
                        *[F.col(f"{view}__{feature}").alias(feature) for view, feature in names])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.


# Gold rows, policy activity and the stacked feature views.
VIEWS_SQL = PARSED_CLAIMS_SQL + """
, g AS (
  SELECT *,
    CASE WHEN member_id IS NOT NULL AND event_ts IS NOT NULL THEN count(*) OVER wm END AS mn,
    CASE WHEN member_id IS NOT NULL AND event_ts IS NOT NULL THEN sum(claim_amount) OVER wm END AS ms,
    CASE WHEN member_id IS NOT NULL AND event_ts IS NOT NULL THEN avg(claim_amount) OVER wm END AS ma,
    CASE WHEN provider_id IS NOT NULL AND event_ts IS NOT NULL THEN count(*) OVER wp END AS pn,
    CASE WHEN provider_id IS NOT NULL AND event_ts IS NOT NULL THEN avg(claim_amount) OVER wp END AS pa,
    CASE WHEN policy_id IS NOT NULL AND event_ts IS NOT NULL THEN count(*) OVER wq END AS qn,
    CASE WHEN policy_id IS NOT NULL AND event_ts IS NOT NULL THEN coalesce(sum(claim_amount) OVER wq, 0) END AS qs
  FROM claims
  WINDOW wm AS (PARTITION BY member_id ORDER BY epoch_us(event_ts) RANGE BETWEEN 1799999999 PRECEDING AND CURRENT ROW),
         wp AS (PARTITION BY provider_id ORDER BY epoch_us(event_ts) RANGE BETWEEN 1799999999 PRECEDING AND CURRENT ROW),
         wq AS (PARTITION BY policy_id ORDER BY epoch_us(event_ts) RANGE BETWEEN 1799999999 PRECEDING AND CURRENT ROW)
), views AS (
  SELECT 'member_features' AS view, member_id AS entity_id, event_ts, claim_id, mn AS claim_count,
         CAST(coalesce(ms, 0) AS FLOAT) AS amount_sum, CAST(coalesce(ma, 0) AS FLOAT) AS amount_avg
  FROM g WHERE member_id IS NOT NULL AND event_ts IS NOT NULL
  UNION ALL
  SELECT 'provider_features', provider_id, event_ts, claim_id, pn, CAST(NULL AS FLOAT),
         CAST(coalesce(pa, 0) AS FLOAT)
  FROM g WHERE provider_id IS NOT NULL AND event_ts IS NOT NULL
  UNION ALL
  SELECT 'policy_features', policy_id, event_ts, claim_id, qn, CAST(qs AS FLOAT), CAST(NULL AS FLOAT)
  FROM g WHERE policy_id IS NOT NULL AND event_ts IS NOT NULL
)
"""

FEATURE_VIEWS_SQL = VIEWS_SQL + "SELECT * FROM views"

_NEWEST = """
SELECT view, entity_id, n.event_ts AS event_ts, n.claim_id AS claim_id, n.claim_count AS claim_count,
       n.amount_sum AS amount_sum, n.amount_avg AS amount_avg
FROM (SELECT view, entity_id, max(struct_pack(event_ts, claim_id, claim_count, amount_sum, amount_avg)) AS n
      FROM views WHERE event_ts >= TIMESTAMPTZ '{start}+00' AND event_ts <= TIMESTAMPTZ '{end}+00'
      GROUP BY view, entity_id)
"""

MATERIALIZE_LATEST_SQL = VIEWS_SQL + _NEWEST.format(start="2026-02-15 10:00:00", end="2026-02-15 12:00:00")
MATERIALIZE_INCREMENTAL_SQL = VIEWS_SQL + _NEWEST.format(start="2026-02-01 00:00:00", end="2026-02-16 00:00:00")
HOURLY_MATERIALIZATION_REPLAY_SQL = VIEWS_SQL + _NEWEST.format(start="2026-01-31 23:00:00",
                                                               end="2026-03-06 00:00:00")
MATERIALIZE_ONLINE_FEATURES_SQL = VIEWS_SQL + _NEWEST.format(start="2026-01-31 22:00:00",
                                                             end="2026-02-20 06:00:00")

# Every score request with its rejection reason and typed fields.
CHECKED_REQUESTS_SQL = r"""
, req AS (
  SELECT request_id, received_at, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM score_requests
), typed AS (
  SELECT request_id, received_at, j,
    coalesce(json_type(j, '$.claim_id') = 'VARCHAR' AND json_type(j, '$.member_id') = 'VARCHAR'
      AND json_type(j, '$.provider_id') = 'VARCHAR' AND json_type(j, '$.policy_id') = 'VARCHAR', false) AS ids_ok,
    CASE WHEN json_type(j, '$.claim_amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
           THEN TRY_CAST(json_extract(j, '$.claim_amount') AS DOUBLE)
         WHEN json_type(j, '$.claim_amount') = 'VARCHAR'
           AND regexp_matches(json_extract_string(j, '$.claim_amount'), '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
           THEN TRY_CAST(trim(json_extract_string(j, '$.claim_amount')) AS DOUBLE) END AS amount,
    CASE WHEN json_type(j, '$.channel') IS NULL OR json_type(j, '$.channel') = 'NULL' THEN 'api'
         WHEN json_type(j, '$.channel') = 'VARCHAR' THEN json_extract_string(j, '$.channel') END AS chan,
    CASE WHEN json_type(j, '$.attachments_count') IS NULL OR json_type(j, '$.attachments_count') = 'NULL' THEN 0
         WHEN json_type(j, '$.attachments_count') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract(j, '$.attachments_count') AS INTEGER)
         WHEN json_type(j, '$.attachments_count') = 'VARCHAR'
           AND regexp_matches(json_extract_string(j, '$.attachments_count'), '^\s*[+-]?\d+\s*$')
           THEN TRY_CAST(trim(json_extract_string(j, '$.attachments_count')) AS INTEGER) END AS att
  FROM req
), checked AS (
  SELECT *, CASE WHEN j IS NULL THEN 'bad_json' WHEN NOT ids_ok THEN 'missing_id'
                 WHEN amount IS NULL OR NOT isfinite(amount) OR amount <= -1 THEN 'bad_amount'
                 WHEN chan IS NULL THEN 'bad_channel' WHEN att IS NULL THEN 'bad_attachments' END AS reject_reason
  FROM typed
), valid AS (
  SELECT request_id, received_at, json_extract_string(j, '$.claim_id') AS claim_id,
         json_extract_string(j, '$.member_id') AS member_id, json_extract_string(j, '$.provider_id') AS provider_id,
         json_extract_string(j, '$.policy_id') AS policy_id, amount AS claim_amount, chan AS channel,
         att AS attachments_count
  FROM checked WHERE reject_reason IS NULL
)
"""

VALIDATE_REQUESTS_SQL = "WITH dummy AS (SELECT 1)" + CHECKED_REQUESTS_SQL + """
SELECT request_id, received_at,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(j, '$.claim_id') END AS claim_id,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(j, '$.member_id') END AS member_id,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(j, '$.provider_id') END AS provider_id,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(j, '$.policy_id') END AS policy_id,
  CASE WHEN reject_reason IS NULL THEN amount END AS claim_amount,
  CASE WHEN reject_reason IS NULL THEN chan END AS channel,
  CASE WHEN reject_reason IS NULL THEN att END AS attachments_count,
  reject_reason
FROM checked
"""

# The snapshot after each refresh, counted per view, and compared with the one before.
FEATURE_REFRESH_HISTORY_SQL = VIEWS_SQL + """
, refreshes AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-01 01:00:00+00', TIMESTAMPTZ '2026-03-06 00:00:00+00',
                                              INTERVAL 1 HOUR)) AS h),
folded AS (  -- the refresh that folds a row first
  SELECT view, entity_id, greatest(date_trunc('hour', event_ts + INTERVAL 3599999999 MICROSECOND),
                                   TIMESTAMPTZ '2026-02-01 01:00:00+00') AS h,
         struct_pack(event_ts, claim_id) AS n
  FROM views WHERE event_ts >= TIMESTAMPTZ '2026-01-31 23:00:00+00' AND event_ts <= TIMESTAMPTZ '2026-03-06 00:00:00+00'
), slices AS (SELECT view, entity_id, h, max(n) AS n FROM folded GROUP BY ALL),
seen AS (SELECT view, entity_id, min(h) AS since FROM slices GROUP BY ALL),
held AS (  -- every entity in every version from its first one on
  SELECT r.h, s.view, s.entity_id,
         (SELECT max(n) FROM slices x WHERE x.view = s.view AND x.entity_id = s.entity_id AND x.h <= r.h) AS n
  FROM seen s JOIN refreshes r ON r.h >= s.since
), compared AS (
  SELECT *, lag(n) OVER (PARTITION BY view, entity_id ORDER BY h) AS before FROM held
)
SELECT h AS refreshed_at, view, count(*) AS entities, count_if(before IS NULL OR n IS DISTINCT FROM before) AS changed,
       count_if(n.event_ts >= h - INTERVAL 1 HOUR) AS fresh, max(n.event_ts) AS newest_event_ts
FROM compared GROUP BY h, view
"""

# Member and provider snapshot rows of the hour before each valid request.
LOOKUP_SQL = VIEWS_SQL + CHECKED_REQUESTS_SQL + """
, hours AS (SELECT DISTINCT date_trunc('hour', received_at) AS h FROM valid),
snap AS (
  SELECT h, view, entity_id, max(struct_pack(event_ts, claim_id, claim_count, amount_sum, amount_avg)) AS n
  FROM hours JOIN views ON views.event_ts >= h - INTERVAL 120 MINUTE AND views.event_ts < h
  WHERE view IN ('member_features', 'provider_features')
  GROUP BY h, view, entity_id
), looked AS (
  SELECT v.request_id, v.claim_id, v.member_id, v.provider_id, v.policy_id, v.received_at,
         v.claim_amount, v.channel, v.attachments_count,
         CASE WHEN m.n.event_ts >= v.received_at - INTERVAL 1 HOUR THEN m.n END AS mf,
         CASE WHEN p.n.event_ts >= v.received_at - INTERVAL 1 HOUR THEN p.n END AS pf
  FROM valid v
  LEFT JOIN snap m ON m.view = 'member_features' AND m.entity_id = v.member_id AND m.h = date_trunc('hour', v.received_at)
  LEFT JOIN snap p ON p.view = 'provider_features' AND p.entity_id = v.provider_id AND p.h = date_trunc('hour', v.received_at)
)
"""

LOOKUP_FEATURES_SQL = LOOKUP_SQL + """
SELECT request_id, claim_id, member_id, provider_id, received_at,
       mf.claim_count AS member_claim_count_30m, mf.amount_sum AS member_claim_amount_sum_30m,
       mf.amount_avg AS member_claim_amount_avg_30m, pf.claim_count AS provider_claim_count_30m,
       pf.amount_avg AS provider_claim_amount_avg_30m
FROM looked
"""

_SKEW = """
SELECT '{name}' AS feature, count(*) AS requests, count_if(served.{value} IS NULL) AS served_missing,
       count_if(current_.{value} IS NULL) AS current_missing, avg(coalesce(CAST(served.{value} AS DOUBLE), 0)) AS mean_served,
       avg(coalesce(CAST(current_.{value} AS DOUBLE), 0)) AS mean_current,
       avg(abs(coalesce(CAST(served.{value} AS DOUBLE), 0) - coalesce(CAST(current_.{value} AS DOUBLE), 0))) AS mean_abs_gap
FROM (SELECT l.{side}f AS served, p.n AS current_ FROM looked l LEFT JOIN p{side} p USING (request_id))
"""

FEATURE_COVERAGE_SQL = LOOKUP_SQL + """
SELECT CAST(received_at AS DATE) AS day, count(*) AS lookups, count_if(mf IS NOT NULL) AS member_hits,
       count_if(pf IS NOT NULL) AS provider_hits, count_if(mf IS NULL AND pf IS NULL) AS all_missing
FROM looked GROUP BY 1
"""

# Newest view row within the TTL at each valid request's arrival.
_PIT = """
  SELECT v.request_id, max(struct_pack(f.event_ts, f.claim_id, f.claim_count, f.amount_sum, f.amount_avg)) AS n
  FROM valid v JOIN views f ON f.view = '{view}' AND f.entity_id = v.{key}
    AND f.event_ts >= v.received_at - INTERVAL 1 HOUR AND f.event_ts <= v.received_at
  GROUP BY v.request_id
"""

POINT_IN_TIME_FEATURES_SQL = VIEWS_SQL + CHECKED_REQUESTS_SQL + ", pit AS (" + _PIT.format(
    view="member_features", key="member_id") + """)
SELECT v.request_id, v.member_id, v.received_at, pit.n.event_ts AS feature_event_ts,
       pit.n.claim_count AS member_claim_count_30m, pit.n.amount_sum AS member_claim_amount_sum_30m,
       pit.n.amount_avg AS member_claim_amount_avg_30m
FROM valid v LEFT JOIN pit USING (request_id)
"""

POINT_IN_TIME_TRAINING_SET_SQL = VIEWS_SQL + CHECKED_REQUESTS_SQL + ", pm AS (" + _PIT.format(
    view="member_features", key="member_id") + "), pp AS (" + _PIT.format(
    view="provider_features", key="provider_id") + """),
labels AS (SELECT claim_id, max(label_should_decline) AS label FROM parsed
           WHERE label_should_decline IS NOT NULL AND claim_id IS NOT NULL GROUP BY claim_id)
SELECT v.request_id, v.claim_id, v.received_at,
       CASE WHEN v.claim_amount > -1 THEN ln(1 + v.claim_amount) END AS log_claim_amount,
       CASE WHEN v.channel = 'api' THEN 1 ELSE 0 END AS is_api,
       CASE WHEN v.attachments_count = 0 THEN 1 ELSE 0 END AS no_attachments,
       coalesce(pm.n.claim_count, 0) AS member_claim_count_30m,
       coalesce(pm.n.amount_sum, 0) AS member_claim_amount_sum_30m,
       coalesce(pm.n.amount_avg, 0) AS member_claim_amount_avg_30m,
       coalesce(pp.n.claim_count, 0) AS provider_claim_count_30m,
       coalesce(pp.n.amount_avg, 0) AS provider_claim_amount_avg_30m,
       l.label
FROM valid v JOIN labels l USING (claim_id) LEFT JOIN pm USING (request_id) LEFT JOIN pp USING (request_id)
"""

SERVING_SKEW_SQL = (LOOKUP_SQL + ", pm AS (" + _PIT.format(view="member_features", key="member_id") + "), pp AS ("
                    + _PIT.format(view="provider_features", key="provider_id") + ")" + " UNION ALL ".join(
                        _SKEW.format(side=name[0], value=value, name=name) for name, value in [
                            ("member_claim_count_30m", "claim_count"), ("member_claim_amount_sum_30m", "amount_sum"),
                            ("member_claim_amount_avg_30m", "amount_avg"), ("provider_claim_count_30m", "claim_count"),
                            ("provider_claim_amount_avg_30m", "amount_avg")]))
