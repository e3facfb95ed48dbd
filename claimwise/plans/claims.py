"""Claim jobs: parsing, derived columns, window aggregates and trailing features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwise.operators import claim_history, claims, windows
from claimwise.session import materialize
from claimwise.sources import tables


def parsed_claims(spark: SparkSession, root: str) -> DataFrame:
    """Every claim message parsed into the twelve bronze columns."""
    return claims.parse_claims(tables.claim_messages(spark, root))


def featured_claims(spark: SparkSession, root: str) -> DataFrame:
    return claims.with_claim_features(parsed_claims(spark, root))


def featured_claims_once(spark: SparkSession, root: str) -> DataFrame:
    """Featured claims parsed once and kept in the shared folder, for jobs
    that read them more than once (the all-earlier-rows aggregates read their
    input twice; feature views feed two passes)."""
    return materialize(featured_claims(spark, root))


def parse_claims(spark: SparkSession, root: str) -> DataFrame:
    """Every claim message as one row of the twelve bronze columns; unparsable messages are rows of nulls."""
    return parsed_claims(spark, root)


def claim_features(spark: SparkSession, root: str) -> DataFrame:
    """Parsed claims with event time, log amount and the API and no-attachment flags."""
    return featured_claims(spark, root)


def rule_label(spark: SparkSession, root: str) -> DataFrame:
    """The labelling rule per claim: decline when at least two of three risk signals hold."""
    return claims.rule_label(parsed_claims(spark, root))


def member_window_agg(spark: SparkSession, root: str) -> DataFrame:
    """Per member and 30-minute window sliding by 5 minutes: claims, amount sum and mean."""
    return windows.member_window_agg(featured_claims(spark, root))


def provider_window_agg(spark: SparkSession, root: str) -> DataFrame:
    """Per provider and sliding window: claims and mean amount."""
    return windows.provider_window_agg(featured_claims(spark, root))


def member_window_join(spark: SparkSession, root: str) -> DataFrame:
    """Each claim with the member aggregates of all six windows that hold it."""
    return windows.member_window_join(featured_claims_once(spark, root))


def provider_window_join(spark: SparkSession, root: str) -> DataFrame:
    """Each claim with the provider aggregates of all six windows that hold it."""
    return windows.provider_window_join(featured_claims_once(spark, root))


def aligned_window_features(spark: SparkSession, root: str) -> DataFrame:
    """One gold row per claim from the earliest window holding it (at most 5 minutes ahead)."""
    return windows.aligned_window_features(featured_claims_once(spark, root))


def trailing_features(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows: member and provider features over the 30 minutes up to each claim."""
    return claim_history.trailing_features(featured_claims_once(spark, root))


def claim_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Seconds since the member's previous claim and the member's claims in the last hour."""
    return claim_history.claim_velocity(featured_claims_once(spark, root))


def attachment_pattern(spark: SparkSession, root: str) -> DataFrame:
    """The member's trailing share of claims without attachments and mean attachment count."""
    return claim_history.attachment_pattern(featured_claims_once(spark, root))


def provider_risk(spark: SparkSession, root: str) -> DataFrame:
    """The share of the provider's earlier claims labelled for decline."""
    return claim_history.provider_risk(featured_claims_once(spark, root))


def policy_activity(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 30-minute claim count and amount per policy."""
    return claim_history.policy_activity(featured_claims_once(spark, root))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Daily population stability index of the log amount against the first week."""
    from claimwise.operators import monitoring
    return monitoring.log_amount_drift(featured_claims(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw claim_messages table.

# The twelve bronze columns parsed from each message, plus the four derived
# claim feature columns.
PARSED_CLAIMS_SQL = r"""
WITH msg AS (
  SELECT CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt, timestamp AS arrived_at FROM claim_messages
), obj AS (
  SELECT CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j, arrived_at FROM msg
), parsed AS (
  SELECT
    json_extract_string(j, '$.claim_id') AS claim_id,
    json_extract_string(j, '$.member_id') AS member_id,
    json_extract_string(j, '$.policy_id') AS policy_id,
    json_extract_string(j, '$.provider_id') AS provider_id,
    CASE WHEN json_type(j, '$.claim_amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
         THEN CAST(json_extract(j, '$.claim_amount') AS DOUBLE) END AS claim_amount,
    json_extract_string(j, '$.currency') AS currency,
    json_extract_string(j, '$.diagnosis_code') AS diagnosis_code,
    json_extract_string(j, '$.procedure_code') AS procedure_code,
    json_extract_string(j, '$.channel') AS channel,
    CASE WHEN json_type(j, '$.attachments_count') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '$.attachments_count') AS INTEGER) END AS attachments_count,
    json_extract_string(j, '$.submit_ts') AS submit_ts,
    CASE WHEN json_type(j, '$.label_should_decline') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '$.label_should_decline') AS INTEGER) END AS label_should_decline,
    arrived_at
  FROM obj
), claims AS (
  SELECT *,
    CASE WHEN regexp_matches(submit_ts, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
         THEN TRY_CAST(CASE WHEN regexp_matches(submit_ts, '(Z|[+-]\d{2}:\d{2})$') THEN submit_ts
                            ELSE submit_ts || '+00:00' END AS TIMESTAMPTZ) END AS event_ts,
    CASE WHEN claim_amount > -1 THEN ln(1 + claim_amount) END AS log_claim_amount,
    CASE WHEN channel = 'api' THEN 1 ELSE 0 END AS is_api,
    CASE WHEN attachments_count = 0 THEN 1 ELSE 0 END AS no_attachments
  FROM parsed
)
"""

PARSE_CLAIMS_SQL = PARSED_CLAIMS_SQL + """
SELECT claim_id, member_id, policy_id, provider_id, claim_amount, currency, diagnosis_code,
       procedure_code, channel, attachments_count, submit_ts, label_should_decline
FROM parsed
"""

CLAIM_FEATURES_SQL = PARSED_CLAIMS_SQL + "SELECT * EXCLUDE (arrived_at) FROM claims"

RULE_LABEL_SQL = PARSED_CLAIMS_SQL + """
SELECT claim_id, claim_amount, procedure_code, channel, attachments_count, label_should_decline,
       hits, CASE WHEN hits >= 2 THEN 1 ELSE 0 END AS rule_label
FROM (
  SELECT *, CAST((CASE WHEN claim_amount > 3000 THEN 1 ELSE 0 END)
              + (CASE WHEN procedure_code = 'P900' THEN 1 ELSE 0 END)
              + (CASE WHEN channel = 'api' AND attachments_count = 0 THEN 1 ELSE 0 END) AS INTEGER) AS hits
  FROM parsed)
"""

# Window starts of the six 30-minute windows (sliding by 5) holding each row.
_WINDOW_ROWS = """
, windowed AS (
  SELECT c.*, to_timestamp((floor(epoch_us(event_ts) / 300000000) * 300000000 - k * 300000000) / 1e6) AS window_start
  FROM claims c, range(6) AS r(k)
  WHERE event_ts IS NOT NULL
)
"""

MEMBER_WINDOW_AGG_SQL = PARSED_CLAIMS_SQL + _WINDOW_ROWS + """
SELECT member_id, window_start, window_start + INTERVAL 30 MINUTE AS window_end,
       count(*) AS member_claim_count_30m, sum(claim_amount) AS member_claim_amount_sum_30m,
       avg(claim_amount) AS member_claim_amount_avg_30m
FROM windowed WHERE member_id IS NOT NULL
GROUP BY member_id, window_start
"""

PROVIDER_WINDOW_AGG_SQL = PARSED_CLAIMS_SQL + _WINDOW_ROWS + """
SELECT provider_id, window_start, window_start + INTERVAL 30 MINUTE AS window_end,
       count(*) AS provider_claim_count_30m, avg(claim_amount) AS provider_claim_amount_avg_30m
FROM windowed WHERE provider_id IS NOT NULL
GROUP BY provider_id, window_start
"""

MEMBER_WINDOW_JOIN_SQL = PARSED_CLAIMS_SQL + _WINDOW_ROWS + """
, agg AS (
  SELECT member_id, window_start, count(*) AS n, sum(claim_amount) AS s, avg(claim_amount) AS a
  FROM windowed WHERE member_id IS NOT NULL GROUP BY member_id, window_start
)
SELECT w.claim_id, w.member_id, w.event_ts, w.claim_amount, w.window_start,
       w.window_start + INTERVAL 30 MINUTE AS window_end,
       agg.n AS member_claim_count_30m, agg.s AS member_claim_amount_sum_30m,
       agg.a AS member_claim_amount_avg_30m
FROM windowed w LEFT JOIN agg ON w.member_id = agg.member_id AND w.window_start = agg.window_start
UNION ALL
SELECT claim_id, member_id, event_ts, claim_amount, NULL, NULL, NULL, NULL, NULL
FROM claims WHERE event_ts IS NULL
"""

PROVIDER_WINDOW_JOIN_SQL = PARSED_CLAIMS_SQL + _WINDOW_ROWS + """
, agg AS (
  SELECT provider_id, window_start, count(*) AS n, avg(claim_amount) AS a
  FROM windowed WHERE provider_id IS NOT NULL GROUP BY provider_id, window_start
)
SELECT w.claim_id, w.provider_id, w.event_ts, w.claim_amount, w.window_start,
       w.window_start + INTERVAL 30 MINUTE AS window_end,
       agg.n AS provider_claim_count_30m, agg.a AS provider_claim_amount_avg_30m
FROM windowed w LEFT JOIN agg ON w.provider_id = agg.provider_id AND w.window_start = agg.window_start
UNION ALL
SELECT claim_id, provider_id, event_ts, claim_amount, NULL, NULL, NULL, NULL
FROM claims WHERE event_ts IS NULL
"""

_GOLD_SELECT = """
SELECT claim_id, member_id, provider_id, policy_id, event_ts, claim_amount, log_claim_amount,
       is_api, no_attachments,
       coalesce(mn, 0) AS member_claim_count_30m, coalesce(ms, 0) AS member_claim_amount_sum_30m,
       coalesce(ma, 0) AS member_claim_amount_avg_30m, coalesce(pn, 0) AS provider_claim_count_30m,
       coalesce(pa, 0) AS provider_claim_amount_avg_30m, label_should_decline AS label
"""

ALIGNED_WINDOW_FEATURES_SQL = PARSED_CLAIMS_SQL + _WINDOW_ROWS + """
, m AS (SELECT member_id AS m_key, window_start AS m_ws, count(*) mn, sum(claim_amount) ms, avg(claim_amount) ma
        FROM windowed WHERE member_id IS NOT NULL GROUP BY ALL),
p AS (SELECT provider_id AS p_key, window_start AS p_ws, count(*) pn, avg(claim_amount) pa
      FROM windowed WHERE provider_id IS NOT NULL GROUP BY ALL),
c AS (SELECT *, to_timestamp((floor(epoch_us(event_ts) / 300000000) * 300000000 - 1500000000) / 1e6) AS ws
      FROM claims)
""" + _GOLD_SELECT + """
FROM c LEFT JOIN m ON c.member_id = m.m_key AND c.ws = m.m_ws
       LEFT JOIN p ON c.provider_id = p.p_key AND c.ws = p.p_ws
"""

TRAILING_FEATURES_SQL = PARSED_CLAIMS_SQL + """
, c AS (
  SELECT *,
    CASE WHEN member_id IS NOT NULL AND event_ts IS NOT NULL THEN count(*) OVER wm END AS mn,
    CASE WHEN member_id IS NOT NULL AND event_ts IS NOT NULL THEN sum(claim_amount) OVER wm END AS ms,
    CASE WHEN member_id IS NOT NULL AND event_ts IS NOT NULL THEN avg(claim_amount) OVER wm END AS ma,
    CASE WHEN provider_id IS NOT NULL AND event_ts IS NOT NULL THEN count(*) OVER wp END AS pn,
    CASE WHEN provider_id IS NOT NULL AND event_ts IS NOT NULL THEN avg(claim_amount) OVER wp END AS pa
  FROM claims
  WINDOW wm AS (PARTITION BY member_id ORDER BY epoch_us(event_ts) RANGE BETWEEN 1799999999 PRECEDING AND CURRENT ROW),
         wp AS (PARTITION BY provider_id ORDER BY epoch_us(event_ts) RANGE BETWEEN 1799999999 PRECEDING AND CURRENT ROW)
)
""" + _GOLD_SELECT + " FROM c"

CLAIM_VELOCITY_SQL = PARSED_CLAIMS_SQL + """
, c AS (SELECT claim_id, member_id, event_ts, epoch_us(event_ts) AS us FROM claims
        WHERE member_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT claim_id, member_id, event_ts,
  (us - max(us) OVER (PARTITION BY member_id ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 1e6
    AS seconds_since_prev,
  count(*) OVER (PARTITION BY member_id ORDER BY us RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
    AS member_claims_1h
FROM c
"""

ATTACHMENT_PATTERN_SQL = PARSED_CLAIMS_SQL + """
, c AS (SELECT claim_id, member_id, event_ts, attachments_count, epoch_us(event_ts) AS us FROM claims
        WHERE member_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT claim_id, member_id, event_ts,
  CAST(sum(CASE WHEN attachments_count = 0 THEN 1 ELSE 0 END) OVER w AS DOUBLE)
    / nullif(count(attachments_count) OVER w, 0) AS no_attachment_share,
  avg(attachments_count) OVER w AS mean_attachments
FROM c
WINDOW w AS (PARTITION BY member_id ORDER BY us RANGE BETWEEN 1799999999 PRECEDING AND CURRENT ROW)
"""

PROVIDER_RISK_SQL = PARSED_CLAIMS_SQL + """
, c AS (SELECT claim_id, provider_id, event_ts, label_should_decline, epoch_us(event_ts) AS us FROM claims
        WHERE provider_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT claim_id, provider_id, event_ts,
  coalesce(count(label_should_decline) OVER w, 0) AS provider_history,
  avg(label_should_decline) OVER w AS provider_risk
FROM c
WINDOW w AS (PARTITION BY provider_id ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

POLICY_ACTIVITY_SQL = PARSED_CLAIMS_SQL + """
, c AS (SELECT claim_id, policy_id, event_ts, claim_amount, epoch_us(event_ts) AS us FROM claims
        WHERE policy_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT claim_id, policy_id, event_ts,
  count(*) OVER w AS policy_claim_count_30m,
  coalesce(sum(claim_amount) OVER w, 0) AS policy_claim_amount_sum_30m
FROM c
WINDOW w AS (PARTITION BY policy_id ORDER BY us RANGE BETWEEN 1799999999 PRECEDING AND CURRENT ROW)
"""

FEATURE_DRIFT_SQL = PARSED_CLAIMS_SQL + """
, binned AS (
  SELECT CAST(event_ts AS DATE) AS day,
         CASE WHEN log_claim_amount < 4 THEN 1 WHEN log_claim_amount < 5 THEN 2 WHEN log_claim_amount < 6 THEN 3
              WHEN log_claim_amount < 7 THEN 4 WHEN log_claim_amount < 8 THEN 5 WHEN log_claim_amount < 9 THEN 6
              WHEN log_claim_amount < 10 THEN 7 ELSE 8 END AS bin
  FROM claims WHERE log_claim_amount IS NOT NULL AND event_ts IS NOT NULL
), bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 9) r(b)),
base AS (
  SELECT b.bin, (count(x.bin) + 0.5) / ((SELECT count(*) FROM binned
                                         WHERE day >= DATE '2026-02-01' AND day < DATE '2026-02-08') + 4) AS p
  FROM bins b LEFT JOIN (SELECT * FROM binned WHERE day >= DATE '2026-02-01' AND day < DATE '2026-02-08') x
    ON x.bin = b.bin GROUP BY b.bin
), days AS (SELECT day, count(*) AS rows FROM binned WHERE day >= DATE '2026-02-08' GROUP BY day),
cur AS (
  SELECT d.day, d.rows, b.bin, (count(x.bin) + 0.5) / (d.rows + 4) AS q
  FROM days d CROSS JOIN bins b LEFT JOIN binned x ON x.day = d.day AND x.bin = b.bin
  GROUP BY d.day, d.rows, b.bin
)
SELECT day, rows, sum((q - p) * ln(q / p)) AS psi FROM cur JOIN base USING (bin) GROUP BY day, rows
"""
