"""Inference-log reports: counts, rates, score histograms and drift, latency,
traffic, model share and decision checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwise.operators import monitoring
from claimwise.sources import tables


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return tables.inference_logs(spark, root)


def log_count(spark: SparkSession, root: str) -> DataFrame:
    """Logged inferences and distinct claims."""
    return monitoring.log_count(_logs(spark, root))


def latest_inferences(spark: SparkSession, root: str) -> DataFrame:
    """The 20 newest logged inferences, newest first."""
    return monitoring.latest_inferences(_logs(spark, root))


def decision_rates(spark: SparkSession, root: str) -> DataFrame:
    """Hourly count and share of each decision."""
    return monitoring.decision_rates(_logs(spark, root))


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Ten-bin histogram of logged scores per model, empty bins included."""
    return monitoring.score_distribution(_logs(spark, root))


def score_drift(spark: SparkSession, root: str) -> DataFrame:
    """Daily population stability index of logged scores against the first week."""
    return monitoring.score_drift(_logs(spark, root))


def latency_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean, exact p50/p95/p99 and maximum latency."""
    return monitoring.latency_metrics(_logs(spark, root))


def latency_metrics_approx(spark: SparkSession, root: str) -> DataFrame:
    """Hourly latency percentiles from a bounded-memory sketch."""
    return monitoring.latency_metrics_approx(_logs(spark, root))


def traffic_volume(spark: SparkSession, root: str) -> DataFrame:
    """Scored requests per hour, empty hours as zero."""
    return monitoring.traffic_volume(_logs(spark, root))


def model_traffic_share(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of requests served by each model version and the fallback."""
    return monitoring.model_traffic_share(_logs(spark, root))


def decide(spark: SparkSession, root: str) -> DataFrame:
    """Logged scores re-decided with the service thresholds, flagging disagreements."""
    return monitoring.decide(_logs(spark, root))


def decide_policy_whatif(spark: SparkSession, root: str) -> DataFrame:
    """Per model: the decision split under the standard and the alternative thresholds."""
    return monitoring.decide_policy_whatif(_logs(spark, root))


def provider_decline_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: decline and review rates of logged claims."""
    return monitoring.provider_decline_rates(_logs(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw inference_logs table.

_HOUR = "to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600)"
_DAY = "CAST(to_timestamp(floor(epoch_us(ts) / 86400000000) * 86400) AS DATE)"

LOG_COUNT_SQL = "SELECT count(*) AS n, count(DISTINCT claim_id) AS distinct_claims FROM inference_logs"

LATEST_INFERENCES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC, claim_id, decision, risk_score) AS INTEGER) AS rank,
       ts AS event_time, claim_id, decision, risk_score
FROM inference_logs ORDER BY ts DESC, claim_id, decision, risk_score LIMIT 20
"""

DECISION_RATES_SQL = f"""
SELECT bucket_start, decision, n, n / sum(n) OVER (PARTITION BY bucket_start) AS share
FROM (SELECT {_HOUR} AS bucket_start, decision, count(*) AS n FROM inference_logs GROUP BY ALL)
"""

SCORE_DISTRIBUTION_SQL = """
WITH models AS (SELECT DISTINCT model_uri FROM inference_logs),
bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 11) r(b)),
counts AS (
  SELECT model_uri, least(TRY_CAST(floor(risk_score * 10) AS INTEGER) + 1, 10) AS bin, count(*) AS n
  FROM inference_logs WHERE risk_score >= 0 AND risk_score <= 1 AND NOT isnan(risk_score)
  GROUP BY ALL
)
SELECT m.model_uri, b.bin, (b.bin - 1) / 10.0 AS bin_low, b.bin / 10.0 AS bin_high,
       coalesce(c.n, 0) AS n
FROM models m, bins b LEFT JOIN counts c ON c.model_uri = m.model_uri AND c.bin = b.bin
"""

SCORE_DRIFT_SQL = f"""
WITH scored AS (
  SELECT {_DAY} AS day, least(TRY_CAST(floor(risk_score * 10) AS INTEGER) + 1, 10) AS bin
  FROM inference_logs WHERE risk_score >= 0 AND risk_score <= 1 AND NOT isnan(risk_score)
), bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 11) r(b)),
base AS (
  SELECT b.bin, (count(s.bin) + 0.5) / ((SELECT count(*) FROM scored
                                         WHERE day >= DATE '2026-02-01' AND day < DATE '2026-02-08') + 5) AS p
  FROM bins b LEFT JOIN (SELECT * FROM scored WHERE day >= DATE '2026-02-01' AND day < DATE '2026-02-08') s
    ON s.bin = b.bin GROUP BY b.bin
), days AS (SELECT day, count(*) AS rows FROM scored WHERE day >= DATE '2026-02-08' GROUP BY day),
cur AS (
  SELECT d.day, d.rows, b.bin, (count(s.bin) + 0.5) / (d.rows + 5) AS q
  FROM days d CROSS JOIN bins b LEFT JOIN scored s ON s.day = d.day AND s.bin = b.bin
  GROUP BY d.day, d.rows, b.bin
)
SELECT day, rows, sum((q - p) * ln(q / p)) AS psi FROM cur JOIN base USING (bin) GROUP BY day, rows
"""

LATENCY_METRICS_SQL = f"""
SELECT {_HOUR} AS bucket_start, count(*) AS n, avg(latency_ms) AS mean_ms,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms, max(latency_ms) AS max_ms
FROM inference_logs WHERE NOT isnan(latency_ms) GROUP BY 1
"""

TRAFFIC_VOLUME_SQL = f"""
WITH hourly AS (
  SELECT {_HOUR} AS bucket_start, count(*) AS requests, count(DISTINCT claim_id) AS distinct_claims
  FROM inference_logs GROUP BY 1
), hours AS (
  SELECT unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 1 HOUR)) AS bucket_start
  FROM hourly
)
SELECT h.bucket_start, coalesce(requests, 0) AS requests, coalesce(distinct_claims, 0) AS distinct_claims
FROM hours h LEFT JOIN hourly USING (bucket_start)
"""

MODEL_TRAFFIC_SHARE_SQL = f"""
SELECT day, model_uri, n, n / sum(n) OVER (PARTITION BY day) AS share
FROM (SELECT {_DAY} AS day, model_uri, count(*) AS n FROM inference_logs GROUP BY ALL)
"""

_DECIDE = """CASE WHEN risk_score IS NULL OR isnan(risk_score) THEN 'REVIEW'
     WHEN risk_score >= {d} THEN 'DECLINE' WHEN risk_score >= {r} THEN 'REVIEW' ELSE 'APPROVE' END"""

DECIDE_SQL = f"""
SELECT ts, claim_id, risk_score, decision AS logged_decision, {_DECIDE.format(d=0.99, r=0.90)} AS decision,
       decision <> ({_DECIDE.format(d=0.99, r=0.90)}) AS differs
FROM inference_logs
"""

DECIDE_POLICY_WHATIF_SQL = f"""
WITH presets AS (SELECT * FROM (VALUES ('0.99/0.90', 0.99, 0.90), ('0.75/0.50', 0.75, 0.50)) p(preset, d, r)),
decs AS (SELECT * FROM (VALUES ('APPROVE'), ('REVIEW'), ('DECLINE')) x(decision)),
models AS (SELECT model_uri, count(*) AS total FROM inference_logs GROUP BY model_uri),
decided AS (
  SELECT l.model_uri, p.preset,
         CASE WHEN risk_score IS NULL OR isnan(risk_score) THEN 'REVIEW'
              WHEN risk_score >= p.d THEN 'DECLINE' WHEN risk_score >= p.r THEN 'REVIEW'
              ELSE 'APPROVE' END AS decision
  FROM inference_logs l CROSS JOIN presets p
), counts AS (SELECT model_uri, preset, decision, count(*) AS n FROM decided GROUP BY ALL)
SELECT m.model_uri, p.preset, x.decision, coalesce(c.n, 0) AS n, coalesce(c.n, 0) / m.total AS share
FROM models m CROSS JOIN presets p CROSS JOIN decs x
LEFT JOIN counts c ON c.model_uri = m.model_uri AND c.preset = p.preset AND c.decision = x.decision
"""

PROVIDER_DECLINE_RATES_SQL = """
SELECT provider_id, count(*) AS n, count_if(decision = 'DECLINE') AS declines,
       count_if(decision = 'REVIEW') AS reviews,
       count_if(decision = 'DECLINE') / count(*) AS decline_rate,
       count_if(decision = 'REVIEW') / count(*) AS review_rate
FROM inference_logs GROUP BY provider_id
"""
