"""Scoring jobs: request validation, batch scoring with logs and decision
messages, the fallback slice, the split and the model's inputs."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.decisions import STANDARD_POLICY, DecisionPolicy
from claimwise.functions.timecols import utc_day
from claimwise.operators import model as mdl
from claimwise.operators import requests as rq
from claimwise.plans import features as feature_jobs
from claimwise.plans.claims import TRAILING_FEATURES_SQL, featured_claims_once
from claimwise.plans.features import LOOKUP_SQL
from claimwise.operators.claim_history import trailing_features
from claimwise.session import run_dir
from claimwise.sources import tables

SCORED_COLUMNS = ["request_id", "claim_id", "member_id", "provider_id", "policy_id", "risk_score",
                  "decision", "model_uri", "latency_ms"]
LOG_COLUMNS = ["ts", "claim_id", "member_id", "provider_id", "policy_id", "risk_score", "decision",
               "model_uri", "latency_ms"]


def gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows computed from the claim messages (parsed once)."""
    return trailing_features(featured_claims_once(spark, root))


def score_features(looked_up: DataFrame) -> DataFrame:
    """Model inputs of each looked-up request; missing features count as 0."""
    filled = rq.request_claim_features(looked_up)
    for c in rq.MEMBER_LOOKUP + rq.PROVIDER_LOOKUP:
        filled = filled.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    return filled


def score_looked_up(rows: DataFrame, model, model_uri: str | None,
                    policy: DecisionPolicy = STANDARD_POLICY) -> DataFrame:
    """Score with the loaded model when there is one, else with the fallback."""
    feats = score_features(rows)
    if model is None:
        return rq.fallback_scores(feats, policy)
    return mdl.model_scores(model, feats, policy).withColumn("model_uri", F.lit(model_uri))


def run_scoring(spark: SparkSession, requests: DataFrame, views: DataFrame, model_root: str,
                out_root: str, policy: DecisionPolicy = STANDARD_POLICY) -> dict:
    """Batch scoring job.

    Validates the requests (rejected ones are kept with their reason) and
    scores the valid ones with ``score_valid_requests``.  Runs into one folder
    add to its tables.
    """
    checked = rq.validate_requests(requests)
    rejected = f"{out_root}/rejected"
    checked.where(F.col("reject_reason").isNotNull()).select(
        "request_id", "received_at", "reject_reason").write.mode("append").parquet(rejected)
    paths = score_valid_requests(spark, rq.valid_requests(checked), views, model_root, out_root, policy)
    return {"rejected": rejected, **paths}


def score_valid_requests(spark: SparkSession, valid: DataFrame, views: DataFrame, model_root: str,
                         out_root: str, policy: DecisionPolicy = STANDARD_POLICY) -> dict:
    """Score, decide and log requests that have passed validation.

    Looks up features from the hourly snapshots, loads the newest model once (the
    fallback formula only when the store is empty), decides, and appends to the
    inference log, partitioned by date, and one decision message per request.
    Latency is the batch's scoring time divided by its requests.
    """
    paths = {name: f"{out_root}/{name}" for name in ("inference_logs", "decision_messages")}
    paths["scored_staging"] = run_dir(spark, "scored-requests")
    model, uri = mdl.ModelStore(spark, model_root).load_latest()
    started = time.perf_counter()
    looked = rq.lookup_features(valid, views)
    scored = score_looked_up(looked, model, uri, policy)
    scored.select("received_at", *[c for c in SCORED_COLUMNS if c != "latency_ms"]).write.parquet(
        paths["scored_staging"])
    staged = spark.read.parquet(paths["scored_staging"])
    n = max(staged.count(), 1)
    latency_ms = (time.perf_counter() - started) * 1000.0 / n
    final = staged.withColumn("latency_ms", F.lit(latency_ms))
    (final.select(F.col("received_at").alias("ts"), *LOG_COLUMNS[1:])
     .withColumn("date", utc_day("ts"))
     .write.mode("append").partitionBy("date").parquet(paths["inference_logs"]))
    rq.decision_messages(final).withColumn("topic", F.lit("claims.decisions")).write.mode("append").parquet(
        paths["decision_messages"])
    paths["latency_ms"] = latency_ms
    return paths


def scored_rows(spark: SparkSession, paths: dict) -> DataFrame:
    """The scored requests of a ``run_scoring`` run, with their latency."""
    return spark.read.parquet(paths["scored_staging"]).withColumn("latency_ms", F.lit(paths["latency_ms"]))


def _scored(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "scoring")
    paths = run_scoring(spark, tables.score_requests(spark, root), feature_jobs.views(spark, root),
                        f"{out}/models", out)
    return scored_rows(spark, paths)


def score_claim_requests(spark: SparkSession, root: str) -> DataFrame:
    """Batch scoring of all requests with logs and decision messages written; the scored rows."""
    return _scored(spark, root).select(*SCORED_COLUMNS)


def decision_messages(spark: SparkSession, root: str) -> DataFrame:
    """The eight-field decision message of each scored request, keyed by claim id."""
    return rq.decision_messages(_scored(spark, root))


def fallback_score(spark: SparkSession, root: str) -> DataFrame:
    """The minimum end-to-end slice: gold rows scored with the fallback formula."""
    return rq.fallback_scores(gold(spark, root)).select(
        "claim_id", "member_id", "provider_id", "event_ts", "risk_score", "decision", "model_uri")


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Labelled gold rows split 80/20 by a hash of the claim id."""
    return mdl.train_test_split(gold(spark, root)).select("claim_id", "event_ts", "label", "bucket", "split")


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The model's eight ordered inputs per gold row, with the label."""
    return mdl.assemble_features(gold(spark, root))


def fallback_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact area under the ROC curve of the fallback score on the held-out rows."""
    test = mdl.train_test_split(gold(spark, root)).where(F.col("split") == "test")
    return mdl.exact_auc(rq.fallback_scores(test))



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.

GOLD_SQL = "WITH gold AS (" + TRAILING_FEATURES_SQL + ")"

FALLBACK_SCORE_SQL = GOLD_SQL + """
, s AS (
  SELECT *, 1.0 / (1.0 + exp(-(0.6 * log_claim_amount + 0.15 * member_claim_count_30m
                               + 0.08 * provider_claim_count_30m + 0.3 * no_attachments - 1.2))) AS risk_score
  FROM gold
)
SELECT claim_id, member_id, provider_id, event_ts, risk_score,
       CASE WHEN risk_score IS NULL OR isnan(risk_score) THEN 'REVIEW' WHEN risk_score >= 0.99 THEN 'DECLINE'
            WHEN risk_score >= 0.90 THEN 'REVIEW' ELSE 'APPROVE' END AS decision,
       'fallback' AS model_uri
FROM s
"""

_SPLIT = """
, split AS (
  SELECT *, CAST(CAST(('0x' || substr(md5('42:' || claim_id), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS bucket
  FROM gold WHERE label IS NOT NULL AND claim_id IS NOT NULL
)
"""

TRAIN_TEST_SPLIT_SQL = GOLD_SQL + _SPLIT + """
SELECT claim_id, event_ts, label, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split FROM split
"""

FALLBACK_AUC_SQL = GOLD_SQL + _SPLIT + """
, scored AS (
  SELECT label, 1.0 / (1.0 + exp(-(0.6 * log_claim_amount + 0.15 * member_claim_count_30m
                                   + 0.08 * provider_claim_count_30m + 0.3 * no_attachments - 1.2))) AS s
  FROM split WHERE bucket >= 80
), usable AS (SELECT * FROM scored WHERE s IS NOT NULL),
ranked AS (
  SELECT s, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM usable GROUP BY s
), cum AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM ranked
)
SELECT CAST(sum(pos) + sum(neg) AS BIGINT) AS n_test, CAST(sum(pos) AS BIGINT) AS positives,
       CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * below + 0.5 * pos * neg) / (sum(pos) * sum(neg)) END AS auc
FROM cum
"""

ASSEMBLE_FEATURES_SQL = GOLD_SQL + """
SELECT claim_id,
  CASE WHEN log_claim_amount IS NOT NULL THEN
    [log_claim_amount, is_api, no_attachments, member_claim_count_30m, member_claim_amount_sum_30m,
     member_claim_amount_avg_30m, provider_claim_count_30m, provider_claim_amount_avg_30m]::DOUBLE[] END AS features,
  label
FROM gold
"""

# Scored requests with the fallback formula, every column but the latency
# (which is the measured batch time).
SCORED_REQUESTS_SQL = LOOKUP_SQL + """
, z AS (
  SELECT *, CASE WHEN claim_amount > -1 THEN ln(1 + claim_amount) END AS log_claim_amount,
         CASE WHEN attachments_count = 0 THEN 1 ELSE 0 END AS no_attachments
  FROM looked
), s AS (
  SELECT *, 1.0 / (1.0 + exp(-(0.6 * log_claim_amount + 0.15 * coalesce(mf.claim_count, 0)
                               + 0.08 * coalesce(pf.claim_count, 0) + 0.3 * no_attachments - 1.2))) AS risk_score
  FROM z
)
SELECT request_id, claim_id, member_id, provider_id, policy_id, risk_score,
       CASE WHEN risk_score IS NULL OR isnan(risk_score) THEN 'REVIEW' WHEN risk_score >= 0.99 THEN 'DECLINE'
            WHEN risk_score >= 0.90 THEN 'REVIEW' ELSE 'APPROVE' END AS decision,
       'fallback' AS model_uri
FROM s
"""
