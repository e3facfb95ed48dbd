"""Training jobs: fit, evaluate and publish the boosted-tree decline model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.operators import model as mdl
from claimwise.operators import monitoring
from claimwise.operators import requests as rq
from claimwise.plans import features as feature_jobs
from claimwise.plans.scoring import SCORED_COLUMNS, gold, run_scoring, score_valid_requests, scored_rows
from claimwise.session import materialize, run_dir
from claimwise.sources import tables
from claimwise.sources.versions import path_state

# One trained model per state of the claim table and session, with the gold table it
# was trained on, so the jobs that read the model (scores, AUC) neither train again nor
# compute the features again.
_TRAINED: dict[tuple[str, str, str], tuple[str, DataFrame]] = {}


def train_and_publish(spark: SparkSession, gold_rows: DataFrame, model_root: str,
                      max_depth: int = mdl.MAX_DEPTH, max_iter: int = mdl.MAX_ITER) -> dict:
    """Drop and count unlabelled rows, split by claim-id hash, fit on the train
    rows, score the test rows, and publish the model as the next version with
    its parameters and AUC.  Returns the metrics.  ``gold_rows`` is read twice, so
    pass a table."""
    labelled = gold_rows.where(F.col("label").isNotNull())
    dropped = gold_rows.where(F.col("label").isNull()).count()
    # Fitting, scoring and counting each read the split; keep it.
    split = materialize(mdl.train_test_split(labelled))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = mdl.fit_gbt(train, max_depth=max_depth, max_iter=max_iter)
    auc_row = mdl.exact_auc(mdl.model_scores(model, test)).first()
    store = mdl.ModelStore(spark, model_root)
    metrics = {
        "version": store.next_version(),
        "dropped_unlabelled": int(dropped),
        "n_train": int(train.count()),
        "n_test": int(test.count()),
        "test_positives": int(test.where(F.col("label") == 1).count()),
        "max_depth": int(max_depth),
        "max_iter": int(max_iter),
        "auc": None if auc_row["auc"] is None else float(auc_row["auc"]),
    }
    store.publish(model, metrics)
    return metrics


METRICS_SCHEMA = ("version int, dropped_unlabelled bigint, n_train bigint, n_test bigint, "
                  "max_depth int, max_iter int, auc double")


def _trained_on(spark: SparkSession, root: str) -> tuple[str, str, str]:
    return spark.sparkContext.applicationId, root, path_state(spark, tables.table_path(root, "claim_messages"))


def _train(spark: SparkSession, root: str) -> dict:
    model_root, gold_rows = run_dir(spark, "models"), materialize(gold(spark, root))
    metrics = train_and_publish(spark, gold_rows, model_root)
    _TRAINED[_trained_on(spark, root)] = model_root, gold_rows
    return metrics


def train_claim_model(spark: SparkSession, root: str) -> DataFrame:
    metrics = _train(spark, root)
    return spark.createDataFrame([tuple(metrics[k] for k in (
        "version", "dropped_unlabelled", "n_train", "n_test", "max_depth", "max_iter", "auc"))],
        METRICS_SCHEMA)


def model_score(spark: SparkSession, root: str) -> DataFrame:
    """Held-out gold rows scored by the trained model, with decisions."""
    if _trained_on(spark, root) not in _TRAINED:
        _train(spark, root)
    model_root, gold_rows = _TRAINED[_trained_on(spark, root)]
    model, _ = mdl.ModelStore(spark, model_root).load_latest()
    test = mdl.train_test_split(gold_rows).where(F.col("split") == "test")
    return mdl.model_scores(model, test).select("claim_id", "label", "risk_score", "decision")


def model_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact area under the ROC curve of the trained model on the held-out rows."""
    return mdl.exact_auc(model_score(spark, root))


def train_and_score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Train and publish a model, then score every valid request with the newest
    published version; logs and decision messages are written as in any scoring run."""
    out, gold_rows = run_dir(spark, "trained-scoring"), materialize(gold(spark, root))
    train_and_publish(spark, gold_rows, f"{out}/models")
    paths = run_scoring(spark, tables.score_requests(spark, root), feature_jobs.views_of(gold_rows), f"{out}/models", out)
    return scored_rows(spark, paths).select(*SCORED_COLUMNS)


def train_on_point_in_time_set(spark: SparkSession, root: str) -> DataFrame:
    """Train on what each labelled request could have seen on arrival, and publish the model.

    Gold rows know the claim itself; a request is scored before that.  Training on past
    feature rows keeps the model from relying on what scoring never has.
    """
    past = materialize(feature_jobs.point_in_time_training_set(spark, root))
    metrics = train_and_publish(spark, past, run_dir(spark, "past-models"))
    columns = ["version", "n_train", "n_test", "test_positives", "max_depth", "max_iter", "auc"]
    return spark.createDataFrame([tuple(metrics[c] for c in columns)], "version int, n_train bigint, n_test bigint, "
                                 "test_positives bigint, max_depth int, max_iter int, auc double")


def rescore(spark: SparkSession, logs: DataFrame, valid: DataFrame, views: DataFrame, model_root: str, out_root: str) -> DataFrame:
    """Score the claims again that only the fallback formula has decided, with the newest published model.

    Of each claim its latest valid request is scored; the run appends one inference log row
    and one decision message for it.  Claims without a valid request are left out.
    """
    # Both sides are used twice: to choose what to score, and to compare with the outcome.
    old = materialize(monitoring.fallback_only_claims(logs))
    latest = rq.latest_per_claim(valid.join(old, "claim_id", "left_semi"))
    new = scored_rows(spark, score_valid_requests(spark, latest, views, model_root, out_root))
    return new.join(old, "claim_id").select("claim_id", "request_id", "old_score", "old_decision", "risk_score", "decision",
                                            (F.col("decision") != F.col("old_decision")).alias("changed"), "model_uri")


def rescore_fallback_claims(spark: SparkSession, root: str) -> DataFrame:
    """After outages of the model: train and publish one, then decide again what the fallback formula decided alone."""
    out, gold_rows = run_dir(spark, "rescoring"), materialize(gold(spark, root))
    train_and_publish(spark, gold_rows, f"{out}/models")
    return rescore(spark, tables.inference_logs(spark, root), rq.valid_requests(feature_jobs.checked_requests(spark, root)),
                   feature_jobs.views_of(gold_rows), f"{out}/models", out)


# The claims to score again with their latest valid request and what the log says of them.
FALLBACK_ONLY_CLAIMS_SQL = f"""
WITH old AS (
  SELECT claim_id, arg_max(risk_score, (ts, risk_score, decision)) AS old_score,
         arg_max(decision, (ts, risk_score, decision)) AS old_decision
  FROM inference_logs GROUP BY claim_id HAVING bool_and(model_uri = 'fallback')
), requests AS (
  {feature_jobs.VALIDATE_REQUESTS_SQL}
)
SELECT claim_id, arg_max(request_id, (received_at, request_id)) AS request_id,
       any_value(old_score) AS old_score, any_value(old_decision) AS old_decision
FROM requests JOIN old USING (claim_id) WHERE reject_reason IS NULL GROUP BY claim_id
"""
