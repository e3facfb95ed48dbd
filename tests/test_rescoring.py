"""Claims that only the fallback formula has decided are scored again."""

import support
from claimwise.operators import monitoring, requests as rq
from claimwise.plans import features, scoring, training
from claimwise.session import run_dir
from claimwise.sources import tables


def test_only_claims_without_a_model_score_count(spark):
    rows = [("a", "12:00:00", 0.9, "DECLINE", "fallback"), ("a", "12:05:00", 0.2, "APPROVE", "fallback"),
            ("b", "12:00:00", 0.9, "DECLINE", "fallback"), ("b", "12:05:00", 0.2, "APPROVE", "models:/m/1"),
            ("c", "12:00:00", 0.9, "DECLINE", "fallback"), ("c", "12:00:00", float("nan"), "APPROVE", "fallback"),
            ("d", "12:00:00", 0.5, "APPROVE", "fallback"), ("d", "12:00:00", 0.5, "REVIEW", "fallback")]
    logs = spark.createDataFrame(rows, "claim_id string, t string, risk_score double, decision string, model_uri string")
    found = monitoring.fallback_only_claims(logs.selectExpr("*", "to_timestamp(concat('2026-02-01 ', t)) AS ts")).collect()
    assert {r["claim_id"]: (str(r["old_score"]), r["old_decision"]) for r in found} == {
        "a": ("0.2", "APPROVE"), "c": ("nan", "APPROVE"), "d": ("0.5", "REVIEW")}


def test_rescored_claims_are_logged_once(spark):
    root, out = support.data_root("sf0.001"), run_dir(spark, "rescored")
    training.train_and_publish(spark, scoring.gold(spark, root), f"{out}/models", max_depth=2, max_iter=2)
    valid = rq.valid_requests(features.checked_requests(spark, root))
    got = training.rescore(spark, tables.inference_logs(spark, root), valid, features.views(spark, root),
                           f"{out}/models", out).toPandas()
    want = support.duck_frame(support.duck(root), training.FALLBACK_ONLY_CLAIMS_SQL)
    assert len(got) > 0
    support.assert_same_rows(got[list(want.columns)], want)
    assert got["model_uri"].nunique() == 1 and got["model_uri"][0] != "fallback" and got["risk_score"].between(0, 1).all()
    assert (got["changed"] == (got["decision"] != got["old_decision"])).all()
    for written in ("inference_logs", "decision_messages"):
        assert sorted(r["claim_id"] for r in spark.read.parquet(f"{out}/{written}").collect()) == sorted(got["claim_id"])
