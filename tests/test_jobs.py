"""Jobs that write: request reasons, versions, repeated runs, folder tables."""

import json

import pytest

import support
from claimwise.operators.requests import validate_requests
from claimwise.plans import scoring
from claimwise.session import run_dir
from claimwise.sources.versions import SnapshotStore

# Made-up request bodies.
BODY = {"claim_id": "c", "member_id": "m", "provider_id": "p", "policy_id": "l", "claim_amount": 5}


def test_each_absent_or_non_text_id_is_missing(spark):
    bodies = [{k: v for k, v in BODY.items() if k != name} for name in list(BODY)[:4]]
    bodies += [BODY | {name: value} for name in list(BODY)[:4] for value in (None, 7)]
    rows = [(i, json.dumps(b)) for i, b in enumerate([BODY, *bodies])]
    df = spark.createDataFrame(rows, "request_id long, body string").selectExpr(
        "request_id", "timestamp '2026-02-01 00:00:00' as received_at", "body")
    reasons = [r.reject_reason for r in validate_requests(df).orderBy("request_id").collect()]
    assert reasons == [None] + ["missing_id"] * len(bodies)


def test_a_write_passes_an_unfinished_version(spark):
    store = SnapshotStore(spark, run_dir(spark, "snapshots"))
    assert store.write(spark.range(1)) == 1
    path = f"{store.root}/version=000002"
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    assert store.latest_version() == 1
    assert store.write(spark.range(3)) == 3
    assert store.read().count() == 3


def test_scoring_runs_add_to_one_log(spark):
    root = support.data_root("sf0.001")
    out = run_dir(spark, "two-runs")
    requests = spark.read.parquet(f"{root}/score_requests.parquet").limit(50)
    views = scoring.feature_jobs.views(spark, root)
    counts = []
    for _ in range(2):
        paths = scoring.run_scoring(spark, requests, views, f"{out}/models", out)
        counts.append(spark.read.parquet(paths["inference_logs"]).count())
    assert counts[0] > 0 and counts[1] == 2 * counts[0]
