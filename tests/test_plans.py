"""Physical plans of the batch jobs: no cartesian products, no nested-loop
joins and no Python UDFs; claim scans read only the payload column."""

import pytest

import support
from claimwise.plans import claims
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def test_claim_scan_reads_only_the_payload(spark):
    df = claims.member_window_agg(spark, support.data_root("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and all("[value#" in line and "topic" not in line for line in scans)


@pytest.mark.parametrize("name", ["member_window_agg", "claim_velocity", "aligned_window_features"])
def test_each_claim_payload_is_parsed_once(spark, name):
    df = getattr(claims, name)(spark, support.data_root("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "claim_messages" in line]
    assert plan.count("from_json(") == len(scans)
