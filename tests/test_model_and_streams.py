"""Model save/load, streams against batch, and restarts."""

import os
import tempfile
import time

import support
from claimwise.plans import  scoring


def test_scored_requests_match_sql_except_latency(spark):
    root = support.data_root("sf0.001")
    got = scoring.score_claim_requests(spark, root).toPandas()
    assert (got["latency_ms"] > 0).all()
    want = support.duck_frame(support.duck(root), scoring.SCORED_REQUESTS_SQL)
    support.assert_same_rows(got.drop(columns=["latency_ms"]), want)
