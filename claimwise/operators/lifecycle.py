"""Each claim's way from submission through scoring and decision to its outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def claim_lifecycle(claims: DataFrame, logs: DataFrame, decisions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per claim id found in any of the four tables, with the furthest stage it reached.

    ``decisions`` and ``outcomes`` are stamped event rows.  The tables are stacked and
    folded in one aggregate, so claims move once and one that lacks earlier steps is
    kept like any other.  The newest row of each kind wins; null and empty ids are
    left out.
    """
    parts = {
        "claim": (claims, F.struct("event_ts", "claim_amount")),
        "log": (logs, F.struct("ts")),
        "decided": (decisions, F.struct("ts", "msg_ts", "partition", "offset", "decision", "model_version")),
        "resolved": (outcomes, F.struct("ts", "partition", "offset", "outcome", "payout_amount")),
    }
    stacked = None
    for name, (rows, facts) in parts.items():
        part = rows.where(F.col("claim_id") != "").select("claim_id", facts.alias(name))
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    folded = stacked.groupBy("claim_id").agg(
        F.count("claim").alias("claim_rows"), F.min("log").alias("log"),
        *[F.max(name).alias(name) for name in ("claim", "decided", "resolved")])
    stage = (F.when(F.col("resolved").isNotNull(), "outcome").when(F.col("decided").isNotNull(), "decided")
             .when(F.col("log").isNotNull(), "scored").otherwise("submitted"))
    return folded.select(
        "claim_id", stage.alias("stage"), "claim_rows", "claim.event_ts", "claim.claim_amount",
        F.col("log.ts").alias("scored_at"), F.col("decided.ts").alias("decided_at"), "decided.decision",
        "decided.model_version", F.col("resolved.ts").alias("outcome_at"), "resolved.outcome", "resolved.payout_amount")
