"""Risk score and decision expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DecisionPolicy:
    """Two score thresholds: DECLINE at or above ``decline``, REVIEW at or
    above ``review``, APPROVE below.  A null or NaN score is sent to REVIEW."""

    decline: float = 0.99
    review: float = 0.90

    @property
    def name(self) -> str:
        return f"{self.decline:.2f}/{self.review:.2f}"

    def decide(self, score: Column) -> Column:
        return (F.when(score.isNull() | F.isnan(score), F.lit("REVIEW"))
                .when(score >= F.lit(self.decline), F.lit("DECLINE"))
                .when(score >= F.lit(self.review), F.lit("REVIEW"))
                .otherwise(F.lit("APPROVE")))


STANDARD_POLICY = DecisionPolicy(0.99, 0.90)
# The looser preset used by the decision simulator.
ALTERNATIVE_POLICY = DecisionPolicy(0.75, 0.50)

DECISIONS = ["APPROVE", "REVIEW", "DECLINE"]

# Coefficients of the fixed logistic score used when no model is available.
FALLBACK_WEIGHTS = {
    "log_claim_amount": 0.6,
    "member_claim_count_30m": 0.15,
    "provider_claim_count_30m": 0.08,
    "no_attachments": 0.3,
}
FALLBACK_BIAS = -1.2
FALLBACK_MODEL_URI = "fallback"


def fallback_risk(log_amount: Column, member_count: Column, provider_count: Column,
                  no_attachments: Column) -> Column:
    """sigmoid(0.6*log amount + 0.15*member count + 0.08*provider count
    + 0.3*no attachments - 1.2); null when the log amount is null."""
    z = (F.lit(FALLBACK_WEIGHTS["log_claim_amount"]) * log_amount
         + F.lit(FALLBACK_WEIGHTS["member_claim_count_30m"]) * member_count
         + F.lit(FALLBACK_WEIGHTS["provider_claim_count_30m"]) * provider_count
         + F.lit(FALLBACK_WEIGHTS["no_attachments"]) * no_attachments
         + F.lit(FALLBACK_BIAS))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
