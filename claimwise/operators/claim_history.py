"""Claim features over each key's recent history: the gold table and the
member, provider and policy features derived from trailing intervals.

The aggregates read their input twice, rows and per-slice totals, so their
input is a table or a materialised pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.timecols import MICROS_PER_HOUR, MICROS_PER_MINUTE, seconds_between
from claimwise.operators.trailing import DEFAULT_SLICE_MICROS, prior_aggregates, trailing_sums
from claimwise.operators.windows import to_gold_columns
from claimwise.session import materialize

TRAILING_MINUTES = 30


def _count() -> F.Column:
    return F.lit(1).cast("long")


def _count_if_not_null(c: str) -> F.Column:
    return F.when(F.col(c).isNotNull(), 1).otherwise(0).cast("long")


def _mean(total: str, n: str) -> F.Column:
    return F.when(F.col(n) > 0, F.col(total) / F.col(n))


def trailing_features(claims: DataFrame, minutes: int = TRAILING_MINUTES,
                      slice_micros: int = DEFAULT_SLICE_MICROS, keep: list[str] | None = None) -> DataFrame:
    """Gold rows: member and provider aggregates over ``(t - 30 min, t]``.

    One row per claim row, repeated deliveries included; no look-ahead.  The
    member features are the count of rows and the sum and mean of non-null
    amounts; the provider features are the count and the mean.  A feature is
    0 when its key or event time is null or its value would be null.
    Columns named in ``keep`` follow the gold columns.
    """
    length = minutes * MICROS_PER_MINUTE
    amount_measures = {
        "_n": _count(),
        "_amt": F.col("claim_amount").cast("double"),
        "_amt_n": _count_if_not_null("claim_amount"),
    }
    member = trailing_sums(claims, "member_id", "event_ts",
                           {f"_mem{k}": v for k, v in amount_measures.items()}, length, slice_micros)
    if slice_micros != length:
        member = materialize(member)
    both = trailing_sums(member, "provider_id", "event_ts",
                         {f"_prv{k}": v for k, v in amount_measures.items()}, length, slice_micros)
    gold = both.select(
        "*",
        F.col("_mem_n").alias("member_claim_count_30m"),
        F.when(F.col("_mem_amt_n") > 0, F.col("_mem_amt")).alias("member_claim_amount_sum_30m"),
        _mean("_mem_amt", "_mem_amt_n").alias("member_claim_amount_avg_30m"),
        F.col("_prv_n").alias("provider_claim_count_30m"),
        _mean("_prv_amt", "_prv_amt_n").alias("provider_claim_amount_avg_30m"),
    )
    return to_gold_columns(gold, keep)


def policy_activity(claims: DataFrame, minutes: int = TRAILING_MINUTES,
                    slice_micros: int = DEFAULT_SLICE_MICROS) -> DataFrame:
    """Per claim row with a policy and event time: the policy's trailing
    30-minute claim count and amount sum (0 when no amount is known).  A policy
    covers several members, whose claims all count."""
    rows = claims.where(F.col("policy_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "claim_id", "policy_id", "event_ts", "claim_amount")
    out = trailing_sums(rows, "policy_id", "event_ts",
                        {"policy_claim_count_30m": _count(),
                         "policy_claim_amount_sum_30m": F.col("claim_amount").cast("double")},
                        minutes * MICROS_PER_MINUTE, slice_micros)
    return out.select("claim_id", "policy_id", "event_ts", "policy_claim_count_30m",
                      "policy_claim_amount_sum_30m")


def attachment_pattern(claims: DataFrame, minutes: int = TRAILING_MINUTES,
                       slice_micros: int = DEFAULT_SLICE_MICROS) -> DataFrame:
    """Per claim row: the member's trailing share of claims without attachments
    and the mean attachment count, over rows with a known count."""
    rows = claims.where(F.col("member_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "claim_id", "member_id", "event_ts", "attachments_count")
    out = trailing_sums(rows, "member_id", "event_ts",
                        {"_known": _count_if_not_null("attachments_count"),
                         "_zero": F.when(F.col("attachments_count") == 0, 1).otherwise(0).cast("long"),
                         "_att": F.col("attachments_count").cast("long")},
                        minutes * MICROS_PER_MINUTE, slice_micros)
    return out.select(
        "claim_id", "member_id", "event_ts",
        F.when(F.col("_known") > 0, F.col("_zero") / F.col("_known")).alias("no_attachment_share"),
        F.when(F.col("_known") > 0, F.col("_att") / F.col("_known")).alias("mean_attachments"),
    )


def claim_velocity(claims: DataFrame, slice_micros: int = DEFAULT_SLICE_MICROS) -> DataFrame:
    """Per claim row: seconds since the member's previous (strictly earlier)
    claim, and the member's claims in the trailing hour, ties included."""
    rows = claims.where(F.col("member_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "claim_id", "member_id", "event_ts")
    prev = materialize(prior_aggregates(rows, "member_id", "event_ts",
                                        {"_prev_us": (F.unix_micros("event_ts"), "max")}, slice_micros))
    counted = trailing_sums(prev, "member_id", "event_ts", {"member_claims_1h": _count()}, MICROS_PER_HOUR)
    return counted.select(
        "claim_id", "member_id", "event_ts",
        seconds_between(F.col("event_ts"), F.timestamp_micros("_prev_us")).alias("seconds_since_prev"),
        "member_claims_1h",
    )


def provider_risk(claims: DataFrame, slice_micros: int = DEFAULT_SLICE_MICROS) -> DataFrame:
    """Per claim row: how many of the provider's strictly earlier claims carry a
    label, and the share of them labelled for decline (null with none)."""
    rows = claims.where(F.col("provider_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "claim_id", "provider_id", "event_ts", "label_should_decline")
    out = prior_aggregates(rows, "provider_id", "event_ts",
                           {"provider_history": (_count_if_not_null("label_should_decline"), "sum"),
                            "_positives": (F.col("label_should_decline").cast("long"), "sum")},
                           slice_micros)
    return out.select(
        "claim_id", "provider_id", "event_ts", "provider_history",
        F.when(F.col("provider_history") > 0,
               F.col("_positives") / F.col("provider_history")).alias("provider_risk"),
    )
