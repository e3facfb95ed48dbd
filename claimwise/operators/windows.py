"""Sliding event-time windows: per-key aggregates and joins back to claims.

Windows are ``length`` long and start at every multiple of ``slide`` since the
epoch; a window holds event times in ``[start, end)``, so with the defaults
(30 minutes sliding by 5) every timestamped claim falls in exactly six.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.functions.timecols import MICROS_PER_MINUTE, micros

WINDOW_LENGTH_MINUTES = 30
WINDOW_SLIDE_MINUTES = 5


def _window_spec(length_minutes: int, slide_minutes: int) -> tuple[str, str]:
    return f"{length_minutes} minutes", f"{slide_minutes} minutes"


def grouped_by_window(claims: DataFrame, key: str, prefix: str, with_sum: bool,
                      length_minutes: int = WINDOW_LENGTH_MINUTES,
                      slide_minutes: int = WINDOW_SLIDE_MINUTES) -> DataFrame:
    """Per key and ``window`` (a struct): row count, and sum and mean of non-null amounts.

    Rows need a non-null key and event time.  Spark expands each row into its
    windows and aggregates partially before the shuffle, so the shuffle moves
    one partial row per (key, window) and task; a hot key is spread over its
    windows.
    """
    length, slide = _window_spec(length_minutes, slide_minutes)
    suffix = f"{length_minutes}m"
    amount = F.col("claim_amount")
    aggs = [F.count(F.lit(1)).alias(f"{prefix}_claim_count_{suffix}")]
    if with_sum:
        aggs.append(F.sum(amount).alias(f"{prefix}_claim_amount_sum_{suffix}"))
    aggs.append(F.avg(amount).alias(f"{prefix}_claim_amount_avg_{suffix}"))
    rows = claims.where(F.col(key).isNotNull() & F.col("event_ts").isNotNull())
    return rows.groupBy(F.col(key), F.window("event_ts", length, slide).alias("window")).agg(*aggs)


def window_agg(claims: DataFrame, key: str, prefix: str, with_sum: bool, **kw) -> DataFrame:
    """``grouped_by_window`` with the window as ``window_start`` and ``window_end``."""
    agg = grouped_by_window(claims, key, prefix, with_sum, **kw)
    return agg.select(
        key,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[c for c in agg.columns if c not in (key, "window")],
    )


def member_window_agg(claims: DataFrame, **kw) -> DataFrame:
    return window_agg(claims, "member_id", "member", with_sum=True, **kw)


def provider_window_agg(claims: DataFrame, **kw) -> DataFrame:
    return window_agg(claims, "provider_id", "provider", with_sum=False, **kw)


def containing_window_starts(ts: Column, length_minutes: int, slide_minutes: int) -> Column:
    """Array of the start times (as micros) of every window containing ``ts``;
    null when ``ts`` is null."""
    slide = slide_minutes * MICROS_PER_MINUTE
    n = length_minutes // slide_minutes
    base = F.floor(micros(ts) / F.lit(slide)).cast("long") * F.lit(slide)
    return F.when(ts.isNotNull(), F.array(*[base - F.lit(i * slide) for i in range(n)]))


def left_join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left equi-join that routes rows with a null key around the shuffle.

    A null key never matches, and sending every null-key row to one reducer
    would make it a hot partition, so those rows are unioned back with null
    right-side columns instead.
    """
    has_keys = F.lit(True)
    for k in keys:
        has_keys = has_keys & F.col(k).isNotNull()
    extra = [c for c in right.columns if c not in keys]
    matched = left.where(has_keys).join(right, keys, "left")
    unmatched = left.where(~has_keys).select(
        "*", *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in extra])
    return matched.unionByName(unmatched)


def window_join(claims: DataFrame, agg: DataFrame, key: str,
                length_minutes: int = WINDOW_LENGTH_MINUTES,
                slide_minutes: int = WINDOW_SLIDE_MINUTES) -> DataFrame:
    """Attach the aggregates of every window that contains each claim.

    A claim with an event time gives one row per containing window; one
    without gives a single row with a null window.  Features include claims
    later than the row inside the same window, as the original join does.
    """
    length_us = length_minutes * MICROS_PER_MINUTE
    starts = containing_window_starts(F.col("event_ts"), length_minutes, slide_minutes)
    rows = claims.select(
        "claim_id", key, "event_ts", "claim_amount",
        F.explode_outer(starts).alias("_ws"),
    ).select(
        "claim_id", key, "event_ts", "claim_amount",
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(length_us)).alias("window_end"),
    )
    return left_join_on_keys(rows, agg.drop("window_end"), [key, "window_start"])


def member_window_join(claims: DataFrame, **kw) -> DataFrame:
    joined = window_join(claims, member_window_agg(claims, **kw), "member_id", **kw)
    return joined.select(
        "claim_id", "member_id", "event_ts", "claim_amount", "window_start", "window_end",
        "member_claim_count_30m", "member_claim_amount_sum_30m", "member_claim_amount_avg_30m")


def provider_window_join(claims: DataFrame, **kw) -> DataFrame:
    joined = window_join(claims, provider_window_agg(claims, **kw), "provider_id", **kw)
    return joined.select(
        "claim_id", "provider_id", "event_ts", "claim_amount", "window_start", "window_end",
        "provider_claim_count_30m", "provider_claim_amount_avg_30m")


MEMBER_FEATURES = ["member_claim_count_30m", "member_claim_amount_sum_30m", "member_claim_amount_avg_30m"]
PROVIDER_FEATURES = ["provider_claim_count_30m", "provider_claim_amount_avg_30m"]


def aligned_window_features(claims: DataFrame,
                            length_minutes: int = WINDOW_LENGTH_MINUTES,
                            slide_minutes: int = WINDOW_SLIDE_MINUTES) -> DataFrame:
    """One gold row per claim from the earliest window containing it.

    For event time t the window is ``[e - length, e)`` with e the first
    multiple of the slide strictly after t, so features look at most one
    slide ahead.  Missing features are 0.
    """
    slide = slide_minutes * MICROS_PER_MINUTE
    start_us = (F.floor(micros("event_ts") / F.lit(slide)).cast("long") * F.lit(slide)
                + F.lit(slide - length_minutes * MICROS_PER_MINUTE))
    rows = claims.withColumn("window_start", F.timestamp_micros(start_us))
    kw = dict(length_minutes=length_minutes, slide_minutes=slide_minutes)
    member = member_window_agg(claims, **kw).drop("window_end")
    provider = provider_window_agg(claims, **kw).drop("window_end")
    joined = left_join_on_keys(left_join_on_keys(rows, member, ["member_id", "window_start"]),
                               provider, ["provider_id", "window_start"])
    return to_gold_columns(joined)


def to_gold_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The fifteen gold columns, with missing features set to 0, then the columns in ``keep``."""
    feats = MEMBER_FEATURES + PROVIDER_FEATURES
    out = []
    for c in feats:
        kind = "bigint" if "count" in c else "double"
        out.append(F.coalesce(F.col(c).cast(kind), F.lit(0).cast(kind)).alias(c))
    return df.select(
        "claim_id", "member_id", "provider_id", "policy_id", "event_ts", "claim_amount",
        "log_claim_amount", "is_api", "no_attachments", *out,
        F.col("label_should_decline").cast("int").alias("label"),
        *(keep or []),
    )
