"""Monitoring reports over inference logs, decisions and outcomes.

All reports aggregate with partial (map-side) aggregation first; the small
aggregated tables are then shaped with windows or array expressions rather
than joins, so no report gathers raw rows of one key in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.decisions import (ALTERNATIVE_POLICY, DECISIONS, FALLBACK_MODEL_URI, STANDARD_POLICY,
                                           DecisionPolicy)
from claimwise.functions.timecols import (MICROS_PER_HOUR, hour_start, seconds_between,
                                          utc_day)
from claimwise.operators.quantiles import exact_percentiles

SCORE_BINS = 10
DRIFT_BASELINE_START = dt.date(2026, 2, 1)
DRIFT_BASELINE_END = dt.date(2026, 2, 8)
PENDING_CUTOFF = "2026-03-01 00:00:00"
FLAGGED_DECISIONS = ["REVIEW", "DECLINE"]
PAID = "PAID"


def log_count(logs: DataFrame) -> DataFrame:
    """Logged rows, stored duplicates included, and distinct claim ids."""
    return logs.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("claim_id").alias("distinct_claims"))


def latest_inferences(logs: DataFrame, n: int = 20, with_claim_id: bool = True) -> DataFrame:
    """The ``n`` newest logged inferences, newest first, ranked from 1.

    Ties on time are broken by claim id, decision and score (NaN last).  Spark
    keeps a top-n per partition and merges them, so nothing is sorted globally.
    The dashboard's second panel is ``n=100, with_claim_id=False``.
    """
    order = [F.col("ts").desc(), F.col("claim_id").asc(), F.col("decision").asc(),
             F.col("risk_score").asc()]
    top = logs.select("ts", "claim_id", "decision", "risk_score").orderBy(*order).limit(n)
    ranked = top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col("ts").alias("event_time"), "claim_id", "decision", "risk_score")
    return ranked if with_claim_id else ranked.drop("claim_id")


def _shares(counts: DataFrame, within: list[str]) -> DataFrame:
    total = F.sum("n").over(Window.partitionBy(*within))
    return counts.withColumn("share", F.col("n") / total)


def fallback_only_claims(logs: DataFrame) -> DataFrame:
    """Claims that no trained model has scored, with their newest logged score and decision.

    Of rows with the same time the one with the greatest score counts (NaN is the
    greatest), then the one with the greatest decision text.
    """
    return (logs.groupBy("claim_id").agg(F.bool_and(F.col("model_uri") == F.lit(FALLBACK_MODEL_URI)).alias("_fallback"),
                                         F.max(F.struct("ts", "risk_score", "decision")).alias("_newest"))
            .where("_fallback")
            .select("claim_id", F.col("_newest.risk_score").alias("old_score"), F.col("_newest.decision").alias("old_decision")))


def decision_rates(logs: DataFrame) -> DataFrame:
    """Per UTC hour and decision text: rows and their share of the hour."""
    counts = (logs.groupBy(hour_start("ts").alias("bucket_start"), "decision")
              .agg(F.count(F.lit(1)).alias("n")))
    return _shares(counts, ["bucket_start"]).select("bucket_start", "decision", "n", "share")


def model_traffic_share(logs: DataFrame) -> DataFrame:
    """Per UTC day and model URI (``fallback`` for the fixed formula): rows and
    their share of the day."""
    counts = logs.groupBy(utc_day("ts").alias("day"), "model_uri").agg(F.count(F.lit(1)).alias("n"))
    return _shares(counts, ["day"]).select("day", "model_uri", "n", "share")


def score_bin(score: Column, bins: int = SCORE_BINS) -> Column:
    """Equal-width bin 1..bins of a score in [0, 1]; 1.0 is in the last bin;
    null for NaN and scores outside [0, 1]."""
    ok = (score >= F.lit(0.0)) & (score <= F.lit(1.0)) & ~F.isnan(score)
    return F.when(ok, F.least(F.floor(score * F.lit(bins)).cast("int") + 1, F.lit(bins)))


def _bin_counts(binned: Column, bins: int) -> list[Column]:
    return [F.count_if(binned == F.lit(b)).alias(f"_b{b}") for b in range(1, bins + 1)]


def score_distribution(logs: DataFrame, bins: int = SCORE_BINS) -> DataFrame:
    """Histogram of logged scores per model URI, every bin listed (n may be 0)."""
    per_model = logs.groupBy("model_uri").agg(*_bin_counts(score_bin(F.col("risk_score"), bins), bins))
    rows = F.array(*[F.struct(F.lit(b).alias("bin"), F.col(f"_b{b}").alias("n"))
                     for b in range(1, bins + 1)])
    return per_model.select("model_uri", F.inline(rows)).select(
        "model_uri", F.col("bin").cast("int").alias("bin"),
        ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_low"),
        (F.col("bin") / F.lit(float(bins))).alias("bin_high"),
        F.col("n").cast("long").alias("n"))


def population_stability(day_counts: DataFrame, bins: int, baseline_start: dt.date,
                          baseline_end: dt.date) -> DataFrame:
    """PSI per day after the baseline, from a table of per-day bin counts.

    ``day_counts`` has ``day``, ``rows`` and ``_b1`` .. ``_b<bins>``.  With
    p = (baseline count + 0.5) / (baseline rows + bins / 2) and q likewise for
    the day, psi = sum over bins of (q - p) * ln(q / p).  The baseline totals
    are a window sum over the (small) per-day table.
    """
    in_base = (F.col("day") >= F.lit(baseline_start)) & (F.col("day") < F.lit(baseline_end))
    everything = Window.partitionBy()
    base_rows = F.sum(F.when(in_base, F.col("rows")).otherwise(0)).over(everything)
    cols = [F.col("day"), F.col("rows"), base_rows.alias("_base_rows")]
    cols += [F.sum(F.when(in_base, F.col(f"_b{b}")).otherwise(0)).over(everything).alias(f"_p{b}")
             for b in range(1, bins + 1)]
    cols += [F.col(f"_b{b}") for b in range(1, bins + 1)]
    with_base = day_counts.select(*cols)
    half = F.lit(0.5)
    psi = F.lit(0.0)
    for b in range(1, bins + 1):
        p = (F.col(f"_p{b}") + half) / (F.col("_base_rows") + F.lit(bins * 0.5))
        q = (F.col(f"_b{b}") + half) / (F.col("rows") + F.lit(bins * 0.5))
        psi = psi + (q - p) * F.log(q / p)
    return (with_base.where(F.col("day") >= F.lit(baseline_end))
            .select("day", F.col("rows").cast("long").alias("rows"), psi.alias("psi")))


def score_drift(logs: DataFrame, bins: int = SCORE_BINS,
                baseline_start: dt.date = DRIFT_BASELINE_START,
                baseline_end: dt.date = DRIFT_BASELINE_END) -> DataFrame:
    """Daily PSI of logged scores in [0, 1] against the baseline week."""
    b = score_bin(F.col("risk_score"), bins)
    day_counts = (logs.where(b.isNotNull())
                  .groupBy(utc_day("ts").alias("day"))
                  .agg(F.count(F.lit(1)).alias("rows"), *_bin_counts(b, bins)))
    return population_stability(day_counts, bins, baseline_start, baseline_end)


# Edges of the log claim amount bins: below 4, [4, 5) .. [9, 10), 10 and above.
LOG_AMOUNT_EDGES = [4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0]


def log_amount_bin(x: Column) -> Column:
    out = F.lit(len(LOG_AMOUNT_EDGES) + 1)
    for i, edge in reversed(list(enumerate(LOG_AMOUNT_EDGES, start=1))):
        out = F.when(x < F.lit(edge), F.lit(i)).otherwise(out)
    return out


def log_amount_drift(claims: DataFrame, baseline_start: dt.date = DRIFT_BASELINE_START,
                     baseline_end: dt.date = DRIFT_BASELINE_END) -> DataFrame:
    """Daily PSI of the log claim amount feature against the baseline week."""
    bins = len(LOG_AMOUNT_EDGES) + 1
    rows = claims.where(F.col("log_claim_amount").isNotNull() & F.col("event_ts").isNotNull())
    b = log_amount_bin(F.col("log_claim_amount"))
    day_counts = rows.groupBy(utc_day("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), *_bin_counts(b, bins))
    return population_stability(day_counts, bins, baseline_start, baseline_end)


LATENCY_PROBS = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def _latency_rows(logs: DataFrame) -> DataFrame:
    return (logs.where(F.col("latency_ms").isNotNull() & ~F.isnan("latency_ms"))
            .select(hour_start("ts").alias("bucket_start"), "latency_ms"))


def latency_metrics(logs: DataFrame) -> DataFrame:
    """Per UTC hour: n, mean, exact p50/p95/p99 (linear interpolation) and max
    latency; NaN latencies are left out."""
    rows = _latency_rows(logs)
    basic = rows.groupBy("bucket_start").agg(F.avg("latency_ms").alias("mean_ms"),
                                             F.max("latency_ms").alias("max_ms"))
    pct = exact_percentiles(rows, ["bucket_start"], "latency_ms", LATENCY_PROBS)
    return pct.join(basic, "bucket_start").select(
        "bucket_start", "n", "mean_ms", "p50_ms", "p95_ms", "p99_ms", "max_ms")


def latency_metrics_approx(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As ``latency_metrics`` with percentiles from a bounded-memory sketch; each
    reported percentile is a logged value within about n/accuracy ranks."""
    rows = _latency_rows(logs)
    pct = F.percentile_approx("latency_ms", list(LATENCY_PROBS.values()), accuracy)
    agg = rows.groupBy("bucket_start").agg(
        F.count(F.lit(1)).alias("n"), F.avg("latency_ms").alias("mean_ms"), pct.alias("_p"),
        F.max("latency_ms").alias("max_ms"))
    return agg.select("bucket_start", "n", "mean_ms",
                      *[F.col("_p")[i].alias(name) for i, name in enumerate(LATENCY_PROBS)], "max_ms")


def traffic_volume(logs: DataFrame) -> DataFrame:
    """Rows and distinct claims per UTC hour from the first to the last logged
    hour, hours without rows shown as zero."""
    hourly = logs.groupBy(hour_start("ts").alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("claim_id").alias("distinct_claims"))
    span = hourly.agg(F.min("bucket_start").alias("lo"), F.max("bucket_start").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("bucket_start"))
    return hours.join(hourly, "bucket_start", "left").select(
        "bucket_start",
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("distinct_claims", F.lit(0)).cast("long").alias("distinct_claims"))


def decide(logs: DataFrame, policy: DecisionPolicy = STANDARD_POLICY) -> DataFrame:
    """Re-decide every logged score and flag rows whose logged decision differs."""
    d = policy.decide(F.col("risk_score"))
    return logs.select("ts", "claim_id", "risk_score", F.col("decision").alias("logged_decision"),
                       d.alias("decision")).withColumn(
        "differs", F.col("logged_decision") != F.col("decision"))


def decide_policy_whatif(logs: DataFrame,
                         policies: tuple[DecisionPolicy, ...] = (STANDARD_POLICY, ALTERNATIVE_POLICY)
                         ) -> DataFrame:
    """Per model URI, preset and decision: rows and share of the model's rows,
    every decision listed for every preset."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    entries = []
    for i, p in enumerate(policies):
        d = p.decide(F.col("risk_score"))
        for dec in DECISIONS:
            name = f"_c{i}_{dec}"
            aggs.append(F.count_if(d == F.lit(dec)).alias(name))
            entries.append(F.struct(F.lit(p.name).alias("preset"), F.lit(dec).alias("decision"),
                                    F.col(name).alias("n")))
    per_model = logs.groupBy("model_uri").agg(*aggs)
    return per_model.select("model_uri", "_total", F.inline(F.array(*entries))).select(
        "model_uri", "preset", "decision", F.col("n").cast("long").alias("n"),
        (F.col("n") / F.col("_total")).alias("share"))


def provider_decline_rates(logs: DataFrame) -> DataFrame:
    """Per provider: rows, declines, reviews and their rates."""
    agg = logs.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("decision") == F.lit("DECLINE")).alias("declines"),
        F.count_if(F.col("decision") == F.lit("REVIEW")).alias("reviews"))
    return agg.select("provider_id", "n", "declines", "reviews",
                      (F.col("declines") / F.col("n")).alias("decline_rate"),
                      (F.col("reviews") / F.col("n")).alias("review_rate"))


def resolved_claims(latest_decisions: DataFrame, latest_outcomes: DataFrame) -> DataFrame:
    """Each claim's latest decision with its latest outcome (left join on the
    exact claim id); ``pending`` when there is no outcome or it is ``""``, and
    ``adverse`` when resolved with anything but PAID (any case)."""
    outcomes = latest_outcomes.select("claim_id", F.col("outcome").alias("latest_outcome"),
                                      F.col("payout_amount").alias("latest_payout"))
    joined = latest_decisions.join(outcomes, "claim_id", "left")
    pending = F.col("latest_outcome").isNull() | (F.col("latest_outcome") == F.lit(""))
    return joined.select(
        "*", pending.alias("pending"),
        (~pending & (F.upper("latest_outcome") != F.lit(PAID))).alias("adverse"),
        F.col("decision").isin(*FLAGGED_DECISIONS).alias("flagged"))


def model_performance(resolved: DataFrame) -> DataFrame:
    """Per model version: confusion counts, precision, recall and payout."""
    p, a, f = F.col("pending"), F.col("adverse"), F.col("flagged")
    agg = resolved.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(p).alias("pending"),
        F.count_if(~p & f & a).alias("tp"),
        F.count_if(~p & f & ~a).alias("fp"),
        F.count_if(~p & ~f & a).alias("fn"),
        F.count_if(~p & ~f & ~a).alias("tn"),
        F.sum(F.when(~p, F.col("latest_payout"))).alias("payout"))
    return agg.select(
        "model_version", "claims", "pending", "tp", "fp", "fn", "tn",
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("recall"),
        F.coalesce(F.col("payout"), F.lit(0.0)).alias("payout"))


def score_calibration(resolved: DataFrame, bins: int = SCORE_BINS) -> DataFrame:
    """Per model version and score bin of the resolved claims: how many turned
    out adverse, and the mean score."""
    b = score_bin(F.col("risk_score"), bins)
    rows = resolved.where(~F.col("pending") & b.isNotNull()).withColumn("bin", b)
    agg = rows.groupBy("model_version", "bin").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if("adverse").alias("adverse"),
        F.avg("risk_score").alias("mean_score"))
    return agg.select("model_version", F.col("bin").cast("int").alias("bin"), "claims", "adverse",
                      (F.col("adverse") / F.col("claims")).alias("adverse_rate"), "mean_score")


def outcome_delay(latest_decisions: DataFrame, first_outcomes: DataFrame) -> DataFrame:
    """Per first-outcome text: claims, mean, exact p50/p95 and max of the delay
    from the latest decision to the first outcome, in seconds."""
    delays = latest_decisions.select("claim_id", F.col("ts").alias("decision_ts")).join(
        first_outcomes, "claim_id").select(
        "outcome", seconds_between(F.col("outcome_ts"), F.col("decision_ts")).alias("delay_s"))
    basic = delays.groupBy("outcome").agg(F.avg("delay_s").alias("mean_delay_s"),
                                          F.max("delay_s").alias("max_delay_s"))
    pct = exact_percentiles(delays, ["outcome"], "delay_s",
                            {"p50_delay_s": 0.5, "p95_delay_s": 0.95})
    return pct.join(basic, "outcome").select(
        "outcome", F.col("n").alias("claims"), "mean_delay_s", "p50_delay_s", "p95_delay_s",
        "max_delay_s")


def pending_outcomes(latest_decisions: DataFrame, outcome_times: DataFrame,
                     cutoff: str = PENDING_CUTOFF, grace_hours: int = 24) -> DataFrame:
    """Per UTC day of the latest decision: claims decided more than
    ``grace_hours`` before the cutoff, and how many had no outcome by it."""
    cut = F.lit(cutoff + "Z").cast("timestamp")
    decided = latest_decisions.where(
        F.unix_micros("ts") < F.unix_micros(cut) - F.lit(grace_hours * MICROS_PER_HOUR))
    resolved_ids = (outcome_times.where(F.col("ts") <= cut).select("claim_id")
                    .distinct().withColumn("_resolved", F.lit(True)))
    joined = decided.join(resolved_ids, "claim_id", "left")
    agg = joined.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("decided"), F.count_if(F.col("_resolved").isNull()).alias("pending"))
    return agg.select("day", "decided", "pending", (F.col("pending") / F.col("decided")).alias("pending_share"))
