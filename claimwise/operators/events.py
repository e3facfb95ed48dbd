"""Decision and outcome messages: rejection, routing, typed rows and latest
state per claim."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise import schemas
from claimwise.functions.jsonfields import (
    decimal_text_to_double, expand_parsed, is_strict_json, json_value_type, keep_number_text, utf8_text)
from claimwise.functions.timecols import parse_iso_timestamp, truncate_to_millis, utc_day

DECISIONS_TOPIC = "claims.decisions"
OUTCOMES_TOPIC = "claims.outcomes"
DESTINATIONS = {DECISIONS_TOPIC: "decision_events", OUTCOMES_TOPIC: "outcome_events"}

DECISION_TEXT_FIELDS = ["claim_id", "member_id", "provider_id", "policy_id", "decision",
                        "model_version", "features_version"]
OUTCOME_TEXT_FIELDS = ["claim_id", "outcome"]


def rejection_reason(value: Column) -> Column:
    """Why a payload cannot become an event row, or null when it can.

    ``empty`` for a null or zero-length payload, ``bad_json`` for bytes that
    are not UTF-8 or text that is not exactly one JSON value, ``empty_object``
    for ``{}`` and ``not_object`` for any other JSON value.  An object whose
    fields are all null is kept.
    """
    text = utf8_text(value)
    n_keys = F.size(F.json_object_keys(text))
    return (F.when(value.isNull() | (F.length(value) == 0), F.lit("empty"))
            .when(~is_strict_json(text), F.lit("bad_json"))
            .when(n_keys > 0, F.lit(None).cast("string"))
            .when(n_keys == 0, F.lit("empty_object"))
            .otherwise(F.lit("not_object")))


def drop_broken_events(messages: DataFrame) -> DataFrame:
    """Mark every message kept or rejected, with the reason."""
    return messages.select(
        "topic", "partition", "offset", rejection_reason(F.col("value")).alias("reason"),
    ).select("topic", "partition", "offset", F.col("reason").isNull().alias("kept"), "reason")


def kept_messages(messages: DataFrame) -> DataFrame:
    return messages.where(rejection_reason(F.col("value")).isNull())


def _destination(topic: Column) -> Column:
    out = F.lit(None).cast("string")
    for t, d in DESTINATIONS.items():
        out = F.when(topic == F.lit(t), F.lit(d)).otherwise(out)
    return out


def route_events(messages: DataFrame) -> DataFrame:
    """Send each kept message of the decision or outcome topic to its table."""
    kept = kept_messages(messages)
    return (kept.select("topic", "partition", "offset", _destination(F.col("topic")).alias("destination"))
            .where(F.col("destination").isNotNull()))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that give no decision or outcome row, with the reason and their original bytes.

    Besides broken messages these are messages of another topic (``unknown_topic``) and
    those whose score or payout is no number (``bad_number``).
    """
    amounts = F.from_json(utf8_text("value"), "risk_score string, payout_amount string")
    parsed = messages.select("topic", "partition", "offset", F.col("timestamp").alias("arrived_at"), "value",
                             F.struct(rejection_reason(F.col("value")).alias("broken"), amounts.alias("j")).alias("p"))
    parsed = expand_parsed(parsed, "p", keep=["topic", "partition", "offset", "arrived_at", "value"])
    destination = _destination(F.col("topic"))
    amount = F.when(F.col("topic") == F.lit(DECISIONS_TOPIC), F.col("j.risk_score")).otherwise(F.col("j.payout_amount"))
    reason = (F.when(F.col("broken").isNotNull(), F.col("broken"))
              .when(destination.isNull(), F.lit("unknown_topic"))
              .when(_amount_or_drop(amount).isNull(), F.lit("bad_number")))
    return parsed.select("topic", "partition", "offset", "arrived_at", "value", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def _text_or_empty(field: Column) -> Column:
    return F.coalesce(field, F.lit(""))


def _amount_or_drop(raw: Column) -> Column:
    """Absent, null or empty text gives 0.0; a number or numeric text gives
    its value; anything else gives null, which drops the row."""
    return F.when(raw.isNull() | (raw == F.lit("")), F.lit(0.0)).otherwise(decimal_text_to_double(raw))


def normalize_decisions(messages: DataFrame) -> DataFrame:
    """Typed decision rows from kept messages of the decision topic.

    Text fields default to ``""``; a JSON value that is not text becomes its
    JSON text.  The score defaults to 0.0 and a score that is not a number
    drops the row.  ``ts_text`` keeps the optional decision time when it is
    JSON text.
    """
    rows = kept_messages(messages).where(F.col("topic") == F.lit(DECISIONS_TOPIC))
    text = utf8_text("value")
    parsed = rows.select("partition", "offset", F.col("timestamp").alias("msg_ts"),
                         F.struct(keep_number_text(F.from_json(text, schemas.DECISION_JSON), text, schemas.DECISION_JSON).alias("j"),
                                  json_value_type(text, "$.ts").alias("ts_type")).alias("p"))
    parsed = expand_parsed(parsed, "p", keep=["partition", "offset", "msg_ts"])
    out = parsed.select(
        "partition", "offset", "msg_ts",
        *[_text_or_empty(F.col("j").getField(f)).alias(f) for f in DECISION_TEXT_FIELDS],
        _amount_or_drop(F.col("j.risk_score")).alias("risk_score"),
        F.when(F.col("j.ts").isNotNull() & (F.col("ts_type") == F.lit("STRING")), F.col("j.ts")).alias("ts_text"),
    ).where(F.col("risk_score").isNotNull())
    return out.select("partition", "offset", "msg_ts", "claim_id", "member_id", "provider_id",
                      "policy_id", "decision", "risk_score", "model_version", "features_version",
                      "ts_text")


def normalize_outcomes(messages: DataFrame) -> DataFrame:
    """Typed outcome rows from kept messages of the outcome topic, with the
    same defaults; a payout that is not a number drops the row."""
    rows = kept_messages(messages).where(F.col("topic") == F.lit(OUTCOMES_TOPIC))
    text = utf8_text("value")
    j = keep_number_text(F.from_json(text, schemas.OUTCOME_JSON), text, schemas.OUTCOME_JSON)
    parsed = expand_parsed(rows.select("partition", "offset", F.col("timestamp").alias("msg_ts"), j.alias("j")),
                           "j", keep=["partition", "offset", "msg_ts"])
    return parsed.select(
        "partition", "offset", "msg_ts",
        *[_text_or_empty(F.col(f)).alias(f) for f in OUTCOME_TEXT_FIELDS],
        _amount_or_drop(F.col("payout_amount")).alias("payout_amount"),
    ).where(F.col("payout_amount").isNotNull())


def parse_event_time(decisions: DataFrame) -> DataFrame:
    """Add ``decision_ts``: the payload time to whole milliseconds, or null.

    A fraction may have any number of digits; those past microseconds are cut.
    """
    short = F.regexp_replace("ts_text", r"(\.\d{6})\d+", "$1")
    return decisions.withColumn("decision_ts", truncate_to_millis(parse_iso_timestamp(short)))


def stamped_decisions(decisions: DataFrame) -> DataFrame:
    """Decision rows with ``ts``: the payload time when valid, else the
    record's arrival time (so replays give the same times)."""
    return parse_event_time(decisions).withColumn("ts", F.coalesce("decision_ts", "msg_ts"))


def stamped_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.withColumn("ts", F.col("msg_ts"))


def stamp_arrival_time(decisions: DataFrame, outcomes: DataFrame) -> DataFrame:
    d = stamped_decisions(decisions).select(F.lit("decision").alias("kind"), "partition", "offset",
                                            "claim_id", "ts")
    o = stamped_outcomes(outcomes).select(F.lit("outcome").alias("kind"), "partition", "offset",
                                          "claim_id", "ts")
    return d.unionByName(o)


def decision_event_rows(decisions: DataFrame) -> DataFrame:
    """Rows of the stored decision table."""
    return stamped_decisions(decisions).select(*[f.name for f in schemas.DECISION_EVENTS.fields])


def outcome_event_rows(outcomes: DataFrame) -> DataFrame:
    return stamped_outcomes(outcomes).select(*[f.name for f in schemas.OUTCOME_EVENTS.fields])


def latest_decision_per_claim(stamped: DataFrame) -> DataFrame:
    """One row per non-empty claim id: its latest decision by (ts, msg_ts,
    partition, offset), and how many decision rows it has.

    ``max`` of a struct whose leading fields are the ordering keys is an
    ordinary aggregate, so Spark combines partial results before the shuffle
    and a claim with many rows never gathers them in one place.
    """
    latest = F.max(F.struct("ts", "msg_ts", "partition", "offset", "decision", "risk_score",
                            "model_version", "member_id", "provider_id"))
    return (stamped.where(F.col("claim_id") != F.lit(""))
            .groupBy("claim_id")
            .agg(latest.alias("l"), F.count(F.lit(1)).alias("n_decisions"))
            .select("claim_id", "l.ts", "l.decision", "l.risk_score", "l.model_version",
                    "l.member_id", "l.provider_id", "n_decisions"))


def latest_outcome_per_claim(stamped: DataFrame) -> DataFrame:
    """One row per non-empty claim id: its latest outcome by (ts, partition,
    offset), the number of outcome rows and the first outcome time."""
    latest = F.max(F.struct("ts", "partition", "offset", "outcome", "payout_amount"))
    return (stamped.where(F.col("claim_id") != F.lit(""))
            .groupBy("claim_id")
            .agg(latest.alias("l"), F.count(F.lit(1)).alias("n_outcomes"), F.min("ts").alias("first_ts"))
            .select("claim_id", "l.ts", "l.outcome", "l.payout_amount", "n_outcomes", "first_ts"))


def first_outcome_per_claim(stamped: DataFrame) -> DataFrame:
    """The earliest outcome row per non-empty claim id (ties: lower partition,
    then lower offset)."""
    first = F.min(F.struct("ts", "partition", "offset", "outcome"))
    return (stamped.where(F.col("claim_id") != F.lit(""))
            .groupBy("claim_id").agg(first.alias("f"))
            .select("claim_id", F.col("f.ts").alias("outcome_ts"), F.col("f.outcome").alias("outcome")))


def log_event_reconciliation(logs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per claim id found in the inference log or the decision table: rows in
    each, and whether every decision text in both is the same."""
    both = (logs.select("claim_id", "decision", F.lit(1).alias("in_log"))
            .unionByName(decisions.select("claim_id", "decision", F.lit(0).alias("in_log"))))
    agg = (both.where(F.col("claim_id").isNotNull() & (F.col("claim_id") != F.lit("")))
           .groupBy("claim_id")
           .agg(F.sum("in_log").cast("long").alias("log_rows"),
                F.sum(1 - F.col("in_log")).cast("long").alias("event_rows"),
                F.min("decision").alias("_lo"), F.max("decision").alias("_hi")))
    return agg.select(
        "claim_id", "log_rows", "event_rows",
        F.when((F.col("log_rows") > 0) & (F.col("event_rows") > 0),
               F.col("_lo") == F.col("_hi")).alias("agree"))


def write_event_tables(decisions: DataFrame, outcomes: DataFrame, decisions_path: str,
                       outcomes_path: str) -> None:
    """Append typed decision and outcome rows in batch, partitioned by the UTC
    date of ``ts`` and sorted by (claim_id, ts) within each file, so readers
    that look up claims or time ranges skip row groups by their statistics.
    Rebalancing gathers a date's rows but splits a large date over several tasks."""
    for rows, path in ((decision_event_rows(decisions), decisions_path),
                       (outcome_event_rows(outcomes), outcomes_path)):
        (rows.withColumn("date", utc_day("ts")).hint("rebalance", "date")
         .sortWithinPartitions("claim_id", "ts")
         .write.mode("append").partitionBy("date").parquet(path))
