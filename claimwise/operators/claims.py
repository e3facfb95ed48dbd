"""Claim parsing, derived columns and the rule label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise import schemas
from claimwise.functions.jsonfields import expand_parsed, keep_number_text, parse_object, utf8_text
from claimwise.functions.timecols import parse_iso_timestamp

# Risk signals of the labelling rule and the number that must hold.
RULE_AMOUNT_ABOVE = 3000.0
RULE_PROCEDURE = "P900"
RULE_CHANNEL = "api"
RULE_MIN_HITS = 2


def parse_claims(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse claim messages into the twelve typed bronze columns.

    One row per message, repeated deliveries included.  The value is read as
    UTF-8 and parsed as one JSON object with the declared schema: unknown keys
    are ignored, a field of the wrong JSON type becomes null without touching
    the other fields, and a value that is null, not UTF-8, not strict JSON (text
    after the object, single quotes and bare NaN included) or not an object gives
    a row of nulls.  Text fields keep their text exactly; a JSON number in a text
    field becomes its JSON text.  Message columns named in ``keep`` come first.
    """
    text = utf8_text("value")
    parsed = keep_number_text(parse_object(text, schemas.CLAIM_JSON), text, schemas.CLAIM_JSON)
    keep = keep or []
    return expand_parsed(messages.select(*keep, parsed.alias("j")), "j", keep).select(*keep, *schemas.BRONZE_COLUMNS)


def with_claim_features(claims: DataFrame) -> DataFrame:
    """Add ``event_ts``, ``log_claim_amount``, ``is_api`` and ``no_attachments``.

    ``event_ts`` is ``submit_ts`` read as ISO-8601 and converted to UTC;
    ``log_claim_amount`` is ln(1 + amount), null at or below -1; the flags are 1
    only for exactly ``"api"`` and exactly 0 attachments, so nulls give 0.
    """
    amount = F.col("claim_amount")
    return claims.select(
        "*",
        parse_iso_timestamp("submit_ts").alias("event_ts"),
        F.when(amount > F.lit(-1.0), F.log1p(amount)).alias("log_claim_amount"),
        F.when(F.col("channel") == F.lit("api"), 1).otherwise(0).cast("int").alias("is_api"),
        F.when(F.col("attachments_count") == F.lit(0), 1).otherwise(0).cast("int").alias("no_attachments"),
    )


def rule_hits(amount: Column, procedure: Column, channel: Column, attachments: Column) -> Column:
    """How many risk signals hold; a signal with a null operand does not hold."""
    signals = [
        amount > F.lit(RULE_AMOUNT_ABOVE),
        procedure == F.lit(RULE_PROCEDURE),
        (channel == F.lit(RULE_CHANNEL)) & (attachments == F.lit(0)),
    ]
    total = F.lit(0)
    for s in signals:
        total = total + F.when(s, 1).otherwise(0)
    return total.cast("int")


def rule_label(claims: DataFrame, min_hits: int = RULE_MIN_HITS) -> DataFrame:
    """Label each claim 1 when at least ``min_hits`` risk signals hold."""
    hits = rule_hits(F.col("claim_amount"), F.col("procedure_code"), F.col("channel"),
                     F.col("attachments_count"))
    return claims.select(
        "claim_id", "claim_amount", "procedure_code", "channel", "attachments_count",
        "label_should_decline",
        hits.alias("hits"),
    ).withColumn("rule_label", F.when(F.col("hits") >= F.lit(min_hits), 1).otherwise(0).cast("int"))
