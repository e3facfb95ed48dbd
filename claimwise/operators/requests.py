"""Score requests: validation, features, scores, decisions and messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise import schemas
from claimwise.functions.decisions import FALLBACK_MODEL_URI, STANDARD_POLICY, DecisionPolicy, fallback_risk
from claimwise.functions.jsonfields import DECIMAL_TEXT_PATTERN, INTEGER_TEXT_PATTERN, expand_parsed, is_strict_json
from claimwise.functions.timecols import MICROS_PER_HOUR, utc_day
from claimwise.operators import feature_store as fs

ID_FIELDS = ["claim_id", "member_id", "provider_id", "policy_id"]
DEFAULT_CHANNEL = "api"
DEFAULT_ATTACHMENTS = 0
NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")
# The non-finite literals a JSON number may take.
NON_FINITE_LITERAL = r"(?<=[:\[,])\s*-?(NaN|Infinity)\s*(?=[,}\]])"


def _json_type(variant: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{field}", "variant"))


def _is_number_type(t: Column) -> Column:
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Check every request body, apply defaults and give rejected requests a reason.

    The body must be a JSON object (``bad_json``); the four ids JSON text
    (``missing_id``); the amount a JSON number or decimal text, finite and
    above -1 (``bad_amount``); ``channel`` JSON text, default ``"api"``
    (``bad_channel``); ``attachments_count`` a JSON integer or integer text,
    default 0 (``bad_attachments``).  The first failing check is the reason;
    rejected rows carry null typed columns.  NaN and Infinity literals count
    as JSON numbers, and fail the amount check as not finite.
    """
    body = F.col("body")
    as_map = F.from_json(body, "map<string,string>")
    fields = F.from_json(body, schemas.REQUEST_JSON)
    # For the type checks any fraction can stand for a non-finite number.
    standard = F.regexp_replace(body, NON_FINITE_LITERAL, "0.5")
    variant = F.try_parse_json(standard)
    parsed = expand_parsed(requests.select("request_id", "received_at", F.struct(
        (is_strict_json(standard) & as_map.isNotNull()).alias("_object"), fields.alias("j"),
        *[_json_type(variant, f).alias(f"_t_{f}") for f in ID_FIELDS + ["claim_amount", "channel",
                                                                         "attachments_count"]]).alias("p")),
        "p", keep=["request_id", "received_at"])

    ids_ok = F.lit(True)
    for f in ID_FIELDS:
        ids_ok = ids_ok & F.col(f"_t_{f}").eqNullSafe("STRING")
    raw_amount = F.col("j.claim_amount")
    t_amount = F.col("_t_claim_amount")
    amount = (F.when(_is_number_type(t_amount), raw_amount.try_cast("double"))
              .when(t_amount == F.lit("STRING"),
                    F.when(raw_amount.rlike(DECIMAL_TEXT_PATTERN), F.trim(raw_amount).try_cast("double"))))
    amount_ok = (amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))
                 & (amount > F.lit(-1.0)))
    t_channel = F.col("_t_channel")
    channel_missing = t_channel.isNull() | (t_channel == F.lit("VOID"))
    channel = F.when(channel_missing, F.lit(DEFAULT_CHANNEL)).when(t_channel == F.lit("STRING"),
                                                                   F.col("j.channel"))
    t_att = F.col("_t_attachments_count")
    raw_att = F.col("j.attachments_count")
    att_missing = t_att.isNull() | (t_att == F.lit("VOID"))
    attachments = (F.when(att_missing, F.lit(DEFAULT_ATTACHMENTS))
                   .when(t_att == F.lit("BIGINT"), raw_att.try_cast("int"))
                   .when(t_att == F.lit("STRING"),
                         F.when(raw_att.rlike(INTEGER_TEXT_PATTERN), F.trim(raw_att).try_cast("int"))))
    reason = (F.when(~F.col("_object"), F.lit("bad_json"))
              .when(~ids_ok, F.lit("missing_id"))
              .when(~amount_ok, F.lit("bad_amount"))
              .when(channel.isNull(), F.lit("bad_channel"))
              .when(attachments.isNull(), F.lit("bad_attachments")))
    checked = parsed.select("*", reason.alias("reject_reason"), amount.alias("_amount"),
                            channel.alias("_channel"), attachments.cast("int").alias("_attachments"))
    ok = F.col("reject_reason").isNull()
    return checked.select(
        "request_id", "received_at",
        *[F.when(ok, F.col(f"j.{f}")).alias(f) for f in ID_FIELDS],
        F.when(ok, F.col("_amount")).alias("claim_amount"),
        F.when(ok, F.col("_channel")).alias("channel"),
        F.when(ok, F.col("_attachments")).alias("attachments_count"),
        "reject_reason")


def valid_requests(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reject_reason").isNull()).drop("reject_reason")


def latest_per_claim(valid: DataFrame) -> DataFrame:
    """Each claim's latest valid request, by arrival, then id."""
    others = [c for c in valid.columns if c not in ("claim_id", "received_at", "request_id")]
    return (valid.groupBy("claim_id").agg(F.max(F.struct("received_at", "request_id", *others)).alias("_latest"))
            .select("claim_id", "_latest.*"))


def request_claim_features(valid: DataFrame) -> DataFrame:
    """The per-claim model inputs computed from the request itself."""
    amount = F.col("claim_amount")
    return valid.select(
        "*",
        F.when(amount > F.lit(-1.0), F.log1p(amount)).alias("log_claim_amount"),
        F.when(F.col("channel") == F.lit("api"), 1).otherwise(0).cast("int").alias("is_api"),
        F.when(F.col("attachments_count") == F.lit(0), 1).otherwise(0).cast("int").alias("no_attachments"))


def lookup_features(valid: DataFrame, views: DataFrame) -> DataFrame:
    """Member and provider features for each valid request from the hourly
    snapshot taken before it: the newest view row with event time in
    [H - 120 min, H) for H the request's hour, dropped when older than the
    one-hour TTL at the request time.

    Within the TTL only the hour before H can hold that row.  So each view is
    reduced to its newest row per entity and hour, combined before the shuffle,
    and joined on both.
    """
    def hour(time: str) -> Column:
        return F.floor(F.unix_micros(time) / F.lit(MICROS_PER_HOUR)).cast("long")

    ttl_start = F.unix_micros("received_at") - F.lit(fs.TTL_MICROS)
    out = valid.withColumn("_hour", hour("received_at") - 1)
    for view in (fs.VIEWS[fs.MEMBER_VIEW], fs.VIEWS[fs.PROVIDER_VIEW]):
        newest = (fs.view_rows(views, view.name)
                  .groupBy(F.col("entity_id").alias(view.entity), hour("event_ts").alias("_hour"))
                  .agg(F.max(F.struct("event_ts", "claim_id", *[stored for _, stored, _ in view.fields])).alias("_newest")))
        alive = F.unix_micros("_newest.event_ts") >= ttl_start
        out = out.join(newest, [view.entity, "_hour"], "left").select(
            "*", *[F.when(alive, F.col(f"_newest.{stored}")).cast(dtype).alias(feature)
                   for feature, stored, dtype in view.fields]).drop("_newest")
    return out.drop("_hour")


MEMBER_LOOKUP = ["member_claim_count_30m", "member_claim_amount_sum_30m", "member_claim_amount_avg_30m"]
PROVIDER_LOOKUP = ["provider_claim_count_30m", "provider_claim_amount_avg_30m"]


def fallback_scores(features: DataFrame, policy: DecisionPolicy = STANDARD_POLICY) -> DataFrame:
    """Score with the fixed logistic formula (missing counts count as 0) and decide."""
    def zero(c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    score = fallback_risk(F.col("log_claim_amount"), zero("member_claim_count_30m"),
                          zero("provider_claim_count_30m"), zero("no_attachments"))
    return features.withColumn("risk_score", score).withColumn(
        "decision", policy.decide(F.col("risk_score"))).withColumn("model_uri", F.lit(FALLBACK_MODEL_URI))


def decision_messages(scored: DataFrame, features_version: str = "dev") -> DataFrame:
    """The eight-field decision message per scored request, keyed by claim id."""
    value = F.to_json(F.struct(
        *[F.col(c) for c in ID_FIELDS], F.col("decision"), F.col("risk_score"),
        F.col("model_uri").alias("model_version"), F.lit(features_version).alias("features_version")),
        {"ignoreNullFields": "false"})
    return scored.select(F.col("claim_id").cast("binary").alias("key"), value.cast("binary").alias("value"),
                         "claim_id")


def feature_coverage(looked_up: DataFrame) -> DataFrame:
    """Per UTC day of the request: lookups, member hits, provider hits and
    lookups that found nothing."""
    member_hit = F.lit(True)
    for c in MEMBER_LOOKUP:
        member_hit = member_hit & F.col(c).isNotNull()
    provider_hit = F.lit(True)
    for c in PROVIDER_LOOKUP:
        provider_hit = provider_hit & F.col(c).isNotNull()
    nothing = F.lit(True)
    for c in MEMBER_LOOKUP + PROVIDER_LOOKUP:
        nothing = nothing & F.col(c).isNull()
    return looked_up.groupBy(utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lookups"), F.count_if(member_hit).alias("member_hits"),
        F.count_if(provider_hit).alias("provider_hits"), F.count_if(nothing).alias("all_missing"))


def serving_skew(both: DataFrame, names: list[str]) -> DataFrame:
    """One row per feature: means of the served and the current value, and of their gap.

    ``both`` holds each feature as ``served_<name>`` and, as of the request, ``<name>``.
    A missing value counts as 0, as it does in scoring.
    """
    def value(c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    rows = [F.struct(
        F.lit(n).alias("feature"), F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col(f"served_{n}").isNull()).alias("served_missing"), F.count_if(F.col(n).isNull()).alias("current_missing"),
        F.avg(value(f"served_{n}")).alias("mean_served"), F.avg(value(n)).alias("mean_current"),
        F.avg(F.abs(value(f"served_{n}") - value(n))).alias("mean_abs_gap")) for n in names]
    return both.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
