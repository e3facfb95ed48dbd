"""Declared schemas of every table the jobs read or write."""

from pyspark.sql import types as T

# Record envelope of a message topic (or of files holding such records).
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# JSON claim object, and the bronze table (same twelve columns, same order).
CLAIM_JSON = T.StructType([
    T.StructField("claim_id", T.StringType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("policy_id", T.StringType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("claim_amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("diagnosis_code", T.StringType()),
    T.StructField("procedure_code", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("attachments_count", T.IntegerType()),
    T.StructField("submit_ts", T.StringType()),
    T.StructField("label_should_decline", T.IntegerType()),
])
BRONZE = CLAIM_JSON
BRONZE_COLUMNS = [f.name for f in BRONZE.fields]

# Gold feature table.
GOLD = T.StructType([
    T.StructField("claim_id", T.StringType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("policy_id", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("claim_amount", T.DoubleType()),
    T.StructField("log_claim_amount", T.DoubleType()),
    T.StructField("is_api", T.IntegerType()),
    T.StructField("no_attachments", T.IntegerType()),
    T.StructField("member_claim_count_30m", T.LongType()),
    T.StructField("member_claim_amount_sum_30m", T.DoubleType()),
    T.StructField("member_claim_amount_avg_30m", T.DoubleType()),
    T.StructField("provider_claim_count_30m", T.LongType()),
    T.StructField("provider_claim_amount_avg_30m", T.DoubleType()),
    T.StructField("label", T.IntegerType()),
])
GOLD_COLUMNS = [f.name for f in GOLD.fields]

# The eight model inputs, in the order the model reads them.
MODEL_FEATURES = [
    "log_claim_amount",
    "is_api",
    "no_attachments",
    "member_claim_count_30m",
    "member_claim_amount_sum_30m",
    "member_claim_amount_avg_30m",
    "provider_claim_count_30m",
    "provider_claim_amount_avg_30m",
]

# Decision and outcome JSON objects, read with every field as text so that the
# writer's conversion rules can be applied per field.
DECISION_JSON = T.StructType([
    T.StructField(name, T.StringType()) for name in (
        "claim_id", "member_id", "provider_id", "policy_id", "decision",
        "risk_score", "model_version", "features_version", "ts")
])
OUTCOME_JSON = T.StructType([
    T.StructField(name, T.StringType()) for name in ("claim_id", "outcome", "payout_amount")
])

# Stored event tables.
DECISION_EVENTS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("claim_id", T.StringType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("policy_id", T.StringType()),
    T.StructField("decision", T.StringType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("features_version", T.StringType()),
])
OUTCOME_EVENTS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("claim_id", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("payout_amount", T.DoubleType()),
])

# Score request body, read as text fields (typed after validation).
REQUEST_JSON = T.StructType([
    T.StructField(name, T.StringType()) for name in (
        "claim_id", "member_id", "provider_id", "policy_id", "claim_amount",
        "channel", "attachments_count")
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

INFERENCE_LOGS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("claim_id", T.StringType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("policy_id", T.StringType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("decision", T.StringType()),
    T.StructField("model_uri", T.StringType()),
    T.StructField("latency_ms", T.DoubleType()),
])

# Stacked feature views (member, provider, policy).
FEATURE_VIEW_ROWS = T.StructType([
    T.StructField("view", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("claim_id", T.StringType()),
    T.StructField("claim_count", T.LongType()),
    T.StructField("amount_sum", T.FloatType()),
    T.StructField("amount_avg", T.FloatType()),
])
FEATURE_VIEW_COLUMNS = [f.name for f in FEATURE_VIEW_ROWS.fields]
