"""Hand-worked cases: window edges, ties, TTL, thresholds and bad messages."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from claimwise.functions.decisions import ALTERNATIVE_POLICY, STANDARD_POLICY
from claimwise.operators import claim_history, events, feature_store as fs, requests as rq, windows

UTC = dt.timezone.utc


def _ts(h, m, s=0):
    return dt.datetime(2024, 1, 1, h, m, s, tzinfo=UTC)


# Six claims of two members at two providers; c4 and c5 share a time.
CLAIMS = [
    ("c1", "m1", "p1", _ts(12, 0), 100.0, 1),
    ("c2", "m1", "p1", _ts(12, 10), 200.0, 0),
    ("c3", "m2", "p1", _ts(12, 20), 400.0, 2),
    ("c4", "m1", "p1", _ts(12, 30), 3500.0, 0),
    ("c5", "m1", "p2", _ts(12, 30), 50.0, 1),
    ("c6", "m1", "p2", _ts(14, 0), 100.0, 1),
]
# Expected trailing member count and sum, provider count and mean, score, decision.
EXPECTED = {
    "c1": (1, 100.0, 1, 100.0, 0.858036, "APPROVE"),
    "c2": (2, 300.0, 2, 150.0, 0.939459, "REVIEW"),
    "c3": (1, 400.0, 3, 233.333333, 0.941935, "REVIEW"),
    "c4": (3, 3750.0, 3, 1366.666667, 0.990865, "DECLINE"),
    "c5": (3, 3750.0, 1, 50.0, 0.844105, "APPROVE"),
    "c6": (1, 100.0, 1, 100.0, 0.858036, "APPROVE"),
}


@pytest.fixture()
def claims(spark):
    rows = [(cid, m, p, "pol", ts, amt, att, "web", 0) for cid, m, p, ts, amt, att in CLAIMS]
    df = spark.createDataFrame(rows, "claim_id string, member_id string, provider_id string, policy_id string, "
                                     "event_ts timestamp, claim_amount double, attachments_count int, "
                                     "channel string, label_should_decline int")
    return df.select("*", F.log1p("claim_amount").alias("log_claim_amount"), F.lit(0).alias("is_api"),
                     F.when(F.col("attachments_count") == 0, 1).otherwise(0).alias("no_attachments"))


def test_trailing_features_and_fallback_scores(claims):
    gold = claim_history.trailing_features(claims)
    scored = rq.fallback_scores(gold).collect()
    assert len(scored) == 6
    for r in scored:
        mc, ms, pc, pm, score, decision = EXPECTED[r.claim_id]
        assert r.member_claim_count_30m == mc
        assert r.member_claim_amount_sum_30m == pytest.approx(ms)
        assert r.provider_claim_count_30m == pc
        assert r.provider_claim_amount_avg_30m == pytest.approx(pm, abs=1e-6)
        assert r.risk_score == pytest.approx(score, abs=1e-6)
        assert r.decision == decision


@pytest.mark.parametrize("slice_minutes", [1, 5, 10, 30])
def test_trailing_features_do_not_depend_on_slice_width(claims, slice_minutes):
    gold = claim_history.trailing_features(claims, slice_micros=slice_minutes * 60_000_000).collect()
    for r in gold:
        assert r.member_claim_count_30m == EXPECTED[r.claim_id][0]
        assert r.provider_claim_count_30m == EXPECTED[r.claim_id][2]


def test_window_row_counts(claims):
    assert windows.member_window_agg(claims).count() == 24
    assert windows.provider_window_agg(claims).count() == 24
    assert windows.member_window_join(claims).count() == 36
    assert windows.provider_window_join(claims).count() == 36
    assert windows.aligned_window_features(claims).count() == 6


def test_point_in_time_lookup_with_ttl(spark, claims):
    gold = claim_history.trailing_features(claims)
    views = fs.feature_views(gold, claim_history.policy_activity(claims))
    member = fs.view_rows(views, fs.MEMBER_VIEW).select("entity_id", "event_ts", "claim_id", "claim_count")
    asks = spark.createDataFrame(
        [(1, "m1", _ts(11, 59)), (2, "m1", _ts(12, 15)), (3, "m1", _ts(13, 30)), (4, "m1", _ts(13, 30, 1))],
        "id int, member_id string, at timestamp")
    out = {r.id: r.f_claim_id for r in fs.as_of_join(asks, "member_id", F.col("at"), member, "entity_id",
                                                     fs.TTL_MICROS, "f_").collect()}
    assert out == {1: None, 2: "c2", 3: "c5", 4: None}


@pytest.mark.parametrize("score,decision", [
    (0.899999, "APPROVE"), (0.90, "REVIEW"), (0.989999, "REVIEW"), (0.99, "DECLINE"),
    (None, "REVIEW"), (float("nan"), "REVIEW"),
])
def test_thresholds(spark, score, decision):
    df = spark.createDataFrame([(score,)], "s double")
    assert df.select(STANDARD_POLICY.decide(F.col("s"))).first()[0] == decision


def test_alternative_preset(spark):
    df = spark.createDataFrame([(0.74,), (0.75,), (0.5,), (0.49,)], "s double")
    got = [r[0] for r in df.select(ALTERNATIVE_POLICY.decide(F.col("s"))).collect()]
    assert got == ["REVIEW", "DECLINE", "REVIEW", "APPROVE"]


@pytest.mark.parametrize("amount,attachments,score", [
    (1250.75, 2, 0.956034), (1000.0, 0, 0.962502), (1234.56, 0, 0.966804)])
def test_fallback_without_stored_features(spark, amount, attachments, score):
    df = spark.createDataFrame([(amount, attachments, "web")], "claim_amount double, attachments_count int, "
                                                               "channel string")
    missing = [F.lit(None).cast("double").alias(c) for c in rq.MEMBER_LOOKUP + rq.PROVIDER_LOOKUP]
    out = rq.fallback_scores(rq.request_claim_features(df.select("*", *missing))).first()
    assert out.risk_score == pytest.approx(score, abs=1e-6)
    assert out.decision == "REVIEW"


def _outcome_messages(spark, payloads):
    rows = [(None if p is None else p.encode() if isinstance(p, str) else p, "claims.outcomes", 0, i,
             dt.datetime(2026, 2, 1, tzinfo=UTC)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp").withColumn("key", F.lit(None).cast("binary"))


def test_bad_outcome_messages(spark):
    payloads = [None, "", "{bad", "{}", "[1]", '"text"', b"\xff\xfe{}",
                '{"claim_id":"a"}', '{"claim_id":7,"payout_amount":"1.5"}',
                '{"claim_id":"a","payout_amount":""}', '{"claim_id":"a","payout_amount":"oops"}',
                '{"claim_id":null,"outcome":"PAID"}']
    msgs = _outcome_messages(spark, payloads)
    reasons = {r.offset: r.reason for r in events.drop_broken_events(msgs).collect()}
    assert [reasons[i] for i in range(7)] == ["empty", "empty", "bad_json", "empty_object", "not_object",
                                              "not_object", "bad_json"]
    assert all(reasons[i] is None for i in range(7, 12))
    rows = {r.offset: (r.claim_id, r.outcome, r.payout_amount)
            for r in events.normalize_outcomes(msgs).collect()}
    assert rows == {7: ("a", "", 0.0), 8: ("7", "", 1.5), 9: ("a", "", 0.0), 11: ("", "PAID", 0.0)}


def test_claim_parsing_keeps_rows_and_partial_fields(spark):
    # Made-up claim payloads for the test.
    payloads = ['{"claim_id":"x","claim_amount":"812.40","attachments_count":2,"channel":7}',
                '{"claim_id":"y","claim_amount":12,"attachments_count":"3","unknown":1}',
                '[1]', None, '{"claim_id": "trunc']
    rows = [(None if p is None else p.encode(), "claims.submitted", 0, i, dt.datetime(2026, 2, 1, tzinfo=UTC))
            for i, p in enumerate(payloads)]
    msgs = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp")
    from claimwise.operators.claims import parse_claims
    out = parse_claims(msgs).collect()
    assert len(out) == 5
    assert (out[0].claim_id, out[0].claim_amount, out[0].attachments_count, out[0].channel) == ("x", None, 2, "7")
    assert (out[1].claim_amount, out[1].attachments_count) == (12.0, None)
    assert all(v is None for r in out[2:] for v in r)


# Made-up payloads that a lenient parser would accept.
NOT_QUITE_JSON = ['{"claim_id":"a"} junk', '{"claim_id":"a"}{"claim_id":"b"}', "{'claim_id':'a'}",
                  '{"claim_id":"a","claim_amount":NaN}', '{"claim_id":"a"},{"claim_id":"b"}', '{"claim_id":"a"}]']


def test_payloads_must_be_exactly_one_json_value(spark):
    from claimwise.operators.claims import parse_claims

    msgs = _outcome_messages(spark, NOT_QUITE_JSON + ["[1] junk", ' {"claim_id":"a","claim_amount":"NaN"}\n'])
    reasons = [r.reason for r in events.drop_broken_events(msgs).orderBy("offset").collect()]
    assert reasons == ["bad_json"] * 7 + [None]
    parsed = [(r.claim_id, r.claim_amount) for r in parse_claims(msgs).collect()]
    assert len(parsed) == 8 and parsed.count((None, None)) == 7 and ("a", None) in parsed


@pytest.mark.parametrize("text,expected", [
    ("2026-02-20T11:38:02-05:00", dt.datetime(2026, 2, 20, 16, 38, 2)),
    ("2026-02-20 11:38:02.5Z", dt.datetime(2026, 2, 20, 11, 38, 2, 500000)),
    ("2026-02-20T11:38:02", dt.datetime(2026, 2, 20, 11, 38, 2)),
    ("2026-02-30T25:61:00Z", None), ("03/02/2026 10:11", None), ("N/A", None), ("", None),
    ("2026-02-20T11:38", None),
])
def test_iso_timestamps(spark, text, expected):
    from claimwise.functions.timecols import parse_iso_timestamp
    got = spark.createDataFrame([(text,)], "t string").select(
        F.date_format(parse_iso_timestamp("t"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    assert got == (expected.strftime("%Y-%m-%d %H:%M:%S.%f") if expected else None)


def test_request_validation_reasons(spark):
    # Made-up request bodies for the test.
    good = {"claim_id": "c", "member_id": "m", "provider_id": "p", "policy_id": "q", "claim_amount": 10}
    bodies = [
        (1, json.dumps(good)),
        (2, json.dumps({**good, "claim_amount": "12.5", "attachments_count": "2", "channel": "web"})),
        (3, None), (4, ""), (5, "[1]"), (6, '{"claim_id": "c"'),
        (7, json.dumps({**good, "policy_id": 5})),
        (8, json.dumps(good).replace("10}", "NaN}")),
        (9, json.dumps({**good, "claim_amount": "abc"})),
        (10, json.dumps({**good, "claim_amount": -5})),
        (11, json.dumps({**good, "channel": 3})),
        (12, json.dumps({**good, "attachments_count": 1.5})),
        (13, json.dumps({**good, "provider_id": None})),
        (14, json.dumps(good) + " junk"), (15, json.dumps(good).replace('"', "'")),
        (16, json.dumps({**good, "channel": float("nan")})),
        (17, json.dumps({**good, "attachments_count": float("-inf")})),
        *[(18 + i, json.dumps({k: v for k, v in good.items() if k != absent})) for i, absent in enumerate(rq.ID_FIELDS)],
    ]
    df = spark.createDataFrame([(i, dt.datetime(2026, 2, 1, tzinfo=UTC), b) for i, b in bodies],
                               "request_id bigint, received_at timestamp, body string")
    got = {r.request_id: r for r in rq.validate_requests(df).collect()}
    assert got[1].reject_reason is None and got[1].channel == "api" and got[1].attachments_count == 0
    assert (got[2].claim_amount, got[2].attachments_count, got[2].channel) == (12.5, 2, "web")
    expected = {3: "bad_json", 4: "bad_json", 5: "bad_json", 6: "bad_json", 7: "missing_id", 8: "bad_amount",
                9: "bad_amount", 10: "bad_amount", 11: "bad_channel", 12: "bad_attachments", 13: "missing_id",
                14: "bad_json", 15: "bad_json", 16: "bad_channel", 17: "bad_attachments",
                18: "missing_id", 19: "missing_id", 20: "missing_id", 21: "missing_id"}
    for i, reason in expected.items():
        assert got[i].reject_reason == reason, i
        assert got[i].claim_id is None


def test_decision_messages_round_trip(spark):
    scored = spark.createDataFrame(
        [("c1", "m", "p", "q", "REVIEW", 0.93, "fallback")],
        "claim_id string, member_id string, provider_id string, policy_id string, decision string, "
        "risk_score double, model_uri string")
    msg = rq.decision_messages(scored).first()
    assert bytes(msg.key) == b"c1"
    body = json.loads(bytes(msg.value).decode())
    assert body == {"claim_id": "c1", "member_id": "m", "provider_id": "p", "policy_id": "q",
                    "decision": "REVIEW", "risk_score": 0.93, "model_version": "fallback",
                    "features_version": "dev"}
    assert not math.isnan(body["risk_score"])


def test_decision_times_take_fractions_of_any_length(spark):
    from claimwise.operators.events import parse_event_time

    texts = ["2026-02-01T10:00:00.123456789Z", "2026-02-01T10:00:00.1239999Z", "2026-02-01T10:00:00.5+02:00", "2026-02-01T10:00:00.Z"]
    rows = parse_event_time(spark.createDataFrame([(t,) for t in texts], "ts_text string"))
    got = [r[0] for r in rows.selectExpr("date_format(decision_ts, 'HH:mm:ss.SSSSSS')").collect()]
    assert got == ["10:00:00.123000", "10:00:00.123000", "08:00:00.500000", None]


def _messages(spark, values, topic):
    rows = [(v.encode(), topic, 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint").withColumn(
        "timestamp", F.lit("2026-02-01 00:00:00").cast("timestamp"))


# Payloads made up for the tests: a number, or text that looks like one, where text belongs.
@pytest.mark.parametrize("given,kept", [
    ("1.50", "1.50"), ("1e3", "1e3"), ("-0", "-0"), ("7", "7"), ("1E-400", "1E-400"), ("1e999", "1e999"),
    ("123456789012345678901234567890.10", "123456789012345678901234567890.10"), ('"1.50"', "1.50"), ('"Infinity"', "Infinity"),
    ('" 1.5"', " 1.5"), ("true", "true"), ("null", None), ('"a 2.50 \\" 3.50"', 'a 2.50 " 3.50')])
def test_numbers_in_text_fields_keep_their_spelling(spark, given, kept):
    from claimwise.operators.claims import parse_claims
    notes = '"notes": "9.90, \\"claim_id\\": 8.80", "more": {"claim_id": 5.50, "n": [1.0, "-"]}'
    body = f'{{{notes}, "claim_id": {given}, "claim_amount": 12.50, "attachments_count": 2, "channel": 2.0}}'
    row = parse_claims(_messages(spark, [body], "claims.submitted")).first()
    assert (row.claim_id, row.claim_amount, row.attachments_count, row.channel) == (kept, 12.5, 2, "2.0")
    decision = events.normalize_decisions(_messages(spark, [f'{{{notes}, "claim_id": {given}, "risk_score": 0.250}}'],
                                                    events.DECISIONS_TOPIC)).first()
    assert (decision.claim_id, decision.risk_score) == (kept or "", 0.25)
    outcome = events.normalize_outcomes(_messages(spark, [f'{{"outcome": {given}, "payout_amount": "1.50"}}'],
                                                  events.OUTCOMES_TOPIC)).first()
    assert (outcome.outcome, outcome.payout_amount) == (kept or "", 1.5)
