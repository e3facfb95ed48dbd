"""Streaming queries: bronze and event-log ingestion, windowed features,
scoring per micro-batch and live decision rates.

Each ``start_*`` function starts one query and returns it; ``trigger`` is a
dict for ``DataStreamWriter.trigger`` (``{"availableNow": True}`` processes
what is there and stops, ``{"processingTime": "1 minute"}`` runs forever).
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from claimwise import schemas
from claimwise.functions.decisions import STANDARD_POLICY, DecisionPolicy
from claimwise.functions.jsonfields import parse_object, utf8_text
from claimwise.functions.timecols import MICROS_PER_HOUR, hour_start, parse_iso_timestamp, utc_day
from claimwise.operators import claims, events, windows
from claimwise.operators import requests as rq

WATERMARK = "5 minutes"
AVAILABLE_NOW = {"availableNow": True}


def _start(df: DataFrame, path: str, checkpoint: str, trigger: dict | None, mode: str = "append",
           partition_by: list[str] | None = None, name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode(mode)
              .option("path", path).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or AVAILABLE_NOW)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_bronze_ingest(messages: DataFrame, bronze_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Parse every claim record and append it to the bronze table.

    The file sink writes each micro-batch's files and then records them in its
    own commit log under ``bronze_path/_spark_metadata``; readers that go
    through that log (``spark.read.parquet(bronze_path)``) see only committed
    batches, so a batch interrupted mid-write is redone after a restart and
    never appears twice.
    """
    return _start(claims.parse_claims(messages), bronze_path, checkpoint, trigger, name="bronze")


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The bronze table with its declared schema (committed batches only)."""
    return spark.read.schema(schemas.BRONZE).parquet(bronze_path)


def start_event_log_ingest(messages: DataFrame, decisions_path: str, outcomes_path: str,
                           checkpoint_root: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Both event topics, read as one stream, into the decision and outcome
    tables: broken messages rejected, routed by topic, typed, stamped and
    partitioned by the date of ``ts``.  One writer per table, each with its
    own checkpoint."""
    decisions = events.decision_event_rows(events.normalize_decisions(messages)).withColumn(
        "date", utc_day("ts"))
    outcomes = events.outcome_event_rows(events.normalize_outcomes(messages)).withColumn(
        "date", utc_day("ts"))
    return [
        _start(decisions, decisions_path, f"{checkpoint_root}/decision_events", trigger,
               partition_by=["date"], name="decision_events"),
        _start(outcomes, outcomes_path, f"{checkpoint_root}/outcome_events", trigger,
               partition_by=["date"], name="outcome_events"),
    ]


def start_rejected_events(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Messages that neither event table takes, with their reason and bytes, into a table of their own.

    Together with the event tables' rows they add up to the messages read.
    """
    return _start(events.rejected_messages(messages), path, checkpoint, trigger, name="rejected_events")


def featured_claim_stream(messages: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    return claims.with_claim_features(claims.parse_claims(messages)).withWatermark("event_ts", watermark)


def start_window_aggregates(messages: DataFrame, member_path: str, provider_path: str,
                            checkpoint_root: str, trigger: dict | None = None,
                            watermark: str = WATERMARK) -> list[StreamingQuery]:
    """Stateful sliding-window member and provider aggregates; each window is
    written once, when the watermark passes its end.  Rows later than the
    watermark are dropped (counted in ``numRowsDroppedByWatermark``)."""
    stream = featured_claim_stream(messages, watermark)
    return [
        _start(windows.member_window_agg(stream), member_path, f"{checkpoint_root}/member", trigger,
               name="member_windows"),
        _start(windows.provider_window_agg(stream), provider_path, f"{checkpoint_root}/provider", trigger,
               name="provider_windows"),
    ]


def gold_stream(messages: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Streaming gold: each claim joined to the member and provider aggregates
    of the earliest sliding window containing it (at most five minutes of
    look-ahead), with two left stream-stream joins on key and window."""
    stream = featured_claim_stream(messages, watermark)
    # The window is the claim side's event-time column for the joins, so the
    # claim time is carried as a plain copy without watermark metadata.
    rows = (stream.select("*", F.window("event_ts", "30 minutes", "5 minutes").alias("window"))
            .where(F.col("window.end") <= F.col("event_ts") + F.expr("INTERVAL 5 MINUTES"))
            .withColumn("event_ts", F.timestamp_micros(F.unix_micros("event_ts"))))
    member = windows.grouped_by_window(stream, "member_id", "member", with_sum=True)
    provider = windows.grouped_by_window(stream, "provider_id", "provider", with_sum=False)
    joined = (rows.join(member, ["member_id", "window"], "left")
              .join(provider, ["provider_id", "window"], "left"))
    return windows.to_gold_columns(joined)


def start_gold_stream(messages: DataFrame, gold_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    return _start(gold_stream(messages), gold_path, checkpoint, trigger, name="gold")


def start_late_claim_count(messages: DataFrame, checkpoint: str, trigger: dict | None = None,
                           watermark: str = WATERMARK) -> StreamingQuery:
    """Find the claims that come too late for a sliding window they belong to.

    A claim's earliest window ends together with the five-minute slot that holds
    the claim.  Grouping single messages by that slot keeps one row per claim, so
    ``numRowsDroppedByWatermark`` counts claims; that of the window aggregates
    counts rows that are already partly aggregated.
    """
    submitted = parse_object(utf8_text("value"), schemas.CLAIM_JSON)["submit_ts"]
    slots = (messages.select("topic", "partition", "offset", submitted.alias("submit_ts"))
             .select("topic", "partition", "offset", parse_iso_timestamp("submit_ts").alias("event_ts"))
             .withWatermark("event_ts", watermark)
             .groupBy("topic", "partition", "offset", F.window("event_ts", "5 minutes")).count())
    return (slots.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).queryName("late_claims").start())


class DropCounter(StreamingQueryListener):
    """Adds up input rows and rows dropped by the watermark per query name.

    ``ended`` is set once a query has ended and all its progress is counted.
    """

    def __init__(self):
        self._lock = threading.Lock()
        self.ended = threading.Event()
        self.totals: dict[str, dict[str, int]] = {}

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        dropped = sum(int(op.numRowsDroppedByWatermark or 0) for op in p.stateOperators)
        with self._lock:
            t = self.totals.setdefault(p.name or str(p.id), {"batches": 0, "input_rows": 0, "dropped_rows": 0})
            t["batches"] += 1
            t["input_rows"] += int(p.numInputRows or 0)
            t["dropped_rows"] += dropped

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self.ended.set()


def views_within_reach(views: DataFrame, batch: DataFrame) -> DataFrame:
    """The feature rows that requests of ``batch`` can look up.

    A lookup takes rows of the hour before the request's.  The bounds are literals
    that reach the scan, so a batch reads its own hours and not all history.
    """
    arrived = batch.agg(F.unix_micros(F.min("received_at")).alias("first"),
                        F.unix_micros(F.max("received_at")).alias("last")).first()
    first, last = (F.lit(t).cast("long") for t in arrived)
    return views.where(F.col("event_ts").between(F.timestamp_micros(first - F.lit(2 * MICROS_PER_HOUR)),
                                                 F.timestamp_micros(last)))


def score_batch(spark: SparkSession, batch: DataFrame, views: DataFrame, model, model_uri: str | None,
                policy: DecisionPolicy = STANDARD_POLICY) -> DataFrame:
    """Validate, look up features and score one batch of requests."""
    from claimwise.plans.scoring import score_looked_up

    valid = rq.valid_requests(rq.validate_requests(batch))
    return score_looked_up(rq.lookup_features(valid, views_within_reach(views, batch)), model, model_uri, policy)


def start_decision_rates(logs: DataFrame, out_root: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Hourly decision counts kept up to date as logs arrive, however late.

    No watermark: a bucket stays open for ever, and its state is one row per
    hour and decision.  Each batch writes the updated rows to
    ``out_root/batch_id=n``; ``read_decision_rates`` takes, per bucket and
    decision, the row of the latest batch.
    """
    counts = logs.groupBy(hour_start("ts").alias("bucket_start"), "decision").agg(
        F.count(F.lit(1)).alias("n"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_root}/batch_id={batch_id}")

    return (counts.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).queryName("decision_rates").start())


def read_decision_rates(spark: SparkSession, out_root: str) -> DataFrame:
    from pyspark.sql import Window

    updates = spark.read.parquet(out_root)
    latest = updates.groupBy("bucket_start", "decision").agg(
        F.max(F.struct("batch_id", "n")).alias("l")).select("bucket_start", "decision", F.col("l.n").alias("n"))
    return latest.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("bucket_start")))


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
