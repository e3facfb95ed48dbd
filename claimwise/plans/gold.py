"""Gold kept current day by day, as a nightly job does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.timecols import utc_day
from claimwise.operators import claims
from claimwise.plans.claims import PARSED_CLAIMS_SQL
from claimwise.session import run_dir
from claimwise.sources import tables
from claimwise.sources.gold import GoldTable


def add_arrivals(table: GoldTable, messages: DataFrame, arrivals_path: str) -> None:
    """Add claim messages to gold, one UTC day of arrival after another.

    The messages are parsed once into a table by day of arrival.  A message without
    an arrival time counts as arrived in 1970, before all others.
    """
    day = F.coalesce(utc_day("timestamp"), F.lit("1970-01-01").cast("date"))
    parsed = claims.with_claim_features(claims.parse_claims(messages, keep=["timestamp"]))
    (parsed.withColumn("arrived_on", day).drop("timestamp").hint("rebalance", "arrived_on")
     .write.partitionBy("arrived_on").parquet(arrivals_path))
    arrived = table.spark.read.parquet(arrivals_path)
    for row in arrived.select("arrived_on").distinct().orderBy("arrived_on").collect():
        table.add_day(row["arrived_on"], arrived.where(F.col("arrived_on") == F.lit(row["arrived_on"])).drop("arrived_on"))


def daily_gold_update(spark: SparkSession, root: str) -> DataFrame:
    """Build gold day by day; per day the rows added, the earlier rows that late claims corrected, and all rows."""
    out = run_dir(spark, "daily-gold")
    table = GoldTable(spark, f"{out}/gold")
    add_arrivals(table, tables.claim_messages(spark, root), f"{out}/arrivals")
    rows = [(u["arrived_on"], u["added"], u["corrected"], u["gold_rows"]) for u in table.updates()]
    return spark.createDataFrame(rows, "arrived_on date, added bigint, corrected bigint, gold_rows bigint")


# A row is corrected on a later day when a claim that arrives then lies in its 30 minutes.
DAILY_GOLD_UPDATE_SQL = PARSED_CLAIMS_SQL + """
, numbered AS (
  SELECT row_number() OVER () AS id, CAST(arrived_at AS DATE) AS arrived_on, member_id, provider_id, event_ts FROM claims
), corrections AS (
  SELECT r.id, l.arrived_on FROM numbered r JOIN numbered l
    ON l.member_id = r.member_id AND l.event_ts <= r.event_ts AND l.event_ts > r.event_ts - INTERVAL 30 MINUTE
   AND l.arrived_on > r.arrived_on
  UNION
  SELECT r.id, l.arrived_on FROM numbered r JOIN numbered l
    ON l.provider_id = r.provider_id AND l.event_ts <= r.event_ts AND l.event_ts > r.event_ts - INTERVAL 30 MINUTE
   AND l.arrived_on > r.arrived_on
), corrected AS (
  SELECT arrived_on, count(*) AS n FROM corrections GROUP BY arrived_on
), added AS (
  SELECT arrived_on, count(*) AS n FROM numbered GROUP BY arrived_on
)
SELECT a.arrived_on, a.n AS added, coalesce(c.n, 0) AS corrected,
       CAST(sum(a.n) OVER (ORDER BY a.arrived_on) AS BIGINT) AS gold_rows
FROM added a LEFT JOIN corrected c ON a.arrived_on = c.arrived_on
"""
