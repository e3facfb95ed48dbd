"""Parquet tables under a data folder.

Every table is one Parquet file or folder named ``<table>.parquet`` below the
folder given by the caller.  Readers never list columns up front: Catalyst
prunes the scan to the columns a plan uses and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimwise import schemas

DECLARED = {
    "claim_messages": schemas.MESSAGE,
    "event_messages": schemas.MESSAGE,
    "score_requests": schemas.SCORE_REQUESTS,
    "inference_logs": schemas.INFERENCE_LOGS,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table, with its declared schema when the library declares one."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(root, name))


def claim_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "claim_messages")


def event_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_messages")


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_requests")


def inference_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "inference_logs")


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """The gold feature table with its declared schema, for training and
    feature materialisation."""
    return spark.read.schema(schemas.GOLD).parquet(path)
