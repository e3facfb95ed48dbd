"""Binary files through Spark's own writers and readers.

Writing through a Spark sink works on every file system Spark knows, and its
commit protocol keeps the files of repeated or failed tasks out of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_blobs(blobs: DataFrame, path: str, end: str, rows_per_file: int = 0) -> None:
    """Write the binary column ``blob`` in row order, one file per partition or, where it is set, per ``rows_per_file`` rows.

    Spark's text sink writes the bytes as they are and puts ``end`` after each row.
    """
    blobs.select(F.col("blob").cast("string")).write.option("lineSep", end).option("maxRecordsPerFile", rows_per_file).text(path)


def read_blobs(spark: SparkSession, path: str) -> DataFrame:
    """``file`` (the name within ``path``) and ``content`` of every file."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"))
