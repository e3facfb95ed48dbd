"""Rows told apart by a number of their own, for tables whose ids repeat or are null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.session import materialize


def numbered(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """``docs`` written once with a column ``row``, and the names that its own columns have there.

    All columns but ``doc_id``, ``text`` and ``source`` are renamed, so that columns an
    operator adds can't clash with them.
    """
    names = [c if c in ("doc_id", "text", "source") else f"column_{i}" for i, c in enumerate(docs.columns)]
    return materialize(docs.toDF(*names).withColumn("row", F.monotonically_increasing_id())), names
