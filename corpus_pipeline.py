"""From raw documents to encoded training text, in five stages.

Each stage takes all that the one before it kept.  Between stages the documents
are written as Parquet to the shared folder, so a lost executor costs no more
than the stage it was in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm import byte_bpe, exact_dedup, jaccard_join, language, mixing
from claimwise.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; null texts and those without a letter go.

    A low score alone drops nothing: short and mixed-language texts score low too.
    """
    # Under names of their own the documents' columns can't clash with the prediction's.
    names = [c if c in ("text", "lang") else f"column_{i}" for i, c in enumerate(docs.columns)]
    renamed = docs.toDF(*names)
    known = language.identify(renamed, language.fit(renamed), names)
    return known.where(~F.col("lang_pred").eqNullSafe(language.UNKNOWN)).select(*names).toDF(*docs.columns)


def exact_copies_dropped(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def near_copies_dropped(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.keep_one(docs)


def sources_mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that the sources reach their target weights; some repeat, some go."""
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that the mix took."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs, ranks)


STAGES = [
    ("language", known_language),
    ("exact copies", exact_copies_dropped),
    ("near copies", near_copies_dropped),
    ("source mix", sources_mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
