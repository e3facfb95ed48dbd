"""The operators applied to the tables of a data folder.

Each job takes the session and the folder that holds ``<table>.parquet`` and
returns its result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm import (byte_bpe, centroids, exact_dedup, guess_cost, jaccard_join, language, main_text,
                           mixing, quality, token_records, top_k, vectors, warc)
from claimwise.session import materialize, run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(rest: int, of: int):
    """A repeatable share of the documents, by the CRC-32 of their id's text, kept out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == rest


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts by format, all spans, and a digest of the fixed-format ones."""
    docs = _table(spark, root, "documents")
    spans = guess_cost.secret_spans("text", corpus=guess_cost.corpus_words(docs))
    found = docs.select("doc_id", spans.alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("found", lambda s: s["kind"] != "credential")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which row of its group of equal texts stays."""
    return exact_dedup.mark_copies(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mixing.take_copies(_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones."""
    measured = materialize(quality.statistics_table(_table(spark, root, "documents")))
    labels = _table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(measured.join(labels, "doc_id").where(~_held_out(1, 3)))
    return quality.score(measured, model).select("doc_id", _held_out(1, 3).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best rows for every fiftieth vector."""
    rows = materialize(top_k.quantise(_table(spark, root, "embeddings")))
    return top_k.search(rows, rows.where("vec_id % 50 = 0"), k=5)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = _table(spark, root, "documents")
    model = language.fit(docs.where(~_held_out(2, 4)))
    return language.identify(docs, model).select("doc_id", _held_out(2, 4).alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.link_documents(_table(spark, root, "documents"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token records and list them from the files' index."""
    path = run_dir(spark, "token-records")
    with open(_tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    token_records.write_records(_table(spark, root, "documents"), path, definition)
    return token_records.write_index(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document by byte pairs and decode it again, as digests."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    both = byte_bpe.decode(byte_bpe.encode(_table(spark, root, "documents"), ranks), ranks)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and list the records read back from the files."""
    path = run_dir(spark, "archive")
    warc.write_archive(_table(spark, root, "pages"), path)
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Forty clusters of the vectors with 64 whole components."""
    rows = _table(spark, root, "embeddings").where(F.size("embedding") == 64)
    rows = rows.select("vec_id", vectors.whole_components("embedding").alias("weights")).where(F.col("weights").isNotNull())
    return centroids.cluster(rows, k=40, rounds=5, seed=2)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(_table(spark, root, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
