"""Prepare a text corpus for training: clean, deduplicate, decontaminate, redact, tokenise.

``run(spark, tables)`` takes the documents of a folder through STAGES. Every stage works on all
that the one before it kept, and its result is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicestat.config import run_folder
from slicestat.llm import decontaminate, pieces, queries, secret_scan, simhash, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that score below one half; null and empty texts are scored as empty."""
    labels = queries.table(spark, tables, "labels").where(queries.fold("doc_id") != 0)
    return docs.where(toxicity.toxicity("text", toxicity.train(docs, labels)) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows without an id stay; rows that repeat an id are one document and stay or go together.
    """
    groups = simhash.near_duplicates(docs, queries.SHINGLE_WORDS, queries.FINGERPRINT_BITS_APART)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that repeat no benchmark text."""
    found = decontaminate.benchmark_matches(docs, queries.table(spark, tables, "benchmark"), "_found")
    return found.where(F.size("_found") == 0).drop("_found")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    clean = docs.withColumn("text", secret_scan.redact("text"))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenise(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    coded = pieces.encode_and_decode(docs.select("doc_id", "lang", "source", "text"), queries.piece_file())
    exact = F.col("coded.text") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "source", "coded.ids", F.size("coded.ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``tables`` and return the last one's result."""
    folder = run_folder(spark, "corpus")
    docs = queries.table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
