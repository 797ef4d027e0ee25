"""Reports of the text operators over a folder of tables.

Each function takes a SparkSession and ``tables``, a folder that holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet`` and ``pages.parquet``, and applies one operator to
the whole table. Long results, such as token ids, are returned as counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicestat.config import run_folder
from slicestat.llm import archive, decontaminate, language_model, packing, pieces, quality_rules
from slicestat.llm import ranked_search, repeats, secret_scan, sequence_packing, simhash, toxicity

SHINGLE_WORDS = 3
FINGERPRINT_BITS_APART = 2
HELD_OUT_FOLDS = 5
SEQUENCE_TOKENS = 2_048
#: Length of the sequences that hold whole documents, and the id that ends each document.
LONG_SEQUENCE_TOKENS, END_OF_DOCUMENT = 4_096, 1


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def fold(doc_id: Column | str) -> Column:
    """Which of the folds a document belongs to; fold 0 is never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_FOLDS


def tokenizer_file(name: str) -> bytes:
    """A file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def piece_file() -> bytes:
    """The SentencePiece model."""
    return tokenizer_file("piece_bpe_32k.model")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    groups = simhash.near_duplicates(table(spark, tables, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS_APART)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of held-out ones."""
    docs = table(spark, tables, "documents")
    machine = toxicity.train(docs, table(spark, tables, "labels").where(fold("doc_id") != 0))
    return docs.select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), toxicity.toxicity("text", machine).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that repeat a benchmark text: one row per document and benchmark item."""
    found = decontaminate.benchmark_matches(
        table(spark, tables, "documents").select("doc_id", "text"), table(spark, tables, "benchmark"))
    leak = found.select("doc_id", F.explode("leaks").alias("leak"))
    return leak.select("doc_id", F.col("leak.item").alias("item_id"), "leak.start", "leak.end", "leak.edits")


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: how many of each known shape, and where all of them are."""
    found = table(spark, tables, "documents").select("doc_id", secret_scan.secret_spans("text").alias("found"))
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("found", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"), of_kind("hex").alias("n_hex"),
        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    coded = pieces.encode_and_decode(table(spark, tables, "documents").select("doc_id", "text"), piece_file())
    ids = F.col("coded.ids")
    return coded.select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"), F.sha2("coded.text", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document and whether it meets the quality rules."""
    judged = quality_rules.judge(table(spark, tables, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[f"quality.measures.{n}" for n in names], "quality.base_failed", "quality.kept")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages into web archives, pages with equal content as revisits, and read them back."""
    folder = run_folder(spark, "archives")
    pages = archive.with_originals(table(spark, tables, "pages"))
    records = archive.read_archives(archive.write_archives(pages, folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2,048."""
    return packing.packed_sequences(table(spark, tables, "documents"), piece_file(), SEQUENCE_TOKENS)


def repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats earlier text, and the digest of the rest."""
    kept = repeats.without_repeats(table(spark, tables, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_perplexity(spark: SparkSession, tables: str) -> DataFrame:
    """Perplexity of every document under a model of good documents, and whether it is usual."""
    good = table(spark, tables, "labels").where("quality = 1")
    return language_model.judge(table(spark, tables, "documents"), good.where(fold("doc_id") != 0), good.where(fold("doc_id") == 0))


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that share most with each benchmark text, weighted by how rare the shared words are."""
    return ranked_search.search(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def documents_in_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document goes when all are packed into as few sequences of 4,096 tokens as possible."""
    pieces = sequence_packing.packed_pieces(
        table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"), LONG_SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
