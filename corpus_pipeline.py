"""Cleans a document corpus for training and turns it into token ids.

``run(spark, folder)`` reads the tables ``documents`` and ``benchmark`` of a
folder and applies STAGES in order. Each stage gets what the one before it
kept, written to the shared checkpoint folder and read back, so that a failure
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochlens.llm import decontaminate, language_id, ngram_jaccard, secret_scan, sentencepiece_codec
from epochlens.llm.tables import stored
from epochlens.sources.tables import read_table


#: Rows that go to a Python worker at once. Texts are long, so Spark's usual 10,000 would fill its memory.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Let the session's Python steps take BATCH_ROWS rows at once, from here on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any text in a known language; the others keep their columns."""
    small_batches(spark)
    model = language_id.fit(docs)
    found = language_id.identify(docs, model).where(F.col("lang_pred") == language_id.UNKNOWN).select(F.col("doc_id").alias("gone_id"))
    gone = stored(found, "dropped")
    small = gone.count() <= 1_000_000
    return docs.join(F.broadcast(gone) if small else gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    small_batches(spark)
    return ngram_jaccard.without_near_duplicates(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, folder, "benchmark"))


def no_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside texts; all documents stay."""
    small_batches(spark)
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))) if "n_chars" in docs.columns else clean


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, source, number of pieces and SentencePiece ids of each document."""
    small_batches(spark)
    codec = sentencepiece_codec.PieceCodec(sentencepiece_codec.default_model())
    encoded = sentencepiece_codec.encode(docs.select("doc_id", "source", "text"), codec)
    return encoded.select("doc_id", "source", F.size("pieces").cast("long").alias("n_pieces"), "pieces")


STAGES = [
    ("language ID", known_language),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", no_benchmark),
    ("secret scan", no_secrets),
    ("SentencePiece ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of all documents that stay."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
