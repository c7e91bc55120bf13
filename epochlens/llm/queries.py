"""The corpus operators over a folder of Parquet tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epochlens.llm import (
    decontaminate,
    html_extract,
    language_id,
    license_scan,
    minhash_dedup,
    ngram_jaccard,
    secret_scan,
    sentencepiece_codec,
    toxicity,
    whitening,
)
from epochlens.sources.tables import read_table


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the rows, never learned from, to measure accuracy on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the rows not held out."""
    docs = read_table(spark, folder, "documents")
    model = language_id.fit(docs.where(~held_out()))
    return language_id.identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document, learned from labelled rows not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out() & F.col("toxic").isNotNull())
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    # At most twice the texts that are learned from: few enough to find them without moving the others.
    some = labels.sampleBy("toxic", {k: min(1.0, 2 * toxicity.TEXTS_PER_CLASS / n) for k, n in sizes.items()}, seed=3)
    model = toxicity.fit(docs.join(F.broadcast(some), "doc_id"), totals=sizes)
    return toxicity.rate(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Each licence whose complete text or notice a document holds."""
    return license_scan.scan(read_table(spark, folder, "documents"), license_scan.known_licenses(spark))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return ngram_jaccard.near_duplicates(read_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to its text."""
    codec = sentencepiece_codec.PieceCodec(sentencepiece_codec.default_model())
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = sentencepiece_codec.encode(docs, codec, same="round_trip")
    return encoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "round_trip")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return html_extract.extract(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with other values too."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    found = secret_scan.scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document, and the one document kept of it."""
    return minhash_dedup.near_duplicates(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first whitened coordinates of each embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return whitening.whiten(vectors, whitening.fit(vectors))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines by position and part.

    The digest of a conversation is one running value, so its turns pass
    through one task, a batch at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = lambda key, digest: pa.RecordBatch.from_pydict({"conv_id": pa.array([key], pa.int64()), "sha256": [digest.hexdigest()]})
        now, digest = None, None
        for batch in batches:
            for key, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if digest is None or key != now:
                    if digest is not None:
                        yield made(now, digest)
                    now, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_py().encode())
        if digest is not None:
            yield made(now, digest)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position", "part")
    return ordered.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line")).mapInArrow(run, "conv_id long, sha256 string")
