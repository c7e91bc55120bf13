"""Storing the live feed as clean per-sample rows, appended as it arrives.

Each micro-batch keeps the preferred copy of every sample it holds and
writes it to ``subject=<s>/batch=<b>`` partitions, replacing on replay only
what that batch wrote. A sample resent in a later batch yields a second
stored candidate; ``clean`` resolves candidates with the same preference
(earliest arrival, then greatest value) when the table is read, so the
logical table holds each sample once whatever the batch boundaries, arrival
order or restarts. Reading one subject prunes to its partitions.

``compact`` merges all that is stored into a new version of few files per
subject, each sample once. One small file in ``marks``, written last, names the
version and the last batch it holds, so it switches readers at once and a
compaction that stops before it changes nothing. Readers then open the version
and later batches only. Replaced files stay, for readers that still use them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epochlens.operators import feed
from epochlens.session import exists
from epochlens.streaming.feed_stream import FEED_SCHEMA
from epochlens.streaming.sinks import read_batches, write_batch

MARKS = "number bigint, version string, last_batch bigint"


def newer_copies(merged: DataFrame, later: DataFrame) -> DataFrame:
    """``merged`` with the copies in ``later`` that are preferred or new; both hold a sample once."""
    extra = ["subject", "word", "epoch_ts", "arrival_ts"]
    copy = F.struct(feed.preference().alias("p"), *extra)
    sides = merged.select(*feed.SAMPLE_KEY, copy.alias("old")).join(later.select(*feed.SAMPLE_KEY, copy.alias("new")), feed.SAMPLE_KEY, "full")
    # greatest() passes over the side that lacks the sample.
    best = sides.select(*feed.SAMPLE_KEY, F.greatest("old", "new").alias("b"))
    return best.select(*feed.SAMPLE_KEY, F.col("b.p.value").alias("value"), *[f"b.{c}" for c in extra]).select(*feed.STORE_COLUMNS)


@dataclass
class FeedStore:
    """compact_every: compact after each so many batches; 0 leaves it to the caller."""

    spark: SparkSession
    root: str
    compact_every: int = 0

    @property
    def rows_dir(self) -> str:
        return f"{self.root}/rows"

    @property
    def checkpoint_dir(self) -> str:
        return f"{self.root}/checkpoint"

    def append_batch(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(feed.clean_samples(batch), self.rows_dir, batch_id, partition_by=("subject",))
        if self.compact_every and (int(batch_id) + 1) % self.compact_every == 0:
            self.compact()

    def start(self, feed_stream: DataFrame, available_now: bool = True):
        writer = feed_stream.writeStream.option("checkpointLocation", self.checkpoint_dir).foreachBatch(
            self.append_batch
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def _mark(self) -> tuple[str | None, int]:
        """The version that readers use and the last batch it holds."""
        path = f"{self.root}/marks"
        if not exists(self.spark, path):
            return None, -1
        newest = self.spark.read.schema(MARKS).parquet(path).agg(F.max_by(F.struct("version", "last_batch"), "number").alias("m")).first()["m"]
        return newest["version"], newest["last_batch"]

    def candidates(self, subject: str | None = None, after: int = -1) -> DataFrame:
        """Stored copies of samples from the batches after ``after``."""
        rows = read_batches(self.spark, self.rows_dir, FEED_SCHEMA, keep_batch=True).where(F.col("batch") > after).drop("batch")
        return rows if subject is None else rows.where(F.col("subject") == subject)

    def clean(self, subject: str | None = None) -> DataFrame:
        """The stored table: one row per sample, the preferred copy."""
        version, last = self._mark()
        later = feed.clean_samples(self.candidates(subject, last))
        if version is None:
            return later
        merged = self.spark.read.schema(FEED_SCHEMA).parquet(f"{self.root}/merged/{version}").select(*feed.STORE_COLUMNS)
        if subject is not None:
            merged = merged.where(F.col("subject") == subject)
        return merged if self._last_batch() <= last else newer_copies(merged, later)

    def _last_batch(self) -> int:
        found = read_batches(self.spark, self.rows_dir, T.StructType([]), keep_batch=True).agg(F.max("batch")).first()[0]
        return -1 if found is None else found

    def compact(self) -> bool:
        """Merge all that is stored; False if nothing came since the last time.

        Run it between batches, as ``compact_every`` does: a batch that is
        being written could otherwise be merged in part.
        """
        last = self._last_batch()
        if last <= self._mark()[1]:
            return False
        version = uuid.uuid4().hex
        self.clean().hint("rebalance", "subject").write.partitionBy("subject").parquet(f"{self.root}/merged/{version}")
        self._switch(version, last)
        return True

    def _switch(self, version: str, last_batch: int) -> None:
        path = f"{self.root}/marks"
        number = self.spark.read.schema(MARKS).parquet(path).count() if exists(self.spark, path) else 0
        self.spark.createDataFrame([(number, version, last_batch)], MARKS).coalesce(1).write.mode("append").parquet(path)
