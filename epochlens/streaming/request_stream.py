"""Answering analysis requests as they are filed, from a stored samples table.

A request can only reach the first epoch of a word in its subject's catalog
recording, so the running sums of these epochs are written once when the job
starts; each batch of requests then looks up its own. Spark's streaming state
remembers the ids of all requests seen, which makes copies of a request one
request however far apart they arrive, and saved progress with one output
folder per batch keeps answers from being lost or repeated after a stop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epochlens import config
from epochlens.operators import requests, selection
from epochlens.operators.recordings import by_epoch
from epochlens.plans import store
from epochlens.session import job_folder
from epochlens.sources.listing import subject_catalog
from epochlens.sources.tables import read_table
from epochlens.streaming.recording_stream import table_stream
from epochlens.streaming.sinks import read_batches, write_batch

ANSWERS = "request_id bigint, recording string, epoch_idx bigint, mode string, window_start bigint, stat double, baseline double, flagged boolean"
REASONS = "request_id bigint, reason string"


class RequestStream:
    """Answers streamed requests from the tables that ``store.ingest`` wrote to ``store_dir``.

    A restarted job has the same ``root`` and reads the store anew.
    """

    def __init__(self, spark: SparkSession, root: str, store_dir: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        tables = f"{self.root}/lookup/{uuid.uuid4().hex}"
        status = spark.read.parquet(f"{store_dir}/validation")
        catalog = subject_catalog(status.select("recording"))
        catalog.join(status.select("recording", "status", "header"), "recording").write.parquet(f"{tables}/catalog")
        self.catalog = spark.read.parquet(f"{tables}/catalog")
        samples = store.read_samples(spark, store_dir)
        # The first sample of one channel is enough to tell an epoch's word.
        epochs = samples.where("time_step = 1").select("recording", "epoch_idx", "word").distinct()
        selection.first_epoch_per_word(self.catalog, epochs).write.parquet(f"{tables}/picks")
        self.picks = spark.read.parquet(f"{tables}/picks")
        reachable = samples.join(self.picks.select(*config.EPOCH_KEY), list(config.EPOCH_KEY), "left_semi")
        opened = status.join(self.catalog, "recording", "left_semi")
        requests.running_sums(by_epoch(reachable, opened)).write.parquet(f"{tables}/sums")
        self.sums = spark.read.parquet(f"{tables}/sums")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the answers of one batch, and the reasons of requests without one."""
        resolved = f"{self.root}/resolved/batch={int(batch_id)}"
        requests.resolve_requests(batch, self.catalog, self.picks).write.mode("overwrite").parquet(resolved)
        rows = self.spark.read.parquet(resolved)
        write_batch(requests.score_sums(rows, self.sums), f"{self.root}/answers", batch_id)
        write_batch(requests.unanswered(rows), f"{self.root}/unanswered", batch_id)

    def start(self, request_stream: DataFrame, available_now: bool = True):
        writer = (
            request_stream.dropDuplicates(["request_id"])
            .writeStream.option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self.process)
        )
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def answers(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/answers", StructType.fromDDL(ANSWERS))

    def unanswered(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/unanswered", StructType.fromDDL(REASONS))


def request_stream_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recordings, then answer the streamed requests table from the store."""
    out = job_folder(spark, "request_stream")
    store.ingest_table(spark, data_dir, out)
    stream = RequestStream(spark, out, out)
    schema = read_table(spark, data_dir, "analysis_requests").schema
    filed = table_stream(spark, data_dir, "analysis_requests", schema)
    stream.start(filed).awaitTermination()
    return stream.answers()
