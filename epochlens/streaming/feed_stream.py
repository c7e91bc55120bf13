"""Scoring the live feed as epochs close.

Each micro-batch appends its rows to ``rows``, by the hour of their epoch. An
epoch closes once the feed's clock, the latest epoch start seen, is past its
own start and the lateness bound. The closed epochs among those that were open
or have new rows are then read back, tested for completeness and scored.

Rows that come after their epoch was decided aren't lost: the epoch is decided
again from all its rows, and readers take its newest decision. So the results
don't depend on the order of files, on batch boundaries or on restarts.

All outputs of batch ``b`` go to ``batch=b`` partitions (see ``sinks``), and a
batch reads only what earlier ones wrote, so that a repeated batch overwrites
its own output with the same rows.

The clock only moves when rows arrive. A replay of a finished feed adds one
clock tick (a row without a sample) past the last epoch, which closes the rest.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epochlens import config
from epochlens.config import DetectorParams
from epochlens.operators import detect, feed
from epochlens.streaming.feed_rows import append_rows, rows_of
from epochlens.streaming.sinks import read_batches, write_batch

FEED_SCHEMA = T.StructType(
    [
        T.StructField("session", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("epoch_idx", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("time_step", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("epoch_ts", T.TimestampNTZType()),
        T.StructField("arrival_ts", T.TimestampNTZType()),
    ]
)

DETECTION_SCHEMA = T.StructType(
    [
        T.StructField("mode", T.StringType()),
        T.StructField("session", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("epoch_idx", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("stimulus_type", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("stat", T.DoubleType()),
        T.StructField("baseline", T.DoubleType()),
        T.StructField("flagged", T.BooleanType()),
    ]
)

REGION_SCHEMA = T.StructType(
    [
        T.StructField("mode", T.StringType()),
        T.StructField("session", T.StringType()),
        T.StructField("epoch_idx", T.LongType()),
        T.StructField("first_window", T.LongType()),
        T.StructField("last_window", T.LongType()),
        T.StructField("n_windows", T.LongType()),
        T.StructField("end_step", T.LongType()),
    ]
)

INCOMPLETE_SCHEMA = T.StructType(
    [
        T.StructField("session", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("epoch_idx", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("n_channels", T.LongType()),
        T.StructField("n_expected", T.LongType()),
        T.StructField("n_counted", T.LongType()),
    ]
)

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("mode", T.StringType()),
        T.StructField("session", T.StringType()),
        T.StructField("epoch_idx", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("word", T.StringType()),
        T.StructField("n_windows", T.LongType()),
        T.StructField("n_flagged", T.LongType()),
    ]
)

#: Epochs that wait for the clock, and epochs that a batch decided.
EPOCH_SCHEMA = T.StructType(
    [
        T.StructField("session", T.StringType()),
        T.StructField("epoch_idx", T.LongType()),
        T.StructField("epoch_ts", T.TimestampNTZType()),
    ]
)


def feed_file_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The feed rows landing in a folder of Parquet files, as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder)


@dataclass
class FeedScorer:
    """Scores closed live epochs and writes the results under ``out_dir``.

    modes: detector modes to run on complete epochs.
    """

    spark: SparkSession
    out_dir: str
    dictionary: DataFrame
    modes: tuple[str, ...] = (config.MEAN,)
    params: DetectorParams = field(default_factory=DetectorParams)
    lateness_minutes: int = config.DEFAULT_LATENESS_MINUTES
    disorder_minutes: int = 0
    samples_per_epoch: int = config.SAMPLES_PER_EPOCH

    # ----------------------------------------------------------------- paths
    @property
    def clock_dir(self) -> str:
        return f"{self.out_dir}/clock"

    @property
    def checkpoint_dir(self) -> str:
        return f"{self.out_dir}/checkpoint"

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    # ----------------------------------------------------------------- plan
    def _before(self, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
        """What batches before ``batch_id`` wrote, with the column ``batch``."""
        rows = read_batches(self.spark, self.path(name), schema, keep_batch=True)
        return rows.where(F.col("batch") < int(batch_id))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's rows and decide the epochs that are closed now."""
        clock = T.StructType([T.StructField("epoch_ts", T.TimestampNTZType())])
        append_rows(batch.where(F.col("session").isNotNull()), self.path("rows"), batch_id)
        write_batch(batch.agg(F.max("epoch_ts").alias("epoch_ts")), self.path("seen"), batch_id)
        own = read_batches(self.spark, self.path("rows"), FEED_SCHEMA, keep_batch=True).where(F.col("batch") == int(batch_id))
        waiting = self._before("open", EPOCH_SCHEMA, batch_id).where(F.col("batch") == int(batch_id) - 1)
        epochs = own.select(*EPOCH_SCHEMA.fieldNames()).unionByName(waiting.drop("batch")).distinct()
        delay = F.expr(f"INTERVAL {int(self.lateness_minutes) + int(self.disorder_minutes)} MINUTES")
        now = self._before("seen", clock, int(batch_id) + 1).agg(F.max("epoch_ts")).first()[0]
        closed = F.col("epoch_ts") + delay < F.lit(now).cast("timestamp_ntz")
        write_batch(epochs.where(~closed), self.path("open"), batch_id)
        write_batch(epochs.where(closed), self.path("decided"), batch_id)
        decided = read_batches(self.spark, self.path("decided"), EPOCH_SCHEMA, keep_batch=True).where(F.col("batch") == int(batch_id))
        rows = rows_of(self.spark, self.path("rows"), FEED_SCHEMA, decided, batch_id)
        if rows is not None:
            self._score(rows, batch_id)

    def _score(self, rows: DataFrame, batch_id: int) -> None:
        """Completeness, detectors, regions and counts of the epochs that have these rows."""
        write_batch(feed.sample_facts(rows, self.lateness_minutes), self.path("facts"), batch_id)
        facts = self.spark.read.parquet(f"{self.path('facts')}/batch={int(batch_id)}")
        key = list(config.FEED_EPOCH_KEY)
        comp = feed.epoch_completeness(facts, self.dictionary, self.samples_per_epoch)
        samples = feed.complete_samples(facts, comp, self.samples_per_epoch)
        labels = comp.where("complete").select("session", "subject", "epoch_idx", "word", "stimulus_type")
        detections = None
        for mode in self.modes:
            det = detect.detector(mode, samples, self.params, key=key).join(labels, key).select(
                F.lit(mode).alias("mode"), *DETECTION_SCHEMA.fieldNames()[1:]
            )
            detections = det if detections is None else detections.unionByName(det)
        write_batch(detections, self.path("detections"), batch_id)
        write_batch(comp.where(~F.col("complete")).select(*INCOMPLETE_SCHEMA.fieldNames()), self.path("incomplete"), batch_id)
        # Regions and counts read the detections just written instead of
        # recomputing them; every complete epoch has n = samples_per_epoch.
        scored = self._before("detections", DETECTION_SCHEMA, int(batch_id) + 1).where(F.col("batch") == int(batch_id)).drop("batch")
        scored = scored.withColumn("n", F.lit(int(self.samples_per_epoch)).cast("bigint"))
        regions = detect.flagged_regions(scored, self.params.window, ["mode", *key])
        write_batch(regions.select(*REGION_SCHEMA.fieldNames()), self.path("regions"), batch_id)
        counts = scored.groupBy("mode", "session", "epoch_idx", "subject", "word").agg(
            F.count("*").alias("n_windows"), F.count_if("flagged").alias("n_flagged")
        )
        write_batch(counts.select(*COUNT_SCHEMA.fieldNames()), self.path("counts"), batch_id)

    def start(self, feed_stream: DataFrame, available_now: bool = True):
        self._ensure_clock()
        beats = self.spark.readStream.schema(FEED_SCHEMA).parquet(self.clock_dir)
        writer = (
            feed_stream.unionByName(beats)
            .writeStream.option("checkpointLocation", self.checkpoint_dir)
            .foreachBatch(self.process)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    # ----------------------------------------------------------------- clock
    def _ensure_clock(self) -> None:
        from epochlens.session import exists

        if not exists(self.spark, self.clock_dir):
            self.spark.createDataFrame([], FEED_SCHEMA).write.mode("append").parquet(self.clock_dir)

    def tick(self, at: DataFrame) -> None:
        """Write one heartbeat whose epoch_ts is the single value of ``at``'s column ``epoch_ts``."""
        beat = at.select(
            *[
                (F.col("epoch_ts") if f.name == "epoch_ts" else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in FEED_SCHEMA.fields
            ]
        )
        beat.coalesce(1).write.mode("append").parquet(self.clock_dir)

    def close_all(self, feed_rows: DataFrame) -> None:
        """Advance the clock past the last epoch of a finished feed."""
        delay = int(self.lateness_minutes) + int(self.disorder_minutes) + 1
        last = feed_rows.agg(F.max("epoch_ts").alias("m")).select(
            (F.col("m") + F.expr(f"INTERVAL {delay} MINUTES")).alias("epoch_ts")
        )
        self.tick(last)

    # --------------------------------------------------------------- outputs
    def _newest(self, name: str, schema: T.StructType) -> DataFrame:
        """An output's rows from the newest decision of each epoch."""
        decided = read_batches(self.spark, self.path("decided"), EPOCH_SCHEMA, keep_batch=True)
        newest = decided.groupBy(*feed.EPOCH).agg(F.max("batch").alias("batch"))
        rows = read_batches(self.spark, self.path(name), schema, keep_batch=True)
        return rows.join(newest, [*feed.EPOCH, "batch"], "left_semi").select(*schema.fieldNames())

    def detections(self) -> DataFrame:
        return self._newest("detections", DETECTION_SCHEMA)

    def regions(self) -> DataFrame:
        return self._newest("regions", REGION_SCHEMA)

    def incomplete(self) -> DataFrame:
        return self._newest("incomplete", INCOMPLETE_SCHEMA)

    def counts(self) -> DataFrame:
        """Running counts per (mode, subject, word) over all scored epochs."""
        return self._newest("counts", COUNT_SCHEMA).groupBy("mode", "subject", "word").agg(
            F.count("*").cast("bigint").alias("n_epochs"),
            F.sum("n_windows").cast("bigint").alias("n_windows"),
            F.sum("n_flagged").cast("bigint").alias("n_flagged"),
        )

    def open_epochs(self) -> DataFrame:
        """Epochs that still wait for the clock after the last batch."""
        waiting = read_batches(self.spark, self.path("open"), EPOCH_SCHEMA, keep_batch=True)
        clock = read_batches(self.spark, self.path("seen"), T.StructType([]), keep_batch=True)
        return waiting.join(clock.agg(F.max("batch").alias("batch")), "batch", "left_semi").select(*EPOCH_SCHEMA.fieldNames())


def replay(scorer: FeedScorer, feed_stream: DataFrame, feed_rows: DataFrame) -> None:
    """Run a finished feed to the end, closing every epoch.

    The clock tick past the last epoch is written first, so that one run reads
    the feed and the tick. An epoch that is still open afterwards is an error.
    """
    scorer.close_all(feed_rows)
    scorer.start(feed_stream).awaitTermination()
    if left := scorer.open_epochs().count():
        raise RuntimeError(f"{left} epochs of the finished feed are still open")
