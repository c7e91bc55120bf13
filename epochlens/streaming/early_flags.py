"""Revealing live windows' flags before their epoch closes.

A window's flag depends only on its own samples and on the baseline block
(positions 1..B), so it is known as soon as those have arrived for every
channel. After each micro-batch the epochs that got rows are looked at again,
with all their rows so far, and their revealed windows are written as a new
version. Readers take the newest version of each epoch.

So a channel that shows up late corrects the windows revealed without it, or
takes them back while its own samples are missing, and the final flags don't
depend on the order of files, on batch boundaries or on restarts.

With the default four quarters the block is the whole epoch, so nothing is
revealed before the last sample arrives; shorter baselines reveal earlier.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epochlens import config
from epochlens.config import DetectorParams
from epochlens.operators import detect, feed, stats
from epochlens.streaming.feed_rows import append_rows, rows_of
from epochlens.streaming.feed_stream import EPOCH_SCHEMA, FEED_SCHEMA
from epochlens.streaming.sinks import read_batches, write_batch

FLAG_SCHEMA = T.StructType(
    [
        T.StructField("session", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("epoch_idx", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("stat", T.DoubleType()),
        T.StructField("baseline", T.DoubleType()),
        T.StructField("flagged", T.BooleanType()),
        T.StructField("revealed_after", T.TimestampNTZType()),
    ]
)


def revealed_windows(
    rows: DataFrame,
    dictionary: DataFrame,
    params: DetectorParams = DetectorParams(),
    mode: str = config.MEAN,
    lateness_minutes: int = config.DEFAULT_LATENESS_MINUTES,
    samples_per_epoch: int = config.SAMPLES_PER_EPOCH,
) -> DataFrame:
    """Windows whose flag is known from these feed rows; epochs with unlisted words are skipped.

    revealed_after is the arrival of the last sample that the flag needed.
    """
    n = int(samples_per_epoch)
    epoch = ["session", "subject", "epoch_idx", "word"]
    best = F.max(F.when(feed.is_counted(lateness_minutes), F.struct(feed.preference().alias("p"), "arrival_ts")))
    known = rows.join(dictionary.select("word"), "word", "left_semi").groupBy(*epoch, "channel", "time_step").agg(best.alias("best"))
    # Every channel gets all steps, so that frames over rows are frames over steps.
    steps = F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(n).cast("bigint"))).alias("time_step")
    grid = known.select(*epoch, "channel").distinct().select(*epoch, "channel", steps)
    samples = grid.join(known, [*epoch, "channel", "time_step"], "left").select(
        *epoch, "channel", "time_step", F.col("best.p.value").alias("value"), F.col("best.arrival_ts").alias("arrival_ts")
    )
    order = Window.partitionBy(*epoch).orderBy("time_step")
    frame = order.rowsBetween(0, params.window - 1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_block = F.col("time_step") <= stats.block_length(F.lit(n), params.quarters)
    ready = (
        samples.groupBy(*epoch, "time_step")
        .agg((F.count("arrival_ts") == F.count("*")).alias("full"), F.max("arrival_ts").alias("arrived"))
        .select(
            *epoch,
            F.col("time_step").alias("window_start"),
            (F.min("full").over(frame) & F.min(F.when(in_block, F.col("full"))).over(whole)).alias("known"),
            F.greatest(F.max("arrived").over(frame), F.max(F.when(in_block, F.col("arrived"))).over(whole)).alias("revealed_after"),
        )
        .where("known")
    )
    found = detect.detector(mode, samples, params, key=epoch)
    return found.join(ready, [*epoch, "window_start"]).select(*FLAG_SCHEMA.fieldNames())


@dataclass
class EarlyFlags:
    """Reveals windows of live epochs and keeps the versions under ``out_dir``."""

    spark: SparkSession
    out_dir: str
    dictionary: DataFrame
    params: DetectorParams = field(default_factory=DetectorParams)
    mode: str = config.MEAN
    lateness_minutes: int = config.DEFAULT_LATENESS_MINUTES
    samples_per_epoch: int = config.SAMPLES_PER_EPOCH

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's rows and write a new version of the epochs they belong to."""
        append_rows(batch, f"{self.out_dir}/rows", batch_id)
        write_batch(batch.select(*EPOCH_SCHEMA.fieldNames()).distinct(), f"{self.out_dir}/versions", batch_id)
        changed = self._versions().where(F.col("batch") == int(batch_id))
        rows = rows_of(self.spark, f"{self.out_dir}/rows", FEED_SCHEMA, changed, batch_id)
        if rows is not None:
            flags = revealed_windows(rows, self.dictionary, self.params, self.mode, self.lateness_minutes, self.samples_per_epoch)
            write_batch(flags, f"{self.out_dir}/flags", batch_id)

    def start(self, feed_stream: DataFrame, available_now: bool = True):
        writer = feed_stream.writeStream.option("checkpointLocation", f"{self.out_dir}/checkpoint").foreachBatch(self.process)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def _versions(self) -> DataFrame:
        return read_batches(self.spark, f"{self.out_dir}/versions", EPOCH_SCHEMA, keep_batch=True)

    def flags(self) -> DataFrame:
        """The revealed windows of each epoch, as its newest version has them."""
        newest = self._versions().groupBy(*feed.EPOCH).agg(F.max("batch").alias("batch"))
        rows = read_batches(self.spark, f"{self.out_dir}/flags", FLAG_SCHEMA, keep_batch=True)
        return rows.join(newest, [*feed.EPOCH, "batch"], "left_semi").select(*FLAG_SCHEMA.fieldNames())
