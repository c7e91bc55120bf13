"""Reports over the live feed, each taking a session and the tables' folder.

The streaming reports replay the folder's ``sample_feed`` table as a file
stream into a fresh folder under the session's checkpoint directory, run it
to its end (closing every epoch) and return what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochlens import config
from epochlens.operators import export, feed
from epochlens.plans import store as stores
from epochlens.session import job_folder
from epochlens.sources import text_folder
from epochlens.sources.dictionary import dictionary_scan
from epochlens.sources.tables import read_table
from epochlens.streaming.early_flags import EarlyFlags
from epochlens.streaming.feed_store import FeedStore
from epochlens.streaming.feed_stream import FEED_SCHEMA, FeedScorer, replay
from epochlens.streaming.recording_stream import table_stream


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_feed")


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "sample_feed", FEED_SCHEMA)


def score_feed(spark: SparkSession, data_dir: str, modes=(config.MEAN, config.VARIANCE)) -> FeedScorer:
    """Replay the feed through the streaming scorer and return it for reading."""
    scorer = FeedScorer(
        spark,
        job_folder(spark, "feed_scoring"),
        dictionary_scan(read_table(spark, data_dir, "stimulus_lines")),
        modes=tuple(modes),
    )
    replay(scorer, _feed_stream(spark, data_dir), _feed(spark, data_dir))
    return scorer


DETECTION_OUT = ["session", "subject", "epoch_idx", "word", "stimulus_type", "window_start", "stat", "baseline", "flagged"]


def stream_epoch_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    scorer = score_feed(spark, data_dir, (config.MEAN,))
    return scorer.detections().where(F.col("mode") == config.MEAN).select(*DETECTION_OUT)


def stream_variance_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    scorer = score_feed(spark, data_dir, (config.VARIANCE,))
    return scorer.detections().where(F.col("mode") == config.VARIANCE).select(*DETECTION_OUT)


def stream_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both detectors on live epochs as they close, one row per mode and window."""
    scorer = score_feed(spark, data_dir, (config.MEAN, config.VARIANCE))
    return scorer.detections()


def stream_flagged_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    scorer = score_feed(spark, data_dir, (config.MEAN,))
    return scorer.regions().where(F.col("mode") == config.MEAN).drop("mode")


def stream_incomplete_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_feed(spark, data_dir, (config.MEAN,)).incomplete()


def stream_subject_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    scorer = score_feed(spark, data_dir, (config.MEAN,))
    return scorer.counts().where(F.col("mode") == config.MEAN).drop("mode")


def feed_sample_store(spark: SparkSession, data_dir: str) -> DataFrame:
    store = FeedStore(spark, job_folder(spark, "feed_store"))
    store.start(_feed_stream(spark, data_dir)).awaitTermination()
    return store.clean()


def feed_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored live feed, merged into few files after every batch and once more at the end."""
    store = FeedStore(spark, job_folder(spark, "feed_store"), compact_every=1)
    store.start(_feed_stream(spark, data_dir)).awaitTermination()
    store.compact()
    return store.clean()


def stream_late_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rows, found by a stateless streaming filter into a file sink."""
    out = job_folder(spark, "late_samples")
    rows = _feed_stream(spark, data_dir)
    late = feed.late_rows(rows)
    query = (
        late.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/checkpoint")
        .option("path", f"{out}/rows")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(late.schema).parquet(f"{out}/rows").dropDuplicates(
        ["session", "epoch_idx", "channel", "time_step", "arrival_ts"]
    )


def stream_resent_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.resent_samples(_feed(spark, data_dir))


def time_step_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.number_positions(feed.clean_samples(_feed(spark, data_dir)))


def ragged_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.ragged_epochs(feed.clean_samples(_feed(spark, data_dir)))


def stream_early_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows revealed as soon as their samples and the baseline block are in."""
    early = EarlyFlags(spark, job_folder(spark, "early_flags"), dictionary_scan(read_table(spark, data_dir, "stimulus_lines")))
    early.start(_feed_stream(spark, data_dir)).awaitTermination()
    return early.flags()


def export_sessions(samples: DataFrame, stimulus_lines: DataFrame, out_dir: str) -> None:
    """Write each live session as a recording file under ``out_dir``/files.

    Epochs that can't be exported are listed with the reason in ``left_out``.
    """
    spark = samples.sparkSession

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{out_dir}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}")

    channels = stored("channels", export.session_channels(samples))
    steps = stored("steps", export.time_steps(samples))
    plan = stored("epochs", export.epoch_plan(steps, channels, dictionary_scan(stimulus_lines)))
    plan.where("reason is not null").drop("place").write.parquet(f"{out_dir}/left_out")
    text_folder.write_lines(export.recording_lines(steps, channels, plan), f"{out_dir}/files")


def live_session_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored live sessions and ingest the files as recordings."""
    out = job_folder(spark, "session_export")
    words = read_table(spark, data_dir, "stimulus_lines")
    export_sessions(feed_sample_store(spark, data_dir), words, out)
    stores.ingest_folder(spark, f"{out}/files", words, f"{out}/ingested")
    return stores.read_samples(spark, f"{out}/ingested")
