"""Analyses over the service's recording tables, one function per report.

Every function takes a session and the folder holding the Parquet tables
(``file_listing``, ``recording_lines``, ``stimulus_lines``, ...) and returns a
lazy DataFrame; nothing runs until the caller acts on it. Parameters are the
viewer's defaults: 512 samples per epoch, window 10, four quarters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochlens import config
from epochlens.config import DetectorParams
from epochlens.operators import detect, recovery, responses, selection, stats
from epochlens.operators.recordings import RecordingSet, accepted_epochs, numbered_lines as _numbered_lines
from epochlens.session import job_folder
from epochlens.sources import dictionary as dictionary_source
from epochlens.sources import listing
from epochlens.sources.tables import RecordingInputs, read_table

KEY = list(config.EPOCH_KEY)


def recordings(spark: SparkSession, data_dir: str) -> RecordingSet:
    return RecordingSet.from_inputs(RecordingInputs.load(spark, data_dir))


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return recordings(spark, data_dir).samples


# --------------------------------------------------------------- sources
def recording_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.recording_discovery(read_table(spark, data_dir, "file_listing")).select("recording", "path")


def subject_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.subject_catalog(listing.recording_discovery(read_table(spark, data_dir, "file_listing")))


def dictionary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary_source.dictionary_scan(read_table(spark, data_dir, "stimulus_lines"))


def dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary_source.dictionary_conflicts(read_table(spark, data_dir, "stimulus_lines"))


def numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _numbered_lines(recordings(spark, data_dir))


# ------------------------------------------------------------- parsing
def duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    return recordings(spark, data_dir).duplicate_recordings()


def channel_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return recordings(spark, data_dir).channel_projection()


def header_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return recordings(spark, data_dir).header_channels()


def channel_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return recordings(spark, data_dir).channel_layouts()


def epoch_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    return recordings(spark, data_dir).epoch_segmentation()


def epoch_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return recordings(spark, data_dir).epoch_markers()


def channel_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return recordings(spark, data_dir).channel_unpivot()


def channel_name_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return recordings(spark, data_dir).channel_name_join()


def stimulus_type_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return recordings(spark, data_dir).stimulus_type_join()


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return recordings(spark, data_dir).unknown_words()


def uneven_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    return recordings(spark, data_dir).uneven_recordings()


def bad_sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return recordings(spark, data_dir).bad_sample_lines()


def intact_epoch_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The epochs that are still whole in recordings that ingest rejects."""
    return recovery.intact_epochs(recordings(spark, data_dir))


def recording_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return recordings(spark, data_dir).validation_report()


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted per-sample rows, computed lazily from the text."""
    return _samples(spark, data_dir)


# ---------------------------------------------------------- statistics
def population_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.population_variance(_samples(spark, data_dir))


def moving_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.moving_stats(_samples(spark, data_dir), config.DEFAULT_WINDOW).select(
        *KEY, "channel", "window_start", "n_values", "moving_mean"
    )


def moving_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.moving_stats(_samples(spark, data_dir), config.DEFAULT_WINDOW).select(
        *KEY, "channel", "window_start", "n_values", "moving_variance"
    )


def moving_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.moving_stats(_samples(spark, data_dir), config.DEFAULT_WINDOW).select(
        *KEY, "channel", "window_start", "n_values", "moving_mean", "moving_variance"
    )


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.sliding_windows(_samples(spark, data_dir), config.DEFAULT_WINDOW, 1)


def block_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.block_stats(_samples(spark, data_dir), config.DEFAULT_QUARTERS).select(
        *KEY, "channel", "block_idx", "n_values", "block_mean"
    )


def block_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.block_stats(_samples(spark, data_dir), config.DEFAULT_QUARTERS).select(
        *KEY, "channel", "block_idx", "n_values", "block_variance"
    )


def block_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.block_stats(_samples(spark, data_dir), 1).select(
        *KEY, "channel", "block_idx", "n_values", "block_mean", "block_variance"
    )


def cross_channel_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    moving = stats.moving_stats(_samples(spark, data_dir), config.DEFAULT_WINDOW)
    return stats.cross_channel_mean(moving)


def cross_channel_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    moving = stats.moving_stats(_samples(spark, data_dir), config.DEFAULT_WINDOW)
    return stats.cross_channel_variance(moving)


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.mean_baseline(stats.block_stats(_samples(spark, data_dir), config.DEFAULT_QUARTERS))


def variance_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.variance_baseline(stats.block_stats(_samples(spark, data_dir), config.DEFAULT_QUARTERS))


def epoch_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.epoch_baselines(_samples(spark, data_dir), config.DEFAULT_QUARTERS)


# ----------------------------------------------------------- detectors
DETECTION = [*KEY, "window_start", "stat", "baseline", "flagged"]


def _mean_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean detector straight from the sample lines' per-step sums."""
    return detect.mean_detector_from_steps(recordings(spark, data_dir).step_sums(), DetectorParams())


def mean_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mean_detections(spark, data_dir).select(*DETECTION)


def variance_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.variance_detector(_samples(spark, data_dir), DetectorParams()).select(*DETECTION)


def dual_mode_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.dual_detector(_samples(spark, data_dir), DetectorParams()).drop("n")


def tolerant_mean_detector(spark: SparkSession, data_dir: str, tolerance: float = 0.5) -> DataFrame:
    det = _mean_detections(spark, data_dir)
    margin = F.col("stat") - F.col("baseline")
    return det.select(
        *KEY,
        "window_start",
        margin.alias("margin"),
        F.coalesce(~F.isnan(margin) & (margin > F.lit(float(tolerance))), F.lit(False)).alias("flagged"),
    )


def flagged_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    det = _mean_detections(spark, data_dir)
    return detect.flagged_regions(det, config.DEFAULT_WINDOW)


def flagged_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    det = _mean_detections(spark, data_dir)
    return detect.flagged_samples(det, config.DEFAULT_WINDOW)


def nan_affected_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    det = _mean_detections(spark, data_dir)
    return detect.nan_affected_windows(det)


def batch_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both modes for every accepted epoch, with the epoch's labels."""
    rs = recordings(spark, data_dir)
    det = detect.both_modes(rs.samples, DetectorParams())
    labels = accepted_epochs(rs)
    return det.join(labels, KEY).select(
        "mode", "recording", "subject", "epoch_idx", "word", "stimulus_type",
        "window_start", "stat", "baseline", "flagged", "n",
    )


def epoch_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    det = detect.both_modes(_samples(spark, data_dir), DetectorParams())
    return detect.epoch_flag_summary(det, ["mode", *KEY])


def detector_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.parameter_sweep(_samples(spark, data_dir), (5, 10, 20, 50), (1, 2, 3, 4))


def channel_subset_detection(spark: SparkSession, data_dir: str, channels=("F3", "F4", "O1", "O2")) -> DataFrame:
    subset = selection.channel_filter(_samples(spark, data_dir), channels)
    det = detect.mean_detector(subset, DetectorParams())
    return det.select(*KEY, "window_start", "n_channels", "stat", "baseline", "flagged")


def longest_regions_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per subject, the k longest mean-detector regions (the limit is the report)."""
    rs = recordings(spark, data_dir)
    det = detect.mean_detector_from_steps(rs.step_sums(), DetectorParams())
    regions = detect.flagged_regions(det, config.DEFAULT_WINDOW)
    subjects = rs.recordings.select("recording", "subject")
    order = [F.col("n_windows").desc(), "recording", "epoch_idx", "first_window"]
    top = selection.top_k_per_group(
        regions.join(subjects, "recording"), ["subject"], order, k, spread=["recording", "epoch_idx"]
    )
    return top.select("subject", "rank", "recording", "epoch_idx", "first_window", "n_windows", "end_step")


def word_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    det = batch_detections(spark, data_dir)
    return det.groupBy("mode", "word").agg(
        F.first("stimulus_type").alias("stimulus_type"),
        F.count_distinct("recording", "epoch_idx").alias("n_epochs"),
        F.count("*").alias("n_windows"),
        F.count_if("flagged").alias("n_flagged"),
    ).withColumn("flag_rate", F.col("n_flagged") / F.col("n_windows"))


# ----------------------------------------------------------- selection
def _catalog_and_epochs(rs: RecordingSet):
    return listing.subject_catalog(rs.recordings), accepted_epochs(rs)


def catalog_recordings(spark: SparkSession, data_dir: str, subject: str | None = None):
    """The subject catalog and a RecordingSet that reads only catalog recordings.

    Selections can only reach the recording the catalog opens for a subject,
    so the other recordings' lines are dropped right after the scan.
    """
    inputs = RecordingInputs.load(spark, data_dir)
    catalog = listing.subject_catalog(listing.recording_discovery(inputs.file_listing))
    if subject is not None:
        catalog = catalog.where(F.col("subject") == subject)
    return catalog, RecordingSet.from_inputs(inputs, include=catalog)


def first_epoch_per_word(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, rs = catalog_recordings(spark, data_dir)
    return selection.first_epoch_per_word(catalog, accepted_epochs(rs))


def all_selections_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, rs = catalog_recordings(spark, data_dir)
    epochs = accepted_epochs(rs)
    picks = selection.first_epoch_per_word(catalog, epochs)
    chosen = selection.select_epochs(rs.samples, picks)
    det = detect.mean_detector(chosen, DetectorParams())
    return det.join(picks.select("subject", "word", *KEY), KEY).select(
        "subject", "word", *KEY, "window_start", "stat", "baseline", "flagged"
    )


def epoch_series(spark: SparkSession, data_dir: str, subject: str = "sub000001", word: str = "river") -> DataFrame:
    catalog, rs = catalog_recordings(spark, data_dir, subject)
    epochs = accepted_epochs(rs)
    return selection.epoch_series(rs.samples, catalog, epochs, subject, word)


def channel_filter(spark: SparkSession, data_dir: str, channels=("O1", "O2")) -> DataFrame:
    return selection.channel_filter(_samples(spark, data_dir), channels)


def epoch_nest(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.epoch_nest(_samples(spark, data_dir))


def epoch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.epoch_summary(_samples(spark, data_dir))


def selection_values(spark: SparkSession, data_dir: str) -> DataFrame:
    rs = recordings(spark, data_dir)
    return selection.selection_values(listing.subject_catalog(rs.recordings), rs.dictionary)


def repeated_word_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.repeated_word_epochs(accepted_epochs(recordings(spark, data_dir)))


def stimulus_type_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.stimulus_type_balance(accepted_epochs(recordings(spark, data_dir)))


def class_average_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.class_average_response(samples(spark, data_dir))


def class_response_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.class_response_contrast(samples(spark, data_dir))


def response_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.response_spectrum(samples(spark, data_dir))


# ------------------------------------------------------------- requests
def _resolved_requests(spark: SparkSession, data_dir: str):
    from epochlens.operators import requests as req

    catalog, rs = catalog_recordings(spark, data_dir)
    epochs = accepted_epochs(rs)
    status = catalog.join(rs.status.select("recording", "status", "header"), "recording", "left")
    picks = selection.first_epoch_per_word(catalog, epochs)
    resolved = req.resolve_requests(read_table(spark, data_dir, "analysis_requests"), status, picks)
    return rs, resolved


def detect_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the requests, resolved once; those without an answer are stored with the reason."""
    from epochlens.operators import requests as req

    rs, resolved = _resolved_requests(spark, data_dir)
    out = job_folder(spark, "requests")
    resolved.write.parquet(f"{out}/resolved")
    resolved = spark.read.parquet(f"{out}/resolved")
    req.unanswered(resolved).write.parquet(f"{out}/unanswered")
    return req.score_selections(resolved, rs.samples)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    from epochlens.operators import requests as req

    _, resolved = _resolved_requests(spark, data_dir)
    return req.unanswered(resolved)
