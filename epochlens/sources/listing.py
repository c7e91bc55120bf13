"""Recording discovery and the subject catalog, from a folder listing.

The listing has one row per path with its folder, file name, a directory flag
and its size. A recording is a regular file directly inside the recording
folder whose name ends in '.csv', compared case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochlens import config
from epochlens.functions import subject_of


def recording_discovery(file_listing: DataFrame, folder: str = config.DEFAULT_RECORDING_FOLDER) -> DataFrame:
    """recording, path (plus size_bytes) of the listed recording files."""
    return file_listing.where(
        (F.col("folder") == F.lit(folder))
        & ~F.col("is_dir")
        & F.col("file_name").endswith(".csv")
    ).select(
        F.col("file_name").alias("recording"),
        "path",
        "size_bytes",
    )


def with_subject(recordings: DataFrame) -> DataFrame:
    return recordings.withColumn("subject", subject_of(F.col("recording")))


def subject_catalog(recordings: DataFrame) -> DataFrame:
    """One row per subject: the greatest of its recording names and how many it has.

    Spark compares strings by UTF-8 bytes, which orders like code points.
    """
    return (
        with_subject(recordings)
        .groupBy("subject")
        .agg(F.max("recording").alias("recording"), F.count("*").alias("n_recordings"))
    )
