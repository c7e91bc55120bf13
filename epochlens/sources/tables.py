"""Reading the service's tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class RecordingInputs:
    """The three inputs of recording ingest."""

    file_listing: DataFrame
    recording_lines: DataFrame
    stimulus_lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RecordingInputs":
        return cls(
            read_table(spark, folder, "file_listing"),
            read_table(spark, folder, "recording_lines"),
            read_table(spark, folder, "stimulus_lines"),
        )
