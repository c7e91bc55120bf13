"""Stored rows of the live feed, laid out so that a batch reads few of them.

Rows are appended by the hour in which their epoch began. An epoch lies in one
hour, so looking up some epochs opens only the hours that hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epochlens.operators import feed
from epochlens.streaming.sinks import read_batches, write_batch


def epoch_hour() -> Column:
    """The hour of ``epoch_ts`` as the clock shows it, such as 2026-01-05T10."""
    return F.translate(F.substring(F.col("epoch_ts").cast("string"), 1, 13), " ", "T")


def append_rows(batch: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's rows; each hour goes to few files, also when a batch spans many hours."""
    write_batch(batch.withColumn("hour", epoch_hour()).hint("rebalance", "hour"), path, batch_id, ("hour",))


def rows_of(spark: SparkSession, path: str, schema: T.StructType, epochs: DataFrame, batch_id: int) -> DataFrame | None:
    """All rows of ``epochs`` stored up to ``batch_id``; None if there are no epochs.

    epochs: session, epoch_idx and epoch_ts, read from a written table.
    """
    hours = [r["hour"] for r in epochs.select(epoch_hour().alias("hour")).distinct().collect()]
    if not hours:
        return None
    stored = read_batches(spark, path, T.StructType([*schema.fields, T.StructField("hour", T.StringType())]), keep_batch=True)
    stored = stored.where(F.col("hour").isin(hours) & (F.col("batch") <= int(batch_id)))
    return stored.join(epochs.select(*feed.EPOCH).distinct(), feed.EPOCH, "left_semi").select(*schema.fieldNames())
