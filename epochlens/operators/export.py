"""Turning stored live samples into recording files.

A session becomes one file: a header that names its channels, then each
complete epoch as a marker line and one line per time step. Values are written
so that they read back as the same doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epochlens import config

EPOCH = ["session", "epoch_idx"]


def time_steps(samples: DataFrame, n: int = config.SAMPLES_PER_EPOCH) -> DataFrame:
    """One row per session, epoch and time step from 1 to ``n``: the word, and the cells (channel, value) in order of channel."""
    cells = F.array_sort(F.collect_list(F.struct("channel", "value"))).alias("cells")
    return samples.where(F.col("time_step").between(1, n)).groupBy(*EPOCH, "time_step").agg(F.max("word").alias("word"), cells)


def session_channels(samples: DataFrame) -> DataFrame:
    """session, channels (sorted) and, if a session can't be a recording file, the reason."""
    rows = samples.groupBy("session").agg(F.array_sort(F.collect_set("channel")).alias("channels"))
    bad_name = F.exists("channels", lambda c: (c == "") | c.rlike(r"[\t\r\n]"))
    reason = (
        F.when(F.size("channels") > config.MAX_CHANNELS, "too_many_channels")
        .when(bad_name, "bad_channel_name")
        .when(F.col("session").rlike(r"[/\x00]"), "bad_session_name")
    )
    return rows.withColumn("reason", reason)


def epoch_plan(steps: DataFrame, channels: DataFrame, dictionary: DataFrame, n: int = config.SAMPLES_PER_EPOCH) -> DataFrame:
    """session, epoch_idx, word, reason and, for epochs without a reason to leave them out, their ``place`` in the file."""
    known = dictionary.select("word", F.lit(True).alias("known"))
    full = F.count_if(F.size("cells") == F.size("channels")).alias("full")
    epochs = steps.join(channels, "session").groupBy(*EPOCH, "reason").agg(F.max("word").alias("word"), full).join(known, "word", "left")
    reason = F.coalesce("reason", F.when(F.col("known").isNull(), "unknown_word"), F.when(F.col("full") < n, "incomplete"))
    in_file = Window.partitionBy("session", F.col("reason").isNull()).orderBy("epoch_idx")
    return epochs.withColumn("reason", reason).select(*EPOCH, "word", "reason", F.when(F.col("reason").isNull(), F.row_number().over(in_file) - 1).cast("long").alias("place"))


def recording_lines(steps: DataFrame, channels: DataFrame, plan: DataFrame, n: int = config.SAMPLES_PER_EPOCH) -> DataFrame:
    """file_name, line_no, line of the files of all sessions with an epoch in ``plan``."""
    placed = plan.where("reason is null")
    name = F.concat("session", F.lit(".csv")).alias("file_name")
    first = F.col("place") * (n + 1) + 1
    join = lambda *fields: F.concat_ws(config.DELIMITER, *fields)
    flags = (F.lit("0"), F.lit("0"))
    headers = channels.join(placed.select("session").distinct(), "session", "left_semi").select(
        name, F.lit(0).cast("long").alias("line_no"), join(F.lit("counter"), F.lit("quality"), F.lit("contact"), "channels").alias("line")
    )
    markers = placed.select(name, first.alias("line_no"), join(F.col("epoch_idx").cast("string"), "word", F.lit("live")).alias("line"))
    values = F.transform("cells", lambda c: c["value"].cast("string"))
    samples = steps.join(placed.select(*EPOCH, "place"), EPOCH).select(
        name, (first + F.col("time_step")).alias("line_no"), join(F.col("time_step").cast("string"), *flags, values).alias("line")
    )
    return headers.unionByName(markers).unionByName(samples)
