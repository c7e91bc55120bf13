"""What the viewer lets a user pick, and the data behind one pick.

The subject catalog maps each subject to one recording; from that recording
only the first epoch of each word can be selected. These operators turn that
interactive choice into joins over every subject and word at once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


EPOCH_COLUMNS = ("recording", "subject", "epoch_idx", "word", "stimulus_type")


def first_epoch_per_word(catalog: DataFrame, epochs: DataFrame) -> DataFrame:
    """subject, recording, word, epoch_idx (the lowest), n_epochs with that word.

    ``epochs`` holds one row per accepted epoch; catalog recordings that were
    rejected have no epochs and so give no rows.
    """
    chosen = catalog.select("subject", "recording")
    return (
        epochs.select("recording", "epoch_idx", "word")
        .join(chosen, "recording")
        .groupBy("subject", "recording", "word")
        .agg(F.min("epoch_idx").alias("epoch_idx"), F.count("*").alias("n_epochs"))
    )


def select_epochs(samples: DataFrame, picks: DataFrame) -> DataFrame:
    """Samples of the picked (recording, epoch_idx) pairs."""
    return samples.join(picks.select("recording", "epoch_idx").distinct(), ["recording", "epoch_idx"], "left_semi")


def epoch_series(samples: DataFrame, catalog: DataFrame, epochs: DataFrame, subject: str, word: str) -> DataFrame:
    """channel, time_step, value of one subject's first epoch of one word.

    Empty when the subject is unknown, its recording rejected or the word absent.
    """
    pick = first_epoch_per_word(catalog.where(F.col("subject") == subject), epochs).where(F.col("word") == word)
    return select_epochs(samples, pick).select("channel", "time_step", "value")


def channel_filter(samples: DataFrame, channels: Iterable[str]) -> DataFrame:
    """Only the samples of the chosen channels, matched exactly."""
    return samples.where(F.col("channel").isin(list(channels)))


def epoch_nest(samples: DataFrame) -> DataFrame:
    """One row per epoch: channel -> its (time_step, value) pairs in order.

    Pairs are collected per channel first, so no group exceeds one channel of
    one epoch before the final per-epoch map is built.
    """
    per_channel = samples.groupBy(*EPOCH_COLUMNS, "channel").agg(
        F.array_sort(F.collect_list(F.struct("time_step", "value"))).alias("points")
    )
    return per_channel.groupBy(*EPOCH_COLUMNS).agg(
        F.map_from_entries(F.collect_list(F.struct("channel", "points"))).alias("measurements")
    )


def epoch_summary(samples: DataFrame) -> DataFrame:
    """word, class, sorted channel names, channel count and length per epoch."""
    per_channel = samples.groupBy("recording", "epoch_idx", "word", "stimulus_type", "channel").agg(
        F.max("time_step").alias("n_steps")
    )
    return per_channel.groupBy("recording", "epoch_idx", "word", "stimulus_type").agg(
        F.array_join(F.array_sort(F.collect_list("channel")), " ").alias("channels"),
        F.count("*").alias("n_channels"),
        F.max("n_steps").alias("n_steps"),
    )


def selection_values(catalog: DataFrame, dictionary: DataFrame) -> DataFrame:
    subjects = catalog.select(F.lit("subject").alias("kind"), F.col("subject").alias("value"))
    words = dictionary.select(F.lit("word").alias("kind"), F.col("word").alias("value"))
    return subjects.unionByName(words).distinct()


def rank_within(df: DataFrame, group: list[str], order: str, bucket_size: int = 1024) -> DataFrame:
    """Adds ``rank``: 1 + the number of rows of the same group with a lower ``order``.

    ``order`` must be a non-negative integer column, unique within a group. A
    group may hold a large share of all rows, so rows are cut into buckets of
    ``bucket_size`` consecutive order values: the rows before each bucket are
    counted from a small per-bucket aggregate, and the ranking window only
    ever spans one bucket of one group.
    """
    bucketed = df.withColumn("rank_bucket", F.floor(F.col(order) / int(bucket_size)).cast("bigint"))
    counts = bucketed.groupBy(*group, "rank_bucket").agg(F.count("*").alias("bucket_rows"))
    earlier = Window.partitionBy(*group).orderBy("rank_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("rows_before", F.coalesce(F.sum("bucket_rows").over(earlier), F.lit(0)))
    within = Window.partitionBy(*group, "rank_bucket").orderBy(order)
    return (
        bucketed.join(offsets.select(*group, "rank_bucket", "rows_before"), [*group, "rank_bucket"])
        .withColumn("rank", (F.col("rows_before") + F.row_number().over(within)).cast("bigint"))
        .drop("rank_bucket", "rows_before")
    )


def repeated_word_epochs(epochs: DataFrame, bucket_size: int = 1024) -> DataFrame:
    """Epochs whose word already labelled an earlier epoch of the same recording."""
    group = ["recording", "word"]
    firsts = epochs.groupBy(*group).agg(F.min("epoch_idx").alias("first_epoch_idx"))
    ranked = rank_within(epochs.select("recording", "epoch_idx", "word"), group, "epoch_idx", bucket_size)
    return (
        ranked.where(F.col("rank") >= 2)
        .join(firsts, group)
        .select("recording", "epoch_idx", "word", "first_epoch_idx", F.col("rank").alias("occurrence"))
    )


def stimulus_type_balance(epochs: DataFrame) -> DataFrame:
    return epochs.groupBy("subject", "stimulus_type").agg(
        F.count_distinct("recording").alias("n_recordings"),
        F.count("*").alias("n_epochs"),
        F.count_distinct("word").alias("n_words"),
    )


def top_k_per_group(
    df: DataFrame, group: list[str], order: list, k: int, spread: list[str], buckets: int = 256
) -> DataFrame:
    """The first k rows of each group by ``order``, with ``rank`` 1..k.

    A group can hold a large share of all rows, so the ranking runs in two
    steps: first within (group, bucket), where the bucket is a hash of the
    ``spread`` columns, keeping k rows per bucket; then within the group over
    at most k * buckets survivors. No task ranks more than a bucket's share of
    a group plus that bounded remainder.
    """
    bucket = F.pmod(F.xxhash64(*spread), F.lit(int(buckets)))
    local = Window.partitionBy(*group, "bucket").orderBy(*order)
    survivors = (
        df.withColumn("bucket", bucket)
        .withColumn("local_rank", F.row_number().over(local))
        .where(F.col("local_rank") <= k)
        .drop("local_rank")
    )
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= k).drop("bucket")


def class_average_response(samples: DataFrame) -> DataFrame:
    """Mean value per stimulus class, channel and time step, every subject weighing the same.

    Epochs are averaged within each subject first. NaN values are left out.
    """
    point = ["stimulus_type", "channel", "time_step"]
    by_subject = (
        samples.where(~F.isnan("value"))
        .groupBy("subject", *point)
        .agg(F.avg("value").alias("mean_value"), F.count("*").alias("n_epochs"))
    )
    return by_subject.groupBy(*point).agg(
        F.avg("mean_value").alias("mean_value"), F.count("*").alias("n_subjects"), F.sum("n_epochs").alias("n_epochs")
    )
