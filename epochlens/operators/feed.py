"""The live headset feed: per-sample rows that arrive one by one.

A sample is (session, epoch_idx, channel, time_step). Samples can be resent,
arrive late, miss, or carry a null value. Rules:

* clean store: per sample, the earliest arrival among rows with a value, then
  the greatest value (NaN greatest); null values are dropped;
* a sample *counts* for scoring when its value is not null and it arrived
  within the lateness bound L of its epoch's start;
* an epoch is complete when its word is listed and every channel seen in any
  of its rows has a counted sample at every time step 1..N.

Everything here is a batch operator; the streaming jobs apply the same
functions to the rows of epochs that have closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epochlens import config

SAMPLE_KEY = ["session", "epoch_idx", "channel", "time_step"]
EPOCH = ["session", "epoch_idx"]
STORE_COLUMNS = ["session", "subject", "epoch_idx", "word", "channel", "time_step", "value", "epoch_ts", "arrival_ts"]


def micros(ts: Column) -> Column:
    """Microseconds from 1970 to a timestamp as the clock shows it, whatever the session's time zone."""
    seconds = F.unix_date(F.to_date(ts)) * F.lit(86400) + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds.cast("bigint") * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def preference(value: str = "value", arrival: str = "arrival_ts") -> Column:
    """Orders copies of a sample: the greatest is the earliest arrival, then the greatest value."""
    return F.struct((-micros(F.col(arrival))).alias("neg_arrival"), F.col(value).alias("value"))


def best_copy(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per sample key: the preferred copy among rows with a value.

    A max over a struct is an ordinary aggregate, so copies collapse map-side
    before the shuffle even when one sample is resent many times.
    """
    extra = extra if extra is not None else ["subject", "word", "epoch_ts", "arrival_ts"]
    kept = rows.where(F.col("value").isNotNull())
    best = F.max(F.struct(preference().alias("p"), *[F.col(c) for c in extra]))
    return kept.groupBy(*SAMPLE_KEY).agg(best.alias("b")).select(
        *SAMPLE_KEY, F.col("b.p.value").alias("value"), *[F.col(f"b.{c}").alias(c) for c in extra]
    )


def clean_samples(feed: DataFrame) -> DataFrame:
    """The clean per-sample table of the feed, all columns of the kept copy."""
    return best_copy(feed).select(*STORE_COLUMNS)


def number_positions(store: DataFrame) -> DataFrame:
    """Rank of each stored sample by time_step within its channel, from 1 without gaps."""
    by_channel = Window.partitionBy("session", "epoch_idx", "channel").orderBy("time_step")
    return store.select(
        "session", "epoch_idx", "channel", "time_step", F.row_number().over(by_channel).cast("bigint").alias("position")
    )


def ragged_epochs(store: DataFrame, key: tuple[str, ...] = tuple(EPOCH)) -> DataFrame:
    """Epochs whose channels hold different numbers of samples (any epoch key)."""
    per_channel = store.groupBy(*key, "channel").agg(F.count("*").alias("len"))
    return (
        per_channel.groupBy(*key)
        .agg(F.count("*").alias("n_channels"), F.min("len").alias("min_len"), F.max("len").alias("max_len"))
        .where(F.col("min_len") != F.col("max_len"))
    )


def lateness_bound(minutes: int) -> Column:
    return F.expr(f"INTERVAL {int(minutes)} MINUTES")


def is_counted(lateness_minutes: int = config.DEFAULT_LATENESS_MINUTES) -> Column:
    return F.col("value").isNotNull() & (
        F.col("arrival_ts") <= F.col("epoch_ts") + lateness_bound(lateness_minutes)
    )


def late_rows(feed_rows: DataFrame, lateness_minutes: int = config.DEFAULT_LATENESS_MINUTES) -> DataFrame:
    """Rows with a value that arrived after their epoch's lateness bound (stateless)."""
    late = feed_rows.where(
        F.col("value").isNotNull()
        & (F.col("arrival_ts") > F.col("epoch_ts") + lateness_bound(lateness_minutes))
    )
    seconds = (micros(F.col("arrival_ts")) - micros(F.col("epoch_ts"))) / F.lit(1e6) - F.lit(60.0 * lateness_minutes)
    return late.select(*SAMPLE_KEY, "arrival_ts", seconds.alias("late_seconds"))


def late_samples(feed_rows: DataFrame, lateness_minutes: int = config.DEFAULT_LATENESS_MINUTES) -> DataFrame:
    """Late rows, each distinct row once."""
    return late_rows(feed_rows, lateness_minutes).dropDuplicates([*SAMPLE_KEY, "arrival_ts"])


def resent_samples(feed: DataFrame) -> DataFrame:
    """Samples delivered more than once and whether all copies carry the same value."""
    n_values = F.count("value")
    agree = (n_values == 0) | ((n_values == F.count("*")) & (F.min("value") == F.max("value")))
    return (
        feed.groupBy(*SAMPLE_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
            agree.alias("values_agree"),
        )
        .where(F.col("n_rows") >= 2)
    )


def sample_facts(rows: DataFrame, lateness_minutes: int = config.DEFAULT_LATENESS_MINUTES) -> DataFrame:
    """Per sample key: whether any row exists and the preferred counted copy.

    Columns: session, subject, epoch_idx, word, epoch_ts, channel, time_step,
    counted (bool), value (of the preferred counted copy, null if none).
    """
    counted = is_counted(lateness_minutes)
    pick = F.max(F.when(counted, preference()))
    return rows.groupBy("session", "subject", "epoch_idx", "word", "epoch_ts", "channel", "time_step").agg(
        pick.alias("p")
    ).select(
        "session", "subject", "epoch_idx", "word", "epoch_ts", "channel", "time_step",
        F.col("p").isNotNull().alias("counted"),
        F.col("p.value").alias("value"),
    )


def epoch_completeness(facts: DataFrame, dictionary: DataFrame, samples_per_epoch: int = config.SAMPLES_PER_EPOCH) -> DataFrame:
    """Per epoch: channel count, counted positions, whether complete, and why not.

    Columns: session, subject, epoch_idx, word, stimulus_type, n_channels,
    n_expected, n_counted, complete, reason.
    """
    n = int(samples_per_epoch)
    in_range = F.col("counted") & F.col("time_step").between(1, n)
    per_epoch = facts.groupBy("session", "subject", "epoch_idx", "word").agg(
        F.count_distinct("channel").alias("n_channels"),
        F.count_if(in_range).alias("n_counted"),
    )
    typed = per_epoch.join(dictionary, "word", "left")
    n_expected = (F.col("n_channels") * F.lit(n)).cast("bigint")
    complete = F.col("stimulus_type").isNotNull() & (F.col("n_counted") == n_expected)
    reason = F.when(F.col("stimulus_type").isNull(), "unknown_word").when(~complete, "missing_samples")
    return typed.select(
        "session", "subject", "epoch_idx", "word", "stimulus_type", "n_channels",
        n_expected.alias("n_expected"), F.col("n_counted").cast("bigint").alias("n_counted"),
        complete.alias("complete"), reason.alias("reason"),
    )


def complete_samples(facts: DataFrame, completeness: DataFrame, samples_per_epoch: int = config.SAMPLES_PER_EPOCH) -> DataFrame:
    """Counted samples (time_step 1..N) of complete epochs, ready for the detectors."""
    done = completeness.where("complete").select("session", "epoch_idx", "stimulus_type")
    return (
        facts.where(F.col("counted") & F.col("time_step").between(1, int(samples_per_epoch)))
        .join(done, EPOCH)
        .select("session", "subject", "epoch_idx", "word", "stimulus_type", "channel", "time_step", "value")
    )
