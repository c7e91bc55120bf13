"""Moving and block statistics per channel, and their cross-channel reductions.

Input is a long table with an epoch key, ``channel``, ``time_step`` and
``value``. Statistics count positions: ``time_step`` must run 1..n without gaps
in every channel (see ``feed.number_positions`` for tables that have gaps).

Rules kept from the viewer:

* windows look forward, start at 1, 1 + step, ... and stop once a window
  would hold no new sample; with step 1 that is n - w + 1 windows, or one short
  window when n < w;
* means divide by the nominal size (w, or the block length B), so short
  windows and blocks are pulled towards zero;
* variances are population variances (divided by the actual count);
* the block length is B = floor(n / 4) * quarters, and epochs with n < 4 have
  no blocks.

Windows never cross an epoch or channel, so every window function is
partitioned by the epoch key plus channel; input that is already
hash-partitioned on the epoch key needs no further exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epochlens import config

Key = Sequence[str]
DEFAULT_KEY: tuple[str, ...] = config.EPOCH_KEY


def _check_positive(name: str, value: int) -> int:
    value = int(value)
    if value < 1:
        raise ValueError(f"{name} must be at least 1, got {value}")
    return value


def channel_window(key: Key) -> Window:
    return Window.partitionBy(*key, "channel").orderBy("time_step")


def _whole(key: Key):
    return channel_window(key).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _forward(key: Key, size: int):
    return channel_window(key).rowsBetween(0, size - 1)


def block_length(n: Column, quarters: int) -> Column:
    return (F.floor(n / 4) * F.lit(int(quarters))).cast("bigint")


def last_start(n: Column, size: int, step: int = 1) -> Column:
    """Greatest window start: max(1, min(n, n - size + step))."""
    return F.greatest(F.lit(1), F.least(n, n - F.lit(size) + F.lit(step)))


def with_length(samples: DataFrame, key: Key = DEFAULT_KEY) -> DataFrame:
    """Adds n, the number of positions of the row's channel."""
    return samples.withColumn("n", F.max("time_step").over(_whole(key)))


def moving_stats(samples: DataFrame, window: int = config.DEFAULT_WINDOW, key: Key = DEFAULT_KEY) -> DataFrame:
    """key, channel, window_start, n_values, moving_mean, moving_variance."""
    w = _check_positive("window", window)
    frame = _forward(key, w)
    rows = (
        with_length(samples, key)
        .withColumn("n_values", F.count("value").over(frame))
        .withColumn("window_sum", F.sum("value").over(frame))
        .withColumn("moving_variance", F.var_pop("value").over(frame))
    )
    return rows.where(F.col("time_step") <= last_start(F.col("n"), w)).select(
        *key,
        "channel",
        F.col("time_step").alias("window_start"),
        "n_values",
        (F.col("window_sum") / F.lit(float(w))).alias("moving_mean"),
        "moving_variance",
        "n",
    )


def sliding_windows(
    samples: DataFrame, size: int = config.DEFAULT_WINDOW, step: int = 1, key: Key = DEFAULT_KEY
) -> DataFrame:
    """Members of every forward window of a given size and step, one row each.

    Each sample is expanded into the (at most ceil(size / step)) windows that
    hold it, so no window is collected into a single row.
    """
    size = _check_positive("size", size)
    step = _check_positive("step", step)
    rows = with_length(samples, key)
    t = F.col("time_step")
    # Window starts s = 1 + k * step with s <= t <= s + size - 1 and s <= last start.
    k_low = F.greatest(F.lit(0), F.ceil((t - F.lit(size)) / F.lit(step)))
    k_high = F.floor((F.least(t, last_start(F.col("n"), size, step)) - 1) / F.lit(step))
    starts = F.sequence(k_low.cast("bigint"), k_high.cast("bigint"))
    exploded = rows.where(k_high >= k_low).select(
        *key, "channel", "time_step", "value", F.explode(starts).alias("k")
    )
    start = F.col("k") * F.lit(step) + 1
    return exploded.select(
        *key,
        "channel",
        start.cast("bigint").alias("window_start"),
        (F.col("time_step") - start).cast("bigint").alias("offset"),
        "value",
    )


def block_stats(samples: DataFrame, quarters: int = config.DEFAULT_QUARTERS, key: Key = DEFAULT_KEY) -> DataFrame:
    """key, channel, block_idx, n_values, block_mean (sum / B), block_variance."""
    q = _check_positive("quarters", quarters)
    rows = with_length(samples, key).withColumn("B", block_length(F.col("n"), q)).where(F.col("B") >= 1)
    rows = rows.withColumn("block_idx", F.floor((F.col("time_step") - 1) / F.col("B")).cast("bigint"))
    return rows.groupBy(*key, "channel", "block_idx").agg(
        F.count("value").alias("n_values"),
        (F.sum("value") / F.first("B")).alias("block_mean"),
        F.var_pop("value").alias("block_variance"),
        F.first("B").alias("block_len"),
        F.first("n").alias("n"),
    )


def population_variance(samples: DataFrame, key: Key = DEFAULT_KEY) -> DataFrame:
    """Per channel: n_values and the population variance of all its values."""
    return samples.groupBy(*key, "channel").agg(
        F.count("value").alias("n_values"), F.var_pop("value").alias("variance")
    )


def cross_channel_mean(moving: DataFrame, key: Key = DEFAULT_KEY) -> DataFrame:
    return moving.groupBy(*key, "window_start").agg(
        F.count("channel").alias("n_channels"), F.avg("moving_mean").alias("stat")
    )


def cross_channel_variance(moving: DataFrame, key: Key = DEFAULT_KEY) -> DataFrame:
    return moving.groupBy(*key, "window_start").agg(
        F.count("channel").alias("n_channels"), F.var_pop("moving_variance").alias("stat")
    )


def mean_baseline(blocks: DataFrame, key: Key = DEFAULT_KEY) -> DataFrame:
    return blocks.where(F.col("block_idx") == 0).groupBy(*key).agg(F.avg("block_mean").alias("baseline"))


def variance_baseline(blocks: DataFrame, key: Key = DEFAULT_KEY) -> DataFrame:
    return blocks.where(F.col("block_idx") == 0).groupBy(*key).agg(F.var_pop("block_variance").alias("baseline"))


def epoch_baselines(samples: DataFrame, quarters: int = config.DEFAULT_QUARTERS, key: Key = DEFAULT_KEY) -> DataFrame:
    """Both baselines per epoch with n >= 4, from one pass over the first block."""
    first = block_stats(samples, quarters, key).where(F.col("block_idx") == 0)
    return first.groupBy(*key).agg(
        F.max("n").cast("bigint").alias("n_steps"),
        F.max("block_len").cast("bigint").alias("block_len"),
        F.avg("block_mean").alias("mean_baseline"),
        F.var_pop("block_variance").alias("variance_baseline"),
    )
