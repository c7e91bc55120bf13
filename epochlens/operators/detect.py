"""Detectors: flag windows whose cross-channel statistic exceeds a baseline.

Mean mode: per window, the mean over channels of each channel's window sum / w,
against the mean over channels of the first block's sum / B.
Variance mode: per window, the population variance over channels of each
channel's window population variance, against the same over the first block.
A window flags when stat > baseline (+ tolerance), never when either is NaN.

All detectors take a long samples table with an epoch key and return one row
per (key, window_start) with ``stat``, ``baseline``, ``flagged`` and ``n``
(the epoch's number of positions). Epochs with n < 4 have no block and give
no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epochlens import config
from epochlens.config import DetectorParams
from epochlens.functions import exceeds
from epochlens.operators.stats import DEFAULT_KEY, Key, _forward, _whole, block_length, last_start

DETECTION_COLUMNS = ("window_start", "stat", "baseline", "flagged")


def step_sums(samples: DataFrame, key: Key = DEFAULT_KEY) -> DataFrame:
    """Per epoch and time step: the sum and number of the channel values."""
    return samples.groupBy(*key, "time_step").agg(
        F.sum("value").alias("step_sum"), F.count("value").alias("n_channels")
    )


def mean_detector(samples: DataFrame, params: DetectorParams = DetectorParams(), key: Key = DEFAULT_KEY) -> DataFrame:
    """Mean detector, reduced across channels before the window.

    The mean over channels of the window means equals the window sum of the
    per-step channel sums divided by w * C, so the samples are first summed per
    time step. That aggregation combines map-side and shrinks the data by the
    channel count before the windowed pass.
    """
    return mean_detector_from_steps(step_sums(samples, key), params, key)


def mean_detector_from_steps(steps: DataFrame, params: DetectorParams = DetectorParams(), key: Key = DEFAULT_KEY) -> DataFrame:
    """Mean detector over per-step channel sums (key, time_step, step_sum, n_channels)."""
    w, q = params.window, params.quarters
    order = Window.partitionBy(*key).orderBy("time_step")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    frame = order.rowsBetween(0, w - 1)
    sized = steps.withColumn("n", F.max("time_step").over(whole)).withColumn(
        "C", F.max("n_channels").over(whole)
    )
    sized = sized.withColumn("B", block_length(F.col("n"), q))
    scored = (
        sized.where(F.col("B") >= 1)
        .withColumn("window_sum", F.sum("step_sum").over(frame))
        .withColumn("block_sum", F.sum(F.when(F.col("time_step") <= F.col("B"), F.col("step_sum"))).over(whole))
        .where(F.col("time_step") <= last_start(F.col("n"), w))
    )
    stat = F.col("window_sum") / (F.lit(float(w)) * F.col("C"))
    baseline = F.col("block_sum") / (F.col("B") * F.col("C"))
    return scored.select(
        *key,
        F.col("time_step").alias("window_start"),
        stat.alias("stat"),
        baseline.alias("baseline"),
        exceeds(stat, baseline, params.tolerance).alias("flagged"),
        F.col("C").alias("n_channels"),
        "n",
    )


def channel_window_stats(samples: DataFrame, params: DetectorParams = DetectorParams(), key: Key = DEFAULT_KEY) -> DataFrame:
    """Both modes' per-channel inputs in one windowed pass, reduced per window.

    Returns key, window_start, n_channels, mean_stat, mean_baseline,
    variance_stat, variance_baseline, n.
    """
    w, q = params.window, params.quarters
    whole = _whole(key)
    frame = _forward(key, w)
    rows = samples.withColumn("n", F.max("time_step").over(whole)).withColumn("B", block_length(F.col("n"), q))
    rows = rows.where(F.col("B") >= 1)
    in_block = F.when(F.col("time_step") <= F.col("B"), F.col("value"))
    rows = (
        rows.withColumn("window_sum", F.sum("value").over(frame))
        .withColumn("window_var", F.var_pop("value").over(frame))
        .withColumn("block_sum", F.sum(in_block).over(whole))
        .withColumn("block_var", F.var_pop(in_block).over(whole))
        .where(F.col("time_step") <= last_start(F.col("n"), w))
    )
    return rows.groupBy(*key, F.col("time_step").alias("window_start")).agg(
        F.count("channel").alias("n_channels"),
        (F.avg("window_sum") / F.lit(float(w))).alias("mean_stat"),
        (F.avg("block_sum") / F.first("B")).alias("mean_baseline"),
        F.var_pop("window_var").alias("variance_stat"),
        F.var_pop("block_var").alias("variance_baseline"),
        F.first("n").alias("n"),
    )


def variance_detector(samples: DataFrame, params: DetectorParams = DetectorParams(), key: Key = DEFAULT_KEY) -> DataFrame:
    stats = channel_window_stats(samples, params, key)
    return stats.select(
        *key,
        "window_start",
        F.col("variance_stat").alias("stat"),
        F.col("variance_baseline").alias("baseline"),
        exceeds(F.col("variance_stat"), F.col("variance_baseline"), params.tolerance).alias("flagged"),
        "n_channels",
        "n",
    )


def dual_detector(samples: DataFrame, params: DetectorParams = DetectorParams(), key: Key = DEFAULT_KEY) -> DataFrame:
    """Both detectors side by side for every window, from one windowed pass."""
    stats = channel_window_stats(samples, params, key)
    mean_flag = exceeds(F.col("mean_stat"), F.col("mean_baseline"), params.tolerance)
    var_flag = exceeds(F.col("variance_stat"), F.col("variance_baseline"), params.tolerance)
    return stats.select(
        *key,
        "window_start",
        "mean_stat",
        "mean_baseline",
        mean_flag.alias("mean_flagged"),
        "variance_stat",
        "variance_baseline",
        var_flag.alias("variance_flagged"),
        (mean_flag == var_flag).alias("agree"),
        "n",
    )


def both_modes(samples: DataFrame, params: DetectorParams = DetectorParams(), key: Key = DEFAULT_KEY) -> DataFrame:
    """Long form of ``dual_detector``: one row per mode and window."""
    dual = dual_detector(samples, params, key)
    rows = F.explode(
        F.array(
            F.struct(
                F.lit(config.MEAN).alias("mode"),
                F.col("mean_stat").alias("stat"),
                F.col("mean_baseline").alias("baseline"),
                F.col("mean_flagged").alias("flagged"),
            ),
            F.struct(
                F.lit(config.VARIANCE).alias("mode"),
                F.col("variance_stat").alias("stat"),
                F.col("variance_baseline").alias("baseline"),
                F.col("variance_flagged").alias("flagged"),
            ),
        )
    )
    return dual.select(*key, "window_start", "n", rows.alias("d")).select(
        F.col("d.mode").alias("mode"), *key, "window_start", "d.stat", "d.baseline", "d.flagged", "n"
    )


def detector(mode: str, samples: DataFrame, params: DetectorParams = DetectorParams(), key: Key = DEFAULT_KEY) -> DataFrame:
    if mode == config.MEAN:
        return mean_detector(samples, params, key)
    if mode == config.VARIANCE:
        return variance_detector(samples, params, key)
    raise ValueError(f"unknown detector mode {mode!r}; expected 'mean' or 'variance'")


def flagged_regions(detections: DataFrame, window: int = config.DEFAULT_WINDOW, key: Key = DEFAULT_KEY) -> DataFrame:
    """Maximal runs of consecutive flagged windows per epoch.

    ``detections`` needs key, window_start, flagged and n. A run is found as
    the flagged windows whose window_start minus their rank is equal.
    """
    flagged = detections.where(F.col("flagged"))
    rank = F.row_number().over(Window.partitionBy(*key).orderBy("window_start"))
    runs = flagged.withColumn("run", F.col("window_start") - rank)
    return runs.groupBy(*key, "run").agg(
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.max("n").alias("n"),
    ).select(
        *key,
        "first_window",
        "last_window",
        (F.col("last_window") - F.col("first_window") + 1).cast("bigint").alias("n_windows"),
        F.least(F.col("last_window") + F.lit(window - 1), F.col("n")).cast("bigint").alias("end_step"),
    )


def flagged_samples(detections: DataFrame, window: int = config.DEFAULT_WINDOW, key: Key = DEFAULT_KEY) -> DataFrame:
    """Per epoch position 1..n: how many flagged windows cover it.

    Window i covers positions i .. min(i + w - 1, n). Starts are consecutive,
    so the count for position t is a backward rows frame of w flags ending at t.
    The last window stands for the positions behind it, where none starts.
    """
    start = F.col("window_start")
    is_last = start == last_start(F.col("n"), window)
    steps = F.when(is_last, F.sequence(start, F.col("n").cast("bigint"))).otherwise(F.array(start))
    rows = detections.select(*key, "window_start", "flagged", F.explode(steps).alias("time_step"))
    hit = (F.col("flagged") & (start == F.col("time_step"))).cast("int")
    frame = Window.partitionBy(*key).orderBy("time_step").rowsBetween(-(window - 1), 0)
    covering = F.coalesce(F.sum(hit).over(frame), F.lit(0)).cast("bigint")
    return rows.select(*key, "time_step", covering.alias("n_covering")).withColumn("covered", F.col("n_covering") > 0)


def epoch_flag_summary(detections: DataFrame, key: Key = DEFAULT_KEY) -> DataFrame:
    """Per epoch (and mode, when present): windows, flags, first flag, regions.

    Windows are grouped by run of consecutive flags first (those without a
    flag form one group), then by epoch, so the detector runs once.
    """
    so_far = F.count_if("flagged").over(Window.partitionBy(*key).orderBy("window_start"))
    runs = (
        detections.select(*key, "window_start", "flagged")
        .withColumn("run", F.when(F.col("flagged"), F.col("window_start") - so_far))
        .groupBy(*key, "run")
        .agg(F.count("*").alias("size"), F.min("window_start").alias("first"))
    )
    flagged = lambda column: F.when(F.col("run").isNotNull(), F.col(column))
    return runs.groupBy(*key).agg(
        F.sum("size").alias("n_windows"),
        F.coalesce(F.sum(flagged("size")), F.lit(0)).cast("bigint").alias("n_flagged"),
        F.min(flagged("first")).alias("first_flagged"),
        F.count("run").alias("n_regions"),
        F.coalesce(F.max(flagged("size")), F.lit(0)).cast("bigint").alias("longest_region"),
    )


def nan_affected_windows(detections: DataFrame, key: Key = DEFAULT_KEY) -> DataFrame:
    stat_nan = F.isnan("stat")
    base_nan = F.isnan("baseline")
    return detections.where(stat_nan | base_nan).select(
        *key, "window_start", stat_nan.alias("stat_is_nan"), base_nan.alias("baseline_is_nan")
    )


def parameter_sweep(
    samples: DataFrame,
    windows: Sequence[int] = (5, 10, 20, 50),
    quarters: Sequence[int] = (1, 2, 3, 4),
    key: Key = DEFAULT_KEY,
) -> DataFrame:
    """Flag counts per epoch for every (mode, window, quarters) setting.

    All settings come from one windowed pass: the frames of every window size
    and the blocks of every baseline length are computed side by side, reduced
    per window, then per epoch, and only then unpivoted into one row per
    setting. The data is read and partitioned once, however large the grid.
    """
    windows = [int(w) for w in windows]
    quarters = [int(q) for q in quarters]
    for w in windows:
        DetectorParams(window=w)
    for q in quarters:
        DetectorParams(quarters=q)
    whole = _whole(key)
    rows = samples.withColumn("n", F.max("time_step").over(whole)).where(F.col("n") >= 4)
    t = F.col("time_step")
    for q in quarters:
        rows = rows.withColumn(f"B{q}", block_length(F.col("n"), q))
    cols = {}
    for w in windows:
        frame = _forward(key, w)
        cols[f"ws{w}"] = F.sum("value").over(frame)
        cols[f"wv{w}"] = F.var_pop("value").over(frame)
    for q in quarters:
        in_block = F.when(t <= F.col(f"B{q}"), F.col("value"))
        cols[f"bs{q}"] = F.sum(in_block).over(whole)
        cols[f"bv{q}"] = F.var_pop(in_block).over(whole)
    rows = rows.withColumns(cols).where(t <= last_start(F.col("n"), min(windows)))
    aggs = [F.first("n").alias("n")]
    for w in windows:
        aggs += [
            (F.avg(f"ws{w}") / F.lit(float(w))).alias(f"ms{w}"),
            F.var_pop(f"wv{w}").alias(f"vs{w}"),
        ]
    for q in quarters:
        aggs += [
            (F.avg(f"bs{q}") / F.first(f"B{q}")).alias(f"mb{q}"),
            F.var_pop(f"bv{q}").alias(f"vb{q}"),
        ]
    per_window = rows.groupBy(*key, t.alias("window_start")).agg(*aggs)
    epoch_aggs = [F.first("n").alias("n")]
    settings = []
    for mode, s_prefix, b_prefix in ((config.MEAN, "ms", "mb"), (config.VARIANCE, "vs", "vb")):
        for w in windows:
            for q in quarters:
                name = f"{mode}_{w}_{q}"
                inside = F.col("window_start") <= last_start(F.col("n"), w)
                hit = inside & exceeds(F.col(f"{s_prefix}{w}"), F.col(f"{b_prefix}{q}"))
                epoch_aggs += [
                    F.count_if(hit).alias(f"nf_{name}"),
                    F.min(F.when(hit, F.col("window_start"))).alias(f"ff_{name}"),
                ]
                settings.append((mode, w, q, name))
    per_epoch = per_window.groupBy(*key).agg(*epoch_aggs)
    grid = F.array(
        *[
            F.struct(
                F.lit(mode).alias("mode"),
                F.lit(w).cast("bigint").alias("w"),
                F.lit(q).cast("bigint").alias("quarters"),
                F.greatest(F.col("n") - F.lit(w) + 1, F.lit(1)).cast("bigint").alias("n_windows"),
                F.col(f"nf_{name}").cast("bigint").alias("n_flagged"),
                F.col(f"ff_{name}").cast("bigint").alias("first_flagged"),
            )
            for mode, w, q, name in settings
        ]
    )
    return per_epoch.select(*key, F.explode(grid).alias("s")).select(
        "s.mode", "s.w", "s.quarters", *key, "s.n_windows", "s.n_flagged", "s.first_flagged"
    )
