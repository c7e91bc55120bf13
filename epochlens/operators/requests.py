"""Analysis requests: validate each one, then run its detector on its epoch.

A request names a subject and a word and may set the mode, window size,
baseline quarters and a channel subset; nulls take the viewer's defaults. It
is answered on the subject's catalog recording, on the first epoch of the
word, restricted to the named channels that the epoch has.

Requests carry their own window sizes, which a window frame can't take. So each
channel of an epoch has running sums of its values and their squares, and any
window is the difference of two of them. The values are centred first, which
keeps small variances precise. An epoch is one row, so a selection looks up its
channels there and no sample is copied. Identical selections are scored once
and shared by all requests that make them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epochlens import config
from epochlens.functions import exceeds
from epochlens.operators.stats import last_start

REASONS = (
    "bad_mode",
    "bad_window_size",
    "bad_quarters",
    "unknown_subject",
    "rejected_recording",
    "word_not_found",
    "no_channels",
)

SELECTION = ["recording", "epoch_idx", "mode", "w", "quarters", "chosen"]
#: Signs of values that aren't finite, counted in one running sum; an epoch has fewer than 2 ** 20 samples.
_NAN, _ABOVE, _BELOW = 1, 1 << 20, 1 << 40


def resolve_requests(requests: DataFrame, catalog_status: DataFrame, picks: DataFrame) -> DataFrame:
    """Each distinct request with its parameters, target epoch and first failing reason.

    catalog_status: subject, recording, status, header (the catalog recording).
    picks: subject, word, recording, epoch_idx (first epoch per word).
    """
    req = requests.dropDuplicates(["request_id"]).select(
        "request_id",
        "subject",
        "word",
        F.coalesce(F.col("mode"), F.lit(config.MEAN)).alias("mode"),
        F.coalesce(F.col("window_size"), F.lit(config.DEFAULT_WINDOW)).cast("bigint").alias("w"),
        F.coalesce(F.col("quarters"), F.lit(config.DEFAULT_QUARTERS)).cast("bigint").alias("quarters"),
        "channels",
    )
    target = catalog_status.select("subject", F.col("recording").alias("cat_recording"), "status", "header")
    pick = picks.select("subject", "word", "epoch_idx")
    joined = req.join(target, "subject", "left").join(pick, ["subject", "word"], "left")
    chosen = F.when(
        F.col("channels").isNull(), F.col("header")
    ).otherwise(F.filter(F.col("header"), lambda c: F.array_contains(F.col("channels"), c)))
    reason = (
        F.when(~F.col("mode").isin(*config.MODES), "bad_mode")
        .when(F.col("w") < 1, "bad_window_size")
        .when(F.col("quarters") < 1, "bad_quarters")
        .when(F.col("cat_recording").isNull(), "unknown_subject")
        .when(F.col("status") == "rejected", "rejected_recording")
        .when(F.col("epoch_idx").isNull(), "word_not_found")
        .when(F.size(chosen) == 0, "no_channels")
    )
    return joined.select(
        "request_id",
        F.col("cat_recording").alias("recording"),
        "epoch_idx",
        "mode",
        "w",
        "quarters",
        chosen.alias("chosen"),
        reason.alias("reason"),
    )


def running_sums(samples: DataFrame) -> DataFrame:
    """One row per epoch: recording, epoch_idx, n and the sums of each channel.

    ``channels`` holds each channel's name, ``centre`` and ``sums``, whose
    element i covers the first i values: their sum and sum of squares after
    taking off the centre, and a count of those that aren't finite. Samples that
    are partitioned by epoch aren't shuffled again.
    """
    whole = Window.partitionBy(*config.EPOCH_KEY, "channel")
    until = whole.orderBy("time_step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.col("value")
    odd = F.when(F.isnan(value), _NAN).when(value == float("inf"), _ABOVE).when(value == float("-inf"), _BELOW).otherwise(0).cast("long")
    # A constant channel is its own centre exactly, so that its variance is zero.
    finite = F.when(F.col("odd") == 0, value)
    centre = F.when(F.min(finite).over(whole) == F.max(finite).over(whole), F.min(finite).over(whole)).otherwise(F.avg(finite).over(whole))
    off = F.coalesce(finite - F.col("centre"), F.lit(0.0))
    sums = F.struct("time_step", F.sum("off").over(until).alias("s1"), F.sum(F.col("off") * F.col("off")).over(until).alias("s2"), F.sum("odd").over(until).alias("odd"))
    none = F.struct(F.lit(0).cast("long").alias("time_step"), F.lit(0.0).alias("s1"), F.lit(0.0).alias("s2"), F.lit(0).cast("long").alias("odd"))
    return (
        samples.select(*config.EPOCH_KEY, "channel", "time_step", "value")
        .withColumn("odd", odd)
        .withColumn("centre", F.coalesce(centre, F.lit(0.0)))
        .withColumn("off", off)
        .select(*config.EPOCH_KEY, "channel", "centre", sums.alias("s"))
        .groupBy(*config.EPOCH_KEY, "channel", "centre")
        .agg(F.concat(F.array(none), F.array_sort(F.collect_list("s"))).alias("sums"))
        .groupBy(*config.EPOCH_KEY)
        .agg((F.max(F.size("sums")) - 1).cast("long").alias("n"), F.array_sort(F.collect_list(F.struct("channel", "centre", "sums"))).alias("channels"))
    )


def _window(channel: Column, first: Column, last: Column, size: Column) -> Column:
    """Mean (by nominal size) and population variance of the values ``first`` to ``last``."""
    low, high = F.get(channel["sums"], (first - 1).cast("int")), F.get(channel["sums"], last.cast("int"))
    count, s1 = last - first + 1, high["s1"] - low["s1"]
    odd = high["odd"] - low["odd"]
    above, below = F.floor(odd / _ABOVE) % (_BELOW // _ABOVE), F.floor(odd / _BELOW)
    special = F.when((odd % _ABOVE > 0) | ((above > 0) & (below > 0)), float("nan")).when(above > 0, float("inf")).otherwise(float("-inf"))
    mean = F.when(odd == 0, (s1 + count * channel["centre"]) / size).otherwise(special)
    variance = F.when(odd == 0, F.greatest(F.lit(0.0), (high["s2"] - low["s2"]) / count - (s1 / count) * (s1 / count))).otherwise(float("nan"))
    return F.when(F.col("mode") == config.MEAN, mean).otherwise(variance)


def _across(values: Column) -> Column:
    """The mean of ``values`` in mean mode, else their population variance."""
    mean = lambda v: F.aggregate(v, F.lit(0.0), lambda a, x: a + x) / F.size(v)
    spread = lambda v, m: mean(F.transform(v, lambda x: (x - m) * (x - m)))
    # Each step is bound to a name, as an array of one element, so that it is computed once.
    bound = F.transform(F.array(values), lambda v: F.struct(v.alias("v"), mean(v).alias("m")))
    return F.get(F.transform(bound, lambda b: F.when(F.col("mode") == config.MEAN, b["m"]).otherwise(spread(b["v"], b["m"]))), F.lit(0))


def score_sums(resolved: DataFrame, sums: DataFrame) -> DataFrame:
    """Detector rows for every answered request, from the ``running_sums`` of the epochs."""
    answered = resolved.where(F.col("reason").isNull())
    selections = answered.select(*SELECTION).distinct()
    n, w = F.col("n"), F.col("w")
    over = lambda first, last, size: _across(F.transform("own", lambda c: _window(c, first, last, size)))
    found = (
        selections.join(sums, list(config.EPOCH_KEY))
        # As a double it holds any number of quarters.
        .withColumn("block", F.floor(n / 4).cast("double") * F.col("quarters"))
        .where("block >= 1")
        .withColumn("own", F.filter("channels", lambda c: F.array_contains("chosen", c["channel"])))
        .withColumn("baseline", over(F.lit(1), F.least("block", n), F.col("block")))
    )
    stats = F.transform(F.sequence(F.lit(1).cast("long"), last_start(n, w).cast("long")), lambda i: F.struct(i.alias("window_start"), over(i, F.least(i + F.least(w, n) - 1, n), w).alias("stat")))
    scored = found.select(*SELECTION, "baseline", F.explode(stats).alias("s")).select(*SELECTION, "s.window_start", "s.stat", "baseline")
    return answered.select("request_id", *SELECTION).join(scored, SELECTION).select(
        "request_id", "recording", "epoch_idx", "mode", "window_start", "stat", "baseline", exceeds(F.col("stat"), F.col("baseline")).alias("flagged")
    )


def score_selections(resolved: DataFrame, samples: DataFrame) -> DataFrame:
    """Detector rows for every answered request, from the samples of the epochs they name."""
    wanted = resolved.where(F.col("reason").isNull()).select(*config.EPOCH_KEY).distinct()
    return score_sums(resolved, running_sums(samples.join(wanted, list(config.EPOCH_KEY), "left_semi")))


def unanswered(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("reason").isNotNull()).select("request_id", "reason")
