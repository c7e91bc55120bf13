"""Comparing brain responses between stimulus classes and people.

A response is one channel of one epoch. A channel that holds NaN or infinity in
an epoch is left out of that epoch, as a single such value would spoil all.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epochlens import config


def _all_finite() -> Column:
    """Whether every value of a group or window is a finite number."""
    return F.min(F.coalesce(F.abs(F.col("value")) < float("inf"), F.lit(False)))


def centred_responses(samples: DataFrame) -> DataFrame:
    """The samples with ``response``: the value minus its channel's mean over the epoch."""
    whole = Window.partitionBy(*config.EPOCH_KEY, "channel")
    usable = samples.withColumn("usable", _all_finite().over(whole))
    return usable.withColumn("response", F.col("value") - F.avg("value").over(whole)).where("usable").drop("usable")


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function, evaluated forwards."""
    tiny = 1e-300
    c, d = 1.0, 1.0 / ((1.0 - (a + b) * x / (a + 1.0)) or tiny)
    value, m = d, 0
    while True:
        m += 1
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        for term in (even, odd):
            d = 1.0 / ((1.0 + term * d) or tiny)
            c = (1.0 + term / c) or tiny
            value *= c * d
        if abs(c * d - 1.0) < 1e-15 or m > 100_000:
            return value


def student_p(t: float, df: int) -> float:
    """Two-sided p-value of ``t`` under Student's distribution with ``df`` degrees of freedom."""
    if t == 0:
        return 1.0
    a, b = df / 2.0, 0.5
    x, rest = df / (df + t * t), t * t / (df + t * t)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(rest))
    if x < (a + 1) / (a + b + 2):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, rest) / b


@F.pandas_udf(T.DoubleType())
def _p_values(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(x) else student_p(float(x), int(n)) for x, n in zip(t, df)], dtype="float64")


def class_response_contrast(samples: DataFrame, first: str = "noun", second: str = "verb") -> DataFrame:
    """Paired t-test of two classes per channel and time step, one difference per subject.

    p_adjusted controls the false discovery rate (Benjamini-Hochberg) over all
    tests. Those are as many as channels times time steps, however many
    recordings there are, so ranking them in one window stays small.
    """
    mean = lambda kind: F.avg(F.when(F.col("stimulus_type") == kind, F.col("response")))
    points = ["channel", "time_step"]
    by_subject = (
        centred_responses(samples.where(F.col("stimulus_type").isin(first, second)))
        .groupBy("subject", *points)
        .agg((mean(first) - mean(second)).alias("difference"))
        .where("difference is not null")
    )
    spread = F.stddev_samp("difference")
    error = F.when((F.count("*") >= 2) & (spread >= 1e-9), spread / F.sqrt(F.count("*")))
    tests = by_subject.groupBy(*points).agg(
        F.count("*").alias("n_subjects"), F.avg("difference").alias("mean_difference"), (F.avg("difference") / error).alias("t")
    )
    tests = tests.withColumn("p", _p_values("t", F.col("n_subjects") - 1))
    ranked = Window.partitionBy(F.col("p").isNull()).orderBy("p")
    up_to = ranked.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = ranked.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    tests = tests.withColumn("m", F.count("p").over(Window.partitionBy(F.col("p").isNull())))
    tests = tests.withColumn("step_up", F.col("m") * F.col("p") / F.count("p").over(up_to))
    return tests.withColumn("p_adjusted", F.min("step_up").over(from_here)).select(
        *points, "n_subjects", "mean_difference", "t", "p", "p_adjusted"
    )


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _powers(series: pd.Series) -> pd.Series:
    """Power at 1, 2, ... cycles per epoch; the powers add up to the population variance."""

    def power(values: np.ndarray) -> np.ndarray:
        n = len(values)
        found = 2 * np.abs(np.fft.rfft(values)[1:]) ** 2 / n**2
        if n % 2 == 0 and n:
            found[-1] /= 2
        return found

    return series.map(power)


def response_spectrum(samples: DataFrame) -> DataFrame:
    """Mean power per subject, class, channel and number of cycles per epoch.

    Only one channel of one epoch is ever gathered into an array.
    """
    group = ["subject", "stimulus_type", "channel"]
    ordered = F.array_sort(F.collect_list(F.struct("time_step", "value")))
    series = (
        samples.groupBy(*config.EPOCH_KEY, *group)
        .agg(_all_finite().alias("usable"), ordered.alias("steps"))
        .where("usable")
        .select(*group, _powers(F.col("steps.value")).alias("powers"))
    )
    cycles = series.select(*group, F.posexplode("powers").alias("k", "power"))
    return cycles.groupBy(*group, (F.col("k") + 1).cast("bigint").alias("cycles")).agg(
        F.avg("power").alias("mean_power"), F.count("*").alias("n_epochs")
    )
