"""Comparisons with the detectors' NaN rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exceeds(stat: Column, baseline: Column, tolerance: float = 0.0) -> Column:
    """stat > baseline + tolerance, and false when either side is NaN or null.

    Spark orders NaN above every number, so the NaN guard is explicit.
    """
    ok = stat.isNotNull() & baseline.isNotNull() & ~F.isnan(stat) & ~F.isnan(baseline)
    return F.coalesce(ok & (stat > baseline + F.lit(float(tolerance))), F.lit(False))
