"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochlens.llm.tables import stored


def _largest_first(edges: DataFrame) -> DataFrame:
    a, b = edges.columns
    return edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id can reach.

    ``edges`` has two integer columns. Every round moves the neighbours of a
    node to its smallest neighbour, first the larger ones, then the smaller
    ones, until each component is a star around its smallest id; the number
    of rounds grows with the logarithm of the longest path. Ids without an
    edge aren't returned.
    """
    now = stored(_largest_first(edges), "components")
    mark = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = _largest_first(both.where("v > u").join(least, "u").select("v", "m"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select("v", "m").unionByName(least.select(F.col("u").alias("v"), "m"))
        now = stored(_largest_first(small), "components")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            return now.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        mark = seen
