"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from epochlens.session import job_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Later steps then start from files that survive a lost executor, and
    several readers of the table don't compute it again.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_ids(docs: DataFrame, ids: DataFrame, key: str, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Rows of ``docs`` whose ``key`` is in the stored table ``ids``.

    Up to ``broadcast_rows`` ids (8 MB of longs) are sent to every task, which
    leaves the texts where they are; beyond that both sides are shuffled.
    """
    from pyspark.sql import functions as F

    small = ids.count() <= broadcast_rows
    return docs.join(F.broadcast(ids) if small else ids, key, "left_semi")
