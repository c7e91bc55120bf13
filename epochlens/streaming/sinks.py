"""Idempotent per-batch outputs for foreachBatch sinks.

foreachBatch may run a micro-batch again after a failure. Every output of
batch ``b`` is written to its own ``batch=b`` partition with dynamic
partition overwrite, so a replay replaces exactly what the first attempt
wrote and readers never see a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    (
        df.withColumn("batch", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: StructType, keep_batch: bool = False) -> DataFrame:
    """All committed batches of an output, with the column ``batch`` only if asked for.

    The schema is given explicitly, so an output whose batches were all empty
    reads as an empty table.
    """
    from epochlens.session import exists

    with_batch = StructType([*schema.fields, StructField("batch", LongType())])
    if not exists(spark, path):
        return spark.createDataFrame([], with_batch if keep_batch else schema)
    df = spark.read.schema(with_batch).option("basePath", path).parquet(path)
    return df.select(*[F.col(f.name) for f in (with_batch if keep_batch else schema).fields])
