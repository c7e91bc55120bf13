"""Ingesting recordings as their files land, from streamed listing and lines.

The listing and the lines arrive as two streams; they are read as one
stream of tagged rows so that one checkpoint tracks both. Each micro-batch
adds its rows to the inputs still pending from earlier batches and runs the
sample store over them: a recording is taken once its listing row is in and
the bytes of its distinct lines (plus one line feed each) add up to its
size; an empty file is complete at once. The store decides each complete recording
exactly once (accepted rows or a rejection report) and never revisits it, so
the final table does not depend on arrival order, batch boundaries or
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epochlens import config
from epochlens.plans.store import SampleStore
from epochlens.session import exists
from epochlens.sources.tables import RecordingInputs

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_ts", T.TimestampNTZType()),
    ]
)
LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def tagged(listing_stream: DataFrame, lines_stream: DataFrame) -> DataFrame:
    """One stream of both inputs, tagged by kind."""
    listing = listing_stream.select(
        F.lit("listing").alias("kind"),
        *[F.col(f.name) for f in LISTING_SCHEMA.fields],
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("string").alias("line"),
    )
    lines = lines_stream.select(
        F.lit("line").alias("kind"),
        "path",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in LISTING_SCHEMA.fields if f.name != "path"],
        "line_no",
        "line",
    )
    return listing.unionByName(lines)


class RecordingStream:
    """Streamed ingest of a landing folder into a ``SampleStore``.

    Micro-batch ``b`` reads the pending inputs left by the last finished
    batch, adds its own rows, runs the store (which decides every complete
    recording once), and writes what is still undecided as the pending
    inputs of generation ``b``. A batch therefore reads only rows of
    undecided recordings, never the whole history. A replayed batch starts
    again from the same earlier generation and rewrites its own.
    """

    def __init__(self, spark: SparkSession, root: str, stimulus_lines: DataFrame, **options) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.stimulus_lines = stimulus_lines
        self.options = options
        self.folder = options.get("folder", config.DEFAULT_RECORDING_FOLDER)
        self.store = SampleStore(spark, f"{self.root}/store", retry_rejected=False)

    def _path(self, what: str, generation: int) -> str:
        return f"{self.root}/{what}/gen={int(generation)}"

    def _last_generation(self, before: int) -> int | None:
        marks = f"{self.root}/generations"
        if not exists(self.spark, marks):
            return None
        row = (
            self.spark.read.parquet(marks)
            .where(F.col("gen") < int(before))
            .agg(F.max("gen").alias("gen"))
            .first()
        )
        return None if row is None or row.gen is None else int(row.gen)

    def _candidate(self, path: F.Column) -> F.Column:
        """Paths that can be recordings: '.csv' names directly in the recording folder."""
        return (F.regexp_extract(path, r"^(.*)/[^/]*$", 1) == F.lit(self.folder)) & path.endswith(".csv")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_listing = batch.where(F.col("kind") == "listing").select(*LISTING_SCHEMA.fieldNames())
        new_lines = batch.where(F.col("kind") == "line").select(*LINES_SCHEMA.fieldNames())
        prev = self._last_generation(batch_id)
        if prev is not None:
            new_listing = spark.read.schema(LISTING_SCHEMA).parquet(self._path("pending_listing", prev)).unionByName(new_listing)
            new_lines = spark.read.schema(LINES_SCHEMA).parquet(self._path("pending_lines", prev)).unionByName(new_lines)
        new_listing.write.mode("overwrite").parquet(self._path("inputs_listing", batch_id))
        new_lines.write.mode("overwrite").parquet(self._path("inputs_lines", batch_id))
        listing = spark.read.schema(LISTING_SCHEMA).parquet(self._path("inputs_listing", batch_id))
        lines = spark.read.schema(LINES_SCHEMA).parquet(self._path("inputs_lines", batch_id))
        self.store.run(RecordingInputs(listing.dropDuplicates(["path"]), lines, self.stimulus_lines), **self.options)
        decided = self.store.manifest().select("recording").distinct()
        name = F.substring_index(F.col("path"), "/", -1)
        pending_listing = (
            listing.where(self._candidate(F.col("path")) & ~F.col("is_dir"))
            .withColumn("recording", name)
            .join(decided, "recording", "left_anti")
            .drop("recording")
        )
        pending_lines = (
            lines.where(self._candidate(F.col("path")))
            .withColumn("recording", name)
            .join(decided, "recording", "left_anti")
            .drop("recording")
        )
        pending_listing.write.mode("overwrite").parquet(self._path("pending_listing", batch_id))
        pending_lines.write.mode("overwrite").parquet(self._path("pending_lines", batch_id))
        spark.createDataFrame([(int(batch_id),)], "gen bigint").write.mode("append").parquet(
            f"{self.root}/generations"
        )

    def start(self, listing_stream: DataFrame, lines_stream: DataFrame, available_now: bool = True):
        writer = (
            tagged(listing_stream, lines_stream)
            .writeStream.option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self.process)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def samples(self) -> DataFrame:
        return self.store.read()

    def rejected(self) -> DataFrame:
        return self.store.rejected()

    def incomplete(self) -> DataFrame:
        """path, size_bytes and lines so far of recordings whose files aren't complete yet, or aren't listed."""
        last = self._last_generation(1 << 62)
        if last is None:
            return self.spark.createDataFrame([], "path string, size_bytes bigint, n_lines bigint")
        listed = self.spark.read.schema(LISTING_SCHEMA).parquet(self._path("pending_listing", last)).select("path", "size_bytes").distinct()
        lines = self.spark.read.schema(LINES_SCHEMA).parquet(self._path("pending_lines", last))
        counts = lines.groupBy("path").agg(F.count_distinct("line_no").alias("n_lines"))
        return listed.join(counts, "path", "full").select("path", "size_bytes", F.coalesce("n_lines", F.lit(0)).alias("n_lines"))


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A table of the folder as a stream, be it one Parquet file or a folder of them."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    # A stream's plain path must be a folder; a pattern, as the braces make it, may match a file too.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")
