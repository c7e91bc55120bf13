"""Intact epochs of recordings that ingest rejects as a whole.

One missing or broken line shifts or spoils a recording, yet most of its epochs
are still there: a marker line with a listed word, exactly N sample lines, and
then the end or a line that is not a sample. They are found by what lines hold,
not by their position in the file.

An epoch with the line after it spans N + 2 lines. Lines are dealt into buckets
of that many, each line also into the bucket before its own, so every epoch
lies whole in its marker's bucket. No task ever gets more than two buckets' lines
of one recording at once, however long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epochlens.functions import channel_fields, first_bad_field, parse_values
from epochlens.operators.recordings import RecordingSet


def intact_epochs(recordings: RecordingSet) -> DataFrame:
    """The samples of each intact epoch; marker_line is the line number of its marker.

    Recordings whose header names no channel, or one twice, give no rows.
    """
    n = recordings.n
    named = (F.size("header") > 0) & (F.size(F.array_distinct("header")) == F.size("header"))
    rejected = recordings.status.where((F.col("status") == "rejected") & named).select("recording", "subject", "header")
    texts = channel_fields(F.col("fields"))
    is_sample = (F.size(texts) == F.size("header")) & first_bad_field(texts).isNull()
    lines = (
        recordings.lines.where("line_no >= 1")
        .select("recording", "line_no", "fields")
        .join(rejected, "recording")
        .withColumn("is_sample", is_sample)
        .withColumn("word", F.when(~F.col("is_sample"), F.get("fields", 1)))
        .withColumn("values", F.when(F.col("is_sample"), parse_values(texts)))
        .drop("fields")
        .join(recordings.dictionary, "word", "left")
    )
    own = F.floor(F.col("line_no") / (n + 2))
    dealt = lines.withColumn("bucket", F.explode(F.array(own - 1, own)))
    before = Window.partitionBy("recording", "bucket").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.when(~F.col("is_sample"), F.struct(F.col("line_no").alias("marker_line"), "word", "stimulus_type"))
    runs = dealt.withColumn("start", F.last(start, ignorenulls=True).over(before)).where("is_sample").select(
        "recording", "subject", "bucket", "header", "values", "start.*", (F.col("line_no") - F.col("start.marker_line")).alias("time_step")
    )
    runs = runs.where(F.col("stimulus_type").isNotNull() & (F.floor(F.col("marker_line") / (n + 2)) == F.col("bucket")) & (F.col("time_step") <= n + 1))
    run = Window.partitionBy("recording", "bucket", "marker_line")
    whole = (F.count_if(F.col("time_step") <= n).over(run) == n) & (F.max("time_step").over(run) == n)
    cells = F.explode(F.arrays_zip(F.col("header").alias("channel"), F.col("values").alias("value"))).alias("cell")
    return runs.withColumn("whole", whole).where("whole").select(
        "recording", "subject", "marker_line", "word", "stimulus_type", "time_step", cells
    ).select("recording", "subject", "marker_line", "word", "stimulus_type", "cell.channel", "time_step", "cell.value")
