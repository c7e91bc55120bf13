"""Stored samples: ingest, the incremental store, the streamed ingest and text files."""

import os

from epochlens.operators.recordings import RecordingSet
from epochlens.operators.selection import class_average_response
from epochlens.sources.tables import RecordingInputs, read_table
from epochlens.streaming.recording_stream import LISTING_SCHEMA, table_stream


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_each_subject_weighs_the_same_in_class_averages(spark):
    data = [("a", 0, 1.0), ("a", 1, 3.0), ("b", 0, 6.0), ("b", 1, float("nan"))]
    samples = spark.createDataFrame([(s, e, "noun", "C1", 1, v) for s, e, v in data], "subject string, epoch_idx long, stimulus_type string, channel string, time_step long, value double")
    assert rows(class_average_response(samples)) == [("noun", "C1", 1, 4.0, 2, 3)]


def test_header_reports_read_little(spark, sf001):
    full = RecordingSet.from_inputs(RecordingInputs.load(spark, sf001))
    uneven = full.uneven_recordings()
    plan = uneven._jdf.queryExecution().executedPlan().toString()
    assert "line_no:bigint" in plan and "line:string" not in plan
    assert not any("stimulus_lines" in name for name in uneven.inputFiles())
    assert "EqualTo(line_no,0)" in full.header_channels()._jdf.queryExecution().executedPlan().toString()


def test_a_streamed_table_may_be_a_file_or_a_folder_of_files(spark, sf001, scratch):
    listing = read_table(spark, sf001, "file_listing")
    listing.repartition(3).write.parquet(f"{scratch}/file_listing.parquet")
    listing.limit(0).write.parquet(f"{scratch}/file_listing.parquet.old")
    for number, folder in enumerate((sf001, scratch)):
        out = f"{scratch}/streamed-{number}"
        stream = table_stream(spark, folder, "file_listing", LISTING_SCHEMA).writeStream.trigger(availableNow=True)
        stream.option("checkpointLocation", f"{out}/checkpoint").format("parquet").start(f"{out}/rows").awaitTermination()
        assert rows(spark.read.schema(LISTING_SCHEMA).parquet(f"{out}/rows")) == rows(listing.select(LISTING_SCHEMA.fieldNames()))
