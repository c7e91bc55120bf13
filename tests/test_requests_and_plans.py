"""Analysis requests, and the physical plans of the detectors on stored samples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epochlens.config import DetectorParams
from epochlens.operators import detect, requests as req, selection
from epochlens.operators.recordings import RecordingSet, accepted_epochs
from epochlens.plans import jobs
from epochlens.sources.listing import subject_catalog
from epochlens.sources.tables import RecordingInputs

REQUEST_SCHEMA = (
    "request_id bigint, requested_ts timestamp_ntz, subject string, word string, mode string, "
    "window_size bigint, quarters bigint, channels array<string>"
)


def resolve(spark, folder, requests):
    rs = RecordingSet.from_inputs(RecordingInputs.load(spark, folder))
    catalog = subject_catalog(rs.recordings)
    epochs = accepted_epochs(rs)
    status = catalog.join(rs.status.select("recording", "status", "header"), "recording")
    picks = selection.first_epoch_per_word(catalog, epochs)
    return rs, picks, req.resolve_requests(requests, status, picks)


def test_request_answers_match_the_spark_detectors(spark, sf01):
    rs0 = RecordingSet.from_inputs(RecordingInputs.load(spark, sf01))
    pick = selection.first_epoch_per_word(subject_catalog(rs0.recordings), accepted_epochs(rs0)).orderBy("subject", "word").first()
    header = rs0.status.where(F.col("recording") == pick.recording).first().header
    ts = dt.datetime(2026, 3, 1)
    # Made-up requests over an epoch that exists, with several parameter sets.
    requests = spark.createDataFrame(
        [
            (1, ts, pick.subject, pick.word, None, None, None, None),
            (2, ts, pick.subject, pick.word, "variance", 5, 2, None),
            (3, ts, pick.subject, pick.word, "mean", 20, 1, [header[0], header[1], "nope"]),
            (4, ts, pick.subject, pick.word, "mean", 600, 4, None),
        ],
        REQUEST_SCHEMA,
    )
    rs, picks, resolved = resolve(spark, sf01, requests)
    answers = req.score_selections(resolved, rs.samples).collect()
    epoch = selection.select_epochs(rs.samples, picks.where((F.col("subject") == pick.subject) & (F.col("word") == pick.word)))
    cases = {
        1: detect.mean_detector(epoch, DetectorParams(10, 4)),
        2: detect.variance_detector(epoch, DetectorParams(5, 2)),
        3: detect.mean_detector(epoch.where(F.col("channel").isin(header[0], header[1])), DetectorParams(20, 1)),
        4: detect.mean_detector(epoch, DetectorParams(600, 4)),
    }
    for rid, expected in cases.items():
        exp = {r.window_start: (r.stat, r.baseline) for r in expected.collect()}
        got = {r.window_start: (r.stat, r.baseline) for r in answers if r.request_id == rid}
        assert got.keys() == exp.keys()
        for k in exp:
            assert got[k][0] == pytest.approx(exp[k][0], rel=1e-9)
            assert got[k][1] == pytest.approx(exp[k][1], rel=1e-9)


def test_request_reasons_in_order(spark, sf01):
    rs0 = RecordingSet.from_inputs(RecordingInputs.load(spark, sf01))
    catalog = subject_catalog(rs0.recordings)
    ok = catalog.join(rs0.status.where("status = 'ok'").select("recording"), "recording").orderBy("subject").first()
    bad = catalog.join(rs0.status.where("status = 'rejected'").select("recording"), "recording").orderBy("subject").first()
    word = selection.first_epoch_per_word(catalog, accepted_epochs(rs0)).where(F.col("subject") == ok.subject).first().word
    ts = dt.datetime(2026, 3, 1)
    # Made-up requests, each failing one check (the first in the checking order).
    rows = [
        (1, ts, "nobody", word, "median", 0, 0, None),
        (2, ts, "nobody", word, None, 0, 0, None),
        (3, ts, "nobody", word, None, 5, 0, None),
        (4, ts, "nobody", word, None, 5, 1, None),
        (5, ts, bad.subject, word, None, 5, 1, None),
        (6, ts, ok.subject, word.upper() + "x", None, 5, 1, None),
        (7, ts, ok.subject, word, None, 5, 1, []),
        (8, ts, ok.subject, word, " mean", None, None, None),
        (9, ts, ok.subject, word, "mean", None, None, ["zz"]),
        (10, ts, ok.subject, word, "mean", None, None, None),
        (10, ts, ok.subject, word, "mean", None, None, None),
    ]
    _, _, resolved = resolve(spark, sf01, spark.createDataFrame(rows, REQUEST_SCHEMA))
    got = {r.request_id: r.reason for r in req.unanswered(resolved).collect()}
    assert got == {
        1: "bad_mode", 2: "bad_window_size", 3: "bad_quarters", 4: "unknown_subject",
        5: "rejected_recording", 6: "word_not_found", 7: "no_channels", 8: "bad_mode", 9: "no_channels",
    }


def plan_text(df):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("mode", ["mean", "variance"])
def test_stored_samples_detect_with_one_exchange_and_no_python(spark, sf001, scratch, mode):
    samples = jobs.samples(spark, sf001)
    samples.write.mode("overwrite").parquet(f"{scratch}/samples")
    stored = spark.read.parquet(f"{scratch}/samples").repartition("recording", "epoch_idx")
    det = detect.variance_detector(stored) if mode == "variance" else detect.dual_detector(stored)
    text = plan_text(det)
    assert text.count("Exchange hashpartitioning") == 1, text
    assert "FileScan parquet" in text and text.count("FileScan") == 1
    assert "Python" not in text and "ArrowEval" not in text


def test_scan_prunes_columns_and_pushes_filters(spark, sf001, scratch):
    samples = jobs.samples(spark, sf001)
    samples.write.mode("overwrite").partitionBy("subject").parquet(f"{scratch}/by_subject")
    one = spark.read.parquet(f"{scratch}/by_subject").where(F.col("subject") == "sub000001").select("channel", "value")
    text = plan_text(one)
    assert "PartitionFilters: [isnotnull(subject" in text
    assert "ReadSchema: struct<channel:string,value:double>" in text


def test_top_k_per_group_matches_a_plain_ranking(spark):
    from pyspark.sql import Window

    # Made-up groups; group "g0" holds most rows, with ties in the score.
    rows = [(f"g{i % 3 if i % 4 else 0}", i, (i * 7919) % 23) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, item bigint, score bigint")
    order = [F.col("score").desc(), "item"]
    got = selection.top_k_per_group(df, ["g"], order, 10, spread=["item"], buckets=8)
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("bigint")).where("rank <= 10")
    assert sorted(map(tuple, got.select("g", "rank", "item").collect())) == sorted(map(tuple, plain.select("g", "rank", "item").collect()))


def test_rank_within_buckets_matches_a_plain_ranking(spark):
    from pyspark.sql import Window

    # Made-up epochs: recording "a" repeats one word many times.
    rows = [("a", i, "w" if i % 5 else "v") for i in range(0, 700, 1)] + [("b", i, "w") for i in range(0, 40, 3)]
    df = spark.createDataFrame(rows, "recording string, epoch_idx bigint, word string")
    got = selection.rank_within(df, ["recording", "word"], "epoch_idx", bucket_size=16)
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("recording", "word").orderBy("epoch_idx")).cast("bigint"))
    cols = ["recording", "epoch_idx", "word", "rank"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, plain.select(*cols).collect()))
    rep = selection.repeated_word_epochs(df, bucket_size=16).where("recording = 'b'").orderBy("epoch_idx").collect()
    assert [(r.epoch_idx, r.first_epoch_idx, r.occurrence) for r in rep][:3] == [(3, 0, 2), (6, 0, 3), (9, 0, 4)]
