"""The live feed: clean store and streaming scorer against batch statements.

The feed of the smallest scale is split by arrival time into several files
that land in two steps, so the stream runs over several micro-batches and is
restarted from its checkpoint between the steps.
"""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from epochlens import config
from epochlens.config import DetectorParams
from epochlens.operators import detect, feed
from epochlens.session import job_folder
from epochlens.sources.dictionary import dictionary_scan
from epochlens.sources.tables import read_table
from epochlens.streaming.early_flags import EarlyFlags, revealed_windows
from epochlens.streaming.feed_store import FeedStore
from epochlens.streaming.feed_stream import FeedScorer, feed_file_stream, replay

PARTS = 6


def split_feed(spark, folder, landing, parts=PARTS):
    rows = read_table(spark, folder, "sample_feed")
    tagged = rows.withColumn("part", F.ntile(parts).over(Window.orderBy("arrival_ts", "session", "channel", "time_step")))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(landing, "parts", f"part{i}")
        tagged.where(F.col("part") == i).drop("part").coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return rows, paths


def land(paths, target):
    os.makedirs(target, exist_ok=True)
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(target, os.path.basename(path) + "-" + name))


def batch_detections(spark, rows, folder, mode):
    facts = feed.sample_facts(rows)
    comp = feed.epoch_completeness(facts, dictionary_scan(read_table(spark, folder, "stimulus_lines")))
    samples = feed.complete_samples(facts, comp)
    det = detect.detector(mode, samples, DetectorParams(), key=list(config.FEED_EPOCH_KEY))
    return det, comp


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    landing = str(tmp_path_factory.mktemp("feed"))
    rows, paths = split_feed(spark, folder, landing)
    return folder, landing, rows, paths


def test_stream_equals_batch_across_batches_and_restart(spark, landed):
    folder, landing, rows, paths = landed
    target = os.path.join(landing, "incoming_a")
    scorer = FeedScorer(
        spark, job_folder(spark, "test_feed"), dictionary_scan(read_table(spark, folder, "stimulus_lines")),
        modes=(config.MEAN, config.VARIANCE),
    )
    land(paths[:3], target)
    scorer.start(feed_file_stream(spark, target, max_files=1)).awaitTermination()
    land(paths[3:], target)
    scorer.start(feed_file_stream(spark, target, max_files=1)).awaitTermination()
    for _ in range(2):
        scorer.close_all(rows)
        scorer.start(feed_file_stream(spark, target, max_files=1)).awaitTermination()

    got = scorer.detections()
    for mode in (config.MEAN, config.VARIANCE):
        expected, comp = batch_detections(spark, rows, folder, mode)
        exp = {(r.session, r.epoch_idx, r.window_start): r.flagged for r in expected.collect()}
        mine = {
            (r.session, r.epoch_idx, r.window_start): r.flagged
            for r in got.where(F.col("mode") == mode).collect()
        }
        assert mine.keys() == exp.keys()
        assert mine == exp
    assert len({(k[0], k[1]) for k in exp}) >= 1
    inc = {(r.session, r.epoch_idx): (r.reason, r.n_counted) for r in scorer.incomplete().collect()}
    exp_inc = {(r.session, r.epoch_idx): (r.reason, r.n_counted) for r in comp.where("not complete").collect()}
    assert inc == exp_inc
    counts = {(r.mode, r.subject, r.word): (r.n_epochs, r.n_windows) for r in scorer.counts().collect()}
    assert sum(v[1] for k, v in counts.items() if k[0] == config.MEAN) == len(exp)


def results(scorer):
    rows = lambda frame: sorted(map(str, (tuple(r) for r in frame.collect())))
    return [rows(scorer.detections().select("mode", "session", "epoch_idx", "window_start", "flagged")), rows(scorer.incomplete()), rows(scorer.regions()), rows(scorer.counts())]


def test_results_do_not_depend_on_the_order_of_files(spark, landed):
    folder, landing, rows, paths = landed
    some = rows.where(F.col("session").isin([r[0] for r in rows.select("session").distinct().orderBy("session").limit(3).collect()]))
    channel = some.agg(F.min("channel")).first()[0]
    late = F.when(F.col("channel") == channel, 9).otherwise(F.ntile(3).over(Window.orderBy("epoch_ts", "time_step")))
    parts = some.withColumn("part", late).persist()
    words = dictionary_scan(read_table(spark, folder, "stimulus_lines"))
    found = []
    for order in ([0], [1, 2, 3, 9], [9, 3, 2, 1]):
        target = job_folder(spark, "test_order")
        scorer = FeedScorer(spark, job_folder(spark, "test_feed"), words)
        for part in order:
            parts.where((F.col("part") == part) | F.lit(order == [0])).drop("part").coalesce(1).write.mode("append").parquet(target)
            scorer.start(feed_file_stream(spark, target, max_files=1)).awaitTermination()
        replay(scorer, feed_file_stream(spark, target, max_files=1), some)
        found.append(results(scorer))
    assert found[0] == found[1] == found[2] and (found[0][0] or found[0][1])


def test_delays_do_not_depend_on_the_time_zone(spark):
    # Made-up times on both sides of a change of clocks in New York.
    rows = spark.sql("select timestamp_ntz'2026-03-08 01:59:30' a, timestamp_ntz'2026-03-08 03:00:30.25' b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert rows.select(feed.micros(F.col("b")) - feed.micros(F.col("a"))).first()[0] == 3_660_250_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_feed_store_keeps_each_sample_once(spark, landed):
    folder, landing, rows, paths = landed
    target = os.path.join(landing, "incoming_b")
    store = FeedStore(spark, job_folder(spark, "test_store"))
    land(paths[:2], target)
    store.start(feed_file_stream(spark, target, max_files=1)).awaitTermination()
    land(paths[2:], target)
    store.start(feed_file_stream(spark, target, max_files=2)).awaitTermination()
    got = sorted(tuple(r) for r in store.clean().collect())
    expected = sorted(tuple(r) for r in feed.clean_samples(rows).collect())
    assert got == expected
    one = store.clean("sub000001")
    assert one.count() == feed.clean_samples(rows).where(F.col("subject") == "sub000001").count()


def test_compaction_keeps_what_readers_get(spark, monkeypatch):
    rows = made_up_feed(spark)
    earlier = rows.where("time_step = 3").withColumn("arrival_ts", F.col("epoch_ts")).withColumn("value", F.lit(-1.0))
    later = rows.where("time_step = 4").withColumn("arrival_ts", F.expr("arrival_ts + interval 1 day"))
    same = rows.where("time_step = 5").withColumn("value", F.col("value") + 1)
    batches = [rows.where("time_step < 7"), earlier.union(later).union(same), rows.where("time_step >= 6")]
    table = lambda frame: sorted(map(tuple, frame.collect()))
    store = FeedStore(spark, job_folder(spark, "test_store"))
    assert not store.compact()
    seen = None
    for number, batch in enumerate(batches):
        store.append_batch(batch, number)
        seen = batch if seen is None else seen.unionByName(batch)
        expected = table(feed.clean_samples(seen))
        assert table(store.clean()) == expected
        with monkeypatch.context() as stopped:
            stopped.setattr(FeedStore, "_switch", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                store.compact()
        assert table(store.clean()) == expected
        assert store.compact() and not store.compact()
        assert table(store.clean()) == expected == table(store.clean("x")) and table(store.clean("y")) == []
    assert all("/merged/" in name for name in store.clean().inputFiles())
    store.append_batch(batches[1], 1)
    assert table(store.clean()) == expected


def test_clean_samples_prefer_earliest_then_greatest(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 5, 10, 0, 0)
    t1 = t0 + dt.timedelta(seconds=1)
    nan = float("nan")
    # Made-up resent samples: copies differ in arrival time and value.
    rows = [
        ("s", "x", 0, "w", "C", 1, 1.0, t0, t1),
        ("s", "x", 0, "w", "C", 1, 5.0, t0, t0),
        ("s", "x", 0, "w", "C", 1, 3.0, t0, t0),
        ("s", "x", 0, "w", "C", 2, 1.0, t0, t0),
        ("s", "x", 0, "w", "C", 2, nan, t0, t0),
        ("s", "x", 0, "w", "C", 3, None, t0, t0),
        ("s", "x", 0, "w", "C", 3, 2.0, t0, t1),
        ("s", "x", 0, "w", "C", 4, None, t0, t0),
    ]
    df = spark.createDataFrame(
        rows,
        "session string, subject string, epoch_idx bigint, word string, channel string, time_step bigint, "
        "value double, epoch_ts timestamp_ntz, arrival_ts timestamp_ntz",
    )
    got = {r.time_step: (r.value, r.arrival_ts) for r in feed.clean_samples(df).collect()}
    assert got[1] == (5.0, t0)
    assert got[2][0] != got[2][0]
    assert got[3] == (2.0, t1)
    assert 4 not in got
    resent = {r.time_step: (r.n_rows, r.values_agree) for r in feed.resent_samples(df).collect()}
    assert resent == {1: (3, False), 2: (2, False), 3: (2, False)}


def test_early_flags_agree_with_closed_epoch_scores(spark, landed):
    folder, landing, rows, paths = landed
    target = os.path.join(landing, "incoming_c")
    early = EarlyFlags(spark, job_folder(spark, "test_early"), dictionary_scan(read_table(spark, folder, "stimulus_lines")))
    for part in (paths[:4], paths[4:]):
        land(part, target)
        early.start(feed_file_stream(spark, target, max_files=2)).awaitTermination()
    found = {(r.session, r.epoch_idx, r.window_start): (r.stat, r.flagged) for r in early.flags().collect()}
    expected, _ = batch_detections(spark, rows, folder, config.MEAN)
    exp = {(r.session, r.epoch_idx, r.window_start): (r.stat, r.flagged) for r in expected.collect()}
    assert exp and exp.keys() == found.keys()
    for k, (stat, flag) in exp.items():
        assert found[k] == (pytest.approx(stat, rel=1e-9), flag)


def made_up_feed(spark, channel_two_from=1):
    """Three invented epochs of eight steps, hours apart, with two channels."""
    return spark.range(3).selectExpr("id as epoch_idx", "explode(array('A', 'B')) as channel").selectExpr(
        "*", "explode(sequence(1L, 8L)) as time_step"
    ).selectExpr(
        "'s' as session", "'x' as subject", "epoch_idx", "'stone' as word", "channel", "time_step",
        "double(pmod(hash(epoch_idx, channel, time_step), 100)) as value",
        "timestamp_ntz'2026-02-01 08:00:00' + make_interval(0, 0, 0, 0, int(epoch_idx) * 3) as epoch_ts",
    ).selectExpr("*", "epoch_ts + make_interval(0, 0, 0, 0, 0, 0, time_step) as arrival_ts").where(f"channel = 'A' or time_step >= {channel_two_from}")


def test_early_flags_are_corrected_by_late_channels_and_files(spark):
    words = spark.sql("select 'stone' as word, 'noun' as stimulus_type")
    rows = made_up_feed(spark)
    options = {"params": DetectorParams(window=2, quarters=2), "samples_per_epoch": 8}
    # The second file holds a whole channel and the oldest epoch.
    second = (F.col("channel") == "B") | (F.col("epoch_idx") == 0)
    versions = []
    for order in ([~second, second], [second, ~second]):
        target = job_folder(spark, "test_order")
        early = EarlyFlags(spark, job_folder(spark, "test_early"), words, **options)
        for part in order:
            rows.where(part).coalesce(1).write.mode("append").parquet(target)
            early.start(feed_file_stream(spark, target)).awaitTermination()
            versions.append(sorted(map(tuple, early.flags().collect())))
    whole = sorted(map(tuple, revealed_windows(rows, words, **options).collect()))
    assert versions[1] == versions[3] == whole and len(whole) == 3 * 7
    assert len(versions[0]) == 2 * 7 and not set(versions[0]) & set(whole)


@pytest.mark.parametrize("mode", config.MODES)
def test_windows_are_revealed_once_block_and_samples_are_in(spark, mode):
    words = spark.sql("select 'stone' as word, 'noun' as stimulus_type")
    options = {"params": DetectorParams(window=2, quarters=2), "samples_per_epoch": 8, "mode": mode}
    starts = lambda rows: sorted(r.window_start for r in revealed_windows(rows.where("epoch_idx = 0"), words, **options).collect())
    rows = made_up_feed(spark)
    assert starts(rows.where("time_step <= 3")) == []
    assert starts(rows.where("time_step <= 5")) == [1, 2, 3, 4]
    assert starts(rows.where("time_step <> 6")) == [1, 2, 3, 4, 7]
    assert starts(made_up_feed(spark, channel_two_from=2)) == []
