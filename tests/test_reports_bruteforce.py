"""Derived reports against plain pandas computations over the collected inputs."""

import pandas as pd
import pytest

from epochlens.plans import jobs


@pytest.fixture(scope="module")
def detections(spark, sf01):
    return jobs.batch_detections(spark, sf01).toPandas()


def test_word_flag_rates(spark, sf01, detections):
    got = jobs.word_flag_rates(spark, sf01).toPandas().set_index(["mode", "word"]).sort_index()
    g = detections.groupby(["mode", "word"])
    expected = pd.DataFrame(
        {
            "stimulus_type": g["stimulus_type"].first(),
            "n_epochs": g[["recording", "epoch_idx"]].apply(lambda d: len(set(zip(d.recording, d.epoch_idx)))),
            "n_windows": g.size(),
            "n_flagged": g["flagged"].sum(),
        }
    ).sort_index()
    assert got[["stimulus_type", "n_epochs", "n_windows", "n_flagged"]].astype(str).equals(expected.astype(str))
    assert (got["flag_rate"] - got["n_flagged"] / got["n_windows"]).abs().max() < 1e-12


def runs(flags):
    out, length = [], 0
    for f in flags:
        if f:
            length += 1
        elif length:
            out.append(length)
            length = 0
    if length:
        out.append(length)
    return out


def test_epoch_flag_summary(spark, sf01, detections):
    got = jobs.epoch_flag_summary(spark, sf01).toPandas().set_index(["mode", "recording", "epoch_idx"])
    for (mode, rec, ep), d in detections.groupby(["mode", "recording", "epoch_idx"]):
        d = d.sort_values("window_start")
        r = got.loc[(mode, rec, ep)]
        flagged = d[d.flagged]
        assert r.n_windows == len(d) and r.n_flagged == len(flagged)
        assert (pd.isna(r.first_flagged) and flagged.empty) or r.first_flagged == flagged.window_start.min()
        lengths = runs(list(d.flagged))
        assert r.n_regions == len(lengths) and r.longest_region == (max(lengths) if lengths else 0)


def test_flagged_samples_and_regions(spark, sf01):
    mean = jobs.mean_detector(spark, sf01).toPandas()
    covered = jobs.flagged_samples(spark, sf01).toPandas().set_index(["recording", "epoch_idx", "time_step"])
    regions = jobs.flagged_regions(spark, sf01).toPandas()
    for (rec, ep), d in mean.groupby(["recording", "epoch_idx"]):
        n = 512
        starts = set(d[d.flagged].window_start)
        for t in (1, 5, 10, 200, 503, 507, 512):
            expect = sum(1 for i in starts if i <= t <= min(i + 9, n))
            assert covered.loc[(rec, ep, t)].n_covering == expect
        mine = regions[(regions.recording == rec) & (regions.epoch_idx == ep)]
        assert mine.n_windows.sum() == len(starts)


def test_top_regions_per_subject(spark, sf01):
    regions = jobs.flagged_regions(spark, sf01).toPandas()
    subjects = jobs.recording_validation_report(spark, sf01).toPandas()[["recording", "subject"]]
    merged = regions.merge(subjects, on="recording").sort_values(
        ["subject", "n_windows", "recording", "epoch_idx", "first_window"], ascending=[True, False, True, True, True]
    )
    expected = merged.groupby("subject").head(10).copy()
    expected["rank"] = expected.groupby("subject").cumcount() + 1
    got = jobs.longest_regions_top_k(spark, sf01).toPandas()
    cols = ["subject", "rank", "recording", "epoch_idx", "first_window", "n_windows", "end_step"]
    a = got[cols].sort_values(["subject", "rank"]).reset_index(drop=True)
    b = expected[cols].sort_values(["subject", "rank"]).reset_index(drop=True)
    assert a.astype(str).equals(b.astype(str))


def test_nest_round_trip_and_balance(spark, sf01):
    samples = jobs.samples(spark, sf01).toPandas()
    nested = jobs.epoch_nest(spark, sf01).collect()
    flat = sorted(
        (r.recording, r.epoch_idx, ch, p["time_step"], p["value"])
        for r in nested for ch, pts in r.measurements.items() for p in pts
    )
    assert flat == sorted(zip(samples.recording, samples.epoch_idx, samples.channel, samples.time_step, samples.value))
    for r in nested:
        steps = [p["time_step"] for pts in r.measurements.values() for p in pts]
        assert all(list(map(lambda p: p["time_step"], pts)) == sorted(p["time_step"] for p in pts) for pts in r.measurements.values())
        assert len(steps) == len(r.measurements) * 512
    epochs = samples.drop_duplicates(["recording", "epoch_idx"])
    got = jobs.stimulus_type_balance(spark, sf01).toPandas().set_index(["subject", "stimulus_type"]).sort_index()
    g = epochs.groupby(["subject", "stimulus_type"])
    assert list(got.n_epochs) == list(g.size().sort_index())
    assert list(got.n_words) == list(g.word.nunique().sort_index())
    assert list(got.n_recordings) == list(g.recording.nunique().sort_index())
