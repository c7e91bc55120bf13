"""Exact small cases: the two-channel demo, variance of 1..10 and window boundaries."""

from fractions import Fraction as Fr

import pytest

from epochlens.config import DetectorParams
from epochlens.operators import detect, stats

SCHEMA = "recording string, epoch_idx bigint, channel string, time_step bigint, value double"


def demo(spark, channels=None):
    channels = channels or {"a": [2, 2, 4, 4], "b": [3, 2, 6, 4]}
    rows = [("r", 0, ch, t + 1, float(v)) for ch, vals in channels.items() for t, v in enumerate(vals)]
    return spark.createDataFrame(rows, SCHEMA)


def as_float(xs):
    return [float(Fr(x)) for x in xs]


MOVING = {
    2: ({"a": ["2", "3", "4"], "b": ["5/2", "4", "5"]}, {"a": ["0", "1", "0"], "b": ["1/4", "4", "1"]}, ["9/4", "7/2", "9/2"], ["1/64", "9/4", "1/4"]),
    3: ({"a": ["8/3", "10/3"], "b": ["11/3", "4"]}, {"a": ["8/9", "8/9"], "b": ["26/9", "8/3"]}, ["19/6", "11/3"], ["1", "64/81"]),
    4: ({"a": ["3"], "b": ["15/4"]}, {"a": ["1"], "b": ["35/16"]}, ["27/8"], ["361/1024"]),
    5: ({"a": ["12/5"], "b": ["3"]}, {"a": ["1"], "b": ["35/16"]}, ["27/10"], ["361/1024"]),
}


@pytest.mark.parametrize("w", sorted(MOVING))
def test_moving_statistics(spark, w):
    means, variances, cross_mean, cross_var = MOVING[w]
    moving = stats.moving_stats(demo(spark), w)
    rows = moving.orderBy("channel", "window_start").collect()
    for ch in ("a", "b"):
        got = [r for r in rows if r.channel == ch]
        assert [r.moving_mean for r in got] == pytest.approx(as_float(means[ch]))
        assert [r.moving_variance for r in got] == pytest.approx(as_float(variances[ch]))
    cm = stats.cross_channel_mean(moving).orderBy("window_start").collect()
    cv = stats.cross_channel_variance(moving).orderBy("window_start").collect()
    assert [r.stat for r in cm] == pytest.approx(as_float(cross_mean))
    assert [r.stat for r in cv] == pytest.approx(as_float(cross_var))
    assert all(r.n_channels == 2 for r in cm)


BLOCKS = {
    1: ({"a": ["2", "2", "4", "4"], "b": ["3", "2", "6", "4"]}, {"a": ["0"] * 4, "b": ["0"] * 4}, "5/2", "0"),
    2: ({"a": ["2", "4"], "b": ["5/2", "5"]}, {"a": ["0", "0"], "b": ["1/4", "1"]}, "9/4", "1/64"),
    3: ({"a": ["8/3", "4/3"], "b": ["11/3", "4/3"]}, {"a": ["8/9", "0"], "b": ["26/9", "0"]}, "19/6", "1"),
    4: ({"a": ["3"], "b": ["15/4"]}, {"a": ["1"], "b": ["35/16"]}, "27/8", "361/1024"),
    5: ({"a": ["12/5"], "b": ["3"]}, {"a": ["1"], "b": ["35/16"]}, "27/10", "361/1024"),
}


@pytest.mark.parametrize("q", sorted(BLOCKS))
def test_block_statistics(spark, q):
    means, variances, mean_base, var_base = BLOCKS[q]
    blocks = stats.block_stats(demo(spark), q)
    rows = blocks.orderBy("channel", "block_idx").collect()
    for ch in ("a", "b"):
        got = [r for r in rows if r.channel == ch]
        assert [r.block_mean for r in got] == pytest.approx(as_float(means[ch]))
        assert [r.block_variance for r in got] == pytest.approx(as_float(variances[ch]))
    assert stats.mean_baseline(blocks).collect()[0].baseline == pytest.approx(float(Fr(mean_base)))
    assert stats.variance_baseline(blocks).collect()[0].baseline == pytest.approx(float(Fr(var_base)))


DETECTORS = [
    (2, 1, "FTT", "TTT"),
    (2, 2, "FTT", "FTT"),
    (2, 4, "FTT", "FTF"),
    (3, 4, "FT", "TT"),
    (5, 4, "F", "F"),
]


def flags(df):
    return "".join("T" if r.flagged else "F" for r in df.orderBy("window_start").collect())


@pytest.mark.parametrize("w,q,mean_mask,var_mask", DETECTORS)
def test_detectors(spark, w, q, mean_mask, var_mask):
    p = DetectorParams(w, q)
    samples = demo(spark)
    assert flags(detect.mean_detector(samples, p)) == mean_mask
    assert flags(detect.variance_detector(samples, p)) == var_mask
    dual = detect.dual_detector(samples, p).orderBy("window_start").collect()
    assert "".join("T" if r.mean_flagged else "F" for r in dual) == mean_mask
    assert "".join("T" if r.variance_flagged else "F" for r in dual) == var_mask
    sweep = detect.parameter_sweep(samples, (w,), (q,)).collect()
    by_mode = {r.mode: r for r in sweep}
    assert by_mode["mean"].n_flagged == mean_mask.count("T")
    assert by_mode["variance"].n_flagged == var_mask.count("T")
    assert by_mode["mean"].n_windows == len(mean_mask)


def test_regions_and_covered_samples(spark):
    det = detect.mean_detector(demo(spark), DetectorParams(2, 1))
    regions = detect.flagged_regions(det, 2).collect()
    assert [(r.first_window, r.last_window, r.n_windows, r.end_step) for r in regions] == [(2, 3, 2, 4)]
    covered = detect.flagged_samples(det, 2).orderBy("time_step").collect()
    assert [r.n_covering for r in covered] == [0, 1, 2, 1]
    summary = detect.epoch_flag_summary(det).collect()[0]
    assert (summary.n_windows, summary.n_flagged, summary.first_flagged, summary.n_regions, summary.longest_region) == (3, 2, 2, 1, 2)


def test_population_variance_of_one_to_ten(spark):
    rows = [("r", 0, "a", i, float(i)) for i in range(1, 11)]
    out = stats.population_variance(spark.createDataFrame(rows, SCHEMA)).collect()[0]
    assert out.variance == pytest.approx(8.25)
    assert out.n_values == 10


WINDOWS = [
    (3, 1, [[1, 2, 3], [2, 3, 4], [3, 4, 5], [4, 5, 6], [5, 6, 7]]),
    (3, 3, [[1, 2, 3], [4, 5, 6], [7]]),
    (3, 2, [[1, 2, 3], [3, 4, 5], [5, 6, 7]]),
    (4, 2, [[1, 2, 3, 4], [3, 4, 5, 6], [5, 6, 7]]),
    (2, 3, [[1, 2], [4, 5], [7]]),
    (9, 1, [[1, 2, 3, 4, 5, 6, 7]]),
]


@pytest.mark.parametrize("size,step,expected", WINDOWS)
def test_window_boundaries(spark, size, step, expected):
    rows = [("r", 0, "a", i, float(i)) for i in range(1, 8)]
    out = stats.sliding_windows(spark.createDataFrame(rows, SCHEMA), size, step).collect()
    windows = {}
    for r in out:
        windows.setdefault(r.window_start, []).append((r.offset, r.value))
    got = [[v for _, v in sorted(windows[s])] for s in sorted(windows)]
    assert got == [[float(v) for v in w] for w in expected]


def test_nan_sample_never_flags(spark):
    base = {"a": [2, 2, 4, 4, 5, 1, 9, 3], "b": [3, 2, 6, 4, 1, 1, 2, 8]}
    with_late_nan = {"a": base["a"][:6] + [float("nan")] + base["a"][7:], "b": base["b"]}
    det = detect.mean_detector(demo(spark, with_late_nan), DetectorParams(2, 2)).orderBy("window_start").collect()
    assert [r.flagged for r in det if r.window_start in (6, 7)] == [False, False]
    with_early_nan = {"a": [float("nan")] + base["a"][1:], "b": base["b"]}
    det = detect.mean_detector(demo(spark, with_early_nan), DetectorParams(2, 2)).collect()
    assert not any(r.flagged for r in det)
    nan_rows = detect.nan_affected_windows(detect.mean_detector(demo(spark, with_early_nan), DetectorParams(2, 2))).collect()
    assert len(nan_rows) == len(det) and all(r.baseline_is_nan for r in nan_rows)


def test_single_channel_variance_never_flags(spark):
    det = detect.variance_detector(demo(spark, {"a": [1, 5, 2, 8, 3, 9, 4, 7]}), DetectorParams(2, 1)).collect()
    assert det and not any(r.flagged for r in det)


def test_bad_parameters_and_short_epochs(spark):
    with pytest.raises(ValueError):
        DetectorParams(0, 4)
    with pytest.raises(ValueError):
        DetectorParams(10, 0)
    short = demo(spark, {"a": [1, 2, 3], "b": [3, 2, 1]})
    assert detect.mean_detector(short, DetectorParams(2, 4)).count() == 0
    assert detect.variance_detector(short, DetectorParams(2, 4)).count() == 0
    assert stats.block_stats(short, 4).count() == 0


def test_row_order_and_partitioning_do_not_matter(spark):
    samples = demo(spark, {"a": [5, 1, 4, 2, 8, 7, 3, 3, 9], "b": [2, 2, 7, 1, 0, 4, 6, 5, 1], "c": [1, 1, 1, 9, 9, 9, 0, 0, 4]})
    expected = sorted(tuple(r) for r in detect.dual_detector(samples, DetectorParams(3, 2)).collect())
    shuffled = samples.orderBy("value", "channel").repartition(5)
    got = sorted(tuple(r) for r in detect.dual_detector(shuffled, DetectorParams(3, 2)).collect())
    assert got == expected


def test_sweep_matches_each_setting_run_alone(spark):
    from epochlens.plans import jobs
    import os

    samples = jobs.samples(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    sweep = {(r.mode, r.w, r.quarters, r.recording, r.epoch_idx): (r.n_windows, r.n_flagged, r.first_flagged)
             for r in detect.parameter_sweep(samples, (5, 50), (1, 4)).collect()}
    for w in (5, 50):
        for q in (1, 4):
            dual = detect.dual_detector(samples, DetectorParams(w, q)).collect()
            for mode, col in (("mean", "mean_flagged"), ("variance", "variance_flagged")):
                per_epoch = {}
                for r in dual:
                    per_epoch.setdefault((r.recording, r.epoch_idx), []).append((r.window_start, r[col]))
                for (rec, ep), rows_ in per_epoch.items():
                    flagged = [s for s, f in rows_ if f]
                    expected = (len(rows_), len(flagged), min(flagged) if flagged else None)
                    assert sweep[(mode, w, q, rec, ep)] == expected
