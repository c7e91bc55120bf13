"""Randomised checks of the statistics against a brute-force model in exact fractions."""

from fractions import Fraction as Fr

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from epochlens.config import DetectorParams
from epochlens.operators import detect, stats

SCHEMA = "recording string, epoch_idx bigint, channel string, time_step bigint, value double"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@st.composite
def epochs(draw):
    n = draw(st.integers(4, 24))
    c = draw(st.integers(1, 4))
    series = [draw(st.lists(st.integers(-50, 50), min_size=n, max_size=n)) for _ in range(c)]
    w = draw(st.integers(1, n + 3))
    q = draw(st.integers(1, 5))
    return series, w, q


def frame(spark, series):
    rows = [("r", 0, f"c{i}", t + 1, float(v)) for i, vals in enumerate(series) for t, v in enumerate(vals)]
    return spark.createDataFrame(rows, SCHEMA)


def var(xs):
    m = Fr(sum(xs), len(xs))
    return sum((Fr(x) - m) ** 2 for x in xs) / len(xs)


def windows(vals, size, step=1):
    n = len(vals)
    last = max(1, min(n, n - size + step))
    return [(s, vals[s - 1 : min(s + size - 1, n)]) for s in range(1, last + 1, step)]


def model(series, w, q):
    n = len(series[0])
    b = (n // 4) * q
    starts = [s for s, _ in windows(series[0], w)]
    mean_stat = {s: sum(Fr(sum(win), w) for _, win in [windows(ch, w)[s - 1] for ch in series]) / len(series) for s in starts}
    var_stat = {s: var([var(windows(ch, w)[s - 1][1]) for ch in series]) for s in starts}
    blocks = [ch[: min(b, n)] for ch in series]
    mean_base = sum(Fr(sum(blk), b) for blk in blocks) / len(series)
    var_base = var([var(blk) for blk in blocks])
    return mean_stat, mean_base, var_stat, var_base


def close(a, b):
    return abs(a - float(b)) <= 1e-9 * max(1.0, abs(float(b)))


@SETTINGS
@given(epochs())
def test_detectors_match_the_model(spark, case):
    series, w, q = case
    mean_stat, mean_base, var_stat, var_base = model(series, w, q)
    dual = {r.window_start: r for r in detect.dual_detector(frame(spark, series), DetectorParams(w, q)).collect()}
    fast = {r.window_start: r for r in detect.mean_detector(frame(spark, series), DetectorParams(w, q)).collect()}
    assert set(dual) == set(mean_stat) == set(fast)
    for s in mean_stat:
        assert close(dual[s].mean_stat, mean_stat[s]) and close(fast[s].stat, mean_stat[s])
        assert close(dual[s].mean_baseline, mean_base) and close(fast[s].baseline, mean_base)
        assert close(dual[s].variance_stat, var_stat[s])
        assert close(dual[s].variance_baseline, var_base)
        if mean_stat[s] != mean_base:
            assert dual[s].mean_flagged == (mean_stat[s] > mean_base) == fast[s].flagged
        if var_stat[s] != var_base:
            assert dual[s].variance_flagged == (var_stat[s] > var_base)


@SETTINGS
@given(epochs(), st.integers(1, 6))
def test_sliding_windows_match_the_model(spark, case, step):
    series, size, _ = case
    got = {}
    for r in stats.sliding_windows(frame(spark, series), size, step).collect():
        got.setdefault((r.channel, r.window_start), []).append((r.offset, r.value))
    expected = {
        (f"c{i}", s): [float(v) for v in win] for i, ch in enumerate(series) for s, win in windows(ch, size, step)
    }
    assert {k: [v for _, v in sorted(vals)] for k, vals in got.items()} == expected


@SETTINGS
@given(epochs(), st.integers(-1000, 1000))
def test_offset_leaves_variances_and_window_one_returns_values(spark, case, offset):
    series, w, q = case
    shifted = [[v + offset for v in ch] for ch in series]
    a = {(r.channel, r.window_start): r.moving_variance for r in stats.moving_stats(frame(spark, series), w).collect()}
    b = {(r.channel, r.window_start): r.moving_variance for r in stats.moving_stats(frame(spark, shifted), w).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) <= 1e-6 * max(1.0, abs(a[k])) for k in a)
    ones = {(r.channel, r.window_start): (r.moving_mean, r.moving_variance) for r in stats.moving_stats(frame(spark, series), 1).collect()}
    assert ones == {(f"c{i}", t + 1): (float(v), 0.0) for i, ch in enumerate(series) for t, v in enumerate(ch)}


@SETTINGS
@given(epochs())
def test_regions_expand_back_to_the_mask(spark, case):
    series, w, q = case
    det = detect.mean_detector(frame(spark, series), DetectorParams(w, q))
    flagged = {r.window_start for r in det.collect() if r.flagged}
    regions = detect.flagged_regions(det, w).collect()
    expanded = {s for r in regions for s in range(r.first_window, r.last_window + 1)}
    assert expanded == flagged
    n = len(series[0])
    covered = {r.time_step for r in detect.flagged_samples(det, w).collect() if r.covered}
    spans = {t for r in regions for t in range(r.first_window, r.end_step + 1)}
    assert covered == spans and all(r.end_step <= n for r in regions)
