"""Contrasts and spectra of responses against plain numpy over small made-up samples."""

import math
from collections import defaultdict

import numpy as np
import pytest

from epochlens.operators import responses

SCHEMA = "recording string, subject string, epoch_idx bigint, word string, stimulus_type string, channel string, time_step bigint, value double"


@pytest.fixture(scope="module")
def epochs():
    """Invented epochs: {(recording, subject, epoch, class, channel): values}, some with unusable values."""
    rng = np.random.default_rng(5)
    found = {}
    for s in range(5):
        for e in range(4):
            for channel in ("A", "B"):
                found[f"r{s}", f"s{s}", e, ("noun", "verb")[e % 2], channel] = rng.normal(4000, 9, 8) + (e % 2) * np.arange(8) * 6
    found["r0", "s0", 0, "noun", "A"][2] = math.nan
    found["r1", "s1", 1, "verb", "B"][0] = math.inf
    found["r9", "s9", 0, "noun", "C"] = np.arange(8.0)
    return found


@pytest.fixture(scope="module")
def samples(spark, epochs):
    rows = [(r, s, e, "w", k, c, t + 1, float(v)) for (r, s, e, k, c), values in epochs.items() for t, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def test_student_p_has_its_known_values():
    assert responses.student_p(1.0, 1) == pytest.approx(0.5, rel=1e-12)
    assert responses.student_p(-2.0, 2) == pytest.approx(1 - 2 / math.sqrt(6), rel=1e-12)
    assert responses.student_p(12.0, 2) == pytest.approx(1 - 12 / math.sqrt(146), rel=1e-9)
    assert responses.student_p(1.959963984540054, 10**7) == pytest.approx(0.05, rel=1e-5)
    assert responses.student_p(0.0, 4) == 1.0


def test_contrast_equals_numpy(samples, epochs):
    means = defaultdict(list)
    for (_, subject, _, kind, channel), values in epochs.items():
        if np.isfinite(values).all():
            means[channel, subject, kind].append(values - values.mean())
    got = {(r.channel, r.time_step): r for r in responses.class_response_contrast(samples).collect()}
    expected = {}
    for channel in ("A", "B"):
        subjects = [s for s in {k[1] for k in means} if (channel, s, "noun") in means and (channel, s, "verb") in means]
        d = np.array([np.mean(means[channel, s, "noun"], axis=0) - np.mean(means[channel, s, "verb"], axis=0) for s in subjects])
        for t in range(8):
            error = d[:, t].std(ddof=1) / math.sqrt(len(d))
            expected[channel, t + 1] = len(d), d[:, t].mean(), d[:, t].mean() / error
    assert got.keys() == expected.keys()
    p = sorted(r.p for r in got.values())
    for key, (n, mean, t) in expected.items():
        row = got[key]
        assert (row.n_subjects, row.mean_difference, row.t) == (n, pytest.approx(mean), pytest.approx(t))
        assert row.p == pytest.approx(responses.student_p(t, n - 1))
        assert row.p_adjusted == pytest.approx(min(len(p) * q / sum(x <= q for x in p) for q in p if q >= row.p))


def test_one_subject_or_equal_differences_have_no_p(spark, samples):
    rows = responses.class_response_contrast(samples.where("subject = 's2'")).collect()
    assert len(rows) == 16 and all(r.n_subjects == 1 and r.t is r.p is r.p_adjusted is None for r in rows)
    assert responses.class_response_contrast(samples.limit(0)).collect() == []


def test_powers_follow_the_definition_and_add_up_to_the_variance(samples, epochs):
    n, powers = 8, defaultdict(list)
    for (_, subject, _, kind, channel), x in epochs.items():
        if np.isfinite(x).all():
            for k in range(1, 5):
                wave = np.exp(-2j * np.pi * k * np.arange(1, n + 1) / n)
                powers[subject, kind, channel, k].append((1 if k == 4 else 2) * abs((x * wave).sum()) ** 2 / n**2)
    got = {(r.subject, r.stimulus_type, r.channel, r.cycles): (r.mean_power, r.n_epochs) for r in responses.response_spectrum(samples).collect()}
    assert got == {k: (pytest.approx(np.mean(v), abs=1e-8), len(v)) for k, v in powers.items()}
    total = sum(v[0] for k, v in got.items() if k[0] == "s9")
    assert total == pytest.approx(np.arange(8.0).var())
