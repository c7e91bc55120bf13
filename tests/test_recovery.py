"""Recovery of intact epochs from rejected recordings, against a plain scan of their lines."""

import random

from epochlens.operators.recordings import RecordingSet
from epochlens.operators.recovery import intact_epochs
from tests.tables import FOLDER, make_inputs

N = 3
SAMPLE, MARKER, UNKNOWN, BROKEN = "0\t0\t0\t{}\t2.5", "m\tstone", "m\tnothing", "0\t0\t0\t{}\tx"


def scan(lines):
    """Marker lines of intact epochs in a list of line texts; None is a missing line."""
    sample = lambda i: i < len(lines) and lines[i] is not None and lines[i].startswith("0") and not lines[i].endswith("x")
    return [i for i in range(1, len(lines)) if lines[i] == MARKER and all(sample(i + k) for k in range(1, N + 1)) and not sample(i + N + 1)]


def test_intact_epochs_equal_a_plain_scan(spark):
    # Made-up recordings with broken, missing and surplus lines.
    rng = random.Random(3)
    files = {"bad_names.csv": ["a\tb\tc\tA\tA", MARKER, *[SAMPLE.format(1)] * N, UNKNOWN]}
    for f in range(12):
        lines = ["a\tb\tc\tA\tB"]
        for _ in range(12):
            lines.append(rng.choice([MARKER, MARKER, MARKER, UNKNOWN]))
            lines += [SAMPLE.format(len(lines) + k) for k in range(rng.choice([N, N, N, N - 1, N + 1]))]
            if rng.random() < 0.2:
                lines[-1] = rng.choice([BROKEN.format(1), "", None])
        files[f"s{f}_x.csv"] = [*lines, UNKNOWN]
    inputs = make_inputs(spark, {f"{FOLDER}/{k}": "\n".join("GONE" if x is None else x for x in v) + "\n" for k, v in files.items()}, "stone\tnoun\n")
    inputs.recording_lines = inputs.recording_lines.where("line <> 'GONE'")
    rows = intact_epochs(RecordingSet.from_inputs(inputs, samples_per_epoch=N)).collect()
    got = sorted((r.recording, r.marker_line, r.time_step, r.channel, r.value) for r in rows)
    expected = sorted(
        (name, m, t, channel, float(lines[m + t].split("\t")[field]))
        for name, lines in files.items() if name != "bad_names.csv"
        for m in scan(lines) for t in range(1, N + 1) for channel, field in (("A", 3), ("B", 4))
    )
    assert got == expected and len(expected) > 100
    assert {(r.word, r.stimulus_type) for r in rows} == {("stone", "noun")} and all(r.recording.startswith(r.subject + "_") for r in rows)
