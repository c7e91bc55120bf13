"""Recording text: parsing, validation and the unusual inputs a folder holds.

All recordings and word lists here are made up for the tests; N is 2 so
that whole epochs stay tiny.
"""

import pytest
from pyspark.sql import functions as F

from epochlens.operators.recordings import RecordingSet, accepted_epochs, by_epoch
from epochlens.sources.listing import subject_catalog

from tests.tables import FOLDER, make_inputs, recording

WORDS = "river\tnoun\r\nclimb\tverb\r\n"
S0 = recording(["a", "b"], [("river", [["2", "3"], ["2.5", "2"]]), ("climb", [["4", "6"], ["-1", "4"]])])


def rs_of(spark, files, words=WORDS, dirs=()):
    return RecordingSet.from_inputs(make_inputs(spark, files, words, dirs), samples_per_epoch=2)


def status_of(rs):
    return {r.recording: (r.status, list(r.problems)) for r in rs.validation_report().collect()}


def test_small_recording_gives_eight_samples(spark):
    rs = rs_of(spark, {f"{FOLDER}/S0_task.csv": S0})
    rows = sorted(
        (r.epoch_idx, r.word, r.stimulus_type, r.channel, r.time_step, r.value) for r in rs.samples.collect()
    )
    assert rows == [
        (0, "river", "noun", "a", 1, 2.0), (0, "river", "noun", "a", 2, 2.5),
        (0, "river", "noun", "b", 1, 3.0), (0, "river", "noun", "b", 2, 2.0),
        (1, "climb", "verb", "a", 1, 4.0), (1, "climb", "verb", "a", 2, -1.0),
        (1, "climb", "verb", "b", 1, 6.0), (1, "climb", "verb", "b", 2, 4.0),
    ]
    assert {r.subject for r in rs.samples.collect()} == {"S0"}
    assert status_of(rs) == {"S0_task.csv": ("ok", [])}


def test_crlf_trailing_tabs_and_no_final_newline_change_nothing(spark):
    dirty = S0.replace("\n", "\t\t\r\n")[:-2]
    clean = rs_of(spark, {f"{FOLDER}/S0_task.csv": S0}).samples.collect()
    other = rs_of(spark, {f"{FOLDER}/S0_task.csv": dirty}).samples.collect()
    assert sorted(map(tuple, clean)) == sorted(map(tuple, other))


@pytest.mark.parametrize(
    "text,problem",
    [
        ("\n".join(S0.split("\n")[:-2]) + "\n", "uneven"),
        (S0 + "\n", "uneven"),
        (S0.replace("climb", "Climb"), "unknown_word"),
        (S0.replace("2.5", "1,5"), "bad_value"),
        (S0.replace("2.5", "abc"), "bad_value"),
        (S0.replace("0\t0\t0\t2.5\t2", "0\t0\t0\t\t2"), "bad_value"),
        (S0.replace("0\t0\t0\t2.5\t2", "0\t0\t0\t2.5"), "field_count"),
        (S0.replace("m2\ta\tb", "m2\ta\ta"), "duplicate_channel"),
        ("", "empty"),
    ],
)
def test_defects_reject_the_recording(spark, text, problem):
    rs = rs_of(spark, {f"{FOLDER}/S0_task.csv": text, f"{FOLDER}/S1_task.csv": S0})
    report = status_of(rs)
    assert report["S0_task.csv"] == ("rejected", [problem])
    assert report["S1_task.csv"] == ("ok", [])
    assert {r.recording for r in rs.samples.select("recording").distinct().collect()} == {"S1_task.csv"}


def test_value_with_no_header_is_a_field_count_problem(spark):
    text = S0.replace("0\t0\t0\t2.5\t2", "0\t0\t0\t2.5\t2\t9")
    assert status_of(rs_of(spark, {f"{FOLDER}/S0_task.csv": text}))["S0_task.csv"] == ("rejected", ["field_count"])


def test_header_only_file_has_no_epochs(spark):
    rs = rs_of(spark, {f"{FOLDER}/S0_task.csv": "m0\tm1\tm2\ta\tb\n"})
    assert status_of(rs) == {"S0_task.csv": ("no_epochs", [])}
    assert rs.samples.count() == 0


def test_each_file_uses_its_own_header(spark):
    swapped = recording(["b", "a"], [("river", [["3", "2"], ["2", "2.5"]]), ("climb", [["6", "4"], ["4", "-1"]])])
    rs = rs_of(spark, {f"{FOLDER}/S0_task.csv": S0, f"{FOLDER}/S1_task.csv": swapped})
    by_rec = {}
    for r in rs.samples.collect():
        by_rec.setdefault(r.recording, set()).add((r.epoch_idx, r.channel, r.time_step, r.value))
    assert by_rec["S0_task.csv"] == by_rec["S1_task.csv"]
    named = rs.channel_name_join().collect()
    assert len(named) == 16


def test_repeated_lines_count_once(spark):
    inputs = make_inputs(spark, {f"{FOLDER}/S0_task.csv": S0}, WORDS)
    doubled = inputs.recording_lines.unionByName(inputs.recording_lines.where(F.col("line_no") < 4))
    rs = RecordingSet(inputs.file_listing, doubled, inputs.stimulus_lines, samples_per_epoch=2)
    assert status_of(rs) == {"S0_task.csv": ("ok", [])}
    assert rs.samples.count() == 8


def test_listing_rules(spark):
    files = {
        f"{FOLDER}/S0_a.csv": S0,
        f"{FOLDER}/S0_b.csv": S0,
        f"{FOLDER}/plain.csv": S0,
        f"{FOLDER}/x.CSV": S0,
        f"{FOLDER}/archive/S9_old.csv": S0,
    }
    rs = rs_of(spark, files, dirs=(f"{FOLDER}/archive", f"{FOLDER}/folder.csv"))
    assert sorted(r.recording for r in rs.recordings.collect()) == ["S0_a.csv", "S0_b.csv", "plain.csv"]
    catalog = {r.subject: (r.recording, r.n_recordings) for r in subject_catalog(rs.recordings).collect()}
    assert catalog == {"S0": ("S0_b.csv", 2), "plain.csv": ("plain.csv", 1)}
    assert rs.samples.select("recording").distinct().count() == 3


def test_word_list_rules(spark):
    words = "river\tnoun\nclimb\tverb\nriver\tverb\t\nStone\tnoun\nstone\tnoun\tnote\nlamp \tnoun\n"
    rs = rs_of(spark, {f"{FOLDER}/S0_task.csv": S0}, words)
    got = {r.word: r.stimulus_type for r in rs.dictionary.collect()}
    assert got == {"river": "verb", "climb": "verb", "Stone": "noun", "stone": "noun", "lamp ": "noun"}
    with pytest.raises(Exception):
        rs_of(spark, {f"{FOLDER}/S0_task.csv": S0}, "river\tnoun\nclimb\n").dictionary.collect()


def test_repeated_word_and_first_epoch(spark):
    text = recording(["a", "b"], [("river", [["1", "2"], ["3", "4"]]), ("climb", [["1", "1"], ["1", "1"]]), ("river", [["9", "9"], ["9", "9"]])])
    rs = rs_of(spark, {f"{FOLDER}/S0_task.csv": text})
    epochs = accepted_epochs(rs)
    assert sorted((r.epoch_idx, r.word) for r in epochs.collect()) == [(0, "river"), (1, "climb"), (2, "river")]
    from epochlens.operators import selection

    repeats = selection.repeated_word_epochs(epochs).collect()
    assert [(r.epoch_idx, r.first_epoch_idx, r.occurrence) for r in repeats] == [(2, 0, 2)]
    catalog = subject_catalog(rs.recordings)
    first = {r.word: (r.epoch_idx, r.n_epochs) for r in selection.first_epoch_per_word(catalog, epochs).collect()}
    assert first == {"river": (0, 2), "climb": (1, 1)}
    series = selection.epoch_series(rs.samples, catalog, epochs, "S0", "river").collect()
    assert sorted(r.value for r in series) == [1.0, 2.0, 3.0, 4.0]
    assert selection.epoch_series(rs.samples, catalog, epochs, "S0", "stone").count() == 0


def test_unknown_words_and_layouts(spark):
    text = S0.replace("climb", "climb ")
    rs = rs_of(spark, {f"{FOLDER}/S0_task.csv": text, f"{FOLDER}/S1_task.csv": S0})
    unknown = [(r.recording, r.epoch_idx, r.word) for r in rs.unknown_words().collect()]
    assert unknown == [("S0_task.csv", 1, "climb ")]
    layouts = rs.channel_layouts().collect()
    assert [(r.layout, r.n_channels, r.n_recordings, r.first_recording) for r in layouts] == [("a,b", 2, 2, "S0_task.csv")]


def test_delimiter_is_a_pattern_for_recordings_only(spark):
    mixed = "\n".join(line.replace("\t", ";") if i % 2 else line for i, line in enumerate(S0.split("\n")))
    inputs = make_inputs(spark, {f"{FOLDER}/S0_task.csv": mixed}, WORDS)
    got = RecordingSet.from_inputs(inputs, samples_per_epoch=2, delimiter="[\t;]").samples.collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, rs_of(spark, {f"{FOLDER}/S0_task.csv": S0}).samples.collect()))


def test_duplicate_recordings_name_the_first(spark):
    files = {f"{FOLDER}/{name}.csv": text for name, text in [
        ("b", S0), ("a", S0.replace("\n", "\r\n")), ("c", S0[:-1]), ("other", S0.replace("2.5", "2.6")), ("head", "m\n"), ("head2", "m\n"), ("none", ""),
    ]}
    n = S0.count("\n")
    assert sorted(map(tuple, rs_of(spark, files).duplicate_recordings().collect())) == [("b.csv", "a.csv", n), ("c.csv", "a.csv", n)]


def test_epochs_of_a_larger_folder_take_more_tasks(spark):
    rows = spark.range(100).selectExpr("'r.csv' recording", "id epoch_idx")
    for sizes, tasks in (([20, 30], 50), ([200, 300], 500)):
        files = spark.createDataFrame([(size,) for size in sizes], "size_bytes long")
        spread = by_epoch(rows, files, text_per_task=1)
        assert spread.rdd.getNumPartitions() == tasks and spread.count() == 100


def test_a_task_takes_at_most_four_megabytes_of_text(spark):
    rows = spark.range(100).selectExpr("'r.csv' recording", "id epoch_idx")
    megabytes = 400
    files = spark.createDataFrame([(megabytes << 20,)], "size_bytes long")
    assert by_epoch(rows, files).rdd.getNumPartitions() >= megabytes / 4


def test_validation_alone_shuffles_no_text_and_agrees(spark):
    # Made-up defects: a bad number, a missing field, an unlisted word and a cut file.
    texts = [S0, S0.replace("2.5", "x"), S0.replace("\t2.5", ""), S0.replace("river", "lake"), S0[: S0.rindex("\n", 0, -1)], ""]
    inputs = make_inputs(spark, {f"{FOLDER}/S{i}_task.csv": text for i, text in enumerate(texts)}, WORDS)
    inputs.recording_lines = inputs.recording_lines.union(inputs.recording_lines)
    rs = RecordingSet.from_inputs(inputs, samples_per_epoch=2)
    alone = rs.status_alone()
    assert sorted(alone.collect()) == sorted(rs.status.collect())
    assert len({tuple(r.problems) for r in alone.collect()}) > 3
    exchanges = [x for x in alone._jdf.queryExecution().optimizedPlan().toString().split("\n") if "RepartitionByExpression" in x]
    assert not exchanges
