"""Spark jobs against independently written DuckDB statements."""

import pytest

from epochlens.plans import feed_jobs, jobs, duckdb_sql as ref

from tests.compare import assert_same, near_tie

FEED_CASES = [
    ("feed_sample_store", ref.FEED_SAMPLE_STORE_SQL, ["session", "epoch_idx", "channel", "time_step"]),
    ("time_step_numbering", ref.TIME_STEP_NUMBERING_SQL, ["session", "epoch_idx", "channel", "time_step"]),
    ("ragged_epochs", ref.RAGGED_EPOCHS_SQL, ["session", "epoch_idx"]),
    ("stream_resent_samples", ref.STREAM_RESENT_SAMPLES_SQL, ["session", "epoch_idx", "channel", "time_step"]),
    ("stream_late_samples", ref.STREAM_LATE_SAMPLES_SQL, ["session", "epoch_idx", "channel", "time_step", "arrival_ts"]),
    ("stream_incomplete_epochs", ref.STREAM_INCOMPLETE_EPOCHS_SQL, ["session", "epoch_idx"]),
    ("stream_epoch_detection", ref.STREAM_EPOCH_DETECTION_SQL, ["session", "epoch_idx", "window_start"]),
    ("stream_variance_detection", ref.STREAM_VARIANCE_DETECTION_SQL, ["session", "epoch_idx", "window_start"]),
    ("stream_flagged_regions", ref.STREAM_FLAGGED_REGIONS_SQL, ["session", "epoch_idx", "first_window"]),
    ("stream_subject_word_counts", ref.STREAM_SUBJECT_WORD_COUNTS_SQL, ["subject", "word"]),
]


@pytest.mark.parametrize("name,sql,key", FEED_CASES, ids=[c[0] for c in FEED_CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_feed_job_matches_sql(spark, request, folder, name, sql, key):
    path = request.getfixturevalue(folder)
    df = getattr(feed_jobs, name)(spark, path)
    assert_same(df, path, sql, key, near_tie)
