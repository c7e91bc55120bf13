"""Independent SQL statements of what several jobs return, for DuckDB.

They run over views named like the service tables and serve as a second,
separately written statement of the rules, used by the test suite to check
the Spark jobs. They are plain SQL over the same inputs; nothing in the
library executes them.
"""

from __future__ import annotations

# Recordings, deduplicated lines, the word list, per-recording status and the
# accepted samples, with N = 512 samples per epoch and channel fields 3 to 16.
INGEST_CTES = r"""
recs AS (
  SELECT file_name AS recording, path, split_part(file_name, '_', 1) AS subject
  FROM file_listing
  WHERE folder = '/lab/signals/incoming' AND NOT is_dir AND suffix(file_name, '.csv')
),
lines AS (
  SELECT DISTINCT r.recording, l.line_no, regexp_replace(l.line, '\r$', '') AS line
  FROM recording_lines l JOIN recs r ON r.path = l.path
),
parsed AS (
  SELECT recording, line_no,
         CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS fields,
         CASE WHEN line_no >= 1 THEN (line_no - 1) // 513 END AS epoch_idx,
         CASE WHEN line_no >= 1 THEN (line_no - 1) % 513 END AS pos
  FROM lines
),
cells AS (
  SELECT *, list_slice(fields, 4, 17) AS chan FROM parsed
),
word_lines AS (
  SELECT line_no,
         CASE WHEN regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', ''), chr(9)) END AS fields
  FROM stimulus_lines
),
dictionary AS (
  SELECT fields[1] AS word, arg_max(fields[2], line_no) AS stimulus_type
  FROM word_lines GROUP BY fields[1]
),
markers AS (
  SELECT c.recording, c.epoch_idx, c.fields[2] AS word, d.stimulus_type
  FROM cells c LEFT JOIN dictionary d ON d.word = c.fields[2]
  WHERE c.pos = 0
),
facts AS (
  SELECT c.recording,
         count(*) AS n_lines,
         any_value(c.chan) FILTER (WHERE c.line_no = 0) AS header,
         min(len(c.chan)) FILTER (WHERE c.pos >= 1) AS min_fields,
         max(len(c.chan)) FILTER (WHERE c.pos >= 1) AS max_fields,
         coalesce(bool_or(len(list_filter(c.chan, lambda x: try_cast(x AS DOUBLE) IS NULL)) > 0)
                  FILTER (WHERE c.pos >= 1), false) AS any_bad
  FROM cells c GROUP BY c.recording
),
unknown AS (
  SELECT recording, bool_or(stimulus_type IS NULL) AS any_unknown FROM markers GROUP BY recording
),
status AS (
  SELECT r.recording, r.subject, coalesce(f.n_lines, 0) AS n_lines, f.header,
         CASE WHEN coalesce(f.n_lines, 0) = 0 THEN ['empty']
              WHEN (f.n_lines - 1) % 513 <> 0 THEN ['uneven']
              ELSE list_filter([
                     CASE WHEN f.any_bad THEN 'bad_value' END,
                     CASE WHEN len(list_distinct(f.header)) < len(f.header) THEN 'duplicate_channel' END,
                     CASE WHEN f.min_fields <> len(f.header) OR f.max_fields <> len(f.header) THEN 'field_count' END,
                     CASE WHEN coalesce(u.any_unknown, false) THEN 'unknown_word' END
                   ], lambda x: x IS NOT NULL) END AS problems
  FROM recs r LEFT JOIN facts f ON f.recording = r.recording
              LEFT JOIN unknown u ON u.recording = r.recording
),
report AS (
  SELECT recording, subject, problems, n_lines,
         CASE WHEN n_lines > 0 AND (n_lines - 1) % 513 = 0 THEN (n_lines - 1) // 513 END AS n_epochs,
         CASE WHEN n_lines > 0 THEN len(header) END AS n_channels, header
  FROM status
),
accepted AS (
  SELECT * FROM report WHERE len(problems) = 0 AND n_epochs > 0
),
samples AS (
  SELECT recording, subject, epoch_idx, word, stimulus_type, header[i] AS channel, time_step,
         try_cast(chan[i] AS DOUBLE) AS value
  FROM (
    SELECT c.recording, a.subject, c.epoch_idx, m.word, m.stimulus_type, a.header, c.chan,
           c.pos AS time_step, unnest(range(1, len(a.header) + 1)) AS i
    FROM cells c JOIN accepted a ON a.recording = c.recording
                 JOIN markers m ON m.recording = c.recording AND m.epoch_idx = c.epoch_idx
    WHERE c.pos >= 1
  )
)
"""

RECORDING_VALIDATION_REPORT_SQL = f"""
WITH {INGEST_CTES}
SELECT recording, subject,
       CASE WHEN len(problems) > 0 THEN 'rejected' WHEN n_epochs = 0 THEN 'no_epochs' ELSE 'ok' END AS status,
       problems, CAST(n_lines AS BIGINT) AS n_lines, CAST(n_epochs AS BIGINT) AS n_epochs,
       CAST(n_channels AS BIGINT) AS n_channels
FROM report
"""

SAMPLES_SQL = f"""
WITH {INGEST_CTES}
SELECT recording, subject, CAST(epoch_idx AS BIGINT) AS epoch_idx, word, stimulus_type, channel,
       CAST(time_step AS BIGINT) AS time_step, value
FROM samples
"""

# Per channel and window of 10 forward samples, plus the first block (B = floor(n/4) * 4).
_CHANNEL_WINDOWS = """
chan_win AS (
  SELECT recording, epoch_idx, channel, time_step,
         count(*) OVER (PARTITION BY recording, epoch_idx, channel) AS n,
         sum(value) OVER (PARTITION BY recording, epoch_idx, channel ORDER BY time_step
                          ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS wsum,
         var_pop(value) OVER (PARTITION BY recording, epoch_idx, channel ORDER BY time_step
                              ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS wvar
  FROM samples
),
chan_block AS (
  SELECT s.recording, s.epoch_idx, s.channel, max(w.n) AS n, (max(w.n) // 4) * 4 AS b,
         sum(s.value) FILTER (WHERE s.time_step <= (w.n // 4) * 4) AS bsum,
         var_pop(s.value) FILTER (WHERE s.time_step <= (w.n // 4) * 4) AS bvar
  FROM samples s JOIN chan_win w USING (recording, epoch_idx, channel, time_step)
  GROUP BY s.recording, s.epoch_idx, s.channel
),
per_window AS (
  SELECT w.recording, w.epoch_idx, w.time_step AS window_start,
         avg(w.wsum / 10.0) AS mean_stat, avg(b.bsum / b.b) AS mean_baseline,
         var_pop(w.wvar) AS var_stat, var_pop(b.bvar) AS var_baseline
  FROM chan_win w JOIN chan_block b USING (recording, epoch_idx, channel)
  WHERE b.n >= 4 AND w.time_step <= greatest(w.n - 9, 1)
  GROUP BY w.recording, w.epoch_idx, w.time_step
)
"""

MEAN_DETECTOR_SQL = f"""
WITH {INGEST_CTES}, {_CHANNEL_WINDOWS}
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, CAST(window_start AS BIGINT) AS window_start,
       mean_stat AS stat, mean_baseline AS baseline,
       coalesce(NOT isnan(mean_stat) AND NOT isnan(mean_baseline) AND mean_stat > mean_baseline, false) AS flagged
FROM per_window
"""

VARIANCE_DETECTOR_SQL = f"""
WITH {INGEST_CTES}, {_CHANNEL_WINDOWS}
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, CAST(window_start AS BIGINT) AS window_start,
       var_stat AS stat, var_baseline AS baseline,
       coalesce(NOT isnan(var_stat) AND NOT isnan(var_baseline) AND var_stat > var_baseline, false) AS flagged
FROM per_window
"""

BLOCK_MEAN_SQL = f"""
WITH {INGEST_CTES},
sized AS (
  SELECT *, (count(*) OVER (PARTITION BY recording, epoch_idx, channel) // 4) * 4 AS b FROM samples
)
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, channel, CAST((time_step - 1) // b AS BIGINT) AS block_idx,
       count(*) AS n_values, sum(value) / any_value(b) AS block_mean
FROM sized WHERE b >= 1
GROUP BY recording, epoch_idx, channel, (time_step - 1) // b
"""

POPULATION_VARIANCE_SQL = f"""
WITH {INGEST_CTES}
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, channel, count(*) AS n_values, var_pop(value) AS variance
FROM samples GROUP BY recording, epoch_idx, channel
"""

FIRST_EPOCH_PER_WORD_SQL = f"""
WITH {INGEST_CTES},
catalog AS (SELECT subject, max(recording) AS recording FROM recs GROUP BY subject),
epochs AS (SELECT DISTINCT recording, epoch_idx, word FROM samples)
SELECT c.subject, c.recording, e.word, CAST(min(e.epoch_idx) AS BIGINT) AS epoch_idx, count(*) AS n_epochs
FROM catalog c JOIN epochs e ON e.recording = c.recording
GROUP BY c.subject, c.recording, e.word
"""

EPOCH_SUMMARY_SQL = f"""
WITH {INGEST_CTES}
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, word, stimulus_type,
       array_to_string(list_sort(list_distinct(list(channel))), ' ') AS channels,
       count(DISTINCT channel) AS n_channels, CAST(max(time_step) AS BIGINT) AS n_steps
FROM samples GROUP BY recording, epoch_idx, word, stimulus_type
"""

DICTIONARY_SCAN_SQL = f"""
WITH {INGEST_CTES}
SELECT word, stimulus_type FROM dictionary
"""

UNKNOWN_WORDS_SQL = f"""
WITH {INGEST_CTES}
SELECT m.recording, CAST(m.epoch_idx AS BIGINT) AS epoch_idx, m.word
FROM markers m JOIN report r ON r.recording = m.recording
WHERE r.n_epochs IS NOT NULL AND m.stimulus_type IS NULL
"""

SUBJECT_CATALOG_SQL = f"""
WITH {INGEST_CTES}
SELECT subject, max(recording) AS recording, count(*) AS n_recordings FROM recs GROUP BY subject
"""

DICTIONARY_CONFLICTS_SQL = f"""
WITH {INGEST_CTES},
listed AS (SELECT line_no, fields[1] AS word, fields[2] AS stimulus_type FROM word_lines)
SELECT word, count(*) AS n_lines, list(stimulus_type ORDER BY line_no) AS types,
       arg_max(stimulus_type, line_no) AS final_type, count(DISTINCT stimulus_type) > 1 AS conflicting
FROM listed GROUP BY word HAVING count(*) >= 2
"""

CHANNEL_LAYOUTS_SQL = f"""
WITH {INGEST_CTES}
SELECT array_to_string(chan, ',') AS layout, CAST(any_value(len(chan)) AS BIGINT) AS n_channels,
       count(*) AS n_recordings, min(recording) AS first_recording
FROM cells WHERE line_no = 0 GROUP BY array_to_string(chan, ',')
"""

BAD_SAMPLE_LINES_SQL = f"""
WITH {INGEST_CTES}
SELECT c.recording, CAST(c.line_no AS BIGINT) AS line_no, CAST(c.epoch_idx AS BIGINT) AS epoch_idx,
       CASE WHEN len(c.chan) <> r.n_channels THEN 'field_count' ELSE 'bad_value' END AS problem,
       CASE WHEN len(c.chan) <> r.n_channels THEN NULL
            ELSE list_filter(c.chan, lambda x: try_cast(x AS DOUBLE) IS NULL)[1] END AS bad_field
FROM cells c JOIN report r ON r.recording = c.recording
WHERE r.n_epochs IS NOT NULL AND c.pos >= 1
  AND (len(c.chan) <> r.n_channels OR len(list_filter(c.chan, lambda x: try_cast(x AS DOUBLE) IS NULL)) > 0)
"""

MOVING_VARIANCE_SQL = f"""
WITH {INGEST_CTES}, {_CHANNEL_WINDOWS}
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, channel, CAST(time_step AS BIGINT) AS window_start,
       CAST(least(10, n - time_step + 1) AS BIGINT) AS n_values, wvar AS moving_variance
FROM chan_win WHERE time_step <= greatest(n - 9, 1)
"""

EPOCH_BASELINES_SQL = f"""
WITH {INGEST_CTES}, {_CHANNEL_WINDOWS}
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, CAST(max(n) AS BIGINT) AS n_steps,
       CAST(max(b) AS BIGINT) AS block_len, avg(bsum / b) AS mean_baseline, var_pop(bvar) AS variance_baseline
FROM chan_block WHERE n >= 4 GROUP BY recording, epoch_idx
"""

FLAGGED_REGIONS_SQL = f"""
WITH {INGEST_CTES}, {_CHANNEL_WINDOWS},
flags AS (
  SELECT recording, epoch_idx, window_start,
         window_start - row_number() OVER (PARTITION BY recording, epoch_idx ORDER BY window_start) AS run
  FROM per_window
  WHERE NOT isnan(mean_stat) AND NOT isnan(mean_baseline) AND mean_stat > mean_baseline
)
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, CAST(min(window_start) AS BIGINT) AS first_window,
       CAST(max(window_start) AS BIGINT) AS last_window, CAST(max(window_start) - min(window_start) + 1 AS BIGINT) AS n_windows,
       CAST(least(max(window_start) + 9, 512) AS BIGINT) AS end_step
FROM flags GROUP BY recording, epoch_idx, run
"""

# The live feed: per sample, the earliest arrival among rows with a value,
# then the greatest value (NaN above every number).
FEED_CTES = """
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY session, epoch_idx, channel, time_step
           ORDER BY arrival_ts, CASE WHEN isnan(value) THEN 1 ELSE 0 END DESC, value DESC) AS rn
  FROM sample_feed WHERE value IS NOT NULL
),
store AS (
  SELECT session, subject, epoch_idx, word, channel, time_step, value, epoch_ts, arrival_ts FROM ranked WHERE rn = 1
)
"""

FEED_SAMPLE_STORE_SQL = f"""
WITH {FEED_CTES}
SELECT * FROM store
"""

TIME_STEP_NUMBERING_SQL = f"""
WITH {FEED_CTES}
SELECT session, epoch_idx, channel, time_step,
       row_number() OVER (PARTITION BY session, epoch_idx, channel ORDER BY time_step) AS position
FROM store
"""

RAGGED_EPOCHS_SQL = f"""
WITH {FEED_CTES},
lens AS (SELECT session, epoch_idx, channel, count(*) AS len FROM store GROUP BY ALL)
SELECT session, epoch_idx, count(*) AS n_channels, min(len) AS min_len, max(len) AS max_len
FROM lens GROUP BY session, epoch_idx HAVING min(len) <> max(len)
"""

STREAM_RESENT_SAMPLES_SQL = """
SELECT session, epoch_idx, channel, time_step, count(*) AS n_rows,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
       (count(value) = 0 OR (count(value) = count(*) AND count(DISTINCT value) = 1)) AS values_agree
FROM sample_feed GROUP BY session, epoch_idx, channel, time_step HAVING count(*) >= 2
"""

STREAM_LATE_SAMPLES_SQL = """
SELECT DISTINCT session, epoch_idx, channel, time_step, arrival_ts,
       (epoch_us(arrival_ts) - epoch_us(epoch_ts)) / 1e6 - 300.0 AS late_seconds
FROM sample_feed
WHERE value IS NOT NULL AND arrival_ts > epoch_ts + INTERVAL 5 MINUTE
"""

_FEED_EPOCHS = f"""
{INGEST_CTES},
counted AS (
  SELECT *, row_number() OVER (
           PARTITION BY session, epoch_idx, channel, time_step
           ORDER BY arrival_ts, CASE WHEN isnan(value) THEN 1 ELSE 0 END DESC, value DESC) AS rn
  FROM sample_feed WHERE value IS NOT NULL AND arrival_ts <= epoch_ts + INTERVAL 5 MINUTE
),
best AS (SELECT * FROM counted WHERE rn = 1 AND time_step BETWEEN 1 AND 512),
feed_epochs AS (
  SELECT f.session, any_value(f.subject) AS subject, f.epoch_idx, any_value(f.word) AS word,
         count(DISTINCT f.channel) AS n_channels
  FROM sample_feed f GROUP BY f.session, f.epoch_idx
),
judged AS (
  SELECT e.*, d.stimulus_type, e.n_channels * 512 AS n_expected,
         (SELECT count(*) FROM best b WHERE b.session = e.session AND b.epoch_idx = e.epoch_idx) AS n_counted
  FROM feed_epochs e LEFT JOIN dictionary d ON d.word = e.word
)
"""

STREAM_INCOMPLETE_EPOCHS_SQL = f"""
WITH {_FEED_EPOCHS}
SELECT session, subject, CAST(epoch_idx AS BIGINT) AS epoch_idx, word,
       CASE WHEN stimulus_type IS NULL THEN 'unknown_word' ELSE 'missing_samples' END AS reason,
       CAST(n_channels AS BIGINT) AS n_channels, CAST(n_expected AS BIGINT) AS n_expected, CAST(n_counted AS BIGINT) AS n_counted
FROM judged WHERE stimulus_type IS NULL OR n_counted <> n_expected
"""

STREAM_EPOCH_DETECTION_SQL = f"""
WITH {_FEED_EPOCHS},
complete AS (SELECT * FROM judged WHERE stimulus_type IS NOT NULL AND n_counted = n_expected),
s AS (
  SELECT b.session, b.epoch_idx, b.channel, b.time_step, b.value
  FROM best b JOIN complete c ON c.session = b.session AND c.epoch_idx = b.epoch_idx
),
w AS (
  SELECT session, epoch_idx, channel, time_step,
         sum(value) OVER (PARTITION BY session, epoch_idx, channel ORDER BY time_step
                          ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS wsum
  FROM s
),
blk AS (SELECT session, epoch_idx, channel, sum(value) / 512.0 AS bmean FROM s GROUP BY ALL),
pw AS (
  SELECT w.session, w.epoch_idx, w.time_step AS window_start, avg(w.wsum / 10.0) AS stat, avg(b.bmean) AS baseline
  FROM w JOIN blk b USING (session, epoch_idx, channel)
  WHERE w.time_step <= 503 GROUP BY ALL
)
SELECT pw.session, c.subject, CAST(pw.epoch_idx AS BIGINT) AS epoch_idx, c.word, c.stimulus_type,
       CAST(pw.window_start AS BIGINT) AS window_start, pw.stat, pw.baseline,
       coalesce(NOT isnan(pw.stat) AND NOT isnan(pw.baseline) AND pw.stat > pw.baseline, false) AS flagged
FROM pw JOIN complete c ON c.session = pw.session AND c.epoch_idx = pw.epoch_idx
"""

# Analysis requests: defaults, the catalog recording, its first epoch of the
# word, the named channels it has, and the first failing check.
_REQUEST_CTES = f"""
{INGEST_CTES},
req AS (
  SELECT DISTINCT ON (request_id) request_id, subject, word, coalesce(mode, 'mean') AS mode,
         coalesce(window_size, 10) AS w, coalesce(quarters, 4) AS q, channels
  FROM analysis_requests
),
catalog AS (SELECT subject, max(recording) AS recording FROM recs GROUP BY subject),
cat_status AS (
  SELECT c.subject, c.recording, r.header, len(r.problems) = 0 AS accepted
  FROM catalog c JOIN report r ON r.recording = c.recording
),
first_ep AS (
  SELECT recording, word, min(epoch_idx) AS epoch_idx
  FROM (SELECT DISTINCT recording, epoch_idx, word FROM samples) GROUP BY recording, word
),
resolved AS (
  SELECT q.*, cs.recording, cs.accepted, f.epoch_idx,
         CASE WHEN q.channels IS NULL THEN cs.header
              ELSE list_filter(cs.header, lambda h: list_contains(q.channels, h)) END AS chosen
  FROM req q LEFT JOIN cat_status cs ON cs.subject = q.subject
             LEFT JOIN first_ep f ON f.recording = cs.recording AND f.word = q.word
),
judged AS (
  SELECT *, CASE WHEN mode NOT IN ('mean', 'variance') THEN 'bad_mode'
                 WHEN w < 1 THEN 'bad_window_size'
                 WHEN q < 1 THEN 'bad_quarters'
                 WHEN recording IS NULL THEN 'unknown_subject'
                 WHEN NOT accepted THEN 'rejected_recording'
                 WHEN epoch_idx IS NULL THEN 'word_not_found'
                 WHEN len(chosen) = 0 THEN 'no_channels' END AS reason
  FROM resolved
)
"""

REQUEST_VALIDATION_SQL = f"""
WITH {_REQUEST_CTES}
SELECT request_id, reason FROM judged WHERE reason IS NOT NULL
"""

DETECT_SELECTION_SQL = f"""
WITH {_REQUEST_CTES},
sel AS (
  SELECT j.request_id, j.recording, j.epoch_idx, j.mode, j.w, j.q, s.channel, s.time_step, s.value
  FROM judged j JOIN samples s ON s.recording = j.recording AND s.epoch_idx = j.epoch_idx
  WHERE j.reason IS NULL AND list_contains(j.chosen, s.channel)
),
win AS (
  SELECT *, count(*) OVER (PARTITION BY request_id, channel) AS n,
         sum(value) OVER (PARTITION BY request_id, channel ORDER BY time_step
                          ROWS BETWEEN CURRENT ROW AND w - 1 FOLLOWING) AS wsum,
         var_pop(value) OVER (PARTITION BY request_id, channel ORDER BY time_step
                              ROWS BETWEEN CURRENT ROW AND w - 1 FOLLOWING) AS wvar
  FROM sel
),
blk AS (
  SELECT request_id, channel, (any_value(n) // 4) * any_value(q) AS b,
         sum(value) FILTER (WHERE time_step <= (n // 4) * q) AS bsum,
         var_pop(value) FILTER (WHERE time_step <= (n // 4) * q) AS bvar
  FROM win GROUP BY request_id, channel
),
pw AS (
  SELECT w.request_id, any_value(w.recording) AS recording, any_value(w.epoch_idx) AS epoch_idx,
         any_value(w.mode) AS mode, w.time_step AS window_start,
         CASE WHEN any_value(w.mode) = 'mean' THEN avg(w.wsum / w.w) ELSE var_pop(w.wvar) END AS stat,
         CASE WHEN any_value(w.mode) = 'mean' THEN avg(b.bsum / b.b) ELSE var_pop(b.bvar) END AS baseline
  FROM win w JOIN blk b ON b.request_id = w.request_id AND b.channel = w.channel
  WHERE b.b >= 1 AND w.time_step <= greatest(w.n - w.w + 1, 1)
  GROUP BY w.request_id, w.time_step
)
SELECT request_id, recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, mode, CAST(window_start AS BIGINT) AS window_start,
       stat, baseline, coalesce(NOT isnan(stat) AND NOT isnan(baseline) AND stat > baseline, false) AS flagged
FROM pw
"""

RECORDING_DISCOVERY_SQL = f"""
WITH {INGEST_CTES}
SELECT recording, path FROM recs
"""

NUMBERED_LINES_SQL = f"""
WITH {INGEST_CTES}
SELECT recording, line_no, line FROM lines
"""

DUPLICATE_RECORDINGS_SQL = f"""
WITH {INGEST_CTES},
texts AS (SELECT recording, count(*) AS n_lines, string_agg(line_no || ':' || length(line) || ':' || line, chr(10) ORDER BY line_no) AS body
          FROM lines GROUP BY recording HAVING count(*) >= 2),
dated AS (SELECT t.*, first_value(recording) OVER (PARTITION BY body ORDER BY f.modified_ts, recording) AS original
          FROM texts t JOIN file_listing f ON f.file_name = t.recording AND f.folder = '/lab/signals/incoming' AND NOT f.is_dir)
SELECT recording, original, n_lines FROM dated WHERE recording <> original
"""

CHANNEL_PROJECTION_SQL = f"""
WITH {INGEST_CTES}
SELECT recording, line_no, CAST(i - 1 AS BIGINT) AS field_idx, chan[i] AS field
FROM (SELECT recording, line_no, chan, unnest(range(1, len(chan) + 1)) AS i FROM cells
      WHERE line_no = 0 OR (line_no - 1) % 513 <> 0)
"""

HEADER_CHANNELS_SQL = f"""
WITH {INGEST_CTES}
SELECT recording, CAST(i - 1 AS BIGINT) AS channel_idx, chan[i] AS channel
FROM (SELECT recording, chan, unnest(range(1, len(chan) + 1)) AS i FROM cells WHERE line_no = 0)
"""

EPOCH_SEGMENTATION_SQL = f"""
WITH {INGEST_CTES}
SELECT c.recording, c.line_no, CAST(c.epoch_idx AS BIGINT) AS epoch_idx, CAST(c.pos AS BIGINT) AS pos
FROM cells c JOIN report r ON r.recording = c.recording
WHERE r.n_epochs IS NOT NULL AND c.line_no >= 1
"""

EPOCH_MARKERS_SQL = f"""
WITH {INGEST_CTES}
SELECT m.recording, CAST(m.epoch_idx AS BIGINT) AS epoch_idx, m.word
FROM markers m JOIN report r ON r.recording = m.recording WHERE r.n_epochs IS NOT NULL
"""

STIMULUS_TYPE_JOIN_SQL = f"""
WITH {INGEST_CTES}
SELECT m.recording, CAST(m.epoch_idx AS BIGINT) AS epoch_idx, m.word, m.stimulus_type
FROM markers m JOIN report r ON r.recording = m.recording WHERE r.n_epochs IS NOT NULL
"""

UNEVEN_RECORDINGS_SQL = f"""
WITH {INGEST_CTES}
SELECT recording, CAST(n_lines AS BIGINT) AS n_lines, CAST((n_lines - 1) % 513 AS BIGINT) AS remainder
FROM report WHERE n_lines >= 1 AND (n_lines - 1) % 513 <> 0
"""

CHANNEL_UNPIVOT_SQL = f"""
WITH {INGEST_CTES}
SELECT c.recording, CAST(c.epoch_idx AS BIGINT) AS epoch_idx, CAST(i - 1 AS BIGINT) AS channel_idx,
       CAST(c.pos AS BIGINT) AS time_step, try_cast(c.chan[i] AS DOUBLE) AS value
FROM (SELECT c.*, unnest(range(1, len(c.chan) + 1)) AS i FROM cells c
      JOIN accepted a ON a.recording = c.recording WHERE c.pos >= 1) c
"""

SELECTION_VALUES_SQL = f"""
WITH {INGEST_CTES}
SELECT DISTINCT 'subject' AS kind, subject AS value FROM recs
UNION
SELECT DISTINCT 'word' AS kind, word AS value FROM dictionary
"""

DUAL_MODE_DETECTION_SQL = f"""
WITH {INGEST_CTES}, {_CHANNEL_WINDOWS},
flags AS (
  SELECT *, coalesce(NOT isnan(mean_stat) AND NOT isnan(mean_baseline) AND mean_stat > mean_baseline, false) AS mf,
            coalesce(NOT isnan(var_stat) AND NOT isnan(var_baseline) AND var_stat > var_baseline, false) AS vf
  FROM per_window
)
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, CAST(window_start AS BIGINT) AS window_start,
       mean_stat, mean_baseline, mf AS mean_flagged, var_stat AS variance_stat, var_baseline AS variance_baseline,
       vf AS variance_flagged, mf = vf AS agree
FROM flags
"""

BATCH_EPOCH_DETECTION_SQL = f"""
WITH {INGEST_CTES}, {_CHANNEL_WINDOWS},
labels AS (SELECT DISTINCT recording, subject, epoch_idx, word, stimulus_type FROM samples),
both_modes AS (
  SELECT 'mean' AS mode, recording, epoch_idx, window_start, mean_stat AS stat, mean_baseline AS baseline FROM per_window
  UNION ALL
  SELECT 'variance', recording, epoch_idx, window_start, var_stat, var_baseline FROM per_window
)
SELECT b.mode, b.recording, l.subject, CAST(b.epoch_idx AS BIGINT) AS epoch_idx, l.word, l.stimulus_type,
       CAST(b.window_start AS BIGINT) AS window_start, b.stat, b.baseline,
       coalesce(NOT isnan(b.stat) AND NOT isnan(b.baseline) AND b.stat > b.baseline, false) AS flagged
FROM both_modes b JOIN labels l ON l.recording = b.recording AND l.epoch_idx = b.epoch_idx
"""

CROSS_CHANNEL_MEAN_SQL = f"""
WITH {INGEST_CTES}, {_CHANNEL_WINDOWS}
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, CAST(time_step AS BIGINT) AS window_start,
       count(*) AS n_channels, avg(wsum / 10.0) AS stat
FROM chan_win WHERE time_step <= greatest(n - 9, 1) GROUP BY recording, epoch_idx, time_step
"""

REPEATED_WORD_EPOCHS_SQL = f"""
WITH {INGEST_CTES},
epochs AS (SELECT DISTINCT recording, epoch_idx, word FROM samples),
ranked AS (
  SELECT *, min(epoch_idx) OVER (PARTITION BY recording, word) AS first_epoch_idx,
         row_number() OVER (PARTITION BY recording, word ORDER BY epoch_idx) AS occurrence
  FROM epochs
)
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, word, CAST(first_epoch_idx AS BIGINT) AS first_epoch_idx,
       CAST(occurrence AS BIGINT) AS occurrence
FROM ranked WHERE occurrence >= 2
"""

_FEED_WINDOWS = """
complete AS (SELECT * FROM judged WHERE stimulus_type IS NOT NULL AND n_counted = n_expected),
s AS (
  SELECT b.session, b.epoch_idx, b.channel, b.time_step, b.value
  FROM best b JOIN complete c ON c.session = b.session AND c.epoch_idx = b.epoch_idx
),
w AS (
  SELECT session, epoch_idx, channel, time_step,
         sum(value) OVER (PARTITION BY session, epoch_idx, channel ORDER BY time_step
                          ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS wsum,
         var_pop(value) OVER (PARTITION BY session, epoch_idx, channel ORDER BY time_step
                              ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS wvar
  FROM s
),
blk AS (SELECT session, epoch_idx, channel, sum(value) / 512.0 AS bmean, var_pop(value) AS bvar FROM s GROUP BY ALL),
pw AS (
  SELECT w.session, w.epoch_idx, w.time_step AS window_start,
         avg(w.wsum / 10.0) AS mean_stat, avg(b.bmean) AS mean_baseline,
         var_pop(w.wvar) AS var_stat, var_pop(b.bvar) AS var_baseline
  FROM w JOIN blk b USING (session, epoch_idx, channel)
  WHERE w.time_step <= 503 GROUP BY ALL
),
mean_flags AS (
  SELECT session, epoch_idx, window_start,
         coalesce(NOT isnan(mean_stat) AND NOT isnan(mean_baseline) AND mean_stat > mean_baseline, false) AS flagged
  FROM pw
)
"""

STREAM_VARIANCE_DETECTION_SQL = f"""
WITH {_FEED_EPOCHS}, {_FEED_WINDOWS}
SELECT pw.session, c.subject, CAST(pw.epoch_idx AS BIGINT) AS epoch_idx, c.word, c.stimulus_type,
       CAST(pw.window_start AS BIGINT) AS window_start, pw.var_stat AS stat, pw.var_baseline AS baseline,
       coalesce(NOT isnan(pw.var_stat) AND NOT isnan(pw.var_baseline) AND pw.var_stat > pw.var_baseline, false) AS flagged
FROM pw JOIN complete c ON c.session = pw.session AND c.epoch_idx = pw.epoch_idx
"""

STREAM_FLAGGED_REGIONS_SQL = f"""
WITH {_FEED_EPOCHS}, {_FEED_WINDOWS},
runs AS (
  SELECT session, epoch_idx, window_start,
         window_start - row_number() OVER (PARTITION BY session, epoch_idx ORDER BY window_start) AS run
  FROM mean_flags WHERE flagged
)
SELECT session, CAST(epoch_idx AS BIGINT) AS epoch_idx, CAST(min(window_start) AS BIGINT) AS first_window,
       CAST(max(window_start) AS BIGINT) AS last_window, CAST(count(*) AS BIGINT) AS n_windows,
       CAST(least(max(window_start) + 9, 512) AS BIGINT) AS end_step
FROM runs GROUP BY session, epoch_idx, run
"""

STREAM_SUBJECT_WORD_COUNTS_SQL = f"""
WITH {_FEED_EPOCHS}, {_FEED_WINDOWS}
SELECT c.subject, c.word, count(DISTINCT (m.session, m.epoch_idx)) AS n_epochs, count(*) AS n_windows,
       count(*) FILTER (WHERE m.flagged) AS n_flagged
FROM mean_flags m JOIN complete c ON c.session = m.session AND c.epoch_idx = m.epoch_idx
GROUP BY c.subject, c.word
"""

_BLOCKS = """
sized AS (
  SELECT *, count(*) OVER (PARTITION BY recording, epoch_idx, channel) AS n FROM samples
),
blocks AS (
  SELECT recording, epoch_idx, channel, (time_step - 1) // ((n // 4) * {q}) AS block_idx,
         count(*) AS n_values, sum(value) / any_value((n // 4) * {q}) AS block_mean, var_pop(value) AS block_variance
  FROM sized WHERE (n // 4) * {q} >= 1
  GROUP BY recording, epoch_idx, channel, (time_step - 1) // ((n // 4) * {q})
)
"""

BLOCK_VARIANCE_SQL = f"""
WITH {INGEST_CTES}, {_BLOCKS.format(q=4)}
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, channel, CAST(block_idx AS BIGINT) AS block_idx,
       n_values, block_variance FROM blocks
"""

BLOCK_PROFILE_SQL = f"""
WITH {INGEST_CTES}, {_BLOCKS.format(q=1)}
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, channel, CAST(block_idx AS BIGINT) AS block_idx,
       n_values, block_mean, block_variance FROM blocks
"""

MEAN_BASELINE_SQL = f"""
WITH {INGEST_CTES}, {_BLOCKS.format(q=4)}
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, avg(block_mean) AS baseline
FROM blocks WHERE block_idx = 0 GROUP BY recording, epoch_idx
"""

VARIANCE_BASELINE_SQL = f"""
WITH {INGEST_CTES}, {_BLOCKS.format(q=4)}
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, var_pop(block_variance) AS baseline
FROM blocks WHERE block_idx = 0 GROUP BY recording, epoch_idx
"""

MOVING_PROFILE_SQL = f"""
WITH {INGEST_CTES}, {_CHANNEL_WINDOWS}
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, channel, CAST(time_step AS BIGINT) AS window_start,
       CAST(least(10, n - time_step + 1) AS BIGINT) AS n_values, wsum / 10.0 AS moving_mean, wvar AS moving_variance
FROM chan_win WHERE time_step <= greatest(n - 9, 1)
"""

MOVING_MEAN_SQL = f"""
WITH {INGEST_CTES}, {_CHANNEL_WINDOWS}
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, channel, CAST(time_step AS BIGINT) AS window_start,
       CAST(least(10, n - time_step + 1) AS BIGINT) AS n_values, wsum / 10.0 AS moving_mean
FROM chan_win WHERE time_step <= greatest(n - 9, 1)
"""

CROSS_CHANNEL_VARIANCE_SQL = f"""
WITH {INGEST_CTES}, {_CHANNEL_WINDOWS}
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, CAST(time_step AS BIGINT) AS window_start,
       count(*) AS n_channels, var_pop(wvar) AS stat
FROM chan_win WHERE time_step <= greatest(n - 9, 1) GROUP BY recording, epoch_idx, time_step
"""

TOLERANT_MEAN_DETECTOR_SQL = f"""
WITH {INGEST_CTES}, {_CHANNEL_WINDOWS}
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, CAST(window_start AS BIGINT) AS window_start,
       mean_stat - mean_baseline AS margin,
       coalesce(NOT isnan(mean_stat - mean_baseline) AND mean_stat - mean_baseline > 0.5, false) AS flagged
FROM per_window
"""

NAN_AFFECTED_WINDOWS_SQL = f"""
WITH {INGEST_CTES}, {_CHANNEL_WINDOWS}
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, CAST(window_start AS BIGINT) AS window_start,
       isnan(mean_stat) AS stat_is_nan, isnan(mean_baseline) AS baseline_is_nan
FROM per_window WHERE isnan(mean_stat) OR isnan(mean_baseline)
"""

CHANNEL_FILTER_SQL = f"""
WITH {INGEST_CTES}
SELECT recording, subject, CAST(epoch_idx AS BIGINT) AS epoch_idx, word, stimulus_type, channel,
       CAST(time_step AS BIGINT) AS time_step, value
FROM samples WHERE channel IN ('O1', 'O2')
"""

CHANNEL_NAME_JOIN_SQL = f"""
WITH {INGEST_CTES}
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, channel, CAST(time_step AS BIGINT) AS time_step, value
FROM samples
"""

STIMULUS_TYPE_BALANCE_SQL = f"""
WITH {INGEST_CTES},
epochs AS (SELECT DISTINCT recording, subject, epoch_idx, word, stimulus_type FROM samples)
SELECT subject, stimulus_type, count(DISTINCT recording) AS n_recordings, count(*) AS n_epochs,
       count(DISTINCT word) AS n_words
FROM epochs GROUP BY subject, stimulus_type
"""

EPOCH_SERIES_SQL = f"""
WITH {INGEST_CTES},
catalog AS (SELECT subject, max(recording) AS recording FROM recs GROUP BY subject),
pick AS (
  SELECT s.recording, min(s.epoch_idx) AS epoch_idx
  FROM samples s JOIN catalog c ON c.recording = s.recording
  WHERE c.subject = 'sub000001' AND s.word = 'river' GROUP BY s.recording
)
SELECT s.channel, CAST(s.time_step AS BIGINT) AS time_step, s.value
FROM samples s JOIN pick p ON p.recording = s.recording AND p.epoch_idx = s.epoch_idx
"""

CHANNEL_SUBSET_DETECTION_SQL = f"""
WITH {INGEST_CTES},
sub AS (SELECT * FROM samples WHERE channel IN ('F3', 'F4', 'O1', 'O2')),
cw AS (
  SELECT recording, epoch_idx, channel, time_step,
         count(*) OVER (PARTITION BY recording, epoch_idx, channel) AS n,
         sum(value) OVER (PARTITION BY recording, epoch_idx, channel ORDER BY time_step
                          ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS wsum
  FROM sub
),
cb AS (
  SELECT recording, epoch_idx, channel, sum(value) FILTER (WHERE time_step <= (n // 4) * 4) / any_value((n // 4) * 4) AS bmean
  FROM (SELECT *, count(*) OVER (PARTITION BY recording, epoch_idx, channel) AS n FROM sub) GROUP BY ALL
),
pw AS (
  SELECT w.recording, w.epoch_idx, w.time_step AS window_start, count(*) AS n_channels,
         avg(w.wsum / 10.0) AS stat, avg(b.bmean) AS baseline
  FROM cw w JOIN cb b USING (recording, epoch_idx, channel)
  WHERE w.n >= 4 AND w.time_step <= greatest(w.n - 9, 1) GROUP BY ALL
)
SELECT recording, CAST(epoch_idx AS BIGINT) AS epoch_idx, CAST(window_start AS BIGINT) AS window_start,
       n_channels, stat, baseline,
       coalesce(NOT isnan(stat) AND NOT isnan(baseline) AND stat > baseline, false) AS flagged
FROM pw
"""

ALL_SELECTIONS_DETECTION_SQL = f"""
WITH {INGEST_CTES}, {_CHANNEL_WINDOWS},
catalog AS (SELECT subject, max(recording) AS recording FROM recs GROUP BY subject),
picks AS (
  SELECT c.subject, s.word, s.recording, min(s.epoch_idx) AS epoch_idx
  FROM catalog c JOIN (SELECT DISTINCT recording, epoch_idx, word FROM samples) s ON s.recording = c.recording
  GROUP BY c.subject, s.word, s.recording
)
SELECT p.subject, p.word, p.recording, CAST(p.epoch_idx AS BIGINT) AS epoch_idx,
       CAST(w.window_start AS BIGINT) AS window_start, w.mean_stat AS stat, w.mean_baseline AS baseline,
       coalesce(NOT isnan(w.mean_stat) AND NOT isnan(w.mean_baseline) AND w.mean_stat > w.mean_baseline, false) AS flagged
FROM picks p JOIN per_window w ON w.recording = p.recording AND w.epoch_idx = p.epoch_idx
"""

WORD_FLAG_RATES_SQL = f"""
WITH {INGEST_CTES}, {_CHANNEL_WINDOWS},
labels AS (SELECT DISTINCT recording, epoch_idx, word, stimulus_type FROM samples),
both_modes AS (
  SELECT 'mean' AS mode, recording, epoch_idx,
         coalesce(NOT isnan(mean_stat) AND NOT isnan(mean_baseline) AND mean_stat > mean_baseline, false) AS flagged
  FROM per_window
  UNION ALL
  SELECT 'variance', recording, epoch_idx,
         coalesce(NOT isnan(var_stat) AND NOT isnan(var_baseline) AND var_stat > var_baseline, false)
  FROM per_window
)
SELECT b.mode, l.word, any_value(l.stimulus_type) AS stimulus_type,
       count(DISTINCT (b.recording, b.epoch_idx)) AS n_epochs, count(*) AS n_windows,
       count(*) FILTER (WHERE b.flagged) AS n_flagged,
       (count(*) FILTER (WHERE b.flagged)) / count(*) AS flag_rate
FROM both_modes b JOIN labels l ON l.recording = b.recording AND l.epoch_idx = b.epoch_idx
GROUP BY b.mode, l.word
"""

SLIDING_WINDOWS_SQL = f"""
WITH {INGEST_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY recording, epoch_idx, channel) AS n FROM samples),
starts AS (
  SELECT recording, epoch_idx, channel, time_step AS window_start, n FROM sized
  WHERE time_step <= greatest(1, least(n, n - 10 + 1))
)
SELECT s.recording, CAST(s.epoch_idx AS BIGINT) AS epoch_idx, s.channel, CAST(s.window_start AS BIGINT) AS window_start,
       CAST(v.time_step - s.window_start AS BIGINT) AS offset, v.value
FROM starts s JOIN samples v
  ON v.recording = s.recording AND v.epoch_idx = s.epoch_idx AND v.channel = s.channel
 AND v.time_step BETWEEN s.window_start AND s.window_start + 9
"""

# Rejected recordings with the defects of the validation report.
REJECTED_RECORDINGS_SQL = f"""
SELECT recording, subject, problems, n_lines, n_epochs, n_channels FROM ({RECORDING_VALIDATION_REPORT_SQL}) WHERE status = 'rejected'
"""
