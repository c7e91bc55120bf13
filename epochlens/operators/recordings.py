"""Parsing recording text into epochs, with per-recording validation.

A recording file is laid out as:

* line 0: header; fields 3 to 16 name the channels;
* then, for each epoch e, the marker line 1 + e(N + 1), whose field 1 is the
  stimulus word, followed by N sample lines whose fields 3 to 16 are values.

Lines are numbered from 0 in the input. Identical copies of a line count once.
A recording is accepted only as a whole: any defect rejects every epoch of it.

Plan shape. The lines are hash-partitioned once on (recording, epoch_idx) and
copies are dropped right after that exchange. An epoch is at most N + 1
distinct lines, so a recording that holds a large share of the data spreads
over many tasks, and everything per epoch (the marker word, the sample rows,
the detectors downstream) runs without another exchange of the line data.
Per-recording facts are pre-aggregated map-side and shuffled as one small row
per recording; they come back to the lines as one row per epoch, joined on
the lines' own partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epochlens import config
from epochlens.functions import (
    channel_fields,
    first_bad_field,
    parse_values,
    split_fields,
    strip_final_cr,
    subject_of,
)
from epochlens.sources.dictionary import dictionary_scan
from epochlens.sources.listing import recording_discovery


def by_epoch(rows: DataFrame, files: DataFrame, text_per_task: int = config.TEXT_PER_TASK) -> DataFrame:
    """``rows`` hash-partitioned by epoch, so that a task's share doesn't grow with the folder.

    ``files`` has the ``size_bytes`` of the recordings that the rows come from.
    They are added up at once. The number of partitions is fixed if one task
    can't take them all, as Spark would else merge partitions by the size of
    their compressed text, far below what the rows made of it need.
    """
    total = files.agg(F.sum("size_bytes")).first()[0] or 0
    if total <= text_per_task:
        return rows.repartition(*config.EPOCH_KEY)
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, math.ceil(total / text_per_task)), *config.EPOCH_KEY)


def _marker_word() -> Column:
    return F.when(F.col("pos") == 0, F.get(F.col("fields"), 1))


def _line_facts() -> list[Column]:
    """What the validation of a recording needs to know of each line."""
    chan = channel_fields(F.col("fields"))
    sample = F.col("pos") >= 1
    return [
        F.col("pos"),
        F.col("n_bytes"),
        F.when(F.col("pos") == -1, chan).alias("names"),
        F.when(sample, F.size(chan)).alias("n_fields"),
        (sample & first_bad_field(chan).isNotNull()).alias("bad_value"),
    ]


class RecordingSet:
    """Lazily built views of one folder of recordings and one word list.

    Every view is a lazy DataFrame over the inputs; building one reads nothing
    but the sizes in the listing.

    delimiter: regular expression between the fields of a recording's lines;
    the word list is always separated by tabs.
    splitter: optional Column -> Column function that turns a line (final
    carriage return removed) into its array of fields; the default splits on
    ``delimiter`` and drops trailing empty fields. It must be built from
    Spark expressions so the parse stays inside Catalyst.
    exclude: recordings (a DataFrame with ``recording``) to leave out.
    include: if given, only these recordings are read; their lines are
    filtered right after the scan, before any shuffle.
    """

    def __init__(
        self,
        file_listing: DataFrame,
        recording_lines: DataFrame,
        stimulus_lines: DataFrame,
        folder: str = config.DEFAULT_RECORDING_FOLDER,
        samples_per_epoch: int = config.SAMPLES_PER_EPOCH,
        delimiter: str = config.DELIMITER,
        exclude: DataFrame | None = None,
        splitter: Callable[[Column], Column] | None = None,
        include: DataFrame | None = None,
    ) -> None:
        if samples_per_epoch < 1:
            raise ValueError("samples_per_epoch must be at least 1")
        self.file_listing = file_listing
        self.recording_lines = recording_lines
        self.stimulus_lines = stimulus_lines
        self.folder = folder
        self.n = samples_per_epoch
        self.exclude = exclude
        self.include = include
        self.splitter = splitter or (lambda line: split_fields(line, delimiter))

    def use_status(self, status: DataFrame) -> "RecordingSet":
        """Replace the computed status with a stored one (for example, read back
        from a written validation table), so later views do not recompute it."""
        self.__dict__["status"] = status
        return self

    @classmethod
    def from_inputs(cls, inputs, **kwargs) -> "RecordingSet":
        return cls(inputs.file_listing, inputs.recording_lines, inputs.stimulus_lines, **kwargs)

    # ------------------------------------------------------------------ sources
    @cached_property
    def recordings(self) -> DataFrame:
        """recording, path, size_bytes, subject of every listed recording.

        Recordings named in ``exclude`` (a DataFrame with a ``recording``
        column) are left out, as are all their lines.
        """
        listed = recording_discovery(self.file_listing, self.folder)
        if self.exclude is not None:
            listed = listed.join(self.exclude.select("recording").distinct(), "recording", "left_anti")
        if self.include is not None:
            listed = listed.join(self.include.select("recording").distinct(), "recording", "left_semi")
        return listed.withColumn("subject", subject_of(F.col("recording")))

    @cached_property
    def dictionary(self) -> DataFrame:
        return dictionary_scan(self.stimulus_lines)

    def _placed(self) -> DataFrame:
        """recording, line_no, line, epoch_idx, pos of each stored copy of a line."""
        # Spark can't tell the size of lines that come from text files, and might
        # broadcast them instead of the listing, which has one row per file.
        listed = F.broadcast(self.recordings.select("path", "recording"))
        n1 = self.n + 1
        body = F.col("line_no") >= 1
        return (
            self.recording_lines.join(listed, "path")
            .where(F.col("line_no").isNotNull())
            .select("recording", "line_no", "line")
            .withColumn(
                "epoch_idx",
                F.coalesce(F.when(body, F.floor((F.col("line_no") - 1) / n1)), F.lit(-1)).cast("bigint"),
            )
            .withColumn("pos", F.coalesce(F.when(body, F.pmod(F.col("line_no") - 1, F.lit(n1))), F.lit(-1)).cast("bigint"))
        )

    def _parsed(self, placed: DataFrame) -> DataFrame:
        return (
            placed.withColumn("n_bytes", (F.octet_length("line") + 1).cast("bigint"))
            .withColumn("line", strip_final_cr(F.col("line")))
            .withColumn("fields", self.splitter(F.col("line")))
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Deduplicated lines of listed recordings with their epoch position.

        Columns: recording, line_no, line, epoch_idx, pos, fields, word.
        epoch_idx and pos are -1 on the header line; word is the epoch's
        marker word on every line of the epoch.
        """
        # The header line gets epoch -1. Keys are non-null and all parsing
        # happens after the exchange, so neither an inferred join filter nor
        # column pruning changes what is shuffled: the validation and sample
        # branches share this one shuffle of the text. A copy of a line lands
        # next to its original (same recording and epoch) and is dropped
        # after the exchange, within the sort that the epoch's window needs
        # anyway; combining copies map-side instead would cost a second
        # shuffle of all the text.
        lines = self._parsed(by_epoch(self._placed(), self.recordings))
        in_order = Window.partitionBy("recording", "epoch_idx").orderBy("line_no")
        whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return (
            lines.withColumn("previous_line_no", F.lag("line_no").over(in_order))
            .withColumn("word", F.max(_marker_word()).over(whole))
            .where(F.col("previous_line_no").isNull() | (F.col("previous_line_no") != F.col("line_no")))
            .drop("previous_line_no")
        )

    # --------------------------------------------------------------- validation
    @cached_property
    def status(self) -> DataFrame:
        """One row per listed recording with its validation outcome.

        Columns: recording, subject, path, size_bytes, status, problems,
        n_lines, n_epochs, n_channels, header (channel names in order).
        """
        return self._outcomes(self.lines.select("recording", "word", *_line_facts()))

    def status_alone(self) -> DataFrame:
        """``status`` for a job that reads nothing else of the lines.

        Each line is parsed where it is read and only what validation needs of
        it is shuffled, not its text.
        """
        facts = self._parsed(self._placed()).select("recording", "line_no", _marker_word().alias("word"), *_line_facts())
        return self._outcomes(facts.dropDuplicates(["recording", "line_no"]))

    def _outcomes(self, lines: DataFrame) -> DataFrame:
        """The validation outcome of each recording, from the ``_line_facts`` of its lines."""
        known = self.dictionary.select("word", F.lit(True).alias("known"))
        facts = (
            lines.join(known, "word", "left")
            .groupBy("recording")
            .agg(
                F.count("*").alias("n_lines"),
                F.sum("n_bytes").alias("bytes_seen"),
                F.max("names").alias("header"),
                F.min("n_fields").alias("min_fields"),
                F.max("n_fields").alias("max_fields"),
                F.bool_or("bad_value").alias("any_bad_value"),
                F.bool_or((F.col("pos") == 0) & F.col("known").isNull()).alias("any_unknown_word"),
            )
        )
        n1 = self.n + 1
        n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint")
        n_channels = F.size("header")
        empty = n_lines == 0
        uneven = ~empty & (F.pmod(n_lines - 1, F.lit(n1)) != 0)
        checks = F.array(
            F.when(F.coalesce(F.col("any_bad_value"), F.lit(False)), F.lit("bad_value")),
            F.when(F.size(F.array_distinct("header")) < n_channels, F.lit("duplicate_channel")),
            F.when(
                (F.col("min_fields") != n_channels) | (F.col("max_fields") != n_channels),
                F.lit("field_count"),
            ),
            F.when(F.coalesce(F.col("any_unknown_word"), F.lit(False)), F.lit("unknown_word")),
        )
        problems = (
            F.when(empty, F.array(F.lit("empty")))
            .when(uneven, F.array(F.lit("uneven")))
            .otherwise(F.filter(checks, lambda p: p.isNotNull()))
        )
        n_epochs = F.when(~empty & ~uneven, F.floor((n_lines - 1) / n1)).cast("bigint")
        return (
            self.recordings.join(facts, "recording", "left")
            .select(
                "recording",
                "subject",
                "path",
                "size_bytes",
                problems.alias("problems"),
                n_lines.alias("n_lines"),
                n_epochs.alias("n_epochs"),
                F.when(~empty, n_channels).cast("bigint").alias("n_channels"),
                "header",
                # The last line may lack its line end.
                (F.coalesce(F.col("bytes_seen"), F.lit(0)) - F.col("size_bytes")).isin(0, 1).alias("complete"),
            )
            .withColumn(
                "status",
                F.when(F.size("problems") > 0, "rejected")
                .when(F.col("n_epochs") == 0, "no_epochs")
                .otherwise("ok"),
            )
        )

    def validation_report(self) -> DataFrame:
        return self.status.select(
            "recording", "subject", "status", "problems", "n_lines", "n_epochs", "n_channels"
        )

    # ------------------------------------------------------------ epoch layout
    def epoch_status(self, accepted_only: bool = False, chunk: int = 4096) -> DataFrame:
        """One row per (recording, epoch_idx) of recordings cut into whole epochs.

        Joining lines to this on (recording, epoch_idx) keeps the lines'
        existing hash partitioning, so only this small side moves. Epoch rows
        are generated in two steps (chunks of ``chunk`` epochs, spread over
        tasks, then the epochs of each chunk), so even a recording with a
        huge number of epochs is expanded by many tasks.
        """
        rows = self.status.where(F.col("n_epochs") > 0)
        if accepted_only:
            rows = rows.where(F.col("status") == "ok")
        size = int(chunk)
        n_chunks = F.floor((F.col("n_epochs") - 1) / size).cast("bigint")
        chunks = rows.select(
            "recording", "subject", "header", "status", "n_epochs",
            F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks)).alias("epoch_chunk"),
        ).repartition("recording", "epoch_chunk")
        first = F.col("epoch_chunk") * size
        last = F.least(first + size, F.col("n_epochs")) - 1
        return chunks.select(
            "recording",
            "subject",
            "header",
            "status",
            F.explode(F.sequence(first, last)).alias("epoch_idx"),
        )

    def _even_lines(self) -> DataFrame:
        """Body lines of recordings that can be cut into whole epochs."""
        even = self.epoch_status().select("recording", "epoch_idx", "header", "status")
        return self.lines.where(F.col("line_no") >= 1).join(even, ["recording", "epoch_idx"])

    def epoch_segmentation(self) -> DataFrame:
        return self._even_lines().where(F.col("line_no") >= 1).select("recording", "line_no", "epoch_idx", "pos")

    def epoch_markers(self) -> DataFrame:
        return self._even_lines().where(F.col("pos") == 0).select(
            "recording", "epoch_idx", F.get(F.col("fields"), 1).alias("word")
        )

    def stimulus_type_join(self) -> DataFrame:
        """Each epoch's stimulus class by exact word match; null for unlisted words."""
        return self.epoch_markers().join(self.dictionary, "word", "left").select(
            "recording", "epoch_idx", "word", "stimulus_type"
        )

    def unknown_words(self) -> DataFrame:
        """Every epoch whose marker word is missing or not listed exactly."""
        return self.epoch_markers().join(self.dictionary, "word", "left_anti").select(
            "recording", "epoch_idx", "word"
        )

    def _headers(self) -> DataFrame:
        """recording and channel names of each header line; no other line is read further."""
        heads = self.recording_lines.where(F.col("line_no") == 0).join(self.recordings.select("path", "recording"), "path")
        fields = self.splitter(strip_final_cr(F.col("line")))
        return heads.groupBy("recording").agg(F.min("line").alias("line")).select("recording", channel_fields(fields).alias("names"))

    def header_channels(self) -> DataFrame:
        return self._headers().select("recording", F.posexplode("names").alias("channel_idx", "channel")).withColumn(
            "channel_idx", F.col("channel_idx").cast("bigint")
        )

    def channel_projection(self) -> DataFrame:
        """Channel fields of header and sample lines; marker lines are skipped."""
        n1 = self.n + 1
        keep = (F.col("line_no") == 0) | (F.pmod(F.col("line_no") - 1, F.lit(n1)) != 0)
        return (
            self.lines.where(keep)
            .select("recording", "line_no", F.posexplode(channel_fields(F.col("fields"))).alias("field_idx", "field"))
            .withColumn("field_idx", F.col("field_idx").cast("bigint"))
        )

    def channel_layouts(self) -> DataFrame:
        """Distinct header layouts (names in order) and the recordings using each."""
        return (
            self._headers().where(F.size("names") > 0).groupBy(F.array_join("names", ",").alias("layout"))
            .agg(
                F.max(F.size("names")).cast("bigint").alias("n_channels"),
                F.count("*").alias("n_recordings"),
                F.min("recording").alias("first_recording"),
            )
        )

    def uneven_recordings(self) -> DataFrame:
        """Counts distinct line numbers; neither texts nor the word list are read."""
        numbers = self.recording_lines.where(F.col("line_no").isNotNull()).select("path", "line_no")
        counts = numbers.join(self.recordings.select("path", "recording"), "path").groupBy("recording").agg(F.count_distinct("line_no").alias("n_lines"))
        remainder = F.pmod(F.col("n_lines") - 1, F.lit(self.n + 1)).cast("bigint")
        return counts.select("recording", "n_lines", remainder.alias("remainder")).where("remainder <> 0")

    def duplicate_recordings(self) -> DataFrame:
        """recording, original, n_lines of each recording that repeats another line for line.

        The original is the oldest file, then the one with the least name.
        Lines are compared by two 64-bit hashes, so no text is shuffled;
        recordings of fewer than two lines are left out.
        """
        text = strip_final_cr(F.col("line"))
        digests = [F.xxhash64(F.lit(seed), "line_no", text).alias(f"h{seed}") for seed in (1, 2)]
        hashed = (
            self.recording_lines.where(F.col("line_no").isNotNull())
            .join(self.recordings.select("path", "recording"), "path")
            .select("recording", "line_no", *digests)
            .distinct()
        )
        content = ["n_lines", "x1", "x2"]
        contents = (
            hashed.groupBy("recording")
            .agg(F.count("*").alias("n_lines"), F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"))
            .where("n_lines >= 2")
        )
        age = self.file_listing.select("path", "modified_ts").join(self.recordings.select("path", "recording"), "path")
        dated = contents.join(age, "recording")
        first = dated.groupBy(*content).agg(F.min(F.struct("modified_ts", "recording"))["recording"].alias("original"))
        return dated.join(first, content).where("recording <> original").select("recording", "original", "n_lines")

    def bad_sample_lines(self) -> DataFrame:
        """Sample lines with a wrong channel field count or a non-numeric field."""
        chan = channel_fields(F.col("fields"))
        bad_field = first_bad_field(chan)
        wrong_count = F.size(chan) != F.size("header")
        rows = self._even_lines().where(F.col("pos") >= 1)
        return rows.where(wrong_count | bad_field.isNotNull()).select(
            "recording",
            "line_no",
            "epoch_idx",
            F.when(wrong_count, "field_count").otherwise("bad_value").alias("problem"),
            F.when(wrong_count, F.lit(None).cast("string")).otherwise(bad_field).alias("bad_field"),
        )

    # ------------------------------------------------------------------ samples
    def _accepted_lines(self) -> DataFrame:
        """Sample lines of accepted recordings, with header, subject and class."""
        ok = self.epoch_status(accepted_only=True).select("recording", "epoch_idx", "subject", "header")
        # Every epoch of an accepted recording has a listed marker word. The
        # explicit test keeps the marker-word window in this branch, which
        # also keeps the line filter above it, so this branch and the
        # validation branch read the same shuffle of the text.
        return (
            self.lines.where((F.col("pos") >= 1) & F.col("word").isNotNull())
            .join(ok, ["recording", "epoch_idx"])
            .join(self.dictionary, "word", "left")
        )

    def channel_unpivot(self) -> DataFrame:
        values = parse_values(channel_fields(F.col("fields")))
        return self._accepted_lines().select(
            "recording",
            "epoch_idx",
            F.posexplode(values).alias("channel_idx", "value"),
            F.col("pos").alias("time_step"),
        ).select(
            "recording", "epoch_idx", F.col("channel_idx").cast("bigint"), "time_step", "value"
        )

    def channel_name_join(self) -> DataFrame:
        """Values named by the header that each line carries, by position."""
        return self.samples.select("recording", "epoch_idx", "channel", "time_step", "value")

    def step_sums(self) -> DataFrame:
        """Per accepted epoch and time step: the sum and count of the channel values.

        A sample line holds every channel of one time step, so this needs no
        unpivot and no aggregation: it is the mean detector's input.
        """
        values = parse_values(channel_fields(F.col("fields")))
        return self._accepted_lines().select(
            "recording",
            "epoch_idx",
            F.col("pos").alias("time_step"),
            F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x).alias("step_sum"),
            F.size(values).cast("bigint").alias("n_channels"),
        )

    @cached_property
    def samples(self) -> DataFrame:
        """The canonical long table of accepted recordings.

        Columns: recording, subject, epoch_idx, word, stimulus_type, channel,
        time_step, value. Each sample line carries its header, so channel
        names are attached by zipping arrays rather than by a join.
        """
        values = parse_values(channel_fields(F.col("fields")))
        pairs = F.arrays_zip(F.col("header").alias("channel"), values.alias("value"))
        return (
            self._accepted_lines()
            .select(
                "recording",
                "subject",
                "epoch_idx",
                "word",
                "stimulus_type",
                F.col("pos").alias("time_step"),
                F.explode(pairs).alias("cell"),
            )
            .select(
                "recording",
                "subject",
                "epoch_idx",
                "word",
                "stimulus_type",
                F.col("cell.channel").alias("channel"),
                "time_step",
                F.col("cell.value").alias("value"),
            )
        )


def numbered_lines(recordings: RecordingSet) -> DataFrame:
    """recording, line_no, line: each listed recording's lines once, final CR removed."""
    return recordings.lines.select("recording", "line_no", "line")


def accepted_epochs(recordings: RecordingSet) -> DataFrame:
    """One row per epoch of an accepted recording: recording, subject, epoch_idx, word, stimulus_type.

    Built from the marker lines, so it never touches the sample rows.
    """
    ok = recordings.epoch_status(accepted_only=True).select("recording", "epoch_idx", "subject")
    markers = recordings.lines.where(F.col("pos") == 0).select("recording", "epoch_idx", "word")
    return (
        markers.join(ok, ["recording", "epoch_idx"])
        .join(recordings.dictionary, "word", "left")
        .select("recording", "subject", "epoch_idx", "word", "stimulus_type")
    )
