"""Builds the three recording tables from small in-memory files for tests."""

from __future__ import annotations

import datetime as dt

from epochlens.sources.tables import RecordingInputs

FOLDER = "/lab/signals/incoming"
TS = dt.datetime(2026, 1, 5)


def lines_of(text: str) -> list[str]:
    body = text[:-1] if text.endswith("\n") else text
    return body.split("\n") if text else []


def make_inputs(spark, files: dict[str, str], words: str, dirs: tuple[str, ...] = ()) -> RecordingInputs:
    """files: path -> full text; words: the word list's text."""
    listing = []
    lines = []
    for path, text in files.items():
        folder, name = path.rsplit("/", 1)
        listing.append((path, folder, name, False, len(text.encode()), TS))
        for i, line in enumerate(lines_of(text)):
            lines.append((path, i, line))
    for path in dirs:
        folder, name = path.rsplit("/", 1)
        listing.append((path, folder, name, True, 4096, TS))
    listing_df = spark.createDataFrame(
        listing, "path string, folder string, file_name string, is_dir boolean, size_bytes bigint, modified_ts timestamp_ntz"
    )
    lines_df = spark.createDataFrame(lines, "path string, line_no bigint, line string")
    words_df = spark.createDataFrame(
        [(i, line) for i, line in enumerate(lines_of(words))], "line_no bigint, line string"
    )
    return RecordingInputs(listing_df, lines_df, words_df)


def recording(header: list[str], epochs: list[tuple[str, list[list[str]]]], extra: int = 0) -> str:
    """A recording text: header channels, then per epoch a marker and its value rows."""
    out = ["\t".join(["m0", "m1", "m2", *header])]
    for word, rows in epochs:
        out.append("\t".join(["marker", word]))
        for row in rows:
            out.append("\t".join(["0", "0", "0", *row, *(["7"] * extra)]))
    return "\n".join(out) + "\n"
