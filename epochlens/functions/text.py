"""Text expressions for delimited recording lines.

Lines are split on a delimiter after trailing empty fields are dropped, with no
quoting and no trimming, and numeric fields are read as doubles where 'NaN' and
'Infinity' are valid values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from epochlens import config


def strip_final_cr(line: Column) -> Column:
    """Remove one final carriage return, the remainder of a CRLF ending."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column, delimiter: str = config.DELIMITER) -> Column:
    """Split a line into fields, dropping trailing empty fields.

    ``delimiter`` is a regular expression. A line that is empty or holds only
    delimiters has no fields at all.
    """
    trimmed = F.regexp_replace(line, f"(?:{delimiter})+\\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, delimiter)
    )


def channel_fields(fields: Column) -> Column:
    """Keep the channel fields, positions 3 to 16 (fewer when the line is shorter)."""
    return F.slice(fields, config.FIRST_CHANNEL_FIELD + 1, config.MAX_CHANNELS)


def parse_values(channel_texts: Column) -> Column:
    """Read each channel field as a double; unreadable fields become null."""
    return F.transform(channel_texts, lambda x: x.try_cast("double"))


def first_bad_field(channel_texts: Column) -> Column:
    """The first channel field that is not a number, or null if all are."""
    bad = F.filter(channel_texts, lambda x: x.try_cast("double").isNull())
    return F.get(bad, 0)


def subject_of(file_name: Column) -> Column:
    """The subject code: the file name up to its first '_', or all of it."""
    return F.substring_index(file_name, "_", 1)
