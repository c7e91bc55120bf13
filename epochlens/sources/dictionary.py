"""The word list: a headerless delimited file of word and stimulus class.

Words are kept exactly (case and spaces); the last listing of a word wins. A
line with fewer than two fields makes the scan fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochlens import config
from epochlens.functions import split_fields, strip_final_cr


def parsed_word_lines(stimulus_lines: DataFrame, delimiter: str = config.DELIMITER) -> DataFrame:
    """line_no, word, stimulus_type per line; fails on a line with under two fields."""
    fields = split_fields(strip_final_cr(F.col("line")), delimiter)
    parsed = stimulus_lines.select("line_no", fields.alias("fields"))
    # The check sits in a filter so it cannot be pruned away; it fails the action.
    checked = parsed.where(
        F.coalesce(
            F.assert_true(
                F.size("fields") >= 2,
                F.concat(F.lit("word list line with fewer than two fields: "), F.col("line_no").cast("string")),
            ).isNull(),
            F.lit(True),
        )
    )
    return checked.select(
        "line_no",
        F.get("fields", 0).alias("word"),
        F.get("fields", 1).alias("stimulus_type"),
    )


def dictionary_scan(stimulus_lines: DataFrame, delimiter: str = config.DELIMITER) -> DataFrame:
    """word, stimulus_type: one row per distinct word, the last listing winning."""
    return (
        parsed_word_lines(stimulus_lines, delimiter)
        .groupBy("word")
        .agg(F.max_by("stimulus_type", "line_no").alias("stimulus_type"))
    )


def dictionary_conflicts(stimulus_lines: DataFrame, delimiter: str = config.DELIMITER) -> DataFrame:
    """Words listed on two or more lines, their classes in file order and the winner."""
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "stimulus_type")))
    return (
        parsed_word_lines(stimulus_lines, delimiter)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_lines"),
            ordered.alias("listed"),
            F.max_by("stimulus_type", "line_no").alias("final_type"),
            F.count_distinct("stimulus_type").alias("n_types"),
        )
        .where(F.col("n_lines") >= 2)
        .select(
            "word",
            "n_lines",
            F.transform("listed", lambda s: s["stimulus_type"]).alias("types"),
            "final_type",
            (F.col("n_types") > 1).alias("conflicting"),
        )
    )
