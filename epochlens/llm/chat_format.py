"""Training text for chat models, built from turns with Spark expressions only.

Turns of a conversation are sorted, neighbours of the same role share one
message, and the text is joined together. Each message is

    <|im_start|>role<|im_sep|>text<|im_sep|>text of the next turn<|im_end|>

Control strings inside roles and texts, those of other common templates
included, get a backslash after their first character, and backslashes are
doubled, so that texts can be read back exactly and can't end a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings without their first character: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL = r"(<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learn: str = "assistant",
) -> DataFrame:
    """(conv_col, formatted, segments) for each conversation.

    ``segments`` cuts ``formatted`` into pieces (text, loss); ``loss`` marks
    the texts of the role ``learn``, which a model is trained to produce.
    Null roles and texts count as empty. Turns are ordered by number, nulls
    first, then by role and text; repeated rows are repeated turns. Rows
    without a conversation form one together.
    """
    rows = turns.select(
        F.col(conv_col).alias(conv_col),
        F.struct(
            F.col(turn_col).alias("turn"),
            F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
        ).alias("t"),
    )
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    fixed = lambda text: piece(text, F.lit(False))

    def segments(turn: Column, i: Column) -> Column:
        before, after = F.get(F.col("turns.role"), i - 1), F.get(F.col("turns.role"), i + 1)
        opening = F.when(before.eqNullSafe(turn["role"]), F.lit(SEP)).otherwise(F.concat(F.lit(START), escape(turn["role"]), F.lit(SEP)))
        closing = F.when(after.eqNullSafe(turn["role"]), F.lit("")).otherwise(F.lit(END))
        return F.array(fixed(opening), piece(escape(turn["text"]), turn["role"] == learn), fixed(closing))

    return (
        rows.groupBy(conv_col)
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
        .withColumn("segments", F.filter(F.flatten(F.transform("turns", segments)), lambda s: s["loss"] | (s["text"] != "")))
        .select(conv_col, F.array_join("segments.text", "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    messages = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda m: m != "")

    def turns(message: Column) -> Column:
        parts = F.split(F.substring(message, len(START) + 1, 2**31 - 1), r"<\|im_sep\|>", -1)
        role = unescape(F.get(parts, F.lit(0)))
        return F.transform(F.slice(parts, F.lit(2), F.size(parts)), lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))

    return F.flatten(F.transform(messages, turns))
