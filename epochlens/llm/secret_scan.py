"""Secrets in texts: known formats, and strings that nothing near them explains.

Known formats are assignments to sensitive names, access keys and long hex
strings. Other strings near a sensitive word are judged by novelty: the bytes
that the string adds to a Zstandard frame whose dictionary holds the text
around it and common identifiers. Words and identifiers compress well against
it; random keys don't. A string that is reported makes its neighbours suspicious
in turn, so a list of keys is judged to its end.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "novel"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Words near which an unexplained string is suspicious.
SENSITIVE = re.compile(
    r"(?i:passw(?:or)?d|passphrase|secret|token|api[ _-]?key|private[ _-]?key|credential|authorization|bearer)(?i:s?)(?![a-z]|(?<=[A-Z])[A-Z])", re.ASCII
)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
DIGIT, LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
#: Identifiers that code uses near sensitive words.
IDENTIFIERS = (
    b"password passwd passphrase secret token access_token refresh_token api_key apikey private_key public_key client_id "
    b"client_secret credentials authorization bearer username user_name config settings environment example placeholder "
    b"changeme undefined null None true false get_secret set_token validate_token http:// https:// www. .com .org 0123456789 "
    b"abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ "
)
#: Characters between a string and the word or secret that makes it suspicious.
REACH = 60
AROUND = 400
#: Added bytes per character from which a string counts as unexplained.
NOVELTY = 0.8


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes that text[start:end] adds to what surrounds it, per character."""
    near = (text[max(0, start - AROUND) : start] + text[end : end + AROUND]).encode("utf-8", "replace")
    words = zstandard.ZstdCompressionDict(IDENTIFIERS + near, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    press = zstandard.ZstdCompressor(level=3, dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False)
    return (len(press.compress(text[start:end].encode())) - len(press.compress(b""))) / (end - start)


def _unexplained(text: str, strings: list[tuple[int, int]], near: list[tuple[int, int]]) -> set[tuple[int, int]]:
    """The novel ones of ``strings`` that lie near a place in ``near`` or near each other.

    One pass looks for what stands before a string, one for what stands behind
    it. Both are sorted, so each pass meets every place once.
    """
    judged: dict[tuple[int, int], bool] = {}

    def novel(span: tuple[int, int]) -> bool:
        if span not in judged:
            judged[span] = novelty(text, *span) >= NOVELTY
        return judged[span]

    last, at = -REACH - 1, 0
    for span in strings:
        while at < len(near) and near[at][0] < span[1]:
            last, at = max(last, near[at][1]), at + 1
        if span[0] - last <= REACH and novel(span):
            last = span[1]
    last, at = len(text) + REACH + 1, len(near) - 1
    for span in reversed(strings):
        while at >= 0 and near[at][1] > span[0]:
            last, at = min(last, near[at][0]), at - 1
        if last - span[1] <= REACH and novel(span):
            last = span[0]
    return {span for span, new in judged.items() if new}


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then by kind as listed."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    words = [m.span() for m in SENSITIVE.finditer(text)]
    near = sorted(words + [(a, b) for kind, a, b in found if kind != "hex"])
    if near:
        known = sorted((a, b) for _, a, b in found)
        starts, ends = [a for a, _ in known], list(accumulate((b for _, b in known), max))
        strings = []
        for m in CANDIDATE.finditer(text):
            before = bisect_left(starts, m.end())
            if not (before and ends[before - 1] > m.start()) and DIGIT.search(m[0]) and LETTER.search(m[0]):
                strings.append(m.span())
        found += [("novel", *span) for span in _unexplained(text, strings, near)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def scan(docs: DataFrame, text_col: str = "text", out: str = "secrets") -> DataFrame:
    """``docs`` with the secrets of each whole text in the column ``out``.

    Null and empty texts have none. A column that is called ``out`` already
    is replaced; all others stay as they are.
    """

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.fillna("").map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)])

    return docs.withColumn(out, F.pandas_udf(run, "array<struct<kind:string,start:int,end:int>>")(F.col(text_col)))


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret of ``text_col`` replaced by ``mark``; null texts stay null."""

    def hide(text: str | None) -> str | None:
        if text is None:
            return None
        parts, at = [], 0
        for _, start, end in find_secrets(text):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(hide)

    return docs.withColumn(text_col, F.pandas_udf(run, "string")(F.col(text_col)))
