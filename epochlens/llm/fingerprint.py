"""Merkle fingerprints of documents.

A text's lines are its paragraphs, the leaves of the tree. A paragraph whose
hash is divisible by ``SECTION`` ends a section, so that an inserted line
doesn't move the borders behind it. A section's digest is made from those of
its paragraphs, and the root from those of the sections. Equal roots mean equal
texts; where roots differ, the branches that differ locate the edits.

To compare texts by likeness, each paragraph also has the short digests of its
pieces, cut at white space after up to ``PIECE`` characters. A fingerprint is
written as

    root=section>paragraph:piece.piece;paragraph:piece/section>paragraph:piece
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = 32
SECTION = 4
#: Hex digits of a piece, and of a paragraph or section.
PIECE_DIGITS = 8
NODE_DIGITS = 16


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text of any length; null counts as empty."""
    node = lambda x: F.left(F.sha2(x, 256), F.lit(NODE_DIGITS))
    short = lambda x: F.right(F.hex(F.xxhash64(x)), F.lit(PIECE_DIGITS))
    pieces = lambda line: F.regexp_extract_all(line, F.lit(rf"(?s).{{1,{PIECE}}}(?:\s+|$)|.{{1,{PIECE}}}"), F.lit(0))

    def paragraph(line: Column) -> Column:
        end = F.when(F.pmod(F.xxhash64(line), F.lit(SECTION)) == 0, "/").otherwise(";")
        return F.concat(node(line), F.lit(":"), F.array_join(F.transform(pieces(line), short), "."), end)

    def tree(sections: Column) -> Column:
        root = F.sha2(F.array_join(F.transform(sections, lambda s: F.sha2(s, 256)), ""), 256)
        return F.concat(root, F.lit("="), F.array_join(F.transform(sections, lambda s: F.concat(node(s), F.lit(">"), s)), "/"))

    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    return _with(_filled(F.split(F.array_join(F.transform(lines, paragraph), ""), "/")), tree)


def _filled(parts: Column) -> Column:
    return F.filter(parts, lambda x: x != "")


def _root(print_: Column) -> Column:
    return F.substring_index(print_, "=", 1)


def _sections(print_: Column) -> Column:
    return F.split(F.substring_index(print_, "=", -1), "/")


def _paragraphs(section: Column) -> Column:
    return _filled(F.split(F.substring_index(section, ">", -1), ";"))


def _pieces(print_: Column) -> Column:
    return F.filter(F.split(F.substring_index(print_, "=", -1), "[./;:>]"), lambda x: F.length(x) == PIECE_DIGITS)


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: the share of distinct pieces that two fingerprints have in common.

    Equal texts have 1, empty ones too; an empty and another text have 0.
    """
    x, y = _pieces(a), _pieces(b)
    both = F.size(F.array_intersect(x, y))
    union = F.size(F.array_union(x, y))
    return F.when(_root(a) == _root(b), 1.0).when(union == 0, 0.0).otherwise(both / union)


def edited_sections(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the sections of ``a`` that ``b`` has nowhere; empty for equal roots."""
    return F.array_distinct(F.transform(edited_paragraphs(a, b, whole=True), lambda x: x["section"]))


def edited_paragraphs(a: Column, b: Column, whole: bool = False) -> Column:
    """(section, paragraph) of each paragraph of ``a`` that is not in ``b``, both counted from 0.

    Walks down from the root and opens only sections that ``b`` has nowhere. A
    paragraph counts as new if none of the sections of ``b`` that ``a`` lacks
    has it. With ``whole`` all paragraphs of the opened sections are given.
    Empty for equal roots. The work grows with the paragraphs times the edits.
    """

    def opened(v: Column) -> Column:
        numbered = F.transform(v["own"], lambda s, i: F.struct(i.alias("section"), s.alias("body")))
        inside = lambda s: F.transform(_paragraphs(s["body"]), lambda p, j: F.struct(s["section"].alias("section"), j.alias("paragraph"), p.alias("body")))
        found = F.flatten(F.transform(F.filter(numbered, lambda s: F.array_contains(v["new"], s["body"])), inside))
        return found if whole else F.filter(found, lambda p: ~F.array_contains(v["old"], p["body"]))

    x, y = _sections(a), _sections(b)
    old = F.flatten(F.transform(F.array_except(y, x), _paragraphs))
    sides = F.struct(x.alias("own"), F.array_except(x, y).alias("new"), old.alias("old"))
    places = F.transform(_with(sides, opened), lambda p: F.struct(p["section"].alias("section"), p["paragraph"].alias("paragraph")))
    return F.when(_root(a) == _root(b), F.slice(places, 1, 0)).otherwise(places)
