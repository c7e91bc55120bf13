"""Main text of web pages.

The standard library's parser turns a page into lines, one for each block
element, while elements that never hold the article (menus, footers, scripts,
adverts, comments) are left out. Each line has a text-to-tag ratio, which
counts more inside ``article`` and ``main`` elements. The ratios are smoothed
with a Gaussian, and the regions of the page with a line above the threshold
are the article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never part of the article.
LEFT_OUT = {
    "aside", "audio", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript",
    "object", "script", "select", "style", "svg", "template", "textarea", "video",
}
#: Elements that begin and end a line.
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol",
    "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
REGIONS = {"article", "body", "div", "main", "section", "td"}
#: Words of a class, id or role that mark an element as no part of the article.
ROLES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|menu|modal"
    r"|nav\w*|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[^a-z])"
)
SIGMA = 1.0
#: How much more the lines of ``article`` and ``main`` elements count.
WEIGHT = 1.5
#: A line is content from this share of the mean smoothed ratio.
THRESHOLD = 0.5


class _Lines(HTMLParser):
    """Collects (region, inside an article, text, number of tags) per line."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, bool, str, int]] = []
        self.open: list[tuple[str, bool, int, bool]] = []  # tag, left out, region, in an article
        #: Places in ``open`` of each tag, and of the elements that end tags inside them don't reach beyond.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.closed: list[int] = [-1]
        self.rooms: list[int] = [-1]
        self.text: list[str] = []
        self.tags = self.regions = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            _, _, region, article = self.open[-1] if self.open else ("", False, 0, False)
            self.lines.append((region, article, text, max(self.tags, 1)))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        _, out, region, article = self.open[-1] if self.open else ("", False, 0, False)
        self.tags += not out
        if tag in BLOCKS or tag in LEFT_OUT:
            self.end_line()
        elif tag == "br" and not out:
            self.text.append(" ")
        if tag in VOID:
            return
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        out = out or tag in LEFT_OUT or tag == "header" and not article or tag not in ("html", "body", "article", "main") and bool(ROLES.search(marks))
        if tag in REGIONS and not article:
            self.regions += 1
            region = self.regions
        for places in self.kinds(tag):
            places.append(len(self.open))
        self.open.append((tag, out, region, article or tag in ("article", "main")))

    def kinds(self, tag: str) -> list[list[int]]:
        return [self.places[tag], *([self.closed] if tag in LEFT_OUT else []), *([self.rooms] if tag in REGIONS else [])]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in LEFT_OUT:
            self.end_line()
        wall = self.closed[-1] if tag in BLOCKS or tag in LEFT_OUT else max(self.closed[-1], self.rooms[-1])
        if self.places[tag] and self.places[tag][-1] >= wall:
            for _ in range(len(self.open) - self.places[tag][-1]):
                for places in self.kinds(self.open.pop()[0]):
                    places.pop()

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def _smooth(ratios: np.ndarray) -> np.ndarray:
    reach = int(3 * SIGMA)
    bell = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    return np.convolve(ratios, bell)[reach:-reach] / np.convolve(np.ones(len(ratios)), bell)[reach:-reach]


def main_text(html: str) -> str:
    """The article's blocks, one per line; empty if the page has no text."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.lines
    if not lines:
        return ""
    ratios = np.array([len(text) / tags * (WEIGHT if article else 1) for _, article, text, tags in lines])
    # An article element stands for itself: a teaser isn't carried by the long text beside it.
    parts = np.array([region if article else 0 for region, article, _, _ in lines])
    order = np.argsort(parts, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(parts[order])) + 1):
        ratios[own] = _smooth(ratios[own])
    floor = THRESHOLD * ratios.mean()
    kept = {line[0] for line, ratio in zip(lines, ratios) if ratio >= floor}
    return "\n".join(text for region, _, text, _ in lines if region in kept)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the page's ``text`` and its length ``n_chars`` in place of the HTML.

    Null and empty pages give an empty text. All other columns stay, but for
    any that are called ``text`` or ``n_chars`` already.
    """

    def run(htmls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in htmls:
            yield batch.fillna("").map(main_text)

    text = F.pandas_udf(run, "string")
    found = pages.withColumn("text", text(F.col(html_col)))
    return found.drop(*{html_col} - {"text"}).withColumn("n_chars", F.length("text").cast("long"))
