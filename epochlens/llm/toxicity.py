"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon is learned from labelled texts: words, and beginnings of words,
that toxic texts use far more often. A Levenshtein automaton runs over the trie
of the lexicon, so that a single pass over a word finds every term within one
edit. The words around a hit then tell abuse from quotation: each has a weight
for how often it stands near hits in toxic and in other texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Expected number of labelled texts per class that the lexicon is learned from.
TEXTS_PER_CLASS = 10_000
#: Share of toxic texts that must hold a term, and texts at least.
SHARE, LEAST = 0.02, 5
#: How many times more frequent a term is in toxic texts.
RATIO = 20.0
STEMS = (4, 5, 6)
DOUBT = 3
#: Words from this length may have one edit.
FUZZY = 5
#: Words on either side of a hit that count as its context.
CONTEXT = 4
WORD = re.compile(r"[^\W\d_]+|[\"'“”„«»‘’]")
REMEMBERED = 500_000


class Lexicon:
    """Trie of terms with a lazily built Levenshtein automaton over it.

    Terms ending in ``*`` match every word that begins with them, without
    edits. ``match`` gives the best (term, edits) for a word, or None.
    """

    def __init__(self, terms: list[str]):
        self.terms = sorted(terms)
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        self.stems: list[str | None] = [None]
        for term in self.terms:
            node = 0
            for c in term.rstrip("*"):
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                    self.stems.append(None)
                node = self.children[node][c]
            (self.stems if term.endswith("*") else self.ends)[node] = term
        self.start = self._close({(0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.found: dict[str, tuple[str, int] | None] = {}

    def _close(self, states: set[tuple[int, int]]) -> frozenset:
        """Add the states that a missing letter leads to."""
        more = {(child, 1) for node, edits in states if not edits for child in self.children[node].values()}
        return frozenset(states | more)

    def _step(self, states: frozenset, c: str) -> frozenset:
        after = set()
        for node, edits in states:
            if c in self.children[node]:
                after.add((self.children[node][c], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for child in self.children[node].values())
        return self._close(after)

    def match(self, word: str) -> tuple[str, int] | None:
        if word in self.found:
            return self.found[word]
        states, stem = self.start, None
        for c in word:
            key = (states, c)
            if key not in self.steps:
                self.steps[key] = self._step(states, c)
            states = self.steps[key]
            if not states:
                break
            stem = next((self.stems[node] for node, edits in states if not edits and self.stems[node]), stem)
        hits = [(edits, self.ends[node]) for node, edits in states if self.ends[node] and (not edits or len(self.ends[node]) >= FUZZY)]
        best = min(hits, default=None)
        result = (best[1], 0) if best and not best[0] else (stem, 0) if stem else (best[1], 1) if best else None
        if len(self.found) >= REMEMBERED:
            self.found.clear()
        if len(self.steps) >= REMEMBERED:
            self.steps.clear()
        self.found[word] = result
        return result

    def hits(self, text: str) -> Iterator[tuple[str, list[str]]]:
        """(term and edits, words around it) of each hit."""
        words = WORD.findall(text.lower())
        matches = {w: m for w in set(words) if (m := self.match(w))}
        if matches:
            for i, word in enumerate(words):
                if word in matches:
                    term, edits = matches[word]
                    near = words[max(0, i - CONTEXT) : i] + words[i + 1 : i + 1 + CONTEXT]
                    yield f"{term}~{edits}", [w for w in near if w not in matches]


class ToxicityModel:
    def __init__(self, lexicon: Lexicon, weights: dict[str, float], context: dict[str, float], none: float):
        self.lexicon, self.weights, self.context, self.none = lexicon, weights, context, none

    def score(self, text: str) -> float:
        """The chance that the text is toxic, from its strongest hit."""
        odds = self.none
        for term, near in self.lexicon.hits(text):
            known = [self.context[w] for w in near if w in self.context]
            odds = max(odds, self.weights.get(term, self.none) + (sum(known) / len(known) if known else 0.0))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", per_class: int = TEXTS_PER_CLASS, totals: dict[int, int] | None = None) -> ToxicityModel:
    """Learn from about ``per_class`` random texts of each label (1 is toxic).

    If ``labelled`` is itself a sample, ``totals`` gives the number of rows of
    each label that it was drawn from, as scores depend on how rare toxic texts
    are. Rows without text or label are ignored. Equal texts count once. Without
    toxic texts the lexicon is empty, and every text gets the same low score.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    sample = rows.sampleBy("toxic", {k: min(1.0, per_class / n) for k, n in sizes.items()}, seed=7).dropDuplicates(["text"]).persist()
    try:
        texts = Counter({r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()})
        words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
        stems = [F.transform(F.filter(words, lambda w: F.length(w) > k), lambda w: F.concat(F.substring(w, 1, k), F.lit("*"))) for k in STEMS]
        terms = (
            sample.select("toxic", F.explode(F.array_distinct(F.concat(F.filter(words, lambda w: F.length(w) > 2), *stems))).alias("term"))
            .groupBy("term")
            .agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
            .where(F.col("bad") >= max(LEAST, SHARE * texts[1]))
            .where(F.col("bad") / (texts[1] + 1) >= RATIO * (F.col("all") - F.col("bad") + 0.5) / (texts[0] + 1))
        )
        lexicon = Lexicon([r["term"] for r in terms.collect()])

        def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                seen: Counter = Counter()
                for text, toxic in zip(batch["text"], batch["toxic"]):
                    own = list(lexicon.hits(text))
                    # Beside exact terms, an edited one would look guilty by association.
                    own = [x for x in own if x[0].endswith("~0")] or own
                    seen.update({("term", t, toxic) for t, _ in own} | {("near", w, toxic) for _, near in own for w in near} | {("any", str(bool(own)), toxic)})
                yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["kind", "name", "toxic", "n"])

        counted = (
            sample.mapInPandas(features, "kind string, name string, toxic int, n long")
            .groupBy("kind", "name")
            .agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum("n").alias("all"))
            .where("kind <> 'near' or all >= 20")
            .collect()
        )
    finally:
        sample.unpersist()
    # The sample has other shares of the labels than the labelled rows.
    totals = totals or sizes
    prior = math.log((totals.get(1, 0) + 0.5) / (totals.get(0, 0) + 0.5))
    ratio = lambda bad, good: math.log((bad + 0.5) / (texts[1] + 1)) - math.log((good + 0.5) / (texts[0] + 1))
    found = {(r["kind"], r["name"]): (r["bad"], r["all"] - r["bad"]) for r in counted}
    hit = found.get(("any", "True"), (0, 0))
    # A few chance matches with an edit are weak evidence; DOUBT texts without abuse are added to each count.
    weights = {name: prior + ratio(bad, good + DOUBT * name.endswith("~1")) for (kind, name), (bad, good) in found.items() if kind == "term"}
    usual = math.log((hit[0] + 1) / (hit[1] + 1))
    context = {name: max(-2.0, min(2.0, math.log((n[0] + 1) / (n[1] + 1)) - usual)) for (kind, name), n in found.items() if kind == "near"}
    return ToxicityModel(lexicon, weights, context, min(0.0, prior + ratio(*found.get(("any", "False"), (0, texts[0])))))


def rate(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text, from 0 to 1, in the column ``out``.

    Null and empty texts get the score of a text without hits. A column that
    is called ``out`` already is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.fillna("").map(shared.value.score).astype("float64")

    return docs.withColumn(out, F.pandas_udf(run, "double")(F.col(text_col)))
