"""Language identification, with spans for texts that mix languages.

The script of a word's first letter narrows the candidate languages. Each word
then has a score per language from its character trigrams, and a Viterbi pass
over the words, where changing the language costs ``SWITCH``, labels the text.
The prediction is the language with most letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Expected number of training texts taken from each language.
TEXTS_PER_LANGUAGE = 2000
#: Log-likelihood that a change of language must gain.
SWITCH = 12.0
BUCKETS = 1 << 15
WORD = re.compile(r"[^\W\d_]+")
SLICE_CHARS = 1_000_000

#: First code point of the ranges that matter, with the script that starts there.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
]
_STARTS = np.array([x for x, _ in SCRIPTS], dtype=np.uint32)
_NAMES = sorted({x for _, x in SCRIPTS})
_KINDS = np.array([_NAMES.index(x) for _, x in SCRIPTS])


def _trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of all words, where each word's begin, and each word's script."""
    codes = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    begin = np.cumsum(sizes + 2) - sizes - 2
    whole = np.ones(len(codes), bool)
    whole[begin + sizes] = whole[begin + sizes + 1] = False
    padded = np.r_[codes, np.zeros(2, np.uint32)].astype(np.uint64)
    grams = padded[:-2] * np.uint64(0x9E3779B1) + padded[1:-1] * np.uint64(0x85EBCA77) + padded[2:] * np.uint64(0xC2B2AE3D)
    grams = ((grams ^ (grams >> np.uint64(15))) * np.uint64(0x27D4EB2F) >> np.uint64(13)) % np.uint64(BUCKETS)
    scripts = _KINDS[np.searchsorted(_STARTS, codes[begin + 1], side="right") - 1]
    return grams[whole].astype(np.int64), np.cumsum(sizes) - sizes, scripts


class LanguageModel:
    """Trigram log-probabilities and usual scripts of each language."""

    def __init__(self, languages: list[str], grams: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        counts = grams + 0.1
        self.weights = np.log(counts / counts.sum(0)).astype(np.float32)
        self.barred = np.where(scripts >= 0.01 * np.maximum(scripts.sum(0), 1), 0.0, -30.0).astype(np.float32)

    def word_scores(self, words: list[str]) -> np.ndarray:
        grams, first, scripts = _trigrams(words)
        scores = np.add.reduceat(self.weights[grams], first, axis=0) + self.barred[scripts]
        scores -= scores.max(1, keepdims=True)
        scores[(self.barred[scripts] < 0).all(1)] = 0
        return scores

    def label(self, texts: list[str]) -> list[tuple[str, float, list[dict]]]:
        """(language, share of letters in it, spans in code points) of each text."""
        found = [WORD.findall(t.lower()) for t in texts]
        # Signs such as "½" count as word characters, but a text of them alone has no language.
        found = [w if any(c.isalpha() for x in w for c in x) else [] for w in found]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        if not self.languages or not sizes.sum():
            return [(UNKNOWN, 0.0, [])] * len(texts)
        ids, words = pd.factorize(np.array([w for own in found for w in own], dtype=object))
        letters = np.fromiter(map(len, words), np.int64, len(words))[ids]
        labels = _viterbi(self.word_scores(list(words)), ids, sizes)
        width = len(self.languages)
        owner = np.repeat(np.arange(len(texts)), sizes)
        totals = np.bincount(owner * width + labels, letters, len(texts) * width).reshape(-1, width)
        best, sums, ends = totals.argmax(1), totals.sum(1), np.cumsum(sizes)
        result = []
        for i, text in enumerate(texts):
            if not sizes[i]:
                result.append((UNKNOWN, 0.0, []))
                continue
            own = labels[ends[i] - sizes[i] : ends[i]]
            spans = [{"lang": self.languages[own[0]], "start": 0, "end": len(text)}]
            if (changes := np.flatnonzero(own[1:] != own[:-1]) + 1).size:
                at = [m.start() for m in WORD.finditer(text)] if len(text) == len(text.lower()) else []
                at = at if len(at) == len(own) else [m.start() for m in WORD.finditer(text.lower())]
                cuts = [0, *(at[c] for c in changes), len(text)]
                spans = [{"lang": self.languages[own[k]], "start": a, "end": b} for k, a, b in zip([0, *changes], cuts, cuts[1:])]
            result.append((self.languages[best[i]], float(totals[i, best[i]] / sums[i]), spans))
        return result


def _viterbi(scores: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The best label of every word; all texts of the batch advance together, longest first."""
    order = np.argsort(-sizes, kind="stable")
    begin = (np.cumsum(sizes) - sizes)[order]
    live = np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left")
    back = np.zeros((len(ids), scores.shape[1]), np.uint8 if scores.shape[1] < 256 else np.int32)
    own = np.arange(scores.shape[1], dtype=back.dtype)
    value = np.zeros((len(sizes), scores.shape[1]), np.float32)
    for t, k in enumerate(live):
        at, now = begin[:k] + t, value[:k]
        change = now.max(1, keepdims=True) - SWITCH
        stay = now >= change
        back[at] = np.where(stay, own, now.argmax(1)[:, None])
        np.maximum(now, change, out=now)
        now += scores[ids[at]]
    labels = np.zeros(len(ids), np.int64)
    state = value.argmax(1)
    for t in range(len(live) - 1, -1, -1):
        k = live[t]
        at = begin[:k] + t
        labels[at] = state[:k]
        state[:k] = back[at, state[:k]]
    return labels


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` random texts of each language.

    Rows without text or language are ignored; without any row left, the
    model knows no language and labels everything ``und``.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = [w for t in texts for w in WORD.findall(t.lower())]
                if words:
                    grams, _, scripts = _trigrams(words)
                    both = np.r_[np.bincount(grams, minlength=BUCKETS), np.bincount(scripts, minlength=len(_NAMES))]
                    used = np.flatnonzero(both)
                    yield pd.DataFrame({"lang": lang, "feature": used, "n": both[used]})

    sample = rows.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in sizes.items()}, seed=7)
    totals = sample.mapInPandas(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros((BUCKETS + len(_NAMES), len(languages)))
    table[totals["feature"], [languages.index(x) for x in totals["lang"]]] = totals["n"]
    return LanguageModel(languages, table[:BUCKETS], table[BUCKETS:])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, lang_pred, score, spans) for each row, from the text alone.

    Null texts and texts without letters are ``und`` with score 0 and no
    spans. Between languages with equally many letters the first in order
    wins. Repeated rows give repeated results.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("")
            for _, part in texts.groupby(texts.str.len().cumsum() // SLICE_CHARS):
                found = known.value.label(part.tolist())
                yield pd.DataFrame({"id": batch["id"][part.index], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found], "spans": [x[2] for x in found]})

    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInPandas(run, f"id {kind}, lang_pred string, score double, spans array<struct<lang:string,start:int,end:int>>")
        .withColumnRenamed("id", id_col)
    )
