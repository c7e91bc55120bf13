"""Conversation repair, whitening and MinHash groups against brute-force versions."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from epochlens.llm import conversation_repair, minhash_dedup, ngram_jaccard, whitening

SPACES = " \t\n\x0b\x0c\r"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(codes: str) -> tuple[int, str]:
    """Cost and letters of the best edits, from all edits of each turn in every state."""
    best = {"": (0, "")}

    def inserted(found):
        for _ in range(3):
            for state, (cost, letters) in list(found.items()):
                option = (cost + 5, letters + "I")
                found[NEXT[state]] = min(found.get(NEXT[state], option), option)
        return found

    for code in codes:
        later = {}
        for state, (cost, letters) in inserted(best).items():
            options = [(state, 2, "D")]
            if not code.isdigit():
                extra, role = 5 * code.isupper(), code.lower()
                options.append((NEXT[state], extra + 1, "R"))
                if role == NEXT[state] or (role == "s" and state == ""):
                    options.append((role, extra, "K"))
            for after, more, letter in options:
                option = (cost + more, letters + letter)
                later[after] = min(later.get(after, option), option)
        best = later
    return min(v for k, v in inserted(best).items() if k in ("", "a"))


@pytest.mark.parametrize("run", [1, 3, 100])
def test_edits_are_the_cheapest_and_first_in_order(run):
    rng = random.Random(5)
    texts = ["".join(x) for n in range(4) for x in itertools.product("suaxUA1", repeat=n)] + ["".join(rng.choices(conversation_repair.CODES, k=rng.randrange(4, 30))) for _ in range(300)]
    for codes in filter(None, texts):
        runs = [codes[i : i + run] for i in range(0, len(codes), run)]
        measured = [[conversation_repair._forward(r, p) for p in range(4)] for r in runs]
        cost, states = conversation_repair.crossings([([c for v in m for c in v[0]], [k for v in m for k in v[1]]) for m in measured])
        letters = "".join(x for r, p, q in zip(runs, states, states[1:]) for _, x in conversation_repair.edits(r, p, q))
        assert (cost, letters + conversation_repair._END[states[-1]][1]) == cheapest(codes), codes


def test_repaired_conversations_are_sound(spark):
    # Made-up chats with nulls, a repeated turn, an unknown role and one without anything to keep.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 2, "user", "Are you there?"), (1, 5, "assistant", "Yes."),
        (2, None, None, None), (2, 3, "tool", "  \n"),
        (3, 0, "assistant", "Hello."), (3, 1, "user", "Good"), (3, 2, "assistant", "x" * 100_000 + "."),
        (None, 0, "user", "Who?"), (None, 1, "assistant", "Me."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("position", F.lit("clash"))
    found = conversation_repair.repair(turns)
    report = {r.conv_id: r for r in found.report.collect()}
    assert (report[1].audit, report[1].cost, report[1].gaps, report[1].duplicate, report[1].illegal) == ("KDDKK", 4, 2, 1, 2)
    assert (report[2].audit, report[2].cost, report[2].blank, report[2].gaps) == ("DD", 4, 2, 0)
    assert report[3].truncated == 1 and report[3].cost == cheapest("aUa")[0]
    assert report[None].audit == "KK" and report[None].cost == 0
    chats = {}
    for r in found.turns.orderBy("conv_id", "position", "part").collect():
        chats.setdefault(r.conv_id, []).append(r)
    assert [(r.role, r.text) for r in chats[1]] == [("system", "Be brief."), ("user", "Are you there?"), ("assistant", "Yes.")]
    assert 2 not in chats
    for own in chats.values():
        roles = [r.role[0] for r in own]
        roles = roles[1:] if roles[0] == "s" else roles
        assert roles == ["u", "a"] * (len(roles) // 2)
    assert conversation_repair.repair(turns.limit(0)).report.count() == 0


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [5, 5, 5, 1, 1], [5, 5 - 1e-9, 5 - 1e-6, 1, 1 - 1e-12], [1e6, 1, 1e-6, 0, 0]])
def test_eigenvectors_of_clustered_eigenvalues(values):
    q = np.linalg.qr(np.random.default_rng(2).normal(size=(5, 5)))[0]
    matrix = (q * np.array(values, float)) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.eigenvectors(matrix)
    assert np.abs(axes.T @ axes - np.eye(5)).max() < 1e-14
    assert np.abs(matrix @ axes - axes * found).max() < 1e-14 * max(values)
    assert list(found) == sorted(found, reverse=True)


def test_whitened_vectors_against_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(200)]
    odd = [(200, None), (201, []), (202, [1.0] * 5), (203, [math.nan] + [0.0] * 5), (204, [None] + [0.0] * 5), (205, [math.inf] + [0.0] * 5), (None, vectors[0][1]), (7, vectors[7][1])]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("component", F.lit(1))
    model = whitening.fit(rows)
    found = whitening.whiten(rows, model).collect()
    x = np.floor(256 * np.array([v for _, v in vectors]))
    off = x - x.mean(0)
    values, axes = np.linalg.eigh(off.T @ off / 200)
    white = (off @ axes / np.sqrt(values))[:, ::-1]
    assert len(found) == 202 * 4 and model.n == 200 and model.identity_error < 1e-12
    for r in found:
        i = r.vec_id or 0
        assert abs(r.whitened) == pytest.approx(abs(white[i, r.component - 1]), abs=1e-9)
        assert r.deviation == sum((200 * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(0)))
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum())


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert [(r.component, r.deviation, r.whitened) for r in whitening.whiten(same, whitening.fit(same)).where("vec_id = 1").collect()] == [(1, 0, None), (2, 0, None)]
    assert whitening.whiten(same.limit(0), whitening.fit(same.limit(0))).count() == 0


def test_minhash_groups_against_all_pairs(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passage = [word() for _ in range(60)]
    texts: list = [None, "", " \n", "one two", "ONE\ttwo", "one two three"]
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(30, 150))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(8)):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    # Many texts share a passage and little else.
    texts += [" ".join(passage + [word() for _ in range(rng.randrange(5, 60))]) for _ in range(60)]
    rng.shuffle(texts)

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("id", F.lit("clash"))
    found = {r.doc_id: r for r in minhash_dedup.near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(sets[i]), g, g == i) for i, g in enumerate(group)}
    exact = {r.doc_id: r.component_id for r in ngram_jaccard.near_duplicates(docs, width=4).collect()}
    assert exact == dict(enumerate(group))
    assert minhash_dedup.near_duplicates(docs.limit(0)).count() == 0
