"""Near duplicates, benchmark leaks, licences and fingerprints."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from epochlens.llm import decontaminate, fingerprint, license_scan, ngram_jaccard, queries
from epochlens.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, n long"


def by_comparing_all(texts):
    """component and set size per id, from every pair that shares a shingle."""
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()
    group = {k: k for k in sets}

    def find(k):
        while group[k] != k:
            k = group[k]
        return k

    holders = {}
    for k, own in sets.items():
        for s in own:
            holders.setdefault(s, set()).add(k)
    seen = set()
    for k, own in sets.items():
        for other in {x for s in own for x in holders[s] if x > k} - seen:
            both = len(own & sets[other])
            if 100 * both >= 80 * (len(own) + len(sets[other]) - both):
                a, b = sorted((find(k), find(other)))
                group[b] = a
    return {k: (len(sets[k]), find(k)) for k in sets}


def results(frame):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in frame.collect()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = {0: None, 1: "", 2: " \n", 3: "one two", 4: "ONE  two", 5: "one two three", 6: "É é", 7: "é é"}
    shared = rng.choices(words, k=40)
    for base in range(12):
        first = rng.choices(words, k=rng.choice([6, 12, 40, 90])) + (shared if base % 3 == 0 else [])
        for _ in range(rng.choice([1, 4, 25])):
            copy = list(first)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts[len(texts)] = " ".join(copy)
    rows = [(k, t, None, k) for k, t in texts.items()]
    assert results(ngram_jaccard.near_duplicates(spark.createDataFrame(rows, DOCS))) == by_comparing_all(texts)


def test_groups_of_the_document_table(spark, sf01):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    assert results(queries.near_duplicate_groups(spark, sf01)) == by_comparing_all(texts)


def test_no_documents_have_no_groups(spark):
    empty = spark.createDataFrame([], DOCS)
    assert ngram_jaccard.near_duplicates(empty).count() == 0
    assert ngram_jaccard.without_near_duplicates(empty).columns == empty.columns


def test_one_copy_stays_with_all_its_columns(spark):
    rows = [(1, "a b c d e f", "x", 0), (2, "a b c d e f", None, 0), (3, None, None, None), (4, "", "y", 1)]
    kept = ngram_jaccard.without_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4] and kept.columns == ["doc_id", "text", "lang", "n"]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (5, 5)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}


ITEMS = [
    (1, "A train leaves Boston at 7 and travels 120 km in 3 hours towards Albany before it stops again."),
    (2, "Why do the leaves of these old trees turn red so early in some years but not in others?"),
    (3, "Too short"),
    (4, None),
]


@pytest.mark.parametrize(
    "text, found",
    [
        (f"Some words before. {ITEMS[0][1]} Some words behind.", {(1, True)}),
        (ITEMS[0][1].replace("120", "95").replace("Boston", "Denver"), {(1, False)}),
        (ITEMS[1][1].upper(), {(2, True)}),
        (" ".join(ITEMS[1][1].split()[:9]), set()),
        ("Too short", set()),
        ("A train leaves early and these old trees turn red.", set()),
        (None, set()),
        ("", set()),
    ],
)
def test_benchmark_items_are_found_with_other_values(spark, text, found):
    docs = spark.createDataFrame([(9, text, None, 1), (9, text, None, 1)], DOCS)
    leaks = decontaminate.find_leaks(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()
    assert {(r["item_id"], r["same_values"]) for r in leaks} == found


NUMBERS = "Which number comes next in this row: 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024, 2048, 4096, 8192, 16384, 32768, 65536, 131072, 262144, 524288"
ANNA = "Anna has 12 apples. Anna gives 5 to Ben. Anna buys 3 more. How many apples does Anna have now?"


@pytest.mark.parametrize(
    "item, text, same",
    [
        # A word put in or left out, a name of two words, a changed word in a short item.
        (ITEMS[1][1], ITEMS[1][1].replace("trees turn", "trees often turn"), True),
        (ITEMS[1][1], ITEMS[1][1].replace("turn ", ""), True),
        (ITEMS[0][1], ITEMS[0][1].replace("Boston", "New York"), False),
        ("Why do old trees lose all of their green leaves so early?", "Why do old trees lose all of the green leaves so early?", True),
        # Names that begin sentences and lines.
        (ANNA, ANNA.replace("Anna", "Olga"), False),
        (ANNA, ANNA.replace(" ", "\n"), True),
        (ANNA, ANNA.upper(), True),
        # Mostly numbers.
        (NUMBERS, f"Before. {NUMBERS} Behind.", True),
        (NUMBERS, " ".join(str(i * 7) for i in range(40)), None),
    ],
)
def test_changed_items_are_found(spark, item, text, same):
    docs = spark.createDataFrame([(1, text, None, 0)], DOCS)
    leaks = decontaminate.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [r["same_values"] for r in leaks] == ([] if same is None else [same])


def test_one_old_value_with_two_new_ones_is_no_leak(spark):
    item = [(1, "With 7 apples in the first basket and 7 apples in the second one there are enough.")]
    docs = [(1, item[0][1].replace("7", "9"), None, 0), (2, item[0][1].replace("7", "9", 1).replace("7", "4"), None, 0)]
    leaks = decontaminate.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(item, "item_id long, text string"))
    assert [r["doc_id"] for r in leaks.collect()] == [1]


def test_no_benchmark_keeps_everything(spark):
    docs = spark.createDataFrame([(1, "a b c", None, 0)], DOCS)
    assert decontaminate.without_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 1


def test_whole_licences_are_found_in_any_spelling(spark):
    mit = license_scan.TEXTS["MIT"]
    docs = [
        (1, f"Copyright (c) 2020 A. Person\n\n{mit.upper()}", None, 0),
        (2, "Words.\nLicenced under the apache licence version 2.0\nMore.", None, 0),
        (3, mit[:200], None, 0),
        (4, None, None, 0),
        (5, "", None, 0),
        (6, f"Words.\n\n{mit}\n\nMore.", None, 0),
        (7, "Some text that is licensed under the MIT License.", None, 0),
        (8, f"MIT License\n\nCopyright (c) 2020 A. Person\n\n{mit}\n", None, 0),
        (9, "© 2020 A. Person\nReleased under\nthe MIT License.\n\nMore.", None, 0),
    ]
    found = license_scan.scan(spark.createDataFrame(docs, DOCS), license_scan.known_licenses(spark)).collect()
    assert {(r["doc_id"], r["license"], r["whole_text"]) for r in found if r["license"] != "reserved"} == {
        (1, "MIT", True),
        (2, "Apache-2.0", False),
        (6, "MIT", False),
        (8, "MIT", True),
        (9, "MIT", False),
    }


def test_long_licences_are_found_inside_documents(spark):
    known = license_scan.known_licenses(spark)
    long = [r for r in known.collect() if len(r["text"].split()) >= 25]
    assert {r["license"] for r in long} == {"AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0"}
    docs = [(i, "Words.\n" + "".join(f" * {line}\n" for line in r["text"].split("\n")) + "More.", None, 0) for i, r in enumerate(long)]
    # The usual line breaks put the word "copyright" first.
    docs.append((-1, license_scan.TEXTS["ISC"].replace("above copyright", "above\ncopyright"), None, 0))
    found = {(r["doc_id"], r["license"]): r["n_places"] for r in license_scan.scan(spark.createDataFrame(docs, DOCS), known).collect()}
    assert all(found[i, r["license"]] == 1 for i, r in enumerate(long)) and found[-1, "ISC"] == 1


def test_fingerprints_tell_equal_edited_and_other_texts(spark):
    lines = [f"Line {i} holds {i * i} and {hashlib.md5(str(i).encode()).hexdigest()}." for i in range(60)]
    edited = lines[:30] + ["An inserted line."] + lines[30:]
    rows = [("\n".join(lines), "\n".join(lines)), ("\n".join(lines), "\n".join(edited)), ("\n".join(lines), "other words"), (None, ""), ("", "a")]
    a, b = fingerprint.fingerprint(F.col("a")), fingerprint.fingerprint(F.col("b"))
    made = spark.createDataFrame(rows, "a string, b string").select(a.alias("a"), b.alias("b"))
    got = made.select("a", "b", fingerprint.likeness(F.col("a"), F.col("b")).alias("x"), fingerprint.edited_sections(F.col("b"), F.col("a")).alias("s")).collect()
    assert got[0]["x"] == 1.0 and got[0]["a"] == got[0]["b"] and got[0]["s"] == []
    assert 0.9 < got[1]["x"] < 1.0 and 1 <= len(got[1]["s"]) <= 2
    assert got[2]["x"] < 0.1 and got[3]["x"] == 1.0 and got[4]["x"] == 0.0


def test_an_edit_is_found_by_walking_down_from_the_root(spark):
    lines = [f"Line {i} holds {hashlib.md5(str(i).encode()).hexdigest()}." for i in range(60)]
    changed = [*lines[:30], "Another line.", *lines[31:]]
    a, b = (fingerprint.fingerprint(F.lit("\n".join(x))) for x in (changed, lines))
    row = spark.range(1).select(a.alias("a"), b.alias("b")).select("a", fingerprint.edited_paragraphs(F.col("a"), F.col("b")).alias("new")).first()
    (place,) = row["new"]
    sections = [s.split(">")[1].strip(";").split(";") for s in row["a"].split("=")[1].split("/")]
    assert sum(map(len, sections[: place["section"]])) + place["paragraph"] == 30
    # Each node's digest is made from what is below it.
    bodies = [s.split(">")[1] for s in row["a"].split("=")[1].split("/")]
    digests = [hashlib.sha256(s.encode()).hexdigest() for s in bodies]
    assert [s.split(">")[0] for s in row["a"].split("=")[1].split("/")] == [d[:16] for d in digests]
    assert row["a"].split("=")[0] == hashlib.sha256("".join(digests).encode()).hexdigest()


def test_long_unrelated_texts_are_unlike(spark):
    text = lambda seed: F.array_join(F.transform(F.sequence(F.lit(1), F.lit(30_000)), lambda i: F.md5(F.concat(F.lit(seed), i.cast("string")))), " ")
    a, b = fingerprint.fingerprint(text("a")), fingerprint.fingerprint(text("b"))
    assert spark.range(1).select(a.alias("a"), b.alias("b")).select(fingerprint.likeness(F.col("a"), F.col("b"))).first()[0] < 0.01
