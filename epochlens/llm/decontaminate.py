"""Benchmark passages in documents, changed numbers and names included.

Texts become templates: numbers, units and capitalised words turn into typed
placeholders, all other words into lower case. A second template keeps names as
lower-case words, for copies in other letter case. The longest pair of words in
each window of a benchmark item is an anchor; documents with too few anchors of
every item are clean. For the others, windows of template words are joined by hash.
The item's words in matching windows at neighbouring offsets are counted, so
that words may be changed, added or left out between them. Then the values in
the placeholders are compared: a question asked again with other values has one
new value for each old one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlens.llm.tables import keep_ids, stored

WIDTH = 8
#: Items with fewer words match too much to tell anything.
SHORTEST = 5
#: Share of an item's words that a document must have in matching windows.
COVERAGE = 0.5
#: Benchmark windows up to this number (16 bytes each) are sent to every task.
BROADCAST_WINDOWS = 2_000_000

UNITS = "km|cm|mm|m|miles?|feet|ft|inch(?:es)?|kg|g|mg|lbs?|pounds?|tons?|l|ml|lit(?:er|re)s?|s|ms|sec(?:onds?)?|min(?:utes?)?|h|hours?|days?|weeks?|months?|years?|euros?|dollars?|cents?|percent"
NUMBER = r"\d+(?:[.,]\d+)*"


def words(text: Column) -> Column:
    """Words and numbers in order; neighbouring capitalised words are one name.

    Names are marked with ``@``, or with ``^`` if they may only be the first
    word of a sentence, and units behind a number with ``~``.
    """
    text = F.regexp_replace(text, r"(?<![\p{L}@^])(?=\p{Lu}\p{Ll})", "^")
    text = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;]\s{1,4})\^", "@")
    text = F.regexp_replace(text, rf"(?<=\d) ?(?=(?:{UNITS})(?![\p{{L}}\p{{N}}]))", " ~")
    return F.regexp_extract_all(text, F.lit(rf"[@^]\p{{L}}+(?:\s+@\p{{L}}+)*|~?\p{{L}}+|{NUMBER}"), F.lit(0))


def _value(word: Column) -> Column:
    marked = F.substring(word, 1, 1).isin("@", "^", "~")
    return F.when(marked, F.lower(F.regexp_replace(F.regexp_replace(word, "[@^~]", ""), r"\s+", " "))).otherwise(F.lower(word))


def _template(word: Column) -> Column:
    first = F.substring(word, 1, 1)
    return F.when(first.isin("@", "^"), "@").when(first == "~", first).when(first.between("0", "9"), "#").otherwise(F.lower(word))


def _forms(listed: Column) -> Column:
    """Hashes of each word: of the template, of the template that keeps names, and of the value."""
    kept = lambda w: F.when(F.substring(w, 1, 1).isin("@", "^"), _value(w)).otherwise(_template(w))
    hashed = lambda form: F.transform(listed, lambda w: F.xxhash64(form(w)))
    return F.struct(hashed(_template).alias("template"), hashed(kept).alias("named"), hashed(_value).alias("values"))


def _hashes(forms: str, i: Column, width: Column) -> Column:
    """Hashes of a window in both templates; placeholders alone tell nothing without their values."""
    cut = lambda name: F.slice(F.col(f"{forms}.{name}"), i, width)
    name_, number, unit = (F.xxhash64(F.lit(mark)) for mark in "@#~")
    literal = lambda name: F.exists(cut(name), lambda w: (w != name_) & (w != number) & (w != unit))
    return F.array_distinct(F.array(*(F.xxhash64(F.when(literal(name), cut(name)).otherwise(cut("values")), width) for name in ("template", "named"))))


def _windows(texts: DataFrame, widths: list[int]) -> DataFrame:
    """(id, hash, at) of every window of template words."""
    listed = texts.select("id", F.explode(F.array(words(F.col("text")))).alias("words"))
    listed = listed.select("id", F.explode(F.array(_forms(F.col("words")))).alias("forms"))
    size = F.size("forms.values")
    at = lambda k: F.when(
        size >= k,
        F.flatten(F.transform(F.sequence(F.lit(1), F.greatest(size - (k - 1), F.lit(1))), lambda i: F.transform(_hashes("forms", i, F.lit(k)), lambda h: F.struct(h.alias("hash"), i.alias("at"))))),
    ).otherwise(F.array())
    return listed.select("id", F.explode(F.flatten(F.array(*(at(k) for k in widths)))).alias("w")).select("id", "w.hash", "w.at")


def _covered(starts: Column, width: Column) -> Column:
    """Number of an item's words in the windows that begin at ``starts``."""
    return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.sequence(i, i + width - 1)))))


def _anchored(texts: DataFrame, items: DataFrame, small: bool) -> DataFrame:
    """Ids of texts with anchors for windows that hold enough words of one item."""
    literal = lambda w: ~_template(w).isin("@", "#", "~")
    sized = lambda text, *parts: F.struct(F.length(text).alias("size"), F.xxhash64(*parts).alias("word"))
    alone = lambda w: sized(_value(w), F.substring_index(_value(w), " ", 1))
    together = lambda a, b: F.when(literal(a) & literal(b), sized(F.concat(a, b), F.lower(a), F.lower(b)))

    def longest(i: Column) -> Column:
        """The longest pair of literal words in the window at ``i``, else the longest literal word, else the longest value."""
        cut = F.slice("item_words", i, F.col("width"))
        pairs = F.zip_with(cut, F.slice("item_words", i + 1, F.col("width") - 1), together)
        choices = (F.filter(pairs, lambda p: p.isNotNull()), F.transform(F.filter(cut, literal), alone), F.transform(cut, alone))
        return F.coalesce(*(F.array_max(c) for c in choices))["word"]

    starts = F.sequence(F.lit(1), F.col("n_words") - F.col("width") + 1)
    anchor = lambda i: F.struct(i.alias("start"), longest(i).alias("word"))
    anchors = (
        items.select("item", "needed", "width", F.explode(F.transform(starts, anchor)).alias("a"))
        .groupBy("item", "needed", "width", "a.word")
        .agg(F.collect_list("a.start").alias("starts"))
        .select("item", "needed", "word", _covered(F.col("starts"), F.col("width")).alias("weight"))
    )
    listed = texts.select("id", F.explode(F.array(F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}+|{NUMBER}"), F.lit(0)))).alias("words"))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    found = listed.select("id", F.explode(F.array_distinct(F.concat(F.transform("words", lambda w: F.xxhash64(w)), pairs))).alias("word"))
    return (
        found.join(F.broadcast(anchors) if small else anchors, "word")
        .groupBy("id", "item", "needed", "word")
        .agg(F.first("weight").alias("weight"))
        .groupBy("id", "item", "needed")
        .agg(F.sum("weight").alias("weight"))
        .where("weight >= needed")
        .select("id")
        .distinct()
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(id_col, item_col, coverage, same_values) for each document that holds a benchmark item.

    ``coverage`` is the largest share of the item's words found in one place;
    ``same_values`` is false if the document asks with other numbers, units or
    names. Null texts, and items of fewer than SHORTEST words, match nothing.
    Repeated rows count once.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    items = items.withColumn("item_words", words(F.col("text"))).withColumn("n_words", F.size("item_words")).where(F.col("n_words") >= SHORTEST)
    n = F.col("n_words")
    # Short windows leave enough of a short item on both sides of a changed word; then nearly all words must match.
    items = items.withColumn("width", F.when(n <= WIDTH, n).when(n <= 2 * WIDTH, WIDTH // 2).otherwise(WIDTH))
    items = stored(items.withColumn("needed", F.greatest(COVERAGE * n, F.least(n - 1, F.lit(WIDTH)))).withColumn("forms", _forms(F.col("item_words"))), "items")
    widths = sorted(r[0] for r in items.select("width").distinct().collect())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    starts = F.sequence(F.lit(1), n - F.col("width") + 1)
    known = stored(
        items.select("item", "n_words", "width", "needed", "forms", F.explode(starts).alias("item_at"))
        .select("item", "n_words", "width", "needed", "item_at", F.explode(_hashes("forms", F.col("item_at"), F.col("width"))).alias("hash")),
        "benchmark",
    )
    small = known.count() <= BROADCAST_WINDOWS
    going = stored(_anchored(texts, items, small), "candidates")
    hits = _windows(keep_ids(texts, going, "id"), widths or [WIDTH]).join(F.broadcast(known) if small else known, "hash")
    # Offsets up to a quarter of the item apart share at least one of two overlapping bands.
    band = F.floor(F.col("offset") / F.greatest(F.lit(WIDTH), F.floor(n / 4)))
    joined = F.aggregate(
        F.reverse(F.array_sort(F.collect_list(F.struct(F.size("starts").alias("n"), "offset", "starts")))),
        F.array().cast("array<struct<start:int,offset:int>>"),
        # Where an item's word is found at several offsets, the one with most matches counts.
        lambda all_, x: F.concat(all_, F.transform(F.array_except(x["starts"], F.transform(all_, lambda y: y["start"])), lambda i: F.struct(i.alias("start"), x["offset"].alias("offset")))),
    )
    found = stored(
        hits.groupBy("id", "item", "n_words", "width", "needed", (F.col("at") - F.col("item_at")).alias("offset"))
        .agg(F.collect_set("item_at").alias("starts"))
        .withColumn("band", F.explode(F.array(band, band + 1)))
        .groupBy("id", "item", "n_words", "width", "needed", "band")
        .agg(joined.alias("matches"))
        .withColumn("covered", _covered(F.transform("matches", lambda m: m["start"]), F.col("width")))
        .where("covered >= needed")
        .select("id", "item", "width", "matches", (F.col("covered") / n).alias("coverage")),
        "leaks",
    )
    # The values of each match: those of the item beside those at the same places of the document.
    own = keep_ids(texts, found.select("id").distinct(), "id").distinct().select("id", F.explode(F.array(words(F.col("text")))).alias("doc_words"))
    placed = found.join(own, "id").join(items.select("item", "item_words"), "item")
    pairs = lambda m: F.arrays_zip(
        F.slice("item_words", m["start"], F.col("width")).alias("old"),
        F.slice("doc_words", m["start"] + m["offset"], F.col("width")).alias("new"),
    )
    valued = F.filter(F.array_distinct(F.flatten(F.transform("matches", pairs))), lambda s: s["old"].rlike("^[@^~0-9]"))
    slots = F.array_distinct(F.transform(valued, lambda s: F.struct(_value(s["old"]).alias("old"), _value(s["new"]).alias("new"), s["old"].startswith("^").alias("first"))))
    checked = placed.withColumn("slots", F.explode(F.array(slots)))
    # The first word of a sentence may be no name at all, and be changed in one place only.
    firm = F.filter("slots", lambda s: ~s["first"])
    consistent = F.size(firm) == F.size(F.array_distinct(F.transform(firm, lambda s: s["old"])))
    same = ~F.exists("slots", lambda s: s["old"] != s["new"])
    return (
        checked.where(consistent)
        .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col))
        .agg(F.max("coverage").alias("coverage"), F.max(same).alias("same_values"))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    gone = stored(find_leaks(docs, benchmark, id_col, text_col).select(F.col(id_col).alias("gone_id")).distinct(), "dropped")
    small = gone.count() <= 1_000_000
    return docs.join(F.broadcast(gone) if small else gone, docs[id_col] == gone["gone_id"], "left_anti")
