"""Near-duplicate texts by MinHash with tensored banding, confirmed on full sets.

A band of ordinary banding is a hash of several minhashes, and a table for
each band needs minhashes of its own. Here each text has two collections of
``BANDS`` short bands, and every pair of a band of the first with a band of the
second is a table key. BANDS ** 2 tables thus cost 2 * BANDS * DEPTH minhashes
instead of BANDS ** 2 * 2 * DEPTH.

Two texts share a key if they share a band in both collections. With 24 bands
of 5 minhashes each, a pair at a similarity of 0.8 is missed with a
probability of 1.4e-4, and fewer than one in 300 pairs at 0.3 is compared.

1. Texts with equal shingle sets become one class, led by its smallest id.
2. Bands that no other class has are dropped before pairing, which loses
   nothing and leaves most texts without any key.
3. In each table entry all classes are compared with its most typical one, so
   that a large group of copies needs no comparison of all its pairs.
4. Classes in entries that still hold different groups are compared with each
   other where they agree in one of their rarest shingles, as similar sets
   must, so no link is lost to the choice in step 3.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlens.llm.components import connected_components
from epochlens.llm.shingles import mix, shingle_sets
from epochlens.llm.tables import keep_ids, stored

WIDTH = 4
PERCENT = 80
#: Bands in each of the two collections.
BANDS = 24
#: Minhashes in a band.
DEPTH = 5
#: Shingles that are hashed at once: 2 MB, which stay in the processor's cache.
SLICE = 1 << 18


def _factors(n: int) -> np.ndarray:
    """Odd multipliers, one for each hash function."""
    return mix(np.arange(1001, 1001 + n, dtype=np.uint64)) | np.uint64(1)


def bands(sets: list[np.ndarray], n_bands: int = BANDS, depth: int = DEPTH) -> np.ndarray:
    """The bands of nonempty shingle sets, one row of 2 * ``n_bands`` int64 each.

    The lowest bit tells the collection, so bands of different collections
    never agree.
    """
    n_hashes = 2 * n_bands * depth
    starts = np.cumsum([0] + [len(s) for s in sets])[:-1]
    values = np.concatenate(sets).view(np.uint64)
    least = np.empty((n_hashes, len(sets)), np.uint64)
    for k, factor in enumerate(_factors(n_hashes)):
        # Shingle hashes are random already, so a product is a new random order of them.
        least[k] = np.minimum.reduceat(values * factor, starts)
    joined = (mix(least) * _factors(n_hashes)[:, None]).reshape(2 * n_bands, depth, len(sets)).sum(axis=1)
    side = (np.arange(2 * n_bands) >= n_bands).astype(np.uint64)[:, None]
    return ((mix(joined) & ~np.uint64(1)) | side).view(np.int64).T


def _signatures(docs: DataFrame, width: int, n_bands: int, depth: int) -> DataFrame:
    """(id, n, digest, bands) of each text; no bands without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, rows = [], [], []
            waiting, n_waiting = [], 0
            for found in shingle_sets(batch.column(1), width):
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                if len(found):
                    waiting.append(found)
                    n_waiting += len(found)
                    if n_waiting > SLICE:
                        rows.append(bands(waiting, n_bands, depth))
                        waiting, n_waiting = [], 0
            if waiting:
                rows.append(bands(waiting, n_bands, depth))
            ends = np.cumsum([0] + [2 * n_bands * (n > 0) for n in sizes]).astype(np.int32)
            values = np.concatenate(rows).ravel() if rows else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(ends, values)],
                ["id", "n", "digest", "bands"],
            )

    return docs.mapInArrow(run, "id long, n long, digest binary, bands array<long>")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    """(id, shingles): all distinct shingle hashes of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), width))
            ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
            values = np.concatenate(sets) if sets else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, values)], ["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def _similar_sizes(n: Column, m: Column, percent: int) -> Column:
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""
    side = lambda x: sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b")).alias("total"))
        .where(100 * F.col("both") >= percent * (F.col("total") - F.col("both")))
        .select("a", "b")
    )


def _rarest_pairs(classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that agree in one of their rarest shingles.

    In sets ordered by frequency, similar ones must agree within the first
    ``100 - percent`` per cent. A passage that many texts share is frequent,
    so it brings only those together that hold little else.
    """
    listed = classes.select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("token"))
    counts = listed.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    rare = (
        listed.join(counts, "token")
        .groupBy("id", "component", "n")
        .agg(F.count("*").alias("shared"), F.sort_array(F.collect_list(F.struct("df", "token"))).alias("own"))
        .select("id", "component", "n", "shared", F.posexplode("own.token").alias("i", "token"))
        # Shingles of this class alone come first, so this many are left from here on.
        .withColumn("left", F.col("shared") - F.col("i"))
        .where(100 * F.col("left") >= percent * F.col("n"))
    )
    rare = stored(rare, "rare")
    mixed = rare.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("token")
    rare = rare.join(mixed, "token")
    x, y = rare.alias("x"), rare.alias("y")
    return (
        x.join(
            y,
            (F.col("x.token") == F.col("y.token"))
            & (F.col("x.id") < F.col("y.id"))
            & (F.col("x.component") != F.col("y.component"))
            & ((100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.n") + F.col("y.n"))),
        )
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = WIDTH,
    percent: int = PERCENT,
    n_bands: int = BANDS,
    depth: int = DEPTH,
) -> DataFrame:
    """(id_col, n_shingles, component_id, kept) for each row of ``docs``.

    Texts link when they share ``percent`` of the union of their sets of
    ``width``-word shingles. ``component_id`` is the smallest id reachable by
    links, the row's own included, and ``kept`` marks the row that has it.
    Null and blank texts have no shingles, link with nothing and are kept.
    Rows that repeat an id with the same text give equal result rows; a null
    id gives a null component and is kept. Texts of any length are hashed
    whole; other columns of ``docs`` aren't read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    hashed = stored(_signatures(texts, width, n_bands, depth), "signatures")
    filled = hashed.where("n > 0 and id is not null")
    classes = stored(filled.groupBy("digest").agg(F.min(F.struct("id", "n", "bands")).alias("lead")).select("digest", "lead.*"), "classes")

    listed = classes.select("id", "n", F.explode("bands").alias("band"))
    common = listed.groupBy("band").agg(F.count("*").alias("holders")).where("holders > 1").select("band")
    of = lambda side: F.filter("bands", lambda b: b.bitwiseAND(F.lit(1).cast("long")) == side)
    held = stored(
        listed.join(common, "band")
        .groupBy("id", "n")
        .agg(F.collect_list("band").alias("bands"))
        .select("id", "n", of(0).alias("first"), of(1).alias("second"))
        .where((F.size("first") > 0) & (F.size("second") > 0)),
        "bands",
    )
    weight = (F.size("first") * F.size("second")).alias("weight")
    keys = (
        held.select("id", "n", weight, "second", F.explode("first").alias("x"))
        .select("id", "n", "weight", "x", F.explode("second").alias("y"))
        .select("id", "n", "weight", F.xxhash64("x", "y").alias("key"))
    )

    # The class with the most shared bands is the one that most others resemble.
    typical = F.max(F.struct("weight", (-F.col("id")).alias("minus"), F.col("n").alias("n_a"))).alias("t")
    entries = keys.groupBy("key").agg(F.count("*").alias("holders"), typical).where("holders > 1")
    stars = (
        keys.select("key", "id", "n")
        .join(entries.select("key", (-F.col("t.minus")).alias("a"), "t.n_a"), "key")
        .where((F.col("a") != F.col("id")) & _similar_sizes(F.col("n"), F.col("n_a"), percent))
        .select("a", F.col("id").alias("b"))
        .distinct()
    )
    stars = stored(stars, "pairs")
    sets = stored(_full_sets(keep_ids(texts, held.select("id"), "id").dropDuplicates(["id"]), width), "sets")
    links = stored(_confirmed(stars, sets, percent), "links")
    groups = stored(connected_components(links), "groups")

    placed = keys.select("key", "id", "n").join(groups, "id", "left").select("key", "id", "n", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    undecided = stored(placed.join(mixed, "key").select("id", "component").distinct(), "undecided")
    tried = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = _confirmed(_rarest_pairs(undecided.join(sets, "id"), percent).join(tried, ["a", "b"], "left_anti"), sets, percent)
    final = connected_components(links.unionByName(more)).withColumnRenamed("component", "group")

    leads = classes.select("digest", "id").join(final, "id", "left").select("digest", F.coalesce("group", "id").alias("group"))
    component = F.when(F.col("n") > 0, F.coalesce("group", "id")).otherwise(F.col("id"))
    return hashed.select("id", "n", "digest").join(leads, "digest", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
