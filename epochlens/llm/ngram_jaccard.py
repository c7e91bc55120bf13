"""Near-duplicate texts: a Jaccard join on sets of word shingles.

Two texts link when they share at least ``similarity`` of the union of their
shingle sets (see ``shingles``). The result is exact and one row per text:

1. Texts with equal sets become one class, led by its smallest id.
2. A class goes on only if enough of its lowest-hashed shingles occur in other
   classes as well; most texts end here.
3. The rest are ordered by frequency, rarest shingle first. In an extended
   prefix, rare shingles are signatures alone and frequent ones in pairs of
   neighbours, so that a passage shared by many texts isn't a match. Each
   class is compared with the most typical class of each of its signatures,
   which joins a large group of near copies without comparing all its pairs.
4. Whatever could still link two groups is found by an exact prefix join over
   single shingles with a bound from their positions, and verified.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epochlens.llm.components import connected_components
from epochlens.llm.shingles import shingle_sets
from epochlens.llm.tables import keep_ids, stored

WIDTH = 5
PERCENT = 80
#: Shingles in at most so many classes are signatures on their own.
RARE = 10


def _sets(docs: DataFrame, width: int, share: float) -> DataFrame:
    """(id, n, digest, shingles): set size, its digest and the lowest ``share`` of its hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, kept = [], [], []
            for found in shingle_sets(batch.column(1), width):
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                kept.append(found[: int(share * len(found)) + 2])
            ends = np.cumsum([0] + [len(x) for x in kept]).astype(np.int32)
            values = np.concatenate(kept) if kept else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(ends, values)],
                ["id", "n", "digest", "shingles"],
            )

    return docs.mapInArrow(run, "id long, n long, digest binary, shingles array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough."""
    side = lambda x: sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("shared.token").alias(f"set_{x}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .withColumn("both", both)
        .where(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both")))
        .select("a", "b")
    )


def _typical_pairs(sets: DataFrame, percent: int, rare: int) -> DataFrame:
    """Each class with the most typical class of each of its signatures."""
    loss = (100 - percent) / 100
    prefix = F.slice("shared", F.lit(1), F.greatest(F.lit(0), F.floor(2 * loss * F.col("n")).cast("int") + 2 - F.col("alone").cast("int")))
    after = lambda i: F.get(F.col("prefix.token"), i + 1)
    signature = lambda x, i: F.when(x["df"] <= rare, x["token"]).when(after(i).isNotNull(), F.xxhash64(x["token"], after(i)))
    signed = (
        sets.withColumn("prefix", prefix)
        .select("id", "n", "alone", F.explode(F.transform("prefix", signature)).alias("signature"))
        .where("signature is not null")
    )
    typical = F.min(F.struct((F.col("alone") / F.col("n")).alias("share"), F.col("id"), F.col("n"), F.col("alone")))
    most = F.least(F.col("n") - F.col("alone"), F.col("c.n") - F.col("c.alone"))
    return (
        signed.withColumn("c", typical.over(Window.partitionBy("signature")))
        .where((F.col("c.id") != F.col("id")) & (100 * most >= percent * (F.col("n") + F.col("c.n") - most)))
        .select(F.col("c.id").alias("a"), F.col("id").alias("b"))
        .distinct()
    )


def _remaining_pairs(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups that the prefix and position bounds leave possible.

    At the first shingle that two sets share, in the common order, neither can
    have more shared ones than it has left; this must reach the intersection
    that the similarity needs.
    """
    token = F.posexplode("shared.token").alias("i", "token")
    listed = (
        sets.join(groups, "id", "left")
        .select("id", "n", "alone", F.coalesce("component", "id").alias("component"), token)
        .select("id", "n", "component", "token", (F.col("n") - F.col("alone") - F.col("i")).alias("left"))
        .where(100 * F.col("left") >= percent * F.col("n"))
    )
    own = Window.partitionBy("token")
    mixed = listed.withColumn("other", F.min("component").over(own) != F.max("component").over(own)).where("other").drop("other")
    x, y = mixed.alias("x"), mixed.alias("y")
    return (
        x.join(
            y,
            (F.col("x.token") == F.col("y.token"))
            & (F.struct("x.n", "x.id") < F.struct("y.n", "y.id"))
            & (F.col("x.component") != F.col("y.component"))
            & (100 * F.col("x.n") >= percent * F.col("y.n"))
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
    rare: int = RARE,
) -> DataFrame:
    """(id_col, n_shingles, component_id) for each row of ``docs``.

    ``component_id`` is the smallest id reachable by links, the row's own
    included. Null and blank texts have no shingles and link with nothing.
    Rows that repeat an id with the same text give equal result rows; a null
    id gives a null component. Other columns of ``docs`` aren't read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    loss = (100 - percent) / 100
    hashed = stored(_sets(texts, width, 1.25 * loss), "shingles")
    filled = hashed.where("n > 0 and id is not null")
    classes = stored(filled.groupBy("digest").agg(F.min(F.struct("id", "n", "shingles")).alias("lead")).select("digest", "lead.*"), "classes")

    # Of the lowest-hashed shingles, two similar sets share this many at least.
    shared = (
        classes.select("id", F.explode("shingles").alias("token"))
        .withColumn("df", F.count("*").over(Window.partitionBy("token")))
        .where("df > 1")
        .groupBy("id")
        .agg(F.count("*").alias("shared"))
    )
    enough = F.floor(0.25 * loss * percent / 100 * F.col("n")) + 1
    going = stored(classes.select("id", "n").join(shared, "id").where(F.col("shared") >= enough).select("id"), "candidates")

    whole = _sets(keep_ids(texts, going, "id").dropDuplicates(["id"]), width, 1.0)
    sets = stored(
        whole.select("id", "n", F.explode("shingles").alias("token"))
        .withColumn("df", F.count("*").over(Window.partitionBy("token")).cast("int"))
        .where("df > 1")
        .groupBy("id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("shared"))
        .where(100 * F.size("shared") >= percent * F.col("n"))
        .withColumn("alone", F.col("n") - F.size("shared")),
        "ordered",
    )
    links = stored(_linked(_typical_pairs(sets, percent, rare), sets, percent), "links")
    groups = stored(connected_components(links), "groups")
    more = stored(_linked(_remaining_pairs(sets, groups, percent), sets, percent), "links")
    # Links between groups join the groups' smallest ids.
    label = lambda x: groups.select(F.col("id").alias(x), F.col("component").alias(f"of_{x}"))
    between = more.join(label("a"), "a", "left").join(label("b"), "b", "left").select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    joined = connected_components(between).select(F.col("id").alias("component"), F.col("component").alias("smallest"))
    final = groups.join(joined, "component", "left").select("id", F.coalesce("smallest", "component").alias("group"))
    alone = joined.join(groups, F.col("id") == joined["component"], "left_anti").select(F.col("component").alias("id"), F.col("smallest").alias("group"))
    leads = classes.select("digest", "id").join(final.unionByName(alone), "id", "left").select("digest", F.coalesce("group", "id").alias("group"))
    return hashed.select("id", "n", "digest").join(leads, "digest", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("group", "id")).otherwise(F.col("id")).alias("component_id"),
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: its smallest id.

    Rows with blank texts and null ids stay.
    """
    found = near_duplicates(docs, id_col, text_col)
    gone = stored(found.where(F.col("component_id") != F.col(id_col)).select(F.col(id_col).alias("gone_id")).distinct(), "dropped")
    small = gone.count() <= 1_000_000
    return docs.join(F.broadcast(gone) if small else gone, docs[id_col] == gone["gone_id"], "left_anti")
