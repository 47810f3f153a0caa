"""Join texts that share most of their word n-grams, by chosen paths.

Two texts are similar if their sets of n-grams have a Jaccard similarity of at
least a threshold. To find such pairs without comparing all, every set walks
down a tree: at each node it picks by hash, on average, slightly more than one
of its n-grams and goes on below each. The hash is the same for all sets, so
similar ones tend to pick n-grams they share and end in the same bucket, while
others part. Small buckets are compared pair by pair; large ones are split on
further n-grams. What is still large at the bottom is a crowd of near copies.
Its members are compared all with all, block by block as products of matrices,
which give each text's number of links and who is connected, not a row for each
pair. The walk is repeated with other hashes until a similar pair is missed as
rarely as wanted, and every pair is judged on its full texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservia.llm.text import packed_rows, scramble, unpacked, window_hashes, without_rows, word_hashes
from reservia.session import materialize

_LEVELS = 3


def ngram_set(text: bytes, length: int) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of ``length`` words; all words if it has fewer."""
    words = word_hashes(text.split())
    return np.unique(scramble(window_hashes(words, max(min(length, len(words)), 1))))


def runs_for(recall: float, threshold: float) -> int:
    """How many walks find a pair at the threshold with the chance ``recall``.

    The chance that two sets still share a node falls level by level as in a
    branching process with as many children as they pick n-grams in common.
    """
    common = 2 / (1 + threshold)  # of what each picks, if both are of one size
    meet = 1.0
    for _ in range(_LEVELS):
        meet = 1 - np.exp(-common * meet)
    return ceil(log(1 - recall) / log(1 - meet))


def _walk(ngrams: np.ndarray, runs: int, threshold: float) -> list[list[tuple[int, int]]]:
    """Per level, the nodes that a set reaches, each with the node above it."""
    limit = np.uint64(min(2**64 / (threshold * len(ngrams)), 2**64 - 2**11))
    nodes, levels = scramble(np.arange(1, runs + 1, dtype="u8")), []
    for _ in range(_LEVELS):
        below = scramble(nodes[:, None] * np.uint64(0xD6E8FEB86659FD93) + ngrams)
        above, _ = picked = np.nonzero(below < limit)
        found = scramble(below[picked] + np.uint64(1))
        levels.append(list(zip(found.view("i8").tolist(), nodes[above].view("i8").tolist(), strict=True)))
        nodes = found
    return levels


def _buckets(walks: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Where texts meet; ``walks`` has one row per text.

    First the distinct pairs ``a`` < ``b`` that share a bucket of at most
    ``most`` texts, then the members (``key`` and ``node``) of the larger
    buckets that no further n-gram splits.
    """
    pairs, crowded = None, None
    for level in range(_LEVELS):
        rows = walks.select("key", F.explode(F.col("levels")[level]).alias("n")).select(
            "key", F.col("n.node").alias("node"), F.col("n.above").alias("above")
        )
        if crowded is not None:
            rows = rows.join(crowded.withColumnRenamed("node", "above"), "above", "left_semi")
        rows = materialize(rows.select("key", "node").distinct(), "similar-walk")
        sizes = rows.groupBy("node").count().filter("count > 1")
        small = sizes.filter(F.col("count") <= most).select("node")
        members = rows.join(small, "node").groupBy("node").agg(
            F.array_sort(F.collect_list("key")).alias("keys")  # at most ``most``
        )
        first = members.select("keys", F.posexplode("keys").alias("i", "a"))
        found = first.select("a", F.explode(F.slice("keys", F.col("i") + 2, most)).alias("b"))
        pairs = found if pairs is None else pairs.union(found)
        crowded = materialize(sizes.filter(F.col("count") > most).select("node"), "similar-crowds")
    return pairs.distinct(), rows.join(crowded, "node")


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each set has in common with each other one."""
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = count > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, width = np.zeros((len(sets), len(sets)), "f4"), 1024
    for start in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(column, (start, start + width)))
        has = np.zeros((len(sets), width), "f4")
        has[row[part], column[part] - start] = 1
        common += has @ has.T
    return common


def _leaders(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row that it is connected to."""
    leaders = np.full(len(links), -1)
    for first in range(len(links)):
        reached = np.array([first] if leaders[first] < 0 else [], dtype=int)
        while len(reached):
            leaders[reached] = first
            reached = np.flatnonzero(links[reached].any(axis=0) & (leaders < 0))
    return leaders


def _crowd_links(
    crowds: DataFrame, texts: DataFrame, threshold: float, length: int,
    block_texts: int = 1024, block_bytes: int = 8 << 20,
) -> DataFrame:
    """Links inside crowds: ``key``, a ``leader`` it is connected to, and ``n_links``, to be summed.

    ``texts`` has ``key``, ``text`` and ``crowds``, all crowds of the text. A
    crowd is dealt into blocks of about so many texts or bytes, and each task
    compares two of them. Texts that meet in several crowds are linked in the
    first one only.
    """
    members = crowds.join(texts, "key")
    blocks = crowds.join(texts.select("key", F.octet_length("text").alias("bytes")), "key").groupBy("node").agg(
        F.ceil(F.greatest(F.count("*") / block_texts, F.sum("bytes") / block_bytes)).alias("blocks")
    )
    block, other = F.col("block"), F.col("other")
    dealt = (
        members.join(blocks, "node")
        .withColumn("block", F.pmod(F.xxhash64("key", F.lit(1)), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "node", F.least(block, other).alias("i"), F.greatest(block, other).alias("j"),
            "block", "key", "text", "crowds",
        )
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key", ignore_index=True)
        sets = [ngram_set(t, length) for t in group["text"]]
        sizes, common = np.array([len(s) for s in sets]), _common(sets)
        links = np.zeros(common.shape, bool)
        for k, row in enumerate(common):
            links[k] = row / (sizes[k] + sizes - row) >= threshold
        links &= _common([c[c < group["node"][0]] for c in group["crowds"]]) == 0
        if group["i"][0] != group["j"][0]:
            links &= group["block"].to_numpy()[:, None] != group["block"].to_numpy()
        np.fill_diagonal(links, False)
        leaders = group["key"].to_numpy()[_leaders(links)]
        found = pd.DataFrame({"key": group["key"], "leader": leaders, "n_links": links.sum(axis=1)})
        return found[found["n_links"] > 0]

    return dealt.groupBy("node", "i", "j").applyInPandas(compare, "key long, leader long, n_links long")


def connected(links: DataFrame) -> DataFrame:
    """Columns ``key`` and ``group``: for each end of the ``links`` the smallest key it is linked to.

    Every key is tied to the smallest neighbour, again and again, until nothing
    changes; chains shorten by more than half each time.
    """
    links = materialize(links.select("a", "b"), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        tied = both.join(least, "a").select(F.col("m").alias("a"), "b").union(least.select("m", "a"))
        links = materialize(tied.filter("a <> b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    groups = links.groupBy("b").agg(F.min("a").alias("group")).withColumnRenamed("b", "key")
    return groups.union(groups.select("group", "group").distinct())


def similar_texts(
    docs: DataFrame,
    threshold: float = 0.8,
    length: int = 5,
    recall: float = 0.999,
    most: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its id, ``digest`` of the text, ``class_id`` and ``n_links``.

    A class holds all texts connected by links, and is named by its smallest
    id. Equal texts are one text here: they share a class, and ``n_links``
    counts the other texts that one is similar to. Buckets of up to ``most``
    texts are compared pair by pair, larger ones in blocks.
    Texts without words are in a class of their own.
    """
    runs = runs_for(recall, threshold)
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key")
    )
    texts = rows.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("key", F.col("text").cast("binary").alias("text"))

    @F.pandas_udf("array<array<struct<node:long,above:long>>>")
    def walk(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(
                [
                    [[{"node": n, "above": a} for n, a in level] for level in levels]
                    for levels in (_walk(ngram_set(t, length), runs, threshold) for t in batch)
                ]
            )

    @F.pandas_udf("double")
    def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
        shares = []
        for a, b in zip(left, right, strict=True):
            a, b = ngram_set(a, length), ngram_set(b, length)
            common = len(np.intersect1d(a, b, assume_unique=True))
            shares.append(common / (len(a) + len(b) - common))
        return pd.Series(shares, dtype="float64")

    walks = materialize(texts.select("key", walk("text").alias("levels")).dropDuplicates(["key"]), "similar-paths")
    pairs, crowds = _buckets(walks, most)
    pairs, crowds = materialize(pairs, "similar-pairs"), materialize(crowds, "similar-crowd-members")
    crowds_of = crowds.groupBy("key").agg(F.collect_list("node").alias("crowds"))
    one_each = texts.dropDuplicates(["key"]).join(crowds_of, "key", "left").select(
        "key", "text", F.coalesce("crowds", F.array().cast("array<long>")).alias("crowds")
    )
    in_crowds = materialize(
        _crowd_links(crowds, one_each.filter(F.size("crowds") > 0), threshold, length), "similar-crowd-links"
    )
    left = one_each.select(F.col("key").alias("a"), F.col("text").alias("left"), F.col("crowds").alias("crowds_a"))
    right = one_each.select(F.col("key").alias("b"), F.col("text").alias("right"), F.col("crowds").alias("crowds_b"))
    apart = pairs.join(left, "a").join(right, "b").filter(~F.arrays_overlap("crowds_a", "crowds_b"))
    similar: Column = jaccard("left", "right") >= threshold
    links = materialize(apart.filter(similar).select("a", "b"), "similar-links")

    one_by_one = links.select(F.explode(F.array("a", "b")).alias("key"), F.lit(1).alias("n_links"))
    degree = one_by_one.union(in_crowds.select("key", "n_links")).groupBy("key").agg(
        F.sum("n_links").alias("n_links")
    )
    ties = links.union(in_crowds.filter("key <> leader").select("leader", "key"))
    members = materialize(
        rows.withColumn("worded", F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("id", "key", "worded")
        .join(connected(ties), "key", "left").join(degree, "key", "left")
        .select("id", "key", "worded", F.coalesce("group", "key").alias("group"), "n_links"),
        "similar-members",
    )
    names = members.filter("worded").groupBy("group").agg(F.min("id").alias("class_id"))
    return members.join(names, "group", "left").select(
        F.col("id").alias(id_col), F.col("key").alias("digest"),
        F.when(F.col("worded"), F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that are similar to one with a smaller id.

    Rows are told apart by id and text, so another text with the same id stays.
    Rows equal in both stay once. Rows with a NULL id all stay, and texts without
    words are similar to none.
    """
    found = similar_texts(docs, id_col=id_col, text_col=text_col)
    rows = found.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"), "digest").agg(
        F.min("class_id").alias("class_id"), F.count(F.lit(1)).alias("copies")
    )
    rows = materialize(rows.filter("id <> class_id or copies > 1"), "similar-rows")
    kept = without_rows(docs, rows.filter("id <> class_id"), id_col, text_col)
    repeated = rows.filter("id = class_id")
    if repeated.isEmpty():
        return kept
    same = (F.col("row_id") == F.col("id")) & (F.col("row_digest") == F.col("digest"))
    copies = packed_rows(kept, id_col, text_col).join(repeated, same, "left_semi")
    once = unpacked(copies.dropDuplicates(["row_id", "row_digest"]), docs)
    return without_rows(kept, repeated, id_col, text_col).union(once)
