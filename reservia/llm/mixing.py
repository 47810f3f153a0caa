"""Mix sources to target weights by drawing exact block quotas.

Texts are dealt by hash into blocks of similar size, each of one source. From
every source as many blocks are drawn as its target asks for. A splitting tree
then shares the drawn blocks among the output shards: at each node, the left
half of the shards gets a multivariate hypergeometric sample of the blocks at
hand, exactly as if they had been shuffled and dealt, so every shard holds each
source in its global proportion up to chance and no block is lost. The blocks
of a source go to the shards in a permuted order, and the texts of a shard are
shuffled within it.

Only sums per source, and later one row per block, are ever gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reservia.llm.text import packed_rows, row_hash, unpacked, word_count
from reservia.session import materialize

_RANGES = 64  #: ranges of shards into which the top of the tree is split at once


@dataclass(frozen=True)
class SourceTotal:
    """What a source has and what the mix shall take from it, in words."""

    source: str | None
    size: int
    texts: int
    target: float = 0.0


def share_out(
    sizes: list[int], weights: list[float], total: float, most_repeats: float
) -> list[float]:
    """Targets in proportion to ``weights`` that sum to ``total``.

    A target stops at ``most_repeats`` times its source's size; what it leaves
    is shared among the others by weight until none is above. If all stop, the
    sum stays below ``total``.
    """
    targets = [0.0] * len(sizes)
    order = sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i])
    left, weight = float(total), float(sum(weights))
    for i in order:  # the source that reaches its limit first comes first
        targets[i] = min(float(most_repeats * sizes[i]), left * weights[i] / weight)
        left -= targets[i]
        weight -= weights[i]
    return targets


def split_quotas(
    quotas: np.ndarray, first: int, last: int, seed: int, leaf: int = 1
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Deal the ``quotas`` of blocks by source among the shards from ``first`` up to ``last``.

    Yields ranges of at most ``leaf`` shards with their quotas, from left to
    right. Each split depends on the seed and its range alone, so part of the
    tree can be grown elsewhere.
    """
    if last - first <= leaf:
        yield first, last, quotas
        return
    middle = (first + last) // 2
    n = int(quotas.sum())
    n_left = n * (middle - first) // (last - first)
    rng = np.random.default_rng([seed, first, last])
    left = rng.multivariate_hypergeometric(quotas, n_left, method="marginals")
    yield from split_quotas(left, first, middle, seed, leaf)
    yield from split_quotas(quotas - left, middle, last, seed, leaf)


def _fill(blocks: pd.DataFrame) -> pd.DataFrame:
    """Of one block, in random order, take each text that still fits into what is left."""
    blocks = blocks.sort_values(["_order", "_row"], kind="stable")
    left, extra = float(blocks["_left"].iloc[0]), []
    for size in blocks["_size"]:
        extra.append(int(0 < size <= left))
        left -= size * extra[-1]
    return blocks.assign(_extra=extra)


def mix_sources(
    docs: DataFrame,
    weights: Callable[[int], float],
    total_share: float = 1.0,
    most_repeats: int = 2,
    source_col: str = "source",
    text_col: str = "text",
    id_col: str = "doc_id",
    block_words: int = 100_000,
    shard_words: int = 20_000_000,
    seed: int = 7,
) -> DataFrame:
    """One row per row of ``docs``: its id and its places in the mix.

    ``weights`` gives the weight of the n-th source, counted from 0 by code
    point with NULL last. The mix has ``total_share`` times all words, and no
    text is used more than ``most_repeats`` times. Columns: the id, ``digest``
    (a hash of the text), ``source``, ``size`` (words), ``source_size``,
    ``target`` (words wanted from its source) and ``shards``, an array with one
    shard number for each time the mix takes the text.

    Rows with equal ids and texts count one by one but may swap places. Texts
    without words are never taken. An empty table gives an empty result. The
    same input gives the same mix, however it is partitioned.
    """
    spark = docs.sparkSession
    sized = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_col).alias("digest"),
            F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col)).alias("size"),
        ),
        "mix-sizes",
    )
    # One row per source: each has a weight that someone chose.
    totals = [
        SourceTotal(row.source, row.size, row.texts)
        for row in sized.groupBy("source")
        .agg(F.sum("size").alias("size"), F.count("*").alias("texts")).collect()
    ]
    totals.sort(key=lambda t: (t.source is None, (t.source or "").encode()))
    sizes = [t.size for t in totals]
    targets = share_out(
        sizes, [weights(i) for i in range(len(totals))], total_share * sum(sizes), most_repeats
    )
    sources = spark.createDataFrame(
        [
            (i, t.source, t.size, target, max(ceil(t.size / block_words), ceil(t.texts / 20_000)),
             int(target // t.size) if t.size else 0)
            for i, (t, target) in enumerate(zip(totals, targets, strict=True))
        ],
        "n int, source string, source_size long, target double, blocks int, full int",
    )
    place = row_hash(F.struct("id", "digest"), seed)
    placed = (
        sized.withColumnRenamed("source", "_source")
        .join(F.broadcast(sources), F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
        .withColumn("block", F.pmod(place, F.greatest("blocks", F.lit(1))).cast("int"))
    )

    blocks = _in_order(
        placed.groupBy("n", "block", "blocks", "full", "source_size", "target").agg(
            F.sum("size").alias("words")
        ),
        seed + 1,
    )
    rest = F.col("target") - F.col("full") * F.col("source_size")
    blocks = blocks.withColumn("left", rest - F.col("words_before"))
    whole, begun = F.col("words") <= F.col("left"), F.col("left") > 0
    # Every full round takes all blocks, the last one only the first of them.
    drawn = blocks.select(
        "n", "block", F.explode(F.sequence(F.lit(0), F.col("full"))).alias("round"),
        "full", "nth", "n_blocks", "left",
    ).filter((F.col("round") < F.col("full")) | begun)
    drawn = drawn.withColumn("place", F.col("round") * F.col("n_blocks") + F.col("nth"))
    shards = _deal_blocks(drawn, len(totals), ceil(sum(targets) / shard_words), seed)
    homes = drawn.join(shards, ["n", "place"]).groupBy("n", "block").agg(
        F.array_sort(F.collect_list(F.struct("round", "shard"))).alias("homes")
    )
    homes = blocks.join(homes, ["n", "block"], "left").select(
        "n", "block", "homes",
        F.when(whole, 1).when(begun, -1).otherwise(0).alias("_part"),
        F.col("left").alias("_left"),
    )

    rows = placed.join(homes, ["n", "block"]).select(
        "id", "digest", "source", "source_size", "target", "n", "full", "homes", "_part", "_left",
        F.col("size").alias("_size"), place.alias("_order"), F.xxhash64("id").alias("_row"),
    )
    # The last block of each source is used in part.
    partly = rows.filter("_part = -1").groupBy("n").applyInPandas(
        _fill, rows.withColumn("_extra", F.lit(0).cast("long")).schema
    )
    taken = rows.filter("_part <> -1").withColumn("_extra", F.col("_part").cast("long"))
    uses = F.when(F.col("_size") > 0, F.col("full") + F.col("_extra")).otherwise(0).cast("int")
    return taken.unionByName(partly).select(
        F.col("id").alias(id_col), "digest", "source", F.col("_size").alias("size"),
        "source_size", "target",
        F.coalesce(
            F.slice(F.transform("homes", lambda home: home.shard), F.lit(1), uses),
            F.array().cast("array<int>"),
        ).alias("shards"),
    )


def _in_order(blocks: DataFrame, salt: int, band_blocks: int = 10_000) -> DataFrame:
    """Put the blocks of each source in a permuted order.

    Adds ``nth``, counted from 0, ``words_before`` and ``n_blocks`` of the
    source. The order is cut into bands of about ``band_blocks``, so that no
    task sorts all blocks of a large source; only sums per band are added up.
    """
    order = row_hash(F.struct("n", "block"), salt)
    share = order / F.lit(2.0**64) + 0.5  # grows with the hash, from 0 to 1
    band = Window.partitionBy("n", "band").orderBy(order, "block")
    banded = blocks.withColumn("band", F.floor(share * F.ceil(F.col("blocks") / band_blocks)))
    ordered = materialize(
        banded.withColumn("in_band", F.row_number().over(band) - 1)
        .withColumn("words_in_band", F.sum("words").over(band) - F.col("words")),
        "mix-blocks",
    )
    source = Window.partitionBy("n")
    bands = ordered.groupBy("n", "band").agg(F.count("*").alias("size"), F.sum("words").alias("sum"))
    bands = bands.select(
        "n", "band", F.sum("size").over(source).alias("n_blocks"),
        (F.sum("size").over(source.orderBy("band")) - F.col("size")).alias("earlier_blocks"),
        (F.sum("sum").over(source.orderBy("band")) - F.col("sum")).alias("earlier_words"),
    )
    return (
        ordered.join(bands, ["n", "band"])
        .withColumn("nth", F.col("earlier_blocks") + F.col("in_band"))
        .withColumn("words_before", F.col("earlier_words") + F.col("words_in_band"))
    )


def _deal_blocks(drawn: DataFrame, n_sources: int, n_shards: int, seed: int) -> DataFrame:
    """Columns ``n``, ``place`` and ``shard``: the shard of each drawn block of each source.

    The top of the tree is split here, down to ranges of shards; the ranges are
    split further in parallel.
    """
    spark = drawn.sparkSession
    quotas = np.zeros(n_sources, np.int64)
    for row in drawn.groupBy("n").count().collect():  # one row per source
        quotas[row.n] = row["count"]
    n_shards = max(n_shards, 1)
    ranges, start = [], np.zeros(n_sources, np.int64)
    for first, last, quota in split_quotas(quotas, 0, n_shards, seed, ceil(n_shards / _RANGES)):
        ranges.append((first, last, quota.tolist(), start.tolist()))
        start = start + quota

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, last, quota, start in batch.itertuples(index=False):
                start = np.array(start)
                for shard, _, part in split_quotas(np.array(quota), first, last, seed):
                    for n in np.flatnonzero(part):
                        places = np.arange(start[n], start[n] + part[n])
                        yield pd.DataFrame({"n": n, "place": places, "shard": shard})
                    start = start + part

    schema = "first int, last int, quota array<long>, start array<long>"
    return spark.createDataFrame(ranges, schema).mapInPandas(grow, "n int, place long, shard int")


def mixed_texts(
    docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7
) -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them, shard by shard, shuffled in each.

    Repeated rows share one place in the mix and are each taken as often. NULL
    and empty texts count no words and come as often as their block.
    """
    places = mix.select(F.col(id_col).alias("id"), "digest", "shards").dropDuplicates(["id", "digest"])
    found = F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_digest") == F.col("digest"))
    rows = packed_rows(docs, id_col, text_col).join(places.filter(F.size("shards") > 0), found).select(
        "row", "row_id", F.posexplode("shards").alias("nth", "shard")
    )
    order: Column = row_hash(F.struct("row_id", "nth"), seed + 2)
    return unpacked(rows.repartition("shard").sortWithinPartitions("shard", order), docs)
