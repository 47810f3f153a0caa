"""A Merkle manifest: one digest that vouches for every row of a dataset.

Each row has a digest, its leaf. Runs of ``fanout`` consecutive leaves become
one parent, the digest of their digests joined, and so on until one is left:
the root. Whoever holds the root can check any single row, given the digests
that stood beside its ancestors, without the rest of the data.

The tree is built by conditional aggregates. They spread the children of a
parent into one column per slot; joined, the columns make the parent's digest,
and without a row's own slot they are its siblings. Rows are dealt out in
blocks of some thousand neighbours. A block is sorted once and climbs all its
levels in the same task; then the roots of the blocks are the rows of the next,
much smaller step. Blocks hold equally many rows however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reservia.operators.ranking import global_row_number
from reservia.session import materialize

_BLOCK_ROWS = 1024


def row_digest(values: Sequence[Column | str]) -> Column:
    """Lowercase hex SHA-256 over the values of a row.

    A value is written as its length in UTF-8 bytes, a colon and its text, NULL
    as a hyphen, so no two rows with different values are written alike.
    """
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    written = [
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]
    return F.sha2(F.concat(*written), 256)


def _climb(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Lift each node by up to ``levels`` levels, noting its siblings on the way.

    ``nodes`` have a ``tree``, a place ``at`` in it from 0, the tree's ``size``
    and a ``digest``. Added are the ``block`` and the ``path``; ``digest``
    becomes that of the block. A tree that is down to one node rises no further.
    """

    def power(level: int) -> Column:
        return F.lit(fanout**level).cast("long")

    slots = [f"slot_{level}" for level in range(levels)]
    nodes = nodes.select(
        "*", F.expr(f"at div {fanout**levels}").alias("block"),
        *[(F.expr(f"at div {fanout**level}") % fanout).alias(s) for level, s in enumerate(slots)],
    ).repartition("tree", "block")
    for level, slot in enumerate(slots):
        # The parent's place. Each is a beginning of the one before, so the rows are sorted once.
        siblings = Window.partitionBy("tree", "block", *reversed(slots[level + 1 :]))
        children = [f"child_{n}" for n in range(fanout)]
        nodes = nodes.select(
            "*",
            *[F.max(F.when(F.col(slot) == n, F.col("digest"))).over(siblings).alias(c) for n, c in enumerate(children)],
        )
        rises = F.col("size") > power(level)
        left = F.concat_ws("", *[F.when(F.col(slot) > n, F.col(c)) for n, c in enumerate(children)])
        right = F.concat_ws("", *[F.when(F.col(slot) < n, F.col(c)) for n, c in enumerate(children)])
        nodes = nodes.withColumns(
            {
                f"step_{level}": F.when(rises, F.struct(left.alias("left"), right.alias("right"))),
                "digest": F.when(rises, F.sha2(F.concat_ws("", *children), 256)).otherwise(F.col("digest")),
            }
        ).drop(*children)
    steps = [f"step_{level}" for level in range(levels)]
    return nodes.withColumn("path", F.array_compact(F.array(*steps))).drop(*slots, *steps)


def _grow(nodes: DataFrame, largest: int, fanout: int, top=None) -> DataFrame:
    """Give every node its whole ``path`` and the ``root`` of its tree.

    ``largest`` is the size of the largest tree. ``top`` may add columns to the
    table of roots, and to their paths; the nodes below take both over.
    """
    levels = max(1, (_BLOCK_ROWS.bit_length() - 1) // max(1, (fanout - 1).bit_length()))
    span = fanout**levels
    floors = []
    while True:
        floors.append(materialize(_climb(nodes, fanout, levels), "manifest"))
        nodes = floors[-1].filter(F.col("at") % span == 0).select(
            "tree", F.col("block").alias("at"), F.expr(f"(size + {span - 1}) div {span}").alias("size"), "digest"
        )
        largest = -(-largest // span)
        if largest <= 1:
            break
    above = nodes.select("tree", "at", F.col("digest").alias("root"), F.array().cast(floors[0].schema["path"].dataType).alias("path"))
    above = top(above) if top else above
    for floor in reversed(floors):
        above = above.withColumnsRenamed({"at": "block", "path": "rest"})
        above = floor.join(above, ["tree", "block"]).withColumn("path", F.concat("path", "rest"))
        above = above.drop("block", "rest", "digest", "size")
    return above


def merkle_proofs(
    rows: DataFrame,
    digest: Column,
    order_by: Sequence[str],
    group_by: str,
    fanout: int = 2,
    name: str = "proof",
) -> DataFrame:
    """Add a struct ``name`` that proves each row's place in one tree over all rows.

    The rows of each group of ``group_by`` form a tree of their own, in
    ascending order of ``order_by``; the roots of these, in ascending order of
    the group, form another, whose root covers everything. NULL is a group and
    comes first. ``name`` holds ``leaf`` (the ``digest``), ``group_root``,
    ``root`` and ``path``: for each level from the leaf up, the siblings' digests
    to the ``left`` and to the ``right``, joined. A run with one node alone has
    no siblings and still becomes a parent; a tree of one row is its own root.

    All columns and rows are kept, repeated rows too. Rows that tie in
    ``order_by`` are ordered by their digests. A column called ``name`` is
    replaced. An empty table gives an empty result.
    """
    kept = [c for c in rows.columns if c != name]
    order = [f"order_{n}" for n in range(len(order_by))]
    packed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row") if kept else F.struct(F.lit(1)).alias("row"),
        F.col(group_by).alias("part"), digest.alias("digest"),
        *[F.col(c).alias(o) for c, o in zip(order_by, order, strict=True)],
    )
    numbered = global_row_number(packed, ["part", *order, "digest"], "n").drop(*order)
    groups = materialize(
        numbered.groupBy("part").agg(F.min("n").alias("tree"), F.count(F.lit(1)).alias("size")), "manifest-groups"
    )
    largest, trees = groups.agg(F.max("size"), F.count(F.lit(1))).first()
    leaves = numbered.join(groups, numbered["part"].eqNullSafe(groups["part"])).select(
        "row", "tree", (F.col("n") - F.col("tree")).alias("at"), "size", "digest", F.col("digest").alias("leaf")
    )

    def join_groups(roots: DataFrame) -> DataFrame:
        """``roots`` with the path on from there and the root of all groups."""
        ranked = global_row_number(roots.select("tree", F.col("root").alias("digest")), ["tree"], "n")
        nodes = ranked.select(
            F.lit(0).cast("long").alias("tree"), (F.col("n") - 1).alias("at"), F.lit(trees).cast("long").alias("size"),
            "digest", F.col("tree").alias("member"), F.col("digest").alias("group_root"),
        )
        whole = _grow(nodes, trees, fanout)
        return whole.select(
            F.col("member").alias("tree"), F.lit(0).cast("long").alias("at"), "group_root", "root", "path"
        )

    proven = _grow(leaves, largest or 0, fanout, join_groups)
    return proven.select(
        *[F.col("row").getField(c).alias(c) for c in kept],
        F.struct("leaf", "group_root", "root", "path").alias(name),
    )


def folded_root(digest: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path; the true one if the row is unchanged."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step.left, below, step.right), 256))


def siblings(path: Column) -> Column:
    """All digests of a path as one text, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step.left, step.right)), "")
