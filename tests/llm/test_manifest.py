"""The Merkle manifest, compared with a plain tree over small made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from reservia.llm import manifest
from reservia.llm.queries import audited_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree long, at string, proof string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes, fanout):
    """The root, and for each node its siblings to the left and right by level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, members = [], []
        for i in range(0, len(nodes), fanout):
            run = nodes[i : i + fanout]
            for j, leaves in enumerate(under[i : i + fanout]):
                for leaf in leaves:
                    paths[leaf].append(("".join(run[:j]), "".join(run[j + 1 :])))
            parents.append(digest(*run))
            members.append(sum(under[i : i + fanout], []))
        nodes, under = parents, members
    return nodes[0], paths


def made_up_rows():
    rows = [(i, "web" if i % 3 else None, ["es", "en", "é", None][(i % 7) % 4], i if i % 5 else None, "x" * (i % 9)) for i in range(90)]
    rows += [(200, "s", "solo", 1, "día"), (201, "s", "en", 1, None)]
    return [(*row, 5, "clash", "clash") for row in rows]


@pytest.mark.parametrize(("fanout", "block"), [(2, 1024), (2, 4), (3, 16), (5, 2)])
def test_paths_and_roots(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "_BLOCK_ROWS", block)  # small blocks need several steps
    docs = spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5)
    leaf = manifest.row_digest(["doc_id", "text"])
    got = manifest.merkle_proofs(docs, leaf, ["doc_id"], "lang", fanout)
    assert got.columns == docs.columns
    folded = manifest.folded_root(F.col("proof.leaf"), F.col("proof.path"))
    found = {r.doc_id: r for r in got.withColumn("folded", folded).collect()}

    groups = {}
    for row in made_up_rows():
        text = "-" if row[4] is None else f"{len(row[4].encode())}:{row[4]}"
        groups.setdefault(row[2], []).append((row[0], digest(f"{len(str(row[0]))}:{row[0]}", text)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for _, leaf in sorted(groups[g])], fanout) for g in order]
    root, tops = plain_tree([tree[0] for tree in trees], fanout)
    for group, (group_root, paths), top in zip(order, trees, tops, strict=True):
        for (doc_id, leaf), path in zip(sorted(groups[group]), paths, strict=True):
            proof = found.pop(doc_id)
            assert [tuple(step) for step in proof.proof.path] == path + top
            assert (proof.proof.leaf, proof.proof.group_root, proof.proof.root) == (leaf, group_root, root)
            assert proof.folded == root and proof.tree == 5 and proof.at == "clash"
    assert not found


def test_altered_rows_are_found(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)
    same = ["doc_id", "source", "lang", "text"]
    altered = F.when(F.col("doc_id") % 10 == 1, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    audited = audited_manifest(docs.withColumn("received", F.struct(*same, altered.alias("n_chars")))).collect()
    assert {r.doc_id for r in audited if not r.verified} == {*range(1, 90, 10), 201}
    for row in audited:
        assert (row.folded_root == row.root) == row.verified


def test_repeated_rows_and_no_rows(spark):
    twice = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "id long, part string")
    proofs = manifest.merkle_proofs(twice, manifest.row_digest(["id", "part"]), ["id"], "part").collect()
    lone, leaf = digest("--"), digest("1:11:a")
    assert {r.proof.root for r in proofs} == {digest(lone, digest(leaf, leaf))}
    assert sorted(len(r.proof.path) for r in proofs) == [1, 2, 2]
    none = manifest.merkle_proofs(twice.limit(0), manifest.row_digest(["id"]), ["id"], "part")
    assert none.count() == 0 and none.columns == ["id", "part", "proof"]


def test_values_that_join_alike_differ(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("", None), (None, ""), ("-", "")], "a string, b string")
    assert rows.select(manifest.row_digest(["a", "b"]).alias("d")).distinct().count() == 5
