"""Centroid clustering, compared with a search over all centroids."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reservia.llm import clustering

SCHEMA = "vec_id long, embedding array<double>, cluster string, id string"


def made_up_vectors():
    """Vectors around a few centres, with many ties, copies and unusable rows."""
    rnd = np.random.default_rng(4)
    centres = rnd.integers(-3, 4, (5, 3))
    vectors = [((centres[i % 5] + rnd.integers(-1, 2, 3)) / 4).tolist() for i in range(300)]
    return [*vectors, vectors[0], None, [], [0.5, 0.5], [0.1, None, 0.2], [0.1, float("nan"), 0.2],
            [float("inf"), 0.0, 0.0], [1e300, 0.0, 0.0], [0.0] * 4]


@pytest.mark.parametrize("clusters", [1, 7, 40, 1000])
def test_same_as_searching_all_centroids(spark, clusters):
    rows = [(i, v, "clash", "clash") for i, v in enumerate(made_up_vectors())]
    table = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = clustering.cluster_vectors(table, clusters, 3, dimensions=3, scale=8).collect()

    vectors = np.floor(np.array(made_up_vectors()[:301]) * 8).astype(int)
    first = sorted(range(301), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = vectors[first]
    for step in range(4):
        distances = ((vectors[:, None] - centroids) ** 2).sum(2)
        nearest = distances.argmin(1)
        for c in set(nearest) if step < 3 else ():
            centroids[c] = vectors[nearest == c].sum(0) // (nearest == c).sum()
    found = distances.min(1)
    assert sorted(r.vec_id for r in got) == list(range(301))
    for row in got:
        cluster = nearest[row.vec_id]
        assert (row.cluster, row.distance) == (cluster, found[row.vec_id])
        assert (row.cluster_inertia, row.inertia) == (found[nearest == cluster].sum(), found.sum())
        assert row.centroid == centroids[cluster].tolist()


def test_lists_lead_to_the_nearest():
    """Vectors close to one of many centroids."""
    rnd = np.random.default_rng(2)
    centroids = rnd.integers(-1000, 1000, (200, 4))
    orchard = clustering.Orchard(centroids)
    vectors = centroids[rnd.integers(0, 200, 500)] + rnd.integers(-9, 10, (500, 4))
    nearest, distance = orchard.nearest(vectors)
    every = ((vectors[:, None] - centroids) ** 2).sum(2)
    assert (nearest == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [0.5])], "vec_id long, embedding array<float>")
    for rows in (table, table.limit(0)):
        assert clustering.cluster_vectors(rows).count() == 0
    assert table.select(clustering.whole_vector(F.col("embedding"), 1, 3.0)).collect()[1][0] == [1]
