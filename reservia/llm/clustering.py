"""Group vectors around centroids, with few distances computed.

Each centroid has a list of the others, nearest first. To find the centroid
nearest to a vector, walk the list of the best one so far. When a nearer one
turns up, go on with its list instead. Stop where the list is more than twice as
far from its centroid as the vector is: by the triangle inequality nothing
beyond can be as near. Centroids met before are skipped.

Vectors are whole numbers, so sums and distances are exact and the result does
not depend on how Spark deals out the rows. Tasks search whole batches at once
and send on one sum per centroid; only the centroids reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BATCH_CELLS = 1 << 24  #: rows searched at once times centroids
_LARGEST = 1 << 27  #: of a component; keeps squared distances of up to 128 components within a long


def whole_vector(vector: Column, dimensions: int, scale: float) -> Column:
    """``vector`` as whole numbers, each component times ``scale``, rounded down.

    NULL for vectors with another number of components, or with one that is
    NULL, not finite, or ``2**27`` or more after scaling.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    usable = F.forall(
        vector,
        lambda x: F.coalesce(F.abs(x.cast("double") * F.lit(float(scale))) < F.lit(float(_LARGEST)), F.lit(False)),
    )
    return F.when((F.size(vector) == dimensions) & usable, scaled.cast("array<long>"))


class Orchard:
    """The centroids with their lists of neighbours."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = ((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(2)
        order = np.argsort(apart, axis=1, kind="stable")
        own = order == np.arange(len(centroids))[:, None]
        self.lists = order[~own].reshape(len(centroids), -1)  # every centroid but itself
        self.apart = np.take_along_axis(apart, self.lists, 1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, the smaller one in a tie, and its squared distance."""
        step = max(1, _BATCH_CELLS // len(self.centroids))
        parts = [self._search(vectors[i : i + step]) for i in range(0, max(len(vectors), 1), step)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(vectors)
        best, place = np.zeros(n, "i8"), np.zeros(n, "i8")
        distance = ((vectors - self.centroids[0]) ** 2).sum(1)
        visited = np.zeros((n, len(self.centroids)), bool)
        visited[:, 0] = True
        searching = np.arange(n)
        while len(searching := searching[place[searching] < self.lists.shape[1]]):
            # Distances are squared, so twice as far is four times as much.
            at = best[searching], place[searching]
            searching = searching[self.apart[at] <= 4 * distance[searching]]
            other = self.lists[best[searching], place[searching]]
            place[searching] += 1
            new = ~visited[searching, other]
            rows, other = searching[new], other[new]
            visited[rows, other] = True
            found = ((vectors[rows] - self.centroids[other]) ** 2).sum(1)
            nearer = (found < distance[rows]) | ((found == distance[rows]) & (other < best[rows]))
            rows = rows[nearer]
            best[rows], distance[rows], place[rows] = other[nearer], found[nearer], 0
        return best, distance


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype("i8").reshape(-1, dimensions)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after each has gone to the mean of its vectors, rounded down."""
    dimensions = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orchard = Orchard(centroids)
        sums, counts = np.zeros(centroids.shape, "i8"), np.zeros(len(centroids), "i8")
        for batch in batches:
            part = _matrix(batch.column("vector"), dimensions)
            cluster, _ = orchard.nearest(part)
            found, starts = np.unique(cluster[order := np.argsort(cluster, kind="stable")], return_index=True)
            if len(found):
                sums[found] += np.add.reduceat(part[order], starts)
            counts += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(counts)
        columns = [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))]
        yield pa.record_batch(columns, ["cluster", "n", "sums"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(
        F.sum(F.col("n").cast("decimal(38,0)")).alias("n"),
        F.array(*[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(dimensions)]).alias("sums"),
    )
    moved = centroids.copy()
    for row in totals.collect():  # one row per centroid
        moved[row.cluster] = [int(total) // int(row.n) for total in row.sums]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: float = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Assign every vector to the nearest of up to ``clusters`` centroids.

    Vectors become whole numbers by ``whole_vector``; those it rejects have no
    row in the result. The centroids start as the vectors whose ids have the
    smallest SHA-256 together with ``seed``, and move ``rounds`` times to the
    mean of their vectors, rounded down. One without vectors stays where it is.

    Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all rows) and the
    ``centroid``. Repeated rows and ids each count. With fewer vectors than
    ``clusters``, each starts a cluster. An empty table gives an empty result.
    The centroids and their lists are held by every task: ``clusters`` squared
    numbers.
    """
    whole = vectors.select(
        F.col(id_col).alias("id"), whole_vector(F.col(vector_col), dimensions, scale).alias("vector")
    ).filter(F.col("vector").isNotNull())
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(order, "id", "vector").limit(clusters).select("vector").collect()
    id_type = vectors.schema[id_col].dataType.simpleString()
    centroids = np.array([row.vector for row in first], "i8").reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(whole, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orchard = Orchard(centroids) if len(centroids) else None
        for batch in batches:
            if batch.num_rows:
                cluster, distance = orchard.nearest(_matrix(batch.column("vector"), dimensions))
                columns = [batch.column("id"), pa.array(cluster.astype("i4")), pa.array(distance)]
                yield pa.record_batch(columns, ["id", "cluster", "distance"])

    assigned = whole.mapInArrow(assign, f"id {id_type}, cluster int, distance long")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    places = vectors.sparkSession.createDataFrame(
        [
            (row.cluster, int(row.total), sum(int(r.total) for r in sums), centroids[row.cluster].tolist())
            for row in sums
        ],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(places), "cluster").select(  # one row per centroid
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
