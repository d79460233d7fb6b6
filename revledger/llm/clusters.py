"""Clusters of vectors around centroids, found with exact sign tests in whole numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.session import stored

#: Components are counted in steps of 1 / SCALE.
SCALE = 1024
#: Scaled components stay below this, so that no distance or test leaves 64 bits.
REACH = 1 << 27


class Bisectors:
    """The planes halfway between every two centroids, as whole normals and thresholds."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.normals = 2 * (centroids[None] - centroids[:, None])
        squares = (centroids**2).sum(axis=1)
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest centroid of each vector; of equally near ones the first.

        Every centroid challenges the winner so far. The side of their plane on which the
        vector lies decides, and on the plane itself the winner stays, which came earlier.
        """
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, rival])
            winner[side > self.thresholds[winner, rival]] = rival
        return winner


def whole_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id, steps``: vectors in whole steps of 1 / SCALE, rounded down, as 64-bit numbers in bytes.

    Vectors that are null, of another length, or have a component that is null, not finite
    or too large to measure exactly (REACH) are left out.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            steps = np.floor(flat * SCALE).reshape(-1, dimensions)
            good = (np.abs(steps) < REACH).all(axis=1)
            rows = [row.tobytes() for row in steps[good].astype("<i8")]
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), pa.array(rows, pa.binary())], ["vec_id", "steps"])

    numbers = F.col("embedding").cast("array<double>")
    whole = (F.size(numbers) == dimensions) & F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < REACH))
    rows = vectors.select(F.col("vec_id").cast("long"), numbers.alias("embedding")).where(F.coalesce(whole, F.lit(False)))
    return rows.mapInArrow(convert, "vec_id long, steps binary")


def unpacked(steps: pa.Array, dimensions: int) -> np.ndarray:
    """The vectors of a column made by ``whole_vectors``, one a row."""
    return np.frombuffer(b"".join(steps.to_pylist()), "<i8").reshape(-1, dimensions).astype(np.int64)


def assigned(whole: DataFrame, bisectors: Bisectors, dimensions: int) -> DataFrame:
    """``vec_id, cluster, distance`` (squared) for every vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = unpacked(batch.column(1), dimensions)
            cluster = bisectors.nearest(vectors)
            distance = ((vectors - bisectors.centroids[cluster]) ** 2).sum(axis=1)
            columns = [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return whole.mapInArrow(assign, "vec_id long, cluster int, distance long")


def moved(whole: DataFrame, bisectors: Bisectors) -> np.ndarray:
    """The centroids after one round: the mean of each cluster, rounded down exactly; empty ones stay.

    Every task adds up its own vectors first, so what is shuffled and collected depends on
    the number of centroids only.
    """
    count, dimensions = bisectors.centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, dimensions), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            vectors = unpacked(batch.column(1), dimensions)
            cluster = bisectors.nearest(vectors)
            np.add.at(sums, cluster, vectors)
            sizes += np.bincount(cluster, minlength=count)
        cells = np.arange(count * dimensions)
        columns = [cells // dimensions, cells % dimensions, sums.ravel(), np.repeat(sizes, dimensions)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["cluster", "component", "total", "size"])

    cells = whole.mapInArrow(add, "cluster long, component long, total long, size long").groupBy("cluster", "component")
    centroids = bisectors.centroids.copy()
    for cluster, component, total, size in cells.agg(F.sum(F.col("total").cast("decimal(28,0)")), F.sum("size")).collect():
        if size:
            centroids[cluster, component] = int(total) // size
    return centroids


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` for every usable vector, and the centroids in steps of 1 / SCALE.

    The first centroids are the ``k`` vectors whose ``vec_id`` has the least SHA-256 with the
    seed, so they don't depend on how the table is stored. Each round assigns all vectors to
    their nearest centroid, by squared distance and then by number, and moves each centroid to
    the mean of its vectors. All of it is exact, in whole numbers.

    See ``whole_vectors`` for vectors that are left out. With fewer than ``k`` vectors, each
    is a centroid. Repeated rows count as often as they occur, and a null ``vec_id`` is
    chosen last as a first centroid. An empty table gives no rows and no centroids.
    """
    whole = stored(whole_vectors(vectors, dimensions), "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(drawn.asc_nulls_last(), "steps").limit(k).collect()
    centroids = np.array([np.frombuffer(r.steps, "<i8") for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        centroids = moved(whole, Bisectors(centroids))
    return assigned(whole, Bisectors(centroids), dimensions), centroids
