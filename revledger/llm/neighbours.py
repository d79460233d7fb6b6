"""Nearest neighbours by cosine through low-dimensional projections in a kd-tree."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revledger.llm.words import mixed
from revledger.session import stored

#: Dimensions of the projection; even, for the closed form of the chi-square distribution.
DIMENSIONS = 8
#: Vectors that are searched together, by one task at a time: a leaf of the kd-tree, or a part of a fuller one.
LEAF = 5_000
#: Most leaves of the tree, which every task holds. With more vectors, leaves are searched in parts.
LEAVES = 1 << 16
#: The tree is laid out from about so many vectors, or from ten for each leaf if that is more. All vectors are indexed.
SAMPLE = 50_000
#: Queries are sent to leaves in batches of about so many rows.
ROUTED = 10_000
#: Vectors compared with the query between two stopping tests.
CHUNK = 128


def project(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors, and their products with fixed vectors of independent normal numbers.

    For two points at distance d, the squared distance of the products over d squared is
    chi-square distributed.
    """
    units = vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    normal = np.random.default_rng(11).standard_normal((vectors.shape[1], DIMENSIONS))
    return units, np.einsum("ij,jk->ik", units, normal)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All components of a column of vectors, and where each vector starts and the last ends."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def projected(column: pa.Array) -> np.ndarray:
    """The projection of each vector of a column. Vectors may differ in length."""
    values, starts = flat(column)
    sizes, points = np.diff(starts), np.zeros((len(column), DIMENSIONS))
    for size in np.unique(sizes):
        same = np.flatnonzero(sizes == size)
        points[same] = project(values[starts[same][:, None] + np.arange(size)])[1]
    return points


def chi_square(x: np.ndarray) -> np.ndarray:
    """The chi-square distribution function with DIMENSIONS degrees of freedom."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(DIMENSIONS // 2))


@dataclass
class Tree:
    """A kd-tree's splits in heap order (axis and value), and the box of each leaf."""

    axis: np.ndarray
    value: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, leaves: int) -> Tree:
        """Halve the points at the median of their widest dimension until there are so many leaves."""
        depth = max(0, math.ceil(math.log2(max(1, leaves))))
        tree = cls(np.zeros((1 << depth) - 1, np.int64), np.zeros((1 << depth) - 1), *np.full((2, 1 << depth, DIMENSIONS), np.inf))
        tree.low *= -1
        parts = [points]
        for at in range(len(tree.axis)):
            part = parts[at]
            axis = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
            value = float(np.median(part[:, axis])) if len(part) else 0.0
            tree.axis[at], tree.value[at] = axis, value
            right = part[:, axis] > value
            parts += [part[~right], part[right]]
        for leaf in range(1 << depth):
            node = leaf + len(tree.axis)
            while node:
                up, right = (node - 1) // 2, node % 2 == 0
                axis, bound = tree.axis[up], tree.value[up]
                if right:
                    tree.low[leaf, axis] = max(tree.low[leaf, axis], bound)
                else:
                    tree.high[leaf, axis] = min(tree.high[leaf, axis], bound)
                node = up
        return tree

    def leaf(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point."""
        node = np.zeros(len(points), np.int64)
        for _ in range(len(self.low).bit_length() - 1):
            right = points[np.arange(len(points)), self.axis[node]] > self.value[node]
            node = 2 * node + 1 + right
        return node - len(self.axis)

    def distances(self, point: np.ndarray) -> np.ndarray:
        """The squared distance from a point to each leaf's box."""
        gap = np.maximum(0, np.maximum(self.low - point, point - self.high))
        return np.einsum("ij,ij->i", gap, gap)


def lay_out(points: DataFrame, total: int) -> Tree:
    """A tree for so many vectors, from the projections of a sample of them."""
    leaves = min(total // LEAF, LEAVES)
    share = max(SAMPLE, 10 * leaves) / total

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(projected(batch.column(0))), pa.list_(pa.float64()))], ["point"])

    sample = points.where(F.pmod(F.xxhash64("vec_id"), F.lit(10**12)) < F.lit(10**12 * share)).select("vector")
    found = sample.mapInArrow(outline, "point array<double>").toArrow().column("point").combine_chunks()
    return Tree.of(found.flatten().to_numpy().reshape(-1, DIMENSIONS), leaves)


def reach_of(confidence: float) -> float:
    """The chi-square value that is not exceeded with this probability."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(np.float64(middle)) < confidence else (low, middle)
    return high


def search(
    query: np.ndarray, near: np.ndarray, ids: np.ndarray, vectors: np.ndarray, sizes: np.ndarray, k: int, bound: float, quantile: float
) -> list[tuple[float, int]]:
    """The k nearest of some vectors, as ``(-cosine, id)`` in order.

    ``near`` has their squared projected distances, ``sizes`` their lengths. Vectors are
    verified from the nearest projection on. The search stops at the first whose projected
    distance, over the squared distance of the k-th found (or ``bound``, which is already
    reached), exceeds the chi-square ``quantile``.
    """
    within = np.flatnonzero(near < quantile * max(bound, 1e-12))
    order = within[np.lexsort((ids[within], near[within]))]
    best: list[tuple[float, int]] = []
    size, reach, least = math.sqrt(query @ query), max(bound, 1e-12), -2.0
    for at in range(0, len(order), CHUNK):
        if near[order[at]] >= quantile * reach:
            break
        some = order[at : at + CHUNK]
        cosines = np.einsum("ij,j->i", vectors[some], query) / (sizes[some] * size)
        better = cosines >= least
        best = sorted(best + list(zip((-cosines[better]).tolist(), ids[some[better]].tolist(), strict=True)))[:k]
        if len(best) == k:
            least = -best[-1][0]
            reach = max(min(bound, 2 - 2 * least), 1e-12)
    return best


def nearest(vectors: DataFrame, queries: Column, k: int = 5, confidence: float = 0.97) -> DataFrame:
    """The k nearest other vectors by cosine for each row where ``queries`` holds.

    Columns: ``query_id, rank`` (from 1), ``vec_id, score`` (the cosine in double precision);
    ties go to the smaller ``vec_id``. Each true neighbour is found with about the given
    ``confidence`` at least. Only vectors of the same length are compared. Vectors that are
    null or zero, or that hold null or non-finite numbers, take no part, nor do rows without a
    ``vec_id``. A ``vec_id`` that is repeated with the same vector counts once.

    The leaves of one kd-tree over all projections are spread over the cluster. A query is
    searched in its own leaf first. The distance found there decides by the same
    chi-square test which other leaves can still matter. A leaf with more than ``LEAF``
    vectors is dealt out in parts, and its queries are searched in each. Of equal vectors
    only the k + 1 smallest ids can be anyone's neighbours; the others are not indexed, and
    equal queries are searched once.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    sound = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & sound)
    rows = rows.select(F.col("vec_id").cast("long"), vector.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.dropDuplicates(["vec_id", "vector"])
    first = Window.partitionBy("vector").orderBy("vec_id")
    points = rows.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1).select("vec_id", "vector")
    asked = rows.where("asks").groupBy("vector").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "vector")

    schema = "query_id long, rank int, vec_id long, score double"
    points = stored(points, "points")
    total = points.count()
    if not total:
        return spark.createDataFrame([], schema)
    quantile, context = reach_of(confidence), spark.sparkContext
    tree = lay_out(points, total)
    index = context.broadcast((tree, np.ones(len(tree.low), np.int64)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, parts = index.value
        for batch in batches:
            leaf = tree.leaf(projected(batch.column(1)))
            part = mixed(batch.column(0).to_numpy().astype(np.uint64)) % parts[leaf].astype(np.uint64)
            columns = [pa.array(leaf), pa.array(part.astype(np.int64)), *batch.columns]
            yield pa.RecordBatch.from_arrays(columns, ["leaf", "part", "vec_id", "vector"])

    located = "leaf long, part long, vec_id long, vector array<double>"
    parts = np.ones(len(tree.low), np.int64)
    for leaf, size in points.mapInArrow(place, located).groupBy("leaf").count().collect():
        parts[leaf] = -(-size // LEAF)
    index = context.broadcast((tree, parts))
    placed = points.mapInArrow(place, located)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with all parts of the leaves that can hold a nearer vector than it has; first its own leaf."""
        tree, parts = index.value
        for batch in batches:
            reach = batch.column(2).to_numpy(zero_copy_only=False)
            points = projected(batch.column(1))
            own, leaves, row, sent = tree.leaf(points), [], [], 0
            for i, point in enumerate(points):
                if np.isnan(reach[i]):
                    found = own[i : i + 1]
                else:
                    found = np.flatnonzero(chi_square(tree.distances(point) / max(reach[i], 1e-12)) < confidence)
                    found = found[found != own[i]]
                leaves.append(np.repeat(found, parts[found]))
                row.append(np.full(len(leaves[-1]), i))
                sent += len(leaves[-1])
                if i == len(points) - 1 or sent >= ROUTED:
                    leaf, at = np.concatenate(leaves), pa.array(np.concatenate(row))
                    # Places among equal leaves of one query number the parts.
                    fresh = np.flatnonzero(np.diff(leaf, prepend=-1) | np.diff(at, prepend=-1))
                    part = np.arange(len(leaf)) - np.repeat(fresh, np.diff(np.append(fresh, len(leaf))))
                    columns = [pa.array(leaf), pa.array(part), *(batch.column(c).take(at) for c in range(3))]
                    yield pa.RecordBatch.from_arrays(columns, ["leaf", "part", "vec_id", "vector", "reach"])
                    leaves, row, sent = [], [], 0

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search each part of a leaf, whose vectors come first, for the queries that follow them."""
        group, ids, held, near, ready = None, [], [], [], None
        for batch in batches:
            (values, starts), points = flat(batch.column(3)), projected(batch.column(3))
            found: list[tuple[int, int, float]] = []
            for i, (leaf, part, vec_id, reach) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 1, 2, 4)), strict=True)):
                vector = values[starts[i] : starts[i + 1]]
                if (leaf, part, len(vector)) != group:
                    group, ids, held, near, ready = (leaf, part, len(vector)), [], [], [], None
                if reach is None:
                    ids.append(vec_id)
                    held.append(vector)
                    near.append(points[i])
                    continue
                if not ids:
                    continue
                if ready is None:
                    rows = np.array(held)
                    ready = np.array(near), np.array(ids), rows, np.sqrt(np.einsum("ij,ij->i", rows, rows))
                gap = ready[0] - points[i]
                best = search(vector, np.einsum("ij,ij->i", gap, gap), *ready[1:], k + 1, reach, quantile)
                found += [(vec_id, other, -cosine) for cosine, other in best]
            columns = list(zip(*found, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                ["asker", "vec_id", "score"],
            )

    def ask(queries: DataFrame) -> DataFrame:
        routed = queries.mapInArrow(route, f"{located}, reach double")
        routed = routed.withColumn("reach", F.coalesce(F.when(F.isnan("reach"), 4.0).otherwise(F.col("reach")), F.lit(4.0)))
        both = placed.withColumn("reach", F.lit(None).cast("double")).unionByName(routed)
        both = both.repartition("leaf", "part").sortWithinPartitions("leaf", "part", F.size("vector"), F.col("reach").isNotNull())
        return both.mapInArrow(look, "asker long, vec_id long, score double")

    own = stored(ask(asked.withColumn("reach", F.lit(float("nan")))), "own-leaf")
    reach = own.groupBy("asker").agg((2 - 2 * F.min("score")).alias("reach"), F.count("*").alias("n"))
    reach = reach.select(F.col("asker").alias("vec_id"), F.when(F.col("n") > k, F.greatest("reach", F.lit(0.0))).otherwise(4.0).alias("reach"))
    rest = ask(asked.join(reach, "vec_id", "left").fillna(4.0, ["reach"]))
    ranked = Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id")
    found = own.union(rest).withColumn("nth", F.row_number().over(ranked)).where(F.col("nth") <= k + 1)
    askers = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector")
    askers = askers.join(asked.withColumnRenamed("vec_id", "asker"), "vector").select("query_id", "asker")
    ranked = Window.partitionBy("query_id").orderBy("nth")
    others = askers.join(found, "asker").where("query_id <> vec_id").withColumn("rank", F.row_number().over(ranked))
    return others.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
