"""Clusters against the plain algorithm in Python's own whole numbers."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revledger.llm import clusters
from revledger.llm.jobs import clustered_vectors
from revledger.llm.tables import read


def plain(rows, k, rounds, dimensions):
    """Cluster and distance of each usable row, and the centroids, one number at a time."""
    usable = lambda v: v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if usable(v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (square(v, centroids[c]), c))
    for _ in range(rounds):
        own = [nearest(v) for _, v in kept]
        for c in range(len(centroids)):
            if mine := [v for (_, v), o in zip(kept, own, strict=True) if o == c]:
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    return sorted((i, nearest(v), square(v, centroids[nearest(v)])) for i, v in kept), centroids


@pytest.mark.parametrize("k", [1, 5, 40])
def test_clusters_of_vectors_with_many_ties(spark, k):
    dice = np.random.default_rng(k)
    rows = [(i, (dice.integers(-2, 3, 4) / 1024).tolist()) for i in range(200)]  # few values, so many are equally near
    rows += [(300, None), (301, [1.0]), (302, [1.0, None, 1.0, 1.0]), (303, [float("nan")] * 4), (304, [float("-inf")] * 4), (305, [1e30] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("own"))
    found, centroids = clusters.cluster_vectors(table, k=k, rounds=4, dimensions=4)
    want, means = plain(rows[:-1], k, 4, 4)
    assert sorted(map(tuple, found.collect())) == want
    assert centroids.tolist() == means


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [9.0, 9.0])], "vec_id long, embedding array<float>")
    found, centroids = clusters.cluster_vectors(table, dimensions=2)
    assert sorted(r.distance for r in found.collect()) == [0, 0, 0] and len(centroids) == 3
    found, centroids = clusters.cluster_vectors(table.where("false"), dimensions=2)
    assert found.count() == 0 and len(centroids) == 0


def test_largest_vectors_are_measured_exactly(spark):
    top = (clusters.REACH - 1) / clusters.SCALE
    table = spark.createDataFrame([(i, [top * s] * 64) for i, s in enumerate((1, -1, 1))], "vec_id long, embedding array<double>")
    found, _ = clusters.cluster_vectors(table, k=1, rounds=0)
    assert {r.distance for r in found.collect()} == {0, 64 * (2 * clusters.REACH - 2) ** 2}


def test_clusters_of_a_folder(spark, sf01):
    rows = [(r.vec_id, r.embedding) for r in read(spark, sf01, "embeddings").collect()]
    want, centroids = plain(rows, 8, 10, 64)
    found = clustered_vectors(spark, sf01).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == want
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    for r in found:
        assert r.inertia == sum(d for _, _, d in want) and r.centroid_sha256 == digests[r.cluster]
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
