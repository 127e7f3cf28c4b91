"""Centroid clusters against plain k-means in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm import centroid_clusters


def plain_clusters(vectors: dict[int, list[int]], starts: list[int], rounds: int):
    centroids = [vectors[i] for i in starts]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for vector in vectors.values():
            members.setdefault(nearest(vector)[1], []).append(vector)
        for k, own in members.items():
            centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    return {i: nearest(vector)[::-1] for i, vector in vectors.items()}, centroids


@pytest.mark.parametrize("clusters, size, spread", [(1, 3, 50), (7, 2, 4), (12, 5, 300), (40, 3, 1000)])
def test_clusters_equal_plain_ones(spark, clusters, size, spread):
    """Small spreads give many ties and repeated vectors, large ones many centroids to search."""
    rng = random.Random(clusters)
    vectors = {i: [rng.randint(-spread, spread) + 3 * spread * (i % 5) for _ in range(size)] for i in range(600)}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id bigint, vector array<int>")
    found, centroids = centroid_clusters.cluster_vectors(rows, F.col("vec_id"), clusters, 6)
    truth, points = plain_clusters(vectors, list(range(clusters)), 6)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == truth
    assert centroids.tolist() == points


def test_bounds_save_distances():
    """Once centroids rest, vectors that lie clearly nearer to one of them are not measured again."""
    rng = np.random.default_rng(1)
    points = rng.integers(-1000, 1000, (30, 8))
    vectors = np.repeat(points, 50, axis=0) + rng.integers(-9, 9, (1500, 8))
    centroids, measured = centroid_clusters.Centroids(points), []
    squared = centroids.squared
    centroids.squared = lambda rows, near: measured.append(len(rows)) or squared(rows, near)
    state = centroids.assign(vectors, np.zeros(1500, int), np.ones(1500, int), np.full(1500, np.inf), np.zeros(1500))
    assert sum(measured) < 30 * 1500
    measured.clear()
    assert (centroids.assign(vectors, *state)[0] == state[0]).all() and sum(measured) == 0


def test_unusable_vectors_are_left_out(spark):
    inf, nan = math.inf, math.nan
    rows = [(0, [0.5, -0.5]), (1, None), (2, []), (3, [1.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [1.0, -inf]),
            (7, [1e300, 0.0]), (None, [0.0999, -0.0001]), (0, [0.5, -0.5])]
    made = spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    usable = centroid_clusters.whole_numbers(made.withColumn("near", F.lit("x")), size=2, scale=10)
    assert sorted(map(tuple, usable.collect()), key=str) == [(0, [5, -5]), (0, [5, -5]), (None, [0, -1])]
    found, _ = centroid_clusters.cluster_vectors(usable, F.col("vec_id"), 8, 2)
    assert sorted(r.distance for r in found.collect()) == [0, 0, 0]
    assert centroid_clusters.cluster_vectors(usable.limit(0), F.col("vec_id"), 8, 2)[0].count() == 0


@pytest.mark.parametrize("folder", ["odd_dir", "sf_small"])
def test_embedding_clusters(spark, request, folder):
    data = request.getfixturevalue(folder)
    vectors = {r.vec_id: [math.floor(1024 * x) for x in r.embedding]
               for r in spark.read.parquet(f"{data}/embeddings.parquet").where("embedding IS NOT NULL").collect()
               if len(r.embedding) == 64 and all(x is not None and math.isfinite(x) for x in r.embedding)}
    starts = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    truth, points = plain_clusters(vectors, starts, 10)
    rows = centroid_clusters.embedding_clusters(spark, data).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in rows} == truth
    for r in rows:
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, points[r.cluster])).encode()).hexdigest()
        assert r.cluster_inertia == sum(d for k, d in truth.values() if k == r.cluster)
        assert r.inertia == sum(d for _, d in truth.values())
