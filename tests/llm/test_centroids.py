"""Centroid search against trying every centroid, and the clusters against a plain k-means on whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from shoplens.llm.centroids import cluster_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def test_search_equals_trying_every_centroid():
    rng = np.random.default_rng(4)
    for k, d, spread in [(1, 3, 5), (16, 64, 60), (40, 4, 2), (25, 2, 1), (30, 8, 1 << 24)]:
        points, centroids = (rng.integers(-spread, spread + 1, (n, d)) for n in (700, k))
        every = ((points[:, None, :] - centroids[None]) ** 2).sum(axis=2)
        number, distance = nearest(points, centroids)
        assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def _plain(vectors, clusters, rounds):
    points = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    first = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [points[i] for i in first]
    for turn in range(rounds + 1):
        gaps = {i: [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids] for i, p in points.items()}
        found = {i: (g.index(min(g)), min(g)) for i, g in gaps.items()}
        if turn < rounds:
            for c in range(len(centroids)):
                mine = [points[i] for i, (at, _) in found.items() if at == c]
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine)] if mine else centroids[c]
    return found, centroids


def test_clusters_equal_plain_rounds(spark):
    rng = random.Random(2)
    vectors = {i: [float(np.float32(rng.gauss(i % 5, 0.4))) for _ in range(6)] for i in range(400)}
    vectors |= {i: vectors[7] for i in range(400, 450)}
    rows = spark.createDataFrame([(i, v, "kept out") for i, v in vectors.items()], SCHEMA).repartition(7)
    found = cluster_vectors(rows, "vec_id", "embedding", clusters=9, dimensions=6)
    members, centroids = _plain(vectors, 9, 3)
    assert {r.key: (r.cluster, r.distance) for r in found.members.collect()} == members
    assert found.centroids == centroids


def test_unusable_vectors_are_left_out(spark):
    good, nan, inf = [0.5, -0.01], float("nan"), float("inf")
    rows = [(1, good), (2, None), (3, []), (4, [1.0]), (5, [1.0, None]), (6, [nan, 1.0]), (7, [1.0, -inf]), (8, [1e30, 0.0]),
            (None, good), (1, good)]
    found = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding", dimensions=2)
    assert sorted((str(r.key), r.cluster, r.distance) for r in found.members.collect()) == [("1", 0, 0), ("1", 0, 0), ("None", 0, 0)]
    assert found.centroids == [[32, -1]] * 3
    none = cluster_vectors(spark.createDataFrame([(2, None)], "vec_id long, embedding array<float>"), "vec_id", "embedding")
    assert none.members.collect() == [] and none.centroids == []
