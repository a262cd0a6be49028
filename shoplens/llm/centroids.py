"""Cluster vectors around centroids, finding each vector's nearest centroid without trying them all.

Vectors are placed on a grid of whole numbers, so distances are exact and a
run gives the same clusters on any cluster. Centroids are sorted by the mean
of their components. The search for a vector starts at its own mean and moves
outward in both directions. Two inequalities rule centroids out before their
distance is computed: with sums S and deviations V of d components,

    d * distance**2 >= (S_x - S_c)**2 + (V_x - V_c)**2

The first term alone only grows along a direction, so once it exceeds the best
distance found, that direction is finished ("equal-average equal-variance"
search). Whatever is left is measured exactly in 64-bit integers.

Each round is one pass over the vectors. Tasks add up their own vectors per
cluster, so a cluster with most of the rows costs one row per task, and only the
centroids themselves reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import materialize
from ..sources.tables import table_path

CLUSTERS, ROUNDS, DIMENSIONS, GRID = 16, 3, 64, 64


class Clusters(NamedTuple):
    """``members`` (key, cluster, distance) and the final centroids by number."""

    members: DataFrame
    centroids: list[list[int]]


def on_grid(vectors: DataFrame, key: str, values: str, dimensions: int = DIMENSIONS, grid: int = GRID) -> DataFrame:
    """``key`` and ``point``: floor(grid * x) of each component x, taken as a double.

    Left out are vectors that are null or have another number of components,
    a null or non-finite component, or one so large (2**30 / dimensions grid
    steps and more) that 64 bits could not hold a distance.
    """
    most = (1 << 30) // dimensions
    usable = F.forall(F.col(values), lambda x: F.coalesce(F.abs(x.cast("double")) * grid < most, F.lit(False)))
    kept = vectors.where((F.size(values) == dimensions) & usable)
    return kept.select(
        F.col(key).alias("key"),
        F.transform(F.col(values), lambda x: F.floor(x.cast("double") * grid).cast("int")).alias("point"),
    )


def _spread(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of components, and the deviation sqrt(d * sum of squares - sum**2)."""
    sums = points.sum(axis=1)
    squares = np.einsum("ij,ij->i", points, points) * points.shape[1]
    return sums, np.sqrt((squares - sums * sums).astype(float))


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid; of several equally near, the smallest number."""
    n, d = points.shape
    order = np.argsort(centroids.sum(axis=1), kind="stable")
    sums, deviations = _spread(centroids[order])
    own_sum, own_deviation = _spread(points)
    start = np.searchsorted(sums, own_sum)
    best = np.full(n, np.iinfo(np.int64).max)
    number = np.full(n, len(centroids))
    open_rows = {-1: np.arange(n), 1: np.arange(n)}
    for step in range(len(order)):
        for way, rows in open_rows.items():
            at = start[rows] + (step if way > 0 else -1 - step)
            rows, at = (x[(at >= 0) & (at < len(order))] for x in (rows, at))
            # Rounding must never rule out a tie, hence the small allowances.
            limit = best[rows] * (d * (1 + 1e-9))
            apart = (own_sum[rows] - sums[at]).astype(float) ** 2
            near = apart <= limit
            rows, at, limit, apart = rows[near], at[near], limit[near], apart[near]
            open_rows[way] = rows
            other, own = deviations[at], own_deviation[rows]
            uneven = np.maximum(np.abs(own - other) - 1e-9 * (own + other), 0)
            near = apart + uneven**2 <= limit
            rows, found = rows[near], order[at[near]]
            gaps = points[rows] - centroids[found]
            distance = np.einsum("ij,ij->i", gaps, gaps)
            better = (distance < best[rows]) | ((distance == best[rows]) & (found < number[rows]))
            best[rows[better]], number[rows[better]] = distance[better], found[better]
    return number, best


def _points(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column("point").flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.int64).reshape(batch.num_rows, -1)


def _totals(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Per non-empty cluster and component (``at``): the sum and number of the cluster's vectors."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = _points(batch)
                number, _ = nearest(rows, centroids)
                np.add.at(sums, number, rows)
                counts += np.bincount(number, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))],
            names=["cluster", "n", "sums"],
        )

    partial = points.mapInArrow(add_up, "cluster long, n long, sums array<long>")
    each = partial.select("cluster", "n", F.posexplode("sums").alias("at", "x"))
    return each.groupBy("cluster", "at").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))


def _assigned(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, distance = nearest(_points(batch), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array(number.astype(np.int32)), pa.array(distance)],
                    names=["key", "cluster", "distance"],
                )

    key = points.schema["key"].dataType.simpleString()
    return points.mapInArrow(assign, f"key {key}, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame,
    key: str,
    values: str,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    grid: int = GRID,
) -> Clusters:
    """Group the vectors in column ``values`` by ``rounds`` rounds of k-means on the grid (see ``on_grid``).

    The first centroids are the vectors with the smallest SHA-256 of
    ``1:<key>``, in that order; vectors without a key come last, and ties are
    broken by the vectors themselves. A round moves every centroid that has
    vectors to the floor of their mean. With fewer vectors than ``clusters``
    there are fewer centroids; without any, no members. Repeated rows each count
    and are each returned. Other columns play no part.
    """
    points = materialize(on_grid(vectors, key, values, dimensions, grid))
    draw = F.sha2(F.concat(F.lit("1:"), F.col("key").cast("string")), 256)
    first = points.orderBy(draw.asc_nulls_last(), "point").limit(clusters).collect()
    if not first:
        return Clusters(points.select("key", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [])
    centroids = np.array([row["point"] for row in first], np.int64)
    for _ in range(rounds):
        moved = centroids.copy()
        for row in _totals(points, centroids).collect():  # clusters x dimensions rows
            moved[row["cluster"], row["at"]] = int(row["total"]) // row["n"]
        centroids = moved
    return Clusters(materialize(_assigned(points, centroids)), centroids.tolist())


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of each of ``embeddings``, with the summed distances of its cluster and of all."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    members, centroids = cluster_vectors(vectors, "vec_id", "embedding")
    names = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    sums = {row["cluster"]: row["s"] for row in members.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    rows = [(i, sums.get(i, 0), sum(sums.values()), name) for i, name in names]
    # One row per centroid, however many vectors there are.
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.withColumnRenamed("key", "vec_id").join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
