"""Clustering vectors around centroids, with exact integer distances."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestkey.session import scratch_dir
from nestkey.sources.snapshot import overwrite_table

LARGEST = 1 << 27  # squared distances of 64 such components still fit a signed 64-bit integer


def integer_points(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """(vec_id, point): vectors of ``dims`` usable components, each as floor(scale * x)."""
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double")) <= LARGEST / scale))
    return (vectors.where((F.size("embedding") == dims) & usable)
            .select("vec_id", grid.cast("array<int>").alias("point")))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass(frozen=True)
class Rotation:
    """Principal axes of all points; a point is kept as its ``leading`` coordinates along them and
    the length of the rest."""
    mean: np.ndarray
    axes: np.ndarray
    leading: int

    def __call__(self, points: np.ndarray) -> np.ndarray:
        turned = (points - self.mean) @ self.axes
        rest = np.linalg.norm(turned[:, self.leading:], axis=1, keepdims=True)
        return np.hstack([turned[:, :self.leading], rest])


def principal_rotation(points: DataFrame, dims: int, leading: int) -> Rotation:
    """Principal axes from sums over all points, which tasks add up before they are shuffled."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1))
        for batch in batches:
            ones = np.ones((batch.num_rows, 1))
            rows = np.hstack([matrix(batch.column(0), dims), ones])
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"i": np.arange(dims + 1, dtype=np.int32),
                                          "sums": list(total)})

    parts = points.select("point").mapInArrow(add_up, "i int, sums array<double>")
    sums = parts.groupBy("i").agg(F.array(*[F.sum(F.col("sums")[j]) for j in range(dims + 1)]))
    total = np.zeros((dims + 1, dims + 1))
    for i, row in sums.collect():  # one row per dimension
        total[i] = row
    count = max(total[dims, dims], 1.0)
    mean = total[dims, :dims] / count
    _, axes = np.linalg.eigh(total[:dims, :dims] / count - np.outer(mean, mean))
    return Rotation(mean, axes[:, ::-1], min(leading, dims))


def nearest(points: np.ndarray, turned: np.ndarray, centroids: np.ndarray,
            turned_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each point (ties: the smaller) and squared distance.

    The squared distance in leading coordinates plus the squared difference of the remaining
    lengths never exceeds the true one. Only centroids whose bound is within the distance to the
    most promising one are measured, in integers; a margin covers the rounding of the bounds.
    """
    size = (turned ** 2).sum(axis=1)[:, None] + (turned_centroids ** 2).sum(axis=1)
    bound = size - 2 * turned @ turned_centroids.T - 1e-9 * size - 1e-6
    rows = np.arange(len(points))

    def measure(rows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return ((points[rows] - centroids[numbers]) ** 2).sum(axis=1)

    first = bound.argmin(axis=1)
    distance = measure(rows, first)
    best = np.full(bound.shape, np.iinfo(np.int64).max)
    best[rows, first] = distance
    near = bound <= distance[:, None]
    near[rows, first] = False
    left, numbers = np.nonzero(near)
    best[left, numbers] = measure(left, numbers)
    cluster = best.argmin(axis=1)
    return cluster, best[rows, cluster]


def assign(points: DataFrame, centroids: np.ndarray, rotation: Rotation, sums: bool) -> DataFrame:
    """(vec_id, cluster, distance) of every point; with ``sums`` instead each task's number and
    component sums of the points of each cluster."""
    dims = centroids.shape[1]
    shared = points.sparkSession.sparkContext.broadcast((centroids, rotation(centroids)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, turned_centroids = shared.value
        total = np.zeros((len(centroids), dims + 1), dtype=np.int64)
        for batch in batches:
            held = matrix(batch.column("point"), dims).astype(np.int64)
            turned = matrix(batch.column("turned"), rotation.leading + 1)
            cluster, distance = nearest(held, turned, centroids, turned_centroids)
            if sums:
                np.add.at(total, cluster, np.hstack([held, np.ones((len(held), 1), np.int64)]))
            else:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                    ["vec_id", "cluster", "distance"])
        if sums:
            yield pa.RecordBatch.from_pydict({
                "cluster": np.arange(len(total), dtype=np.int32), "sums": list(total)})

    id_type = points.schema["vec_id"].dataType.simpleString()
    return points.mapInArrow(run, "cluster int, sums array<long>" if sums else
                             f"vec_id {id_type}, cluster int, distance long")


def moved(points: DataFrame, centroids: np.ndarray, rotation: Rotation) -> np.ndarray:
    """Every centroid moved to the floored mean of its points; empty ones stay."""
    width = centroids.shape[1] + 1
    parts = assign(points, centroids, rotation, sums=True).groupBy("cluster").agg(
        F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]))
    out = centroids.copy()
    for cluster, sums in parts.collect():  # one row per centroid
        if sums[-1]:
            out[cluster] = [s // sums[-1] for s in sums[:-1]]
    return out


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64,
                    scale: int = 64, seed: int = 1, leading: int = 16) -> DataFrame:
    """Cluster the vectors of ``vectors`` (vec_id, embedding; other columns are ignored).

    Only vectors of ``dims`` components count, none of them null, non-finite or too large for
    64-bit distances (beyond 2**27 / scale); they become integers floor(scale * x). The first
    centroids are the vectors with the smallest hash of seed and vec_id, all of them if there are
    fewer than ``clusters``. Each round assigns every vector to the nearest centroid and moves
    centroids to the floored mean. Repeated rows count each time; no vectors give no rows.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed over
    the cluster and over all) and centroid_sha256, a digest of the final centroid. Vectors are
    stored once with their rotated coordinates; a round shuffles one row per task and cluster.
    """
    spark = vectors.sparkSession
    folder = scratch_dir(spark, "clusters")
    points = overwrite_table(integer_points(vectors, dims, scale), f"{folder}/points")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(draw.asc_nulls_last(), "point").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, "
                                     "cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r["point"] for r in first], dtype=np.int64)
    rotation = principal_rotation(points, dims, leading)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = rotation(matrix(batch.column("point"), dims))
            offsets = np.arange(0, turned.size + 1, turned.shape[1], dtype=np.int32)
            lists = pa.ListArray.from_arrays(offsets, turned.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "turned"])

    id_type = points.schema["vec_id"].dataType.simpleString()
    points = overwrite_table(
        points.mapInArrow(turn, f"vec_id {id_type}, point array<int>, turned array<double>"),
        f"{folder}/turned")
    for _ in range(rounds):
        centroids = moved(points, centroids, rotation)
    placed = overwrite_table(assign(points, centroids, rotation, sums=False), f"{folder}/placed")
    inertia = {r[0]: r[1] for r in placed.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
               for c in centroids.tolist()]
    summary = spark.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (placed.join(F.broadcast(summary), "cluster")  # one row per centroid
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                    "centroid_sha256"))
