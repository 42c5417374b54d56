"""K-means over integer vectors, with most distances ruled out by a rotation.

Components become whole numbers, so sums, centroids and distances are exact and
no result depends on the order of rows.  The vectors are rotated onto their
principal axes once.  Only the leading coordinates are stored, with the length
of what is left.  For a vector and a centroid, the distance between their
leading coordinates and the difference of those lengths together never exceed
their true distance.  So a centroid whose bound lies above the true distance to
another one is out, and only the rest are compared in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscore.plans.ranking import materialise
from linkscore.sources.tables import read_table

SCALE = 256
LEADING = 24
# Squared distances of 64 such components stay below 2^63.
LARGEST = 2**27
ROWS_AT_ONCE = 2_000
POINTS = "vec_id long, components array<int>, leading array<float>, rest float"


@dataclass(frozen=True)
class Clusters:
    assigned: DataFrame  # vec_id, cluster, distance
    centroids: DataFrame  # cluster, components


def rows_of(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_numbers(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of ``batch`` have only finite components, and those as integers."""
    values = rows_of(batch["embedding"], width)  # null components read as not a number
    usable = np.isfinite(values).all(axis=1)
    scaled = np.floor(SCALE * values[usable])
    if (np.abs(scaled) > LARGEST).any():
        raise ValueError(f"components must lie within +-{LARGEST // SCALE}, else squared distances leave 64 bits")
    return usable, scaled.astype(np.int64)


def moments(width: int):
    """Partial sums of all components and of their products, one row each."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            _, points = whole_numbers(batch, width)
            points = np.column_stack((points, np.ones(len(points))))
            total += points.T @ points
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})

    return summed


@dataclass(frozen=True)
class Rotation:
    mean: np.ndarray
    axes: np.ndarray  # one column per leading axis

    @classmethod
    def of(cls, products: np.ndarray, leading: int) -> Rotation:
        """Principal axes from the summed products of components and a final one."""
        mean = products[-1, :-1] / products[-1, -1]
        spread = products[:-1, :-1] / products[-1, -1] - np.outer(mean, mean)
        return cls(mean, np.linalg.eigh(spread)[1][:, ::-1][:, :leading])

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates, and the length of the remainder."""
        centred = points - self.mean
        leading = centred @ self.axes
        rest = (centred**2).sum(axis=1) - (leading**2).sum(axis=1)
        return leading, np.sqrt(np.maximum(rest, 0))


def rotated(rotation: Rotation, width: int):
    def points_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, points = whole_numbers(batch, width)
            leading, rest = rotation(points)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].filter(pa.array(usable)), lists(points.astype(np.int32)), lists(leading.astype(np.float32)),
                 pa.array(rest.astype(np.float32))], ["vec_id", "components", "leading", "rest"])

    return points_of


def lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(len(values) + 1, dtype=np.int32) * np.int32(values.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))


def nearest(points: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point, the first of equally near ones, and its squared distance."""
    centre, centre_rest = rotation(centroids)
    flat = ((leading**2).sum(axis=1)[:, None] + (centre**2).sum(axis=1) - 2 * leading @ centre.T
            + (rest[:, None] - centre_rest)**2)
    # Stored coordinates are rounded to 24 bits; this slack is far above the error.
    size = np.sqrt((leading**2).sum(axis=1) + rest**2)[:, None] + np.sqrt((centre**2).sum(axis=1) + centre_rest**2)
    bound = np.maximum(np.sqrt(np.maximum(flat, 0)) - 1e-5 * size, 0)**2
    guess = ((points - centroids[bound.argmin(axis=1)])**2).sum(axis=1)
    row, candidate = np.nonzero(bound <= guess[:, None])
    distances = np.full(bound.shape, np.iinfo(np.int64).max)
    distances[row, candidate] = ((points[row] - centroids[candidate])**2).sum(axis=1)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(points)), cluster]


def assigned_rows(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, rotation: Rotation):
    """Blocks of ``(ids, points, cluster, distance)``."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            points = rows_of(part["components"], centroids.shape[1]).astype(np.int64)
            leading = rows_of(part["leading"], rotation.axes.shape[1]).astype(np.float64)
            rest = part["rest"].to_numpy().astype(np.float64)
            yield part["vec_id"], points, *nearest(points, leading, rest, centroids, rotation)


def cluster_sums(centroids: np.ndarray, rotation: Rotation):
    """Partial sums of each cluster's components; the last place counts its vectors."""
    k, width = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width + 1), np.int64)
        for _, points, cluster, _ in assigned_rows(batches, centroids, rotation):
            order = np.argsort(cluster, kind="stable")
            present, starts = np.unique(cluster[order], return_index=True)
            total[present, :width] += np.add.reduceat(points[order], starts)
            total[:, width] += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})

    return summed


def assignments(centroids: np.ndarray, rotation: Rotation):
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in assigned_rows(batches, centroids, rotation):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return assigned


def summed_places(partial: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Partial sums added up in Spark; as many numbers reach the driver as ``shape`` has."""
    rows = partial.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    return np.array([row["total"] for row in rows] or [0] * shape[0] * shape[1]).reshape(shape)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, seed: int = 2,
                    leading: int = LEADING) -> Clusters:
    """Divide the rows of ``vectors(vec_id, embedding)`` among ``k`` clusters.

    Rows count if their embedding has exactly ``width`` components, none null,
    infinite or not a number; each component ``x`` becomes ``floor(256 * x)``.
    The ``k`` rows whose ids have the smallest hashes are the first centroids
    (all rows, if there are fewer).  Each of ``rounds`` rounds moves every
    centroid to the rounded-down mean of the vectors nearest to it; a centroid
    without vectors stays, and of equally near ones the first counts.  Repeated
    rows count as often as they occur.  Without usable rows both results are
    empty.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors = (vectors.where(F.size("embedding") == width)
               .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")))
    products = summed_places(vectors.mapInArrow(moments(width), "place long, total double"), (width + 1, width + 1))
    if not products[-1, -1]:
        return Clusters(spark.createDataFrame([], "vec_id long, cluster int, distance long"),
                        spark.createDataFrame([], "cluster int, components array<long>"))
    rotation = Rotation.of(products, min(leading, width))
    points = materialise(spark, vectors.mapInArrow(rotated(rotation, width), POINTS), "points")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.select("components", order.alias("order")).orderBy("order", "components").limit(k).collect()
    centroids = np.array([row["components"] for row in first], np.int64)
    for _ in range(rounds):
        sums = summed_places(points.mapInArrow(cluster_sums(centroids, rotation), "place long, total long"),
                             (len(centroids), width + 1))
        filled = sums[:, -1] > 0
        centroids[filled] = sums[filled, :-1] // sums[filled, -1:]
    return Clusters(
        materialise(spark, points.mapInArrow(assignments(centroids, rotation), "vec_id long, cluster int, distance long"), "clusters"),
        spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(centroids)], "cluster int, components array<long>"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all embeddings; each row also tells how tight its cluster and all clusters are."""
    found = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    inertia = found.assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.assigned.agg(F.sum("distance")).first()[0]
    digest = F.sha2(F.array_join(F.col("components").cast("array<string>"), ","), 256)
    clusters = inertia.join(found.centroids.select("cluster", digest.alias("centroid_sha256")), "cluster")
    # One row per cluster.
    return found.assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
