"""Clusters against a plain k-means over integers, on random vectors."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkscore.llm.vector_clusters import Rotation, cluster_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>"


def plain(rows, k, rounds):
    usable = [(i, v) for i, v in rows if v is not None and len(v) == 8 and all(x is not None and np.isfinite(x) for x in v)]
    ids = [i for i, _ in usable]
    points = np.floor(256 * np.array([np.float32(v) for _, v in usable], np.float64)).astype(int)
    order = sorted(range(len(ids)), key=lambda j: (hashlib.sha256(f"2:{ids[j]}".encode()).hexdigest(), points[j].tolist()))
    centroids = points[order[:k]]
    for last in range(rounds + 1):
        distances = ((points[:, None] - centroids)**2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        for c in set(cluster) if last < rounds else ():
            centroids[c] = points[cluster == c].sum(axis=0) // (cluster == c).sum()
    return Counter(zip(ids, cluster.tolist(), distances.min(axis=1).tolist())), centroids.tolist()


@pytest.mark.parametrize(("count", "k"), [(400, 12), (5, 12)])
def test_against_plain_version(spark, count, k):
    draw = np.random.default_rng(4)
    rows = [(i, (draw.normal(size=8) * 0.2 + (i % 5)).tolist()) for i in range(count)]
    rows += [(900, [1.0] * 7), (901, None), (902, [None] + [1.0] * 7), (903, [float("nan")] * 8), (904, [float("inf")] * 8), (905, [])]
    rows += [rows[0]] * 30 + [(906, [0.0] * 8), (907, [-0.001] * 8)]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumns({"cluster": F.lit("x"), "rest": F.lit(1)})
    found = cluster_vectors(vectors.repartition(3), k=k, rounds=3, width=8, leading=3)
    expected, centroids = plain(rows, k, 3)
    assert Counter(tuple(row) for row in found.assigned.collect()) == expected
    assert [row["components"] for row in found.centroids.orderBy("cluster").collect()] == centroids


def test_without_usable_vectors(spark):
    found = cluster_vectors(spark.createDataFrame([(1, [1.0])], SCHEMA))
    assert (found.assigned.count(), found.centroids.count()) == (0, 0)


def test_out_of_range(spark):
    with pytest.raises(Exception, match="components must lie within"):
        cluster_vectors(spark.createDataFrame([(1, [1e9] * 64)], SCHEMA))


def test_equally_near_centroids():
    points = np.array([[0, 0], [10, 0], [5, 3]])
    rotation = Rotation(np.zeros(2), np.eye(2)[:, :1])
    cluster, distance = nearest(points, *rotation(points), np.array([[10, 0], [0, 0], [10, 0]]), rotation)
    assert (cluster.tolist(), distance.tolist()) == ([1, 0, 0], [0, 0, 34])
