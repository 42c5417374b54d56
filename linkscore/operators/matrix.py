"""Transition matrix and the steps of one ranking round as operators.

These are the standalone, lazily evaluated forms.  The iterative ranking in
:mod:`linkscore.plans.ranking` fuses the same steps around a cached,
salted matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscore.functions.weights import degree_weights
from linkscore.operators.degrees import out_degree
from linkscore.operators.skew import salted_join


def transition_matrix(edges: DataFrame, precision: str = "float32") -> DataFrame:
    """``(seq, src, dst, weight)`` with ``weight = 1 / out_degree(src)``.

    The weight rule is evaluated once per distinct degree and broadcast
    (at most ``sqrt(2 * edges)`` rows); the join back to the edges on ``src``
    splits hot sources (:func:`linkscore.operators.skew.salted_join`).
    """
    degrees = out_degree(edges)
    table = degree_weights(degrees, "out_degree", precision)
    weights = degrees.join(F.broadcast(table), "out_degree").select("src", "weight")
    return salted_join(edges.sparkSession, edges, weights, "src").select("seq", "src", "dst", "weight")


def sparse_matvec(matrix: DataFrame, ranks: DataFrame) -> DataFrame:
    """``x(v) = sum of r(u) * w(u)`` over edges ``u -> v``: ``(id, rank)``.

    One row per vertex with an in-edge; a source without a rank counts 0.
    The vector joins on ``src`` alone, so k parallel copies add k terms.
    """
    r = ranks.select(F.col("id").alias("src"), F.col("rank").alias("r"))
    return (
        salted_join(matrix.sparkSession, matrix, r, "src", "left")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum(F.coalesce(F.col("r"), F.lit(0.0)) * F.col("weight")).alias("rank"))
    )


def damping_teleport(x: DataFrame, n: int, beta: float = 0.8) -> DataFrame:
    """``beta * x + (1 - beta) / n`` on the rows present."""
    return x.select("id", (F.lit(float(beta)) * F.col("rank") + F.lit((1 - beta) / n)).alias("rank"))


__all__ = ["transition_matrix", "sparse_matvec", "damping_teleport"]
