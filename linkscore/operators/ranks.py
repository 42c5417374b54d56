"""Rank-vector operators: start vector, mass, completion and redistribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscore.operators.matrix import damping_teleport, sparse_matvec


def rank_init(vertex_ids: DataFrame, n: int) -> DataFrame:
    """The uniform start vector ``(id, 1/n)``."""
    return vertex_ids.select("id", F.lit(1.0 / n if n else 0.0).alias("rank"))


def rank_mass(ranks: DataFrame) -> DataFrame:
    """One row ``(mass)``: the sum of ranks, 0.0 for an empty vector."""
    return ranks.agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("mass"))


def mass_value(ranks: DataFrame) -> float:
    """The sum of ranks as a driver-side scalar."""
    return float(rank_mass(ranks).first()["mass"])


def rank_fill_missing(ranks: DataFrame, vertex_ids: DataFrame) -> DataFrame:
    """Every vertex with its rank, 0.0 where the vector has none.

    Ranked ids that are not vertices drop out.
    """
    return vertex_ids.join(ranks, "id", "left").select(
        "id", F.coalesce(F.col("rank"), F.lit(0.0)).alias("rank")
    )


def leak_redistribute(ranks: DataFrame, n: int, mass: float | None = None) -> DataFrame:
    """Add ``(1 - S) / n`` to every rank so the vector sums to 1.

    ``ranks`` must hold every vertex.  ``S`` is the vector's mass, computed
    here unless given; the correction is additive, never a division by S.
    """
    s = mass_value(ranks) if mass is None else mass
    return ranks.select("id", (F.col("rank") + F.lit((1.0 - s) / n)).alias("rank"))


def link_rank_step(matrix: DataFrame, ranks: DataFrame, vertex_ids: DataFrame, n: int,
                   beta: float = 0.8, teleport: str = "linked") -> DataFrame:
    """One round from a vector: multiply, damp and teleport, fill, redistribute.

    With ``teleport="linked"`` only vertices with an in-edge receive
    ``(1 - beta) / n`` before redistribution; with ``"uniform"`` all do.
    """
    x = sparse_matvec(matrix, ranks)
    if teleport == "linked":
        y = rank_fill_missing(damping_teleport(x, n, beta), vertex_ids)
    elif teleport == "uniform":
        y = damping_teleport(rank_fill_missing(x, vertex_ids), n, beta)
    else:
        raise ValueError("teleport must be 'linked' or 'uniform'")
    return leak_redistribute(y, n)


__all__ = [
    "rank_init",
    "rank_mass",
    "mass_value",
    "rank_fill_missing",
    "leak_redistribute",
    "link_rank_step",
]
