"""Degree tables and simple structural reports over an edge table.

``edges`` always means a table ``(seq, src, dst)`` with both endpoints
present and one row per edge; parallel edges (same ``src`` and ``dst``,
different ``seq``) and self-loops are ordinary edges.  Every aggregation
here is keyed by a vertex and runs with map-side partial aggregation, so a
hub that owns a large share of the edges is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def out_degree(edges: DataFrame) -> DataFrame:
    """``(src, out_degree)`` for every vertex with an out-edge."""
    return edges.groupBy("src").agg(F.count("*").alias("out_degree"))


def in_degree(edges: DataFrame) -> DataFrame:
    """``(dst, in_degree)`` for every vertex with an in-edge."""
    return edges.groupBy("dst").agg(F.count("*").alias("in_degree"))


def vertex_degrees(edges: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    """``(groups..., id, out_degree, in_degree)`` for every vertex, zeros kept.

    Each edge contributes one row per endpoint and a single aggregation
    counts both degrees, instead of two aggregations and a join.
    """
    ends = F.explode(
        F.array(
            F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
            F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
        )
    ).alias("e")
    return (
        edges.select(*groups, ends)
        .groupBy(*groups, F.col("e.id").alias("id"))
        .agg(
            F.sum("e.o").cast("long").alias("out_degree"),
            F.sum("e.i").cast("long").alias("in_degree"),
        )
    )


def vertex_ids(edges: DataFrame) -> DataFrame:
    """Distinct endpoint ids ``(id)``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def dead_ends(edges: DataFrame) -> DataFrame:
    """Vertices with in-edges but no out-edge: ``(id, in_degree)``."""
    return (
        vertex_degrees(edges)
        .where(F.col("out_degree") == 0)
        .select("id", "in_degree")
    )


def no_in_link(edges: DataFrame) -> DataFrame:
    """Vertices with out-edges but no in-edge: ``(id, out_degree)``."""
    return (
        vertex_degrees(edges)
        .where(F.col("in_degree") == 0)
        .select("id", "out_degree")
    )


def self_loops(edges: DataFrame) -> DataFrame:
    """``(id, loops, out_degree)`` for vertices with at least one self-loop."""
    return (
        edges.groupBy(F.col("src").alias("id"))
        .agg(
            F.sum(F.when(F.col("src") == F.col("dst"), 1).otherwise(0)).cast("long").alias("loops"),
            F.count("*").alias("out_degree"),
        )
        .where(F.col("loops") > 0)
    )


def parallel_edges(edges: DataFrame) -> DataFrame:
    """Ordered pairs linked at least twice: ``(src, dst, copies, first_seq)``."""
    return (
        edges.groupBy("src", "dst")
        .agg(F.count("*").alias("copies"), F.min("seq").alias("first_seq"))
        .where(F.col("copies") >= 2)
    )


def hub_sources(edges: DataFrame, k: int = 20, total: int | None = None) -> DataFrame:
    """The ``k`` vertices with most out-edges, ties by id: ``(position, id,
    out_degree, share)``.  ``share`` divides by the total edge count.

    The top ``k`` is taken per partition and merged (``orderBy().limit()``),
    so only ``k`` rows per partition reach the final step.
    """
    total = edges.count() if total is None else total
    top = (
        out_degree(edges)
        .orderBy(F.col("out_degree").desc(), F.col("src").asc())
        .limit(k)
    )
    # A window over the k rows that remain: bounded by k, not by the data.
    w = Window.orderBy(F.col("out_degree").desc(), F.col("src").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        F.col("src").alias("id"),
        "out_degree",
        (F.col("out_degree").cast("double") / F.lit(float(total) if total else None)).alias("share"),
    )


def _degree_kinds(degrees: DataFrame) -> DataFrame:
    return degrees.select(
        "id",
        F.explode(
            F.array(
                F.struct(F.lit("out").alias("kind"), F.col("out_degree").alias("degree")),
                F.struct(F.lit("in").alias("kind"), F.col("in_degree").alias("degree")),
            )
        ).alias("d"),
    ).select("id", "d.kind", "d.degree")


def degree_histogram(edges: DataFrame) -> DataFrame:
    """``(kind, degree, vertices)``: how many vertices have each out- and
    in-degree, zero included."""
    return (
        _degree_kinds(vertex_degrees(edges))
        .groupBy("kind", "degree")
        .agg(F.count("*").alias("vertices"))
    )


def degree_quantiles(edges: DataFrame, quantiles: tuple[float, ...] = QUANTILES,
                     accuracy: int = 100_000) -> DataFrame:
    """Approximate degree quantiles per kind, plus the exact maximum as q=1.0.

    ``percentile_approx`` keeps a bounded summary per partition (rank error
    at most ``1/accuracy`` of the vertex count), so no task holds all
    degrees.
    """
    kinds = _degree_kinds(vertex_degrees(edges))
    qs = [float(q) for q in quantiles]
    summary = kinds.groupBy("kind").agg(
        F.percentile_approx("degree", qs, accuracy).alias("values"),
        F.max("degree").alias("max_degree"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("degree"))
    approx = summary.select("kind", F.inline(pairs))
    exact = summary.select("kind", F.lit(1.0).alias("q"), F.col("max_degree").alias("degree"))
    return approx.select("kind", "q", F.col("degree").cast("long").alias("degree")).unionByName(
        exact.select("kind", "q", F.col("degree").cast("long").alias("degree"))
    )


def vertex_count_estimate(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the distinct endpoint count, as a double."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ids.agg(F.approx_count_distinct("id", rsd).cast("double").alias("estimate"))


__all__ = [
    "QUANTILES",
    "out_degree",
    "in_degree",
    "vertex_degrees",
    "vertex_ids",
    "dead_ends",
    "no_in_link",
    "self_loops",
    "parallel_edges",
    "hub_sources",
    "degree_histogram",
    "degree_quantiles",
    "vertex_count_estimate",
]
