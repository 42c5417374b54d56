"""Adjacency lists and the scatter/gather form of a ranking round.

A list per vertex necessarily lives in one row, so a hub's list is as long
as its degree.  To keep the work before that final row bounded, copies of a
parallel edge are first counted per ``(vertex, neighbour)`` pair with
map-side partial aggregation, the pairs are collected with partial
``collect_list`` aggregation, and the copies are expanded again only in
the final, sorted list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscore.operators.skew import salted_join


def _expand_sorted(pairs: str) -> F.Column:
    """Sorted list of structs with a ``copies`` field to a flat list."""
    return F.flatten(
        F.transform(
            F.array_sort(F.col(pairs)),
            lambda x: F.array_repeat(x["item"], x["copies"].cast("int")),
        )
    )


def out_adjacency(edges: DataFrame) -> DataFrame:
    """``(id, targets)``: each source's destinations sorted, one per edge."""
    pairs = edges.groupBy("src", "dst").agg(F.count("*").alias("copies"))
    lists = pairs.groupBy(F.col("src").alias("id")).agg(
        F.collect_list(F.struct(F.col("dst").alias("item"), F.col("copies"))).alias("pairs")
    )
    return lists.select("id", _expand_sorted("pairs").alias("targets"))


def in_adjacency(matrix: DataFrame, parts: int = 1) -> DataFrame:
    """``(dst, n_entries, entries)``: each destination's ``(src, weight)``
    entries sorted by source, one per edge.

    With ``parts`` above 1 a destination's sources are spread over up to that
    many rows, so a popular one never fills a single row.
    """
    pairs = matrix.groupBy("dst", "src", "weight").agg(F.count("*").alias("copies"))
    part = F.pmod(F.xxhash64("src"), F.lit(parts)).alias("part")
    lists = pairs.groupBy("dst", *([part] if parts > 1 else [])).agg(
        F.sum("copies").cast("long").alias("n_entries"),
        F.collect_list(
            F.struct(
                F.struct(F.col("src"), F.col("weight")).alias("item"),
                F.col("copies"),
            )
        ).alias("pairs"),
    )
    return lists.select("dst", "n_entries", _expand_sorted("pairs").alias("entries"))


def matrix_row_expand(rows: DataFrame) -> DataFrame:
    """Unnest ``(dst, entries)`` rows back into ``(src, dst, weight)`` cells."""
    return rows.select("dst", F.inline("entries")).select("src", "dst", "weight")


def rank_scatter(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(seq, src, dst, rank)``: a source's undivided rank on each out-edge.

    Edges whose source has no rank give no row.
    """
    r = ranks.select(F.col("id").alias("src"), "rank")
    return salted_join(edges.sparkSession, edges, r, "src", "inner").select("seq", "src", "dst", "rank")


def rank_attach_links(ranks: DataFrame, vertex_ids: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, rank, targets)`` for ranked vertices; dead ends get ``[]``.

    Ranked ids that are not vertices give no row.
    """
    ranked = ranks.join(vertex_ids, "id", "left_semi")
    return ranked.join(links, "id", "left").select(
        "id",
        "rank",
        F.coalesce(F.col("targets"), F.array().cast("array<bigint>")).alias("targets"),
    )


__all__ = [
    "out_adjacency",
    "in_adjacency",
    "matrix_row_expand",
    "rank_scatter",
    "rank_attach_links",
]
