"""Readers for the tables a ranking job receives.

* ``link_edges(seq, src, dst, seen_at)``: delivered edge rows.  Rows sharing
  a ``seq`` are repeated deliveries of one edge and are identical.
* ``link_lines(line_id, file, line_no, value)``: edge-list text, one row per
  line.
* ``rank_saves(id, rank, round)``: rank vectors saved by a stopped run;
  rows equal in ``(id, round)`` are copies.
* ``run_rounds(round, status, logged_at)``: the run's round log.

Every reader names the columns it needs, so the Parquet scan reads only
those and receives the null filters as pushed-down predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def delivered_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivered rows, one per distinct ``seq``; null endpoints kept."""
    rows = read_table(spark, tables_dir, "link_edges").select("seq", "src", "dst", "seen_at")
    return rows.dropDuplicates(["seq"])


def edge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with both endpoints, repeated deliveries not yet removed.

    Graph preparation removes the repeats itself, inside the partitioning it
    needs anyway, so that no separate shuffle is spent on them.
    """
    rows = read_table(spark, tables_dir, "link_edges")
    return rows.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("seq", "src", "dst")


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge multiset: both endpoints present, one row per distinct seq."""
    return edge_rows(spark, tables_dir).dropDuplicates(["seq"])


def rank_vector(spark: SparkSession, tables_dir: str, round_no: int) -> DataFrame:
    """Saved ranks of one round as ``(id, rank)``, copies counted once."""
    saves = read_table(spark, tables_dir, "rank_saves")
    return (
        saves.where(F.col("round") == F.lit(round_no))
        .select("id", "rank")
        .dropDuplicates(["id"])
    )


def rank_saves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All saved ranks, copies counted once: ``(round, id, rank)``."""
    saves = read_table(spark, tables_dir, "rank_saves")
    return saves.select("round", "id", "rank").dropDuplicates(["round", "id"])


def run_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_rounds").select("round", "status", "logged_at")


def link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_lines").select("line_id", "file", "line_no", "value")


__all__ = [
    "table_path",
    "read_table",
    "delivered_edges",
    "edge_rows",
    "edges",
    "rank_vector",
    "rank_saves",
    "run_rounds",
    "link_lines",
]
