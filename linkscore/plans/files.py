"""Jobs over edge-list text where every file is its own graph.

Ids are local to their file, so the file name is part of every key.  All
files are processed together: degrees, matrix and ranks are computed once
for all files with the file as a grouping column, never one Spark job per
file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscore.operators.degrees import vertex_degrees
from linkscore.operators.skew import salted_join
from linkscore.plans.jobs import rank_groups
from linkscore.plans.ranking import RankOptions, link_rank
from linkscore.session import path_exists
from linkscore.sources.edge_text import (
    edge_lines,
    line_shape_report,
    malformed_lines,
    read_edge_text,
    require_valid,
)
from linkscore.sources.rank_text import write_rank_text


def file_graph_summary(edges: DataFrame) -> DataFrame:
    """Per file with at least one edge: ``n_vertices, n_edges, n_dead_ends,
    n_no_in_link, n_moved, n_self_loops``.  ``edges`` is ``(file, src, dst)``."""
    degs = vertex_degrees(edges, ("file",))
    per_file = degs.groupBy("file").agg(
        F.count("*").alias("n_vertices"),
        F.sum((F.col("out_degree") == 0).cast("long")).alias("n_dead_ends"),
        F.sum((F.col("in_degree") == 0).cast("long")).alias("n_no_in_link"),
    )
    # One file may hold most vertices, so its rows are spread over several tasks.
    sized = salted_join(edges.sparkSession, degs, per_file.select("file", "n_vertices"), "file")
    moved = sized.groupBy("file").agg(
        F.sum(((F.col("id") < 0) | (F.col("id") >= F.col("n_vertices"))).cast("long")).alias("n_moved")
    )
    counts = edges.groupBy("file").agg(
        F.count("*").alias("n_edges"),
        F.sum((F.col("src") == F.col("dst")).cast("long")).alias("n_self_loops"),
    )
    return per_file.join(counts, "file").join(moved, "file").select(
        "file",
        F.col("n_vertices").cast("long"), F.col("n_edges").cast("long"),
        F.col("n_dead_ends").cast("long"), F.col("n_no_in_link").cast("long"),
        F.col("n_moved").cast("long"), F.col("n_self_loops").cast("long"),
    )


def rank_each_file(spark: SparkSession, lines: DataFrame, out_dir: str,
                   options: RankOptions = RankOptions(), mode: str = "errorifexists") -> DataFrame:
    """Rank every file of ``lines`` (``line_id, file, line_no, value``).

    Files holding a malformed line are rejected: they are listed in
    ``out_dir/rejected`` and their bad lines go to ``out_dir/quarantine``.
    Every other file's edges are ranked within the file; the ranks are
    written to ``out_dir/ranks`` partitioned by file and returned as
    ``(file, id, rank)``.
    """
    shape = line_shape_report(lines)
    rejected = shape.where(~F.col("accepted")).select("file", "malformed")
    rejected.write.mode(mode).parquet(f"{out_dir}/rejected")
    malformed_lines(lines).select("line_id", "file", "line_no", "value").write.mode(mode).parquet(
        f"{out_dir}/quarantine"
    )
    bad_files = spark.read.parquet(f"{out_dir}/rejected").select("file")
    edges = edge_lines(lines).join(bad_files, "file", "left_anti").select(
        "file", "line_id", "src", "dst"
    )
    ranks = rank_groups(spark, edges, ("file",), options, row_key="line_id")
    # Ranges of (file, id) give each task few files and split the large ones.
    ranks.repartitionByRange("file", "id").write.mode(mode).partitionBy("file").parquet(f"{out_dir}/ranks")
    # A given schema keeps file names like 0017 as text, and reads no files as no rows.
    return spark.read.schema("id long, rank double, file string").parquet(f"{out_dir}/ranks").select("file", "id", "rank")


def rank_file(spark: SparkSession, in_path: str, out_path: str,
              options: RankOptions = RankOptions(), mode: str = "errorifexists") -> DataFrame:
    """Whole job: one edge-list text file in, ``id rank`` text out.

    Refuses the run, naming every malformed line, before any ranking; refuses
    an existing output path unless ``mode="overwrite"``.  Each valid line is
    one edge; ids keep their original values.  Returns the ranks written.
    """
    if mode == "errorifexists" and path_exists(spark, out_path):
        raise FileExistsError(f"output path already exists: {out_path}")
    lines = read_edge_text(spark, in_path)
    require_valid(lines)
    edges = edge_lines(lines).select(
        F.xxhash64("file", "line_no").alias("seq"), "src", "dst"
    )
    ranks = link_rank(spark, edges, options, dedupe=False)
    write_rank_text(ranks, out_path, mode)
    return ranks


__all__ = ["file_graph_summary", "rank_each_file", "rank_file"]
