"""Rank text sink and reader, and storage of prepared graph tables.

The sink writes one ``id rank`` line per vertex, space separated, without a
header, as a normal Spark text folder.  An existing target is refused
unless ``mode="overwrite"`` is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkscore.functions.text import RANK_LINE, parse_rank_line_id, parse_rank_line_rank, rank_line
from linkscore.session import path_exists

SAVE_MODES = ("errorifexists", "overwrite")


class RankTextError(ValueError):
    """Rank text holds lines that are not ``id rank``."""


def write_rank_text(ranks: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``(id, rank)`` as ``id rank`` text lines under ``path``."""
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}")
    spark = ranks.sparkSession
    if mode == "errorifexists" and path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")
    ranks.select(rank_line("id", "rank").alias("value")).write.mode(mode).text(path)


def read_rank_text(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read ``id rank`` lines back into ``(id, rank)``.

    Plain and exponent notation both parse to the exact double written.
    With ``strict``, a blank line or a line without two fields raises
    :class:`RankTextError`.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    parsed = lines.select(
        "value",
        parse_rank_line_id("value").alias("id"),
        parse_rank_line_rank("value").alias("rank"),
    )
    if strict:
        bad = parsed.where(
            ~F.col("value").rlike(RANK_LINE) | F.col("id").isNull() | F.col("rank").isNull()
        ).limit(5).collect()
        if bad:
            raise RankTextError(f"not 'id rank' lines: {[r['value'] for r in bad]}")
    return parsed.select("id", "rank")


MATRIX_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("weight", T.DoubleType()),
])
SLOT_MAP_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("slot", T.LongType()),
])


def store_graph_tables(matrix: DataFrame, slot_map: DataFrame, path: str,
                       mode: str = "errorifexists") -> None:
    """Save the transition matrix and slot map as Parquet under ``path``."""
    matrix.select("seq", "src", "dst", "weight").write.mode(mode).parquet(f"{path}/matrix")
    slot_map.select("id", "slot").write.mode(mode).parquet(f"{path}/slot_map")


def load_graph_tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Reload ``(matrix, slot_map)`` stored by :func:`store_graph_tables`."""
    matrix = spark.read.schema(MATRIX_SCHEMA).parquet(f"{path}/matrix")
    slot_map = spark.read.schema(SLOT_MAP_SCHEMA).parquet(f"{path}/slot_map")
    return matrix, slot_map


__all__ = [
    "SAVE_MODES",
    "RankTextError",
    "write_rank_text",
    "read_rank_text",
    "store_graph_tables",
    "load_graph_tables",
]
