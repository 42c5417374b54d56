"""Edge-list text: reading files with exact line positions, validating and
parsing lines.

Reading
-------
``spark.read.text`` returns lines without their position.  The position of
a line inside its file is rebuilt from the file split it was read from: the
rows of one split arrive contiguously in file order, so
``monotonically_increasing_id`` minus the split's smallest value is the
line's index within the split, and the line counts of the file's earlier
splits (a small table, one row per split) give the offset.  No file is ever
read by a single task just to number its lines, however large it is.

Lines are separated by ``\\n`` only, so carriage returns and other control
characters inside a line come back unchanged.

Validation
----------
The strict reader refuses a file that holds any malformed line and names
those lines (:class:`MalformedInputError`).  The batch ingest instead
quarantines malformed lines and keeps going.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscore.functions.lines import is_comment, is_edge_line, line_kind, parse_dst, parse_src
from linkscore.session import scratch_path


class MalformedInputError(ValueError):
    """Edge-list input holds lines that are neither comments nor edges.

    ``path`` is a Parquet table ``(file, line_no, value)`` of all of them,
    ``count`` their number and ``lines`` the first few.
    """

    def __init__(self, path: str, count: int, lines: list[tuple]):
        self.path, self.count, self.lines = path, count, lines
        shown = "; ".join(f"{f}:{n}: {v!r}" for f, n, v in lines)
        super().__init__(f"{count} malformed edge-list line(s), all listed in {path}; the first: {shown}")


def read_edge_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read edge-list text files into ``(file, line_no, value)``.

    ``file`` is the full path of the file, ``line_no`` the 1-based line
    number in it.  Partition columns of a partitioned folder layout are kept.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    extra = [c for c in raw.columns if c != "value"]
    rows = raw.select(
        "value",
        *extra,
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = rows.groupBy("file", "_block").agg(
        F.count("*").alias("_lines"), F.min("_row").alias("_first")
    )
    w = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file", "_block", "_first",
        F.coalesce(F.sum("_lines").over(w), F.lit(0)).alias("_before"),
    )
    return rows.join(splits, ["file", "_block"]).select(
        "file",
        (F.col("_before") + (F.col("_row") - F.col("_first")) + 1).cast("long").alias("line_no"),
        "value",
        *extra,
    )


def drop_comments(lines: DataFrame) -> DataFrame:
    """Lines whose first character is not ``#``."""
    return lines.where(~is_comment("value"))


def parse_edges(lines: DataFrame) -> DataFrame:
    """Non-comment lines with ``src`` and ``dst`` from their first two tokens,
    null where a token is not a 64-bit integer."""
    keep = [c for c in lines.columns if c != "value"]
    return drop_comments(lines).select(*keep, parse_src("value").alias("src"),
                                       parse_dst("value").alias("dst"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind``: ``'comment'``, ``'edge'`` or ``'malformed'``."""
    return lines.withColumn("kind", line_kind("value"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Non-comment lines that are not edges."""
    return lines.where(~is_comment("value") & ~is_edge_line("value"))


def edge_lines(lines: DataFrame) -> DataFrame:
    """Valid edge lines with their ``src`` and ``dst``; other columns kept."""
    keep = [c for c in lines.columns if c != "value"]
    return lines.where(~is_comment("value") & is_edge_line("value")).select(
        *keep, parse_src("value").alias("src"), parse_dst("value").alias("dst")
    )


def line_shape_report(lines: DataFrame) -> DataFrame:
    """Per file: ``lines, comments, edges, malformed, max_chars, accepted``."""
    kinds = classify_lines(lines)
    return kinds.groupBy("file").agg(
        F.count("*").alias("lines"),
        F.sum((F.col("kind") == "comment").cast("long")).alias("comments"),
        F.sum((F.col("kind") == "edge").cast("long")).alias("edges"),
        F.sum((F.col("kind") == "malformed").cast("long")).alias("malformed"),
        F.max(F.char_length("value")).cast("long").alias("max_chars"),
    ).withColumn("accepted", F.col("malformed") == 0)


def require_valid(lines: DataFrame, shown: int = 20) -> None:
    """Raise :class:`MalformedInputError` if any line is malformed.

    All malformed lines are written to a table in the session's checkpoint
    folder; the error names it, their exact count and the first ``shown``.
    """
    bad = malformed_lines(lines).select("file", "line_no", "value")
    path = scratch_path(lines.sparkSession, "malformed")
    bad.write.parquet(path)
    found = lines.sparkSession.read.schema(bad.schema).parquet(path)
    count = found.count()
    if count:
        first = found.orderBy("file", "line_no").limit(shown).collect()
        raise MalformedInputError(path, count, [tuple(r) for r in first])


def ingest_edge_text(lines: DataFrame, edges_path: str, quarantine_path: str, counts_path: str,
                     mode: str = "errorifexists") -> dict[str, int]:
    """Parse edge-list lines into a typed edge table and quarantine the rest.

    Writes valid edges (all columns but ``value``, plus ``src`` and ``dst``)
    to ``edges_path`` and malformed lines (with ``value``) to
    ``quarantine_path``.  Stores the counts of edges, comments and malformed
    lines as ``(kind, count)`` in ``counts_path`` and returns them.
    """
    kinds = classify_lines(lines)
    keep = [c for c in lines.columns if c != "value"]
    edges = kinds.where(F.col("kind") == "edge").select(
        *keep, parse_src("value").alias("src"), parse_dst("value").alias("dst")
    )
    edges.write.mode(mode).parquet(edges_path)
    kinds.where(F.col("kind") == "malformed").drop("kind").write.mode(mode).parquet(quarantine_path)
    kinds.groupBy("kind").count().write.mode(mode).parquet(counts_path)
    stored = lines.sparkSession.read.schema("kind string, count long").parquet(counts_path)
    counts = {r["kind"]: r["count"] for r in stored.collect()}
    return {k: int(counts.get(k, 0)) for k in ("edge", "comment", "malformed")}


__all__ = [
    "MalformedInputError",
    "read_edge_text",
    "drop_comments",
    "parse_edges",
    "classify_lines",
    "malformed_lines",
    "edge_lines",
    "line_shape_report",
    "require_valid",
    "ingest_edge_text",
]
