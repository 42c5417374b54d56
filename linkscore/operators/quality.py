"""Quality checks of delivered edge rows.

Deliveries may repeat (same ``seq``, identical rows), miss an endpoint or
the observation time, and arrive late: a row whose ``seen_at`` is earlier
than that of some delivery with a smaller ``seq``.  Lateness needs the
running maximum of ``seen_at`` in ``seq`` order, computed with
:func:`linkscore.operators.numbering.prior_max` instead of a single-task
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscore.operators.numbering import prior_max


def _micros(ts: F.Column) -> F.Column:
    return F.unix_micros(ts)


def late_deliveries(spark: SparkSession, deliveries: DataFrame) -> DataFrame:
    """Deliveries with ``seen_at`` before the latest earlier ``seen_at``:
    ``(seq, src, dst, seen_at, lag_us)``.

    ``deliveries`` holds one row per ``seq``.
    """
    # Microseconds, because a Python datetime cannot tell a repeated hour's two passes apart.
    timed = deliveries.withColumn("seen_us", _micros(F.col("seen_at")))
    marked = prior_max(spark, timed, "seq", "seen_us", out="prior_seen")
    late = marked.where(F.col("seen_us") < F.col("prior_seen"))
    return late.select(
        "seq", "src", "dst", "seen_at",
        (F.col("prior_seen") - F.col("seen_us")).alias("lag_us"),
    )


def edge_quality_report(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """One-row summary of all delivered rows.

    ``rows`` is the raw delivery table, repeats included.
    """
    deliveries = rows.dropDuplicates(["seq"])
    total_rows = rows.agg(F.count("*").alias("rows"))
    late = late_deliveries(spark, deliveries).agg(F.count("*").alias("late"))
    summary = deliveries.agg(
        F.count("*").alias("deliveries"),
        F.sum(F.col("src").isNull().cast("long")).alias("null_src"),
        F.sum(F.col("dst").isNull().cast("long")).alias("null_dst"),
        F.sum(F.col("seen_at").isNull().cast("long")).alias("null_seen_at"),
        F.sum((F.col("src").isNotNull() & F.col("dst").isNotNull()).cast("long")).alias("edges"),
        F.sum((F.col("src") == F.col("dst")).cast("long")).alias("self_loops"),
    )
    # Three one-row aggregates side by side: a join on a constant key.
    key = F.lit(1).alias("_k")
    joined = (
        total_rows.select(key, "*")
        .join(summary.select(key, "*"), "_k")
        .join(late.select(key, "*"), "_k")
    )
    return joined.select(
        F.col("rows").cast("long"),
        F.col("deliveries").cast("long"),
        (F.col("rows") - F.col("deliveries")).cast("long").alias("repeated_rows"),
        F.coalesce("null_src", F.lit(0)).cast("long").alias("null_src"),
        F.coalesce("null_dst", F.lit(0)).cast("long").alias("null_dst"),
        F.coalesce("null_seen_at", F.lit(0)).cast("long").alias("null_seen_at"),
        F.coalesce("edges", F.lit(0)).cast("long").alias("edges"),
        F.coalesce("self_loops", F.lit(0)).cast("long").alias("self_loops"),
        F.col("late").cast("long"),
    )


__all__ = ["late_deliveries", "edge_quality_report"]
