"""Connected components of an undirected link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscore.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """Map every id in ``links(a, b)`` to the smallest id it is connected with.

    Each round takes the smallest label among an id's neighbours and then the
    label of that label, so chains shorten by half or more per round.  Labels
    are written to the session's checkpoint folder after each round, which
    also cuts the lineage.  Returns ``(id, component)``; ids that no link
    names have no row.
    """
    spark = links.sparkSession
    # Both directions from one pass, so the links are computed once.
    both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
    path = scratch_path(spark, "links")
    both.distinct().write.parquet(path)
    edges = spark.read.parquet(path)
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select(
        "id", F.least("id", "low").alias("component"))
    while True:
        named = labels.select(F.col("id").alias("b"), F.col("component").alias("theirs"))
        nearest = (edges.join(named, "b").groupBy(F.col("a").alias("id")).agg(F.min("theirs").alias("theirs")))
        lowered = (labels.join(nearest, "id")
                   .select("id", F.col("component").alias("before"), F.least("component", "theirs").alias("low")))
        jump = labels.select(F.col("id").alias("low"), F.col("component").alias("lower"))
        after = lowered.join(jump, "low").select("id", "before", F.least("low", "lower").alias("component"))
        path = scratch_path(spark, "components")
        after.write.parquet(path)
        after = spark.read.parquet(path)
        if after.where(F.col("before") != F.col("component")).isEmpty():
            return after.select("id", "component")
        labels = after.select("id", "component")
