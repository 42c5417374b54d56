"""Bursts of linking: runs of a vertex's links with only short pauses between them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def link_bursts(edges: DataFrame, gap: timedelta = timedelta(hours=6)) -> DataFrame:
    """``(src, started_at, ended_at, links, targets)``: one row per burst of ``edges(seq, src, dst, seen_at)``.

    A link less than ``gap`` after the one before belongs to the same burst.
    ``targets`` counts the different vertices that the burst links to.  Edges
    without an end or a time do not count; each ``seq`` must occur once.

    Time is cut into slots as long as ``gap``, so all links of a vertex in one
    slot belong together.  Only one row per vertex and slot is put in order,
    however many links a hub adds.
    """
    slot = F.floor(F.unix_micros("seen_at") / (gap // timedelta(microseconds=1))).alias("slot")
    dated = edges.where("src is not null and dst is not null and seen_at is not null").select("src", "dst", "seen_at", slot)
    slots = dated.groupBy("src", "slot").agg(F.min("seen_at").alias("first"), F.max("seen_at").alias("last"), F.count("*").alias("links"))
    order = Window.partitionBy("src").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    opens = F.when(F.coalesce(pause >= gap // timedelta(microseconds=1), F.lit(True)), F.col("first"))
    slots = slots.withColumn("opens", opens).withColumn("started_at", F.last("opens", ignorenulls=True).over(order))
    linked = dated.select("src", "slot", "dst").distinct().join(slots.select("src", "slot", "started_at"), ["src", "slot"])
    targets = linked.select("src", "started_at", "dst").distinct().groupBy("src", "started_at").agg(F.count("*").alias("targets"))
    bursts = slots.groupBy("src", "started_at").agg(F.max("last").alias("ended_at"), F.sum("links").alias("links"))
    return bursts.join(targets, ["src", "started_at"])


__all__ = ["link_bursts"]
