"""Link graphs derived from business tables.

* ``basket``: within an order, each line item links its part to the part of
  the next line (lines ordered by line number, part key and quantity,
  nulls first).  Central parts are those that many orders pass through.
* ``handoff``: within an event type (compared exactly), each event links its
  user to the user of the next event (ordered by time, event id and user
  id).  Central users are those to whom activity passes most.

The "next row of the group" step uses
:func:`linkscore.operators.numbering.next_in_group`, so a huge group (an
event type holds a large share of all events) never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscore.operators.numbering import next_in_group


def basket_edges(spark: SparkSession, lineitem: DataFrame) -> DataFrame:
    """``(seq, src, dst)`` of the next-part-in-order graph."""
    lines = lineitem.select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity")
    linked = next_in_group(
        spark, lines, ["l_orderkey"], ["l_linenumber", "l_partkey", "l_quantity"],
        "l_partkey", out="next_part",
    )
    edges = linked.where(F.col("l_partkey").isNotNull() & F.col("next_part").isNotNull())
    return edges.select(
        F.xxhash64("l_orderkey", "l_linenumber", "l_partkey", "l_quantity").alias("seq"),
        F.col("l_partkey").cast("long").alias("src"),
        F.col("next_part").cast("long").alias("dst"),
    )


def handoff_edges(spark: SparkSession, events: DataFrame) -> DataFrame:
    """``(seq, src, dst)`` of the next-user-with-the-same-event-type graph."""
    kept = events.where(
        F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("event_type").isNotNull()
    ).select("event_id", "ts", "user_id", "event_type")
    linked = next_in_group(
        spark, kept, ["event_type"], ["ts", "event_id", "user_id"], "user_id", out="next_user"
    )
    edges = linked.where(F.col("next_user").isNotNull())
    return edges.select(
        F.xxhash64("event_type", "ts", "event_id", "user_id").alias("seq"),
        F.col("user_id").cast("long").alias("src"),
        F.col("next_user").cast("long").alias("dst"),
    )


__all__ = ["basket_edges", "handoff_edges"]
