"""Splitting hot keys.

Edge tables are skewed: one source vertex may hold a large share of all edge
rows, and a few destinations receive most links.  Any step that puts all rows
of one key into one task (a join on ``src``, a grouped list per ``src``)
would make that task as large as the hub.

A key is *hot* when it holds more than ``threshold`` rows, where
``threshold = max(rows / (2 * partitions), MIN_HOT_ROWS)``.  At most
``rows / threshold <= 2 * partitions`` keys can be hot, so the table of hot
keys has a proven size bound and may be collected and broadcast.  Each hot
key ``k`` with ``m`` rows is split into ``ceil(m / threshold)`` salt buckets;
its rows pick a bucket by a hash of a row key, and the matching rows of the
small side of a join are replicated once per bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_HOT_ROWS = 10_000
SALT = "salt"
FANOUT = "fanout"


@dataclass(frozen=True)
class HotKeys:
    """Hot keys of one column (within optional group columns)."""

    table: DataFrame  # group columns..., key, fanout
    keys: tuple[str, ...]
    threshold: int
    count: int

    @property
    def empty(self) -> bool:
        return self.count == 0


def hot_threshold(rows: int, partitions: int, min_rows: int = MIN_HOT_ROWS) -> int:
    return max(math.ceil(rows / max(2 * partitions, 1)), min_rows, 1)


def find_hot_keys(spark: SparkSession, df: DataFrame, keys: list[str], rows: int,
                  partitions: int, min_rows: int = MIN_HOT_ROWS) -> HotKeys:
    """Count rows per key with map-side partial aggregation and keep the hot ones.

    The result holds at most ``rows / threshold`` keys, so it is collected to
    the driver and rebuilt as a small local table that joins can broadcast.
    """
    return hot_keys_from_counts(spark, df.groupBy(*keys).count(), keys, rows, partitions, min_rows)


def hot_keys_from_counts(spark: SparkSession, counts: DataFrame, keys: list[str], rows: int,
                         partitions: int, min_rows: int = MIN_HOT_ROWS) -> HotKeys:
    """Like :func:`find_hot_keys`, from a table of ``(keys..., count)``."""
    threshold = hot_threshold(rows, partitions, min_rows)
    hot_rows = counts.where(F.col("count") > F.lit(threshold)).collect()
    schema = T.StructType(
        [T.StructField(k, counts.schema[k].dataType, True) for k in keys]
        + [T.StructField(FANOUT, T.IntegerType(), False)]
    )
    data = [
        tuple(r[k] for k in keys) + (int(math.ceil(r["count"] / threshold)),)
        for r in hot_rows
    ]
    table = spark.createDataFrame(data, schema)
    return HotKeys(table=table, keys=tuple(keys), threshold=threshold, count=len(data))


def _hash_salt(row_key: list[Column], fanout: Column) -> Column:
    return F.pmod(F.xxhash64(*row_key), fanout.cast("long")).cast("int")


def salt_rows(df: DataFrame, hot: HotKeys, row_key: list[str],
              key_map: dict[str, str] | None = None) -> DataFrame:
    """Add a ``salt`` column: a hash bucket for rows of hot keys, else 0.

    ``key_map`` renames hot-key columns to the columns of ``df``.  The salt
    depends only on ``row_key``, so identical rows always get the same salt.
    """
    if hot.empty:
        return df.withColumn(SALT, F.lit(0))
    key_map = key_map or {}
    renamed = hot.table.select(
        *[F.col(k).alias(key_map.get(k, k)) for k in hot.keys], F.col(FANOUT)
    )
    joined = df.join(F.broadcast(renamed), [key_map.get(k, k) for k in hot.keys], "left")
    salt = F.when(
        F.col(FANOUT).isNull(), F.lit(0)
    ).otherwise(_hash_salt([F.col(c) for c in row_key], F.col(FANOUT)))
    return joined.withColumn(SALT, salt).drop(FANOUT)


def replicate_rows(df: DataFrame, hot: HotKeys, key_map: dict[str, str] | None = None) -> DataFrame:
    """Repeat each row of a hot key once per salt bucket; other rows get salt 0."""
    if hot.empty:
        return df.withColumn(SALT, F.lit(0))
    key_map = key_map or {}
    renamed = hot.table.select(
        *[F.col(k).alias(key_map.get(k, k)) for k in hot.keys], F.col(FANOUT)
    )
    joined = df.join(F.broadcast(renamed), [key_map.get(k, k) for k in hot.keys], "left")
    salts = F.when(F.col(FANOUT).isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.col(FANOUT) - 1)
    )
    return joined.withColumn(SALT, F.explode(salts)).drop(FANOUT)


def salted_join(spark: SparkSession, big: DataFrame, small: DataFrame, key: str,
                how: str = "inner", small_key: str | None = None,
                min_rows: int = MIN_HOT_ROWS, partitions: int | None = None) -> DataFrame:
    """Equi-join ``big`` to ``small`` on one key, splitting hot keys of ``big``.

    ``small`` must hold at most one row per key (a vertex table).  Rows of a
    hot key of ``big`` are spread over salt buckets by a hash of the whole
    row, and the key's row of ``small`` is repeated once per bucket, so every
    big row still meets exactly its one partner: the result is the plain join
    whatever bucket a row lands in.  ``how`` is ``"inner"`` or ``"left"``.
    """
    from linkscore.session import default_partitions

    small_key = small_key or key
    if small_key != key:
        small = small.withColumnRenamed(small_key, key)
    counts = big.groupBy(key).count().persist()
    try:
        rows = int(counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0])
        hot = hot_keys_from_counts(spark, counts, [key], rows,
                                   partitions or default_partitions(spark), min_rows)
    finally:
        counts.unpersist()
    if hot.empty:
        return big.join(small, key, how)
    salted = salt_rows(big, hot, row_key=list(big.columns))
    spread = replicate_rows(small, hot)
    return salted.join(spread, [key, SALT], how).drop(SALT)


__all__ = [
    "salted_join",
    "MIN_HOT_ROWS",
    "SALT",
    "FANOUT",
    "HotKeys",
    "hot_threshold",
    "find_hot_keys",
    "hot_keys_from_counts",
    "salt_rows",
    "replicate_rows",
]
