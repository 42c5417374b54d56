"""Links packed into blocks, so that a round of sums moves only numbers.

Vertices are dealt to blocks by a hash of their id; within a block they stand
in ascending order.  A block keeps its links as arrays of places.  In a round it
adds up what its vertices send to each far vertex and ships one plain array of
sums to every other block.  Which sum belongs to which vertex was settled once,
when the links were packed, so ids never travel again.

The links of a block with far more than its share, such as that of a hub, are
split into pieces; each piece gets a copy of the block's values.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscore.session import scratch_path

# Fewer, larger blocks add up more before anything is shipped ...
LINKS_PER_BLOCK = 4_000_000
# ... but every core should have some, unless they get tiny.
BLOCKS_PER_CORE = 3
MIN_LINKS_PER_BLOCK = 100_000

# Many columns of values pass along links at once, as long as a block holds no more values than this.
VALUES_PER_BLOCK = 8_000_000

PIECE = "piece int, near binary, starts binary, ends binary, targets binary, factors binary"


def blocks_for_columns(spark: SparkSession, rows: int, columns: int) -> int:
    """The number of blocks for ``rows`` links that many ``columns`` of values pass along."""
    useful = min(spark.sparkContext.defaultParallelism, -(-rows * columns // MIN_LINKS_PER_BLOCK))
    return max(-(-rows // LINKS_PER_BLOCK), useful, 2)


def doubles(values: pa.Array) -> np.ndarray:
    """A list of doubles as an array, missing ones as NaN."""
    return values.to_numpy(zero_copy_only=False).astype("f8", copy=False)


def as_list(values: np.ndarray) -> pa.Array:
    """One list of doubles, NaN as missing."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, from_pandas=True))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of Arrow batches, one at a time, as Arrow values by column."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}


def pack_piece(count: int, links: pa.Table, block: pa.Table) -> pa.Table:
    """The links ``(far, to, near)`` of one piece, ordered by the block and id of their far end."""
    names = [field.split()[0] for field in PIECE.split(", ")]
    kinds = pa.schema([("piece", pa.int32())] + [(name, pa.binary()) for name in names[1:]])
    if not links.num_rows:
        return kinds.empty_table()
    ids, factors = block["ids"].chunk(0)[0].values.to_numpy(), doubles(block["factors"].chunk(0)[0].values)
    near, far, to = (links[name].to_numpy() for name in ("near", "far", "to"))
    order = np.lexsort((far, to))
    far, to = far[order], to[order]
    first = np.ones(len(far), bool)
    first[1:] = (far[1:] != far[:-1]) | (to[1:] != to[:-1])
    starts = np.flatnonzero(first)
    arrays = (np.searchsorted(ids, near[order]).astype("i4"), starts.astype("i4"),
              np.searchsorted(to[starts], np.arange(count + 1)).astype("i4"), far[starts], factors)
    return pa.table([pa.array([links["piece"][0].as_py()], pa.int32())] + [pa.array([a.tobytes()], pa.binary()) for a in arrays], schema=kinds)


def shipped(made: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    to, piece, data = zip(*made)
    return pa.record_batch([pa.array(to, pa.int32()), pa.array(piece, pa.int32()), pa.array([d.tobytes() for d in data], pa.binary())],
                           names=["block", "piece", "data"])


def per_block(piece: int, ends: np.ndarray, data: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``data`` cut at ``ends``, the part for each block in a row of its own."""
    made = [(to, piece, data[ends[to]:ends[to + 1]]) for to in np.flatnonzero(np.diff(ends)).tolist()]
    if made:
        yield shipped(made)


def announced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in rows_of(batches):
        yield from per_block(row["piece"].as_py(), np.frombuffer(row["ends"].as_buffer(), "i4"), np.frombuffer(row["targets"].as_buffer(), "i8"))


def joined(parts: pa.ListScalar, kind: str) -> np.ndarray:
    """The arrays that the pieces sent to a block, in the order of the pieces."""
    if not parts.is_valid or not len(parts.values):
        return np.empty(0, kind)
    pieces, data = parts.values.field("piece").to_numpy(), parts.values.field("data")
    return np.concatenate([np.frombuffer(data[i].as_buffer(), kind) for i in np.argsort(pieces).tolist()])


def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where in its block each announced vertex stands."""
    for row in rows_of(batches):
        ids = row["ids"].values.to_numpy()
        places = np.searchsorted(ids, joined(row["parts"], "i8")).astype("i4")
        yield pa.record_batch([pa.array([row["block"].as_py()], pa.int32()), pa.array([len(ids)], pa.int32()), pa.array([places.tobytes()], pa.binary())],
                              names=["block", "size", "places"])


def sent(inside: float, outside: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per far vertex of a piece the sum of what its near vertices send."""
    for row in rows_of(batches):
        factors = np.frombuffer(row["factors"].as_buffer(), "f8")
        values = doubles(row["values"].values) if row["values"].is_valid else np.full(len(factors), np.nan)
        values = np.where(np.isnan(values), outside, values + inside) * factors
        near, starts = (np.frombuffer(row[name].as_buffer(), "i4") for name in ("near", "starts"))
        yield from per_block(row["piece"].as_py(), np.frombuffer(row["ends"].as_buffer(), "i4"), np.add.reduceat(values[near], starts))


def received(times: float, plus: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The new values of a block; vertices that no link leads to have none."""
    for row in rows_of(batches):
        size, places = row["size"].as_py(), np.frombuffer(row["places"].as_buffer(), "i4")
        values = np.bincount(places, weights=joined(row["parts"], "f8"), minlength=size) * times + plus
        reached = np.zeros(size, bool)
        reached[places] = True
        total, count = float(values[reached].sum()), int(reached.sum())
        values[~reached] = np.nan
        yield pa.record_batch([pa.array([row["block"].as_py()], pa.int32()), as_list(values), pa.array([total]), pa.array([count], pa.int64())],
                              names=["block", "values", "total", "reached"])


def flat(row: dict, name: str, kind: str = "f8") -> np.ndarray:
    """The numbers in a binary column, none if it is null."""
    return np.frombuffer(row[name].as_buffer(), kind) if row[name].is_valid else np.empty(0, kind)


def sent_by_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like ``sent`` for many columns of values, most of them 0: only other sums are shipped, each with its place."""
    for row in rows_of(batches):
        near, starts, ends = (flat(row, name, "i4") for name in ("near", "starts", "ends"))
        factors, lengths = flat(row, "factors"), np.diff(ends)
        column, place = np.divmod(flat(row, "at", "i4"), len(factors))
        values, cuts = flat(row, "data") * factors[place], np.flatnonzero(np.diff(column, prepend=-1, append=-1))
        places, columns, sums = [np.empty(0, "i8")], [np.empty(0, "i8")], [np.empty(0)]
        for first, last in zip(cuts[:-1], cuts[1:]):
            line = np.zeros(len(factors))
            line[place[first:last]] = values[first:last]
            found = np.add.reduceat(line[near], starts)
            places.append(np.flatnonzero(found))
            columns.append(np.full(len(places[-1]), column[first], "i8"))
            sums.append(found[places[-1]])
        place, column, data = (np.concatenate(parts) for parts in (places, columns, sums))
        to = np.searchsorted(ends, place, side="right") - 1
        at = (column * lengths[to] + place - ends[to]).astype("i4")
        # Blocks without a sum hear of the piece too: places are counted piece by piece.
        for block in np.flatnonzero(lengths).tolist():
            here = to == block
            yield pa.record_batch([pa.array([block], pa.int32()), pa.array([row["piece"].as_py()], pa.int32()), pa.array([lengths[block]], pa.int32()),
                                   pa.array([at[here].tobytes()], pa.binary()), pa.array([data[here].tobytes()], pa.binary())],
                                  names=["block", "piece", "length", "at", "data"])


def received_by_column(columns: int, update: Callable[..., dict], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What ``update`` makes of the sums that reached a block and of the row kept for it."""
    for row in rows_of(batches):
        size, places, parts = row["size"].as_py(), flat(row, "places", "i4"), row["parts"]
        sums, before = np.zeros(columns * size), 0
        if parts.is_valid and len(parts.values):
            fields = {name: parts.values.field(name) for name in ("length", "at", "data")}
            for i in np.argsort(parts.values.field("piece").to_numpy()).tolist():
                part = {name: field[i] for name, field in fields.items()}
                column, place = np.divmod(flat(part, "at", "i4"), part["length"].as_py())
                # A piece sends one sum per vertex and column at most.
                sums[column * size + places[before + place]] += flat(part, "data")
                before += part["length"].as_py()
        made = {"block": pa.array([row["block"].as_py()], pa.int32())} | update(sums, size, row)
        arrays = [value.tobytes() if isinstance(value, np.ndarray) else value for value in made.values()]
        yield pa.record_batch([value if isinstance(value, pa.Array) else pa.array([value]) for value in arrays], names=list(made))


# Ship this module's code with the functions, so Python workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class LinkBlocks:
    """Links in packed blocks, cached where they are used."""

    members: DataFrame  # block, ids, factors: stored
    members_path: str
    pieces: DataFrame  # one row per piece of links, by piece
    places: DataFrame  # where arriving sums belong, by block
    owners: DataFrame | None  # block, piece; None if every block is one piece
    count: int

    @classmethod
    def of(cls, links: DataFrame, vertices: DataFrame, rows: int, count: int | None = None) -> LinkBlocks:
        """``links(src, dst)`` between ``vertices(id, factor)``; what a vertex sends is multiplied by its factor.

        ``count`` overrides the number of blocks chosen from the number of ``rows``.
        """
        spark = links.sparkSession
        wanted = min(BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism, -(-rows // MIN_LINKS_PER_BLOCK))
        count = count or max(-(-rows // LINKS_PER_BLOCK), wanted, 2)
        block = lambda end: F.pmod(F.xxhash64(end), F.lit(count)).cast("int")
        path = scratch_path(spark, "members")
        (vertices.groupBy(block("id").alias("block")).agg(F.sort_array(F.collect_list(F.struct("id", "factor"))).alias("all"))
         .select("block", F.col("all.id").alias("ids"), F.col("all.factor").alias("factors")).write.parquet(path))
        members = spark.read.parquet(path)
        # One row per block, so this is small.
        sizes = {row["block"]: row["count"] for row in links.groupBy(block("src").alias("block")).count().collect()}
        parts = [-(-sizes.get(b, 0) * count // (2 * max(rows, 1))) or 1 for b in range(count)]
        first = [sum(parts[:b]) for b in range(count)]
        owners = spark.createDataFrame([(b, first[b] + part) for b in range(count) for part in range(parts[b])], "block int, piece int")
        split = spark.createDataFrame(list(zip(range(count), first, parts)), "block int, first int, parts int")
        ends = (links.select(F.col("src").alias("near"), F.col("dst").alias("far"), block("src").alias("block"), block("dst").alias("to"))
                .join(F.broadcast(split), "block")
                .select((F.col("first") + F.pmod(F.xxhash64("far", F.lit("piece")), "parts")).cast("int").alias("piece"), "near", "far", "to"))
        owners = owners if max(parts) > 1 else None
        copies = cls._copied(members, owners).select("piece", "ids", "factors")
        pieces = (ends.groupBy("piece").cogroup(copies.groupBy("piece")).applyInArrow(partial(pack_piece, count), PIECE)
                  .repartition(count, "piece").persist(StorageLevel.MEMORY_AND_DISK))
        parts_sent = cls._gathered(pieces.select("piece", "ends", "targets").mapInArrow(announced, "block int, piece int, data binary"), count)
        places = (members.select("block", "ids").join(parts_sent, "block", "left").mapInArrow(placed, "block int, size int, places binary")
                  .repartition(count, "block").persist(StorageLevel.MEMORY_AND_DISK))
        return cls(members, path, pieces, places, owners, count)

    @staticmethod
    def _copied(rows: DataFrame, owners: DataFrame | None) -> DataFrame:
        """The rows of each block, once per piece."""
        return rows.withColumnRenamed("block", "piece") if owners is None else rows.join(F.broadcast(owners), "block").drop("block")

    @staticmethod
    def _gathered(parts: DataFrame, count: int) -> DataFrame:
        return parts.repartition(count, "block").groupBy("block").agg(F.collect_list(F.struct("piece", "data")).alias("parts"))

    def carried(self, values: DataFrame | None, inside: float, outside: float, times: float, plus: float) -> DataFrame:
        """``(block, values, total, reached)`` after every vertex sent its value along its links.

        ``values(block, values)`` come from an earlier round: a vertex sends its
        value plus ``inside``, or ``outside`` if it has none.  Each vertex that a
        link leads to gets the sum, ``times`` a number ``plus`` another.
        """
        if values is None:
            near = self.pieces.withColumn("values", F.lit(None).cast("array<double>"))
        else:
            copies = self._copied(values, self.owners)
            near = self.pieces.join(copies.repartition(self.count, "piece").hint("shuffle_hash"), "piece", "left")
        sums = near.drop("targets").mapInArrow(partial(sent, inside, outside), "block int, piece int, data binary")
        return (self.places.join(self._gathered(sums, self.count).hint("shuffle_hash"), "block", "left")
                .mapInArrow(partial(received, times, plus), "block int, values array<double>, total double, reached long"))

    def carried_by_column(self, values: DataFrame | None, kept: DataFrame, columns: int, update: Callable[..., dict], schema: str) -> DataFrame:
        """``(block, ...)`` after every vertex sent its value in each of many ``columns`` along its links.

        ``values(block, at, data)`` holds those other than 0 as packed doubles, and
        where they stand: ``column * size + place`` in a block of ``size`` vertices,
        ascending.  Without ``values`` nothing is sent.  For each block,
        ``update(sums, size, row)`` gets what arrived, column after column, and the
        row of ``kept(block, ...)``; it returns the new row, as in ``schema``, where
        arrays become binary.
        """
        if values is None:
            arrived = self.places.withColumn("parts", F.lit(None).cast("array<struct<piece:int,length:int,at:binary,data:binary>>"))
        else:
            copies = self._copied(values, self.owners).repartition(self.count, "piece")
            near = self.pieces.drop("targets").join(copies.hint("shuffle_hash"), "piece", "left")
            sums = near.mapInArrow(sent_by_column, "block int, piece int, length int, at binary, data binary")
            parts = (sums.repartition(self.count, "block").groupBy("block")
                     .agg(F.collect_list(F.struct("piece", "length", "at", "data")).alias("parts")))
            arrived = self.places.join(parts.hint("shuffle_hash"), "block", "left")
        return (arrived.join(kept.repartition(self.count, "block").hint("shuffle_hash"), "block")
                .mapInArrow(partial(received_by_column, columns, update), f"block int, {schema}"))

    def packed(self, rows: DataFrame, value: Column) -> DataFrame:
        """``rows(id, ...)``, one per vertex that has a value, as ``(block, values)``."""
        ids = self.members.select("block", F.explode("ids").alias("id"))
        return (ids.join(rows.select("id", value.alias("value")), "id", "left").groupBy("block")
                .agg(F.sort_array(F.collect_list(F.struct("id", "value"))).alias("all")).select("block", F.col("all.value").alias("values")))

    def release(self) -> None:
        self.pieces.unpersist()
        self.places.unpersist()


def side_by_side(members: DataFrame, **vectors: DataFrame) -> DataFrame:
    """``(id, factor, ...)``: every vertex with its value in each of ``vectors(block, values)``, null if it has none."""
    lists = {"id": F.col("ids"), "factor": F.col("factors")}
    for name, values in vectors.items():
        members = members.join(values.select("block", F.col("values").alias(name)), "block")
        lists[name] = F.col(name)
    return members.select(F.inline(F.arrays_zip(*[values.alias(name) for name, values in lists.items()])))


__all__ = ["VALUES_PER_BLOCK", "LinkBlocks", "as_list", "blocks_for_columns", "doubles", "flat", "side_by_side"]
