"""Damped power iteration over a directed multigraph.

One round, for a graph with ``N`` vertices, damping ``beta`` and weights
``w(u) = 1 / out_degree(u)`` (see :mod:`linkscore.functions.weights`)::

    x(v)  = sum of r(u) * w(u) over edge rows u -> v
    y(v)  = beta * x(v) + (1 - beta) / N   for v with an in-edge ("linked")
            (for every v with teleport="uniform"); otherwise y(v) = 0
    S     = sum of y
    r'(v) = y(v) + (1 - S) / N

Parallel edges and self-loops are ordinary edges.  The default teleport rule
gives no teleport share to vertices without an in-edge; they keep only the
redistributed leak.  The textbook rule is ``teleport="uniform"``.

Execution shape
---------------
* The links are hash-partitioned by ``(src, salt)`` and cached.  Hot sources
  are split into salt buckets (:mod:`linkscore.operators.skew`), so no task
  holds more than a bounded share of the edges.
* After round one every vector has the form ``r(v) = p(v) + c_in`` for the
  linked vertices ``v`` and ``r(v) = c_out`` for all others.  The first round
  packs the links into blocks (:mod:`linkscore.operators.blocks`) and frees the
  plain ones; from then on a round moves one plain number per vertex and per sum,
  never an id.
* Each round's ``p`` is written as Parquet, packed by block, under the shared
  checkpoint folder, which cuts the lineage (the plan does not grow with the
  rounds), survives executor loss and serves as the saved vector from which a
  stopped run resumes.  The round's mass ``S`` is read from an ``Observation``
  of that same write, so a round costs one job.
* Several independent graphs (for example one per input file) are ranked
  together by putting their key in ``groups``; ``N``, ``S`` and the scalars
  are then small per-group tables instead of literals.  Only they keep a cached
  transition matrix ``(src, salt, dst, weight)``: their rounds ship ``p`` to it
  row by row (replicated per salt bucket of hot sources),
  left-join it without moving the matrix and sum by destination.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkscore.functions.weights import PRECISIONS, degree_weights
from linkscore.operators.blocks import LinkBlocks, side_by_side
from linkscore.operators.skew import (
    MIN_HOT_ROWS,
    SALT,
    HotKeys,
    hot_keys_from_counts,
    replicate_rows,
    salt_rows,
)
from linkscore.session import (
    partitions_for,
    path_exists,
    remove_own,
    scratch_path,
    write_marker,
)

TELEPORTS = ("linked", "uniform")
BROADCAST_GROUP_LIMIT = 200_000


class CapacityError(ValueError):
    """More distinct vertex ids than the declared vertex count."""


@dataclass(frozen=True)
class RankOptions:
    beta: float = 0.8
    rounds: int = 20
    teleport: str = "linked"
    precision: str = "float32"

    def __post_init__(self) -> None:
        if not 0.0 < self.beta < 1.0:
            raise ValueError("beta must lie in (0, 1)")
        if self.rounds < 0:
            raise ValueError("rounds must be >= 0")
        if self.teleport not in TELEPORTS:
            raise ValueError(f"teleport must be one of {TELEPORTS}")
        if self.precision not in PRECISIONS:
            raise ValueError(f"precision must be one of {PRECISIONS}")


@dataclass
class PreparedGraph:
    """A graph ready for ranking: cached links or matrix, vertex table and sizes."""

    spark: SparkSession
    groups: tuple[str, ...]
    links: DataFrame  # groups..., src, salt, dst; cached until a single graph's first round is done
    matrix: DataFrame | None  # groups..., src, salt, dst, weight   (grouped graphs)
    vertices: DataFrame  # groups..., id, out_degree, in_degree
    hot: HotKeys
    partitions: int
    edge_count: int
    vertex_count: int
    n: int | None = None  # declared or counted size of a single graph
    padding: DataFrame | None = None  # ids of isolated padding vertices
    sizes: DataFrame | None = None  # groups..., n   (grouped graphs)
    group_count: int = 0
    precision: str = "float32"
    keys: tuple[str, ...] = ()  # partitioning and join keys of the matrix
    _cached: list[DataFrame] = field(default_factory=list)
    _blocks: LinkBlocks | None = None

    @property
    def grouped(self) -> bool:
        return bool(self.groups)

    @property
    def blocks(self) -> LinkBlocks:
        """The links of a single graph, packed when a round first needs them."""
        if self._blocks is None:
            weights = degree_weights(self.vertices.where("out_degree > 0"), "out_degree", self.precision)
            factors = self.vertices.join(F.broadcast(weights), "out_degree", "left")
            self._blocks = LinkBlocks.of(self.links.select("src", "dst"), factors.select("id", F.col("weight").alias("factor")),
                                         self.edge_count)
        return self._blocks

    def all_vertices(self) -> DataFrame:
        """Every vertex id, padding included: ``(groups..., id)``."""
        ids = self.vertices.select(*self.groups, "id")
        if self.padding is not None:
            ids = ids.unionByName(self.padding.select("id"))
        return ids

    def drop_plain_links(self) -> None:
        """Free the plain links, once a round has cached the packed ones."""
        if self.links in self._cached:
            self._cached.remove(self.links)
            self.links.unpersist()

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached.clear()
        if self._blocks is not None:
            self._blocks.release()


def _cached_matrix(salted: DataFrame, vertices: DataFrame, groups: tuple[str, ...], keys: tuple[str, ...], hot: HotKeys,
                   partitions: int, row_key: str, precision: str) -> DataFrame:
    """The links with the weight of their source, partitioned as they are."""
    sources = vertices.where(F.col("out_degree") > 0).select(
        *groups, F.col("id").alias("src"), "out_degree"
    )
    weights = sources.join(F.broadcast(degree_weights(sources, "out_degree", precision)),
                           "out_degree")
    weights = replicate_rows(weights.select(*groups, "src", "weight"), hot)
    if hot.empty:
        weights = weights.drop(SALT)
    weights = weights.repartition(partitions, *keys)
    return (
        salted.join(weights.hint("shuffle_hash"), list(keys), "inner")
        .select(*groups, "src", SALT, "dst", "weight", row_key)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def prepare_graph(
    spark: SparkSession,
    edges: DataFrame,
    *,
    groups: tuple[str, ...] | list[str] = (),
    row_key: str = "seq",
    dedupe: bool = True,
    precision: str = "float32",
    n: int | None = None,
    padding: DataFrame | None = None,
    min_hot_rows: int | None = None,
    partitions: int | None = None,
) -> PreparedGraph:
    """Build the cached links, or matrix, and vertex table of an edge table.

    ``edges`` holds ``groups..., row_key, src, dst`` with both endpoints
    present.  With ``dedupe`` rows sharing ``(groups, row_key)`` are repeated
    deliveries and count once; the removal happens inside the partitioning
    that the links need anyway.  ``n`` declares the vertex count of a
    single graph; more distinct ids than ``n`` raise :class:`CapacityError`
    before anything iterates.  ``padding`` lists extra isolated vertex ids
    (used with a declared ``n``).  ``partitions`` overrides the partition
    count chosen from the row count.
    """
    groups = tuple(groups)
    if precision not in PRECISIONS:
        raise ValueError(f"precision must be one of {PRECISIONS}")
    edges = edges.select(*groups, row_key, "src", "dst")
    # One pass over the edges gives both the row count and the hot sources.
    src_counts = edges.groupBy(*groups, "src").count().persist(StorageLevel.MEMORY_AND_DISK)
    raw_rows = int(src_counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0])
    partitions = partitions or partitions_for(spark, raw_rows)
    hot = hot_keys_from_counts(spark, src_counts, [*groups, "src"], raw_rows, partitions,
                               min_rows=MIN_HOT_ROWS if min_hot_rows is None else min_hot_rows)
    src_counts.unpersist()

    # Without hot keys the salt is a constant, which the optimizer would fold
    # out of partitioning and join keys; key by the source alone then.
    keys = (*groups, "src") if hot.empty else (*groups, "src", SALT)
    salted = salt_rows(edges, hot, row_key=[*groups, row_key, "src"])
    salted = salted.repartition(partitions, *keys)
    if dedupe:
        salted = salted.dropDuplicates([*keys, row_key])
    salted = salted.persist(StorageLevel.MEMORY_AND_DISK)

    ends = F.explode(
        F.array(
            F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
            F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
        )
    ).alias("e")
    vertices = (
        salted.select(*groups, ends)
        .groupBy(*groups, F.col("e.id").alias("id"))
        .agg(
            F.sum("e.o").cast("long").alias("out_degree"),
            F.sum("e.i").cast("long").alias("in_degree"),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    vertex_count = vertices.count()

    graph_n = None
    sizes = None
    group_count = 0
    if groups:
        sizes = vertices.groupBy(*groups).agg(F.count("*").alias("n"))
        sizes = sizes.persist(StorageLevel.MEMORY_AND_DISK)
        group_count = sizes.count()
    else:
        graph_n = vertex_count if n is None else int(n)
        if vertex_count > graph_n:
            salted.unpersist()
            vertices.unpersist()
            raise CapacityError(
                f"{vertex_count} distinct vertex ids do not fit the declared count {graph_n}"
            )

    # A single graph packs its links with their weights when its first round begins.
    matrix = _cached_matrix(salted, vertices, groups, keys, hot, partitions, row_key, precision) if groups else None
    edge_count = (matrix if groups else salted).count()
    if groups:
        salted.unpersist()
    cached = [vertices, matrix, sizes] if groups else [vertices, salted]
    return PreparedGraph(
        spark=spark,
        groups=groups,
        links=salted,
        matrix=matrix,
        vertices=vertices,
        hot=hot,
        partitions=partitions,
        edge_count=edge_count,
        vertex_count=vertex_count,
        n=graph_n,
        padding=padding,
        sizes=sizes,
        group_count=group_count,
        precision=precision,
        keys=tuple(keys),
        _cached=cached,
    )


# ---------------------------------------------------------------------------
# Rank vectors


@dataclass
class RankVector:
    """``r(v) = p(v) + c_in`` for ids in ``p``, ``c_out`` for all others.

    ``values`` holds ``p`` as the blocks of the graph that made it have it.
    For grouped graphs ``scalars`` is a table ``(groups..., n, c_in, c_out,
    mass)``; for a single graph the scalars are plain floats.
    """

    round_no: int
    p: DataFrame | None  # groups..., id, p
    c_in: float = 0.0
    c_out: float = 0.0
    mass: float | None = None
    scalars: DataFrame | None = None
    path: str | None = None
    values: DataFrame | None = None  # block, values


def _empty_p(graph: PreparedGraph) -> DataFrame:
    fields = [graph.vertices.schema[g] for g in graph.groups] + [
        T.StructField("id", T.LongType(), True),
        T.StructField("p", T.DoubleType(), True),
    ]
    return graph.spark.createDataFrame([], T.StructType(fields))


def uniform_start(graph: PreparedGraph) -> RankVector:
    """The start vector ``1/N`` on every vertex."""
    if graph.grouped:
        scalars = graph.sizes.select(
            *graph.groups,
            "n",
            (F.lit(1.0) / F.col("n")).alias("c_in"),
            (F.lit(1.0) / F.col("n")).alias("c_out"),
            F.lit(None).cast("double").alias("mass"),
        )
        return RankVector(0, None, scalars=scalars)
    start = 1.0 / graph.n if graph.n else 0.0
    return RankVector(0, None, c_in=start, c_out=start)


def vector_start(graph: PreparedGraph, ranks: DataFrame, round_no: int = 0) -> RankVector:
    """Start from a given vector ``(groups..., id, rank)``; absent vertices get 0.

    Ids that are not vertices of the graph never meet an edge and drop out
    of the next round on their own.
    """
    p = ranks.select(*graph.groups, F.col("id").cast("long").alias("id"),
                     F.col("rank").cast("double").alias("p"))
    if graph.grouped:
        scalars = graph.sizes.select(
            *graph.groups, "n", F.lit(0.0).alias("c_in"), F.lit(0.0).alias("c_out"),
            F.lit(None).cast("double").alias("mass"),
        )
        return RankVector(round_no, p, scalars=scalars)
    return RankVector(round_no, p, c_in=0.0, c_out=0.0)


def vector_ranks(graph: PreparedGraph, vec: RankVector) -> DataFrame:
    """All vertices with their rank: ``(groups..., id, rank)``."""
    if vec.values is not None:
        ranks = side_by_side(graph.blocks.members, p=vec.values).select(
            "id", F.coalesce(F.col("p") + F.lit(vec.c_in), F.lit(vec.c_out)).alias("rank"))
        if graph.padding is not None:
            ranks = ranks.unionByName(graph.padding.select("id", F.lit(vec.c_out).alias("rank")))
        return ranks
    ids = graph.all_vertices()
    if vec.p is None:
        joined = ids.withColumn("p", F.lit(None).cast("double"))
    else:
        joined = ids.join(vec.p, [*graph.groups, "id"], "left")
    if graph.grouped:
        joined = joined.join(_maybe_broadcast(graph, vec.scalars), list(graph.groups), "left")
        rank = F.when(F.col("p").isNull(), F.col("c_out")).otherwise(F.col("p") + F.col("c_in"))
    else:
        rank = F.when(F.col("p").isNull(), F.lit(vec.c_out)).otherwise(
            F.col("p") + F.lit(vec.c_in)
        )
    return joined.select(*graph.groups, "id", rank.alias("rank"))


def _maybe_broadcast(graph: PreparedGraph, small: DataFrame) -> DataFrame:
    if graph.group_count <= BROADCAST_GROUP_LIMIT:
        return F.broadcast(small)
    return small


# ---------------------------------------------------------------------------
# One round


def _grouped_product(graph: PreparedGraph, vec: RankVector, options: RankOptions) -> DataFrame:
    """``(groups..., id, p)`` of the next round for the linked vertices of several graphs."""
    g = list(graph.groups)
    matrix = graph.matrix
    if vec.p is None:
        joined = matrix.withColumn("p", F.lit(None).cast("double"))
    else:
        # Partition the vector exactly as the matrix is, so the planner keeps
        # the cached matrix in place even when it has few partitions.
        shipped = replicate_rows(vec.p.withColumnRenamed("id", "src"), graph.hot)
        if graph.hot.empty:
            shipped = shipped.drop(SALT)
        shipped = shipped.repartition(graph.partitions, *graph.keys)
        joined = matrix.join(shipped.hint("shuffle_hash"), list(graph.keys), "left")
    joined = joined.join(_maybe_broadcast(graph, vec.scalars.select(*g, "c_in", "c_out")), g, "left")
    r_src = F.when(F.col("p").isNull(), F.col("c_out")).otherwise(F.col("p") + F.col("c_in"))
    x = joined.groupBy(*g, F.col("dst").alias("id")).agg(
        F.sum(r_src * F.col("weight")).alias("x")
    )
    beta = float(options.beta)
    x = x.join(_maybe_broadcast(graph, graph.sizes), g, "inner")
    teleport = F.lit(1 - beta) / F.col("n")
    return x.select(*g, "id", (F.lit(beta) * F.col("x") + teleport).alias("p"))


def _round_product(graph: PreparedGraph, vec: RankVector, options: RankOptions) -> DataFrame:
    """``(block, values, total, reached)`` of the next round: ``p`` by block, its sum and its rows."""
    before = vec.values
    if before is None and vec.p is not None:
        before = graph.blocks.packed(vec.p, F.col("p"))
    beta = float(options.beta)
    return graph.blocks.carried(before, vec.c_in, vec.c_out, beta, (1 - beta) / graph.n)


def _next_scalars_single(graph: PreparedGraph, mass_linked: float, linked: int,
                         options: RankOptions) -> tuple[float, float, float]:
    n = graph.n
    teleport = (1 - options.beta) / n
    if options.teleport == "linked":
        s = mass_linked
        c = (1.0 - s) / n
        return s, c, c
    s = mass_linked + (n - linked) * teleport
    c = (1.0 - s) / n
    return s, c, teleport + c


def _next_scalars_grouped(graph: PreparedGraph, p_written: DataFrame,
                          options: RankOptions) -> DataFrame:
    g = list(graph.groups)
    beta = float(options.beta)
    per_group = p_written.groupBy(*g).agg(
        F.sum("p").alias("linked_mass"), F.count("*").alias("linked")
    )
    joined = graph.sizes.join(per_group, g, "left").fillna(0, subset=["linked"]).fillna(
        0.0, subset=["linked_mass"]
    )
    teleport = F.lit(1 - beta) / F.col("n")
    if options.teleport == "linked":
        mass = F.col("linked_mass")
        c_in = (F.lit(1.0) - mass) / F.col("n")
        c_out = c_in
    else:
        mass = F.col("linked_mass") + (F.col("n") - F.col("linked")) * teleport
        c_in = (F.lit(1.0) - mass) / F.col("n")
        c_out = teleport + c_in
    return joined.select(*g, "n", c_in.alias("c_in"), c_out.alias("c_out"), mass.alias("mass"))


def rank_round(graph: PreparedGraph, vec: RankVector, options: RankOptions,
               run_dir: str) -> RankVector:
    """Apply one round and save the new vector under ``run_dir``."""
    spark = graph.spark
    t = vec.round_no + 1
    # Each attempt writes its own folder; only the commit marker written after
    # the vector is complete names it, so a crashed attempt is never read.
    p_path = f"{run_dir}/round-{t:04d}-{uuid.uuid4().hex[:12]}"
    if graph.grouped:
        product = _grouped_product(graph, vec, options)
        schema = product.schema
        product.write.mode("errorifexists").parquet(p_path)
        p_written = spark.read.schema(schema).parquet(p_path)
        # The per-graph mass and scalars stay a lazy aggregate over the saved
        # vector; the next round's job computes them alongside its own work.
        scalars = _next_scalars_grouped(graph, p_written, options)
        return RankVector(t, p_written, scalars=scalars, path=p_path)
    product = _round_product(graph, vec, options)
    obs = Observation(f"round_{t}")
    observed = product.observe(obs, F.sum("total").alias("mass"), F.sum("reached").alias("linked"))
    observed.select("block", "values").write.mode("errorifexists").parquet(p_path)
    metrics = obs.get
    graph.drop_plain_links()
    mass_linked = float(metrics.get("mass") or 0.0)
    linked = int(metrics.get("linked") or 0)
    mass, c_in, c_out = _next_scalars_single(graph, mass_linked, linked, options)
    info = {"round": t, "mass": mass, "c_in": c_in, "c_out": c_out, "linked": linked, "path": p_path,
            "members": graph.blocks.members_path}
    write_marker(spark, f"{run_dir}/round-{t:04d}.json", json.dumps(info))
    vector = saved_vector(spark, info)
    vector.values = spark.read.schema("block int, values array<double>").parquet(p_path)
    return vector


def saved_vector(spark: SparkSession, info: dict) -> RankVector:
    """The vector that the commit marker ``info`` of a single graph's round describes."""
    values = spark.read.schema("block int, values array<double>").parquet(info["path"])
    members = spark.read.schema("block int, ids array<bigint>, factors array<double>").parquet(info["members"])
    return RankVector(
        int(info["round"]),
        side_by_side(members, p=values).where(F.col("p").isNotNull()).select("id", "p"),
        c_in=float(info["c_in"]),
        c_out=float(info["c_out"]),
        mass=float(info["mass"]),
        path=info["path"],
    )


def iterate(
    graph: PreparedGraph,
    options: RankOptions = RankOptions(),
    start: RankVector | None = None,
    run_dir: str | None = None,
    until: Callable[[RankVector, RankVector], bool] | None = None,
    max_rounds: int | None = None,
    on_round: Callable[[RankVector, RankVector], None] | None = None,
    leap: Callable[[RankVector], RankVector] | None = None,
) -> RankVector:
    """Run rounds from ``start`` (uniform by default) up to ``options.rounds``.

    With ``until`` the loop instead stops after the first round for which
    ``until(previous, current)`` is true, or after ``max_rounds``.  Every
    round is saved under ``run_dir`` (a new scratch folder by default).  Before
    a round, ``leap`` may put another vector in place of the latest one.
    """
    run_dir = run_dir or scratch_path(graph.spark, "rank")
    vec = start or uniform_start(graph)
    if graph.edge_count == 0:
        return vec
    limit = max_rounds if until is not None else options.rounds
    while vec.round_no < limit:
        if leap is not None:
            vec = leap(vec)
        nxt = rank_round(graph, vec, options, run_dir)
        if on_round is not None:
            on_round(vec, nxt)
        done = until is not None and until(vec, nxt)
        vec = nxt
        if done:
            break
    return vec


def load_round(spark: SparkSession, run_dir: str, round_no: int) -> RankVector:
    """Reload a saved round of a single-graph run."""
    meta = spark.read.text(f"{run_dir}/round-{round_no:04d}.json").first()[0]
    return saved_vector(spark, json.loads(meta))


def round_saved(spark: SparkSession, run_dir: str, round_no: int) -> bool:
    return path_exists(spark, f"{run_dir}/round-{round_no:04d}.json")


# ---------------------------------------------------------------------------
# Whole rankings


def rank_prepared(graph: PreparedGraph, options: RankOptions = RankOptions(),
                  start: RankVector | None = None, run_dir: str | None = None) -> DataFrame:
    """Rank a prepared graph; returns ``(groups..., id, rank)``."""
    if graph.edge_count == 0:
        return _empty_ranks(graph)
    vec = iterate(graph, options, start=start, run_dir=run_dir)
    return vector_ranks(graph, vec)


def stored_ranks(graph: PreparedGraph, options: RankOptions = RankOptions()) -> DataFrame:
    """Like :func:`rank_prepared`, stored; the vectors of its rounds are deleted."""
    run_dir = scratch_path(graph.spark, "rank")
    ranks = materialise(graph.spark, rank_prepared(graph, options, run_dir=run_dir), "ranks")
    remove_own(graph.spark, run_dir)
    return ranks


def _empty_ranks(graph: PreparedGraph) -> DataFrame:
    fields = [graph.vertices.schema[g] for g in graph.groups] + [
        T.StructField("id", T.LongType(), True),
        T.StructField("rank", T.DoubleType(), True),
    ]
    return graph.spark.createDataFrame([], T.StructType(fields))


def link_rank(
    spark: SparkSession,
    edges: DataFrame,
    options: RankOptions = RankOptions(),
    *,
    row_key: str = "seq",
    dedupe: bool = True,
) -> DataFrame:
    """Rank every vertex of an edge table ``(row_key, src, dst)``.

    Rows with a null endpoint are dropped; with ``dedupe`` rows sharing the
    row key count once.  Returns ``(id, rank)``, one row per distinct id,
    materialised so that the cached graph can be released.
    """
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    graph = prepare_graph(spark, edges, row_key=row_key, dedupe=dedupe,
                          precision=options.precision)
    try:
        return stored_ranks(graph, options)
    finally:
        graph.release()


def materialise(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared scratch folder and read it back.

    Used where cached inputs are released before the caller reads the
    result, and to cut lineage without relying on executor-local storage.
    """
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


__all__ = [
    "TELEPORTS",
    "CapacityError",
    "RankOptions",
    "PreparedGraph",
    "prepare_graph",
    "RankVector",
    "uniform_start",
    "vector_start",
    "vector_ranks",
    "rank_round",
    "iterate",
    "load_round",
    "round_saved",
    "rank_prepared",
    "stored_ranks",
    "link_rank",
    "materialise",
]
