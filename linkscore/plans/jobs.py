"""Ranking jobs built on the round loop of :mod:`linkscore.plans.ranking`.

Each function takes DataFrames and paths and returns a DataFrame; results
that outlive the cached graph are written to the shared scratch folder (or
to a caller-given path) and read back.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscore.operators.blocks import side_by_side
from linkscore.operators.degrees import vertex_degrees
from linkscore.operators.vertices import (
    padding_slots,
    vertex_set,
    vertex_slot_map,
)
from linkscore.plans.ranking import (
    CapacityError,
    PreparedGraph,
    RankOptions,
    RankVector,
    iterate,
    load_round,
    materialise,
    prepare_graph,
    rank_prepared,
    round_saved,
    stored_ranks,
    uniform_start,
    vector_ranks,
    vector_start,
)
from linkscore.session import default_partitions, list_names, scratch_path

TOTAL_ROUNDS = 20
# Comparing two vectors costs about as much as a round, so not every round is compared.
CHECK_EVERY = 4
# Each leap removes what fades slowest; a few do, since more would only disturb the rest.
LEAP_ROUNDS = (8, 16, 24)


def _endpoints_present(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


# ---------------------------------------------------------------------------
# Declared vertex count


def link_rank_padded(spark: SparkSession, edges: DataFrame, n: int,
                     options: RankOptions = RankOptions(), *, row_key: str = "seq",
                     dedupe: bool = True) -> DataFrame:
    """Rank with a declared vertex count ``n``.

    Moved ids (outside ``[0, n)``) take the lowest free slots, so the
    padding vertices are the highest ``n - V`` free slots; they have no
    edges and appear in the output under their slot value.  More than ``n``
    distinct ids raise :class:`CapacityError` before iterating.
    """
    edges = _endpoints_present(edges)
    graph = prepare_graph(spark, edges, row_key=row_key, dedupe=dedupe,
                          precision=options.precision, n=n)
    try:
        ids = graph.vertices.select("id")
        moved = graph.vertices.where((F.col("id") < 0) | (F.col("id") >= F.lit(n))).count()
        if graph.vertex_count < n:
            graph.padding = padding_slots(spark, ids, n, moved)
        return stored_ranks(graph, options)
    finally:
        graph.release()


# ---------------------------------------------------------------------------
# Slots


def slot_tables(spark: SparkSession, edges: DataFrame, n: int | None = None
                ) -> tuple[DataFrame, DataFrame, int]:
    """``(vertex table, slot map, n)`` of an edge table ``(seq, src, dst)``.

    The vertex table is ``(id, slot, out_degree, in_degree)``; the slot map
    ``(id, slot)`` lists moved ids only.  ``n`` defaults to the number of
    distinct ids; a smaller ``n`` raises :class:`CapacityError`.
    """
    degrees = materialise(spark, vertex_degrees(edges), "degrees")
    count = degrees.count()
    n = count if n is None else n
    if count > n:
        raise CapacityError(f"{count} distinct vertex ids do not fit the declared count {n}")
    first = vertex_set(edges, n)
    slot_map = materialise(spark, vertex_slot_map(spark, first, n), "slot-map")
    table = degrees.join(slot_map, "id", "left").select(
        "id", F.coalesce("slot", "id").alias("slot"), "out_degree", "in_degree"
    )
    return table, slot_map, n


def graph_prepare(spark: SparkSession, edges: DataFrame, out_dir: str,
                  capacity: int | None = None, precision: str = "float32",
                  mode: str = "errorifexists") -> DataFrame:
    """Validate an edge table and store the tables later ranking runs reuse.

    Writes ``vertices`` (id, slot, out_degree, in_degree), ``matrix`` (seq,
    src, dst, weight) and ``slot_map`` (id, slot) under ``out_dir``, after
    checking that the distinct ids fit ``capacity`` when one is declared.
    Returns the stored vertex table.
    """
    from linkscore.operators.matrix import transition_matrix

    table, slot_map, _ = slot_tables(spark, edges, capacity)
    table.write.mode(mode).parquet(f"{out_dir}/vertices")
    transition_matrix(edges, precision).write.mode(mode).parquet(f"{out_dir}/matrix")
    slot_map.write.mode(mode).parquet(f"{out_dir}/slot_map")
    return spark.read.parquet(f"{out_dir}/vertices")


def rank_with_degrees(spark: SparkSession, edges: DataFrame, out_path: str,
                      options: RankOptions = RankOptions(), mode: str = "errorifexists"
                      ) -> DataFrame:
    """Write the vertex score table ``(id, slot, out_degree, in_degree, rank)``."""
    table, _, _ = slot_tables(spark, edges)
    ranks = link_rank_edges(spark, edges, options)
    scored = table.join(ranks, "id", "left").select(
        "id", "slot", "out_degree", "in_degree", "rank"
    )
    scored.write.mode(mode).parquet(out_path)
    return spark.read.parquet(out_path)


def link_rank_edges(spark: SparkSession, edges: DataFrame,
                    options: RankOptions = RankOptions()) -> DataFrame:
    """Rank a deduplicated edge table ``(seq, src, dst)``."""
    graph = prepare_graph(spark, _endpoints_present(edges), dedupe=False,
                          precision=options.precision)
    try:
        return stored_ranks(graph, options)
    finally:
        graph.release()


def ranks_by_teleport(spark: SparkSession, edges: DataFrame, rounds: int = TOTAL_ROUNDS) -> DataFrame:
    """``(id, rank_linked, rank_uniform)``: the ranks under both teleport rules, from one prepared graph."""
    graph = prepare_graph(spark, _endpoints_present(edges), dedupe=False)
    try:
        linked, uniform = (stored_ranks(graph, RankOptions(rounds=rounds, teleport=rule)).withColumnRenamed("rank", f"rank_{rule}")
                           for rule in ("linked", "uniform"))
        return linked.join(uniform, "id")
    finally:
        graph.release()


# ---------------------------------------------------------------------------
# Rounds: trajectory, leak report, convergence


def _iterated(graph: PreparedGraph, options: RankOptions) -> list[RankVector]:
    """The vectors after each round, from the uniform start on."""
    vectors: list[RankVector] = []
    iterate(graph, options, on_round=lambda _, vector: vectors.append(vector))
    return vectors


def rank_trajectory(spark: SparkSession, edges: DataFrame,
                    options: RankOptions = RankOptions()) -> DataFrame:
    """Every vertex's rank after each round: ``(id, round, rank)``."""
    graph = prepare_graph(spark, _endpoints_present(edges), dedupe=False,
                          precision=options.precision)
    try:
        if graph.edge_count == 0:
            return spark.createDataFrame([], "id long, round int, rank double")
        by_round = [vector_ranks(graph, vector).select("id", F.lit(vector.round_no).alias("round"), "rank")
                    for vector in _iterated(graph, options)]
        traj = reduce(DataFrame.unionByName, by_round)
        return materialise(spark, traj, "trajectory")
    finally:
        graph.release()


def leak_by_round(spark: SparkSession, edges: DataFrame,
                  options: RankOptions = RankOptions()) -> DataFrame:
    """Per round: ``mass`` S, ``leaked`` 1 - S, the previous vector's mass on
    dead ends, and the L1 change of the vector."""
    graph = prepare_graph(spark, _endpoints_present(edges), dedupe=False,
                          precision=options.precision)
    try:
        schema = "round int, mass double, leaked double, dead_end_mass double, delta_l1 double"
        if graph.edge_count == 0:
            return spark.createDataFrame([], schema)
        before, reports = uniform_start(graph), []
        for vector in _iterated(graph, options):
            vectors = {"now": vector.values} if before.values is None else {"now": vector.values, "then": before.values}
            pairs = side_by_side(graph.blocks.members, **vectors)
            now = F.coalesce(F.col("now") + F.lit(vector.c_in), F.lit(vector.c_out))
            then = F.lit(before.c_out)
            if before.values is not None:
                then = F.coalesce(F.col("then") + F.lit(before.c_in), then)
            # Vertices without an out-edge have no factor.
            reports.append(pairs.agg(F.sum(F.when(F.col("factor").isNull(), then).otherwise(0.0)).alias("dead_end_mass"),
                                     F.sum(F.abs(now - then)).alias("delta_l1"))
                           .select(F.lit(vector.round_no).alias("round"), F.lit(vector.mass).alias("mass"),
                                   F.lit(1.0 - vector.mass).alias("leaked"), "dead_end_mass", "delta_l1"))
            before = vector
        report = reduce(DataFrame.unionByName, reports)
        return materialise(spark, report, "leak")
    finally:
        graph.release()


def converged(tolerance: float, beta: float):
    """Stop rule for :func:`linkscore.plans.ranking.iterate`.

    The round map contracts by ``beta``, so after a round that changes no
    vertex by more than ``d`` relative to its rank, the distance to the fixed
    point is at most ``d * beta / (1 - beta)``.  The rule stops once that
    bound, with a safety factor of ten, is below ``tolerance``.
    """
    limit = tolerance * (1 - beta) / beta / 10.0

    def rule(prev: RankVector, cur: RankVector) -> bool:
        if prev.values is None:
            return False
        joined = cur.values.withColumnRenamed("values", "a").join(prev.values.withColumnRenamed("values", "b"), "block")
        joined = joined.select(F.inline(F.arrays_zip("a", "b")))
        r_cur = F.coalesce(F.col("a") + F.lit(cur.c_in), F.lit(cur.c_out))
        r_prev = F.coalesce(F.col("b") + F.lit(prev.c_in), F.lit(prev.c_out))
        change = joined.agg(F.max(F.abs((r_cur - r_prev) / r_cur)).alias("m")).first()["m"]
        change = 0.0 if change is None else float(change)
        if cur.c_out > 0:
            change = max(change, abs(cur.c_out - prev.c_out) / cur.c_out)
        return change <= limit

    return rule


def slow_parts_removed(beta: float):
    """Leaps for :func:`linkscore.plans.ranking.iterate` that save more than half of the rounds to a fixed point.

    Groups of vertices that no link leaves keep errors the longest: these shrink
    by ``beta`` a round, and may change their sign each time.  Over two rounds they
    shrink by ``beta ** 2`` in both cases, so two vectors tell where they lead.
    """
    recent: list[RankVector] = []
    shrunk = beta * beta

    def leap(vec: RankVector) -> RankVector:
        recent.append(vec)
        del recent[:-3]
        if vec.round_no not in LEAP_ROUNDS or len(recent) < 3:
            return vec
        then = recent[0]
        ahead = lambda now, before: (now - shrunk * before) / (1 - shrunk)
        both = vec.values.join(then.values.withColumnRenamed("values", "then"), "block")
        return replace(vec, p=None, path=None, c_in=ahead(vec.c_in, then.c_in), c_out=ahead(vec.c_out, then.c_out),
                       values=both.select("block", F.zip_with("values", "then", ahead).alias("values")))

    return leap


def link_rank_tolerance(spark: SparkSession, edges: DataFrame, tolerance: float = 1e-9,
                        max_rounds: int = 200, options: RankOptions = RankOptions(),
                        start: DataFrame | None = None) -> DataFrame:
    """Iterate the round until the vector stops changing: ``(id, rank, rounds)``.

    ``start`` optionally warm-starts from a vector ``(id, rank)``.  Raises
    ``RuntimeError`` when ``max_rounds`` rounds are not enough.
    """
    graph = prepare_graph(spark, _endpoints_present(edges), dedupe=False,
                          precision=options.precision)
    try:
        if graph.edge_count == 0:
            return spark.createDataFrame([], "id long, rank double, rounds int")
        first = vector_start(graph, start) if start is not None else None
        settled, rule = False, converged(tolerance, options.beta)

        def until(before: RankVector, after: RankVector) -> bool:
            nonlocal settled
            due = after.round_no % CHECK_EVERY == 0 or after.round_no == max_rounds
            settled = due and rule(before, after)
            return settled

        vec = iterate(graph, options, start=first, until=until, max_rounds=max_rounds,
                      leap=slow_parts_removed(options.beta))
        if not settled:
            raise RuntimeError(f"the ranks still change by more than {tolerance} after {max_rounds} rounds")
        ranks = vector_ranks(graph, vec).withColumn("rounds", F.lit(vec.round_no).cast("int"))
        return materialise(spark, ranks, "tolerance")
    finally:
        graph.release()


def warm_start_vector(spark: SparkSession, previous: DataFrame, edges: DataFrame) -> DataFrame:
    """Scale a previous rank vector onto the current vertex set.

    Previous ranks of current vertices are rescaled to hold the share of the
    mass that those vertices held before; new vertices start at ``1/N``.
    The result sums to 1 over the current vertices.
    """
    ids = vertex_degrees(edges).select("id")
    n = ids.count()
    kept = ids.join(previous.select("id", "rank"), "id", "left")
    stats = kept.agg(
        F.sum("rank").alias("mass"), F.count("rank").alias("known")
    ).first()
    mass = float(stats["mass"] or 0.0)
    known = int(stats["known"])
    if known == 0 or mass <= 0.0:
        return ids.select("id", F.lit(1.0 / n).alias("rank"))
    new_share = (n - known) / n
    scale = (1.0 - new_share) / mass
    return kept.select(
        "id",
        F.when(F.col("rank").isNull(), F.lit(1.0 / n)).otherwise(F.col("rank") * F.lit(scale))
        .alias("rank"),
    )


# ---------------------------------------------------------------------------
# Stopped runs


def committed_rounds(run_rounds: DataFrame) -> DataFrame:
    """``(round)`` of every round with a row whose status is ``committed``."""
    return run_rounds.where(F.col("status") == "committed").select("round").distinct()


def resume_point(saves: DataFrame, run_rounds: DataFrame, total: int = TOTAL_ROUNDS) -> DataFrame:
    """One row ``(resume_round, rounds_left, skipped_rounds)``."""
    saved = saves.select("round").distinct()
    usable = saved.join(committed_rounds(run_rounds), "round", "inner")
    resume = usable.agg(F.coalesce(F.max("round"), F.lit(0)).cast("int").alias("resume_round"))
    key = F.lit(1).alias("_k")
    skipped = saved.select(key, "round").join(resume.select(key, "resume_round"), "_k")
    counted = skipped.agg(
        F.sum((F.col("round") > F.col("resume_round")).cast("int")).alias("skipped_rounds")
    )
    return resume.select(key, "resume_round").join(counted.select(key, "skipped_rounds"), "_k").select(
        "resume_round",
        (F.lit(total) - F.col("resume_round")).cast("int").alias("rounds_left"),
        F.coalesce(F.col("skipped_rounds"), F.lit(0)).cast("int").alias("skipped_rounds"),
    )


def saved_rounds_check(saves_raw: DataFrame, run_rounds: DataFrame, vertex_ids: DataFrame
                       ) -> DataFrame:
    """Per saved round: rows, ids, repeats, coverage of the vertex set, extra
    ids, mass over distinct ids and commit status."""
    per_round_rows = saves_raw.groupBy("round").agg(F.count("*").alias("rows"))
    distinct = saves_raw.dropDuplicates(["round", "id"]).select("round", "id", "rank")
    marked = distinct.join(vertex_ids.withColumn("_vertex", F.lit(True)), "id", "left")
    per_round = marked.groupBy("round").agg(
        F.count("*").alias("ids"),
        F.sum(F.col("_vertex").isNotNull().cast("long")).alias("covered"),
        F.sum(F.col("_vertex").isNull().cast("long")).alias("extra"),
        F.sum("rank").alias("mass"),
    )
    n = vertex_ids.count()
    commits = committed_rounds(run_rounds).withColumn("committed", F.lit(True))
    return (
        per_round_rows.join(per_round, "round")
        .join(F.broadcast(commits), "round", "left")
        .select(
            F.col("round").cast("int"),
            F.col("rows").cast("long"),
            F.col("ids").cast("long"),
            (F.col("rows") - F.col("ids")).cast("long").alias("repeated_rows"),
            F.col("covered").cast("long"),
            (F.lit(n) - F.col("covered")).cast("long").alias("missing"),
            F.col("extra").cast("long"),
            "mass",
            F.coalesce(F.col("committed"), F.lit(False)).alias("committed"),
        )
    )


def link_rank_resume(spark: SparkSession, edges: DataFrame, saves: DataFrame,
                     run_rounds: DataFrame, options: RankOptions = RankOptions(),
                     run_dir: str | None = None) -> DataFrame:
    """Finish a stopped run from its latest committed saved round.

    ``saves`` is ``(round, id, rank)`` with copies removed.  The saved vector
    of the resume round is used as is; absent vertices start at 0.  Rounds
    after it run to ``options.rounds`` and are saved under ``run_dir`` with a
    commit marker each, so that this run can itself be resumed with
    :func:`resume_saved_run`.
    """
    point = resume_point(saves, run_rounds, options.rounds).first()
    k = int(point["resume_round"])
    graph = prepare_graph(spark, _endpoints_present(edges), dedupe=False,
                          precision=options.precision)
    try:
        start = None
        if k > 0:
            vector = saves.where(F.col("round") == F.lit(k)).select("id", "rank")
            start = vector_start(graph, vector, round_no=k)
        ranks = rank_prepared(graph, options, start=start, run_dir=run_dir)
        return materialise(spark, ranks, "resumed")
    finally:
        graph.release()


def latest_saved_round(spark: SparkSession, run_dir: str) -> int:
    """The highest round of ``run_dir`` whose commit marker exists, or 0."""
    rounds = [
        int(name[len("round-"):-len(".json")])
        for name in list_names(spark, run_dir)
        if name.startswith("round-") and name.endswith(".json")
    ]
    return max(rounds, default=0)


def resume_saved_run(spark: SparkSession, graph: PreparedGraph, run_dir: str,
                     options: RankOptions = RankOptions()) -> DataFrame:
    """Continue a run saved by :func:`linkscore.plans.ranking.iterate` under
    ``run_dir`` from its last committed round; nothing committed is redone."""
    k = latest_saved_round(spark, run_dir)
    start = load_round(spark, run_dir, k) if k > 0 and round_saved(spark, run_dir, k) else None
    return rank_prepared(graph, options, start=start, run_dir=run_dir)


# ---------------------------------------------------------------------------
# Many graphs at once


def rank_groups(spark: SparkSession, edges: DataFrame, groups: tuple[str, ...],
                options: RankOptions = RankOptions(), row_key: str = "line_id") -> DataFrame:
    """Rank every group of ``edges`` as its own graph: ``(groups..., id, rank)``."""
    graph = prepare_graph(spark, _endpoints_present(edges), groups=groups, row_key=row_key,
                          dedupe=False, precision=options.precision)
    try:
        return stored_ranks(graph, options)
    finally:
        graph.release()


def top_k_per_group(df: DataFrame, group_cols: list[str], k: int, rank_col: str = "rank",
                    id_col: str = "id") -> DataFrame:
    """The ``k`` rows of highest ``rank_col`` per group, ties by ``id_col``,
    with ``position`` 1..k.

    A first pass keeps the top ``k`` of each hash bucket of a group, so no task
    sorts a whole large group; the second one ranks at most ``k`` rows per bucket.
    """
    buckets = default_partitions(df.sparkSession)
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(id_col), F.lit(buckets)))
    order = [F.col(rank_col).desc(), F.col(id_col).asc()]
    first = bucketed.withColumn(
        "_pos", F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(*order))
    ).where(F.col("_pos") <= k)
    final = first.withColumn(
        "position", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)).cast("int")
    ).where(F.col("position") <= k)
    return final.drop("_bucket", "_pos")


__all__ = [
    "TOTAL_ROUNDS",
    "link_rank_padded",
    "slot_tables",
    "graph_prepare",
    "rank_with_degrees",
    "link_rank_edges",
    "rank_trajectory",
    "leak_by_round",
    "converged",
    "link_rank_tolerance",
    "warm_start_vector",
    "committed_rounds",
    "resume_point",
    "saved_rounds_check",
    "link_rank_resume",
    "latest_saved_round",
    "resume_saved_run",
    "rank_groups",
    "top_k_per_group",
]
