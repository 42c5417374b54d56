"""Named jobs over a folder of input tables.

Every function here takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` (``link_edges``, ``link_lines``, ``rank_saves``,
``run_rounds``, ``lineitem``, ``part``, ``events``) and returns a DataFrame.
Jobs that write tables put them in a fresh folder under the session's shared
checkpoint folder.

Unless stated otherwise, *edges* are the ``link_edges`` rows with both
endpoints present, one per distinct ``seq``; ranks use 20 rounds, damping
0.8, float32-text weights and teleport only to vertices with an in-edge.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscore.operators import adjacency, degrees, matrix, quality, ranks
from linkscore.plans import  derived, jobs
from linkscore.plans.ranking import RankOptions, link_rank as rank_table, materialise
from linkscore.session import default_partitions, scratch_path
from linkscore.sources import edge_text, rank_text, tables

SAVED_ROUND = 7
PARTIAL_ROUND = 8
DEFAULT_CAPACITY = 10876  # the fixed vertex count of the original batch job
PADDING_EXTRA = 1000


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialise(spark, tables.edges(spark, tables_dir), "edges")


def _vertex_ids(edges: DataFrame) -> DataFrame:
    return degrees.vertex_ids(edges)


def _count_ids(edges: DataFrame) -> int:
    return _vertex_ids(edges).count()


def _saved(spark: SparkSession, tables_dir: str, round_no: int = SAVED_ROUND) -> DataFrame:
    return tables.rank_vector(spark, tables_dir, round_no)


# ---------------------------------------------------------------------------
# Ranking


def link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: rank every vertex of the delivered edge table."""
    return rank_table(spark, tables.edge_rows(spark, tables_dir))


def link_rank_custom(spark: SparkSession, tables_dir: str, beta: float = 0.8,
                     rounds: int = 20, teleport: str = "linked",
                     precision: str = "float32") -> DataFrame:
    """Rank with caller-chosen damping, rounds, teleport rule and precision."""
    if rounds < 1:
        raise ValueError("rounds must be >= 1")
    options = RankOptions(beta=beta, rounds=rounds, teleport=teleport, precision=precision)
    return rank_table(spark, tables.edge_rows(spark, tables_dir), options)


def link_rank_uniform_teleport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Textbook teleport: every vertex gets ``(1 - beta) / N`` each round."""
    return rank_table(spark, tables.edge_rows(spark, tables_dir), RankOptions(teleport="uniform"))


def link_rank_float64(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank with exact double weights ``1 / out_degree``."""
    return rank_table(spark, tables.edge_rows(spark, tables_dir), RankOptions(precision="float64"))


def link_rank_padded(spark: SparkSession, tables_dir: str, extra: int = PADDING_EXTRA) -> DataFrame:
    """Rank with a declared count ``n`` = distinct ids + ``extra``."""
    edges = _edges(spark, tables_dir)
    n = _count_ids(edges) + extra
    return jobs.link_rank_padded(spark, edges, n, dedupe=False)


def link_rank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One round from the saved round-7 vector."""
    edges = _edges(spark, tables_dir)
    ids = _vertex_ids(edges)
    n = ids.count()
    r = ranks.rank_fill_missing(_saved(spark, tables_dir), ids)
    return ranks.link_rank_step(matrix.transition_matrix(edges), r, ids, n)


def link_rank_tolerance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Iterate to a fixed point within 1e-9 relative per vertex."""
    return jobs.link_rank_tolerance(spark, _edges(spark, tables_dir))


def link_rank_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh ranks from the last committed saved vector instead of 1/N."""
    edges = _edges(spark, tables_dir)
    saves = tables.rank_saves(spark, tables_dir)
    point = jobs.resume_point(saves, tables.run_rounds(spark, tables_dir)).first()
    previous = saves.where(F.col("round") == F.lit(int(point["resume_round"]))).select("id", "rank")
    start = jobs.warm_start_vector(spark, previous, edges)
    return jobs.link_rank_tolerance(spark, edges, start=start)


def link_rank_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish the stopped run from its last committed saved round."""
    return jobs.link_rank_resume(
        spark, _edges(spark, tables_dir), tables.rank_saves(spark, tables_dir),
        tables.run_rounds(spark, tables_dir),
    )


def rank_trajectory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex's rank after each of the 20 rounds."""
    return jobs.rank_trajectory(spark, _edges(spark, tables_dir))


def leak_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-round mass, leak, dead-end mass and L1 change."""
    return jobs.leak_by_round(spark, _edges(spark, tables_dir))


def rank_compare_teleport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-vertex ranks under both teleport rules and their relative difference."""
    both = jobs.ranks_by_teleport(spark, _edges(spark, tables_dir))
    return both.select(
        "id", "rank_linked", "rank_uniform",
        ((F.col("rank_linked") - F.col("rank_uniform")) / F.col("rank_uniform")).alias("rel_diff"),
    )


def top_ranked(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked vertices with their degrees."""
    edges = _edges(spark, tables_dir)
    r = jobs.link_rank_edges(spark, edges)
    order = [F.col("rank").desc(), F.col("id").asc()]
    # A sort with a limit keeps k rows per task; only those are numbered.
    top = r.orderBy(*order).limit(k).withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top.join(degrees.vertex_degrees(edges), "id").select(
        "position", "id", "rank", "out_degree", "in_degree"
    )


def rank_with_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the vertex score table with slots, degrees and rank."""
    return jobs.rank_with_degrees(spark, _edges(spark, tables_dir), scratch_path(spark, "scores"))


def graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile: size, dead ends, no-in-link vertices, repeats,
    self-loops and the top-ranked vertex."""
    edges = _edges(spark, tables_dir)
    degs = degrees.vertex_degrees(edges)
    shape = degs.agg(
        F.count("*").alias("n_vertices"),
        F.sum((F.col("out_degree") == 0).cast("long")).alias("n_dead_ends"),
        F.sum((F.col("in_degree") == 0).cast("long")).alias("n_no_in_link"),
    )
    counts = edges.agg(
        F.count("*").alias("n_edges"),
        F.sum((F.col("src") == F.col("dst")).cast("long")).alias("n_self_loops"),
    )
    pairs = edges.select("src", "dst").distinct().agg(F.count("*").alias("n_pairs"))
    r = jobs.link_rank_edges(spark, edges)
    top = r.orderBy(F.col("rank").desc(), F.col("id").asc()).limit(1).select(
        F.col("id").alias("top_id"), F.col("rank").alias("top_rank")
    )
    key = F.lit(1).alias("_k")
    joined = (
        shape.select(key, "*").join(counts.select(key, "*"), "_k")
        .join(pairs.select(key, "*"), "_k").join(top.select(key, "*"), "_k", "left")
    )
    return joined.select(
        F.col("n_vertices").cast("long"), F.col("n_edges").cast("long"),
        F.col("n_dead_ends").cast("long"), F.col("n_no_in_link").cast("long"),
        (F.col("n_edges") - F.col("n_pairs")).cast("long").alias("n_repeats"),
        F.col("n_self_loops").cast("long"), "top_id", "top_rank",
    )


def basket_link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank parts in the next-part-in-the-same-order graph, n = part rows."""
    edges = materialise(
        spark, derived.basket_edges(spark, tables.read_table(spark, tables_dir, "lineitem")),
        "basket",
    )
    n = tables.read_table(spark, tables_dir, "part").count()
    return jobs.link_rank_padded(spark, edges, n, dedupe=False)


def handoff_link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank users by how often activity passes to them, n = max(user_id) + 1."""
    events = tables.read_table(spark, tables_dir, "events")
    edges = materialise(spark, derived.handoff_edges(spark, events), "handoff")
    top = events.where(
        F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("event_type").isNotNull()
    ).agg(F.max("user_id")).first()[0]
    n = 0 if top is None else int(top) + 1
    return jobs.link_rank_padded(spark, edges, n, dedupe=False)


# ---------------------------------------------------------------------------
# Reports about ranks


# ---------------------------------------------------------------------------
# Matrix and round steps


def transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge with its weight ``1 / out_degree(src)``."""
    return matrix.transition_matrix(_edges(spark, tables_dir))


def sparse_matvec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transition matrix times the saved round-7 vector."""
    edges = _edges(spark, tables_dir)
    return matrix.sparse_matvec(matrix.transition_matrix(edges), _saved(spark, tables_dir))


def damping_teleport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped product plus teleport share for vertices with an in-edge."""
    edges = _edges(spark, tables_dir)
    n = _count_ids(edges)
    x = matrix.sparse_matvec(matrix.transition_matrix(edges), _saved(spark, tables_dir))
    return matrix.damping_teleport(x, n)


def in_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per destination: in-degree and sorted weighted sources."""
    return adjacency.in_adjacency(matrix.transition_matrix(_edges(spark, tables_dir)))


def matrix_row_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-adjacency rows unnested back into matrix cells."""
    cells = matrix.transition_matrix(_edges(spark, tables_dir))
    return adjacency.matrix_row_expand(adjacency.in_adjacency(cells, parts=default_partitions(spark)))


def out_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: sorted list of destinations, copies kept."""
    return adjacency.out_adjacency(tables.edges(spark, tables_dir))


def rank_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's saved rank on every one of its out-edges."""
    return adjacency.rank_scatter(_edges(spark, tables_dir), _saved(spark, tables_dir))


def rank_attach_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved ranks with the sorted out-neighbour lists attached."""
    edges = _edges(spark, tables_dir)
    return adjacency.rank_attach_links(
        _saved(spark, tables_dir), _vertex_ids(edges), adjacency.out_adjacency(edges)
    )


def rank_init(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniform start vector over all vertices."""
    ids = _vertex_ids(tables.edge_rows(spark, tables_dir))
    return ranks.rank_init(ids, ids.count())


def rank_mass(spark: SparkSession, tables_dir: str, round_no: int = SAVED_ROUND) -> DataFrame:
    """Total mass of a saved vector."""
    return ranks.rank_mass(_saved(spark, tables_dir, round_no))


def rank_fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cut-short round 8 completed with zeros for every vertex."""
    edges = tables.edge_rows(spark, tables_dir)
    return ranks.rank_fill_missing(_saved(spark, tables_dir, PARTIAL_ROUND), _vertex_ids(edges))


def leak_redistribute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread the mass missing from the round-7 vector evenly over all vertices."""
    edges = tables.edge_rows(spark, tables_dir)
    ids = _vertex_ids(edges)
    filled = materialise(spark, ranks.rank_fill_missing(_saved(spark, tables_dir), ids), "filled")
    return ranks.leak_redistribute(filled, filled.count())


def rank_round_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank changes between the two latest saved rounds, for ids in both."""
    saves = tables.rank_saves(spark, tables_dir)
    latest = saves.select("round").distinct().orderBy(F.col("round").desc()).limit(2).collect()
    if len(latest) < 2:
        return spark.createDataFrame([], "id long, rank_a double, rank_b double, change double")
    b, a = int(latest[0]["round"]), int(latest[1]["round"])
    ra = saves.where(F.col("round") == a).select("id", F.col("rank").alias("rank_a"))
    rb = saves.where(F.col("round") == b).select("id", F.col("rank").alias("rank_b"))
    return ra.join(rb, "id").select(
        "id", "rank_a", "rank_b", (F.col("rank_b") - F.col("rank_a")).alias("change")
    )


# ---------------------------------------------------------------------------
# Vertices and slots


def graph_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the vertex table, matrix and slot map; return the vertex table."""
    return jobs.graph_prepare(spark, _edges(spark, tables_dir), scratch_path(spark, "prepared"))


# ---------------------------------------------------------------------------
# Degrees and structure


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return degrees.out_degree(tables.edges(spark, tables_dir))


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return degrees.in_degree(tables.edges(spark, tables_dir))


def dead_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return degrees.dead_ends(tables.edges(spark, tables_dir))


def no_in_link_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return degrees.no_in_link(tables.edges(spark, tables_dir))


def self_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return degrees.self_loops(tables.edges(spark, tables_dir))


def parallel_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return degrees.parallel_edges(tables.edges(spark, tables_dir))


def hub_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return degrees.hub_sources(_edges(spark, tables_dir))


def degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return degrees.degree_histogram(tables.edges(spark, tables_dir))


def degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return degrees.degree_quantiles(_edges(spark, tables_dir))


def vertex_count_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return degrees.vertex_count_estimate(tables.edge_rows(spark, tables_dir))


# ---------------------------------------------------------------------------
# Delivery quality and stopped runs


def edge_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = tables.read_table(spark, tables_dir, "link_edges").select("seq", "src", "dst", "seen_at")
    return quality.edge_quality_report(spark, rows)


def late_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_deliveries(spark, tables.delivered_edges(spark, tables_dir))


def resume_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.resume_point(tables.rank_saves(spark, tables_dir), tables.run_rounds(spark, tables_dir))


def saved_rounds_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    saves = tables.read_table(spark, tables_dir, "rank_saves").select("round", "id", "rank")
    return jobs.saved_rounds_check(
        saves, tables.run_rounds(spark, tables_dir), _vertex_ids(tables.edge_rows(spark, tables_dir))
    )


# ---------------------------------------------------------------------------
# Rank text


def rank_text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the round-7 vector as text and parse it back."""
    path = scratch_path(spark, "rank-text")
    rank_text.write_rank_text(_saved(spark, tables_dir), path)
    return rank_text.read_rank_text(spark, path)


def rank_text_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flagship ranks as text and read them back."""
    path = scratch_path(spark, "rank-text")
    rank_text.write_rank_text(link_rank(spark, tables_dir), path)
    return rank_text.read_rank_text(spark, path)


# ---------------------------------------------------------------------------
# Edge-list text held in a table


def comment_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_text.drop_comments(tables.link_lines(spark, tables_dir)).select("line_id", "value")


def edge_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.link_lines(spark, tables_dir).select("line_id", "value")
    return edge_text.parse_edges(lines)


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_text.malformed_lines(tables.link_lines(spark, tables_dir))


def line_shape_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_text.line_shape_report(tables.link_lines(spark, tables_dir))


def edge_text_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse all lines into a typed edge table, quarantining malformed lines."""
    root = scratch_path(spark, "ingest")
    edge_text.ingest_edge_text(tables.link_lines(spark, tables_dir), f"{root}/edges",
                               f"{root}/quarantine", f"{root}/counts")
    return spark.read.parquet(f"{root}/edges").select("line_id", "file", "line_no", "src", "dst")


def file_graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: vertices, edges, dead ends, no-in-link vertices, moved ids, self-loops."""
    from linkscore.plans.files import file_graph_summary as summary

    return summary(edge_text.edge_lines(tables.link_lines(spark, tables_dir)))


def link_rank_each_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank every accepted file as its own graph."""
    from linkscore.plans.files import rank_each_file

    return rank_each_file(spark, tables.link_lines(spark, tables_dir), scratch_path(spark, "files"))


def top_ranked_per_file(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most important vertices of each accepted file."""
    from linkscore.plans.files import rank_each_file

    ranked = rank_each_file(spark, tables.link_lines(spark, tables_dir), scratch_path(spark, "files"))
    return jobs.top_k_per_group(ranked, ["file"], k).select("file", "position", "id", "rank")
