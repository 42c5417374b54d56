"""Reference SQL for DuckDB over the input tables registered as views.

Each entry states in plain SQL what one job of :mod:`linkscore.plans.queries`
returns, as an independent check of the Spark implementation.  Ranking
queries unroll the rounds into one materialised CTE per round; the text is
generated once, at import, by :func:`rank_rounds_sql`.
"""

from __future__ import annotations

# Edges: both endpoints present, one row per distinct seq (copies are equal).
EDGES_CTE = """edges AS MATERIALIZED (
  SELECT DISTINCT seq, src, dst FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"""

VERTICES_CTE = """v AS MATERIALIZED (SELECT src AS id FROM edges UNION SELECT dst FROM edges)"""

DEGREES_CTE = """deg AS MATERIALIZED (
  SELECT v.id,
         coalesce(o.c, 0)::BIGINT AS out_degree,
         coalesce(i.c, 0)::BIGINT AS in_degree
  FROM v
  LEFT JOIN (SELECT src, count(*) AS c FROM edges GROUP BY src) o ON o.src = v.id
  LEFT JOIN (SELECT dst, count(*) AS c FROM edges GROUP BY dst) i ON i.dst = v.id)"""

SAVED_CTE = """saved AS MATERIALIZED (
  SELECT DISTINCT id, rank FROM rank_saves WHERE round = {round})"""


def _weight(precision: str, groups: str = "") -> str:
    part = f"PARTITION BY {groups}src" if groups else "PARTITION BY src"
    if precision == "float64":
        return f"1.0::DOUBLE / count(*) OVER ({part})"
    return f"(1.0::DOUBLE / count(*) OVER ({part}))::FLOAT::VARCHAR::DOUBLE"


def rank_rounds_sql(*, rounds: int = 20, beta: float = 0.8, teleport: str = "linked",
                    precision: str = "float32", edges_cte: str = EDGES_CTE,
                    vertices_cte: str | None = None, n_sql: str | None = None,
                    start: str = "uniform", start_round: int = 0, group: str | None = None,
                    extra_ctes: str | None = None, select: str = "SELECT {g}id, rank FROM r{last}") -> str:
    """The whole ranking as one DuckDB query.

    ``edges_cte`` defines ``edges(seq, src, dst)`` (plus ``group`` when
    several graphs are ranked side by side); ``vertices_cte`` defines
    ``v(id)``; ``n_sql`` gives the vertex count per graph as ``n``.
    ``start="saved"`` starts from ``saved(id, rank)`` (absent vertices 0).
    ``extra_ctes`` adds definitions that may use ``v`` and ``edges``.
    """
    g = f"{group}, " if group else ""
    on_g = (lambda a, b: f"{a}.{group} = {b}.{group} AND ") if group else (lambda a, b: "")
    vertices_cte = vertices_cte or (
        f"v AS MATERIALIZED (SELECT {g}src AS id FROM edges UNION SELECT {g}dst FROM edges)"
    )
    n_sql = n_sql or (
        f"SELECT {g}count(*)::DOUBLE AS n FROM v" + (f" GROUP BY {group}" if group else "")
    )
    b = f"{float(beta)!r}::DOUBLE"
    parts = [
        edges_cte,
        vertices_cte,
        f"p AS MATERIALIZED ({n_sql})",
        f"vp AS MATERIALIZED (SELECT v.*, p.n FROM v JOIN p ON {on_g('v', 'p')}TRUE)",
        f"m AS MATERIALIZED (SELECT {g}src, dst, {_weight(precision, g)} AS weight FROM edges)",
    ]
    if extra_ctes:
        parts.append(extra_ctes)
    r0 = f"r{start_round}"
    vg = f"vp.{group}, " if group else ""
    if start == "uniform":
        parts.append(f"{r0} AS MATERIALIZED (SELECT {vg}vp.id, 1.0::DOUBLE / vp.n AS rank FROM vp)")
    else:
        parts.append(
            f"{r0} AS MATERIALIZED (SELECT {vg}vp.id, coalesce(s.rank, 0.0) AS rank "
            f"FROM vp LEFT JOIN saved s ON s.id = vp.id)"
        )
    last = start_round + rounds
    for t in range(start_round + 1, last + 1):
        prev = f"r{t - 1}"
        parts.append(
            f"x{t} AS MATERIALIZED (SELECT {'m.' + group + ', ' if group else ''}m.dst AS id, "
            f"sum(r.rank * m.weight) AS x FROM m JOIN {prev} r ON {on_g('m', 'r')}m.src = r.id "
            f"GROUP BY {'m.' + group + ', ' if group else ''}m.dst)"
        )
        if teleport == "linked":
            parts.append(
                f"y{t} AS MATERIALIZED (SELECT {'x.' + group + ', ' if group else ''}x.id, "
                f"{b} * x.x + (1 - {b}) / p.n AS y FROM x{t} x JOIN p ON {on_g('x', 'p')}TRUE)"
            )
        else:
            parts.append(
                f"y{t} AS MATERIALIZED (SELECT {'vp.' + group + ', ' if group else ''}vp.id, "
                f"{b} * coalesce(x.x, 0.0) + (1 - {b}) / vp.n AS y FROM vp LEFT JOIN x{t} x "
                f"ON {on_g('vp', 'x')}vp.id = x.id)"
            )
        parts.append(
            f"s{t} AS MATERIALIZED (SELECT {'p.' + group + ', ' if group else ''}"
            f"coalesce(sum(y.y), 0.0) AS s FROM p LEFT JOIN y{t} y ON {on_g('p', 'y')}TRUE"
            + (f" GROUP BY p.{group})" if group else ")")
        )
        parts.append(
            f"r{t} AS MATERIALIZED (SELECT {'vp.' + group + ', ' if group else ''}vp.id, "
            f"coalesce(y.y, 0.0) + (1 - s.s) / vp.n AS rank FROM vp "
            f"LEFT JOIN y{t} y ON {on_g('vp', 'y')}vp.id = y.id "
            f"JOIN s{t} s ON {on_g('vp', 's')}TRUE)"
        )
    body = "WITH " + ",\n".join(parts) + "\n"
    return body + select.format(g=g, last=last)


LINK_RANK_SQL = rank_rounds_sql()

LINK_RANK_UNIFORM_TELEPORT_SQL = rank_rounds_sql(teleport="uniform")

LINK_RANK_FLOAT64_SQL = rank_rounds_sql(precision="float64")

LINK_RANK_CUSTOM_SQL = rank_rounds_sql(beta=0.85, rounds=30)

LINK_RANK_STEP_SQL = rank_rounds_sql(
    rounds=1, start="saved", edges_cte=EDGES_CTE + ",\n" + SAVED_CTE.format(round=7)
)

LINK_RANK_RESUME_SQL = rank_rounds_sql(
    rounds=13, start="saved", start_round=7,
    edges_cte=EDGES_CTE + ",\n" + SAVED_CTE.format(round=7),
)

RANK_TRAJECTORY_SQL = rank_rounds_sql(
    select=" UNION ALL ".join(f"SELECT id, {t}::INTEGER AS round, rank FROM r{t}" for t in range(1, 21))
)

LEAK_BY_ROUND_SQL = rank_rounds_sql(
    extra_ctes=DEGREES_CTE,
    select=" UNION ALL ".join(
        f"SELECT {t}::INTEGER AS round, (SELECT s FROM s{t}) AS mass, 1 - (SELECT s FROM s{t}) AS leaked, "
        f"(SELECT coalesce(sum(r.rank), 0.0) FROM r{t - 1} r JOIN deg d ON d.id = r.id "
        f"WHERE d.out_degree = 0) AS dead_end_mass, "
        f"(SELECT sum(abs(a.rank - b.rank)) FROM r{t} a JOIN r{t - 1} b ON a.id = b.id) AS delta_l1"
        for t in range(1, 21)
    ),
)

RANK_COMPARE_TELEPORT_SQL = (
    "WITH lk AS (" + LINK_RANK_SQL + "), un AS (" + LINK_RANK_UNIFORM_TELEPORT_SQL + ")\n"
    "SELECT lk.id, lk.rank AS rank_linked, un.rank AS rank_uniform, "
    "(lk.rank - un.rank) / un.rank AS rel_diff FROM lk JOIN un USING (id)"
)

TOP_RANKED_SQL = (
    "WITH r AS (" + LINK_RANK_SQL + "),\n" + EDGES_CTE + ",\n" + VERTICES_CTE + ",\n" + DEGREES_CTE
    + "\nSELECT * FROM (SELECT row_number() OVER (ORDER BY r.rank DESC, r.id)::INTEGER AS position, "
    "r.id, r.rank, d.out_degree, d.in_degree FROM r JOIN deg d USING (id)) WHERE position <= 100"
)

GRAPH_PROFILE_SQL = (
    "WITH r AS (" + LINK_RANK_SQL + "),\n" + EDGES_CTE + ",\n" + VERTICES_CTE + ",\n" + DEGREES_CTE
    + "\nSELECT (SELECT count(*) FROM deg)::BIGINT AS n_vertices, "
    "(SELECT count(*) FROM edges)::BIGINT AS n_edges, "
    "(SELECT count(*) FROM deg WHERE out_degree = 0)::BIGINT AS n_dead_ends, "
    "(SELECT count(*) FROM deg WHERE in_degree = 0)::BIGINT AS n_no_in_link, "
    "((SELECT count(*) FROM edges) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges)))::BIGINT AS n_repeats, "
    "(SELECT count(*) FROM edges WHERE src = dst)::BIGINT AS n_self_loops, "
    "(SELECT id FROM r ORDER BY rank DESC, id LIMIT 1) AS top_id, "
    "(SELECT rank FROM r ORDER BY rank DESC, id LIMIT 1) AS top_rank"
)

# Padded ranking: n = distinct ids + 1000; padding = the highest n - V free slots.
PADDED_VERTICES = """v0 AS MATERIALIZED (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
nn AS MATERIALIZED (SELECT count(*) + {extra} AS n, count(*) AS nv FROM v0),
free AS MATERIALIZED (
  SELECT r.range AS slot FROM nn, range(nn.n) r
  WHERE r.range NOT IN (SELECT id FROM v0)),
pad AS MATERIALIZED (
  SELECT slot AS id FROM (SELECT slot, row_number() OVER (ORDER BY slot DESC) AS k FROM free)
  WHERE k <= (SELECT n - nv FROM nn)),
v AS MATERIALIZED (SELECT id FROM v0 UNION ALL SELECT id FROM pad)"""

LINK_RANK_PADDED_SQL = rank_rounds_sql(
    edges_cte=EDGES_CTE,
    vertices_cte=PADDED_VERTICES.format(extra=1000),
    n_sql="SELECT n::DOUBLE AS n FROM nn",
)

BASKET_EDGES = """edges AS MATERIALIZED (
  SELECT row_number() OVER () AS seq, src, dst FROM (
    SELECT l_partkey AS src,
           lead(l_partkey) OVER (PARTITION BY l_orderkey
               ORDER BY l_linenumber ASC NULLS FIRST, l_partkey ASC NULLS FIRST,
                        l_quantity ASC NULLS FIRST) AS dst
    FROM lineitem) t
  WHERE src IS NOT NULL AND dst IS NOT NULL)"""

BASKET_LINK_RANK_SQL = rank_rounds_sql(
    edges_cte=BASKET_EDGES,
    vertices_cte=PADDED_VERTICES.replace("count(*) + {extra} AS n", "(SELECT count(*) FROM part) AS n"),
    n_sql="SELECT n::DOUBLE AS n FROM nn",
)

HANDOFF_EDGES = """edges AS MATERIALIZED (
  SELECT row_number() OVER () AS seq, src, dst FROM (
    SELECT user_id AS src,
           lead(user_id) OVER (PARTITION BY event_type ORDER BY ts, event_id, user_id) AS dst
    FROM events
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL) t
  WHERE dst IS NOT NULL)"""

HANDOFF_LINK_RANK_SQL = rank_rounds_sql(
    edges_cte=HANDOFF_EDGES,
    vertices_cte=PADDED_VERTICES.replace(
        "count(*) + {extra} AS n",
        "(SELECT max(user_id) + 1 FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL "
        "AND event_type IS NOT NULL) AS n",
    ),
    n_sql="SELECT n::DOUBLE AS n FROM nn",
)

# Edge-list text: strict line shape (ASCII whitespace, ASCII digits, 64-bit ids).
WS = "[ \\t\\n\\x0B\\f\\r]"
EDGE_LINE_SQL = (
    "(NOT starts_with(value, '#') AND regexp_full_match(value, "
    "'[+-]?[0-9]+" + WS + "+[+-]?[0-9]+(" + WS + ".*)?', 's') "
    "AND TRY_CAST(regexp_extract(value, '^([^ \\t\\n\\x0B\\f\\r]*)', 1) AS BIGINT) IS NOT NULL "
    "AND TRY_CAST(regexp_extract(value, '^[^ \\t\\n\\x0B\\f\\r]*" + WS + "+([^ \\t\\n\\x0B\\f\\r]*)', 1) "
    "AS BIGINT) IS NOT NULL)"
)
SRC_SQL = "TRY_CAST(regexp_extract(value, '^([^ \\t\\n\\x0B\\f\\r]*)', 1) AS BIGINT)"
DST_SQL = (
    "TRY_CAST(regexp_extract(value, '^[^ \\t\\n\\x0B\\f\\r]*" + WS
    + "+([^ \\t\\n\\x0B\\f\\r]*)', 1) AS BIGINT)"
)
TOKEN_OK = "regexp_full_match({t}, '[+-]?[0-9]+')"

FILE_EDGES = (
    "edges AS MATERIALIZED (SELECT file, line_id AS seq, " + SRC_SQL + " AS src, " + DST_SQL
    + " AS dst FROM link_lines WHERE " + EDGE_LINE_SQL
    + " AND file NOT IN (SELECT file FROM link_lines WHERE NOT starts_with(value, '#') AND NOT "
    + EDGE_LINE_SQL + "))"
)

LINK_RANK_EACH_FILE_SQL = rank_rounds_sql(edges_cte=FILE_EDGES, group="file")

TOP_RANKED_PER_FILE_SQL = (
    "SELECT file, position, id, rank FROM (SELECT file, id, rank, "
    "row_number() OVER (PARTITION BY file ORDER BY rank DESC, id)::INTEGER AS position FROM ("
    + LINK_RANK_EACH_FILE_SQL + ")) WHERE position <= 10"
)

LINK_RANK_FILE_SQL = rank_rounds_sql(
    edges_cte=(
        "shape AS (SELECT file, count(*) FILTER (WHERE " + EDGE_LINE_SQL + ") AS edges, "
        "count(*) FILTER (WHERE NOT starts_with(value, '#') AND NOT " + EDGE_LINE_SQL + ") AS bad "
        "FROM link_lines GROUP BY file),\n"
        "chosen AS (SELECT file FROM shape WHERE bad = 0 AND edges > 0 ORDER BY edges DESC, file LIMIT 1),\n"
        "edges AS MATERIALIZED (SELECT line_id AS seq, " + SRC_SQL + " AS src, " + DST_SQL
        + " AS dst FROM link_lines WHERE file = (SELECT file FROM chosen) AND " + EDGE_LINE_SQL + ")"
    )
)

REFERENCE_SQL: dict[str, str] = {
    "link_rank": LINK_RANK_SQL,
    "rank_decode": LINK_RANK_SQL,
    "rank_text_read": LINK_RANK_SQL,
    "link_rank_stream": LINK_RANK_SQL,
    "link_rank_uniform_teleport": LINK_RANK_UNIFORM_TELEPORT_SQL,
    "link_rank_float64": LINK_RANK_FLOAT64_SQL,
    "link_rank_custom": LINK_RANK_CUSTOM_SQL,
    "link_rank_step": LINK_RANK_STEP_SQL,
    "link_rank_resume": LINK_RANK_RESUME_SQL,
    "link_rank_padded": LINK_RANK_PADDED_SQL,
    "rank_trajectory": RANK_TRAJECTORY_SQL,
    "leak_by_round": LEAK_BY_ROUND_SQL,
    "rank_compare_teleport": RANK_COMPARE_TELEPORT_SQL,
    "top_ranked": TOP_RANKED_SQL,
    "graph_profile": GRAPH_PROFILE_SQL,
    "basket_link_rank": BASKET_LINK_RANK_SQL,
    "handoff_link_rank": HANDOFF_LINK_RANK_SQL,
    "link_rank_each_file": LINK_RANK_EACH_FILE_SQL,
    "top_ranked_per_file": TOP_RANKED_PER_FILE_SQL,
    "link_rank_file": LINK_RANK_FILE_SQL,
    "out_degree": f"WITH {EDGES_CTE}\nSELECT src, count(*)::BIGINT AS out_degree FROM edges GROUP BY src",
    "in_degree": f"WITH {EDGES_CTE}\nSELECT dst, count(*)::BIGINT AS in_degree FROM edges GROUP BY dst",
    "dead_ends": f"WITH {EDGES_CTE}, {VERTICES_CTE}, {DEGREES_CTE}\n"
                 "SELECT id, in_degree FROM deg WHERE out_degree = 0",
    "no_in_link_vertices": f"WITH {EDGES_CTE}, {VERTICES_CTE}, {DEGREES_CTE}\n"
                           "SELECT id, out_degree FROM deg WHERE in_degree = 0",
    "self_loops": f"WITH {EDGES_CTE}\nSELECT src AS id, count(*) FILTER (WHERE src = dst)::BIGINT AS loops, "
                  "count(*)::BIGINT AS out_degree FROM edges GROUP BY src HAVING count(*) FILTER (WHERE src = dst) > 0",
    "parallel_edges": f"WITH {EDGES_CTE}\nSELECT src, dst, count(*)::BIGINT AS copies, min(seq) AS first_seq "
                      "FROM edges GROUP BY src, dst HAVING count(*) >= 2",
    "hub_sources": f"WITH {EDGES_CTE}\nSELECT * FROM (SELECT row_number() OVER (ORDER BY count(*) DESC, src)::INTEGER "
                   "AS position, src AS id, count(*)::BIGINT AS out_degree, "
                   "count(*)::DOUBLE / (SELECT count(*) FROM edges) AS share FROM edges GROUP BY src) "
                   "WHERE position <= 20",
    "degree_histogram": f"WITH {EDGES_CTE}, {VERTICES_CTE}, {DEGREES_CTE}\n"
                        "SELECT 'out' AS kind, out_degree AS degree, count(*)::BIGINT AS vertices FROM deg GROUP BY 2 "
                        "UNION ALL SELECT 'in', in_degree, count(*)::BIGINT FROM deg GROUP BY 2",
    "transition_matrix": f"WITH {EDGES_CTE}\nSELECT seq, src, dst, {_weight('float32')} AS weight FROM edges",
    "matrix_row_expand": f"WITH {EDGES_CTE}\nSELECT src, dst, {_weight('float32')} AS weight FROM edges",
    "in_adjacency": f"WITH {EDGES_CTE}, m AS (SELECT src, dst, {_weight('float32')} AS weight FROM edges)\n"
                    "SELECT dst, count(*)::BIGINT AS n_entries, "
                    "list({'src': src, 'weight': weight} ORDER BY src, weight) AS entries FROM m GROUP BY dst",
    "out_adjacency": f"WITH {EDGES_CTE}\nSELECT src AS id, list(dst ORDER BY dst) AS targets FROM edges GROUP BY src",
    "sparse_matvec": f"WITH {EDGES_CTE}, {SAVED_CTE.format(round=7)}, "
                     f"m AS (SELECT src, dst, {_weight('float32')} AS weight FROM edges)\n"
                     "SELECT m.dst AS id, sum(coalesce(s.rank, 0.0) * m.weight) AS rank "
                     "FROM m LEFT JOIN saved s ON s.id = m.src GROUP BY m.dst",
    "damping_teleport": f"WITH {EDGES_CTE}, {VERTICES_CTE}, {SAVED_CTE.format(round=7)}, "
                        f"m AS (SELECT src, dst, {_weight('float32')} AS weight FROM edges)\n"
                        "SELECT m.dst AS id, 0.8::DOUBLE * sum(coalesce(s.rank, 0.0) * m.weight) "
                        "+ (1 - 0.8::DOUBLE) / (SELECT count(*) FROM v) AS rank "
                        "FROM m LEFT JOIN saved s ON s.id = m.src GROUP BY m.dst",
    "rank_scatter": f"WITH {EDGES_CTE}, {SAVED_CTE.format(round=7)}\n"
                    "SELECT e.seq, e.src, e.dst, s.rank FROM edges e JOIN saved s ON s.id = e.src",
    "rank_attach_links": f"WITH {EDGES_CTE}, {VERTICES_CTE}, {SAVED_CTE.format(round=7)}\n"
                         "SELECT s.id, s.rank, coalesce((SELECT list(e.dst ORDER BY e.dst) FROM edges e "
                         "WHERE e.src = s.id), []::BIGINT[]) AS targets FROM saved s WHERE s.id IN (SELECT id FROM v)",
    "rank_init": f"WITH {EDGES_CTE}, {VERTICES_CTE}\nSELECT id, 1.0::DOUBLE / (SELECT count(*) FROM v) AS rank FROM v",
    "rank_mass": f"WITH {SAVED_CTE.format(round=7)}\nSELECT coalesce(sum(rank), 0.0) AS mass FROM saved",
    "rank_fill_missing": f"WITH {EDGES_CTE}, {VERTICES_CTE}, {SAVED_CTE.format(round=8)}\n"
                         "SELECT v.id, coalesce(s.rank, 0.0) AS rank FROM v LEFT JOIN saved s USING (id)",
    "leak_redistribute": f"WITH {EDGES_CTE}, {VERTICES_CTE}, {SAVED_CTE.format(round=7)},\n"
                         "y AS (SELECT v.id, coalesce(s.rank, 0.0) AS rank FROM v LEFT JOIN saved s USING (id))\n"
                         "SELECT id, rank + (1 - (SELECT sum(rank) FROM y)) / (SELECT count(*) FROM y) AS rank FROM y",
    "rank_text_sink": f"WITH {SAVED_CTE.format(round=7)}\nSELECT id, rank FROM saved",
    "rank_round_delta": "WITH s AS (SELECT DISTINCT round, id, rank FROM rank_saves),\n"
                        "rr AS (SELECT round, row_number() OVER (ORDER BY round DESC) AS k "
                        "FROM (SELECT DISTINCT round FROM s))\n"
                        "SELECT a.id, a.rank AS rank_a, b.rank AS rank_b, b.rank - a.rank AS change "
                        "FROM s a JOIN s b ON a.id = b.id "
                        "WHERE a.round = (SELECT round FROM rr WHERE k = 2) AND b.round = (SELECT round FROM rr WHERE k = 1)",
    "vertex_set": f"WITH {EDGES_CTE}, {VERTICES_CTE},\n"
                  "ends AS (SELECT src AS id, seq, 0 AS side FROM edges UNION ALL SELECT dst, seq, 1 FROM edges),\n"
                  "first AS (SELECT id, min(seq) AS first_seq FROM ends GROUP BY id)\n"
                  "SELECT f.id, f.first_seq, CASE WHEN min(e.side) = 0 THEN 'src' ELSE 'dst' END AS first_side, "
                  "(f.id >= 0 AND f.id < (SELECT count(*) FROM v)) AS in_range "
                  "FROM first f JOIN ends e ON e.id = f.id AND e.seq = f.first_seq GROUP BY f.id, f.first_seq",
    "capacity_check": f"WITH {EDGES_CTE}, {VERTICES_CTE}\nSELECT count(*)::BIGINT AS n_vertices, "
                      "10876::BIGINT AS capacity, count(*) <= 10876 AS fits FROM v",
    "free_slots": f"WITH {EDGES_CTE}, {VERTICES_CTE}\nSELECT r.range AS slot FROM range((SELECT count(*) FROM v)) r "
                  "WHERE r.range NOT IN (SELECT id FROM v)",
    "vertex_clustering": f"""WITH {EDGES_CTE}, {VERTICES_CTE},
near AS MATERIALIZED (
  SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
counts AS (SELECT a AS id, count(*) AS neighbours FROM near GROUP BY a),
linked AS (
  SELECT x.a AS id, count(*) AS triangles
  FROM near x JOIN near y ON y.a = x.a AND x.b < y.b JOIN near z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT v.id, coalesce(neighbours, 0)::BIGINT AS neighbours, coalesce(triangles, 0)::BIGINT AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM v LEFT JOIN counts ON counts.id = v.id LEFT JOIN linked ON linked.id = v.id""",
    "vertex_slot_map": f"WITH {EDGES_CTE}, {VERTICES_CTE},\n"
                       "ends AS (SELECT src AS id, 2 * seq AS pos FROM edges UNION ALL SELECT dst, 2 * seq + 1 FROM edges),\n"
                       "seen AS (SELECT id, min(pos) AS pos FROM ends GROUP BY id),\n"
                       "moved AS (SELECT id, row_number() OVER (ORDER BY pos, id) AS k FROM seen "
                       "WHERE id < 0 OR id >= (SELECT count(*) FROM v)),\n"
                       "slots AS (SELECT r.range AS slot, row_number() OVER (ORDER BY r.range) AS k "
                       "FROM range((SELECT count(*) FROM v)) r WHERE r.range NOT IN (SELECT id FROM v))\n"
                       "SELECT id, slot FROM moved JOIN slots USING (k)",
    "resume_point": "WITH saved AS (SELECT DISTINCT round FROM rank_saves),\n"
                    "ok AS (SELECT coalesce(max(round), 0) AS r FROM saved WHERE round IN "
                    "(SELECT round FROM run_rounds WHERE status = 'committed'))\n"
                    "SELECT r::INTEGER AS resume_round, (20 - r)::INTEGER AS rounds_left, "
                    "(SELECT count(*) FROM saved WHERE round > r)::INTEGER AS skipped_rounds FROM ok",
    "saved_rounds_check": f"WITH {EDGES_CTE}, {VERTICES_CTE},\n"
                          "d AS (SELECT DISTINCT round, id, rank FROM rank_saves)\n"
                          "SELECT round::INTEGER AS round, "
                          "(SELECT count(*) FROM rank_saves s WHERE s.round = d.round)::BIGINT AS rows, "
                          "count(*)::BIGINT AS ids, "
                          "((SELECT count(*) FROM rank_saves s WHERE s.round = d.round) - count(*))::BIGINT AS repeated_rows, "
                          "count(*) FILTER (WHERE id IN (SELECT id FROM v))::BIGINT AS covered, "
                          "((SELECT count(*) FROM v) - count(*) FILTER (WHERE id IN (SELECT id FROM v)))::BIGINT AS missing, "
                          "count(*) FILTER (WHERE id NOT IN (SELECT id FROM v))::BIGINT AS extra, "
                          "sum(rank) AS mass, "
                          "round IN (SELECT round FROM run_rounds WHERE status = 'committed') AS committed "
                          "FROM d GROUP BY round",
    "edge_upsert": "SELECT DISTINCT seq, src, dst, seen_at FROM link_edges",
    "edge_stream_ingest": "SELECT DISTINCT seq, src, dst, seen_at FROM link_edges",
    "link_bursts": """WITH e AS (
  SELECT DISTINCT seq, src, dst, seen_at FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND seen_at IS NOT NULL),
marked AS (
  SELECT *, coalesce(seen_at - lag(seen_at) OVER (PARTITION BY src ORDER BY seen_at, seq) >= INTERVAL 6 HOUR, true) AS opens FROM e),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY src ORDER BY seen_at, seq ROWS UNBOUNDED PRECEDING) AS burst FROM marked)
SELECT src, min(seen_at) AS started_at, max(seen_at) AS ended_at, count(*) AS links, count(DISTINCT dst) AS targets
FROM numbered GROUP BY src, burst""",
    "degree_stream": f"WITH {EDGES_CTE}, {VERTICES_CTE}, {DEGREES_CTE}\nSELECT id, out_degree, in_degree FROM deg",
    "late_edges": "WITH d AS (SELECT DISTINCT seq, src, dst, seen_at FROM link_edges),\n"
                  "m AS (SELECT *, max(seen_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d)\n"
                  "SELECT seq, src, dst, seen_at, (epoch_us(prior) - epoch_us(seen_at))::BIGINT AS lag_us "
                  "FROM m WHERE seen_at < prior",
    "edge_quality_report": "WITH d AS (SELECT DISTINCT seq, src, dst, seen_at FROM link_edges),\n"
                           "m AS (SELECT *, max(seen_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d)\n"
                           "SELECT (SELECT count(*) FROM link_edges)::BIGINT AS rows, count(*)::BIGINT AS deliveries, "
                           "((SELECT count(*) FROM link_edges) - count(*))::BIGINT AS repeated_rows, "
                           "count(*) FILTER (WHERE src IS NULL)::BIGINT AS null_src, "
                           "count(*) FILTER (WHERE dst IS NULL)::BIGINT AS null_dst, "
                           "count(*) FILTER (WHERE seen_at IS NULL)::BIGINT AS null_seen_at, "
                           "count(*) FILTER (WHERE src IS NOT NULL AND dst IS NOT NULL)::BIGINT AS edges, "
                           "count(*) FILTER (WHERE src = dst)::BIGINT AS self_loops, "
                           "count(*) FILTER (WHERE seen_at < prior)::BIGINT AS late FROM m",
    "comment_filter": "SELECT line_id, value FROM link_lines WHERE NOT starts_with(value, '#')",
    "edge_parse": "SELECT line_id, "
                  "CASE WHEN " + TOKEN_OK.format(t="regexp_extract(value, '^([^ \\t\\n\\x0B\\f\\r]*)', 1)")
                  + " THEN " + SRC_SQL + " END AS src, "
                  "CASE WHEN " + TOKEN_OK.format(
                      t="regexp_extract(value, '^[^ \\t\\n\\x0B\\f\\r]*" + WS + "+([^ \\t\\n\\x0B\\f\\r]*)', 1)")
                  + " THEN " + DST_SQL + " END AS dst "
                  "FROM link_lines WHERE NOT starts_with(value, '#')",
    "malformed_lines": "SELECT line_id, file, line_no, value FROM link_lines "
                       "WHERE NOT starts_with(value, '#') AND NOT " + EDGE_LINE_SQL,
    "edge_text_ingest": "SELECT line_id, file, line_no, " + SRC_SQL + " AS src, " + DST_SQL + " AS dst "
                        "FROM link_lines WHERE " + EDGE_LINE_SQL,
    "edge_list_scan": "SELECT file, line_no, value FROM link_lines",
    "line_shape_report": "SELECT file, count(*)::BIGINT AS lines, "
                         "count(*) FILTER (WHERE starts_with(value, '#'))::BIGINT AS comments, "
                         "count(*) FILTER (WHERE " + EDGE_LINE_SQL + ")::BIGINT AS edges, "
                         "count(*) FILTER (WHERE NOT starts_with(value, '#') AND NOT " + EDGE_LINE_SQL + ")::BIGINT AS malformed, "
                         "max(length(value))::BIGINT AS max_chars, "
                         "count(*) FILTER (WHERE NOT starts_with(value, '#') AND NOT " + EDGE_LINE_SQL + ") = 0 AS accepted "
                         "FROM link_lines GROUP BY file",
    "file_graph_summary": "WITH e AS (SELECT file, " + SRC_SQL + " AS src, " + DST_SQL + " AS dst FROM link_lines WHERE "
                          + EDGE_LINE_SQL + "),\n"
                          "v AS (SELECT file, src AS id FROM e UNION SELECT file, dst FROM e),\n"
                          "d AS (SELECT v.file, v.id, "
                          "(SELECT count(*) FROM e WHERE e.file = v.file AND e.src = v.id) AS o, "
                          "(SELECT count(*) FROM e WHERE e.file = v.file AND e.dst = v.id) AS i FROM v),\n"
                          "n AS (SELECT file, count(*) AS nv FROM v GROUP BY file)\n"
                          "SELECT d.file, n.nv::BIGINT AS n_vertices, "
                          "(SELECT count(*) FROM e WHERE e.file = d.file)::BIGINT AS n_edges, "
                          "count(*) FILTER (WHERE o = 0)::BIGINT AS n_dead_ends, "
                          "count(*) FILTER (WHERE i = 0)::BIGINT AS n_no_in_link, "
                          "count(*) FILTER (WHERE d.id < 0 OR d.id >= n.nv)::BIGINT AS n_moved, "
                          "(SELECT count(*) FROM e WHERE e.file = d.file AND e.src = e.dst)::BIGINT AS n_self_loops "
                          "FROM d JOIN n USING (file) GROUP BY d.file, n.nv",
}

# Slot-dependent tables: the slot of an id is itself when in range, else its slot-map entry.
_SLOT_MAP_BODY = REFERENCE_SQL["vertex_slot_map"].split("\nSELECT id, slot FROM moved JOIN slots USING (k)")[0]

REFERENCE_SQL["edge_encode"] = (
    _SLOT_MAP_BODY + ",\nsm AS (SELECT id, slot FROM moved JOIN slots USING (k))\n"
    "SELECT e.seq, coalesce(a.slot, e.src) AS src, coalesce(b.slot, e.dst) AS dst "
    "FROM edges e LEFT JOIN sm a ON a.id = e.src LEFT JOIN sm b ON b.id = e.dst"
)

REFERENCE_SQL["graph_tables_store"] = (
    _SLOT_MAP_BODY + ",\nsm AS (SELECT id, slot FROM moved JOIN slots USING (k))\n"
    f"SELECT e.seq, e.src, e.dst, {_weight('float32')} AS weight, "
    "coalesce(a.slot, e.src) AS src_slot, coalesce(b.slot, e.dst) AS dst_slot "
    "FROM edges e LEFT JOIN sm a ON a.id = e.src LEFT JOIN sm b ON b.id = e.dst"
)

REFERENCE_SQL["graph_prepare"] = (
    _SLOT_MAP_BODY + f",\nsm AS (SELECT id, slot FROM moved JOIN slots USING (k)),\n{DEGREES_CTE}\n"
    "SELECT d.id, coalesce(sm.slot, d.id) AS slot, d.out_degree, d.in_degree "
    "FROM deg d LEFT JOIN sm USING (id)"
)

REFERENCE_SQL["rank_with_degrees"] = (
    "WITH r AS (" + LINK_RANK_SQL + "),\ng AS (" + REFERENCE_SQL["graph_prepare"] + ")\n"
    "SELECT g.id, g.slot, g.out_degree, g.in_degree, r.rank FROM g JOIN r USING (id)"
)

REFERENCE_SQL["related_vertices"] = (
    "WITH l AS (SELECT DISTINCT src, dst FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL),\n"
    "n AS (SELECT dst, count(*) AS linkers FROM l GROUP BY dst),\n"
    "p AS (SELECT a.dst AS id, b.dst AS related, count(*) AS common FROM l a JOIN l b USING (src) "
    "WHERE a.dst <> b.dst GROUP BY a.dst, b.dst HAVING count(*) > 1),\n"
    "s AS (SELECT p.*, common / (x.linkers + y.linkers - common) AS similarity "
    "FROM p JOIN n x ON x.dst = p.id JOIN n y ON y.dst = p.related)\n"
    "SELECT id, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, related)::INT AS place, "
    "related, common, similarity FROM s QUALIFY place <= 10"
)
