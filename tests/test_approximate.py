"""Jobs whose result is stated by a bound rather than an exact table."""

import pytest
from pyspark.sql import functions as F

import model
from compare import tables_dir
from graphs import edges_df
from linkscore.operators.degrees import vertex_degrees
from linkscore.plans import jobs, queries
from linkscore.sources import tables


def test_vertex_count_estimate_within_two_percent(spark):
    where = tables_dir("sf0.01")
    estimate = queries.vertex_count_estimate(spark, where).first()["estimate"]
    exact = vertex_degrees(tables.edges(spark, where)).count()
    assert abs(estimate - exact) <= 0.02 * exact
    assert estimate == int(estimate)


def test_degree_quantiles_rank_bound(spark):
    where = tables_dir("sf0.01")
    degs = vertex_degrees(tables.edges(spark, where)).collect()
    got = {(r["kind"], r["q"]): r["degree"] for r in queries.degree_quantiles(spark, where).collect()}
    v = len(degs)
    for kind, col in (("out", "out_degree"), ("in", "in_degree")):
        values = sorted(r[col] for r in degs)
        assert got[(kind, 1.0)] == values[-1]
        for q in (0.5, 0.9, 0.99, 0.999):
            d = got[(kind, q)]
            first = values.index(d) + 1
            last = len(values) - values[::-1].index(d)
            target = q * v
            assert first - 0.001 * v <= target <= last + 0.001 * v, (kind, q, d)


PAIRS = [(0, 1), (1, 2), (2, 0), (2, 3), (3, 3), (4, 1), (4, 1), (5, 0), (1, 6), (6, 6), (6, 2)]


def test_tolerance_reaches_the_fixed_point(spark):
    result = jobs.link_rank_tolerance(spark, edges_df(spark, PAIRS)).collect()
    fixed = model.rank(PAIRS, rounds=400)
    rounds = {r["rounds"] for r in result}
    assert len(rounds) == 1 and 0 < rounds.pop() <= 200
    for r in result:
        assert abs(r["rank"] - fixed[r["id"]]) <= 1e-9 * fixed[r["id"]]
    assert sum(r["rank"] for r in result) == pytest.approx(1.0, abs=1e-12)


def test_closed_groups_do_not_slow_the_fixed_point(spark):
    # Pairs that link only to each other and a vertex that links only to itself, fed from outside.
    pairs = [(1, 2), (2, 1), (3, 3), (4, 5), (5, 4), (6, 1), (6, 3), (7, 6), (7, 5), (8, 7)]
    result = jobs.link_rank_tolerance(spark, edges_df(spark, pairs)).collect()
    fixed = model.rank(pairs, rounds=400)
    assert all(abs(r["rank"] - fixed[r["id"]]) <= 1e-9 * fixed[r["id"]] for r in result)
    assert max(r["rounds"] for r in result) <= 40


def test_warm_start_reaches_the_same_fixed_point(spark):
    edges = edges_df(spark, PAIRS)
    # A previous vector that knows only some of the vertices, at another scale.
    previous = spark.createDataFrame([(0, 0.002), (1, 0.003), (2, 0.001), (99, 0.5)], "id long, rank double")
    start = jobs.warm_start_vector(spark, previous, edges)
    assert start.agg(F.sum("rank")).first()[0] == pytest.approx(1.0, abs=1e-12)
    result = jobs.link_rank_tolerance(spark, edges, start=start).collect()
    fixed = model.rank(PAIRS, rounds=400)
    for r in result:
        assert abs(r["rank"] - fixed[r["id"]]) <= 1e-9 * fixed[r["id"]]


def test_both_teleport_rules_share_one_graph(spark, monkeypatch):
    prepared, prepare = [], jobs.prepare_graph
    monkeypatch.setattr(jobs, "prepare_graph", lambda *args, **options: prepared.append(prepare(*args, **options)) or prepared[-1])
    found = {r["id"]: r for r in jobs.ranks_by_teleport(spark, edges_df(spark, PAIRS), rounds=2).collect()}
    assert len(prepared) == 1
    for rule in ("linked", "uniform"):
        expected = model.rank(PAIRS, rounds=2, teleport=rule)
        assert {i: r[f"rank_{rule}"] for i, r in found.items()} == pytest.approx(expected, rel=1e-9)
