"""Laws the ranking must obey whatever the input layout."""

import random

import pytest
from pyspark.sql import functions as F

from compare import tables_dir
from graphs import edges_df, ranks_by_id
from linkscore.plans.ranking import RankOptions, link_rank, prepare_graph, rank_prepared
from linkscore.sources import tables

PAIRS = [(0, 1), (1, 2), (2, 0), (2, 3), (3, 3), (4, 1), (4, 1), (5, 0), (1, 6)]


def test_relabel_and_reorder(spark):
    base = ranks_by_id(link_rank(spark, edges_df(spark, PAIRS)))
    relabel = {v: 10 ** 12 - 7 * v for v in range(7)}
    shuffled = [(relabel[u], relabel[v]) for u, v in PAIRS]
    random.Random(3).shuffle(shuffled)
    other = ranks_by_id(link_rank(spark, edges_df(spark, shuffled).repartition(5)))
    for v, r in base.items():
        assert other[relabel[v]] == pytest.approx(r, rel=1e-12)


def test_teleport_rules_agree_when_all_vertices_are_linked(spark):
    cyc = [(0, 1), (1, 2), (2, 0), (0, 2), (2, 2)]
    a = ranks_by_id(link_rank(spark, edges_df(spark, cyc)))
    b = ranks_by_id(link_rank(spark, edges_df(spark, cyc), RankOptions(teleport="uniform")))
    for v in a:
        assert a[v] == pytest.approx(b[v], rel=1e-12)


def test_salted_hub_gives_the_same_ranks(spark):
    edges = tables.edges(spark, tables_dir("sf0.001"))
    plain = prepare_graph(spark, edges, dedupe=False, partitions=8)
    salted = prepare_graph(spark, edges, dedupe=False, min_hot_rows=50, partitions=8)
    try:
        assert plain.hot.empty and not salted.hot.empty
        a = {r["id"]: r["rank"] for r in rank_prepared(plain, RankOptions(rounds=5)).collect()}
        b = {r["id"]: r["rank"] for r in rank_prepared(salted, RankOptions(rounds=5)).collect()}
        assert a.keys() == b.keys()
        for v in a:
            assert b[v] == pytest.approx(a[v], rel=1e-12)
    finally:
        plain.release()
        salted.release()


def test_ranks_sum_to_one_with_repeated_deliveries(spark):
    rows = tables.edge_rows(spark, tables_dir("sf0.001"))
    doubled = rows.unionByName(rows)
    ranks = link_rank(spark, doubled)
    once = link_rank(spark, rows)
    assert ranks.count() == once.count()
    assert ranks.agg(F.sum("rank")).first()[0] == pytest.approx(1.0, abs=1e-9)
