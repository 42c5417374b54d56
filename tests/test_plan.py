"""Shape of the per-round physical plan."""

from compare import tables_dir
from linkscore.plans.ranking import (RankOptions, _round_product, iterate, prepare_graph)
from linkscore.session import scratch_path
from linkscore.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _operators(df):
    """Names of the physical operators a round runs; a cached table's scan is
    a leaf, so the plan that filled the cache is not walked."""
    names, stack = [], [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        names.append(node.nodeName())
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return names


def test_round_plan(spark):
    graph = prepare_graph(spark, tables.edges(spark, tables_dir("sf0.001")), dedupe=False)
    try:
        options = RankOptions(rounds=3)
        vec = iterate(graph, options, run_dir=scratch_path(spark, "plan-test"))
        product = _round_product(graph, vec, options)
        ops = _operators(product)
        assert not any("EvalPython" in op for op in ops)
        assert "InMemoryTableScan" in ops
        assert ops.count("Exchange") == 2  # the shipped vector and the partial sums
        plan = _plan(product)
        later = iterate(graph, RankOptions(rounds=6), start=vec,
                        run_dir=scratch_path(spark, "plan-test"))
        plan_later = _plan(_round_product(graph, later, options))
        assert len(plan_later) < 1.2 * len(plan)
    finally:
        graph.release()


def test_only_packed_links_stay_cached(spark):
    graph = prepare_graph(spark, tables.edges(spark, tables_dir("sf0.001")), dedupe=False)
    try:
        assert graph.matrix is None and graph.links.storageLevel.useMemory
        iterate(graph, RankOptions(rounds=1))
        assert not graph.links.storageLevel.useMemory
        assert graph.blocks.pieces.storageLevel.useMemory
    finally:
        graph.release()


def test_filters_reach_the_scan(spark):
    df = tables.edge_rows(spark, tables_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan
    assert "ReadSchema: struct<seq:bigint,src:bigint,dst:bigint>" in plan
