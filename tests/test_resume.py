"""A stopped run resumes from its last committed round and ends where an
uninterrupted run ends."""

import pytest

from compare import tables_dir
from linkscore.plans.jobs import latest_saved_round, resume_saved_run
from linkscore.plans.ranking import RankOptions, iterate, prepare_graph, vector_ranks
from linkscore.session import scratch_path
from linkscore.sources import tables


def test_resume_reproduces_the_uninterrupted_result(spark):
    graph = prepare_graph(spark, tables.edges(spark, tables_dir("sf0.001")), dedupe=False)
    try:
        full = {r["id"]: r["rank"] for r in vector_ranks(graph, iterate(graph, RankOptions(rounds=8))).collect()}
        run = scratch_path(spark, "stopped-run")
        iterate(graph, RankOptions(rounds=5), run_dir=run)
        # A round that was started but never committed leaves no marker.
        spark.range(3).write.parquet(f"{run}/round-0006")
        assert latest_saved_round(spark, run) == 5
        resumed = {r["id"]: r["rank"] for r in resume_saved_run(spark, graph, run, RankOptions(rounds=8)).collect()}
        assert resumed.keys() == full.keys()
        for v in full:
            assert resumed[v] == pytest.approx(full[v], rel=1e-12)
        assert latest_saved_round(spark, run) == 8
    finally:
        graph.release()
