"""Ranks of random multigraphs against the plain-Python model."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from graphs import edges_df, ranks_by_id
from linkscore.plans.ranking import RankOptions, link_rank

ids = st.sampled_from([-5, 0, 1, 2, 3, 7, 40, 2 ** 40])
graphs = st.lists(st.tuples(ids, ids), min_size=1, max_size=25)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(pairs=graphs, teleport=st.sampled_from(["linked", "uniform"]),
       precision=st.sampled_from(["float32", "float64"]))
def test_random_multigraphs(spark, pairs, teleport, precision):
    options = RankOptions(rounds=7, teleport=teleport, precision=precision)
    got = ranks_by_id(link_rank(spark, edges_df(spark, pairs), options))
    want = model.rank(pairs, rounds=7, teleport=teleport, precision=precision)
    assert got.keys() == want.keys()
    for v in want:
        assert got[v] == pytest.approx(want[v], rel=1e-12, abs=1e-15)
