"""Small graphs with ranks worked out by hand from the round formula."""

import pytest

from graphs import edges_df, ranks_by_id
from linkscore.plans.jobs import link_rank_padded
from linkscore.plans.ranking import CapacityError, RankOptions, link_rank

GRAPHS = {
    "cycle": ([(0, 1), (1, 2), (2, 0)], [0.333333333333, 0.333333333333, 0.333333333333]),
    "spider_trap": ([(0, 0), (0, 1), (1, 0), (1, 2), (2, 2)],
                    [0.212149324301, 0.151532525798, 0.636318149901]),
    "dead_end": ([(0, 0), (0, 1), (1, 0), (1, 2)], [0.432098765431, 0.308641975311, 0.259259259257]),
    "no_in_link": ([(0, 1), (1, 2), (2, 1)], [0.022222222222, 0.491976792647, 0.485800985131]),
    "parallel": ([(0, 1), (0, 1), (0, 2), (1, 0), (2, 0)],
                 [0.479773447985, 0.324595479981, 0.195631072034]),
}
ONE_ROUND = {
    "spider_trap": [1 / 3, 1 / 5, 7 / 15],
    "dead_end": [19 / 45, 13 / 45, 13 / 45],
    "no_in_link": [1 / 45, 28 / 45, 16 / 45],
    "parallel": [3 / 5, 11 / 45, 7 / 45],
}


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_twenty_rounds(spark, name):
    pairs, expected = GRAPHS[name]
    got = ranks_by_id(link_rank(spark, edges_df(spark, pairs)))
    assert sorted(got) == list(range(len(expected)))
    for vid, value in enumerate(expected):
        assert got[vid] == pytest.approx(value, abs=1e-11)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)


@pytest.mark.parametrize("name", sorted(ONE_ROUND))
def test_one_round(spark, name):
    pairs, _ = GRAPHS[name]
    got = ranks_by_id(link_rank(spark, edges_df(spark, pairs), RankOptions(rounds=1)))
    for vid, value in enumerate(ONE_ROUND[name]):
        assert got[vid] == pytest.approx(value, abs=1e-7)


def test_uniform_teleport(spark):
    got = ranks_by_id(link_rank(spark, edges_df(spark, GRAPHS["no_in_link"][0]),
                                RankOptions(teleport="uniform")))
    assert [got[i] for i in range(3)] == pytest.approx(
        [0.066666666667, 0.479773449623, 0.453559883711], abs=1e-11)


def test_float64_weights(spark):
    got = ranks_by_id(link_rank(spark, edges_df(spark, GRAPHS["parallel"][0]),
                                RankOptions(precision="float64")))
    assert [got[i] for i in range(3)] == pytest.approx(
        [0.479773449623, 0.324595478029, 0.195631072348], abs=1e-11)


def test_padded(spark):
    got = ranks_by_id(link_rank_padded(spark, edges_df(spark, [(0, 1), (1, 0)]), 4))
    assert [got[i] for i in range(4)] == pytest.approx(
        [0.458333331043, 0.458333331043, 0.041666668957, 0.041666668957], abs=1e-11)


def test_moved_ids(spark):
    pairs = [(900, 0), (0, -7), (-7, 2), (2, 900), (2, 0)]
    got = ranks_by_id(link_rank_padded(spark, edges_df(spark, pairs), 5))
    assert sorted(got) == [-7, 0, 2, 4, 900]
    # Ascending id order: -7, 0, 2, the padding vertex 4, then 900.
    expected = {-7: 0.277057818865, 0: 0.284336470967, 2: 0.271137542365,
                4: 0.009523809524, 900: 0.157944358278}
    for vid, value in expected.items():
        assert got[vid] == pytest.approx(value, abs=1e-11)


def test_too_many_ids_fails_before_ranking(spark):
    with pytest.raises(CapacityError):
        link_rank_padded(spark, edges_df(spark, GRAPHS["cycle"][0]), 2)


def test_no_edges_gives_no_rows(spark):
    empty = spark.createDataFrame([], "seq long, src long, dst long")
    assert link_rank(spark, empty).count() == 0


def test_null_endpoints_and_repeats_are_dropped(spark):
    rows = [(0, 0, 1), (0, 0, 1), (1, 1, 2), (2, 2, 1), (3, None, 1), (4, 2, None)]
    df = spark.createDataFrame(rows, "seq long, src long, dst long")
    got = ranks_by_id(link_rank(spark, df))
    assert [got[i] for i in range(3)] == pytest.approx(
        GRAPHS["no_in_link"][1], abs=1e-11)
