"""Sums along packed links equal those along the plain ones, however blocks are cut."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphs import edges_df
from linkscore.operators.blocks import LinkBlocks, as_list, side_by_side


def test_a_hub_is_split_and_only_numbers_are_shipped(spark):
    # Vertex -5 links to 300 others, some of which link on, twice or to themselves.
    pairs = [(-5, i) for i in range(300)] + [(i, i * 7 % 50) for i in range(60)] * 2
    ids = sorted({end for pair in pairs for end in pair})
    vertices = spark.createDataFrame([(i, 0.5 if i < 60 else None) for i in ids], "id long, factor double")
    blocks = LinkBlocks.of(edges_df(spark, pairs), vertices, len(pairs), count=4)
    try:
        assert blocks.pieces.count() > blocks.count
        first = blocks.carried(None, 1.0, 1.0, 2.0, 0.25)
        assert dict(first.dtypes)["values"] == "array<double>" and "id" not in first.columns
        second = blocks.carried(first, 0.125, 3.0, 1.0, 0.0)
        found = {row["id"]: row["now"] for row in side_by_side(blocks.members, now=second).collect()}
    finally:
        blocks.release()
    before = {}
    for source, target in pairs:
        before[target] = before.get(target, 0.25) + 2.0 * 0.5
    expected = dict.fromkeys(ids)
    for source, target in pairs:
        value = before[source] + 0.125 if source in before else 3.0
        expected[target] = (expected[target] or 0.0) + 0.5 * value
    assert found == {i: value if value is None else pytest.approx(value) for i, value in expected.items()}


def test_many_columns_pass_at_once(spark):
    pairs = [(-5, i) for i in range(300)] + [(i, i * 7 % 50) for i in range(60)] * 2
    ids = sorted({end for pair in pairs for end in pair})
    blocks = LinkBlocks.of(edges_df(spark, pairs), spark.createDataFrame([(i, 0.5) for i in ids], "id long, factor double"), len(pairs), count=4)

    def begun(sums, size, row):
        # Column 0 stays empty, column 1 holds the ids, column 2 only that of the hub.
        own = row["ids"].values.to_numpy().astype("f8")
        sums[size:] = np.concatenate([own, np.where(own == -5, own, 0)])
        return {"at": np.flatnonzero(sums).astype("i4"), "data": sums[sums != 0]}

    def arrived(sums, size, row):
        return {name: as_list(sums[i * size:(i + 1) * size]) for i, name in enumerate(("none", "all", "hub"))}

    try:
        assert blocks.pieces.count() > blocks.count
        members = blocks.members.select("block", "ids")
        first = blocks.carried_by_column(None, members, 3, begun, "at binary, data binary")
        second = blocks.carried_by_column(first, members, 3, arrived, "none array<double>, all array<double>, hub array<double>").cache()
        rows = side_by_side(blocks.members, **{name: second.select("block", F.col(name).alias("values")) for name in ("none", "all", "hub")}).collect()
    finally:
        blocks.release()
    expected = {i: [0.0, 0.0, 0.0] for i in ids}
    for source, target in pairs:
        expected[target][1] += 0.5 * source
        expected[target][2] += 0.5 * source * (source == -5)
    assert {row["id"]: [row["none"], row["all"], row["hub"]] for row in rows} == expected
