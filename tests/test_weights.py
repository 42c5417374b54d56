"""The float32-through-text weight rule."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkscore.functions.weights import degree_weights, float32_text_weight


def numpy_shortest(d):
    return float(np.format_float_positional(np.float32(1.0) / np.float32(d), unique=True))


def test_known_values():
    assert float32_text_weight(1) == 1.0
    assert float32_text_weight(2) == 0.5
    assert float32_text_weight(3) == 0.33333334
    assert float32_text_weight(7) == 0.14285715
    # 1/4096 lies exactly between two 8-digit decimals; the even digit wins.
    assert float32_text_weight(4096) == 0.00024414062


def test_matches_shortest_repr_for_small_degrees():
    for d in list(range(1, 5000)) + [65536, 99991, 123457, 2 ** 20 + 1]:
        assert float32_text_weight(d) == numpy_shortest(d), d


def test_large_degrees_round_from_the_exact_quotient():
    # Below 2**28 the double quotient never lands on a float32 midpoint, so
    # rounding it to float32 gives the float nearest the exact quotient.
    for d in (2 ** 24 + 1, 2 ** 26 + 5, 2 ** 27 + 11):
        nearest = np.float32(1.0 / d)
        assert float32_text_weight(d) == float(np.format_float_positional(nearest, unique=True))


def test_distinct_degree_table(spark):
    degrees = spark.createDataFrame([(1,), (3,), (3,), (4096,)], "out_degree long")
    got = {r["out_degree"]: r["weight"] for r in degree_weights(degrees).collect()}
    assert got == {1: 1.0, 3: 0.33333334, 4096: 0.00024414062}
    spark_cast = degrees.select(
        (F.lit(1.0) / F.col("out_degree")).cast("float").cast("string").cast("double").alias("w")
    ).collect()
    assert spark_cast[1]["w"] == pytest.approx(0.33333334, abs=0)
