"""Salted joins give the plain join result whatever the salt."""

from linkscore.operators.skew import salted_join


def test_salted_join_equals_plain_join(spark):
    # Key 1 holds most rows, as a hub does; key 9 has no partner.
    big = spark.createDataFrame(
        [(i, 1 if i % 5 else (i % 3) + 2, i % 7) for i in range(600)] + [(1000, 9, 0), (1001, 9, 0)],
        "seq long, src long, dst long",
    )
    small = spark.createDataFrame([(1, 0.5), (2, 0.25), (3, 0.125), (4, 1.0)], "src long, weight double")
    for how in ("inner", "left"):
        plain = sorted(tuple(r) for r in big.join(small, "src", how).select("seq", "src", "dst", "weight").collect())
        salted = salted_join(spark, big, small, "src", how, min_rows=10, partitions=4)
        assert sorted(tuple(r) for r in salted.select("seq", "src", "dst", "weight").collect()) == plain
