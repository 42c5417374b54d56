"""Small edge tables built by the tests."""


def edges_df(spark, pairs):
    """An edge table ``(seq, src, dst)`` with the pairs in the given order."""
    rows = [(i, s, d) for i, (s, d) in enumerate(pairs)]
    return spark.createDataFrame(rows, "seq long, src long, dst long")


def ranks_by_id(df):
    return {r["id"]: r["rank"] for r in df.collect()}
