"""Nothing is cut: every malformed line is listed, and unfinished ranks are refused."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from linkscore.operators.quality import late_deliveries
from linkscore.plans.files import rank_each_file
from linkscore.plans.jobs import link_rank_tolerance
from linkscore.plans.ranking import RankOptions
from linkscore.sources.edge_text import MalformedInputError, require_valid


def test_all_malformed_lines_are_listed(spark):
    lines = spark.range(2500).select(F.lit("a.txt").alias("file"), F.col("id").alias("line_no"), F.lit("7 -").alias("value"))
    with pytest.raises(MalformedInputError) as error:
        require_valid(lines)
    assert error.value.count == 2500 and "2500 malformed" in str(error.value)
    assert spark.read.parquet(error.value.path).count() == 2500


def test_unfinished_ranks_are_refused(spark):
    edges = spark.createDataFrame([(0, 1, 2), (1, 2, 3), (2, 3, 1), (3, 1, 3)], "seq long, src long, dst long")
    with pytest.raises(RuntimeError):
        link_rank_tolerance(spark, edges, max_rounds=3, options=RankOptions())


def test_late_row_in_a_repeated_hour(spark):
    # 2026-11-01 05:30 and 06:30 UTC are both 01:30 in New York.
    seconds = [int(datetime(2026, 11, 1, hour, 30, tzinfo=timezone.utc).timestamp()) for hour in (6, 5)]
    rows = spark.createDataFrame([(0, 1, 2, seconds[0]), (1, 1, 2, seconds[1])], "seq long, src long, dst long, s long")
    late = late_deliveries(spark, rows.withColumn("seen_at", F.timestamp_seconds("s")).drop("s")).collect()
    assert [(r["seq"], r["lag_us"]) for r in late] == [(1, 3_600_000_000)]


def test_file_names_stay_text_and_all_may_be_rejected(spark, tmp_path):
    schema = "line_id long, file string, line_no long, value string"
    good = spark.createDataFrame([(0, "0017", 1, "1 2"), (1, "17", 1, "2 3")], schema)
    assert {r["file"] for r in rank_each_file(spark, good, f"{tmp_path}/good").collect()} == {"0017", "17"}
    bad = spark.createDataFrame([(0, "a", 1, "x")], schema)
    assert rank_each_file(spark, bad, f"{tmp_path}/bad").count() == 0
