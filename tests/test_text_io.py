"""Edge-list text files and rank text: positions, exact values, save modes."""

import pytest
from pyspark.sql import functions as F

from linkscore.plans.files import rank_file
from linkscore.session import scratch_path
from linkscore.sources.edge_text import MalformedInputError, read_edge_text
from linkscore.sources.rank_text import read_rank_text, write_rank_text


def _write(path, lines):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        for line in lines:
            fh.write(line + "\n")


def test_line_positions_survive_small_splits(spark, tmp_path):
    # Made-up edge-list text: a long line, control characters, non-ASCII text.
    lines = [f"{i} {i + 1}" for i in range(3000)]
    lines[5] = "  leading blanks\tand tab "
    lines[6] = ""
    lines[7] = "x" * 5000
    lines[8] = "carriage\rreturn"
    lines[9] = "# komentář ünïcödé"
    _write(tmp_path / "a.txt", lines)
    _write(tmp_path / "b.txt", lines[:10])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        rows = read_edge_text(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file"].rsplit("/", 1)[-1], {})[r["line_no"]] = r["value"]
    assert by_file["a.txt"] == {i + 1: v for i, v in enumerate(lines)}
    assert by_file["b.txt"] == {i + 1: v for i, v in enumerate(lines[:10])}


def test_rank_text_round_trip(spark):
    values = [(1, 5.0e-4), (2, 0.0123), (3, 1.0 / 3), (4, 12345678.9), (5, 2.5e-300)]
    ranks = spark.createDataFrame(values, "id long, rank double")
    path = scratch_path(spark, "rank-text-test")
    write_rank_text(ranks, path)
    text = sorted(r["value"] for r in spark.read.text(path).collect())
    assert "1 5.0E-4" in text and "2 0.0123" in text
    back = {r["id"]: r["rank"] for r in read_rank_text(spark, path).collect()}
    assert back == dict(values)
    with pytest.raises(FileExistsError):
        write_rank_text(ranks, path)
    write_rank_text(ranks.where(F.col("id") < 3), path, mode="overwrite")
    assert read_rank_text(spark, path).count() == 2


def test_rank_file_refuses_malformed_input(spark, tmp_path):
    _write(tmp_path / "g.txt", ["# graph", "0 1", "1,2", "2 0", " 3 4"])
    with pytest.raises(MalformedInputError) as err:
        rank_file(spark, str(tmp_path / "g.txt"), scratch_path(spark, "refused"))
    assert "1,2" in str(err.value) and "' 3 4'" in str(err.value)


def test_rank_file_whole_job(spark, tmp_path):
    _write(tmp_path / "g.txt", ["# spider trap", "0 0", "0 1", "1 0", "1 2", "2 2"])
    out = scratch_path(spark, "ranked")
    rank_file(spark, str(tmp_path / "g.txt"), out)
    got = {r["id"]: r["rank"] for r in read_rank_text(spark, out).collect()}
    assert [got[i] for i in range(3)] == pytest.approx(
        [0.212149324301, 0.151532525798, 0.636318149901], abs=1e-11)
    with pytest.raises(FileExistsError):
        rank_file(spark, str(tmp_path / "g.txt"), out)


def test_comments_only_gives_no_rows(spark, tmp_path):
    _write(tmp_path / "c.txt", ["# nothing", "# here"])
    out = scratch_path(spark, "comments")
    assert rank_file(spark, str(tmp_path / "c.txt"), out).count() == 0
