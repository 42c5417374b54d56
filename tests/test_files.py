"""Per-file jobs and text ingest on small made-up line tables."""

from linkscore.plans.files import file_graph_summary, rank_each_file
from linkscore.sources.edge_text import edge_lines, ingest_edge_text

SCHEMA = "line_id long, file string, line_no long, value string"


def lines(spark, texts):
    rows = [(f, n, value) for f, values in texts.items() for n, value in enumerate(values, 1)]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], SCHEMA)


def test_names_that_look_like_numbers(spark, tmp_path):
    table = lines(spark, {"0017": ["1\t2"], "17": ["1\t2", "2\t3"]})
    ranks = rank_each_file(spark, table, str(tmp_path / "out"))
    assert sorted((r["file"], r["id"]) for r in ranks.collect()) == [
        ("0017", 1), ("0017", 2), ("17", 1), ("17", 2), ("17", 3)]


def test_every_file_rejected(spark, tmp_path):
    table = lines(spark, {"a": ["1\t2", "broken"]})
    assert rank_each_file(spark, table, str(tmp_path / "out")).isEmpty()


def test_one_file_holds_most_vertices(spark):
    table = lines(spark, {"large": [f"{i}\t{i + 1}" for i in range(30_000)], "small": ["5\t5"]})
    rows = {r["file"]: r.asDict() for r in file_graph_summary(edge_lines(table)).collect()}
    assert (rows["large"]["n_vertices"], rows["large"]["n_moved"]) == (30_001, 0)
    assert (rows["small"]["n_vertices"], rows["small"]["n_moved"], rows["small"]["n_self_loops"]) == (1, 1, 1)


def test_ingest_stores_counts(spark, tmp_path):
    table = lines(spark, {"a": ["# note", "1\t2", "broken", "2\t3"]})
    paths = [str(tmp_path / name) for name in ("edges", "quarantine", "counts")]
    counts = ingest_edge_text(table, *paths)
    assert counts == {"edge": 2, "comment": 1, "malformed": 1}
    assert {r["kind"]: r["count"] for r in spark.read.parquet(paths[2]).collect()} == counts
