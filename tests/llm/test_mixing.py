"""The mixture's weights against a plain search, and operators on empty tables and clashing names."""

import math

import pytest
from pyspark.sql import functions as F

from linkscore.llm import mixing, personal_data, quality_model


def plain_entropy(sizes, exponent):
    weights = [(size / max(sizes))**exponent for size in sizes]
    total = sum(weights)
    return -sum(w / total * math.log(w / total) for w in weights if w) / math.log(len(sizes)), [w / total for w in weights]


@pytest.mark.parametrize("sizes", [[40, 44, 50, 47, 43, 52], [900, 60, 30, 8, 1, 1]])
@pytest.mark.parametrize("repeats", [1.5, 100.0])
def test_temperature(spark, sizes, repeats):
    """Nearly equal and skewed sources both reach the target, or the repetition limit on the way."""
    shares = spark.createDataFrame([(size / sum(sizes),) for size in sizes], "p double")
    exponent, entropy = mixing.mixture_temperature(shares, 1.0, 0.9, repeats)
    most = lambda t: max(w / size * sum(sizes) for w, size in zip(plain_entropy(sizes, t)[1], sizes))
    assert entropy == pytest.approx(plain_entropy(sizes, exponent)[0], abs=1e-6)
    assert most(exponent) <= repeats + 1e-6
    further = exponent + (0.001 if exponent > 1 else -0.001)
    before, after = plain_entropy(sizes, exponent)[0] - 0.9, plain_entropy(sizes, further)[0] - 0.9
    assert before * after <= 0 or abs(before) < 1e-3 or most(further) > repeats


def test_sharper_mixture(spark):
    rows = [(i, "w " * 10, f"s{i % 4 if i % 7 else 0}") for i in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, target_entropy=0.7).cache()
    exponent, entropy = mixed.select("exponent", "entropy").distinct().first()
    assert exponent > 1 and entropy == pytest.approx(0.7, abs=1e-3)
    sizes = [row["count"] for row in docs.groupBy("source").count().orderBy("source").collect()]
    taken = [row["count"] for row in mixed.groupBy("source").count().orderBy("source").collect()]
    assert [n / sum(taken) for n in taken] == pytest.approx(plain_entropy(sizes, exponent)[1], abs=0.01)


def test_clashing_names(spark):
    docs = spark.createDataFrame([(1, "mail a@b.example now", "x"), (2, None, None)], "doc_id long, text string, source string")
    names = ["mix_blocks", "mix_source", "mix_copies", "blocks", "copies", "column0", "masked_key", "masked_spans"]
    docs = docs.withColumns({name: F.lit(name) for name in names})
    assert set(mixing.mix(docs).select(*names).collect()) == {tuple(names)}
    masked = personal_data.sanitise(docs)
    assert masked.columns == docs.columns
    assert {row["doc_id"]: row["text"] for row in masked.collect()} == {1: "mail <EMAIL> now", 2: None}


def test_quality_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", "a"), (2, None, None)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    sites = quality_model.document_sites(docs, pages)
    assert {(row["doc_id"], row["text_score"], row["kept"]) for row in quality_model.quality(docs, labels, sites).collect()} == {
        (1, 0.5, True), (2, 0.5, True)}
    assert quality_model.quality(docs.limit(0), labels, sites).count() == 0
