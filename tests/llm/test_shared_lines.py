"""Shared lines against a plain count, on small rows made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkscore.llm import shared_lines

LINES = ["Home | About", "  home | ABOUT\t", "", "   ", "É menu", "é menu", "one", "Two words", "all rights reserved"]


def key(line):
    return line.strip(" \t\n\v\f\r").translate({i: i + 32 for i in range(65, 91)})


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    texts = ["\n".join(draw.choice(LINES + [f"line {draw.randrange(40)}"]) for _ in range(draw.randrange(12))) for _ in range(80)]
    return list(enumerate(texts)) + [(80, None), (81, ""), (82, "\n\n"), (83, "Home | About\r\nx" * 500), (5, texts[5]), (None, texts[6]), (None, None)]


@pytest.mark.parametrize(("least", "chars"), [(10, 1), (2, 5), (1, 1), (1000, 1)])
def test_against_plain_count(spark, rows, least, chars):
    known = Counter(line for _, text in rows for line in {key(line) for line in (text or "").split("\n")} if len(line) >= chars)
    expected = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if known[key(line)] < least]
        expected[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"line": F.lit(1), "shared": F.lit("x"), "document": F.lit(None)})
    found = shared_lines.drop_shared_lines(docs.repartition(5), least, chars)
    assert Counter(tuple(row) for row in found.collect()) == expected


def test_split_shards(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = Counter(shared_lines.drop_shared_lines(docs).collect())
    monkeypatch.setattr(shared_lines, "LINES_PER_SHARD", 7)
    assert Counter(shared_lines.drop_shared_lines(docs).collect()) == whole


def test_no_documents(spark):
    assert shared_lines.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_perfect_hash():
    lines = np.unique(np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64))
    levels = shared_lines.perfect_hash(lines)
    assert sorted(shared_lines.places(lines, levels)) == list(range(len(lines)))
    assert sum(len(level) for level in levels) < 3 * len(lines)
