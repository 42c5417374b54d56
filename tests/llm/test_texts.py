"""Text operators against brute-force versions, on small rows made up for the tests."""

import base64
import gzip
import hashlib
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linkscore.llm import (
    benchmark_leaks,
    languages,
    licenses,
    mixing,
    near_duplicates,
    personal_data,
    quality_model,
    quality_rules,
    repeated_spans,
    web_archives,
)

DOC = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the river runs past old mills and over stones where children of many towns once learned how to swim in summer".split()


def prose(seed: int, count: int) -> str:
    """Invented text: words numbered so that different seeds share no long run."""
    return " ".join(f"{WORDS[(seed * 7 + i * i) % len(WORDS)]}{(seed * i) % 97 if i % 3 else ''}" + ("." if i % 9 == 8 else "")
                    for i in range(count))


# Invented contact details, none of them real; the card number is the usual test number.
PERSONAL = ("Mail a.b@c-d.example.org, or x@y.zz@q.rr; é\U0001F600 call +1 (555) 010-9999 or 10.0.0.256 and 10.0.0.25 "
            "card 4111 1111 1111 1111 not 4111 1111 1111 1112 CC-BY; all rights\nreserved")
LICENSE_TEXTS = [
    ("distributed under the gpl v3", "gpl-3.0"), ("released under the terms of the mit license", "mit"), ("mit licence", "mit"),
    ("isc license", "isc"), ("licensed under apache 2 0", "apache-2.0"), ("under the terms of the mpl 2 0", "mpl-2.0"),
    ("spdx license identifier zlib", "zlib"), ("permission is hereby granted free of charge to any person", "mit"),
    ("redistribution and use in source and binary forms with or without modification", "bsd"),
    ("apache license version 2 0 january 2004", "apache-2.0"),
]
ROWS = [
    (1, prose(1, 300), "en", "a", 1), (2, prose(1, 300), "en", "a", 1), (3, prose(1, 300) + " end", None, "a", 1),
    (4, prose(2, 200), "en", "b", None), (5, None, None, None, None), (6, "", "en", "b", 0), (7, " \n\t ", "en", "b", 3),
    (8, "one two", "en", "b", 7), (9, "One  two", "en", "b", 8), (10, PERSONAL, "en", "b", 1),
    (11, "same five words right here " * 30, "en", "c", 1), (12, prose(5, 30_000), "en", "c", 1), (4, prose(2, 200), "en", "b", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns have names that the operators use inside.
    return spark.createDataFrame(ROWS, DOC).withColumns({"found": F.lit(1), "block": F.lit("x"), "row_key": F.lit(None)})


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs, empty):
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    sets = {row[0]: shingle_set(row[1]) for row in ROWS}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


def test_near_duplicates_at_80_per_cent(spark):
    # 100 shingles each, of which 90 are shared: a similarity of 90 / 110.
    text = [f"word{i}" for i in range(104)]
    rows = [(1, " ".join(text)), (2, " ".join(text[:94] + [f"other{i}" for i in range(10)]))]
    pair = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(pair, 85).where("kept").count() == 2
    assert [r["doc_id"] for r in near_duplicates.drop_near_duplicates(pair).collect()] == [1]


def test_quality_rules(docs, empty):
    for row in quality_rules.score(docs).collect():
        text = next(r[1] for r in ROWS if r[0] == row["doc_id"]) or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(5)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert quality_rules.keep(docs).columns == docs.columns and quality_rules.keep(empty).count() == 0


def test_personal_data(docs, empty):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    keep = {"4111 1111 1111 1111", "10.0.0.25", "+1 (555) 010-9999"}
    want = [(kind, m.start(), m.end()) for kind, p in patterns.items() for m in re.finditer(p, PERSONAL)
            if kind == "email" or m.group() in keep]
    rows = {r["doc_id"]: r for r in personal_data.with_spans(docs).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in rows[10]["spans"]] == want
    assert not rows[5]["spans"] and not rows[6]["spans"]
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(docs).collect()}
    assert "<EMAIL>" in clean[10] and "4111 1111 1111 1111" not in clean[10] and clean[5] is None and clean[1] == ROWS[0][1]
    assert personal_data.sanitise(empty).count() == 0


def test_revealing_word(spark):
    # An invented name stands beside an invented address in five different contexts, and nowhere else.
    rows = [(i, f"{prose(i + 20, 9)} zanzibert wrote some{i} more lines to ann@mail.example and left{i} then {prose(i, 9)}") for i in range(5)]
    rows += [(100 + i, prose(i + 50, 60) + " wrote lines more") for i in range(40)]
    found = personal_data.with_spans(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 5").collect()
    assert all("zanzibert" in {s["value"] for s in r["terms"]} for r in found)


def test_revealing_word_everywhere(spark):
    # An invented name opens texts with an invented address, stands far from it, and once without it.
    rows = [(i, f"Quist q@x.example wrote{i} {prose(i + 20, 40)} then (Quist) left{i}") for i in range(9)]
    rows += [(50, prose(3, 30) + " asked Quist, twice")] + [(100 + i, prose(i + 50, 20)) for i in range(90)]
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "<EMAIL>" in clean[0] and not [i for i, text in clean.items() if "Quist" in text]
    assert clean[100] == rows[10][1]


def test_benchmark_leaks(spark, docs, empty):
    item = "If Anna drives 120 km in 2 hours and then Anna rests, how far would Anna drive in the next 5 hours at the same speed?"
    same = item.replace("120", "90").replace("Anna", "Omar").replace("If Omar", "If Omar")
    mixed = item.replace("then Anna", "then Omar").replace("would Anna", "would Lena")
    benchmark = spark.createDataFrame([(1, item), (2, None), (None, "x")], "item_id long, text string")
    texts = docs.unionByName(spark.createDataFrame(
        [(21, f"before {item} after"), (22, f"{prose(9, 20)} {same}"), (23, mixed), (24, item.replace("2 hours", "5 hours"))], "doc_id long, text string"), True)
    assert {r["doc_id"] for r in benchmark_leaks.benchmark_leaks(texts, benchmark).collect()} == {21, 22, 24}
    assert benchmark_leaks.benchmark_leaks(empty, benchmark).count() == 0


def test_short_benchmark_items(spark):
    items = [(1, "Solve 3x = 12."), (2, "What is the capital of France?"), (3, "Anna has 3 apples and eats 1."), (4, "Define inertia")]
    texts = [(1, "Exercises\nSolve 3x = 12. Then rest."), (2, "so solve 5x = 20. Then rest."), (3, "Geography quiz\nWhat is the capital of France? Paris"),
             (4, "We begin. Omar has 5 apples and eats 2. Good"), (5, "Terms\nDefine inertia here"), (6, "then The inertia of it"), (7, "the capital of France is Paris")]
    found = benchmark_leaks.benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 1), (3, 2), (4, 3), (5, 4)}


def test_licenses(docs, empty):
    notices = {r["doc_id"]: r for r in licenses.license_notices(docs).collect()}
    assert {n["label"] for n in notices[10]["notices"] if n["base"]} == {"cc-by", "reserved"}
    assert notices[5]["n_words"] == 0 and not notices[5]["notices"]
    found = licenses.detections("licensed under the gnu general public license version 3 0".split())
    assert [(n["label"], n["start"], n["end"]) for n in found if not n["base"]] == [("gpl-3.0", 0, 10)]
    assert licenses.license_notices(empty).count() == 0


def test_license_keywords():
    """Keywords only save time: rules that run on every text find the same."""
    always = [replace(rule, keywords=licenses.KEYWORDS) for rule in licenses.RULES]
    for text, label in LICENSE_TEXTS:
        found = licenses.detections(text.split())
        assert label in {notice["label"] for notice in found}, text
        assert found == licenses.detections(text.split(), always)


def test_repeated_spans(spark, empty):
    passage = prose(77, 60)
    rows = [(1, f"{prose(3, 27)} {passage}"), (2, f"{prose(4, 27)} {passage} {prose(6, 27)}"), (3, prose(8, 90)), (4, None), (5, "")]
    got = {r["doc_id"]: r for r in repeated_spans.drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1]["text"] == rows[0][1] and got[3]["removed_words"] == 0 and got[4]["text"] is None and got[5]["text"] == ""
    assert got[2]["removed_words"] >= 50 and got[2]["text"].startswith(prose(4, 27))
    assert repeated_spans.drop_repeated_spans(empty).count() == 0


def test_archives_round_trip(spark):
    web_archives.register(spark)
    pages = [(1, "http://a.example/1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a.example/ 3", None), (4, "u", "WARC/1.1\r\n\r\n" * 9000)]
    path = web_archives.scratch_path(spark, "archives")
    web_archives.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    read = spark.read.format("warc").load(path)
    rows = {r["record_id"]: r for r in read.collect()}
    for number, _, html in pages:
        payload = (html or "").encode()
        row = rows[f"urn:page:{number}"]
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["payload_length"] == len(payload) and row["payload"] == (None if number == 1 else payload)
    assert rows["urn:page:1"]["refers_to"] == "urn:page:2"
    assert [r["record_id"] for r in read.where("record_type = 'revisit'").collect()] == ["urn:page:1"]


def foreign_record(number, kind="response", length=None):
    block = f"HTTP/1.1 200 OK\r\nServer: x\r\n\r\npage {number}\r\n\r\nWARC/1.0\r\n".encode() * 3
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{number}>\r\nContent-Type: application/http;msgtype=response\r\n"
            f"Content-Length: {length or len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_archives_of_other_writers(spark):
    """Several records in a gzip member, several members, and no compression."""
    web_archives.register(spark)
    path = Path(web_archives.scratch_path(spark, "foreign").removeprefix("file:"))
    path.mkdir(parents=True)
    (path / "a.warc.gz").write_bytes(gzip.compress(b"".join(map(foreign_record, range(5)))) + gzip.compress(foreign_record(5, "request")))
    (path / "b.warc").write_bytes(b"".join(foreign_record(i, "request" if i % 2 else "response") for i in range(6, 10)))
    (path / "c.warc.gz").write_bytes(web_archives.member(foreign_record(10)) + gzip.compress(foreign_record(11)))
    read = spark.read.format("warc").load(str(path))
    rows = {r["record_id"]: r["payload"] for r in read.collect()}
    assert rows == {f"urn:{i}": foreign_record(i).split(b"\r\n\r\n", 2)[2][:-4] for i in range(12)}
    assert {r["record_id"] for r in read.where("record_type = 'request'").select("record_id", "record_type").collect()} == {"urn:5", "urn:7", "urn:9"}


@pytest.mark.parametrize("name, data", [
    ("a.warc", foreign_record(1)[:-20]), ("a.warc", foreign_record(1, length=5_000)), ("a.warc", foreign_record(1)[:60]),
    ("a.warc.gz", gzip.compress(foreign_record(1) * 2)[:-30]), ("a.warc.gz", web_archives.member(foreign_record(1))[:-30])])
@pytest.mark.parametrize("wanted", [{}, {"record_type": {"request"}}])
def test_cut_archives(tmp_path, name, data, wanted):
    (tmp_path / name).write_bytes(data)
    reader = web_archives.WarcReader(str(tmp_path))
    reader.wanted = wanted
    with pytest.raises(ValueError, match="cut short"):
        [list(reader.read(part)) for part in reader.partitions()]


def test_links_across_groups(spark, monkeypatch):
    """Small blocks find the same groups as one comparison of everyone with everyone."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    draw, texts = random.Random(4), []
    for group in range(6):
        words = [f"w{group % 3}x{i}" for i in range(120)]
        for i in range(group * 2, group * 2 + draw.randrange(5, 25)):
            texts.append(" ".join(words[:i % 30] + [f"new{len(texts)}"] * (i % 3 > 0) + words[i % 30 + i % 4:]))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(group))


def test_mixture(spark, docs, empty):
    rows = [(i, "w " * 10, "big" if i < 1600 else f"s{i % 4}") for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(table, target_entropy=1.0, max_repeats=2.0)
    shares = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sum(shares.values()) - 2000) < 100 and all(shares[f"s{i}"] <= 210 for i in range(4))
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()
    assert mixing.mix(docs).columns[:5] == docs.columns[:5] and mixing.mix(empty).count() == 0


def test_rare_language(spark, monkeypatch):
    """Three documents in an invented language are recognised among far more of another than are used to learn."""
    monkeypatch.setattr(languages, "TRAINING_ROWS", 20)
    rows = [(i, prose(i, 30), "en") for i in range(2000)] + [(5000 + i, f"velu sharo tinde mokra{i} pilun oste", "xx") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sites = docs.select("doc_id", *[F.lit(None).cast("string").alias(name) for name in ("declared", "suffix", "domain", "host")])
    found = languages.identify(docs, sites).where("doc_id >= 5000").collect()
    assert [r["language"] for r in found] == ["xx"] * 3


def test_style_of_whole_text():
    clean = " ".join(f"word{i}" for i in range(2000))
    assert quality_model.style(clean)[3] == 1
    assert quality_model.style(clean + " buy now" * 3000)[3] < 0.3


def test_models_on_held_out_rows(spark, data_dir):
    """Languages and quality of the test tables, by rows that taught nothing or little."""
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    hidden = F.col("doc_id") % 3 == 0
    taught = docs.withColumn("lang", F.when(~hidden, F.col("lang")))
    sites = quality_model.document_sites(docs, spark.read.parquet(f"{folder}/pages.parquet"))
    found = languages.identify(taught, sites).join(docs.where(hidden), "doc_id")
    assert found.agg(F.avg((F.col("language") == F.col("lang")).cast("double"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality_model.quality(docs, labels.where(~hidden), sites).join(labels.where(hidden), "doc_id")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    assert scored.agg(F.avg((F.col("kept") == good).cast("double"))).first()[0] > 0.9


def test_many_addresses_in_one_text(spark):
    # 5,000 invented addresses, one of them beside a character outside the basic plane.
    text = "\n".join(f"user{i}@site{i % 7}.example says hello there" for i in range(5000)) + " \U0001F600 last@site.example"
    doc = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = personal_data.with_spans(doc).first()["spans"]
    assert [(s["start"], s["end"]) for s in spans] == [m.span() for m in re.finditer(r"\S+@\S+", text)]
    masked = doc.select(personal_data.masked(F.col("text"), personal_data.personal_spans(F.col("text")))).first()[0]
    assert masked == re.sub(r"\S+@\S+", "<EMAIL>", text)
