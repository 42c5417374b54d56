"""Language identification by fusing the evidence of text, markup, address and host.

For each language the log likelihood of the text is added to what the declared
markup language, the address suffix and the host say.  Those three are learned
from the corpus itself: how often documents with the same value read like each
language, smoothed towards the whole corpus, and for hosts towards their domain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscore.llm.hashing import LETTER_VALUES, word_hashes
from linkscore.llm.sites import document_sites
from linkscore.session import scratch_path
from linkscore.sources.tables import read_table

# At most about this many documents of each known language are used to learn words.
TRAINING_ROWS = 3_000
# Words of one text depend on each other; more than this many count no further.
FULL_WORDS = 40
SMOOTHING = 10.0


def text_evidence(sample: pd.DataFrame) -> tuple[list[str], Callable[[str | None], np.ndarray]]:
    """Languages of ``sample(text, lang)`` and a function giving a text's log likelihood in each.

    Words of one to three letters count too; a word seen in fewer than two
    sample texts tells nothing.
    """
    names = sorted(sample["lang"].unique())
    counts = []
    hashes = [np.unique(word_hashes(text, LETTER_VALUES)) for text in sample["text"]]
    words, seen = np.unique(np.concatenate(hashes), return_counts=True)
    words = words[seen >= 2]
    for name in names:
        own = np.concatenate([h for h, lang in zip(hashes, sample["lang"]) if lang == name])
        own = own[np.isin(own, words)]
        counts.append(np.bincount(np.searchsorted(words, own), minlength=len(words)) + 0.1)
    table = np.log(np.array(counts) / np.array([[(sample["lang"] == name).sum() + 1.0] for name in names])).T

    def evidence(text: str | None) -> np.ndarray:
        found = word_hashes(text, LETTER_VALUES)
        if not len(found) or not len(words):
            return np.zeros(len(names))
        at = np.minimum(np.searchsorted(words, found), len(words) - 1)
        rows = table[at[words[at] == found]]
        total = rows.sum(axis=0) * min(1.0, FULL_WORDS / max(len(rows), 1))
        return total - total.max()

    return names, evidence


def corpus_evidence(first: DataFrame, key: str, size: int, parent: Column) -> DataFrame:
    """For each value of ``key`` the log share of each language, smoothed towards ``parent``."""
    counts = F.array(*[F.sum(F.when(F.col("guess") == i, 1.0).otherwise(0.0)) for i in range(size)])
    parents = F.first(parent)
    return (first.where(F.col(key).isNotNull() & (F.col(key) != "")).groupBy(key)
            .agg(counts.alias("counts"), F.count("*").alias("n"), parents.alias("parent"))
            .select(key, F.zip_with("counts", "parent", lambda c, p: F.log((c + SMOOTHING * F.exp(p)) / (F.col("n") + SMOOTHING)))
                    .alias(f"{key}_evidence")))


def training_sample(known: DataFrame) -> DataFrame:
    """``text`` and ``lang`` of up to about ``TRAINING_ROWS`` documents of every language in ``known``."""
    sizes = known.groupBy("lang").agg(F.count("*").alias("lang_rows"))
    place = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 40)) / (1 << 40)
    return (known.select("doc_id", "text", "lang").join(F.broadcast(sizes), "lang")
            .where(place * F.col("lang_rows") < TRAINING_ROWS).select("text", "lang"))


def identify(docs: DataFrame, sites: DataFrame) -> DataFrame:
    """``doc_id``, ``language``, ``probability`` and ``text_language`` for every row of ``docs``.

    The ``lang`` column names the language of some documents; a bounded sample
    of each language teaches its words, so a rare one is never left out.  Texts that are null or empty go by the other
    evidence.  Without any known language the result is null.
    """
    spark = docs.sparkSession
    known = docs.where("lang is not null and text is not null and text != ''")
    sample = training_sample(known).toPandas()
    if sample.empty:
        return docs.select("doc_id", *[F.lit(None).cast(kind).alias(name) for name, kind in
                                       (("language", "string"), ("probability", "double"), ("text_language", "string"))])
    names, evidence = text_evidence(sample)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text_evidence": [evidence(t) for t in batch["text"]]})

    size = len(names)
    path = scratch_path(spark, "language-evidence")
    best = lambda column: F.array_position(column, F.array_max(column)).cast("int") - 1
    (docs.select("doc_id", "text").mapInPandas(score, "doc_id long, text_evidence array<double>")
     .join(sites, "doc_id", "left").withColumn("guess", best(F.col("text_evidence"))).write.parquet(path))
    first = spark.read.parquet(path)
    overall = first.agg(F.array(*[(F.sum((F.col("guess") == i).cast("double")) + 1) / (F.count("*") + size)
                                  for i in range(size)])).first()[0]
    corpus = F.array(*[F.lit(float(np.log(p))) for p in overall])
    result = first
    for key in ("declared", "suffix", "domain"):
        result = result.join(corpus_evidence(first, key, size, corpus), key, "left")
    hosts = first.join(corpus_evidence(first, "domain", size, corpus), "domain", "left")
    result = result.join(corpus_evidence(hosts, "host", size, F.coalesce("domain_evidence", corpus)), "host", "left")
    beyond = lambda column: F.zip_with(F.coalesce(column, corpus), corpus, lambda a, b: a - b)
    total = F.coalesce("host_evidence", corpus)
    for column in (F.col("text_evidence"), beyond(F.col("declared_evidence")), beyond(F.col("suffix_evidence"))):
        total = F.zip_with(total, column, lambda a, b: a + b)
    languages = F.array(*[F.lit(name) for name in names])
    return (result.withColumn("total", total).withColumn("top", F.array_max("total"))
            .select("doc_id", F.get(languages, best(F.col("total"))).alias("language"),
                    (1 / F.aggregate("total", F.lit(0.0), lambda acc, v: acc + F.exp(v - F.col("top")))).alias("probability"),
                    F.get(languages, F.col("guess")).alias("text_language")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return identify(docs, document_sites(docs, read_table(spark, tables_dir, "pages")))
