"""Document quality: a text classifier, corrected by what its site is known for.

A site's share of good documents is estimated from all labels, by host and by
path within the host.  Few labels say little, so each path is shrunk towards its
host and each host towards the corpus, by a strength that the spread between
hosts determines (empirical Bayes).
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

# At most about this many labelled documents are used to fit the text classifier.
TRAINING_ROWS = 10_000
TELLING_WORDS = 200
STEPS = 25
BLOCK_WORDS = 2_000

SYMBOL = np.array([32 < i < 128 and not chr(i).isalnum() and chr(i) not in ".,;:'\"-()" for i in range(256)])
CAPITAL = np.array([65 <= i < 91 for i in range(256)])


def style(text: str | None) -> np.ndarray:
    """Symbols and capitals per byte, repeated neighbours, distinct words and length."""
    data, words = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8), word_hashes(text)
    n = max(len(words), 1)
    # Long texts repeat words anyway, so distinct ones are counted block by block.
    distinct = sum(len(np.unique(words[at:at + BLOCK_WORDS])) for at in range(0, len(words), BLOCK_WORDS))
    symbols, capitals = SYMBOL[data].sum() / max(len(data), 1), CAPITAL[data].sum() / max(len(data), 1)
    return np.array([min(symbols, 0.1) * 10, min(capitals, 0.2) * 5, (words[1:] == words[:-1]).sum() / n,
                     distinct / n, min(np.log1p(len(words)), 4) / 4])


def text_classifier(sample: pd.DataFrame) -> Callable[[str | None], float]:
    """Logistic regression on style and on the words most typical of either class.

    Fits ``sample(text, good)`` by Newton steps; returns the log odds that a
    text is good.
    """
    good = sample["good"].to_numpy(float)
    hashes = [np.unique(word_hashes(text, LETTER_VALUES)) for text in sample["text"]]
    words, counts = np.unique(np.concatenate([*hashes, np.empty(0, np.uint64)]), return_counts=True)
    often = words[counts >= 10]
    in_good = np.zeros(len(often))
    in_bad = np.zeros(len(often))
    for found, label in zip(hashes if len(often) else [], good):
        at = np.minimum(np.searchsorted(often, found), len(often) - 1)
        (in_good if label else in_bad)[at[often[at] == found]] += 1
    odds = np.log((in_bad + 1) / (len(good) - good.sum() + 2)) - np.log((in_good + 1) / (good.sum() + 2))
    telling = np.sort(often[np.argsort(-np.abs(odds))[:TELLING_WORDS]])

    def features(text: str | None) -> np.ndarray:
        return np.concatenate(([1.0], style(text), np.isin(telling, word_hashes(text, LETTER_VALUES))))

    rows = np.array([features(text) for text in sample["text"]]).reshape(len(good), 6 + len(telling))
    weights = np.zeros(6 + len(telling))
    if len(good):
        penalty = np.diag([1e-6] + [0.1] * (len(weights) - 1))
        for _ in range(STEPS):
            p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            slope = rows.T @ (good - p) - penalty @ weights
            weights += np.linalg.solve((rows * (p * (1 - p) + 1e-6)[:, None]).T @ rows + penalty, slope)
    return lambda text: float(np.clip(features(text) @ weights, -30, 30))


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_posteriors(labelled: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Posterior shares of good documents by host and by path, and the corpus share."""
    hosts = labelled.groupBy("host").agg(F.sum("good").alias("good"), F.count("*").alias("n"))
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n"), F.count("*").alias("hosts"),
                      F.sum(F.col("n") * F.col("n")).alias("squares"),
                      F.sum(F.col("good") * F.col("good") / F.col("n")).alias("spread")).first()
    n = total["n"] or 0
    mean = ((total["good"] or 0) + 1) / (n + 2)
    within = mean * (1 - mean)
    # Variance between hosts beyond what chance gives, by the method of moments.
    room = n - (total["squares"] or 0) / n if n else 0
    between = ((total["spread"] or 0) - n * mean * mean - (total["hosts"] - 1) * within) / room if room > 0 else 0
    strength = float(np.clip(within / between - 1, 2, 1000)) if between > 0 else 1000.0
    shrunk = lambda good, size, towards: (good + strength * towards) / (size + strength)
    hosts = hosts.select("host", shrunk(F.col("good"), F.col("n"), F.lit(mean)).alias("host_share"))
    paths = (labelled.groupBy("host", "path").agg(F.sum("good").alias("good"), F.count("*").alias("n")).join(hosts, "host")
             .select("path", "host", shrunk(F.col("good"), F.col("n"), F.col("host_share")).alias("path_share")))
    return hosts, paths, mean


def quality(docs: DataFrame, labels: DataFrame, sites: DataFrame) -> DataFrame:
    """``doc_id``, ``text_score``, ``site_share``, ``score`` and ``kept`` for every row of ``docs``.

    ``labels(doc_id, quality, toxic)`` calls a document good if its quality is
    1 and it is not toxic; labels that are null or name no document are left
    out.  A site without labels has the corpus share; without any labels all
    scores are a half.  ``kept`` means a score of a half or more.  Repeated rows
    each get their row, and a null text counts as empty.
    """
    spark = docs.sparkSession
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double")
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min(good).alias("good"))
    share = min(1.0, TRAINING_ROWS / max(labels.count(), 1))
    pick = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = docs.select("doc_id", "text").join(F.broadcast(labels.where(pick)), "doc_id").select("text", "good").toPandas()
    log_odds = text_classifier(sample)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "odds": [log_odds(t) for t in batch["text"]]})

    path = scratch_path(spark, "text-scores")
    docs.select("doc_id", "text").mapInPandas(score, "doc_id long, odds double").join(sites, "doc_id", "left").write.parquet(path)
    scored = spark.read.parquet(path)
    hosts, paths, mean = site_posteriors(labels.join(sites, "doc_id"))
    site = F.coalesce("path_share", "host_share", F.lit(mean))
    chance = lambda odds: 1 / (1 + F.exp(-odds))
    return (scored.join(paths, ["host", "path"], "left").join(hosts, "host", "left")
            .select("doc_id", "host", "path", chance(F.col("odds")).alias("text_score"), site.alias("site_share"),
                    chance(F.col("odds") + logit(site) - logit(F.lit(mean))).alias("score"))
            .withColumn("kept", F.col("score") >= 0.5))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text and its site."""
    docs = read_table(spark, tables_dir, "documents")
    return quality(docs, read_table(spark, tables_dir, "labels"), document_sites(docs, read_table(spark, tables_dir, "pages")))
