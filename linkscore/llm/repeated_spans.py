"""Passages that several documents share: keep the first, remove the others.

Every run of three or more consecutive sentences is hashed and counted over the
whole corpus.  A sentence goes if any run that covers it occurs earlier: in a
document with a smaller id, or further up in the same text.

Long sentences are also cut after certain words.  Which words, their hash
decides, so a passage has the same cuts wherever it stands, even when it begins
inside a sentence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscore.llm.hashing import BASE, mixed, word_hashes
from linkscore.operators.skew import SALT, hot_keys_from_counts, replicate_rows, salt_rows
from linkscore.session import default_partitions, scratch_path
from linkscore.sources.tables import read_table

RUN = 3
# Runs of very short sentences are common by chance, so they go on to this length.
RUN_WORDS = 12
# One word in so many ends a piece of a sentence.
CUT_EVERY = 8
# Pieces without such a word, as where one word repeats, end after this many.
LONGEST = 12
# Shorter repeats, such as set phrases, stay.
SPAN_WORDS = 25
ENDS = (".", "!", "?")
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def bounds_of(words: list[str], hashes: np.ndarray) -> np.ndarray:
    """Indices of the words that begin a sentence or a piece of one, and the number of words."""
    last = np.fromiter((word.endswith(ENDS) for word in words), bool, len(words))
    last |= mixed(hashes) % np.uint64(CUT_EVERY) == 0
    starts = np.concatenate(([0], np.flatnonzero(last[:-1]) + 1))
    if not words:
        return starts
    place = np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))
    return np.append(np.flatnonzero(place % LONGEST == 0), len(words))


def run_ends(bounds: np.ndarray) -> np.ndarray:
    """For each piece that begins a run, the word at which the run ends."""
    last = np.maximum(np.arange(len(bounds)) + RUN, np.searchsorted(bounds, bounds + RUN_WORDS))
    return bounds[last[last < len(bounds)]]


def run_hashes(text: str | None) -> np.ndarray:
    """A hash of each run of sentences, by the number of its first one."""
    hashes = word_hashes(text)
    bounds = bounds_of(ascii_words(text), hashes)
    ends = run_ends(bounds)
    starts = bounds[:len(ends)]
    # Differences of a running polynomial, divided by the power at which the run starts.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(np.full(len(hashes), BASE)))))
    shift = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(len(hashes), INVERSE))))
    return mixed((sums[ends] - sums[starts]) * shift[starts]).view(np.int64)


def ascii_words(text: str | None) -> list[str]:
    """Words between ASCII blanks."""
    return [word for word in (text or "").translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32}).split(" ") if word]


def hashed_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"row_key": batch["row_key"], "doc_id": batch["doc_id"].astype("Int64"),
                            "runs": [run_hashes(text) for text in batch["text"]]})


def without_sentences(text: str, repeated: np.ndarray) -> tuple[str, int]:
    """``text`` without the sentences that the runs starting at ``repeated`` cover, and the words removed."""
    words = ascii_words(text)
    bounds = bounds_of(words, word_hashes(text))
    ends = run_ends(bounds)
    covered = np.zeros(len(words) + 2, np.int8)
    for first in repeated:
        covered[bounds[first] + 1:ends[first] + 1] = 1
    edges = np.flatnonzero(np.diff(covered)).reshape(-1, 2)
    gone = np.zeros(len(words), bool)
    for start, end in edges[edges[:, 1] - edges[:, 0] >= SPAN_WORDS]:
        gone[start:end] = True
    if not gone.any():
        return text, 0
    kept, at = [], 0
    for word, drop in zip(words, gone):
        end = text.index(word, at) + len(word)
        if not drop:
            kept.append(text[at:end])
        at = end
    return "".join(kept).strip(), int(gone.sum())


def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        results = [(text, 0) if repeated is None else without_sentences(text, repeated)
                   for text, repeated in zip(batch["text"], batch["repeated"])]
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text": [text for text, _ in results],
                            "removed_words": [count for _, count in results]})


def drop_repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, the remaining ``text`` and ``removed_words`` for every row of ``docs``.

    Null texts stay null and empty ones empty.  Rows with equal id and text
    count as one document and get the same result.  A text may end up empty,
    as all copies of a document but the first do.  Repeats of fewer than
    ``SPAN_WORDS`` words stay.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    path = scratch_path(spark, "sentence-runs")
    (docs.mapInPandas(hashed_runs, "row_key long, doc_id long, runs array<long>")
     .select("row_key", "doc_id", F.posexplode("runs").alias("at", "run")).write.parquet(path))
    runs = spark.read.parquet(path)
    # Most runs occur once.  They are left out by their hashes alone, before anything else is shuffled.
    path = scratch_path(spark, "repeated-runs")
    runs.groupBy("run").count().where("count > 1").write.parquet(path)
    repeated = spark.read.parquet(path)
    hot = hot_keys_from_counts(spark, repeated, ["run"], runs.count(), default_partitions(spark))
    path = scratch_path(spark, "repeats")
    (salt_rows(runs, hot, ["row_key", "at"]).join(replicate_rows(repeated.select("run"), hot).hint("merge"), ["run", SALT])
     .write.parquet(path))
    repeats = spark.read.parquet(path)
    first = repeats.groupBy("run").agg(F.min(F.struct("doc_id", "row_key", "at")).alias("first"))
    later = (repeats.join(replicate_rows(first, hot).hint("merge"), ["run", SALT])
             .where(F.struct("doc_id", "row_key", "at") != F.col("first"))
             .groupBy("row_key").agg(F.collect_set("at").alias("repeated")))
    return docs.join(later.hint("merge"), "row_key", "left").select("doc_id", "text", "repeated").mapInPandas(
        cut, "doc_id long, text string, removed_words long")


def document_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones hold."""
    return drop_repeated_spans(read_table(spark, tables_dir, "documents"))
