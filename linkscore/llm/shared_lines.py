"""Removal of lines that many documents share, such as menus, footers and notices.

A line's key is the line without ASCII blanks at its ends, A-Z lower-cased.
Keys are hashed to 64 bits and dealt to shards.  A minimal perfect hash of each
shard gives every hash that occurs a place of its own in two plain arrays: a
32-bit fingerprint and the number of documents with that line.  The shard takes
about nine bytes a line, so copies of it can go to wherever its lines are looked
up: a line that a third of all documents hold is looked up in many tasks.

Two different lines get the same hash with a probability of 2^-64.  A line that
the index does not hold passes for another one with a probability of 2^-32.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscore.llm.hashing import BASE, mixed
from linkscore.operators.skew import SALT, hot_keys_from_counts, replicate_rows, salt_rows
from linkscore.plans.ranking import materialise
from linkscore.session import default_partitions
from linkscore.sources.tables import read_table

BLANKS = b" \t\n\v\f\r"
LINES_PER_SHARD = 250_000
INDEX = "shard int, shards int, lines long, levels array<int>, taken binary, fingerprints binary, documents binary"


def line_hash(line: bytes, min_chars: int) -> int | None:
    """The hash of a line's key; none for keys under ``min_chars`` code points."""
    key = line.strip(BLANKS).lower()
    return xxhash.xxh3_64_intdigest(key) if len(key.decode()) >= min_chars else None


def texts_of(column: pa.Array) -> list[bytes]:
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def distinct_hashes(min_chars: int):
    @F.arrow_udf("array<long>")
    def hashes(text: pa.Array) -> pa.Array:
        found = [{line_hash(line, min_chars) for line in text.split(b"\n")} - {None} for text in texts_of(text)]
        ends = np.cumsum([0] + [len(lines) for lines in found])
        values = np.fromiter((line for lines in found for line in lines), np.uint64, ends[-1])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))

    return hashes


def spots(lines: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(lines + np.uint64((level + 1) * int(BASE) % 2**64)) % np.uint64(size)).astype(np.int64)


def perfect_hash(lines: np.ndarray) -> list[np.ndarray]:
    """Bitmaps of a minimal perfect hash over distinct ``lines``.

    A line whose spot in the first bitmap is its alone is placed there; the
    others try the next, smaller bitmap, and so on.
    """
    levels = []
    while len(lines):
        at = spots(lines, len(levels), len(lines))
        alone = np.bincount(at, minlength=len(lines)) == 1
        levels.append(alone)
        lines = lines[~alone[at]]
    return levels


def places(lines: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Each line's number among the indexed ones, -1 where no bitmap knows it."""
    found, before, left = np.full(len(lines), -1), 0, np.arange(len(lines))
    for level, taken in enumerate(levels):
        at = spots(lines[left], level, len(taken))
        here = taken[at]
        found[left[here]] = before + np.cumsum(taken)[at[here]] - 1
        before += int(taken.sum())
        left = left[~here]
    return found


def build_shard(shards: int):
    def build(counted: pa.Table) -> pa.Table:
        lines = counted["line"].to_numpy().view(np.uint64)
        documents = counted["count"].to_numpy()
        levels = perfect_hash(lines)
        at = places(lines, levels)
        fingerprints, counts = np.empty(len(lines), np.uint32), np.empty(len(lines), np.uint32)
        fingerprints[at] = lines >> np.uint64(32)
        counts[at] = np.minimum(documents, np.iinfo(np.uint32).max)
        return pa.table({
            "shard": counted["shard"][:1], "shards": pa.array([shards], pa.int32()), "lines": [int(documents.sum())],
            "levels": pa.array([[len(taken) for taken in levels]], pa.list_(pa.int32())),
            "taken": [np.packbits(np.concatenate(levels)).tobytes()],
            "fingerprints": [fingerprints.tobytes()], "documents": [counts.tobytes()],
        })

    return build


def look_up(min_documents: int):
    def shared(asked: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(shard) or not len(asked):
            return asked.select(["document", "line"])[:0]
        row = shard.select(["levels", "taken", "fingerprints", "documents"]).to_pylist()[0]
        bits = np.unpackbits(np.frombuffer(row["taken"], np.uint8)).astype(bool)
        levels = np.split(bits[:sum(row["levels"])], np.cumsum(row["levels"])[:-1])
        lines = asked["line"].to_numpy().view(np.uint64)
        at = places(lines, levels)
        known = (at >= 0) & (np.frombuffer(row["fingerprints"], np.uint32)[at] == lines >> np.uint64(32))
        shared = known & (np.frombuffer(row["documents"], np.uint32)[at] >= min_documents)
        return asked.select(["document", "line"]).filter(pa.array(shared))

    return shared


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(document, lines)``: the distinct line hashes of every text, stored."""
    # Documents equal in id and text have equal lines, so one key may serve them all.
    hashed = docs.select(F.xxhash64("doc_id", "text").alias("document"), distinct_hashes(min_chars)("text").alias("lines"))
    return materialise(docs.sparkSession, hashed, "line-hashes")


def index_lines(hashed: DataFrame) -> DataFrame:
    """One row per shard: its perfect hash and arrays, from the lines of :func:`hashed_lines`."""
    total = hashed.agg(F.sum(F.size("lines"))).first()[0] or 0
    shards = max(math.ceil(total / LINES_PER_SHARD), 1)
    counted = hashed.select(F.explode("lines").alias("line")).groupBy("line").count()
    index = (counted.withColumn("shard", F.pmod("line", F.lit(shards)).cast("int"))
             .groupBy("shard").applyInArrow(build_shard(shards), INDEX))
    return materialise(hashed.sparkSession, index, "line-index")


def shared_lines(hashed: DataFrame, index: DataFrame, min_documents: int) -> DataFrame:
    """``(document, shared)``: hashes of the lines that at least ``min_documents`` indexed documents hold."""
    spark = hashed.sparkSession
    first = index.select("shards").first()
    shard = F.pmod("line", F.lit(first["shards"] if first else 1)).cast("int")
    asked = hashed.select("document", F.explode("lines").alias("line")).withColumn("shard", shard)
    # Shards hold equally many different lines; only those with a very frequent one are split.
    sizes = index.select("shard", F.col("lines").alias("count")).persist()
    total = sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    hot = hot_keys_from_counts(spark, sizes, ["shard"], total, default_partitions(spark), 2 * LINES_PER_SHARD)
    sizes.unpersist()
    found = (salt_rows(asked, hot, ["document"]).groupBy("shard", SALT)
             .cogroup(replicate_rows(index, hot).groupBy("shard", SALT))
             .applyInArrow(look_up(min_documents), "document long, line long"))
    return found.groupBy("document").agg(F.collect_set("line").alias("shared"))


def without(min_chars: int):
    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def cleaned(text: pa.Array, shared: pa.Array) -> pa.Array:
        texts, counts, dropped = [], [], []
        for text, drop in zip(texts_of(text), shared.to_pylist()):
            lines = text.split(b"\n")
            if drop:
                drop = {line % 2**64 for line in drop}
                kept = [line for line in lines if line_hash(line, min_chars) not in drop]
                text = b"\n".join(kept)
            texts.append(text)
            counts.append(len(lines))
            dropped.append(len(lines) - len(kept) if drop else 0)
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
            ["text", "n_lines", "n_dropped"])

    return cleaned


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)``: every text without its shared lines.

    A line is shared if at least ``min_documents`` rows of ``docs`` hold its key
    and the key has ``min_chars`` code points or more; all of its copies go.
    The other lines stay as they are, joined by line feeds.  A null text counts
    as empty, which is one empty line.  Repeated rows count as often as they
    occur and each gets its row; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    hashed = hashed_lines(docs, min_chars)
    found = shared_lines(hashed, index_lines(hashed), min_documents)
    cleaned = (docs.withColumn("document", F.xxhash64("doc_id", "text")).join(found, "document", "left")
               .select("doc_id", without(min_chars)("text", "shared").alias("cleaned")))
    return cleaned.select("doc_id", "cleaned.*")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the digest of what stays, for every document."""
    cleaned = drop_shared_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
