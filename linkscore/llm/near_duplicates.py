"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Each random permutation of the shingles yields two signature values, its minimum
and its maximum, so a signature needs half the hash evaluations and estimates
similarity with less variance.  Runs of values form bands; documents that agree
on a band are candidates.  With 24 bands of 5 values a pair at similarity 0.85
misses every band with a probability below 1e-6, one at 0.80 below 1e-4.

Groups of copies may be very large, so pairs are never listed within a group:

1. Equal sets fall together by digest and go on as one document.
2. A document with too many shingles found in no other candidate, over 15% for
   a similarity of 0.85, cannot reach it with any, so it leaves.  What remains of a group of edited copies
   is close to the original.
3. In each bucket everyone is compared with one pivot, the document with the
   smallest share of shingles of its own.
4. Only buckets that still hold several components compare across them, inside
   tasks, in blocks of bounded size: everyone with those outside the largest one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscore.llm.hashing import mixed, shingles
from linkscore.operators.components import connected_components
from linkscore.operators.skew import salted_join
from linkscore.session import default_partitions, scratch_path
from linkscore.sources.tables import read_table

BANDS = 24
BAND_VALUES = 5
PERMUTATIONS = BANDS * BAND_VALUES // 2
FACTORS = mixed(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
BLOCK = 1_000


def band_hashes(found: np.ndarray) -> np.ndarray:
    """One hash per band of the min-max signature of a non-empty shingle set."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(found), 4096):  # bounds the memory that a long text takes
        permuted = FACTORS[:, None] * found[at:at + 4096]
        low, high = np.minimum(low, permuted.min(axis=1)), np.maximum(high, permuted.max(axis=1))
    values = mixed(np.concatenate((low, high))).reshape(BAND_VALUES, BANDS)
    total = np.arange(BANDS, dtype=np.uint64)
    for row in values:
        total = mixed(total + row)
    return total.view(np.int64)


def signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(text) for text in batch["text"]]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"].astype("Int64"),
            "n_shingles": [len(s) for s in sets],
            "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
            "bands": [band_hashes(s) if len(s) else None for s in sets],
        })


def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["doc_id"], "found": [shingles(text).view(np.int64) for text in batch["text"]]})


def similar(shared: Column, size: Column, other: Column, percent: int) -> Column:
    return 100 * shared >= percent * (size + other - shared)


def links_across(members: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between documents of different components in one block of a bucket."""
    sets = members["found"].to_list()
    sizes = np.array([len(s) for s in sets])
    every, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    component = members["component"].to_numpy()
    ids = members["id"].to_numpy()
    # Two sets share at most what each has in common with anyone in the block.
    common = np.add.reduceat((np.bincount(codes) > 1)[codes].astype(np.int64), starts)
    names, counts = np.unique(component, return_counts=True)
    mark = np.zeros(len(every), np.int64)
    pairs = []
    # A pair across components always has a member outside the largest one.
    for i in np.flatnonzero(component != names[counts.argmax()]):
        most = np.minimum(common, common[i])
        if not ((100 * most >= percent * (sizes + sizes[i] - most)) & (component != component[i])).any():
            continue
        own = codes[starts[i]:starts[i] + sizes[i]]
        mark[own] = 1
        shared = np.add.reduceat(mark[codes], starts)
        mark[own] = 0
        for j in np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared)):
            if component[j] != component[i]:
                pairs.append((ids[i], ids[j]))
                component = np.where(component == component[j], component[i], component)
    return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")


def stored(table: DataFrame, label: str) -> DataFrame:
    path = scratch_path(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def confirmed_links(docs: DataFrame, representatives: DataFrame, percent: int) -> DataFrame:
    """Enough links ``(a, b)`` between different sets to connect all that are similar."""
    members = representatives.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").count().where("count > 1").select("bucket")
    members = stored(members.join(shared, "bucket"), "buckets")

    # Candidates grow with the corpus, so texts meet them by shuffle at every size.
    texts = docs.join(members.select(F.col("id").alias("doc_id")).distinct().hint("merge"), "doc_id", "left_semi")
    sets = stored(texts.select("doc_id", "text").mapInPandas(full_sets, "id long, found array<long>")
                  .dropDuplicates(["id"]), "shingles")
    own = (sets.select("id", F.explode("found").alias("shingle"))
           .groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
           .groupBy("id").agg(F.count("*").alias("own")))
    linkable = (sets.select("id", F.size("found").alias("size")).join(own, "id", "left").fillna(0, "own")
                .where(100 * (F.col("size") - F.col("own")) >= percent * F.col("size"))
                .select("id", (F.col("own") / F.col("size")).alias("share")))
    members = stored(members.join(linkable, "id"), "linkable")

    pivots = members.groupBy("bucket").agg(F.min(F.struct("share", "id"))["id"].alias("pivot"))
    pairs = members.join(pivots, "bucket").where("id != pivot").select("id", "pivot").distinct()
    ours = sets.select("id", "found")
    theirs = sets.select(F.col("id").alias("pivot"), F.col("found").alias("pivot_found"))
    overlap = F.size(F.array_intersect("found", "pivot_found"))
    links = stored(pairs.join(ours, "id").join(theirs, "pivot")
                   .where(similar(overlap, F.size("found"), F.size("pivot_found"), percent))
                   .select(F.col("id").alias("a"), F.col("pivot").alias("b")), "links")

    labelled = (members.select("id", "bucket").join(connected_components(links), "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
    sizes = labelled.groupBy("bucket", "component").count()
    mixed_buckets = (sizes.groupBy("bucket").agg(F.sum("count").alias("n"), F.max(F.struct("count", "component")).alias("main"))
                     .where("n > main.count")
                     .select("bucket", F.col("main.component").alias("main"), F.ceil(F.col("n") / BLOCK).cast("int").alias("rows"),
                             F.ceil((F.col("n") - F.col("main.count")) / BLOCK).cast("int").alias("columns")))
    # A link across components has an end outside the bucket's main one.  Task (i, j)
    # compares block i of all members with block j of those outside, so one stray
    # document in a large group costs one more pass over the group.
    block = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    place = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    here = F.transform(every("columns"), lambda j: place(block("rows"), j))
    outside = F.when(F.col("component") != F.col("main"), F.transform(every("rows"), lambda i: place(i, block("columns"))))
    places = F.array_distinct(F.concat(here, F.coalesce(outside, F.array().cast("array<struct<i:int,j:int>>"))))
    spread = labelled.join(mixed_buckets, "bucket").select("id", "component", "bucket", F.inline(places))
    # Comparing takes time out of proportion to the bytes, so a fixed count of
    # partitions keeps Spark from merging small ones into a single task.
    tasks = 4 * default_partitions(docs.sparkSession)
    rest = stored(spread.join(ours, "id").repartition(tasks, "bucket", "i", "j")
                  .groupBy("bucket", "i", "j").applyInPandas(lambda block: links_across(block, percent), "a long, b long"), "more-links")
    return links.union(rest)


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents link at a Jaccard similarity of ``percent`` or more between their
    sets of five-word shingles; ``component_id`` is the smallest id reachable over
    links and ``kept`` marks that document.  Texts that are null or blank link
    with nothing.  Rows that share a ``doc_id`` count as one document; rows
    without one stay alone and are kept.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(docs.mapInPandas(signatures, "doc_id long, n_shingles long, digest binary, bands array<long>"),
                    "signatures")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("digest").agg(F.min("doc_id").alias("id"))
    first = usable.groupBy("digest").agg(F.min(F.struct("doc_id", "bands")).alias("first")).select("first.*")
    components = connected_components(confirmed_links(docs, first, percent))
    named = classes.join(components, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    empty = F.col("n_shingles") == 0
    return (salted_join(docs.sparkSession, signed.drop("bands"), named, "digest", "left")
            .withColumn("component_id", F.when(empty | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("component")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, columns unchanged."""
    dropped = near_duplicate_groups(docs, percent).where("not kept").select("doc_id")
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near duplicates among all documents."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
