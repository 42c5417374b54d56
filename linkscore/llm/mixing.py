"""Mixing sources: temperature-scaled weights, realised as permutations of blocks.

A source with a share ``p`` of all tokens gets the weight ``p^t``, normalised.
``t = 1`` keeps the corpus as it is, ``t = 0`` makes all sources equal, and larger
exponents favour the large ones.  The exponent is the one that gives the mixture
its target entropy, unless a source would have to repeat too often.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscore.llm.words import words
from linkscore.session import scratch_path
from linkscore.sources.tables import read_table

MIN_BLOCKS = 256
# One task puts the blocks of a source in order, so their number is bounded and blocks grow instead.
MAX_BLOCKS = 100_000
BLOCK_TOKENS = 1_000_000
SECTIONS = 32
PASSES = 4
MAX_EXPONENT = 32.0


class Temperature(NamedTuple):
    exponent: float
    entropy: float  # as a fraction of the entropy of equal weights


def mixture_temperature(shares: DataFrame, budget_share: float, target_entropy: float, max_repeats: float) -> Temperature:
    """The exponent that takes the sources from their own shares towards the target entropy.

    ``shares(p)`` has one row per source.  Exponents below 1 even out sources
    that are too unequal, those above 1 set apart sources that are too equal.
    The search goes from 1 as far as the target, or up to the point where a
    source would repeat more often than allowed.  Each pass cuts the interval
    into ``SECTIONS`` parts and evaluates all cuts in a single aggregation.
    """
    top = shares.agg(F.max("p")).first()[0]
    if top is None:
        return Temperature(1.0, 1.0)
    part = F.col("p") / F.lit(top)

    def measured(cuts: list[float]) -> list[tuple[float, float]]:
        """Entropy and most repeats at each exponent."""
        sums = [F.struct(F.sum(F.pow(part, F.lit(t))).alias("z"), F.sum(F.pow(part, F.lit(t)) * t * F.log(part)).alias("w"),
                         F.max(F.pow(part, F.lit(t - 1))).alias("most")).alias(f"c{i}") for i, t in enumerate(cuts)]
        row = shares.agg(F.log(F.count("*")).alias("even"), *sums).first()
        return [((math.log(z) - w / z) / row["even"] if row["even"] else 1.0, budget_share * most / z / top)
                for z, w, most in (row[f"c{i}"] for i in range(len(cuts)))]

    entropy = measured([1.0])[0][0]
    flatter = entropy < target_entropy
    good, bad = 1.0, 0.0 if flatter else MAX_EXPONENT
    for _ in range(PASSES):
        cuts = [good + (bad - good) * i / SECTIONS for i in range(SECTIONS + 1)]
        last = 0
        for i, (reached, repeats) in enumerate(measured(cuts)):
            short = reached <= target_entropy + 1e-9 if flatter else reached >= target_entropy - 1e-9
            if not short or repeats > max_repeats + 1e-9:
                break
            last, entropy = i, reached
        good, bad = cuts[last], cuts[min(last + 1, SECTIONS)]
    return Temperature(good, entropy)


def block_of(doc_id: str, blocks: str, seed: int) -> Column:
    """A document's block: an even random split, the same in every run."""
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.col(blocks))


def mix(docs: DataFrame, budget_share: float = 1.0, target_entropy: float = 0.9,
        max_repeats: float = 4.0, seed: int = 1) -> DataFrame:
    """The mixture: the columns of ``docs`` and ``epoch``, ``block``, ``place``, ``exponent``, ``entropy``.

    ``exponent`` and ``entropy``, the same on every row, tell how far the search
    of :func:`mixture_temperature` came.

    Its size is ``budget_share`` times the corpus, in words.  Each source's
    documents fall into random blocks; whole passes over all blocks are taken
    first, then blocks in random order until the source's budget is met, to
    within half a block.  Reading by ``epoch``, then ``place``, gives blocks of
    all sources in random order.  A document appears once for each epoch that
    takes its block.  Documents without a source form a source of their own;
    those without an id share a block, columns of ``docs`` named like the added
    ones give way; those without words carry no tokens and
    go where their block goes.
    """
    spark = docs.sparkSession
    if budget_share > max_repeats:
        raise ValueError(f"a budget of {budget_share} corpora needs more than {max_repeats} repeats")
    source = F.coalesce(F.col("source"), F.lit(""))
    path = scratch_path(spark, "tokens")
    (docs.select("doc_id", source.alias("mix_source"),
                 F.size(words(F.col("text"))).cast("long").alias("n_tokens")).write.parquet(path))
    counted = spark.read.parquet(path)
    path = scratch_path(spark, "sources")
    counted.groupBy("mix_source").agg(F.sum("n_tokens").alias("tokens")).write.parquet(path)
    sizes = spark.read.parquet(path)
    total = F.lit(sizes.agg(F.sum("tokens")).first()[0] or 1)
    used = sizes.where("tokens > 0").withColumn("p", F.col("tokens") / total)
    exponent, entropy = mixture_temperature(used, budget_share, target_entropy, max_repeats)
    scale = used.agg(F.sum(F.pow("p", F.lit(exponent)))).first()[0] or 1.0

    blocks = F.least(F.lit(MAX_BLOCKS), F.greatest(F.lit(MIN_BLOCKS), F.ceil(F.col("tokens") / BLOCK_TOKENS))).cast("long")
    wanted = F.pow(F.col("tokens") / total, F.lit(exponent)) / scale * total * budget_share
    epochs = F.coalesce(F.try_divide(wanted, F.col("tokens")), F.lit(1.0))
    plan = sizes.select("mix_source", blocks.alias("blocks"), F.floor(epochs).alias("whole"),
                        (F.col("tokens") * (epochs - F.floor(epochs))).alias("rest"))
    by_block = (counted.join(plan, "mix_source").withColumn("block", block_of("doc_id", "blocks", seed))
                .groupBy("mix_source", "block", "blocks", "whole", "rest").agg(F.sum("n_tokens").alias("size")))
    # One row per block, not per document, so the running sum stays small.
    order = Window.partitionBy("mix_source").orderBy(F.xxhash64("mix_source", "block", F.lit(seed)), "block")
    upto = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    copies = F.col("whole") + F.when(upto - F.col("size") / 2 < F.col("rest"), 1).otherwise(0)
    taken = by_block.withColumn("copies", copies).where("copies > 0").select("mix_source", "block", "copies")

    # Columns are numbered on the way, so that no name of the caller meets one used here.
    kept = [name for name in docs.columns if name not in ("epoch", "block", "place", "exponent", "entropy")]
    numbered = docs.select(*[F.col(name).alias(f"column{i}") for i, name in enumerate(kept)],
                           F.col("doc_id").alias("mix_id"), source.alias("mix_source"))
    placed = (numbered.join(plan.select("mix_source", "blocks"), "mix_source")
              .withColumn("block", block_of("mix_id", "blocks", seed)).join(taken, ["mix_source", "block"])
              .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
              .withColumn("place", F.xxhash64("mix_source", "block", "epoch", F.lit(seed))))
    return placed.select(*[F.col(f"column{i}").alias(name) for i, name in enumerate(kept)], "epoch", "block", "place",
                         F.lit(exponent).alias("exponent"), F.lit(entropy).alias("entropy"))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mixture of all documents, by id: which are read in which epoch and place."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix(docs).drop("text")
