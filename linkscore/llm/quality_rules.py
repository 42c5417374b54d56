"""Heuristic quality rules, compiled from a threshold table into one projection.

Every measure is a plain Spark expression over the whole text, so the rules run
where the table is scanned: no shuffle and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscore.llm.words import let, window_hashes, words
from linkscore.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    a an and are as at be by for from has have in is it of on or that the this to was were will with
    als am auch auf aus bei das dem den der des die durch ein eine einer für im ist mit nicht oder sich sie und von war zu zur
    au aux avec ce dans de des du elle en est et il la le les mais ne ou par pas pour qui que se sur un une
    al como con de del el en entre es esta la las lo los más no o para pero por que se sin su un una y
""".split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``."""

    name: str
    measure: str
    low: float
    high: float


RULES = (
    Rule("length", "n_words", 10, 10_000_000),
    Rule("word_length", "word_chars / n_words", 2, 15),
    Rule("symbols", "n_symbols / n_words", 0, 0.2),
    Rule("stop_words", "(n_stop_words + 1) / n_words", 0.04, 2),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0, 0.5),
    Rule("repeated_words", "n_repeat_words / n_words", 0, 0.2),
)


def repeated_words(tokens: Column) -> Column:
    """Words inside a ``WINDOW``-word run that the same text holds more than once."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeats(keys: Column, bits: Column) -> Column:
        """Ascending positions of the windows whose hash equals a neighbour's in sorted ``keys``."""
        def same_as(key: Column, i: Column) -> Column:
            other = F.call_function("shiftright", F.get(keys, i), bits)
            return F.coalesce(other == F.call_function("shiftright", key, bits), F.lit(False))

        found = F.filter(keys, lambda key, i: same_as(key, i - 1) | same_as(key, i + 1))
        return F.sort_array(F.transform(found, lambda key: F.pmod(key, F.call_function(
            "shiftleft", F.lit(1).cast("long"), bits))))

    def count(hashes: Column) -> Column:
        # The position goes into the low bits of the hash, as few as this text
        # needs, because Spark sorts plain numbers much faster than structs.
        bits = F.length(F.bin(F.size(hashes)))
        keys = F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits) + i)
        # Sorting is only worth it for the few texts that repeat a window.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(keys), lambda found: let(repeats(found, bits), covered)))

    return let(window_hashes(tokens, WINDOW), count)


def measures(text: Column) -> Column:
    """A struct of the counts that the rules compare, for the whole ``text``."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counts = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.size(F.filter(w, lambda x: x.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        repeated_words(w).alias("n_repeat_words")))
    line_counts = let(lines, lambda found: F.struct(
        F.size(found).cast("long").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines")))
    symbols = F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long")
    return F.struct(counts.alias("words"), line_counts.alias("lines"), symbols.alias("n_symbols"))


def passes(rules: tuple[Rule, ...]) -> Column:
    """One boolean expression over the measure columns; an undefined ratio passes."""
    verdict = F.lit(True)
    for rule in rules:
        verdict = verdict & F.coalesce(F.expr(f"try_divide({rule.measure.replace('/', ',')})").between(rule.low, rule.high)
                                       if "/" in rule.measure else F.expr(rule.measure).between(rule.low, rule.high), F.lit(True))
    return verdict


def score(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, the measures, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``base_failed`` marks texts under 10 words and texts with over a fifth of
    their words in repeated runs; no rule table can keep those.  A null or
    empty text has no words and so fails.  Repeated rows are scored each; other
    columns of ``docs`` are ignored.
    """
    found = docs.select("doc_id", measures(F.coalesce(F.col("text"), F.lit(""))).alias("m"))
    flat = found.select("doc_id", "m.words.*", "m.lines.*", "m.n_symbols")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return flat.withColumn("base_failed", failed).withColumn("kept", ~failed & passes(rules))


def keep(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes, with their columns unchanged."""
    held = docs.select(F.struct("*").alias("row"), F.col("doc_id"), F.col("text"))
    found = held.select("row", measures(F.coalesce(F.col("text"), F.lit(""))).alias("m"))
    flat = found.select("row", "m.words.*", "m.lines.*", "m.n_symbols")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return flat.where(~failed & passes(rules)).select("row.*")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with the production rules."""
    return score(read_table(spark, tables_dir, "documents"))
