"""Column expressions shared by the text operators: words and hashed word windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII blanks: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[ \t-\r]+"
# Sizes that keep work on very long texts in proportion to their length.
BLOCK = 128
CHUNK = 1000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    Spark may inline an aliased expression into every place that names it,
    also into a function applied to each element of an array.  A variable of
    a one-element ``transform`` is never inlined.
    """
    return F.transform(F.array(value), body)[0]


def running(values: Column, start: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``start``, then the results of combining it with the first, the first two ... and all ``values``.

    ``combine`` must be associative.  An array that grows by one element is
    copied each time, so blocks grow on their own, each from what all earlier
    blocks come to; long arrays then cost little more per element than short ones.
    """
    def steps(items: Column, first: Column) -> Column:
        return F.aggregate(items, F.array(first), lambda done, item: F.concat(
            done, F.array(combine(F.element_at(done, -1), item))))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(
            F.slice(block, 2, BLOCK), block[0], combine))
        return let(steps(totals, start), lambda before: F.concat(F.array(start), F.flatten(F.transform(
            blocks, lambda block, i: F.slice(steps(block, before[i]), 2, BLOCK)))))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
                         lambda i: F.slice(values, i * BLOCK + 1, BLOCK))
    return F.when(F.size(values) == 0, F.array(start)).otherwise(let(blocks, joined))


def chunked(text: Column) -> Column:
    """``text`` in chunks of ``CHUNK`` characters, for ``piece``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}+"), 0)


def piece(chunks: Column, begin: Column, end: Column) -> Column:
    """The characters from ``begin`` to before ``end``; unlike ``substring`` it doesn't count from the start of the text."""
    first = F.floor(begin / CHUNK).cast("int")
    held = F.slice(chunks, first + 1, F.floor(end / CHUNK).cast("int") - first + 1)
    return F.substring(F.array_join(held, ""), begin % CHUNK + 1, end - begin)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of ``text`` between ASCII blanks; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def window_hashes(tokens: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` consecutive tokens, in order.

    Fewer tokens than ``size`` give one hash of the whole sequence, no tokens
    give an empty array.
    """
    def windows(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - size, F.lit(0))
        # Elements past the end are null, and null leaves a hash unchanged.
        return F.when(F.size(hashes) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), last),
                        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)])))

    return let(F.transform(tokens, lambda word: F.xxhash64(word)), windows)
