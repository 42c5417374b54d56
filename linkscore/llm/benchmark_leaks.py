"""Benchmark items inside documents, also with other numbers, names or units.

Numbers, names and units become typed placeholders, so a question and its
re-parameterised copy share their template.  Template windows of five words, or
of a shorter item's length, are joined by hash.  A shared template is a leak only if the slots agree: every
value of the item must stand for one value in the document.  Two values may
stand for the same one, as when 2 and 5 hours both become 5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscore.llm.hashing import window_hashes, word_hashes
from linkscore.llm.words import words
from linkscore.session import scratch_path
from linkscore.sources.tables import read_table

WINDOW = 5
CONTAINED = 0.8
# Up to this many item windows (16 bytes each) are sent to every executor.
BROADCAST_WINDOWS = 2_000_000

UNITS = ("mm cm m km g kg mg t l ml s ms min h kb mb gb tb w kw v a hz khz mhz ghz "
         "inch inches foot feet yard yards mile miles ounce ounces pound pounds gallon gallons "
         "second seconds minute minutes hour hours day days week weeks month months year years "
         "metre metres meter meters gram grams litre litres liter liters "
         "dollar dollars euro euros cent cents percent degree degrees").split()
# Every slot begins with one of these characters, which lets the matcher skip the rest.
SLOTS = re.compile(
    r"[$€£0-9A-Z](?:"
    r"(?<=[A-Z])(?<=[^\s.!?:]\s.)[^\s.,;:!?]*"
    r"|(?<![A-Z])(?<!\S.)\S*?(?P<end>(?=[.,;:!?]?(?:\s|$)))"
    r"(?P<unit>[ \t-\r](?:" + "|".join(UNITS) + r")(?![^\s.,;:!?]))?)")

FIRST_WORD = re.compile(r"^[A-Z][^\s.,;:!?]*")


def template(text: str | None) -> str:
    """``text`` with every number, unit and mid-sentence capitalised word as a placeholder."""
    def placeholder(slot: re.Match) -> str:
        if slot["end"] is None:
            return "<name>"
        return "<number> <unit>" if slot["unit"] else "<number>"

    return SLOTS.sub(placeholder, text or "")


def ascii_words(text: str) -> list[str]:
    for blank in "\t\n\v\f\r":
        text = text.replace(blank, " ")
    return [word for word in text.split(" ") if word]


def slot_values(words: list[str], forms: list[str], size: int, windows: int) -> list[str | None]:
    """For each window the words that its placeholders stand for, last first, one per line; null without placeholders."""
    values: list[str | None] = [None] * windows
    if words is not forms:
        for at, (word, form) in enumerate(zip(words, forms)):
            if word != form:
                for window in range(max(0, at - size + 1), min(at + 1, windows)):
                    values[window] = word.strip(".,;:!?") + ("" if values[window] is None else "\n" + values[window])
    return values


def template_windows(text: str, sizes: list[int], item: bool, with_slots: bool) -> tuple[np.ndarray, np.ndarray, list[str | None]]:
    """Places, hashes and slot values of the template windows of ``text`` in all ``sizes``.

    A capitalised word at the start of a sentence may be a name or not, and the
    same word after a heading counts as one.  So a window that begins with such
    a word is given twice, with the word and with a placeholder.

    In a short ``item`` that word must be the same in a document, and so must
    every value if fewer than two words are no placeholders.  Such values are
    marked by ``=``.  Without ``with_slots`` there are no values.
    """
    shape = template(text)
    hashes, forms = word_hashes(shape), ascii_words(shape)
    words = forms if shape == text or not with_slots else ascii_words(text)
    if item:
        sizes = [min(WINDOW, len(forms))]
    capitals = np.array([at for at, form in enumerate(forms) if "A" <= form[0] <= "Z"], int)
    names = word_hashes(" ".join(FIRST_WORD.sub("<name>", forms[at]) for at in capitals))
    places, windows, slots = [np.empty(0, int)], [np.empty(0, np.uint64)], []
    for size in sizes:
        if not 0 < size <= len(forms):
            continue
        plain = window_hashes(hashes, size)
        starts = capitals[capitals < len(plain)]
        places += [np.arange(len(plain)), starts]
        windows.append(plain)
        if len(starts):
            named = np.column_stack([names[:len(starts)], *[hashes[starts + k] for k in range(1, size)]])
            windows.append(window_hashes(named.ravel(), size)[::size])
        if not with_slots:
            continue
        values, short = slot_values(words, forms, size, len(plain)), item and size < WINDOW
        if short and sum(not form.startswith("<") for form in forms) < 2:
            values = [value and "=" + value.replace("\n", "\n=") for value in values]
        slots += values + [("" if values[at] is None else values[at] + "\n") + "=" * short + words[at].strip(".,;:!?") for at in starts]
    return np.concatenate(places), np.concatenate(windows).astype("int64"), slots


def windows_of(table: DataFrame, name: str, sizes: list[int], with_slots: bool = True) -> DataFrame:
    """One row per template window: ``window``, and ``<name>_id``, ``<name>_at`` and ``<name>_slots``.

    Without ``with_slots`` the last column is null, which takes far less time.

    Benchmark items shorter than a window are one window of their own length.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places, windows, slots = zip(*[template_windows(text, sizes, name == "item", with_slots) for text in batch["text"]]) if len(batch) else ((), (), ())
            yield pd.DataFrame({"id": batch["id"].astype("Int64"), "places": places, "windows": windows, "slots": slots})

    found = table.select(F.col(f"{name}_id").alias("id"), "text").mapInPandas(
        find, "id long, places array<int>, windows array<long>, slots array<string>")
    return found.select("id", F.explode(F.arrays_zip("places", "windows", "slots")).alias("w")).select(
        F.col("id").alias(f"{name}_id"), F.col("w.places").alias(f"{name}_at"),
        F.col("w.windows").alias("window"), F.col("w.slots").alias(f"{name}_slots"))


def agreeing_windows(matches: list) -> int:
    """How many of an item's windows lie in places of a document where the slots agree."""
    places: dict[int, list] = {}
    for match in matches:
        places.setdefault(match["doc_at"] - match["item_at"], []).append(match)
    agreed: set[int] = set()
    for found in places.values():
        slots = {pair for match in found if match["item_slots"] and match["doc_slots"]
                 for pair in zip(match["item_slots"].split("\n"), match["doc_slots"].split("\n"))}
        same = all(item[1:] == value for item, value in slots if item.startswith("="))
        if same and len({item for item, _ in slots}) == len(slots):
            agreed |= {match["item_at"] for match in found}
    return len(agreed)


def check_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[["doc_id", "item_id", "item_windows"]].assign(agreed=[agreeing_windows(m) for m in batch["matches"]])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``contained`` for every document that holds a benchmark item.

    ``contained`` is the share of the item's template windows found with
    agreeing slots, at least 0.8.  Rows without id or text leak nothing;
    repeated rows give one result.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    benchmark = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    path = scratch_path(spark, "benchmark-windows")
    benchmark = benchmark.dropDuplicates(["item_id"])
    windows_of(benchmark, "item", [WINDOW]).write.parquet(path)
    items = spark.read.parquet(path)
    small = items.count() <= BROADCAST_WINDOWS
    length = F.size(words(F.col("text")))
    short = [row[0] for row in benchmark.select(length.alias("n")).where(f"n > 0 and n < {WINDOW}").distinct().collect()]
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("item_windows"))
    enough = lambda count: F.col(count) >= CONTAINED * F.col("item_windows")
    shared = lambda docs, with_slots: (windows_of(docs, "doc", [WINDOW, *short], with_slots)
                                       .join(F.broadcast(items) if small else items, "window").groupBy("doc_id", "item_id"))
    # Slots are worked out only for documents that hold enough of an item's template.
    path = scratch_path(spark, "template-matches")
    (shared(docs, False).agg(F.countDistinct("item_at").alias("n")).join(sizes, "item_id").where(enough("n"))
     .select("doc_id").distinct().write.parquet(path))
    suspects = docs.join(spark.read.parquet(path), "doc_id")
    match = F.struct("doc_at", "item_at", "doc_slots", "item_slots")
    found = shared(suspects, True).agg(F.countDistinct("item_at").alias("n"), F.collect_set(match).alias("matches"))
    return (found.join(sizes, "item_id").where(enough("n")).drop("n")
            .select("doc_id", "item_id", "item_windows", "matches")
            .mapInPandas(check_slots, "doc_id long, item_id long, item_windows long, agreed long")
            .where(enough("agreed"))
            .select("doc_id", "item_id", (F.col("agreed") / F.col("item_windows")).alias("contained")))


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, columns unchanged."""
    leaking = benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaking.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
