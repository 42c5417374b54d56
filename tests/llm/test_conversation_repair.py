"""Repairs against a search through all edits, on short conversations made up for the tests."""

import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from linkscore.llm.conversation_repair import plan_repairs, repair_digests, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
TEXTS = ["Yes.", "No!", "Why? ", "and then", " \t", "", None, "é.\n"]


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        content, end = (role or "", text or ""), (text or "").rstrip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if content in seen else "truncated" if end not in ".!?" else "")
        seen.add(content)
    return found


def cheapest(turns):
    """Search by cost, then by edits, so the first complete repair is the one wanted."""
    marks, heap, done = faults(turns), [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, roles, kept = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, list(kept)
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))

        def add(price, edit, role, text, step):
            if role and re.fullmatch("s?(ua)*u?", roles + role[0]):
                heapq.heappush(heap, (cost + price, edits + edit, at + step, roles + role[0], (*kept, (role, text))))

        for role in ("user", "assistant"):
            add(5, "I", role, "", 0)
        if at < len(turns):
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles, kept))
            if marks[at] in ("", "truncated"):
                _, role, text = turns[at]
                extra = 5 if marks[at] else 0
                add(extra, "K", role, text, 1)
                for other in ("user", "assistant"):
                    add(1 + extra, "R", other, text, 1)


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(8)
    found = {}
    for conv in range(150):
        numbers = sorted(draw.sample(range(20), draw.randrange(1, 9)))
        found[conv] = [(number, draw.choice(ROLES[:4] if conv % 3 else ROLES), draw.choice(TEXTS[:3] if conv % 2 else TEXTS)) for number in numbers]
    found[150] = [(None, "system", "Go.")] + [(i, ROLES[i % 2], f"{i}.") for i in range(2_000)]
    found[151] = [(1, "user", "Yes.")] * 40
    return found


def test_against_search(spark, conversations):
    rows = [(conv, *turn) for conv, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({"plan": F.lit(1), "content": F.lit("x"), "audit": F.lit(None)}).repartition(4)
    plans = plan_repairs(turns)
    repaired = {}
    for row in repaired_turns(turns, plans).orderBy("conv_id", "place").collect():
        repaired.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    found = {row["conv_id"]: row for row in plans.collect()}
    assert found.keys() == conversations.keys()
    for conv, rows in conversations.items():
        cost, edits, kept = cheapest(rows)
        numbers = [number for number, _, _ in rows if number is not None]
        pairs = [(a[1] or "")[:1] + (b[1] or "")[:1] for a, b in zip(rows, rows[1:])]
        marks = faults(rows)
        assert found[conv].asDict() == {
            "conv_id": conv, "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)), "cost": cost, "audit": edits,
            "illegal": sum(pair not in ("su", "ua", "au") for pair in pairs),
            **{fault: marks.count(fault) for fault in ("blank", "duplicate", "truncated")}}
        assert repaired.get(conv, []) == kept


def test_digests(spark):
    rows = [(1, 0, "user", "a?"), (1, 1, "assistant", "b."), (2, 0, "user", ""), (None, 0, "user", "x."), (None, 1, "assistant", "y.")]
    turns = spark.createDataFrame(rows, SCHEMA)
    sha = lambda text: spark.range(1).select(F.sha2(F.lit(text), 256)).first()[0]
    found = {row["conv_id"]: row["repaired_sha256"] for row in repair_digests(turns, plan_repairs(turns)).collect()}
    assert found == {1: sha("user:a?\nassistant:b."), 2: sha(""), None: sha("user:x.\nassistant:y.")}


def test_no_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert repair_digests(turns, plan_repairs(turns)).count() == 0
