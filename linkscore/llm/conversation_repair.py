"""Cheapest repair of conversations whose turns are missing, repeated or cut off.

A sound conversation has an optional system turn, then user and assistant in
turn, ending with the assistant.  Every turn is reduced to one symbol for its
role and fault, every conversation to its signature.  Conversations that end
alike need the same repair from there on, so signatures share their nodes from
the end: one node per different ending, which holds the cost of the rest and
the best next edit for each state of the grammar.  Each node is worked out once
for all conversations that pass through it.  Signatures are sorted from their
ends, so only the nodes of the current one are in memory; neighbours in two
tasks work out the ending they share once each.

Turns stream through the tasks in order, and no conversation is held whole.
What grows with the longest one is its signature and its list of edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkscore.operators.skew import salted_join
from linkscore.plans.ranking import materialise

BLANKS = " \t\n\v\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5

# States of the grammar: nothing yet, or the role of the last turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}

# For each state the cost of the rest and the next edit.
Node = list[tuple[float, str]]

FAULTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
CONVERSATION = [("conv_id", pa.int64())] + [(name, pa.int64()) for name in FAULTS]
READ = pa.schema([*CONVERSATION, ("signature", pa.string())])
REPAIRED = pa.schema([*CONVERSATION, ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])
TURN = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {'long' if field.type == pa.int64() else 'string'}" for field in schema)


def after(state: int, edit: str, initial: str) -> int:
    """The state after ``edit``, applied to a turn whose role starts with ``initial``."""
    if edit == DELETE:
        return state
    return KEPT[state, initial] if edit == KEEP else FOLLOWS[state]


def with_inserts(node: Node) -> Node:
    best = node
    for _ in range(3):  # no state needs more than three inserted turns
        best = [min(node[state], (COST[INSERT] + best[FOLLOWS[state]][0], INSERT)) for state in range(4)]
    return best


END = with_inserts([(0, ""), (float("inf"), ""), (float("inf"), ""), (0, "")])


def node_before(symbol: str, rest: Node) -> Node:
    """The node of an ending that has one more turn in front: ``x`` must go, capitals are truncated."""
    node, initial = [], symbol.lower()
    for state in range(4):
        edits = DELETE if symbol == "x" else DELETE + REROLE + (KEEP if (state, initial) in KEPT else "")
        extra = TRUNCATED_COST if symbol.isupper() else 0
        node.append(min((COST[edit] + (extra if edit != DELETE else 0) + rest[after(state, edit, initial)][0], edit) for edit in edits))
    return with_inserts(node)


def cheapest_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of every signature; they arrive written backwards, in order."""
    nodes, before = [END], ""
    for batch in batches:
        costs, audits = [], []
        for backwards in batch["backwards"].to_pylist():
            shared = len(commonprefix((before, backwards)))
            del nodes[shared + 1:]
            for symbol in backwards[shared:]:
                nodes.append(node_before(symbol, nodes[-1]))
            before = backwards
            costs.append(int(nodes[-1][NOTHING][0]))
            state, left, audit = NOTHING, len(backwards), []
            while edit := nodes[left][state][1]:
                audit.append(edit)
                state = after(state, edit, backwards[left - 1].lower() if left else "")
                left -= edit != INSERT
            audits.append("".join(audit))
        yield pa.RecordBatch.from_pydict({
            "signature": [backwards[::-1] for backwards in batch["backwards"].to_pylist()],
            "cost": pa.array(costs, pa.int64()), "audit": pa.array(audits, pa.string())})


def read_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and signature of each conversation, from its turns in order."""
    started, conv, faults = False, None, {}

    def finished() -> dict:
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        return {"conv_id": conv, "gaps": gaps, "blank": faults["b"], "duplicate": faults["d"], "truncated": faults["t"],
                "illegal": illegal, "signature": signature.decode()}

    for batch in batches:
        done = []
        for conv_id, turn, initial, fault in zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "initial", "fault"))):
            if not started or conv_id != conv:
                if started:
                    done.append(finished())
                started, conv, turns, illegal, last, signature = True, conv_id, None, 0, None, bytearray()
                faults = dict.fromkeys("bdt-", 0)
            if turn is not None:  # first, last and number of different turns
                turns = (turns[0], turn, turns[2] + (turn != turns[1])) if turns else (turn, turn, 1)
            illegal += last is not None and last + initial not in ("su", "ua", "au")
            last = initial
            faults[fault] += 1
            symbol = "x" if fault in "bd" else initial if initial and initial in "sua" else "o"
            signature += (symbol.upper() if fault == "t" else symbol).encode()
        yield pa.RecordBatch.from_pylist(done, READ)
    if started:
        yield pa.RecordBatch.from_pylist([finished()], READ)


def with_content(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("content"))


def turn_order() -> list:
    """Turns by number, those without one first; equal numbers by role and a hash of the content."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("content")]


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns(conv_id, turn, role, text)``.

    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault:
    no text, role and text as in an earlier turn, no ``.``, ``!`` or ``?`` at the
    end.  ``gaps`` counts the numbers missing between the first and the last
    turn, ``illegal`` the neighbours whose roles may not follow each other.
    ``audit`` has a letter per edit: Keep, Rerole to user or assistant, Delete,
    Insert an empty turn.  Of equally cheap repairs it names the first in ASCII
    order.  Blank and duplicate turns must go.  Null roles and texts count as
    empty; turns without ``conv_id`` form one conversation; repeated rows are
    duplicates.  Other columns are ignored, and no turns give no rows.
    """
    spark = turns.sparkSession
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    marks = with_content(turns).select("conv_id", "turn", "role", "content", F.substring("role", 1, 1).alias("initial"), last.alias("last"))
    copies = Window.partitionBy("conv_id", "content").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(F.col("last") == "", "b").when(F.row_number().over(copies) > 1, "d")
             .when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-"))
    marked = marks.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", *turn_order())
    read = materialise(spark, marked.select("conv_id", "turn", "initial", "fault").mapInArrow(read_conversations, ddl(READ)), "conversations")
    backwards = read.select(F.reverse("signature").alias("backwards")).distinct()
    edits = (backwards.repartitionByRange("backwards").sortWithinPartitions("backwards")
             .mapInArrow(cheapest_edits, "signature string, cost long, audit string"))
    return salted_join(spark, read, edits, "signature").select("conv_id", *FAULTS, "cost", "audit")


def edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(plan, role, text)`` of every repaired turn; each plan arrives before its turns.

    A plan's first tuple has no role and marks its begin.
    """
    plan, edits, state = None, iter(()), NOTHING

    def inserted(edit: str | None) -> Iterator[tuple]:
        nonlocal state
        while edit == INSERT:
            state = FOLLOWS[state]
            yield plan, ROLES[state], ""
            edit = next(edits, None)
        return edit

    for batch in batches:
        for new, role, text in zip(*(batch[name].to_pylist() for name in ("plan", "role", "text"))):
            if new is not None:
                yield from inserted(next(edits, None))
                plan, edits, state = new, iter(new["audit"]), NOTHING
                yield plan, None, None
                continue
            edit = yield from inserted(next(edits))
            state = after(state, edit, role[:1])
            if edit != DELETE:
                yield plan, ROLES[state] if edit == REROLE else role, text
    yield from inserted(next(edits, None))


def with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Turns in order, behind a row with their conversation's plan."""
    heads = plans.select("conv_id", F.struct(*plans.columns).alias("plan"))
    rows = with_content(turns).unionByName(heads, allowMissingColumns=True)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("plan").isNull(), *turn_order())
            .select("plan", "role", "text"))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: the turns after the edits that ``plans`` lists, numbered from 0."""
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, place = [], 0
        for plan, role, text in edited_turns(batches):
            if role is None:
                place = 0
                continue
            rows.append({"conv_id": plan["conv_id"], "place": place, "role": role, "text": text})
            place += 1
            if len(rows) == 1_000:
                yield pa.RecordBatch.from_pylist(rows, TURN)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, TURN)

    return with_plans(turns, plans).mapInArrow(repaired, ddl(TURN))


def repair_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``plans`` with the digest of each repaired conversation, its turns as ``role:text`` lines."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current, digest = [], None, hashlib.sha256()
        for plan, role, text in edited_turns(batches):
            if role is not None:
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
                continue
            if current is not None:
                done.append({**current, "repaired_sha256": digest.hexdigest()})
            current, digest, separator = plan, hashlib.sha256(), ""
            if len(done) == 1_000:
                yield pa.RecordBatch.from_pylist(done, REPAIRED)
                done = []
        if current is not None:
            done.append({**current, "repaired_sha256": digest.hexdigest()})
        yield pa.RecordBatch.from_pylist(done, REPAIRED)

    return with_plans(turns, plans).mapInArrow(digests, ddl(REPAIRED))
