"""Repair of conversations whose turns are lost, empty, repeated, cut short or given to the wrong speaker.

A sound conversation is an optional system turn followed by pairs of a user's and
an assistant's turn. Each conversation is edited into one at the least cost by
iterative-deepening A*: a depth-first search tries edits in ASCII order under a
cost bound that rises by one until a path fits, so the first path found is the
cheapest and, among equals, the first by name. States that failed are remembered
with the cost they could still spend.

A long conversation is searched in blocks of turns. Each block yields the best
edits between any two states of the pattern, and the blocks are joined in order, so
the work grows with the number of turns. The result is the same: of two equally
costly series of edits of one block none begins with the other, so what follows
doesn't change their order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import limit_batches

# Names of edits; the search tries them in this order.
DELETE, INSERT, KEEP, REROLE = "DIKR"
INSERT_COST, REROLE_COST, DELETE_COST, CUT_COST = 3, 3, 4, 3
# States: at the start, after a system turn, after a user's and after an assistant's. Sound conversations end at the
# start or after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
SOUND = (START, ASSISTANT)
# The speaker whose turn comes next in each state, and where his turn leads.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
# Turns of a conversation that are searched together.
BLOCK = 8

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE = " \t\n\v\f\r"
LEGAL = ("su", "ua", "au")

COUNTS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
REPORT = ", ".join(f"{c} long" for c in COUNTS) + ", audit string, repaired array<struct<role:string,text:string>>"


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each ``(role, text)``: blank, seen before in the conversation, or without an end mark."""
    seen: set[tuple[str, str]] = set()
    found: list[str | None] = []
    for turn in turns:
        text = turn[1].strip(WHITE)
        if not text:
            found.append(BLANK)
        elif turn in seen:
            found.append(DUPLICATE)
        else:
            found.append(None if text[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return found


def moves(state: int, initial: str, fault: str | None) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in a state, in the order of their names: name, cost and next state."""
    yield DELETE, DELETE_COST, state
    after = NEXT[state]
    yield INSERT, INSERT_COST, after[1]
    if fault in (BLANK, DUPLICATE):
        return
    spoilt = CUT_COST if fault else 0
    if initial == after[0][0]:
        yield KEEP, spoilt, after[1]
    elif initial == "s" and state == START:
        yield KEEP, spoilt, SYSTEM
    yield REROLE, REROLE_COST + spoilt, after[1]


def search(turns: list[tuple[str, str | None]], start: int, goals: tuple[int, ...]) -> tuple[int, str]:
    """Cost and names of the cheapest edits that lead turns, given as initial and fault, from a state to a goal."""
    least = {BLANK: DELETE_COST, DUPLICATE: DELETE_COST, TRUNCATED: min(CUT_COST, DELETE_COST), None: 0}
    ahead = [0]
    for _, fault in reversed(turns):
        ahead.append(ahead[-1] + least[fault])
    ahead.reverse()
    failed: dict[tuple[int, int], int] = {}

    def visit(at: int, state: int, left: int) -> str | None:
        """Names of edits for the turns from ``at`` on that cost no more than ``left``."""
        if at == len(turns) and state in goals:
            return ""
        if left < ahead[at] or failed.get((at, state), -1) >= left:
            return None
        steps = moves(state, *turns[at]) if at < len(turns) else [(INSERT, INSERT_COST, NEXT[state][1])]
        for name, cost, after in steps:
            found = visit(at + (name != INSERT), after, left - cost) if cost <= left else None
            if found is not None:
                return name + found
        failed[at, state] = left
        return None

    bound = ahead[0]
    while (found := visit(0, start, bound)) is None:
        bound += 1
    return bound, found


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and names of the cheapest edits that make a whole conversation sound."""
    best = {START: (0, "")}
    for at in range(0, max(len(turns), 1), BLOCK):
        block = turns[at : at + BLOCK]
        if at + BLOCK >= len(turns):
            ways = [(cost, names, *search(block, state, SOUND)) for state, (cost, names) in best.items()]
            return min((a + b, names + more) for a, names, b, more in ways)
        reached: dict[int, tuple[int, str]] = {}
        for state, (cost, names) in best.items():
            # Before the first user's turn a conversation stays where it is, or a system turn opens it.
            opens = state == START and any(initial == "s" and fault not in (BLANK, DUPLICATE) for initial, fault in block)
            early = [goal for goal in (START, SYSTEM) if goal == state or (goal == SYSTEM and opens)]
            for goal in (*early, USER, ASSISTANT):
                more, further = search(block, state, (goal,))
                reached[goal] = min(reached.get(goal, (cost + more, names + further)), (cost + more, names + further))
        best = reached
    raise AssertionError("unreachable")


def apply_edits(turns: list[tuple[str, str]], names: str) -> list[tuple[str, str]]:
    """The turns after the named edits; inserted ones have an empty text."""
    state, rest, repaired = START, iter(turns), []
    for name in names:
        role, after = NEXT[state]
        if name == INSERT:
            repaired.append((role, ""))
        else:
            turn = next(rest)
            if name == DELETE:
                continue
            if name == KEEP:
                role, after = turn[0], SYSTEM if state == START and turn[0][:1] == "s" else after
            repaired.append((role, turn[1]))
        state = after
    return repaired


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """The report on one conversation, given its turn numbers and ``(role, text)`` in order."""
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    cost, names = cheapest_edits(list(zip(initials, found)))
    known = {n for n in numbers if n is not None}
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{fault: found.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)},
        "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": names,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, names)],
    }


def repair_conversations(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation of ``turns`` (with ``turn``, ``role`` and ``text``): its faults, edits and repaired turns.

    Turns are taken by number, null ones first, equal ones by role and text. A null
    role or text counts as one space: such a role fits nowhere, such a text is blank.
    ``gaps`` counts the missing numbers between the first and last turn, ``illegal``
    the neighbours whose roles can't follow each other, ``audit`` names the edits
    (D delete, I insert, K keep, R give to the other speaker). Null conversation ids
    are one conversation, repeated rows are duplicates, other columns are left out,
    and an empty table gives an empty result.

    Turns reach Python in order and one conversation at a time, never a whole
    partition; a conversation has to fit a row of the result.
    """
    limit_batches(turns.sparkSession)
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    ordered = turns.select(F.col(conversation).cast("string").alias("key"), F.col("turn").cast("long").alias("turn"), *text)
    ordered = ordered.repartition("key").sortWithinPartitions("key", F.asc_nulls_first("turn"), "role", "text")

    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema(
        [("key", pa.string()), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()), ("repaired", pa.list_(turn_type))]
    )

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        for name, group in groupby(rows(batches), itemgetter(0)):
            _, numbers, roles, texts = zip(*group)
            done.append({"key": name, **repair(list(numbers), list(zip(roles, texts)))})
            size += len(numbers)
            if size > 1000:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
                done, size = [], 0
        yield pa.RecordBatch.from_pylist(done, schema=schema)

    found = ordered.mapInArrow(reports, f"key string, {REPORT}")
    return found.select(F.col("key").cast(turns.schema[conversation].dataType).alias(conversation), *found.columns[1:])
