"""The search finds the cheapest edits, and of these the first by name. All chats are made up for the test."""

import heapq
import random
import re

import pytest

from marketlens.llm import conversation_repair
from marketlens.llm.conversation_repair import cheapest_edits, repair_conversations


def cheapest_of_all(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Every series of edits by cost and name, until one gives a sound conversation."""
    heap, met = [(0, "", 0, "")], set()
    while True:
        cost, names, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            return cost, names
        state = (at, roles if len(roles) < 2 else roles[-1])
        if state in met or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        met.add(state)
        steps = [("I", 3, at, role) for role in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            steps.append(("D", 4, at + 1, ""))
            if fault not in ("blank", "duplicate"):
                spoilt = 3 if fault else 0
                steps += [("K", spoilt, at + 1, role or "?"), *[("R", 3 + spoilt, at + 1, r) for r in "ua"]]
        for name, more, after, role in steps:
            heapq.heappush(heap, (cost + more, names + name, after, roles + role))


@pytest.mark.parametrize("block", [1, 3, 8])
def test_random_conversations(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    rng = random.Random(5)
    for _ in range(1500):
        faults = [None] * 5 + ["blank", "duplicate", "truncated"]
        turns = [(rng.choice([*"suauaua x", ""]), rng.choice(faults)) for _ in range(rng.randrange(9))]
        assert cheapest_edits(turns) == cheapest_of_all(turns)


COLUMNS = "conv_id long, turn long, role string, text string, cost string"


def test_reports_by_hand(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "First."), (2, 0, "user", "First."), (2, 3, "user", "cut sho"),
        (3, None, None, None), (3, 7, "assistant", " \t\n"),
        (None, 1, "assistant", "Alone."),
    ]
    found = repair_conversations(spark.createDataFrame([(*r, "x") for r in rows], COLUMNS))
    got = {r.conv_id: r for r in found.collect()}
    assert found.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    assert tuple(got[1])[1:8] == (0, 0, 0, 0, 0, 0, "KKK") and len(got[1].repaired) == 3
    # The repeated turn goes (4); the one cut short is given to the assistant (3 + 3).
    assert tuple(got[2])[1:8] == (2, 0, 1, 1, 2, 10, "KDR")
    assert [tuple(t) for t in got[2].repaired] == [("user", "First."), ("assistant", "cut sho")]
    assert tuple(got[3])[1:8] == (0, 2, 0, 0, 1, 8, "DD") and got[3].repaired == []
    assert tuple(got[None])[1:8] == (0, 0, 0, 0, 0, 3, "IK")


def test_a_long_conversation_and_an_empty_table(spark):
    rows = [(5, k, "ua"[k % 2].replace("u", "user").replace("a", "assistant"), f"Turn {k}.", "") for k in range(3001) if k != 1000]
    [report] = repair_conversations(spark.createDataFrame(rows, COLUMNS)).collect()
    # Without turn 1000 an answer is followed by an answer; the last question has no answer.
    assert (report.gaps, report.illegal, report.cost) == (1, 1, 6) and len(report.audit) == 3002
    assert repair_conversations(spark.createDataFrame([], COLUMNS)).collect() == []
