"""Conversation repair against a search over all edits; the turns are made up here and damaged on purpose."""

from __future__ import annotations

import heapq
import random
import re

from billframe.llm import conversations
from billframe.llm.conversations import BLANK, DUPLICATE, TRUNCATED, cheapest_edits


def searched(initials: list[str], faults: list[int]) -> tuple[int, str]:
    """The cheapest edits, then the first by the alphabet, found by trying all in order of cost."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (audit, at, roles) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((audit, at, roles))
        for role in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + role))
        if at < len(initials):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles))
            if faults[at] not in (BLANK, DUPLICATE):
                more = cost + 3 * (faults[at] == TRUNCATED)
                heapq.heappush(heap, (more, audit + "K", at + 1, roles + (initials[at] or "?")))
                for role in "ua":
                    heapq.heappush(heap, (more + 3, audit + "R", at + 1, roles + role))


def test_edits_are_the_cheapest(monkeypatch):
    r = random.Random(5)
    for _ in range(300):
        size = r.randint(0, 6)
        initials, faults = r.choices(["s", "u", "u", "a", "a", " ", ""], k=size), r.choices([0, 0, 0, 0, 1, 2, 3], k=size)
        want = searched(initials, faults)
        assert cheapest_edits(initials, faults) == want
        with monkeypatch.context() as m:
            m.setattr(conversations, "BLOCK", 2)
            assert cheapest_edits(initials, faults) == want


def test_conversations_of_a_table(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 3, "assistant", "Late."), (2, 0, "user", "First?"), (2, 0, "user", "First?"), (2, None, "tool", None),
        (3, 0, "user", "breaks off"), (4, 0, "", " \t\n"),
        (5, 0, "user", "Who?"), (5, 5, None, "Me."),
    ]
    schema = "conv_id long, turn long, role string, text string"
    table = spark.createDataFrame(rows, schema).selectExpr("*", "1 AS cost", "2 AS audit")
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.turns]) for r in conversations.repair_conversations(table).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello.")]),
        2: (2, 1, 1, 0, 2, 8, "DKDK", [("user", "First?"), ("assistant", "Late.")]),
        3: (0, 0, 0, 1, 0, 4, "D", []),
        4: (0, 1, 0, 0, 0, 4, "D", []),
        5: (4, 0, 0, 0, 1, 3, "KR", [("user", "Who?"), ("assistant", "Me.")]),
    }
    assert conversations.repair_conversations(spark.createDataFrame([], schema)).count() == 0


def test_very_long_conversation(spark):
    rows = spark.range(30_000).selectExpr("7 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    got = conversations.repair_conversations(rows).first()
    assert got.cost == 0 and got.audit == "K" * 30_000 and len(got.turns) == 30_000
