"""Conversation repair: the cheapest edits that give a conversation its proper structure.

Chat models learn from turns that alternate: perhaps a system turn, then user and
assistant in turn, the assistant last.  Turns may be kept, given another role,
deleted, or inserted empty.  Places between turns and the roles before them form
a graph without cycles, and a repair is a path through it.

The weight of a path is one whole number.  Its high digits are the cost.  Its low
digits, of a fixed width, spell the letters of the edits from the first on, with
zeros behind the last.  So the least number is the cheapest repair, and of equally
cheap ones the first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits, and of each turn left in that breaks off.
KEEP, REROLE, DELETE, INSERT, BROKEN = 0, 3, 4, 3, 3

#: Letters of the edits in the order of the alphabet; the place counts from 1, and 0 stands for the end.
LETTERS = ".DIKR"
_D, _I, _K, _R = range(1, 5)
_BITS = 3

#: What has been said last: nothing, the system's turn, a user's, an assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEVER = 1 << 62
#: The state after a kept turn, by the state before it and the initial of its role.
_KEPT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
#: The state after a turn whose role may be chosen.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_END = [0, _NEVER, _NEVER, 0]

#: Turns that one number spells at most; longer conversations are solved in blocks from the end.
BLOCK = 256

OUTPUT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<role:string,text:string>>"
)


def _solve(initials: list[str], faults: list[int], after: list[int], last: bool) -> tuple[list[list[int]], int]:
    """Least path weights before each turn and at the end, for every state, and the width of the letters.

    ``after`` gives the cost of all that follows, by state.  Turns can be
    inserted at the end only if nothing follows, since the next block inserts
    before its own first turn.
    """
    width = _BITS * (3 * len(initials) + 3)
    top, low = width - _BITS, (1 << width) - 1

    def put(letter: int, cost: int, rest: int) -> int:
        """The weight of a path with one more edit before it."""
        return (rest >> width) + cost << width | letter << top | (rest & low) >> _BITS

    def with_inserts(best: list[int]) -> list[int]:
        for state in (_USER, _ASSISTANT, _USER, _SYSTEM, _START):
            best[state] = min(best[state], put(_I, INSERT, best[_NEXT[state]]))
        return best

    best = [cost << width for cost in after]
    table = [with_inserts(best) if last else best]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        rest = table[-1]
        extra = BROKEN if fault == TRUNCATED else 0
        here = [put(_D, DELETE, r) for r in rest]
        if fault not in (BLANK, DUPLICATE):
            for state in range(4):
                here[state] = min(here[state], put(_R, REROLE + extra, rest[_NEXT[state]]))
                kept = _KEPT.get((state, initial))
                if kept is not None:
                    here[state] = min(here[state], put(_K, KEEP + extra, rest[kept]))
        table.append(with_inserts(here))
    return table[::-1], width


SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)


def cheapest_edits(initials: list[str], faults: list[int]) -> tuple[int, str]:
    """Cost and letters of the best repair of a conversation with these role initials and faults."""
    bounds = list(range(0, len(initials), BLOCK)) or [0]
    after, blocks = _END, []
    for at in reversed(bounds):
        table, width = _solve(initials[at : at + BLOCK], faults[at : at + BLOCK], after, at == bounds[-1])
        after = [weight >> width for weight in table[0]]
        blocks.append((at, table[0], width))
    # Paths from one state differ first in a letter, so each block can be read off by itself.
    state, audit = _START, []
    for at, weights, width in reversed(blocks):
        weight, turn = weights[state], at
        for place in range(width - _BITS, -1, -_BITS):
            letter = weight >> place & 7
            if not letter:
                break
            audit.append(LETTERS[letter])
            if letter in (_I, _R):
                state = _NEXT[state]
            elif letter == _K:
                state = _KEPT[state, initials[turn]]
            turn += letter != _I
    return after[_START], "".join(audit)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The turns after the edits that ``audit`` spells."""
    state, left, out = _START, iter(turns), []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter == "K":
            state = _KEPT[state, role[0]]
        else:
            state = _NEXT[state]
            role = _ROLES[state]
        out.append({"role": role, "text": text})
    return out


def repair_conversation(numbers: list[int | None], turns: list[tuple[str, str]], blank: list[bool], broken: list[bool]) -> dict:
    """Counts of faults, the best repair and its outcome, for the turns of one conversation in order."""
    seen: set[tuple[str, str]] = set()
    faults = []
    for turn, is_blank, is_broken in zip(turns, blank, broken):
        faults.append(BLANK if is_blank else DUPLICATE if turn in seen else TRUNCATED if is_broken else SOUND)
        seen.add(turn)
    initials = [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(initials, faults)
    known = {n for n in numbers if n is not None}
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        "blank": faults.count(BLANK),
        "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "turns": apply_edits(turns, audit),
    }


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Repair every conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per ``conv_id``: missing turn numbers (``gaps``), turns by
    their first fault (``blank``, ``duplicate`` of an earlier turn, ``truncated``
    without a closing sign), neighbours in ``illegal`` order, the ``cost`` and
    letters (``audit``) of the best repair, and the repaired ``turns``.

    Turns go by number, null first; those with equal numbers go by role and text.
    A null role or text is one space, which no role may be, so such a turn gets a
    role or goes.  Repeated rows are duplicates.  An empty table gives an empty
    result, and other columns are not read.  A task holds one conversation at a
    time, as its result does.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    filled = rows.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")],
    )
    ordered = (
        filled.withColumn("_blank", ~F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn("_broken", ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    )

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[list]]]:
        """(id, columns) of one conversation after another; it may go on in the next batch."""
        current, held = None, [[] for _ in range(5)]
        for batch in batches:
            ids = batch.column(0).to_pylist()
            columns = [c.to_pylist() for c in batch.columns[1:]]
            at = 0
            while at < len(ids):
                if held[0] and ids[at] != current:
                    yield current, held
                    held = [[] for _ in range(5)]
                current, to = ids[at], at + 1
                while to < len(ids) and ids[to] == current:
                    to += 1
                for whole, column in zip(held, columns):
                    whole += column[at:to]
                at = to
        if held[0]:
            yield current, held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        size = 0
        for conv_id, (numbers, roles, texts, blank, broken) in conversations(batches):
            done.append({"conv_id": conv_id} | repair_conversation(numbers, list(zip(roles, texts)), blank, broken))
            size += sum(map(len, texts)) + 100
            if size > 4 << 20:
                yield pa.RecordBatch.from_pylist(done, schema)
                done, size = [], 0
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    result = f"conv_id {kind}, {OUTPUT}"
    schema = to_arrow_schema(StructType.fromDDL(result))
    return ordered.mapInArrow(run, result)
