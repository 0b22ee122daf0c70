"""Stored parts of a table and the id ranges that later parts have replaced in them.

A change rewrites only the id ranges that it touches.  The old files stay as they
are; readers skip the replaced ranges there, which file statistics turn into
skipped row groups.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: By table, the id that its rows are stored and replaced by.
RANGE_IDS = {
    "item_master": "id",
    "party_master": "id",
    "bill_headers": "id",
    "bill_lines": "doc_id",
    "cash_ledger": "id",
    "expense_book": "id",
    "doc_sums": "id",
}
#: Ids that are rewritten together unless a store says otherwise.
IDS_PER_RANGE = 1 << 18
#: A table has at most so many separate replaced ranges; beyond that, near ones are rewritten as one.
MOST_GAPS = 64

PART_SCHEMA = "struct<path:string,low:bigint,high:bigint,gaps:array<struct<low:bigint,high:bigint>>>"

Gap = tuple[int, int]


@dataclass(frozen=True)
class Part:
    """A path with rows of a table: its least and greatest id (null if unknown), and the ranges that don't count any more."""

    path: str
    low: int | None = None
    high: int | None = None
    gaps: tuple[Gap, ...] = ()

    def without(self, replaced: Iterable[Gap]) -> Part | None:
        """The part less some more ranges; none if nothing of it is left."""
        if self.low is None or self.high is None:
            return Part(self.path, None, None, merged([*self.gaps, *replaced]))
        inside = [(a, b) for a, b in replaced if a <= self.high and b > self.low]
        gaps = merged([*self.gaps, *inside])
        if any(a <= self.low and b > self.high for a, b in gaps):
            return None
        return Part(self.path, self.low, self.high, gaps)


def merged(gaps: Iterable[Gap]) -> tuple[Gap, ...]:
    """Ranges (first id, id after the last) in order, with those that touch as one."""
    out: list[Gap] = []
    for low, high in sorted(gaps):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(high, out[-1][1]))
        else:
            out.append((low, high))
    return tuple(out)


def coarser(gaps: tuple[Gap, ...], most: int) -> tuple[Gap, ...]:
    """At most ``most`` ranges that cover ``gaps``, widened where they lie closest."""
    if len(gaps) <= most:
        return gaps
    spaces = sorted(range(1, len(gaps)), key=lambda i: gaps[i][0] - gaps[i - 1][1], reverse=True)
    cuts = sorted(spaces[: most - 1])
    return tuple((gaps[a][0], gaps[b - 1][1]) for a, b in zip([0, *cuts], [*cuts, len(gaps)]))


def lacking(gaps: tuple[Gap, ...], others: tuple[Gap, ...]) -> tuple[Gap, ...]:
    """What of ``gaps`` lies in none of ``others``."""
    out = []
    for low, high in gaps:
        for a, b in others:
            if low < a < high:
                out.append((low, a))
            if a < high and b > low:
                low = max(low, b)
        if low < high:
            out.append((low, high))
    return tuple(out)


def ranges_to_rewrite(parts: list[Part], numbers: list[int], width: int) -> tuple[Gap, ...]:
    """The id ranges to rewrite when rows in the ranges with these ``numbers`` change."""
    touched = merged((n * width, (n + 1) * width) for n in numbers)
    every = merged([*touched, *(gap for part in parts for gap in part.gaps)])
    return touched if len(every) <= MOST_GAPS else coarser(every, MOST_GAPS // 2)


def within(column: str, gaps: tuple[Gap, ...]) -> Column:
    return reduce(Column.__or__, [(F.col(column) >= a) & (F.col(column) < b) for a, b in gaps], F.lit(False))


def outside(column: str, gaps: tuple[Gap, ...]) -> Column:
    """Rows in none of the ranges; rows without an id are in none."""
    kept = reduce(Column.__and__, [(F.col(column) < a) | (F.col(column) >= b) for a, b in gaps], F.lit(True))
    return F.col(column).isNull() | kept
