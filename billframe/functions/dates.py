"""Date parsing and calendar helpers.

Dates are stored as text typed by users.  A date is valid when the text,
trimmed of spaces, is a real calendar date written ``yyyy-MM-dd``; anything
else (``31/01/2023``, ``2023-02``, ``2023-13-05``, blanks) becomes null.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(c: str | Column) -> Column:
    """Parse trimmed ``yyyy-MM-dd`` text into a date, else null."""
    s = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(s.rlike(ISO_DATE_RE), F.try_to_date(s, "yyyy-MM-dd"))


def quarter_label(d: Column) -> Column:
    """``yyyy-Qn`` of a date, or ``Unknown`` for null."""
    return F.coalesce(
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")), F.lit("Unknown")
    )


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def to_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _add_months(d: dt.date, months: int) -> dt.date:
    index = d.year * 12 + (d.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


@dataclass(frozen=True)
class PeriodBounds:
    """Current period (start to the cut-off date) and the whole previous period."""

    period: str
    start: dt.date
    end: dt.date
    prev_start: dt.date
    prev_end: dt.date
    label: str


PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}
PERIOD_LABELS = {"month": "This month", "quarter": "This quarter", "year": "This year"}


def period_bounds(as_of: dt.date | str, period: str) -> PeriodBounds:
    """Bounds of the current and previous period for a cut-off date.

    ``period`` is ``month``, ``quarter`` or ``year`` in any case; anything else
    means ``month``.  The current period runs from its first day to ``as_of``;
    the previous period is the whole period before it.  Both are inclusive.
    """
    as_of = to_date(as_of)
    p = (period or "").strip().lower()
    if p not in PERIOD_MONTHS:
        p = "month"
    months = PERIOD_MONTHS[p]
    first_month = ((as_of.month - 1) // months) * months + 1
    start = dt.date(as_of.year, first_month, 1)
    prev_start = _add_months(start, -months)
    prev_end = start - dt.timedelta(days=1)
    return PeriodBounds(p, start, as_of, prev_start, prev_end, PERIOD_LABELS[p])


def within(d: Column, start: dt.date, end: dt.date) -> Column:
    """Null-safe inclusive date range test."""
    return F.coalesce(d.between(F.lit(start), F.lit(end)), F.lit(False))


def text_window(c: str, start: dt.date | None, end: dt.date) -> Column:
    """A filter on stored date text that keeps every row whose date can fall in ``[start, end]``.

    Valid dates are ``yyyy-MM-dd`` text, possibly padded with spaces.  Text
    starting with a space (or anything below ``0``) is kept for the exact
    test; otherwise the text must sort between ``start`` and ``end`` followed
    by the highest ASCII character.  Built only from comparisons, it reaches
    the Parquet scan, whose min/max statistics can then skip row groups; the
    exact test with ``iso_date`` still follows.
    """
    col = F.col(c)
    upper = col <= F.lit(end.isoformat() + "~")
    in_range = upper if start is None else (col >= F.lit(start.isoformat())) & upper
    return (col < F.lit("0")) | in_range
