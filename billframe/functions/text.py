"""Text cleaning and matching as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space: spaces, tabs and line breaks."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def blank_to_null(c: str | Column) -> Column:
    """Stripped text, or null when nothing is left."""
    s = strip_ws(c)
    return F.when(s != "", s)


def is_blank(c: str | Column) -> Column:
    """True for null and for text made only of white space."""
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def like_contains_pattern(q: str) -> str:
    """An ILIKE pattern matching text that contains ``q``.

    ``%`` and ``_`` inside ``q`` keep their wildcard meaning; a backslash is
    doubled so that it stays an ordinary character.
    """
    return "%" + q.replace("\\", "\\\\") + "%"


def like_contains(c: str | Column, q: str) -> Column:
    """Case-insensitive pattern match; null text never matches."""
    return F.coalesce(col_of(c).ilike(like_contains_pattern(q)), F.lit(False))


def any_like_contains(cols: list[str], q: str) -> Column:
    """True when any of ``cols`` contains the pattern ``q``."""
    out = F.lit(False)
    for c in cols:
        out = out | like_contains(c, q)
    return out


def text_contains(c: str | Column, q: str) -> Column:
    """Literal, case-insensitive substring test; null text never matches."""
    return F.coalesce(F.lower(col_of(c)).contains(F.lower(F.lit(q))), F.lit(False))
