"""Lenient numeral parsing for typed form input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billframe.functions.text import strip_ws

# Decimal numeral: optional sign, digits, optional fraction, optional exponent.
NUMERAL_RE = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
# Integer text: optional sign and digits.
INTEGER_RE = r"^[+-]?[0-9]+$"


def parse_decimal(c: str | Column, precision: int, scale: int = 2) -> Column:
    """Stripped numeral text rounded half up to ``scale`` places, else null.

    Text that is not a numeral (commas, ``NaN``, words, blanks) and values too
    large for ``decimal(precision, scale)`` give null.
    """
    s = strip_ws(c)
    wide = s.try_cast("decimal(38,18)")
    return F.when(s.rlike(NUMERAL_RE), F.round(wide, scale).try_cast(f"decimal({precision},{scale})"))


def parse_integer(c: str | Column) -> Column:
    """Stripped integer text as a bigint, else null."""
    s = strip_ws(c)
    return F.when(s.rlike(INTEGER_RE), s.try_cast("bigint"))


def is_numeral(c: str | Column) -> Column:
    return F.coalesce(strip_ws(c).rlike(NUMERAL_RE), F.lit(False))
