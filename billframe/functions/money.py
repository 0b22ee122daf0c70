"""Money types and exact arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Amounts computed from lines: exact to 8 places.
MONEY = DecimalType(28, 8)
# Quantity sums in stock reports.
QTY_SUM = DecimalType(28, 2)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def money(c: Column) -> Column:
    return c.cast(MONEY)


def money_sum(c: Column) -> Column:
    """Sum cast back to the money type; an empty sum is 0."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def as_double(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def half_up_text(c: str | Column, places: int = 2) -> Column:
    """Decimal text with exactly ``places`` decimals, rounded half up."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, places).cast(DecimalType(38, places)).cast("string")
