"""Choosing few rows of a large table without shuffling the table.

A change of the book names some documents or ledger rows.  Their keys are sent to
every task that reads the table, as long as they are few enough for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many keys are sent to every task, at some 100 bytes each.
MOST_KEYS = 1 << 20


def sent_if_few(keys: DataFrame) -> DataFrame:
    """The same rows, which joins send to every task if there are at most ``MOST_KEYS``.

    They are counted, so they should have been written before.
    """
    return F.broadcast(keys) if keys.count() <= MOST_KEYS else keys


def narrowed(table: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``table`` that ``keys`` name, or all rows if there are more than ``MOST_KEYS``.

    For tables that are joined with these keys anyway, so that less of them is shuffled there.
    """
    return table.join(F.broadcast(keys), keys.columns, "left_semi") if keys.count() <= MOST_KEYS else table
