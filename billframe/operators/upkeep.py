"""Balances that are kept with the book instead of summed afresh.

A document's total is the sum of its lines and what it has been paid is the sum
of the ledger rows that settle it.  So a change of the book changes both by what
it adds less what it removes, and no other row has to be read.  Payments that name
no stored document are kept as well, because the document may come later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billframe.functions.money import MONEY, zero_money
from billframe.operators.pricing import price_lines
from billframe.operators.settlement import outstanding_col, settlements

SUMS = ("headers", "total", "paid")


def _signed(rows: DataFrame, side: str, doc_id: str, sign: int, **sums: Column) -> DataFrame:
    amounts = [(sign * sums[name]).cast("bigint" if name == "headers" else MONEY) if name in sums else F.lit(0).cast("bigint" if name == "headers" else MONEY) for name in SUMS]
    return rows.select(F.col(side).alias("side"), F.col(doc_id).alias("id"), *[a.alias(name) for name, a in zip(SUMS, amounts)])


def effects(table: str, rows: DataFrame, sign: int = 1) -> DataFrame | None:
    """What rows of a table add to the sums of documents, or take from them if ``sign`` is -1; none for other tables."""
    if table == "bill_headers":
        return _signed(rows, "side", "id", sign, headers=F.lit(1))
    if table == "bill_lines":
        return _signed(price_lines(rows), "side", "doc_id", sign, total=F.col("line_total"))
    if table == "cash_ledger":
        settling = settlements(rows).filter(F.col("reference_id").isNotNull())
        return _signed(settling, "side", "reference_id", sign, paid=F.col("amount"))
    return None


def summed(parts: list[DataFrame]) -> DataFrame:
    """Effects added up per ``(side, id)``, combined in each task before they are shuffled."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("side", "id").agg(*[F.sum(name).cast("bigint" if name == "headers" else MONEY).alias(name) for name in SUMS])


def doc_sums(headers: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per ``(side, id)``: number of ``headers`` (0 if only payments or lines name it), ``total`` and ``paid``."""
    return summed([effects(name, rows) for name, rows in (("bill_headers", headers), ("bill_lines", lines), ("cash_ledger", ledger))])


def apply_effects(sums: DataFrame, changes: DataFrame) -> DataFrame:
    """The sums of the changed documents before and after (``total_before``, ``total`` and so on)."""
    old = sums.select("side", "id", *[F.col(name).alias(f"{name}_before") for name in SUMS], F.lit(True).alias("known"))
    joined = changes.join(old, ["side", "id"], "left")
    before = {name: F.coalesce(f"{name}_before", F.lit(0).cast("bigint") if name == "headers" else zero_money()) for name in SUMS}
    return joined.select(
        "side",
        "id",
        F.coalesce("known", F.lit(False)).alias("known"),
        *[b.alias(f"{name}_before") for name, b in before.items()],
        *[(b + F.col(name)).cast("bigint" if name == "headers" else MONEY).alias(name) for name, b in before.items()],
    )


def changed_balances(changes: DataFrame) -> DataFrame:
    """Documents that came, went or have another total or payment than before, from the result of ``apply_effects``."""
    was, now = F.col("headers_before") > 0, F.col("headers") > 0
    kind = F.when(~was, "added").when(~now, "removed").otherwise("changed")
    different = (was != now) | (F.col("total") != F.col("total_before")) | (F.col("paid") != F.col("paid_before"))
    return changes.filter((was | now) & different).select(
        "side",
        "id",
        kind.alias("change"),
        *[F.when(was, F.col(f"{name}_before")).alias(f"{name}_before") for name in ("total", "paid")],
        *[F.when(now, F.col(name)).alias(f"{name}_after") for name in ("total", "paid")],
        F.when(now, outstanding_col()).alias("outstanding_after"),
    )


def stored_balances(sums: DataFrame) -> DataFrame:
    """``side``, ``id``, ``total``, ``paid`` and ``outstanding`` of every stored document, from the kept sums."""
    return sums.filter(F.col("headers") > 0).select("side", "id", "total", "paid", outstanding_col().alias("outstanding"))
