"""Accounts of customers and suppliers over time, and where expenses go."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billframe.functions import sqltext as q
from billframe.functions.dates import iso_date, month_start, text_window, to_date
from billframe.functions.money import MONEY, money_sum, zero_money
from billframe.functions.text import blank_to_null
from billframe.operators.pricing import doc_totals
from billframe.operators.settlement import outstanding_col, settled_amounts, settlements, with_paid

# Age groups of open amounts: name, first and last day.
AGE_GROUPS = (("days_0_30", 0, 30), ("days_31_60", 31, 60), ("days_61_90", 61, 90), ("days_over_90", 91, None))
# Day number of rows without a usable date; they come before all others.
NO_DAY = -(2**31)


def expense_analysis(expenses: DataFrame) -> DataFrame:
    """Expenses per month and category, with each category's share of its month."""
    groups = (
        expenses.groupBy(
            month_start(iso_date("expense_date")).alias("month"), F.lower(blank_to_null("category")).alias("category")
        )
        .agg(F.count(F.lit(1)).alias("expenses"), money_sum(F.col("amount")).alias("amount"))
    )
    whole = F.sum("amount").over(Window.partitionBy("month")).cast("double")
    return groups.withColumn("share", F.when(whole != 0, F.col("amount").cast("double") / whole))


def open_balance_ageing(headers: DataFrame, lines: DataFrame, ledger: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Open amounts per customer and supplier by the age of the document on ``as_of``.

    Only documents and payments dated on or before ``as_of`` count.
    """
    day = to_date(as_of)
    dated = headers.filter(text_window("doc_date", None, day)).withColumn("_date", iso_date("doc_date"))
    paid = ledger.filter(text_window("transaction_date", None, day))
    docs = with_paid(doc_totals(dated.filter(F.col("_date") <= F.lit(day)), lines), settled_amounts(paid, day))
    age = F.date_diff(F.lit(day), "_date")
    groups = [
        money_sum(F.when((age >= low) & (age <= high if high is not None else F.lit(True)), F.col("open"))).alias(name)
        for name, low, high in AGE_GROUPS
    ]
    return (
        docs.withColumn("open", outstanding_col())
        .filter(F.col("open") > 0)
        .groupBy("side", "party_id")
        .agg(*groups, money_sum(F.col("open")).alias("open"), F.min("_date").alias("oldest"))
    )


def party_statements(headers: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Documents and payments of every party in date order, with the balance after each.

    Movements are summed per party, day, kind and range of ids first.  Windows
    over those sums give each range its opening balance, so the statement of a
    very large account is written by many tasks.
    """
    docs = doc_totals(headers.filter(F.col("party_id").isNotNull()), lines)
    billed = docs.select(
        "side", "party_id", F.lit("document").alias("entry"), F.col("id").alias("entry_id"), F.col("id").alias("doc_id"),
        iso_date("doc_date").alias("entry_date"), F.col("total").alias("amount"),
    )
    owners = headers.filter(F.col("party_id").isNotNull()).select("side", F.col("id").alias("doc_id"), "party_id")
    payments = settlements(ledger).filter(F.col("reference_id").isNotNull()).withColumnRenamed("reference_id", "doc_id")
    paid = payments.join(owners, ["side", "doc_id"]).select(
        "side", "party_id", F.lit("payment").alias("entry"), F.col("id").alias("entry_id"), "doc_id",
        iso_date("transaction_date").alias("entry_date"), (-F.col("amount")).cast(MONEY).alias("amount"),
    )
    # "document" sorts before "payment".
    order = ["_day", "entry", "_range"]
    moves = (
        billed.unionByName(paid)
        .withColumn("_day", F.coalesce(F.unix_date("entry_date"), F.lit(NO_DAY)))
        .withColumn("_range", F.shiftright("entry_id", 20))
    )
    earlier = Window.partitionBy("side", "party_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        moves.groupBy("side", "party_id", *order)
        .agg(money_sum(F.col("amount")).alias("_sum"))
        .withColumn("_opening", F.coalesce(F.sum("_sum").over(earlier), zero_money()).cast("decimal(36,8)"))
        .drop("_sum")
    )
    inside = Window.partitionBy("side", "party_id", *order).orderBy("entry_id").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.col("_opening") + F.sum("amount").over(inside).cast("decimal(36,8)")
    return moves.join(opening, ["side", "party_id", *order]).select(
        "side", "party_id", "entry", "entry_id", "doc_id", "entry_date", "amount", balance.cast(MONEY).alias("balance")
    )


# Reference SQL --------------------------------------------------------------------

EXPENSE_ANALYSIS_SQL = f"""
WITH g AS (
  SELECT CAST(date_trunc('month', {q.valid_date('expense_date')}) AS DATE) AS month, lower({q.blank_null('category')}) AS category,
         COUNT(*) AS expenses, SUM(amount)::DECIMAL(28,8) AS amount
  FROM expense_book GROUP BY 1, 2)
SELECT *, CASE WHEN SUM(amount) OVER (PARTITION BY month) <> 0
               THEN amount::DOUBLE / (SUM(amount) OVER (PARTITION BY month))::DOUBLE END AS share
FROM g
"""

_TOTALS_CTE = """
totals AS (SELECT side, doc_id, SUM(quantity * price + quantity * price * vat_pct * 0.01) AS total FROM bill_lines GROUP BY ALL),
pays AS (
  SELECT *, CASE WHEN transaction_type = 'invoice_receipt' AND reference_type = 'invoice' THEN 'sale'
                 WHEN transaction_type = 'purchase_payment' AND reference_type = 'purchase' THEN 'purchase' END AS side
  FROM cash_ledger)"""

OPEN_BALANCE_AGEING_SQL = f"""
WITH {_TOTALS_CTE},
settled AS (
  SELECT side, reference_id AS doc_id, SUM(amount) AS paid FROM pays
  WHERE side IS NOT NULL AND {q.valid_date('transaction_date')} <= DATE '2024-11-15' GROUP BY ALL),
docs AS (
  SELECT h.side, h.party_id, {q.valid_date('h.doc_date')} AS d, COALESCE(t.total, 0) - COALESCE(s.paid, 0) AS open
  FROM bill_headers h LEFT JOIN totals t ON t.side = h.side AND t.doc_id = h.id
  LEFT JOIN settled s ON s.side = h.side AND s.doc_id = h.id),
aged AS (SELECT *, DATE '2024-11-15' - d AS age FROM docs WHERE d <= DATE '2024-11-15' AND open > 0)
SELECT side, party_id,
       COALESCE(SUM(open) FILTER (WHERE age <= 30), 0)::DECIMAL(28,8) AS days_0_30,
       COALESCE(SUM(open) FILTER (WHERE age BETWEEN 31 AND 60), 0)::DECIMAL(28,8) AS days_31_60,
       COALESCE(SUM(open) FILTER (WHERE age BETWEEN 61 AND 90), 0)::DECIMAL(28,8) AS days_61_90,
       COALESCE(SUM(open) FILTER (WHERE age > 90), 0)::DECIMAL(28,8) AS days_over_90,
       SUM(open)::DECIMAL(28,8) AS open, MIN(d) AS oldest
FROM aged GROUP BY side, party_id
"""

PARTY_STATEMENTS_SQL = f"""
WITH {_TOTALS_CTE},
moves AS (
  SELECT h.side, h.party_id, 'document' AS entry, h.id AS entry_id, h.id AS doc_id, {q.valid_date('h.doc_date')} AS entry_date,
         COALESCE(t.total, 0)::DECIMAL(28,8) AS amount
  FROM bill_headers h LEFT JOIN totals t ON t.side = h.side AND t.doc_id = h.id WHERE h.party_id IS NOT NULL
  UNION ALL
  SELECT p.side, h.party_id, 'payment', p.id, h.id, {q.valid_date('p.transaction_date')}, (-p.amount)::DECIMAL(28,8)
  FROM pays p JOIN bill_headers h ON h.side = p.side AND h.id = p.reference_id WHERE h.party_id IS NOT NULL)
SELECT *, (SUM(amount) OVER (PARTITION BY side, party_id ORDER BY entry_date NULLS FIRST, entry, entry_id
                             ROWS UNBOUNDED PRECEDING))::DECIMAL(28,8) AS balance
FROM moves
"""
