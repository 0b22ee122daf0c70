"""VAT that was reported on a day and has changed since."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billframe.functions import sqltext as q
from billframe.functions.dates import iso_date, quarter_label
from billframe.functions.money import MONEY, as_double, money_sum, zero_money
from billframe.operators.pricing import doc_totals
from billframe.operators.settlement import settlements


def restated_entries(headers: DataFrame, lines: DataFrame, ledger: DataFrame, reported_at: dt.datetime) -> DataFrame:
    """Every document that carries VAT, with what was recognised when it was reported and what is now.

    What was entered before ``reported_at`` had been reported.  The ledger is
    summed once, with what came later apart, so both states need one join.
    """
    late = ~F.coalesce(F.col("created_at") < F.lit(reported_at), F.lit(False))
    settled = (
        settlements(ledger).filter(F.col("reference_id").isNotNull())
        .groupBy("side", F.col("reference_id").alias("id"))
        .agg(
            money_sum(F.col("amount")).alias("paid"),
            F.count_if(late).alias("late_payments"),
            money_sum(F.when(late, F.col("amount"))).alias("late_amount"),
        )
    )
    docs = doc_totals(headers.select("side", "id", "doc_date", "created_at"), lines).filter("total > 0 AND vat_total > 0")
    docs = docs.join(settled, ["side", "id"], "left").withColumns({
        "late_document": late,
        "late_payments": F.coalesce("late_payments", F.lit(0)),
        "late_amount": F.coalesce("late_amount", zero_money()),
        "paid": F.coalesce("paid", zero_money()),
    })

    def counted(paid: Column) -> Column:
        """The paid amount that recognises VAT: neither below nothing nor above the total."""
        return F.least(F.greatest(paid.cast(MONEY), zero_money()), F.col("total"))

    before = F.when(F.col("late_document"), zero_money()).otherwise(counted(F.col("paid") - F.col("late_amount")))
    docs = docs.withColumns({"_before": before, "_now": counted(F.col("paid"))})

    def recognised(name: str) -> Column:
        return as_double("vat_total") * (as_double(name) / as_double("total"))

    return docs.select(
        "side", "id", quarter_label(iso_date("doc_date")).alias("quarter"),
        recognised("_before").alias("reported"), recognised("_now").alias("current"),
        (F.col("_before") != F.col("_now")).alias("restated"), "late_document", "late_payments", "late_amount",
    )


def restated_vat(entries: DataFrame) -> DataFrame:
    """The documents whose recognised VAT has changed, with the late document or payments behind it."""
    return entries.filter("restated").select(
        "side", "id", "quarter", "reported", "current", (F.col("current") - F.col("reported")).alias("difference"),
        "late_document", "late_payments", "late_amount",
    )


def restated_quarters(entries: DataFrame) -> DataFrame:
    """Output, input and net VAT per quarter as reported and as they are now."""
    sums = {
        f"{state}_{kind}": F.coalesce(F.sum(F.when(F.col("side") == side, F.col(state))), F.lit(0.0))
        for state in ("reported", "current") for kind, side in (("output", "sale"), ("input", "purchase"))
    }
    out = entries.groupBy("quarter").agg(*[total.alias(name) for name, total in sums.items()])
    return out.withColumns({f"{state}_net": F.col(f"{state}_output") - F.col(f"{state}_input") for state in ("reported", "current")})


# Reference SQL for a report on 2024-11-15 --------------------------------------------

RESTATED_VAT_SQL = f"""
WITH totals AS (
  SELECT side, doc_id AS id, SUM(quantity * price * vat_pct * 0.01) AS vat, SUM(quantity * price + quantity * price * vat_pct * 0.01)::DECIMAL(28,8) AS total
  FROM bill_lines GROUP BY ALL),
pays AS (
  SELECT CASE WHEN transaction_type = 'invoice_receipt' AND reference_type = 'invoice' THEN 'sale'
              WHEN transaction_type = 'purchase_payment' AND reference_type = 'purchase' THEN 'purchase' END AS side,
         reference_id AS id, amount::DECIMAL(28,8) AS amount, created_at >= TIMESTAMP '2024-11-15' AS late
  FROM cash_ledger),
paid AS (
  SELECT side, id, SUM(amount) AS paid, COALESCE(SUM(amount) FILTER (WHERE NOT late), 0) AS before, COUNT(*) FILTER (WHERE late) AS late_payments,
         COALESCE(SUM(amount) FILTER (WHERE late), 0) AS late_amount
  FROM pays WHERE side IS NOT NULL AND id IS NOT NULL GROUP BY ALL),
docs AS (
  SELECT h.side, h.id, {q.valid_date('h.doc_date')} AS d, t.vat, t.total, h.created_at >= TIMESTAMP '2024-11-15' AS late_document,
         GREATEST(LEAST(COALESCE(p.paid, 0)::DECIMAL(28,8), t.total), 0) AS now,
         CASE WHEN h.created_at < TIMESTAMP '2024-11-15' THEN GREATEST(LEAST(COALESCE(p.before, 0)::DECIMAL(28,8), t.total), 0) ELSE 0 END AS before,
         COALESCE(p.late_payments, 0) AS late_payments, COALESCE(p.late_amount, 0)::DECIMAL(28,8) AS late_amount
  FROM bill_headers h JOIN totals t USING (side, id) LEFT JOIN paid p USING (side, id) WHERE t.total > 0 AND t.vat > 0)
SELECT side, id, COALESCE(year(d) || '-Q' || quarter(d), 'Unknown') AS quarter,
       vat::DOUBLE * (before::DOUBLE / total::DOUBLE) AS reported, vat::DOUBLE * (now::DOUBLE / total::DOUBLE) AS current,
       vat::DOUBLE * (now::DOUBLE / total::DOUBLE) - vat::DOUBLE * (before::DOUBLE / total::DOUBLE) AS difference,
       late_document, late_payments, late_amount
FROM docs WHERE now <> before
"""
