"""When open documents will probably be paid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billframe.functions import sqltext as q
from billframe.functions.dates import iso_date, month_start, to_date
from billframe.functions.money import money_sum
from billframe.operators.pricing import doc_totals
from billframe.operators.settlement import outstanding_col, settled_amounts, settlements, with_paid


def cash_forecast(headers: DataFrame, lines: DataFrame, ledger: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each open document with the day on which its party will pay it if it takes as long as usual.

    The usual delay is the mean over all payments for a party's documents, in
    whole days and never negative.  Where a party has none, that of its side counts.
    """
    day = F.lit(to_date(as_of))
    dated = headers.select("side", "id", "party_id", iso_date("doc_date").alias("_date")).filter(F.col("_date") <= day)
    paid_on = iso_date("transaction_date")
    payments = settlements(ledger).filter((paid_on <= day) & (F.col("amount") > 0)).select("side", F.col("reference_id").alias("id"), paid_on.alias("_paid"))
    # Sums per party are combined in each task, so a party with very many payments is no burden.
    waited = payments.join(dated, ["side", "id"]).groupBy("side", "party_id").agg(
        F.sum(F.date_diff("_paid", "_date")).alias("days"), F.count(F.lit(1)).alias("payments")
    )

    def usual(days: str, n: str):
        return F.greatest(F.floor(F.col(days) / F.col(n)), F.lit(0)).cast("int")

    by_party = waited.filter("party_id IS NOT NULL").select("side", "party_id", usual("days", "payments").alias("_own"))
    by_side = waited.groupBy("side").agg(F.sum("days").alias("days"), F.sum("payments").alias("payments")).select("side", usual("days", "payments").alias("_all"))
    docs = with_paid(doc_totals(dated, lines), settled_amounts(ledger, as_of)).withColumn("open", outstanding_col()).filter("open > 0")
    delay = F.coalesce("_own", "_all", F.lit(0))
    return (
        docs.join(by_party, ["side", "party_id"], "left")
        .join(F.broadcast(by_side), "side", "left")
        .select("side", "id", "party_id", "open", delay.alias("usual_delay"), F.date_add("_date", delay).alias("expected_date"))
        .withColumn("overdue", F.col("expected_date") < day)
    )


def expected_cash(forecast: DataFrame) -> DataFrame:
    """Expected cash in and out per month; overdue amounts have a row of their own without a month."""
    month = F.when(~F.col("overdue"), month_start(F.col("expected_date")))
    return forecast.groupBy("overdue", month.alias("month")).agg(
        money_sum(F.when(F.col("side") == "sale", F.col("open"))).alias("cash_in"),
        money_sum(F.when(F.col("side") == "purchase", F.col("open"))).alias("cash_out"),
    )


# Reference SQL for 2024-11-15 ----------------------------------------------------------

CASH_FORECAST_SQL = f"""
WITH totals AS (SELECT side, doc_id AS id, SUM(quantity * price + quantity * price * vat_pct * 0.01) AS total FROM bill_lines GROUP BY ALL),
pays AS (
  SELECT CASE WHEN transaction_type = 'invoice_receipt' AND reference_type = 'invoice' THEN 'sale'
              WHEN transaction_type = 'purchase_payment' AND reference_type = 'purchase' THEN 'purchase' END AS side,
         reference_id AS id, amount, {q.valid_date('transaction_date')} AS paid_on
  FROM cash_ledger),
docs AS (SELECT side, id, party_id, {q.valid_date('doc_date')} AS d FROM bill_headers WHERE {q.valid_date('doc_date')} <= DATE '2024-11-15'),
delays AS (SELECT d.side, d.party_id, p.paid_on - d.d AS days FROM pays p JOIN docs d USING (side, id) WHERE p.paid_on <= DATE '2024-11-15' AND p.amount > 0),
own AS (SELECT side, party_id, GREATEST(FLOOR(SUM(days) / COUNT(*)), 0) AS delay FROM delays WHERE party_id IS NOT NULL GROUP BY ALL),
every AS (SELECT side, GREATEST(FLOOR(SUM(days) / COUNT(*)), 0) AS delay FROM delays GROUP BY ALL),
settled AS (SELECT side, id, SUM(amount) AS paid FROM pays WHERE side IS NOT NULL AND paid_on <= DATE '2024-11-15' GROUP BY ALL),
open AS (
  SELECT d.*, (COALESCE(t.total, 0) - COALESCE(s.paid, 0))::DECIMAL(28,8) AS open, COALESCE(o.delay, e.delay, 0)::INTEGER AS delay
  FROM docs d LEFT JOIN totals t USING (side, id) LEFT JOIN settled s USING (side, id)
  LEFT JOIN own o ON o.side = d.side AND o.party_id = d.party_id LEFT JOIN every e ON e.side = d.side)
SELECT side, id, party_id, open, delay AS usual_delay, d + delay AS expected_date, d + delay < DATE '2024-11-15' AS overdue FROM open WHERE open > 0
"""
