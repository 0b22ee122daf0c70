"""VAT recognition under two rules that can disagree on the same book.

* By payment (the dashboard): every settling payment dated in a period carries
  its document's VAT share, amount x VAT total / total, with no cap.
* By document (the report): each document recognises VAT x settled / total,
  the ratio clamped to [0, 1], in the quarter of the document date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billframe.functions.dates import PeriodBounds, iso_date, quarter_label, within
from billframe.functions.money import as_double
from billframe.functions.text import strip_ws
from billframe.operators.pricing import LINE_SUMS_CTE
from billframe.operators.settlement import BALANCES_CTE, settlements


def payment_shares(ledger: DataFrame, docs: DataFrame) -> DataFrame:
    """Settled amounts of stored documents per day with their VAT ``share`` (double).

    ``docs`` carries ``side``, ``id``, ``total`` and ``vat_total``.  A share is
    amount x VAT total / total, linear in the amount, so payments are first
    summed per ``(side, document, day)``: the join then meets at most one row
    per document and day, however many payments one document draws.  The
    inner join keeps payments of stored documents only.
    """
    pays = settlements(ledger.select("transaction_type", "reference_type", "reference_id", "amount", "transaction_date"))
    daily = (
        pays.filter(F.col("reference_id").isNotNull())
        .groupBy("side", "reference_id", iso_date("transaction_date").alias("date"))
        .agg(F.sum("amount").alias("amount"))
    )
    d = docs.select("side", F.col("id").alias("reference_id"), "total", "vat_total")
    share = F.when(F.col("total") <= 0, F.lit(0.0)).otherwise(
        as_double("amount") * as_double("vat_total") / as_double("total")
    )
    return daily.join(d, ["side", "reference_id"]).select("side", "date", share.alias("share"))


def shares_from_daily(daily: DataFrame, docs: DataFrame) -> DataFrame:
    """VAT shares from the daily ledger aggregate (see ``settlement.ledger_daily``)."""
    d = docs.select("side", F.col("id").alias("reference_id"), "total", "vat_total")
    share = F.when(F.col("total") <= 0, F.lit(0.0)).otherwise(
        as_double("amount") * as_double("vat_total") / as_double("total")
    )
    settling = daily.filter(F.col("side").isNotNull() & F.col("reference_id").isNotNull())
    return settling.join(d, ["side", "reference_id"]).select("side", "date", share.alias("share"))


def vat_by_payment(shares: DataFrame, bounds: PeriodBounds) -> DataFrame:
    """VAT received, paid and net from payments dated in the current period."""
    inside = shares.filter(within(F.col("date"), bounds.start, bounds.end))
    out = inside.agg(
        F.coalesce(F.sum(F.when(F.col("side") == "sale", F.col("share"))), F.lit(0.0)).alias("vat_received"),
        F.coalesce(F.sum(F.when(F.col("side") == "purchase", F.col("share"))), F.lit(0.0)).alias("vat_paid"),
    )
    return out.withColumn("vat_net", F.col("vat_received") - F.col("vat_paid"))


def recognised_col() -> Column:
    ratio = F.least(F.greatest(as_double("paid") / as_double("total"), F.lit(0.0)), F.lit(1.0))
    return as_double("vat_total") * ratio


def vat_entries(balances: DataFrame) -> DataFrame:
    """One row per document with positive total and VAT, recognised by what was settled."""
    d = iso_date("doc_date")
    party = F.when(strip_ws(F.coalesce(F.col("party_name"), F.lit(""))) == "", F.lit("-")).otherwise(F.col("party_name"))
    return balances.filter((F.col("total") > 0) & (F.col("vat_total") > 0)).select(
        "side",
        "id",
        d.alias("doc_date"),
        quarter_label(d).alias("quarter"),
        "doc_number",
        party.alias("party"),
        "total",
        "vat_total",
        F.col("paid").alias("settled"),
        recognised_col().alias("recognised"),
    )


def _side_sum(side: str, value: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(value))), F.lit(0.0))


def vat_quarterly(entries: DataFrame) -> DataFrame:
    """Output, input and net recognised VAT per document-date quarter."""
    out = entries.groupBy("quarter").agg(
        _side_sum("sale", "recognised").alias("output_vat"), _side_sum("purchase", "recognised").alias("input_vat")
    )
    return out.withColumn("net_vat", F.col("output_vat") - F.col("input_vat"))


def vat_totals(entries: DataFrame) -> DataFrame:
    return entries.agg(
        _side_sum("sale", "recognised").alias("vat_received"), _side_sum("purchase", "recognised").alias("vat_paid")
    )


def vat_rule_gap(shares: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Net VAT per quarter by payment date beside net VAT by document date."""
    signed = F.when(F.col("side") == "sale", F.col("share")).otherwise(-F.col("share"))
    by_payment = shares.groupBy(quarter_label(F.col("date")).alias("quarter")).agg(F.sum(signed).alias("by_payment"))
    by_document = quarterly.select("quarter", F.col("net_vat").alias("by_document"))
    out = by_payment.join(by_document, "quarter", "full_outer")
    return out.select(
        "quarter",
        F.coalesce("by_payment", F.lit(0.0)).alias("by_payment"),
        F.coalesce("by_document", F.lit(0.0)).alias("by_document"),
    ).withColumn("gap", F.col("by_payment") - F.col("by_document"))


# Reference SQL for the default parameters (current quarter 2024-10-01 to 2024-11-15).

_VALID = "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(trim({c}) AS DATE) END"
_QUARTER = "CASE WHEN {d} IS NULL THEN 'Unknown' ELSE CAST(year({d}) AS VARCHAR) || '-Q' || CAST(quarter({d}) AS VARCHAR) END"

SHARES_ONLY = (
    """shares AS (
  SELECT CASE WHEN l.transaction_type = 'invoice_receipt' THEN 'sale' ELSE 'purchase' END AS side,
         """
    + _VALID.format(c="l.transaction_date")
    + """ AS date,
         CASE WHEN d.total <= 0 THEN 0.0
              ELSE CAST(l.amount AS DOUBLE) * CAST(d.vat_total AS DOUBLE) / CAST(d.total AS DOUBLE) END AS share
  FROM cash_ledger l JOIN doc_totals d
    ON d.id = l.reference_id
   AND d.side = CASE WHEN l.transaction_type = 'invoice_receipt' THEN 'sale' ELSE 'purchase' END
  WHERE (l.transaction_type = 'invoice_receipt' AND l.reference_type = 'invoice')
     OR (l.transaction_type = 'purchase_payment' AND l.reference_type = 'purchase')
)
"""
)

SHARES_CTE = LINE_SUMS_CTE.rstrip() + ",\n" + SHARES_ONLY

VAT_BY_PAYMENT_SQL = (
    "WITH "
    + SHARES_CTE
    + """SELECT vat_received, vat_paid, vat_received - vat_paid AS vat_net FROM (
  SELECT COALESCE(SUM(CASE WHEN side = 'sale' THEN share END), 0.0) AS vat_received,
         COALESCE(SUM(CASE WHEN side = 'purchase' THEN share END), 0.0) AS vat_paid
  FROM shares WHERE date BETWEEN DATE '2024-10-01' AND DATE '2024-11-15')"""
)

ENTRIES_CTE = (
    BALANCES_CTE.rstrip()
    + """,
entries AS (
  SELECT side, id, dd AS doc_date, """
    + _QUARTER.format(d="dd")
    + """ AS quarter, doc_number,
         CASE WHEN trim(COALESCE(party_name, ''), ' \t\n\r') = '' THEN '-' ELSE party_name END AS party,
         total, vat_total, paid AS settled,
         CAST(vat_total AS DOUBLE) * LEAST(GREATEST(CAST(paid AS DOUBLE) / CAST(total AS DOUBLE), 0.0), 1.0) AS recognised
  FROM (SELECT *, """
    + _VALID.format(c="doc_date")
    + """ AS dd FROM balances) WHERE total > 0 AND vat_total > 0
)
"""
)

VAT_ENTRIES_SQL = (
    "WITH " + ENTRIES_CTE + "SELECT side, id, doc_date, quarter, doc_number, party, total, vat_total, settled, recognised FROM entries"
)

QUARTERLY_CTE = (
    ENTRIES_CTE.rstrip()
    + """,
quarterly AS (
  SELECT quarter, output_vat, input_vat, output_vat - input_vat AS net_vat FROM (
    SELECT quarter, COALESCE(SUM(CASE WHEN side = 'sale' THEN recognised END), 0.0) AS output_vat,
           COALESCE(SUM(CASE WHEN side = 'purchase' THEN recognised END), 0.0) AS input_vat
    FROM entries GROUP BY quarter)
)
"""
)

VAT_QUARTERLY_SQL = "WITH " + QUARTERLY_CTE + "SELECT quarter, output_vat, input_vat, net_vat FROM quarterly"

VAT_TOTALS_SQL = (
    "WITH "
    + ENTRIES_CTE
    + """SELECT COALESCE(SUM(CASE WHEN side = 'sale' THEN recognised END), 0.0) AS vat_received,
       COALESCE(SUM(CASE WHEN side = 'purchase' THEN recognised END), 0.0) AS vat_paid FROM entries"""
)

VAT_RULE_GAP_SQL = (
    "WITH "
    + QUARTERLY_CTE.rstrip()
    + ",\n"
    + SHARES_ONLY.rstrip()
    + """,
by_payment AS (
  SELECT """
    + _QUARTER.format(d="date")
    + """ AS quarter, SUM(CASE WHEN side = 'sale' THEN share ELSE -share END) AS by_payment
  FROM shares GROUP BY 1
)
SELECT COALESCE(p.quarter, q.quarter) AS quarter, COALESCE(p.by_payment, 0.0) AS by_payment,
       COALESCE(q.net_vat, 0.0) AS by_document, COALESCE(p.by_payment, 0.0) - COALESCE(q.net_vat, 0.0) AS gap
FROM by_payment p FULL OUTER JOIN quarterly q ON q.quarter = p.quarter"""
)
