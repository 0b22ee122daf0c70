"""Checks and approximate summaries over the stored book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billframe.functions.dates import iso_date, month_start
from billframe.operators.pricing import price_lines
from billframe.operators.settlement import EXPENSE_TAGS, SETTLING_TAGS, orphan_payments, overpaid_documents

# Every check of the integrity report, in report order.
INTEGRITY_CHECKS = (
    "bad_doc_date",
    "unknown_party",
    "doc_without_lines",
    "unknown_item",
    "orphan_payment",
    "unmatched_tags",
    "unknown_method",
    "overpaid_document",
)


def _count(df: DataFrame, check: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("offending")).select(F.lit(check).alias("check"), "offending")


def book_integrity_report(
    headers: DataFrame,
    lines: DataFrame,
    ledger: DataFrame,
    expenses: DataFrame,
    parties: DataFrame,
    items: DataFrame,
    methods: DataFrame,
    balances: DataFrame,
) -> DataFrame:
    """One row per known kind of inconsistency with the number of offending rows."""
    party_keys = parties.select("side", F.col("id").alias("party_id")).distinct()
    doc_keys = lines.select("side", F.col("doc_id").alias("id")).distinct()
    item_keys = items.select(F.col("id").alias("item_id")).distinct()
    method_keys = methods.select(F.col("id").alias("method_id")).distinct()
    pairs = [*SETTLING_TAGS.values(), EXPENSE_TAGS]
    matched = None
    for t, r in pairs:
        cond = (F.col("transaction_type") == t) & (F.col("reference_type") == r)
        matched = cond if matched is None else matched | cond
    parts = [
        _count(headers.filter(iso_date("doc_date").isNull()), "bad_doc_date"),
        _count(headers.filter(F.col("party_id").isNotNull()).join(party_keys, ["side", "party_id"], "left_anti"), "unknown_party"),
        _count(headers.join(doc_keys, ["side", "id"], "left_anti"), "doc_without_lines"),
        _count(lines.filter(F.col("item_id").isNotNull()).join(item_keys, "item_id", "left_anti"), "unknown_item"),
        _count(orphan_payments(ledger, headers), "orphan_payment"),
        _count(ledger.filter(F.col("reference_id").isNotNull() & ~F.coalesce(matched, F.lit(False))), "unmatched_tags"),
        _count(
            ledger.select("method_id")
            .unionByName(expenses.select("method_id"))
            .filter(F.col("method_id").isNotNull())
            .join(method_keys, "method_id", "left_anti"),
            "unknown_method",
        ),
        _count(overpaid_documents(balances), "overpaid_document"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# log2 of the entries a distinct-count sketch keeps: exact below that many, then off by about 1%.
DISTINCT_LOG_ENTRIES = 14


def approx_active_customers_monthly(headers: DataFrame) -> DataFrame:
    """Estimated distinct customers invoiced per month, from one theta sketch per month.

    A sketch keeps hashes of distinct ids up to its size, so small months are exact.
    """
    sales = headers.filter((F.col("side") == "sale") & F.col("party_id").isNotNull()).select(
        month_start(iso_date("doc_date")).alias("month"), "party_id"
    ).filter(F.col("month").isNotNull())
    sketches = sales.groupBy("month").agg(F.theta_sketch_agg("party_id", DISTINCT_LOG_ENTRIES).alias("sketch"))
    return sketches.select("month", F.theta_sketch_estimate("sketch").cast("bigint").alias("customers"))


QUANTILES = (0.5, 0.9, 0.99)
# Rank accuracy of the quantile sketch: 1 / 10000 of the population.
QUANTILE_ACCURACY = 10000


def approx_line_value_quantiles(lines: DataFrame, probabilities=QUANTILES) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sales line totals."""
    totals = price_lines(lines.filter(F.col("side") == "sale")).select("line_total")
    est = totals.agg(F.percentile_approx("line_total", list(probabilities), QUANTILE_ACCURACY).alias("v"))
    return est.select(
        F.posexplode("v").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("p"),
        F.round(F.col("value"), 8).cast("decimal(28,8)").alias("value"),
    )


BOOK_INTEGRITY_REPORT_SQL = """
WITH line_sums AS (
  SELECT side, doc_id, SUM(quantity * price + quantity * price * vat_pct * 0.01) AS total FROM bill_lines GROUP BY 1, 2
),
settled AS (
  SELECT CASE WHEN transaction_type = 'invoice_receipt' THEN 'sale' ELSE 'purchase' END AS side, reference_id AS doc_id,
         SUM(amount) AS settled
  FROM cash_ledger WHERE reference_id IS NOT NULL
    AND ((transaction_type = 'invoice_receipt' AND reference_type = 'invoice')
      OR (transaction_type = 'purchase_payment' AND reference_type = 'purchase'))
  GROUP BY 1, 2
)
SELECT 'bad_doc_date' AS "check", COUNT(*) AS offending FROM bill_headers
  WHERE NOT COALESCE(regexp_full_match(trim(doc_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(trim(doc_date) AS DATE) IS NOT NULL, FALSE)
UNION ALL
SELECT 'unknown_party', COUNT(*) FROM bill_headers h WHERE h.party_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM party_master p WHERE p.side = h.side AND p.id = h.party_id)
UNION ALL
SELECT 'doc_without_lines', COUNT(*) FROM bill_headers h
  WHERE NOT EXISTS (SELECT 1 FROM bill_lines l WHERE l.side = h.side AND l.doc_id = h.id)
UNION ALL
SELECT 'unknown_item', COUNT(*) FROM bill_lines l WHERE l.item_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM item_master i WHERE i.id = l.item_id)
UNION ALL
SELECT 'orphan_payment', COUNT(*) FROM cash_ledger l
  WHERE ((l.transaction_type = 'invoice_receipt' AND l.reference_type = 'invoice')
      OR (l.transaction_type = 'purchase_payment' AND l.reference_type = 'purchase'))
    AND NOT EXISTS (SELECT 1 FROM bill_headers h WHERE h.id = l.reference_id
                    AND h.side = CASE WHEN l.transaction_type = 'invoice_receipt' THEN 'sale' ELSE 'purchase' END)
UNION ALL
SELECT 'unmatched_tags', COUNT(*) FROM cash_ledger WHERE reference_id IS NOT NULL
  AND NOT COALESCE((transaction_type = 'invoice_receipt' AND reference_type = 'invoice')
                OR (transaction_type = 'purchase_payment' AND reference_type = 'purchase')
                OR (transaction_type = 'expense_payment' AND reference_type = 'expense'), FALSE)
UNION ALL
SELECT 'unknown_method', COUNT(*) FROM (SELECT method_id FROM cash_ledger UNION ALL SELECT method_id FROM expense_book) m
  WHERE m.method_id IS NOT NULL AND m.method_id NOT IN (SELECT id FROM pay_methods)
UNION ALL
SELECT 'overpaid_document', COUNT(*) FROM bill_headers h
  LEFT JOIN line_sums s ON s.side = h.side AND s.doc_id = h.id
  LEFT JOIN settled p ON p.side = h.side AND p.doc_id = h.id
  WHERE COALESCE(p.settled, 0) > COALESCE(s.total, 0)
"""
