"""Settlement: what the ledger has paid against each document, and balances.

A ledger row settles a document only when both of its tags match the side:
``invoice_receipt``/``invoice`` for a sale, ``purchase_payment``/``purchase``
for a purchase.  Any other pair, case variants included, settles nothing.
Ledger rows are summed per ``(side, reference_id)`` before they meet the
documents, so each document joins at most one settlement row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billframe.functions.dates import iso_date, text_window, to_date
from billframe.functions.money import MONEY, zero_money, money_sum
from billframe.functions.text import blank_to_null
from billframe.operators.ordering import top_k
from billframe.operators.pricing import LINE_SUMS_CTE, doc_totals

# Tag pairs (transaction_type, reference_type) that settle a document of a side.
SETTLING_TAGS = {
    "sale": ("invoice_receipt", "invoice"),
    "purchase": ("purchase_payment", "purchase"),
}
# Tag pair of an expense posting.
EXPENSE_TAGS = ("expense_payment", "expense")
# Reference type a manual ledger entry uses for a document of each side.
REFERENCE_TYPE = {"sale": "invoice", "purchase": "purchase"}


def settling_side(tt: str = "transaction_type", rt: str = "reference_type") -> Column:
    """The side a ledger row settles, or null."""
    out = None
    for side, (t, r) in SETTLING_TAGS.items():
        cond = (F.col(tt) == t) & (F.col(rt) == r)
        out = F.when(cond, side) if out is None else out.when(cond, side)
    return out


def settlements(ledger: DataFrame) -> DataFrame:
    """Ledger rows that settle a document, with their ``side``."""
    return ledger.withColumn("side", settling_side()).filter(F.col("side").isNotNull())


def settled_amounts(ledger: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per ``(side, doc_id)``: ``settled`` sum and number of ``payments``.

    Rows with a null reference are ignored.  With ``as_of``, only rows whose
    transaction date is a valid date on or before it count.
    """
    s = settlements(ledger.select("transaction_type", "reference_type", "reference_id", "amount", "transaction_date"))
    s = s.filter(F.col("reference_id").isNotNull())
    if as_of is not None:
        s = s.filter(iso_date("transaction_date") <= F.lit(to_date(as_of)))
    return s.groupBy("side", F.col("reference_id").alias("doc_id")).agg(
        money_sum(F.col("amount")).alias("settled"), F.count(F.lit(1)).alias("payments")
    )


# Cash direction of a ledger row by its transaction type alone.
CASH_IN_TYPES = ("invoice_receipt",)
CASH_OUT_TYPES = ("purchase_payment", "expense_payment")


def ledger_daily(ledger: DataFrame) -> DataFrame:
    """Ledger amounts per settled ``side``, ``reference_id``, parsed ``date`` and cash ``flow``.

    One aggregate serves settlement, VAT by payment date and cash flow alike:
    ``side`` is null for rows that settle nothing and ``flow`` (``in``,
    ``out`` or null) follows the transaction type only.
    """
    tt = F.col("transaction_type")
    flow = F.when(tt.isin(*CASH_IN_TYPES), F.lit("in")).when(tt.isin(*CASH_OUT_TYPES), F.lit("out"))
    return ledger.select(
        settling_side().alias("side"),
        "reference_id",
        iso_date("transaction_date").alias("date"),
        flow.alias("flow"),
        "amount",
    ).groupBy("side", "reference_id", "date", "flow").agg(F.sum("amount").alias("amount"))


def settled_from_daily(
    daily: DataFrame, cutoff: dt.date | str | None = None, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Per ``(side, doc_id)``: ``settled``; ``settled_cut`` up to ``cutoff``; ``settled_in`` from ``start`` to ``end``."""
    cols = [money_sum(F.col("amount")).alias("settled")]
    if cutoff is not None:
        cols.append(money_sum(F.when(F.col("date") <= F.lit(to_date(cutoff)), F.col("amount"))).alias("settled_cut"))
    if start is not None:
        inside = F.coalesce(F.col("date").between(F.lit(start), F.lit(end)), F.lit(False))
        cols.append(money_sum(F.when(inside, F.col("amount"))).alias("settled_in"))
    return (
        daily.filter(F.col("side").isNotNull() & F.col("reference_id").isNotNull())
        .groupBy("side", F.col("reference_id").alias("doc_id"))
        .agg(*cols)
    )


def with_paid(docs: DataFrame, settled: DataFrame) -> DataFrame:
    """Add ``paid`` (0 when nothing settles the document)."""
    s = settled.select("side", F.col("doc_id").alias("id"), F.col("settled").alias("_settled"))
    return docs.join(s, ["side", "id"], "left").withColumn("paid", F.coalesce("_settled", zero_money())).drop("_settled")


def restrict_to_docs(
    keys: DataFrame, headers: DataFrame, lines: DataFrame, ledger: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Headers, lines and settling ledger rows of the documents in ``keys`` (``side, doc_id``) only.

    A job that touches few documents then aggregates only their lines and
    payments; the semi joins share the ``(side, doc_id)`` partitioning of the
    aggregates that follow, or broadcast ``keys`` when it is small.
    """
    k = keys.select("side", "doc_id").distinct()
    h = headers.join(k.withColumnRenamed("doc_id", "id"), ["side", "id"], "left_semi")
    ln = lines.join(k, ["side", "doc_id"], "left_semi")
    led = settlements(ledger).join(k.withColumnRenamed("doc_id", "reference_id"), ["side", "reference_id"], "left_semi")
    return h, ln, led.drop("side")


def outstanding_col() -> Column:
    return F.greatest(F.col("total") - F.col("paid"), F.lit(0)).cast(MONEY)


def status_col() -> Column:
    """``Paid`` when nothing is outstanding, else ``Partial`` if anything was paid, else ``Unpaid``."""
    return (
        F.when(F.col("outstanding") <= 0, "Paid").when(F.col("paid") > 0, "Partial").otherwise("Unpaid")
    )


def doc_balances(headers: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every header with totals, ``paid`` and ``outstanding`` floored at 0."""
    docs = doc_totals(headers, lines)
    return with_paid(docs, settled_amounts(ledger)).withColumn("outstanding", outstanding_col())


def payment_status(balances: DataFrame) -> DataFrame:
    return balances.withColumn("status", status_col())


def outstanding_totals(balances: DataFrame) -> DataFrame:
    """One row: receivables and payables, billed minus settled, with no floor."""
    diff = F.col("total") - F.col("paid")
    return balances.agg(
        money_sum(F.when(F.col("side") == "sale", diff)).alias("receivables"),
        money_sum(F.when(F.col("side") == "purchase", diff)).alias("payables"),
    )


def outstanding_as_of(headers: DataFrame, lines: DataFrame, ledger: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Receivables and payables counting only documents and payments dated on or before ``as_of``."""
    day = to_date(as_of)
    dated = headers.filter(text_window("doc_date", None, day)).filter(iso_date("doc_date") <= F.lit(day))
    paid = ledger.filter(text_window("transaction_date", None, day))
    docs = with_paid(doc_totals(dated, lines), settled_amounts(paid, as_of))
    return outstanding_totals(docs)


def ledger_listing(ledger: DataFrame, methods: DataFrame) -> DataFrame:
    """Every ledger row with its method name and a ``type #id`` reference label."""
    m = methods.select(F.col("id").alias("method_id"), F.col("name").alias("method_name"))
    ref = F.col("reference_id")
    label = F.concat(
        F.coalesce(F.col("reference_type"), F.lit("-")),
        F.when(ref.isNotNull() & (ref != 0), F.concat(F.lit(" #"), ref.cast("string"))).otherwise(F.lit("")),
    )
    return ledger.join(m, "method_id", "left").select(
        "id",
        iso_date("transaction_date").alias("transaction_date"),
        "transaction_type",
        "amount",
        "currency_code",
        "method_name",
        label.alias("reference_label"),
    )


def expense_listing(expenses: DataFrame, methods: DataFrame) -> DataFrame:
    """Every expense with its method's name and type; rows survive a missing method."""
    m = methods.select(
        F.col("id").alias("method_id"), F.col("name").alias("method_name"), F.col("method_type")
    )
    return expenses.join(m, "method_id", "left").select(
        "id", "expense_number", "expense_date", "title", "category", "amount", "notes",
        "method_id", "method_name", "method_type",
    )


def payable_references(docs: DataFrame) -> DataFrame:
    """Documents a manual ledger entry may point at, suggesting the full total."""
    rt = F.when(F.col("side") == "sale", REFERENCE_TYPE["sale"]).otherwise(REFERENCE_TYPE["purchase"])
    return docs.select(
        "side", "id", "doc_number", "party_name", rt.alias("reference_type"), F.col("total").alias("suggested_amount")
    )


def orphan_payments(ledger: DataFrame, headers: DataFrame) -> DataFrame:
    """Settling ledger rows whose reference is null or names no stored document of the side."""
    keys = headers.select("side", F.col("id").alias("reference_id")).distinct()
    return (
        settlements(ledger)
        .join(keys, ["side", "reference_id"], "left_anti")
        .select("id", "side", "reference_id", "amount", iso_date("transaction_date").alias("transaction_date"))
    )


def overpaid_documents(balances: DataFrame) -> DataFrame:
    return balances.filter(F.col("paid") > F.col("total")).select(
        "side", "id", "doc_number", "total", "paid", (F.col("paid") - F.col("total")).cast(MONEY).alias("excess")
    )


def party_balances(balances: DataFrame, parties: DataFrame) -> DataFrame:
    """Per ``(side, party_id)``: documents, billed, paid, open and overpaid.

    The aggregate is partial per task, so a very large account does not
    overload one reducer.  ``billed - paid = open - overpaid`` holds per row.
    """
    agg = (
        balances.filter(F.col("party_id").isNotNull())
        .groupBy("side", "party_id")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            money_sum(F.col("total")).alias("billed"),
            money_sum(F.col("paid")).alias("paid"),
            money_sum(F.col("outstanding")).alias("open"),
            money_sum(F.greatest(F.col("paid") - F.col("total"), F.lit(0))).alias("overpaid"),
        )
    )
    names = (
        parties.select("side", F.col("id").alias("party_id"), "party_name")
        .groupBy("side", "party_id")
        .agg(F.min("party_name").alias("party_name"))
    )
    return agg.join(names, ["side", "party_id"], "left").select(
        "side", "party_id", "party_name", "documents", "billed", "paid", "open", "overpaid"
    )


def top_debtors(party_bal: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most open on sales documents."""
    open_sales = party_bal.filter((F.col("side") == "sale") & (F.col("open") > 0))
    return top_k(open_sales, [F.col("open").desc(), F.col("party_id").asc()], k).select(
        "rank", "party_id", "party_name", "documents", "open"
    )


def doc_currency(default_code: str) -> Column:
    """The document's currency code, stripped and upper-cased; blank gives ``default_code``."""
    return F.coalesce(F.upper(blank_to_null("currency_code")), F.lit(default_code))


def totals_by_currency(balances: DataFrame, currencies: DataFrame, default_code: str) -> DataFrame:
    """Billed and paid per side and document currency, never converted."""
    known = currencies.select(F.upper(F.col("code")).alias("currency")).distinct().withColumn("known", F.lit(True))
    agg = (
        balances.withColumn("currency", doc_currency(default_code))
        .groupBy("side", "currency")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            money_sum(F.col("total")).alias("billed"),
            money_sum(F.col("paid")).alias("paid"),
        )
    )
    return agg.join(known, "currency", "left").select(
        "side", "currency", "documents", "billed", "paid", F.coalesce("known", F.lit(False)).alias("known")
    )


# Reference SQL over the stored tables, one statement per query.

SETTLED_CTE = """
settled AS (
  SELECT CASE WHEN transaction_type = 'invoice_receipt' AND reference_type = 'invoice' THEN 'sale'
              ELSE 'purchase' END AS side,
         reference_id AS doc_id, CAST(SUM(amount) AS DECIMAL(28,8)) AS settled, COUNT(*) AS payments
  FROM cash_ledger
  WHERE reference_id IS NOT NULL
    AND ((transaction_type = 'invoice_receipt' AND reference_type = 'invoice')
      OR (transaction_type = 'purchase_payment' AND reference_type = 'purchase'))
  GROUP BY 1, 2
)
"""

VALID_DATE = "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(trim({c}) AS DATE) END"

BALANCES_CTE = (
    LINE_SUMS_CTE.rstrip()
    + ",\n"
    + SETTLED_CTE.strip()
    + """,
balances AS (
  SELECT d.*, COALESCE(s.settled, 0)::DECIMAL(28,8) AS paid,
         GREATEST(d.total - COALESCE(s.settled, 0), 0)::DECIMAL(28,8) AS outstanding
  FROM doc_totals d LEFT JOIN settled s ON s.side = d.side AND s.doc_id = d.id
)
"""
)

SETTLED_AMOUNTS_SQL = "WITH " + SETTLED_CTE + "SELECT side, doc_id, settled, payments FROM settled"

DOC_BALANCES_SQL = (
    "WITH "
    + BALANCES_CTE
    + "SELECT side, id, doc_number, "
    + VALID_DATE.format(c="doc_date")
    + " AS doc_date, party_name, total, paid, outstanding FROM balances"
)

STATUS_EXPR = "CASE WHEN outstanding <= 0 THEN 'Paid' WHEN paid > 0 THEN 'Partial' ELSE 'Unpaid' END"

PAYMENT_STATUS_SQL = (
    "WITH " + BALANCES_CTE + f"SELECT side, id, paid, outstanding, {STATUS_EXPR} AS status FROM balances"
)

OUTSTANDING_TOTALS_SQL = (
    "WITH "
    + BALANCES_CTE
    + """SELECT COALESCE(SUM(CASE WHEN side = 'sale' THEN total - paid END), 0)::DECIMAL(28,8) AS receivables,
       COALESCE(SUM(CASE WHEN side = 'purchase' THEN total - paid END), 0)::DECIMAL(28,8) AS payables
FROM balances"""
)

_OUTSTANDING_AS_OF_TEMPLATE = """
WITH line_sums AS (
  SELECT side, doc_id, SUM(quantity * price + quantity * price * vat_pct * 0.01) AS total
  FROM bill_lines GROUP BY 1, 2
),
docs AS (
  SELECT h.side, h.id, COALESCE(s.total, 0) AS total FROM bill_headers h
  LEFT JOIN line_sums s ON s.side = h.side AND s.doc_id = h.id
  WHERE {doc_date} <= DATE '{cutoff}'
),
settled AS (
  SELECT CASE WHEN transaction_type = 'invoice_receipt' THEN 'sale' ELSE 'purchase' END AS side,
         reference_id AS doc_id, SUM(amount) AS settled
  FROM cash_ledger
  WHERE reference_id IS NOT NULL AND {tx_date} <= DATE '{cutoff}'
    AND ((transaction_type = 'invoice_receipt' AND reference_type = 'invoice')
      OR (transaction_type = 'purchase_payment' AND reference_type = 'purchase'))
  GROUP BY 1, 2
)
SELECT COALESCE(SUM(CASE WHEN d.side = 'sale' THEN d.total - COALESCE(s.settled, 0) END), 0)::DECIMAL(28,8) AS receivables,
       COALESCE(SUM(CASE WHEN d.side = 'purchase' THEN d.total - COALESCE(s.settled, 0) END), 0)::DECIMAL(28,8) AS payables
FROM docs d LEFT JOIN settled s ON s.side = d.side AND s.doc_id = d.id
"""


def outstanding_as_of_sql(cutoff: str) -> str:
    return _OUTSTANDING_AS_OF_TEMPLATE.format(
        doc_date=VALID_DATE.format(c="h.doc_date"), tx_date=VALID_DATE.format(c="transaction_date"), cutoff=cutoff
    )


OUTSTANDING_AS_OF_SQL = outstanding_as_of_sql("2024-11-15")

LEDGER_LISTING_SQL = (
    "SELECT l.id, "
    + VALID_DATE.format(c="l.transaction_date")
    + """ AS transaction_date, l.transaction_type, l.amount, l.currency_code, m.name AS method_name,
       COALESCE(l.reference_type, '-') ||
       CASE WHEN l.reference_id IS NOT NULL AND l.reference_id <> 0 THEN ' #' || CAST(l.reference_id AS VARCHAR) ELSE '' END
         AS reference_label
FROM cash_ledger l LEFT JOIN pay_methods m ON m.id = l.method_id"""
)

EXPENSE_LISTING_SQL = """
SELECT e.id, e.expense_number, e.expense_date, e.title, e.category, e.amount, e.notes, e.method_id,
       m.name AS method_name, m.method_type
FROM expense_book e LEFT JOIN pay_methods m ON m.id = e.method_id
"""

PAYABLE_REFERENCES_SQL = (
    "WITH "
    + LINE_SUMS_CTE
    + """SELECT side, id, doc_number, party_name,
       CASE WHEN side = 'sale' THEN 'invoice' ELSE 'purchase' END AS reference_type, total AS suggested_amount
FROM doc_totals"""
)

ORPHAN_PAYMENTS_SQL = (
    """SELECT l.id, CASE WHEN l.transaction_type = 'invoice_receipt' THEN 'sale' ELSE 'purchase' END AS side,
       l.reference_id, l.amount, """
    + VALID_DATE.format(c="l.transaction_date")
    + """ AS transaction_date
FROM cash_ledger l
WHERE ((l.transaction_type = 'invoice_receipt' AND l.reference_type = 'invoice')
    OR (l.transaction_type = 'purchase_payment' AND l.reference_type = 'purchase'))
  AND NOT EXISTS (
    SELECT 1 FROM bill_headers h
    WHERE h.id = l.reference_id
      AND h.side = CASE WHEN l.transaction_type = 'invoice_receipt' THEN 'sale' ELSE 'purchase' END)"""
)

OVERPAID_DOCUMENTS_SQL = (
    "WITH "
    + BALANCES_CTE
    + "SELECT side, id, doc_number, total, paid, (paid - total)::DECIMAL(28,8) AS excess FROM balances WHERE paid > total"
)

PARTY_BALANCES_CTE = (
    BALANCES_CTE.rstrip()
    + """,
party_balances AS (
  SELECT b.side, b.party_id, (SELECT MIN(p.party_name) FROM party_master p WHERE p.side = b.side AND p.id = b.party_id) AS party_name,
         COUNT(*) AS documents, SUM(total)::DECIMAL(28,8) AS billed, SUM(paid)::DECIMAL(28,8) AS paid,
         SUM(outstanding)::DECIMAL(28,8) AS open, SUM(GREATEST(paid - total, 0))::DECIMAL(28,8) AS overpaid
  FROM balances b WHERE b.party_id IS NOT NULL GROUP BY b.side, b.party_id
)
"""
)

PARTY_BALANCES_SQL = (
    "WITH " + PARTY_BALANCES_CTE + "SELECT side, party_id, party_name, documents, billed, paid, open, overpaid FROM party_balances"
)

TOP_DEBTORS_SQL = (
    "WITH "
    + PARTY_BALANCES_CTE
    + """SELECT CAST(ROW_NUMBER() OVER (ORDER BY open DESC, party_id) AS INTEGER) AS rank,
       party_id, party_name, documents, open
FROM party_balances WHERE side = 'sale' AND open > 0
ORDER BY open DESC, party_id LIMIT 10"""
)

TOTALS_BY_CURRENCY_SQL = (
    "WITH "
    + BALANCES_CTE
    + """SELECT side, COALESCE(NULLIF(UPPER(TRIM(currency_code, ' \t\n\r')), ''), 'TRY') AS currency,
       COUNT(*) AS documents, SUM(total)::DECIMAL(28,8) AS billed, SUM(paid)::DECIMAL(28,8) AS paid,
       COALESCE(NULLIF(UPPER(TRIM(currency_code, ' \t\n\r')), ''), 'TRY') IN (SELECT UPPER(code) FROM currency_list) AS known
FROM balances GROUP BY 1, 2"""
)

RECENT_DOCS_SQL = (
    "WITH "
    + BALANCES_CTE
    + f"""SELECT side, CAST(rn AS INTEGER) AS rank, id, doc_number, doc_date, party_name, total, paid, outstanding, status
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY side ORDER BY id DESC) AS rn, {STATUS_EXPR} AS status FROM balances)
WHERE rn <= 5"""
)
