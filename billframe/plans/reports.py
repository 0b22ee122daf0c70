"""Dashboard and report plans assembled from the operators.

Page figures come from two shared aggregates (lines per document, ledger
per document, day and cash direction) and one conditional aggregate over the
document and expense facts; one-row results are stacked and collapsed
(``one_row``) rather than cross-joined.  A refresh first counts the book's
inconsistencies, then returns every section of a page as
``(section, position, payload)`` rows with a JSON payload; it writes the
per-document balances once (a checkpoint in the shared folder) and every
section reads that table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billframe.functions.dates import PeriodBounds, iso_date, to_date
from billframe.functions.money import MONEY, money_sum
from billframe.operators import audit, inventory, periods, settlement, vat
from billframe.operators.ordering import one_row, top_k
from billframe.operators.pricing import doc_totals, price_lines
from billframe.session import ensure_checkpoint_dir
from billframe.sources.book import Book

DASHBOARD_COLUMNS = (
    "sales", "purchases", "expenses", "net", "prev_sales", "prev_purchases", "prev_expenses", "prev_net",
    "receivables", "payables", "vat_received", "vat_paid", "vat_net", "cash_in", "cash_out", "net_cash",
)
REPORT_COLUMNS = (
    "sold", "bought", "expenses", "net", "benefit", "loss", "receivables", "payables", "vat_received", "vat_paid",
)


def control_totals(book: Book, before: DataFrame, after: DataFrame) -> DataFrame:
    """Per table its rows in two manifests and, where it holds amounts, their sum in ``book``."""
    amounts = {
        "bill_lines": price_lines(book.lines).select(F.col("line_total").alias("amount")),
        "cash_ledger": book.ledger.select("amount"),
        "expense_book": book.expenses.select("amount"),
    }
    sums = None
    for table, rows in amounts.items():
        total = rows.agg(money_sum("amount").alias("control_total")).select(F.lit(table).alias("table"), "control_total")
        sums = total if sums is None else sums.unionByName(total)
    return (
        before.select("table", F.col("row_count").alias("rows_before"))
        .join(after.select("table", F.col("row_count").alias("rows_after")), "table")
        .join(sums, "table", "left")
        .select("table", "rows_before", "rows_after", F.col("control_total").cast(MONEY).alias("control_total"))
    )


class BookFrames:
    """Frames shared by the pages of one book.

    Lines are summed per document once and the ledger is summed per
    ``(side, document, day, cash direction)`` once; balances, facts, VAT
    shares and cash flow all derive from those two aggregates.  ``cutoff``
    adds balances as they stood on that date (``open_cut``) and ``bounds``
    the VAT carried by payments dated in the current period (``vat_in``),
    so one aggregate over the facts answers a whole page.  ``materialize``
    writes the per-document balances once (``checkpoint``) so that every
    section of a refresh reads that table instead of recomputing it.
    """

    def __init__(
        self,
        book: Book,
        cutoff: dt.date | str | None = None,
        bounds: PeriodBounds | None = None,
        materialize: bool = False,
    ):
        self.book = book
        self.docs = doc_totals(book.headers, book.lines)
        self.daily = settlement.ledger_daily(book.ledger)
        settled = settlement.settled_from_daily(
            self.daily, cutoff, bounds.start if bounds else None, bounds.end if bounds else None
        )
        joined = self.docs.join(
            settled.withColumnRenamed("doc_id", "id"), ["side", "id"], "left"
        ).withColumn("paid", F.coalesce(F.col("settled"), F.lit(0)).cast("decimal(28,8)"))
        balances = joined.withColumn("outstanding", settlement.outstanding_col())
        if materialize:
            ensure_checkpoint_dir(book.headers.sparkSession)
            balances = balances.checkpoint()
        self.balances = balances
        doc_date = iso_date("doc_date")
        none = F.lit(None).cast("decimal(28,8)")
        open_cut = none
        if cutoff is not None:
            open_cut = F.when(
                doc_date <= F.lit(to_date(cutoff)), F.col("total") - F.coalesce(F.col("settled_cut"), F.lit(0))
            ).cast("decimal(28,8)")
        vat_in = F.lit(None).cast("double")
        if bounds is not None:
            vat_in = F.when(F.col("total") <= 0, F.lit(0.0)).otherwise(
                F.coalesce(F.col("settled_in"), F.lit(0)).cast("double") * F.col("vat_total").cast("double")
                / F.col("total").cast("double")
            )
        self.facts = self.balances.select(
            F.col("side").alias("kind"),
            doc_date.alias("date"),
            F.col("total").alias("amount"),
            (F.col("total") - F.col("paid")).cast("decimal(28,8)").alias("open"),
            open_cut.alias("open_cut"),
            vat_in.alias("vat_in"),
        ).unionByName(
            book.expenses.select(
                F.lit("expense").alias("kind"),
                iso_date("expense_date").alias("date"),
                F.col("amount").cast("decimal(28,8)").alias("amount"),
                none.alias("open"),
                none.alias("open_cut"),
                F.lit(None).cast("double").alias("vat_in"),
            )
        )

    def shares(self) -> DataFrame:
        return vat.shares_from_daily(self.daily, self.docs)

    def vat_entries(self) -> DataFrame:
        return vat.vat_entries(self.balances)


def headline_sums(frames: BookFrames, bounds: PeriodBounds) -> DataFrame:
    """One row: period totals of both periods, receivables and payables now and at the cut-off."""
    wide_cols = periods.period_sum_columns(bounds)
    kinds = {"receivables": "sale", "payables": "purchase"}
    for name, kind in kinds.items():
        wide_cols.append(money_sum(F.when(F.col("kind") == kind, F.col("open"))).alias(name))
        wide_cols.append(money_sum(F.when(F.col("kind") == kind, F.col("open_cut"))).alias("prev_" + name))
    for name, kind in (("vat_received", "sale"), ("vat_paid", "purchase")):
        wide_cols.append(F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("vat_in"))), F.lit(0.0)).alias(name))
    wide = periods.with_nets(frames.facts.agg(*wide_cols))
    return wide.withColumn("vat_net", F.col("vat_received") - F.col("vat_paid"))


def dashboard_summary(frames: BookFrames, bounds: PeriodBounds) -> DataFrame:
    row = one_row(
        headline_sums(frames, bounds).select(*DASHBOARD_COLUMNS[:13]),
        periods.cash_flow_from_daily(frames.daily, bounds),
    )
    return row.select(*DASHBOARD_COLUMNS)


def report_summary(frames: BookFrames) -> DataFrame:
    wide = frames.facts.agg(
        *[money_sum(F.when(F.col("kind") == k, F.col("amount"))).alias(n) for k, n in
          (("sale", "sold"), ("purchase", "bought"), ("expense", "expenses"))],
        money_sum(F.when(F.col("kind") == "sale", F.col("open"))).alias("receivables"),
        money_sum(F.when(F.col("kind") == "purchase", F.col("open"))).alias("payables"),
    )
    net = (F.col("sold") - F.col("bought") - F.col("expenses")).cast("decimal(28,8)")
    life = wide.withColumn("net", net).withColumn(
        "benefit", F.greatest(F.col("net"), F.lit(0)).cast("decimal(28,8)")
    ).withColumn("loss", F.greatest(-F.col("net"), F.lit(0)).cast("decimal(28,8)"))
    row = one_row(life, vat.vat_totals(frames.vat_entries()))
    return row.select(*REPORT_COLUMNS)


def kpi_trends(frames: BookFrames, bounds: PeriodBounds) -> DataFrame:
    """Trends of the six headline measures; balances compare now with the previous period's end."""
    wide = headline_sums(frames, bounds)
    pairs = [(m, m, "prev_" + m) for m in ("sales", "purchases", "expenses", "net", "receivables", "payables")]
    return periods.kpi_trends(periods.measure_rows(wide, pairs))


def _section(name: str, df: DataFrame, order: list) -> DataFrame:
    """Rows of one page section as JSON payloads numbered by ``order``.

    Sections are small by construction (one row, a dozen months, a top-k),
    except the VAT entries of the report, whose position comes from the
    document key itself rather than a global window.
    """
    payload = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    if order:
        pos = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    else:
        pos = F.lit(1).cast("bigint")
    return df.select(F.lit(name).alias("section"), pos.alias("position"), payload.alias("payload"))


def integrity_gate(book: Book, balances: DataFrame | None = None) -> DataFrame:
    """Count the book's known inconsistencies before a page is computed.

    The eight counts are computed eagerly (one small action) so that a load
    can be judged before any report job runs; they are returned as a
    one-row-per-check frame for the page's ``integrity`` section.  Pass the
    page's per-document ``balances`` to avoid computing them twice.
    """
    if balances is None:
        balances = BookFrames(book).balances
    report = audit.book_integrity_report(
        book.headers, book.lines, book.ledger, book.expenses, book.parties, book.items, book.methods, balances
    )
    rows = report.collect()
    return book.headers.sparkSession.createDataFrame(rows, "check string, offending bigint")


def dashboard_refresh(book: Book, as_of: dt.date | str, period: str, k: int = 5) -> DataFrame:
    """Every dashboard section for a period: integrity counts, summary, trends, months, recent documents, stock alerts."""
    bounds = periods.bounds_for(as_of, period)
    frames = BookFrames(book, bounds.prev_end, bounds, materialize=True)
    integrity = integrity_gate(book, frames.balances)
    status = settlement.payment_status(frames.balances)
    recent = None
    for side in settlement.SETTLING_TAGS:
        part = top_k(status.filter(F.col("side") == side), [F.col("id").desc()], k).select(
            "side", "rank", "id", "doc_number", "doc_date", "party_name", "total", "paid", "outstanding", "status"
        )
        recent = part if recent is None else recent.unionByName(part)
    valuation = inventory.stock_valuation(inventory.stock_movements(book.headers, book.lines))
    sections = [
        _section("integrity", integrity, [F.col("check")]),
        _section("summary", dashboard_summary(frames, bounds), []),
        _section("trends", kpi_trends(frames, bounds), [F.col("measure")]),
        _section("months", periods.trailing_months(frames.facts, as_of), [F.col("month")]),
        _section("recent_docs", recent, [F.col("side"), F.col("rank")]),
        _section("stock_alerts", inventory.stock_alerts(valuation, 5, k), [F.col("rank")]),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def report_refresh(book: Book) -> DataFrame:
    """Every report section: integrity counts, summary, VAT entries and quarters, monthly and yearly turnover, chart series."""
    frames = BookFrames(book, materialize=True)
    integrity = integrity_gate(book, frames.balances)
    entries = frames.vat_entries()
    monthly = periods.monthly_turnover(frames.facts)
    entry_rows = entries.select(
        F.lit("vat_entries").alias("section"),
        F.col("id").alias("position"),
        F.to_json(F.struct(*[F.col(c) for c in entries.columns])).alias("payload"),
    )
    sections = [
        _section("integrity", integrity, [F.col("check")]),
        _section("summary", report_summary(frames), []),
        entry_rows,
        _section("vat_quarters", vat.vat_quarterly(entries), [F.col("quarter")]),
        _section("monthly", monthly, [F.col("month")]),
        _section("yearly", periods.yearly_turnover(monthly), [F.col("year")]),
        _section("chart_series", periods.chart_series(monthly), [F.col("measure")]),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


# Reference SQL for the default parameters (as_of 2024-11-15, quarter; previous period ends 2024-09-30).

_PERIOD_WIDE_SQL = "SELECT " + ", ".join(
    f"MAX(CASE WHEN which = '{w}' THEN {m} END) AS {p}{m}"
    for w, p in (("current", ""), ("previous", "prev_"))
    for m in ("sales", "purchases", "expenses", "net")
) + " FROM (" + periods.PERIOD_PNL_SQL + ")"

DASHBOARD_SUMMARY_SQL = (
    "SELECT " + ", ".join(DASHBOARD_COLUMNS) + " FROM ("
    + _PERIOD_WIDE_SQL + ") p, (" + settlement.OUTSTANDING_TOTALS_SQL + ") o, ("
    + vat.VAT_BY_PAYMENT_SQL + ") v, (" + periods.CASH_FLOW_SQL + ") c"
)

REPORT_SUMMARY_SQL = (
    "SELECT " + ", ".join(REPORT_COLUMNS) + " FROM ("
    + periods.LIFETIME_PNL_SQL + ") l, (" + settlement.OUTSTANDING_TOTALS_SQL + ") o, (" + vat.VAT_TOTALS_SQL + ") v"
)

KPI_TRENDS_SQL = (
    """WITH p AS (""" + _PERIOD_WIDE_SQL + """),
o AS (""" + settlement.OUTSTANDING_TOTALS_SQL + """),
a AS (""" + settlement.outstanding_as_of_sql("2024-09-30") + """),
m AS (
  SELECT 'sales' AS measure, sales AS cur, prev_sales AS prev FROM p
  UNION ALL SELECT 'purchases', purchases, prev_purchases FROM p
  UNION ALL SELECT 'expenses', expenses, prev_expenses FROM p
  UNION ALL SELECT 'net', net, prev_net FROM p
  UNION ALL SELECT 'receivables', o.receivables, a.receivables FROM o, a
  UNION ALL SELECT 'payables', o.payables, a.payables FROM o, a
)
SELECT measure, cur AS current_value, prev AS previous_value,
       CASE WHEN cur = prev THEN 'No change'
            WHEN prev = 0 THEN (CASE WHEN cur > prev THEN '+' ELSE '-' END)
                               || CAST(ROUND(ABS(cur - prev), 2) AS DECIMAL(38,2))::VARCHAR || ' vs prev'
            ELSE (CASE WHEN ROUND(CAST(cur - prev AS DECIMAL(38,8)) * 100 / prev, 6) > 0 THEN '+' ELSE '' END)
                 || CAST(ROUND(ROUND(CAST(cur - prev AS DECIMAL(38,8)) * 100 / prev, 6), 1) AS DECIMAL(38,1))::VARCHAR
                 || '% vs prev' END AS label,
       CASE WHEN cur = prev THEN 'none' WHEN cur > prev THEN 'up' ELSE 'down' END AS direction,
       CASE WHEN cur = prev THEN NULL
            WHEN measure IN ('sales', 'net') THEN cur > prev ELSE cur < prev END AS good
FROM m"""
)
