"""Period analytics: profit and loss by period, trends, cash flow and monthly series.

All measures come from one union of facts (sale and purchase document totals
including VAT, and expenses) with a parsed date, summed with conditional
aggregates in a single pass.  Facts with an unusable date count in lifetime
totals only.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billframe.functions.dates import PeriodBounds, iso_date, month_start, period_bounds, text_window, to_date, within
from billframe.functions.money import MONEY, money_sum
from billframe.operators.pricing import LINE_SUMS_CTE, doc_totals

MEASURES = ("sales", "purchases", "expenses")
FACT_KIND = {"sales": "sale", "purchases": "purchase", "expenses": "expense"}


def fact_rows(
    headers: DataFrame,
    lines: DataFrame,
    expenses: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """``kind`` (sale, purchase, expense), ``date`` (null when unusable) and ``amount``.

    With a window ``[start, end]`` only facts dated inside it are kept: the
    date text is pre-filtered in the scan (``text_window``) and only the lines
    of the documents inside the window are summed.
    """
    h = headers.select("side", "id", "doc_date")
    if end is not None:
        h = h.filter(text_window("doc_date", start, end)).filter(within(iso_date("doc_date"), start or dt.date.min, end))
        lines = lines.join(h.select("side", F.col("id").alias("doc_id")), ["side", "doc_id"], "left_semi")
        expenses = expenses.filter(text_window("expense_date", start, end)).filter(
            within(iso_date("expense_date"), start or dt.date.min, end)
        )
    docs = doc_totals(h, lines).select(
        F.col("side").alias("kind"), iso_date("doc_date").alias("date"), F.col("total").alias("amount")
    )
    exp = expenses.select(
        F.lit("expense").alias("kind"), iso_date("expense_date").alias("date"), F.col("amount").cast(MONEY).alias("amount")
    )
    return docs.unionByName(exp)


def month_window(as_of: dt.date | str, months: int = 12) -> tuple[dt.date, dt.date]:
    """First and last day of the ``months`` calendar months ending with the month of ``as_of``."""
    as_of = to_date(as_of)
    last = as_of.replace(day=1)
    return _months_back(last, months - 1), _months_back(last, -1) - dt.timedelta(days=1)


def _sum_kind(kind: str, cond: Column | None = None) -> Column:
    test = F.col("kind") == kind
    if cond is not None:
        test = test & cond
    return money_sum(F.when(test, F.col("amount")))


def period_sum_columns(bounds: PeriodBounds) -> list[Column]:
    """Conditional sums of sales, purchases and expenses for both periods (``prev_`` prefix)."""
    cur = within(F.col("date"), bounds.start, bounds.end)
    prev = within(F.col("date"), bounds.prev_start, bounds.prev_end)
    return [
        _sum_kind(FACT_KIND[m], cond).alias(prefix + m)
        for prefix, cond in (("", cur), ("prev_", prev))
        for m in MEASURES
    ]


def with_nets(wide: DataFrame) -> DataFrame:
    for prefix in ("", "prev_"):
        net = F.col(prefix + "sales") - F.col(prefix + "purchases") - F.col(prefix + "expenses")
        wide = wide.withColumn(prefix + "net", net.cast(MONEY))
    return wide


def period_sums(facts: DataFrame, bounds: PeriodBounds) -> DataFrame:
    """One row: sales, purchases, expenses and net of both periods (``prev_`` prefix)."""
    wide = with_nets(facts.agg(*period_sum_columns(bounds)))
    return wide.select(*[p + m for p in ("", "prev_") for m in (*MEASURES, "net")])


def explode_rows(wide: DataFrame, rows: list[list[Column]]) -> DataFrame:
    """Turn one wide row into several rows, one struct per output row, in a single pass."""
    structs = [F.struct(*cols) for cols in rows]
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def period_pnl(facts: DataFrame, bounds: PeriodBounds) -> DataFrame:
    """Two rows, ``current`` and ``previous``, with their bounds and totals."""
    wide = period_sums(facts, bounds)
    rows = [
        [
            F.lit(which).alias("which"),
            F.lit(s).alias("start_date"),
            F.lit(e).alias("end_date"),
            *[F.col(prefix + m).alias(m) for m in (*MEASURES, "net")],
        ]
        for which, prefix, s, e in (
            ("current", "", bounds.start, bounds.end),
            ("previous", "prev_", bounds.prev_start, bounds.prev_end),
        )
    ]
    return explode_rows(wide, rows)


def measure_rows(wide: DataFrame, pairs: list[tuple[str, str, str]]) -> DataFrame:
    """``measure, current_value, previous_value`` rows from columns of one wide row."""
    return explode_rows(
        wide,
        [
            [F.lit(m).alias("measure"), F.col(c).alias("current_value"), F.col(p).alias("previous_value")]
            for m, c, p in pairs
        ],
    )


def cash_flow(ledger: DataFrame, bounds: PeriodBounds) -> DataFrame:
    """Cash in and out in the current period by transaction type only."""
    d = iso_date("transaction_date")
    inside = within(d, bounds.start, bounds.end)
    tt = F.col("transaction_type")
    dated = ledger.filter(text_window("transaction_date", bounds.start, bounds.end))
    out = dated.filter(inside).agg(
        money_sum(F.when(tt == "invoice_receipt", F.col("amount"))).alias("cash_in"),
        money_sum(F.when(tt.isin("purchase_payment", "expense_payment"), F.col("amount"))).alias("cash_out"),
    )
    return out.withColumn("net_cash", (F.col("cash_in") - F.col("cash_out")).cast(MONEY))


def cash_flow_from_daily(daily: DataFrame, bounds: PeriodBounds) -> DataFrame:
    """Cash flow of the current period from the daily ledger aggregate."""
    inside = daily.filter(within(F.col("date"), bounds.start, bounds.end))
    out = inside.agg(
        money_sum(F.when(F.col("flow") == "in", F.col("amount"))).alias("cash_in"),
        money_sum(F.when(F.col("flow") == "out", F.col("amount"))).alias("cash_out"),
    )
    return out.withColumn("net_cash", (F.col("cash_in") - F.col("cash_out")).cast(MONEY))


def _months_back(d: dt.date, n: int) -> dt.date:
    index = d.year * 12 + d.month - 1 - n
    return dt.date(index // 12, index % 12 + 1, 1)


def trailing_months(facts: DataFrame, as_of: dt.date | str, months: int = 12) -> DataFrame:
    """``months`` calendar months ending with the month of ``as_of``, zero-filled.

    The whole last month counts, including days after ``as_of``.  Facts are
    filtered to the window and summed per month before they meet the small
    calendar.
    """
    as_of = to_date(as_of)
    last = as_of.replace(day=1)
    first = _months_back(last, months - 1)
    end = _months_back(last, -1) - dt.timedelta(days=1)
    cal = facts.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    sums = (
        facts.filter(within(F.col("date"), first, end))
        .groupBy(month_start(F.col("date")).alias("month"))
        .agg(*[_sum_kind(FACT_KIND[m]).alias(m) for m in MEASURES])
    )
    out = cal.join(sums, "month", "left")
    for m in MEASURES:
        out = out.withColumn(m, F.coalesce(F.col(m), F.lit(0)).cast(MONEY))
    return out.select(
        "month",
        F.date_format("month", "MMM yyyy").alias("label"),
        *MEASURES,
        (F.col("sales") - F.col("purchases") - F.col("expenses")).cast(MONEY).alias("net"),
    )


def lifetime_pnl(facts: DataFrame) -> DataFrame:
    """All-time sold, bought, expenses, net, benefit and loss, whatever the dates."""
    out = facts.agg(
        _sum_kind("sale").alias("sold"), _sum_kind("purchase").alias("bought"), _sum_kind("expense").alias("expenses")
    )
    net = (F.col("sold") - F.col("bought") - F.col("expenses")).cast(MONEY)
    return out.withColumn("net", net).select(
        "sold",
        "bought",
        "expenses",
        "net",
        F.greatest(F.col("net"), F.lit(0)).cast(MONEY).alias("benefit"),
        F.greatest(-F.col("net"), F.lit(0)).cast(MONEY).alias("loss"),
    )


def monthly_turnover(facts: DataFrame) -> DataFrame:
    """Per ``yyyy-MM`` month that has dated facts: sold, bought, expenses, turnover."""
    out = (
        facts.filter(F.col("date").isNotNull())
        .groupBy(F.date_format("date", "yyyy-MM").alias("month"))
        .agg(_sum_kind("sale").alias("sold"), _sum_kind("purchase").alias("bought"), _sum_kind("expense").alias("expenses"))
    )
    return out.withColumn("turnover", (F.col("sold") - F.col("bought") - F.col("expenses")).cast(MONEY))


def yearly_turnover(monthly: DataFrame) -> DataFrame:
    """Monthly turnover summed by ``yyyy`` year."""
    return monthly.groupBy(F.substring("month", 1, 4).alias("year")).agg(
        *[money_sum(F.col(c)).alias(c) for c in ("sold", "bought", "expenses", "turnover")]
    )


def chart_series(monthly: DataFrame) -> DataFrame:
    """One row per measure with aligned ``labels`` and ``values`` arrays.

    The arrays hold one entry per calendar month with data, a set bounded by
    the calendar (about twelve per year), so gathering it is safe.
    """
    measures = ("sold", "bought", "expenses", "turnover")
    gathered = monthly.agg(F.array_sort(F.collect_list(F.struct("month", *measures))).alias("s"))
    labels = F.transform("s", lambda x: x["month"])
    def field(name: str):
        return lambda x: x[name]

    rows = [
        gathered.select(F.lit(m).alias("measure"), labels.alias("labels"), F.transform("s", field(m)).alias("values"))
        for m in measures
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# Measures of the trend table, and whether a rise is good news.
TREND_UP_IS_GOOD = {
    "sales": True,
    "purchases": False,
    "expenses": False,
    "net": True,
    "receivables": False,
    "payables": False,
}


def kpi_trends(current_previous: DataFrame) -> DataFrame:
    """Change labels for measures given as ``measure, current_value, previous_value`` rows.

    Equal values: ``No change``.  A previous value of 0: the signed absolute
    change with 2 decimals.  Otherwise the change in percent of the previous
    value with 1 decimal; a negative previous value flips the sign.  Rounding
    is half up.
    """
    cur, prev = F.col("current_value"), F.col("previous_value")
    diff = (cur - prev).cast("decimal(38,8)")
    # Tenths of a per cent in whole numbers, so that the quotient is rounded once; floor(x + 1/2) as (2a + b) div 2b.
    twice = (F.abs(diff) * F.lit(2000)).cast("decimal(38,8)") + F.abs(prev)
    tenths = F.call_function("div", twice.cast("decimal(38,8)"), F.nullif((F.abs(prev) * F.lit(2)).cast("decimal(38,8)"), F.lit(0)))
    rising = (diff > 0) == (prev > 0)
    pct = F.when(rising, tenths).otherwise(-tenths) * F.lit(Decimal("0.1"))
    up_good = F.col("measure").isin([m for m, g in TREND_UP_IS_GOOD.items() if g])
    abs_text = F.round(F.abs(diff), 2).cast("decimal(38,2)").cast("string")
    label = (
        F.when(diff == 0, F.lit("No change"))
        .when(
            prev == 0,
            F.concat(F.when(diff > 0, F.lit("+")).otherwise(F.lit("-")), abs_text, F.lit(" vs prev")),
        )
        .otherwise(
            F.concat(
                F.when(rising, F.lit("+")).otherwise(F.lit("")),
                pct.cast("decimal(38,1)").cast("string"),
                F.lit("% vs prev"),
            )
        )
    )
    direction = F.when(diff == 0, F.lit("none")).when(diff > 0, F.lit("up")).otherwise(F.lit("down"))
    good = F.when(diff == 0, F.lit(None).cast("boolean")).otherwise((diff > 0) == up_good)
    return current_previous.select(
        "measure", "current_value", "previous_value", label.alias("label"), direction.alias("direction"), good.alias("good")
    )


def bounds_for(as_of: dt.date | str, period: str) -> PeriodBounds:
    return period_bounds(as_of, period)


# Reference SQL for the default parameters: as_of 2024-11-15, period quarter
# (current 2024-10-01 to 2024-11-15, previous 2024-07-01 to 2024-09-30).

_VALID = "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(trim({c}) AS DATE) END"

FACTS_CTE = (
    LINE_SUMS_CTE.rstrip()
    + """,
facts AS (
  SELECT side AS kind, """
    + _VALID.format(c="doc_date")
    + """ AS date, total AS amount FROM doc_totals
  UNION ALL
  SELECT 'expense', """
    + _VALID.format(c="expense_date")
    + """, CAST(amount AS DECIMAL(28,8)) FROM expense_book
)
"""
)


def _sums_sql(kinds=("sale", "purchase", "expense"), names=("sales", "purchases", "expenses"), table="f") -> str:
    parts = [
        f"COALESCE(SUM(CASE WHEN {table}.kind = '{k}' THEN {table}.amount END), 0)::DECIMAL(28,8) AS {n}"
        for k, n in zip(kinds, names)
    ]
    return ", ".join(parts)


PERIOD_PNL_SQL = (
    "WITH "
    + FACTS_CTE
    + """SELECT which, start_date, end_date, sales, purchases, expenses, (sales - purchases - expenses)::DECIMAL(28,8) AS net
FROM (
  SELECT p.which, p.start_date, p.end_date, """
    + _sums_sql()
    + """
  FROM (VALUES ('current', DATE '2024-10-01', DATE '2024-11-15'), ('previous', DATE '2024-07-01', DATE '2024-09-30'))
       AS p(which, start_date, end_date)
  LEFT JOIN facts f ON f.date BETWEEN p.start_date AND p.end_date
  GROUP BY p.which, p.start_date, p.end_date)"""
)

CASH_FLOW_SQL = (
    """SELECT cash_in, cash_out, (cash_in - cash_out)::DECIMAL(28,8) AS net_cash FROM (
  SELECT COALESCE(SUM(CASE WHEN transaction_type = 'invoice_receipt' THEN amount END), 0)::DECIMAL(28,8) AS cash_in,
         COALESCE(SUM(CASE WHEN transaction_type IN ('purchase_payment', 'expense_payment') THEN amount END), 0)::DECIMAL(28,8) AS cash_out
  FROM cash_ledger WHERE """
    + _VALID.format(c="transaction_date")
    + " BETWEEN DATE '2024-10-01' AND DATE '2024-11-15')"
)

TRAILING_MONTHS_SQL = (
    "WITH "
    + FACTS_CTE.rstrip()
    + """,
cal AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2023-12-01', DATE '2024-11-01', INTERVAL 1 MONTH) t(m))
SELECT month, strftime(month, '%b %Y') AS label, sales, purchases, expenses, (sales - purchases - expenses)::DECIMAL(28,8) AS net
FROM (SELECT c.month, """
    + _sums_sql()
    + """ FROM cal c LEFT JOIN facts f ON date_trunc('month', f.date) = c.month GROUP BY c.month)"""
)

LIFETIME_PNL_SQL = (
    "WITH "
    + FACTS_CTE
    + """SELECT sold, bought, expenses, net, GREATEST(net, 0)::DECIMAL(28,8) AS benefit, GREATEST(-net, 0)::DECIMAL(28,8) AS loss
FROM (SELECT *, (sold - bought - expenses)::DECIMAL(28,8) AS net FROM (SELECT """
    + _sums_sql(names=("sold", "bought", "expenses"))
    + " FROM facts f))"
)

MONTHLY_CTE = (
    FACTS_CTE.rstrip()
    + """,
monthly AS (
  SELECT month, sold, bought, expenses, (sold - bought - expenses)::DECIMAL(28,8) AS turnover FROM (
    SELECT strftime(f.date, '%Y-%m') AS month, """
    + _sums_sql(names=("sold", "bought", "expenses"))
    + """ FROM facts f WHERE f.date IS NOT NULL GROUP BY 1)
)
"""
)

MONTHLY_TURNOVER_SQL = "WITH " + MONTHLY_CTE + "SELECT month, sold, bought, expenses, turnover FROM monthly"

YEARLY_TURNOVER_SQL = (
    "WITH "
    + MONTHLY_CTE
    + """SELECT substr(month, 1, 4) AS year, SUM(sold)::DECIMAL(28,8) AS sold, SUM(bought)::DECIMAL(28,8) AS bought,
       SUM(expenses)::DECIMAL(28,8) AS expenses, SUM(turnover)::DECIMAL(28,8) AS turnover
FROM monthly GROUP BY 1"""
)

CHART_SERIES_SQL = (
    "WITH "
    + MONTHLY_CTE
    + """SELECT m.measure, list(month ORDER BY month) AS labels,
       list(CASE m.measure WHEN 'sold' THEN sold WHEN 'bought' THEN bought WHEN 'expenses' THEN expenses ELSE turnover END
            ORDER BY month) AS "values"
FROM monthly, (VALUES ('sold'), ('bought'), ('expenses'), ('turnover')) AS m(measure)
GROUP BY m.measure"""
)

CASH_FLOW_MONTHLY_SQL = (
    """SELECT month, cash_in, cash_out, (cash_in - cash_out)::DECIMAL(28,8) AS net_cash FROM (
  SELECT date_trunc('month', d)::DATE AS month,
         COALESCE(SUM(CASE WHEN transaction_type = 'invoice_receipt' THEN amount END), 0)::DECIMAL(28,8) AS cash_in,
         COALESCE(SUM(CASE WHEN transaction_type <> 'invoice_receipt' THEN amount END), 0)::DECIMAL(28,8) AS cash_out
  FROM (SELECT *, """
    + _VALID.format(c="transaction_date")
    + """ AS d FROM cash_ledger
        WHERE transaction_type IN ('invoice_receipt', 'purchase_payment', 'expense_payment'))
  WHERE d IS NOT NULL GROUP BY 1)"""
)
