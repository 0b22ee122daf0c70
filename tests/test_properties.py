"""Properties: brute-force models, reconciliation laws and partition independence."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from billframe.operators import audit, inventory, periods, pricing, settlement, vat
from billframe.operators.ordering import positions, running_sum
from billframe.plans import jobs
from billframe.sources.book import load_book, read_input


@pytest.fixture(scope="module")
def skewed(spark):
    """Rows where one key holds a third of the data; order values are unique per key."""
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rnd.randint(0, 40)}"
        rows.append((key, i * 3 + rnd.randint(0, 2), rnd.randint(-50, 100)))
    return spark.createDataFrame(rows, "key string, seq bigint, v bigint")


def test_running_sum_matches_a_plain_window(skewed):
    got = {(r.key, r.seq): r.running for r in running_sum(skewed, ["key"], "seq", "v", bits=4).collect()}
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.key, r.seq): r.running for r in skewed.withColumn("running", F.sum("v").over(w)).collect()}
    assert got == want


def test_positions_match_a_plain_rank(skewed):
    for descending in (False, True):
        got = {(r.key, r.seq): r.position for r in positions(skewed, ["key"], "seq", descending=descending, bits=3).collect()}
        order = F.col("seq").desc() if descending else F.col("seq")
        w = Window.partitionBy("key").orderBy(order)
        want = {(r.key, r.seq): r.p for r in skewed.withColumn("p", F.row_number().over(w)).collect()}
        assert got == want
    flat = {r.seq: r.position for r in positions(skewed, [], "seq", bits=5).collect()}
    assert sorted(flat.values()) == list(range(1, skewed.count() + 1))


def _num(text):
    """Reference numeral parser for the sequential model."""
    import re

    if text is None:
        return None
    s = text.strip()
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?", s):
        return None
    return Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _int(text):
    import re

    if text is None:
        return None
    s = text.strip()
    return int(s) if re.fullmatch(r"[+-]?[0-9]+", s) else None


def test_payment_posting_matches_a_sequential_model(spark, sf_mid):
    book = load_book(spark, sf_mid)
    requests = read_input(spark, sf_mid, "payment_requests")
    got = {r.seq: r for r in jobs.post_payment_requests_job(spark, sf_mid).collect()}

    bal = settlement.doc_balances(book.headers, book.lines, book.ledger)
    remaining = {(r.side, r.id): max(r.total - r.paid, Decimal(0)) for r in bal.collect()}
    methods = {r.id for r in book.methods.collect()}
    seen = set()
    for r in sorted(requests.collect(), key=lambda r: r.seq):
        if r.seq in seen:
            continue
        seen.add(r.seq)
        key = (r.side, _int(r.doc_id))
        out = got[r.seq]
        if key not in remaining:
            assert (out.status, out.reject_reason) == ("rejected", "unknown_document")
            continue
        if _int(r.method_id) not in methods:
            assert (out.status, out.reject_reason) == ("rejected", "unknown_method")
            continue
        left = remaining[key]
        if left <= 0:
            assert (out.status, out.reject_reason, out.applied) == ("rejected", "nothing_outstanding", 0)
            continue
        amount = _num(r.amount)
        applied = left if amount is None or amount <= 0 else min(amount, left)
        remaining[key] = left - applied
        assert (out.status, out.applied) == ("posted", applied), r
    assert len(got) == len(seen)


def test_lines_sum_to_headers_and_partitioning_does_not_matter(spark, sf_mid):
    book = load_book(spark, sf_mid)
    a = pricing.doc_totals(book.headers, book.lines).select("side", "id", "total")
    b = pricing.doc_totals(book.headers.repartition(5, "party_id"), book.lines.repartition(7, "item_id")).select(
        "side", "id", "total"
    )
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    stored = book.headers.select("side", F.col("id").alias("doc_id"))
    line_total = pricing.price_lines(book.lines.join(stored, ["side", "doc_id"], "left_semi")).agg(F.sum("line_total")).first()[0]
    assert a.agg(F.sum("total")).first()[0] == line_total


def test_year_sums_month_and_quarters_sum_to_totals(spark, sf_mid):
    book = load_book(spark, sf_mid)
    monthly = periods.monthly_turnover(periods.fact_rows(book.headers, book.lines, book.expenses))
    by_year = defaultdict(lambda: Decimal(0))
    for r in monthly.collect():
        by_year[r.month[:4]] += r.turnover
    assert {r.year: r.turnover for r in periods.yearly_turnover(monthly).collect()} == dict(by_year)
    entries = vat.vat_entries(settlement.doc_balances(book.headers, book.lines, book.ledger))
    q = vat.vat_quarterly(entries).agg(F.sum("output_vat"), F.sum("input_vat")).first()
    t = vat.vat_totals(entries).first()
    assert abs(q[0] - t.vat_received) < 1e-6 and abs(q[1] - t.vat_paid) < 1e-6


def test_party_balance_law(spark, sf_mid):
    for r in jobs.party_balances_job(spark, sf_mid).collect():
        assert r.billed - r.paid == r.open - r.overpaid


def test_monthly_stock_sums_to_available(spark, sf_mid):
    book = load_book(spark, sf_mid)
    moves = inventory.stock_movements(book.headers, book.lines)
    monthly = defaultdict(lambda: Decimal(0))
    for r in inventory.stock_by_month(moves).collect():
        monthly[r.item_key] += r.net
    undated = defaultdict(lambda: Decimal(0))
    for r in moves.filter(F.col("movement_date").isNull()).collect():
        undated[r.item_key] += r.quantity if r.movement == "in" else -r.quantity
    for r in inventory.stock_valuation(moves).collect():
        assert monthly[r.item_key] + undated[r.item_key] == r.available


def test_approximate_distinct_customers_within_bounds(spark, sf_mid):
    book = load_book(spark, sf_mid)
    got = {r.month: r.customers for r in audit.approx_active_customers_monthly(book.headers).collect()}
    exact = defaultdict(set)
    from billframe.functions.dates import iso_date, month_start

    sales = book.headers.filter((F.col("side") == "sale") & F.col("party_id").isNotNull())
    for r in sales.select(month_start(iso_date("doc_date")).alias("m"), "party_id").collect():
        if r.m is not None:
            exact[r.m].add(r.party_id)
    assert set(got) == set(exact)
    for m, ids in exact.items():
        n = len(ids)
        assert got[m] == n if n <= 100 else abs(got[m] - n) <= 0.05 * n


def test_approximate_quantiles_rank_error(spark, sf_mid):
    book = load_book(spark, sf_mid)
    values = sorted(
        r.line_total for r in pricing.price_lines(book.lines.filter(F.col("side") == "sale")).select("line_total").collect()
    )
    n = len(values)
    for r in audit.approx_line_value_quantiles(book.lines).collect():
        assert r.value in values
        lo = values.index(r.value)
        hi = n - 1 - values[::-1].index(r.value)
        target = r.p * n
        assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_refresh_sections_agree_with_the_standalone_jobs(spark, sf_mid):
    import json

    dash = jobs.dashboard_refresh_job(spark, sf_mid).collect()
    sections = {r.section for r in dash}
    assert sections == {"integrity", "summary", "trends", "months", "recent_docs", "stock_alerts"}
    summary = json.loads(next(r.payload for r in dash if r.section == "summary"))
    alone = jobs.dashboard_summary_job(spark, sf_mid).first().asDict()
    for key, value in alone.items():
        assert abs(float(summary[key]) - float(value)) <= 1e-6 * max(1.0, abs(float(value))), key
    assert sum(r.section == "months" for r in dash) == 12
    assert sum(r.section == "integrity" for r in dash) == 8
    report = jobs.report_refresh_job(spark, sf_mid).collect()
    entries = sum(r.section == "vat_entries" for r in report)
    assert entries == jobs.vat_entries_job(spark, sf_mid).count()
    quarters = sum(r.section == "vat_quarters" for r in report)
    assert quarters == jobs.vat_quarterly_job(spark, sf_mid).count()
