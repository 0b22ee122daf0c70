"""Hand-computed cases for the bookkeeping rules and their quirks.

The rows, including junk entries such as ``abc`` or ``1,5``, are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from billframe.functions.dates import period_bounds
from billframe.operators import audit, changes, clean, inventory, keys, periods, pricing, settlement, vat
from billframe.plans import reports
from tests.books import CREATED, D, book, frame, header, line, receipt


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_document_pricing_and_rate(spark):
    b = book(spark, [header("sale", 1)], [line("sale", 1, 1, 2, 50, 20), line("sale", 2, 1, 1, 100, 0)])
    docs = pricing.effective_vat_rate(pricing.doc_totals(b.headers, b.lines))
    r = one(docs)
    assert (r.subtotal, r.vat_total, r.total, r.line_count) == (D(200), D(20), D(220), 2)
    assert r.rate == 10.0


def test_line_lists_fill_defaults(spark):
    forms = frame(
        spark,
        "doc_submissions",
        [{
            "seq": 1, "action": "create", "side": "sale", "doc_date": "2024-01-10", "party_id": "",
            "item_id": [], "item_name": ["a", "", "c"], "quantity": ["x"], "unit": [], "price": ["5"], "vat_pct": [],
            "submitted_at": CREATED,
        }],
    )
    b = book(spark)
    rows = clean.explode_lines(forms, b.items).orderBy("position").collect()
    assert [(r.item_name, r.quantity, r.price, r.unit, r.position) for r in rows] == [
        ("a", D(1), D(5), "1", 1),
        ("c", D(1), D(0), "1", 3),
    ]


def test_catalogue_fills_blank_entries(spark):
    forms = frame(
        spark,
        "doc_submissions",
        [{
            "seq": 1, "action": "create", "side": "sale", "doc_date": "2024-01-10", "party_id": "",
            "item_id": ["7", " 7 ", "x"], "item_name": ["", "Own name", ""], "quantity": ["1e2", "1,5", "NaN"],
            "unit": ["", "", ""], "price": ["", "abc", ""], "vat_pct": ["", "", "2.675"], "submitted_at": CREATED,
        }],
    )
    items = [{"id": 7, "item_number": "ITM-00000007", "name": " Steel bolt ", "price": D("0.35"), "vat_pct": D(18),
              "unit": "box", "created_at": CREATED}]
    b = book(spark, items=items)
    rows = clean.explode_lines(forms, b.items).orderBy("position").collect()
    assert [(r.item_id, r.item_name, r.quantity, r.unit, r.price, r.vat_pct) for r in rows] == [
        (7, "Steel bolt", D(100), "box", D("0.35"), D(18)),
        (7, "Own name", D(1), "box", D(0), D(18)),
    ]


def test_floor_per_document_but_not_in_totals(spark):
    b = book(
        spark,
        [header("sale", 1), header("sale", 2)],
        [line("sale", 1, 1, 1, 100, 0), line("sale", 2, 2, 1, 100, 0)],
        [receipt(1, 1, 150)],
    )
    bal = settlement.doc_balances(b.headers, b.lines, b.ledger)
    out = {r.id: r.outstanding for r in bal.collect()}
    assert out == {1: D(0), 2: D(100)}
    assert one(settlement.outstanding_totals(bal)).receivables == D(50)


def test_document_without_lines_is_paid(spark):
    b = book(spark, [header("sale", 1)])
    r = one(settlement.payment_status(settlement.doc_balances(b.headers, b.lines, b.ledger)))
    assert (r.total, r.status) == (D(0), "Paid")


def test_vat_rules_disagree_on_a_late_overpayment(spark):
    b = book(
        spark,
        [header("sale", 1, date="2024-03-30")],
        [line("sale", 1, 1, 1, 100, 20)],
        [receipt(1, 1, 180, date="2024-04-02")],
    )
    docs = pricing.doc_totals(b.headers, b.lines)
    shares = vat.payment_shares(b.ledger, docs)
    april = one(vat.vat_by_payment(shares, period_bounds("2024-04-15", "month")))
    assert abs(april.vat_received - 30.0) < 1e-9
    entries = vat.vat_entries(settlement.doc_balances(b.headers, b.lines, b.ledger))
    q = one(vat.vat_quarterly(entries))
    assert q.quarter == "2024-Q1" and abs(q.output_vat - 20.0) < 1e-9


def test_period_bounds():
    b = period_bounds("2024-01-15", "Quarter")
    assert (b.start, b.end, b.prev_start, b.prev_end) == (
        dt.date(2024, 1, 1), dt.date(2024, 1, 15), dt.date(2023, 10, 1), dt.date(2023, 12, 31),
    )
    assert period_bounds("2024-03-31", "bogus").period == "month"
    y = period_bounds("2024-06-30", "year")
    assert (y.start, y.prev_start, y.prev_end) == (dt.date(2024, 1, 1), dt.date(2023, 1, 1), dt.date(2023, 12, 31))


def test_trend_labels(spark):
    rows = spark.createDataFrame(
        [("net", D(50), D(-100)), ("sales", D(10), D(0)), ("expenses", D(5), D(5)), ("payables", D("1.25"), D(1)),
         ("receivables", D("100.04"), D(100))],
        "measure string, current_value decimal(28,8), previous_value decimal(28,8)",
    )
    got = {r.measure: (r.label, r.direction, r.good) for r in periods.kpi_trends(rows).collect()}
    assert got["net"] == ("-150.0% vs prev", "up", True)
    assert got["sales"] == ("+10.00 vs prev", "up", True)
    assert got["expenses"] == ("No change", "none", None)
    assert got["payables"] == ("+25.0% vs prev", "up", False)
    assert got["receivables"] == ("+0.0% vs prev", "up", False)


def test_future_dated_sale_counts_in_trailing_month_only(spark):
    b = book(spark, [header("sale", 1, date="2024-01-20")], [line("sale", 1, 1, 1, 10, 0)])
    facts = periods.fact_rows(b.headers, b.lines, b.expenses)
    pnl = {r.which: r for r in periods.period_pnl(facts, period_bounds("2024-01-15", "month")).collect()}
    assert pnl["current"].sales == D(0)
    months = {r.month: r.sales for r in periods.trailing_months(facts, "2024-01-15").collect()}
    assert len(months) == 12 and months[dt.date(2024, 1, 1)] == D(10) and months[dt.date(2023, 2, 1)] == D(0)


def test_average_cost_valuation(spark):
    b = book(
        spark,
        [header("purchase", 1), header("purchase", 2), header("sale", 1)],
        [
            line("purchase", 1, 1, 10, 2, 18, item_id=5),
            line("purchase", 2, 2, 10, 4, 18, item_id=5),
            line("sale", 1, 1, 25, 9, 18, item_id=5),
        ],
    )
    r = one(inventory.stock_valuation(inventory.stock_movements(b.headers, b.lines)))
    assert (r.available, r.avg_cost, r.value) == (D(-5), 3.0, -15.0)


def test_alerts_sum_all_names_of_a_key(spark):
    b = book(
        spark,
        [header("purchase", 1), header("purchase", 2)],
        [line("purchase", 1, 1, 10, 1, 0, item_id=1, name="A"), line("purchase", 2, 2, 3, 1, 0, item_id=1, name="B")],
    )
    val = inventory.stock_valuation(inventory.stock_movements(b.headers, b.lines))
    assert one(val).available == D(13)
    assert inventory.stock_alerts(val).count() == 0


def test_name_keys_never_merge_with_id_keys(spark):
    b = book(
        spark,
        [header("purchase", 1)],
        [line("purchase", 1, 1, 1, 1, 0, item_id=1, name="Bolt"), line("purchase", 2, 1, 1, 1, 0, name="  BOLT\t")],
    )
    keys_ = sorted(r.item_key for r in inventory.stock_movements(b.headers, b.lines).collect())
    assert keys_ == ["id:1", "name:bolt"]


def test_deleted_invoice_keeps_cash_but_no_balance(spark):
    b = book(spark, [header("sale", 1)], [line("sale", 1, 1, 1, 100, 20)], [receipt(1, 1, 40)])
    subs = frame(spark, "doc_submissions", [{"seq": 1, "action": "delete", "side": "sale", "doc_id": 1,
                                             "item_id": [], "item_name": [], "quantity": [], "unit": [], "price": [],
                                             "vat_pct": [], "submitted_at": CREATED}])
    res = changes.delete_documents(subs, b.headers, b.lines, b.ledger)
    r = one(res.summary)
    assert (r.lines_removed, r.ledger_rows_kept, r.settled_kept) == (1, 1, D(40))
    after = b.replace(headers=res.after("bill_headers", b.headers), lines=res.after("bill_lines", b.lines))
    cash = one(periods.cash_flow(after.ledger, period_bounds("2024-01-31", "month")))
    assert cash.cash_in == D(40)
    frames = reports.BookFrames(after)
    assert one(settlement.outstanding_totals(frames.balances)).receivables == D(0)
    assert frames.vat_entries().count() == 0


def test_default_currency_rules(spark):
    def pick(rows):
        df = spark.createDataFrame(rows, "id bigint, code string, name string, symbol string, is_crypto boolean, created_at timestamp_ntz")
        return one(keys.default_currency(df)).code

    assert pick([(1, "GBP", "", None, False, None), (2, "AED", "", None, False, None), (3, "BTC", "", None, True, None)]) == "AED"
    assert pick([(1, "ETH", "", None, True, None), (2, "BTC", "", None, True, None)]) == "BTC"
    assert pick([]) == "USD"
    assert pick([(1, "USD", "", None, False, None), (2, "TRY", "", None, False, None)]) == "TRY"


def test_edit_keeps_payments_and_can_overpay(spark):
    b = book(spark, [header("sale", 1)], [line("sale", 1, 1, 1, 100, 0)], [receipt(1, 1, 90)])
    subs = frame(spark, "doc_submissions", [
        {"seq": 1, "action": "edit", "side": "sale", "doc_id": 1, "doc_date": "2024-01-12", "party_id": "",
         "item_id": [""], "item_name": ["New"], "quantity": ["1"], "unit": [""], "price": ["50"], "vat_pct": ["0"],
         "submitted_at": CREATED},
        {"seq": 2, "action": "edit", "side": "sale", "doc_id": 7, "doc_date": "2024-01-12", "party_id": "",
         "item_id": [], "item_name": [], "quantity": [], "unit": [], "price": [], "vat_pct": [], "submitted_at": CREATED},
    ])
    res = changes.edit_documents(subs, b.headers, b.lines, b.ledger, b.parties, b.items, "TRY")
    r = one(res.summary)
    assert (r.total, r.paid, r.outstanding) == (D(50), D(90), D(0))
    assert r.doc_number.startswith("INV-") and len(r.doc_number) == 12
    assert one(res.rejects).reject_reason == "unknown_document"
    new_lines = res.after("bill_lines", b.lines).collect()
    assert [(x.item_name, x.id) for x in new_lines] == [("New", 2)]


def test_catalogue_batch_semantics(spark):
    items = [
        {"id": 1, "item_number": "ITM-00000001", "name": "Bolt", "price": D(1), "created_at": CREATED},
        {"id": 2, "item_number": "ITM-00000002", "name": "Nut", "price": D(2), "created_at": CREATED},
    ]
    b = book(spark, items=items)
    ch = frame(spark, "item_changes", [
        {"seq": 1, "op": "update", "id": 1, "name": " Bolt M8 ", "price": "2.675", "vat_pct": "", "changed_at": CREATED},
        {"seq": 2, "op": "delete", "id": 2, "changed_at": CREATED},
        {"seq": 3, "op": "update", "id": 2, "name": "Nut", "price": "3", "changed_at": CREATED},
        {"seq": 4, "op": "insert", "name": "Washer", "price": "1e1", "changed_at": CREATED},
        {"seq": 4, "op": "insert", "name": "Washer", "price": "1e1", "changed_at": CREATED},
        {"seq": 5, "op": "insert", "name": "  ", "price": "1", "changed_at": CREATED},
        {"seq": 6, "op": "update", "id": 9, "name": "Ghost", "changed_at": CREATED},
        {"seq": 7, "op": "update", "id": 1, "name": "Bolt", "price": "1,5", "changed_at": CREATED},
    ])
    res = changes.apply_item_changes(b.items, ch)
    got = {r.id: r for r in res.summary.collect()}
    assert sorted(got) == [1, 3]
    assert (got[1].name, got[1].price, got[1].item_number) == ("Bolt M8", D("2.68"), "ITM-00000001")
    assert got[3].name == "Washer" and got[3].price == D(10) and got[3].item_number.startswith("ITM-")
    assert sorted(r.reject_reason for r in res.rejects.collect()) == ["bad_price", "blank_name"]


def test_ten_million_numbers_differ(spark):
    rows = spark.range(2_500_000).select(F.lit("INV").alias("prefix"), F.col("id").alias("seq"))
    numbers = rows.select(F.explode(F.array(*[keys.candidate_number(attempt, "key") for attempt in range(4)])).alias("number"))
    assert numbers.distinct().count() == 10_000_000


def test_numbers_of_far_apart_rows_differ(spark):
    reqs = spark.createDataFrame([("doc", s, "sale", "INV") for s in (-5, 0, 1 << 28, 1 << 40)], "kind string, seq bigint, side string, prefix string")
    got = keys.assign_numbers(reqs, spark.createDataFrame([], "number string")).collect()
    assert {r.seq for r in got} == {-5, 0, 1 << 28, 1 << 40} and len({r.number for r in got}) == 4


def test_numbers_retry_collisions_and_fail_after_ten(spark):
    reqs = spark.createDataFrame([("doc", 1, "sale", "INV"), ("doc", 2, "sale", "INV")], "kind string, seq bigint, side string, prefix string")
    base = reqs.select("kind", "seq", "side", "prefix")
    # The key of the draw follows the count of taken numbers: one here, ten below.
    first = [r.number for r in base.withColumn("number", keys.candidate_number(0, "|1", lowest=1)).collect()]
    got = keys.assign_numbers(reqs, spark.createDataFrame([(first[0],)], "number string"))
    numbers = {r.seq: r.number for r in got.collect()}
    assert numbers[1] != first[0] and numbers[2] == first[1]
    assert all(n.startswith("INV-") and len(n) == 12 and n[4:] == n[4:].upper() for n in numbers.values())
    every = [base.withColumn("number", keys.candidate_number(a, "|10", lowest=1)).filter(F.col("seq") == 1) for a in range(10)]
    taken = every[0]
    for e in every[1:]:
        taken = taken.unionByName(e)
    try:
        keys.assign_numbers(reqs, taken.select("number"))
    except keys.NumberCollisionError:
        pass
    else:
        raise AssertionError("expected a collision error")


def test_method_changes(spark):
    b = book(spark)
    ch = frame(spark, "method_changes", [
        {"seq": 1, "op": "update", "id": 1, "name": " Till ", "method_type": "cash", "details": " ", "changed_at": CREATED},
        {"seq": 2, "op": "insert", "name": "Card", "method_type": "", "changed_at": CREATED},
        {"seq": 3, "op": "insert", "name": "Wallet", "method_type": "crypto", "changed_at": CREATED},
        {"seq": 4, "op": "delete", "id": 2, "changed_at": CREATED},
    ])
    res = changes.apply_method_changes(b.methods, ch)
    got = {r.id: r for r in res.summary.collect()}
    assert sorted(got) == [1, 3]
    assert (got[1].name, got[1].details, got[3].name) == ("Till", None, "Wallet")
    assert [r.reject_reason for r in res.rejects.collect()] == ["blank_type"]


def test_currency_codes_stay_unique(spark):
    b = book(spark)
    ch = frame(spark, "currency_changes", [
        {"seq": 1, "op": "insert", "code": "usd", "name": "Dollar again", "changed_at": CREATED},
        {"seq": 2, "op": "insert", "code": " gbp ", "name": "Pound", "is_crypto": None, "changed_at": CREATED},
        {"seq": 3, "op": "insert", "code": "GBP", "name": "Pound twice", "changed_at": CREATED},
        {"seq": 4, "op": "update", "id": 1, "code": "try ", "name": "Lira", "changed_at": CREATED},
        {"seq": 5, "op": "update", "id": 2, "code": "USD", "name": "US Dollar", "is_crypto": False, "changed_at": CREATED},
    ])
    res = changes.apply_currency_changes(b.currencies, ch)
    codes = sorted(r.code for r in res.summary.collect())
    assert codes == ["GBP", "TRY", "USD"]
    assert sorted((r.seq, r.reject_reason) for r in res.rejects.collect()) == [(1, "duplicate_code"), (3, "duplicate_code")]


def test_currency_codes_that_were_given_up_can_be_taken(spark):
    b = book(spark)
    ch = frame(spark, "currency_changes", [
        {"seq": 1, "op": "delete", "id": 2, "changed_at": CREATED},
        {"seq": 2, "op": "insert", "code": "USD", "name": "US Dollar", "changed_at": CREATED},
        {"seq": 3, "op": "update", "id": 1, "code": "EUR", "name": "Euro", "changed_at": CREATED},
        {"seq": 4, "op": "insert", "code": "try", "name": "Lira", "changed_at": CREATED},
        {"seq": 5, "op": "update", "id": 1, "code": "TRY", "name": "Lira", "changed_at": CREATED},
        {"seq": 6, "op": "update", "id": 2, "code": "GBP", "name": "Pound", "changed_at": CREATED},
    ])
    res = changes.apply_currency_changes(b.currencies, ch)
    assert {r.id: r.code for r in res.summary.collect()} == {1: "EUR", 3: "USD", 4: "TRY"}
    assert [(r.seq, r.reject_reason) for r in res.rejects.collect()] == [(5, "duplicate_code")]


def test_currency_changes_equal_a_sequential_model(spark):
    dice = random.Random(7)
    stored = {i: f"C{i}" for i in range(1, 8)}
    rows = []
    for seq in range(400):
        op = dice.choices(["insert", "update", "delete"], [40, 58, 2])[0]
        rows.append({"seq": seq, "op": op, "id": None if op == "insert" else dice.randrange(1, 10), "code": f"c{dice.randrange(60)}",
                     "name": "Coin", "changed_at": CREATED})
    live, new, refused = dict(stored), [], []
    for r in rows:
        code, held = r["code"].upper(), {c for i, c in live.items() if i != r["id"]} | set(new)
        if r["op"] == "delete":
            live.pop(r["id"], None)
        elif r["op"] == "insert" or r["id"] in live:
            if code in held:
                refused.append(r["seq"])
            elif r["op"] == "insert":
                new.append(code)
            else:
                live[r["id"]] = code
    currencies = frame(spark, "currency_list", [{"id": i, "code": c, "name": "Coin", "is_crypto": False, "created_at": CREATED} for i, c in stored.items()])
    res = changes.apply_currency_changes(currencies, frame(spark, "currency_changes", rows + rows[:20]))
    assert {r.id: r.code for r in res.summary.collect()} == live | {8 + i: c for i, c in enumerate(new)}
    assert sorted(r.seq for r in res.rejects.collect()) == refused


def test_expense_changes_get_numbers(spark):
    exp = [{"id": 1, "expense_number": "EXP-00000001", "expense_date": "2024-01-02", "title": "Rent", "method_id": 1,
            "amount": D(100), "created_at": CREATED}]
    b = book(spark, expenses=exp)
    ch = frame(spark, "expense_changes", [
        {"seq": 1, "op": "insert", "expense_date": "2024-02-01", "title": "Fuel", "method_id": "2", "amount": "abc",
         "changed_at": CREATED},
        {"seq": 2, "op": "insert", "expense_date": "2024-02-01", "title": "Fuel", "method_id": "4", "changed_at": CREATED},
        {"seq": 3, "op": "update", "id": 1, "expense_date": "2024-01-03", "title": "Rent", "method_id": "1", "amount": "120",
         "changed_at": CREATED},
    ])
    res = changes.apply_expense_changes(b.expenses, ch, b.methods)
    got = {r.id: r for r in res.summary.collect()}
    assert (got[1].amount, got[1].expense_date, got[1].expense_number) == (D(120), "2024-01-03", "EXP-00000001")
    assert got[2].amount == D(0) and got[2].expense_number.startswith("EXP-") and len(got[2].expense_number) == 12
    assert [r.reject_reason for r in res.rejects.collect()] == ["unknown_method"]


def test_small_months_count_customers_exactly(spark):
    headers = [header("sale", i, date=f"2024-0{1 + i % 2}-10", party_id=i // 4) for i in range(400)]
    got = {r.month.month: r.customers for r in audit.approx_active_customers_monthly(book(spark, headers=headers).headers).collect()}
    assert got == {1: 100, 2: 100}
