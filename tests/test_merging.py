"""Taking another book in: references follow, broken ones stay broken. All records here are made up for the tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from billframe.functions.money import MONEY
from billframe.operators import merging, settlement
from billframe.plans import jobs
from billframe.sources.book import Book, load_book
from billframe.sources.versions import BookStore
from tests.books import CREATED, D, book, entry, header, line, receipt

LARGEST = (1 << 63) - 1


def party(side, id, number):
    return {"side": side, "id": id, "party_number": number, "party_name": f"party {number}", "created_at": CREATED}


def expense(id, number, method):
    return {"id": id, "expense_number": number, "expense_date": "2024-02-01", "title": "Rent", "method_id": method, "amount": D(5), "created_at": CREATED}


def item(id, number):
    return {"id": id, "item_number": number, "name": f"item {number}", "created_at": CREATED}


def currency(id, code):
    return {"id": id, "code": code, "name": code, "is_crypto": False, "created_at": CREATED}


def our_book(spark):
    # References to 3, 4, 8 and the largest id name no record, and must not meet an incoming one.
    return book(
        spark,
        headers=[header("sale", 1, number="A", party_id=1), header("sale", 2, number="B", party_id=3), header("purchase", 1, number="C", party_id=LARGEST)],
        lines=[line("sale", 1, 1, 1, 10, 0, item_id=4), line("purchase", 1, 1, 2, 10, 0, item_id=1)],
        ledger=[receipt(1, 1, 3), receipt(2, 3, 7), receipt(3, 8, 7), receipt(4, LARGEST, 7), entry(5, "expense_payment", "expense", 2, 5, method=4)],
        expenses=[expense(1, "E1", 3)], items=[item(1, "I1")], parties=[party("sale", 1, "P1")],
    )


def their_book(spark):
    return book(
        spark,
        headers=[header("sale", 1, number="B", party_id=1), header("sale", 2, number="D", party_id=2), header("purchase", 1, number="A", party_id=1), header("purchase", 4, number="C")],
        lines=[line("sale", 1, 1, 1, 100, 10, item_id=1), line("sale", 2, 1, 1, 50, 0, item_id=7), line("purchase", 1, 4, 1, 30, 0)],
        ledger=[
            receipt(1, 1, 60), receipt(2, 9, 60), receipt(3, LARGEST, 1), receipt(4, -LARGEST, 1), entry(5, "purchase_payment", "purchase", 4, 40, method=2),
            entry(6, "expense_payment", "expense", 1, 5, method=9), entry(7, "other", "other", 1, 5, method=None), entry(8, "refund", None, None, 5),
        ],
        expenses=[expense(1, "E1", 1), expense(2, "E2", None)], items=[item(1, "I1"), item(2, "I2")],
        parties=[party("sale", 1, "P1"), party("purchase", 1, "P1")], currencies=[currency(1, " usd"), currency(2, "CHF"), currency(3, "chf "), currency(4, "TRY")],
    )


def named(b: Book) -> list[tuple]:
    """For each row that refers to something: its table, the column, and the name of the record referred to, if there is one."""
    names = {
        "party_master": {(r.side, r.id): r.party_name for r in b.parties.collect()}, "item_master": {r.id: r.name for r in b.items.collect()},
        "bill_headers": {(r.side, r.id): r.created_at for r in b.headers.collect()}, "pay_methods": {r.id: r.name for r in b.methods.collect()},
        "expense_book": {r.id: r.title for r in b.expenses.collect()},
    }
    out = [("headers", r.doc_date, names["party_master"].get((r.side, r.party_id))) for r in b.headers.collect()]
    out += [("lines", r.price, names["item_master"].get(r.item_id), names["bill_headers"].get((r.side, r.doc_id))) for r in b.lines.collect()]
    out += [("expenses", r.title, names["pay_methods"].get(r.method_id)) for r in b.expenses.collect()]
    sides = {"invoice": "sale", "purchase": "purchase"}
    for r in b.ledger.collect():
        found = names["expense_book"].get(r.reference_id) if r.reference_type == "expense" else names["bill_headers"].get((sides.get(r.reference_type), r.reference_id))
        out.append(("ledger", r.transaction_type, float(r.amount), names["pay_methods"].get(r.method_id), found))
    return sorted(out, key=repr)


def test_references_follow_and_broken_ones_stay_broken(spark):
    ours, theirs = our_book(spark), their_book(spark)
    result = merging.merge_books(ours, theirs)
    merged = Book.from_tables({name: result.after(name, df) for name, df in ours.tables().items()})
    assert named(merged) == sorted(named(ours) + named(theirs), key=repr)
    for name, df in ours.tables().items():
        assert df.exceptAll(merged.table(name)).isEmpty()
        if name != "currency_list":
            assert merged.table(name).count() == df.count() + theirs.table(name).count()
    became = {(r.table, r.side, r.source_id): r.id for r in result.summary.collect()}
    assert len(became) == sum(df.count() for df in theirs.tables().values())

    assert sorted(r.code for r in merged.currencies.collect()) == ["CHF", "TRY", "USD"]
    assert (became["currency_list", None, 1], became["currency_list", None, 4]) == (2, 1)
    assert became["currency_list", None, 2] == became["currency_list", None, 3]

    kept = {(r.table, r.side, r.source_id): r.number_kept for r in result.summary.collect()}
    assert {k[1:]: v for k, v in kept.items() if k[0] == "bill_headers"} == {("sale", 1): False, ("sale", 2): True, ("purchase", 1): True, ("purchase", 4): False}
    assert not kept["party_master", "sale", 1] and kept["party_master", "purchase", 1] and kept["cash_ledger", None, 1] is None
    numbers = {(r.side, r.id): r.doc_number for r in merged.headers.collect()}
    assert len({(side, n) for (side, _), n in numbers.items()}) == len(numbers)
    assert numbers["sale", became["bill_headers", "sale", 1]].startswith("INV-") and numbers["sale", became["bill_headers", "sale", 2]] == "D"


def test_balances_come_along(spark, sf_small):
    root = tempfile.mkdtemp(prefix="billframe-store-test-")
    theirs = their_book(spark)
    got = {(r.side, r.source_id): r for r in jobs.merge_books(spark, sf_small, theirs, root).collect()}
    want = settlement.doc_balances(theirs.headers, theirs.lines, theirs.ledger).collect()
    assert {k: (r.line_count, r.total, r.paid, r.outstanding) for k, r in got.items()} == {(r.side, r.id): (r.line_count, r.total, r.paid, r.outstanding) for r in want}
    assert {k: r.party_known for k, r in got.items()} == {("sale", 1): True, ("sale", 2): False, ("purchase", 1): True, ("purchase", 4): False}
    store = BookStore(spark, root)
    before, after = load_book(spark, sf_small), store.read()
    assert after["cash_ledger"].count() == before.ledger.count() + 8
    older = before.ledger.withColumn("amount", F.col("amount").cast(MONEY))
    assert older.exceptAll(after["cash_ledger"]).isEmpty()
    assert store.result("merge_books").filter("table = 'cash_ledger'").count() == 8


def test_empty_books_merge(spark):
    empty, theirs = book(spark, methods=[], currencies=[]), their_book(spark)
    assert merging.merge_books(theirs, empty).summary.isEmpty()
    result = merging.merge_books(empty, theirs)
    assert result.added["bill_headers"].count() == 4 and result.summary.filter("number_kept = false").isEmpty()
