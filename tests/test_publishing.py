"""Change jobs publish a new version that holds exactly what they report."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from billframe.plans import jobs
from billframe.operators import changes
from billframe.sources.book import Book, load_book
from billframe.sources.versions import BookStore
from tests.books import CREATED, D, book, entry, frame


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="billframe-store-test-")


def published(spark, root, sf_small, *changed):
    """The newest tables; all but the changed ones must be as stored, and the first version intact."""
    store = BookStore(spark, root)
    stored, new = load_book(spark, sf_small).tables(), store.read()
    for name in set(new) - set(changed):
        assert same_rows(new[name], stored[name]), name
    first = store.read(store.log().first().version)
    for name in changed:
        assert same_rows(first[name], stored[name]), name
    counts = {r.table: r.row_count for r in store.manifest(store.newest()).collect()}
    assert counts == {name: df.count() for name, df in new.items()}
    return store, stored, new


def test_new_documents_are_appended(spark, sf_small, root):
    got = jobs.ingest_documents_job(spark, sf_small, root)
    store, stored, new = published(spark, root, sf_small, "bill_headers", "bill_lines")
    added = new["bill_headers"].exceptAll(stored["bill_headers"])
    assert same_rows(added.select("side", "id", "doc_number"), got.select("side", "id", "doc_number"))
    lines = new["bill_lines"].exceptAll(stored["bill_lines"])
    assert lines.count() == got.agg(F.sum("line_count")).first()[0]
    assert new["bill_lines"].groupBy("side", "id").count().filter("count > 1").isEmpty()
    assert {r.reject_reason for r in store.rejects("ingest_documents").collect()} == {"bad_date"}


def test_edited_documents_are_replaced(spark, sf_small, root):
    got = jobs.edit_documents_job(spark, sf_small, root)
    store, stored, new = published(spark, root, sf_small, "bill_headers", "bill_lines")
    assert new["bill_headers"].count() == stored["bill_headers"].count()
    assert new["bill_headers"].groupBy("side", "doc_number").count().filter("count > 1").isEmpty()
    held = got.select("side", "id", "doc_number").join(new["bill_headers"], ["side", "id", "doc_number"])
    assert held.count() == got.count() > 0
    lines = new["bill_lines"].join(got.select("side", F.col("id").alias("doc_id")), ["side", "doc_id"])
    assert lines.count() == got.agg(F.sum("line_count")).first()[0]
    assert {r.reject_reason for r in store.rejects("edit_documents").collect()} <= {"unknown_document", "bad_date"}


def test_deleted_documents_are_gone(spark, sf_small, root):
    got = jobs.delete_documents_job(spark, sf_small, root)
    store, stored, new = published(spark, root, sf_small, "bill_headers", "bill_lines")
    assert new["bill_headers"].join(got, ["side", "id"], "left_semi").isEmpty()
    assert new["bill_headers"].count() == stored["bill_headers"].count() - got.count()
    assert new["bill_lines"].count() == stored["bill_lines"].count() - got.agg(F.sum("lines_removed")).first()[0]
    assert {r.reject_reason for r in store.rejects("delete_documents").collect()} <= {"unknown_document"}


def test_payments_reach_the_ledger_exactly_and_a_second_run_sees_them(spark, sf_small, root):
    got = jobs.post_payment_requests_job(spark, sf_small, store_root=root)
    posted = got.filter("status = 'posted'")
    store, stored, new = published(spark, root, sf_small, "cash_ledger")
    added = new["cash_ledger"].exceptAll(stored["cash_ledger"])
    assert same_rows(added.select("reference_id", "amount"), posted.select("doc_id", "applied"))
    assert store.rejects("post_payment_requests").count() == got.count() - posted.count() > 0
    again = jobs.post_payment_requests_job(spark, sf_small, store_root=root)
    rest = got.filter("status = 'posted'").groupBy("side", "doc_id").agg(F.sum("applied").alias("first"))
    paid_off = got.filter("reject_reason = 'nothing_outstanding'").select("side", "doc_id").distinct()
    assert again.filter("status = 'posted'").join(paid_off.join(rest, ["side", "doc_id"]), ["side", "doc_id"]).isEmpty()


def test_expense_postings_are_updated_in_place(spark, sf_small, root):
    got = jobs.post_expenses_job(spark, sf_small, root)
    _, stored, new = published(spark, root, sf_small, "cash_ledger")
    ledger, before = new["cash_ledger"], stored["cash_ledger"]
    assert ledger.count() == before.count() + got.filter("action = 'inserted'").count()
    written = ledger.join(got.select(F.col("ledger_id").alias("id")), "id", "left_semi")
    assert same_rows(written.select("id", "reference_id", "amount", "notes"), got.select("ledger_id", "expense_id", "amount", "notes"))
    others = ledger.join(got.select(F.col("ledger_id").alias("id")), "id", "left_anti")
    assert others.exceptAll(before).isEmpty()
    times = before.select("id", F.col("created_at").alias("was")).join(ledger, "id")
    assert times.filter("was <> created_at").isEmpty()


@pytest.mark.parametrize(
    "job, table, batch",
    [
        (jobs.apply_item_changes_job, "item_master", "apply_item_changes"),
        (jobs.apply_party_changes_job, "party_master", "apply_party_changes"),
        (jobs.apply_method_changes_job, "pay_methods", "apply_method_changes"),
        (jobs.apply_currency_changes_job, "currency_list", "apply_currency_changes"),
    ],
)
def test_master_tables_are_published(spark, sf_small, root, job, table, batch):
    got = job(spark, sf_small, root)
    store, _, new = published(spark, root, sf_small, table)
    assert same_rows(new[table], got)
    assert store.rejects(batch).filter("reject_reason IS NULL").isEmpty()


def test_nightly_update_publishes_all_batches_as_one_version(spark, sf_small, root):
    got = {r.table: r for r in jobs.nightly_book_update_job(spark, sf_small, store_root=root).collect()}
    store, stored, new = published(spark, root, sf_small, *Book.TABLES)
    assert store.log().count() == 2
    assert {t: (r.rows_before, r.rows_after) for t, r in got.items()} == {t: (stored[t].count(), new[t].count()) for t in stored}
    step = {b: spark.read.parquet(f"{root}/{store.newest()}/_results/{b}").count() for b in ("ingest_documents", "delete_documents")}
    headers = got["bill_headers"]
    assert headers.rows_after == headers.rows_before + step["ingest_documents"] - step["delete_documents"]
    assert got["cash_ledger"].control_total == new["cash_ledger"].agg(F.sum("amount")).first()[0]
    assert got["item_master"].control_total is None
    assert not store.rejects("post_payment_requests").isEmpty()


def test_removed_expenses_and_ledger_rows_are_gone(spark, sf_small, root):
    book = load_book(spark, sf_small)
    expenses = book.expenses.filter("id % 5 = 0").select("id")
    got = jobs.publish_changes(spark, sf_small, root, "expenses", lambda b: changes.delete_expenses(b.expenses, b.ledger, expenses))
    entries = book.ledger.filter("transaction_type = 'invoice_receipt' AND id % 7 = 0").select("id")
    jobs.publish_changes(spark, sf_small, root, "entries", lambda b: changes.delete_transactions(b.ledger, b.headers, b.lines, entries))
    _, stored, new = published(spark, root, sf_small, "expense_book", "cash_ledger")
    assert new["expense_book"].count() == stored["expense_book"].count() - expenses.count()
    removed = got.agg(F.sum("postings_removed")).first()[0] + entries.count()
    assert new["cash_ledger"].count() == stored["cash_ledger"].count() - removed


def test_expense_changes_reach_their_postings(spark, root):
    b = book(
        spark,
        expenses=[{"id": i, "expense_number": f"EXP-0000000{i}", "expense_date": "2024-01-02", "title": "Rent", "method_id": 1,
                   "amount": D(10 * i), "created_at": CREATED} for i in (1, 2, 3)],
        ledger=[entry(i, "expense_payment", "expense", ref, 5, currency="USD") for i, ref in ((1, 1), (2, 1), (3, 2), (4, 3))],
    )
    batch = frame(spark, "expense_changes", [
        {"seq": 1, "op": "update", "id": 1, "expense_date": "2024-02-01", "title": "Rent", "method_id": "2", "amount": "7.5", "changed_at": CREATED},
        {"seq": 2, "op": "delete", "id": 2, "changed_at": CREATED},
        {"seq": 3, "op": "insert", "expense_date": "2024-02-01", "title": "Fuel", "method_id": "1", "amount": "9", "changed_at": CREATED},
        {"seq": 4, "op": "update", "id": 3, "expense_date": "soon", "title": "Rent", "method_id": "1", "changed_at": CREATED},
    ])
    result = changes.post_expense_changes(b.expenses, batch, b.methods, b.ledger, "TRY")
    got = {r.id: (r.amount, r.postings, r.posted) for r in result.summary.collect()}
    assert got == {1: (D("7.5"), 2, D(15)), 3: (D(30), 1, D(5)), 4: (D(9), 1, D(9))}
    ledger = {r.id: (r.reference_id, r.amount, r.currency_code, r.method_id) for r in result.after("cash_ledger", b.ledger).collect()}
    assert ledger == {1: (1, D("7.5"), "USD", 2), 2: (1, D("7.5"), "USD", 2), 4: (3, D(5), "USD", 1), 5: (4, D(9), "TRY", 1)}


def test_a_new_expense_has_one_posting_though_an_update_names_its_id(spark):
    b = book(spark, expenses=[{"id": 1, "expense_number": "EXP-00000001", "expense_date": "2024-01-02", "title": "Rent", "method_id": 1, "amount": D(10), "created_at": CREATED}])
    form = {"expense_date": "2024-02-01", "title": "Fuel", "method_id": "1", "amount": "7", "changed_at": CREATED}
    batch = frame(spark, "expense_changes", [
        {"seq": 1, "op": "update", "id": 2} | form, {"seq": 2, "op": "update", "id": 2} | form, {"seq": 3, "op": "insert"} | form, {"seq": 4, "op": "update", "id": 2} | form,
    ])
    result = changes.post_expense_changes(b.expenses, batch, b.methods, b.ledger, "TRY")
    assert {r.id: (r.postings, r.posted) for r in result.summary.collect()} == {1: (0, D(0)), 2: (1, D(7))}
    assert [(r.reference_id, r.amount) for r in result.after("cash_ledger", b.ledger).collect()] == [(2, D(7))]
