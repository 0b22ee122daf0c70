"""Changes rewrite only the id ranges that they touch, and the kept sums follow them."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from billframe.operators import changes, settlement, upkeep
from billframe.plans import jobs
from billframe.sources.book import load_book
from billframe.sources.parts import MOST_GAPS, Part, coarser, merged, ranges_to_rewrite
from billframe.sources.versions import BookStore
from tests.books import CREATED, frame


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_ranges():
    assert merged([(5, 9), (0, 2), (2, 4), (6, 7)]) == ((0, 4), (5, 9))
    assert coarser(((0, 1), (2, 3), (10, 11), (13, 14)), 2) == ((0, 3), (10, 14))
    part = Part("p", 10, 29)
    assert part.without([(0, 10), (20, 30)]) == Part("p", 10, 29, ((20, 30),))
    assert part.without([(20, 30)]).without([(0, 20)]) is None
    many = ranges_to_rewrite([], list(range(0, 1000, 2)), 10)
    assert len(many) <= MOST_GAPS and all(any(a <= 10 * n < b for a, b in many) for n in range(0, 1000, 2))


def deletion(spark, doc_id):
    form = {"action": "delete", "side": "sale", "doc_id": doc_id, "submitted_at": CREATED}
    return frame(spark, "doc_submissions", [form | {"seq": 1} | {c: [] for c in ("item_id", "item_name", "quantity", "unit", "price", "vat_pct")}])


def test_deleting_a_document_writes_only_its_range(spark, sf_small):
    store = BookStore(spark, tempfile.mkdtemp(prefix="billframe-store-test-"), ids_per_range=10)
    store.adopt(sf_small, keep_sums=True)
    book = load_book(spark, sf_small)
    headers, lines = book.headers, book.lines
    some = [r.id for r in headers.filter("side = 'sale'").select("id").orderBy("id").limit(60).collect()]
    for doc_id in (some[3], some[40], some[5]):
        draft = store.draft()
        forms = deletion(spark, doc_id)
        draft.apply("delete", changes.delete_documents(forms, *(draft.book().table(t) for t in ("bill_headers", "bill_lines", "cash_ledger"))))
        draft.publish()
        written = spark.read.parquet(f"{draft.folder}/delete/bill_lines-kept")
        low, high = written.agg(F.min("doc_id"), F.max("doc_id")).first()
        assert doc_id // 10 * 10 <= low <= high < doc_id // 10 * 10 + 10
        gone = (F.col("side") == "sale") & (F.col("id") == doc_id)
        headers, lines = headers.filter(~gone), lines.filter(~((F.col("side") == "sale") & (F.col("doc_id") == doc_id)))
    new = store.read()
    assert same_rows(new["bill_headers"], headers) and same_rows(new["bill_lines"], lines)
    assert same_rows(store.read(store.log().first().version)["bill_lines"], book.lines)
    counts = {r.table: r.row_count for r in store.manifest(store.newest()).collect()}
    assert counts == {name: df.count() for name, df in new.items()}
    assert same_rows(upkeep.doc_sums(headers, lines, book.ledger), new["doc_sums"])


@pytest.mark.parametrize("ids_per_range", [20, 1 << 18])
def test_kept_balances_follow_every_batch(spark, sf_small, monkeypatch, ids_per_range):
    root = tempfile.mkdtemp(prefix="billframe-store-test-")
    monkeypatch.setattr(jobs, "BookStore", lambda session, folder: BookStore(session, folder, ids_per_range))
    book = load_book(spark, sf_small)
    got = jobs.maintain_balances(spark, sf_small, book.ledger.filter("id % 97 = 0").select("id"), store_root=root)
    store = BookStore(spark, root)
    new = store.read()
    after = settlement.doc_balances(new["bill_headers"], new["bill_lines"], new["cash_ledger"]).select("side", "id", "total", "paid", "outstanding")
    assert same_rows(upkeep.stored_balances(new["doc_sums"]), after)
    assert same_rows(upkeep.doc_sums(new["bill_headers"], new["bill_lines"], new["cash_ledger"]), new["doc_sums"])
    before = settlement.doc_balances(book.headers, book.lines, book.ledger).select("side", "id", F.col("total").alias("t"), F.col("paid").alias("p"))
    both = before.join(after, ["side", "id"], "full_outer").filter("NOT (t <=> total AND p <=> paid)")
    want = both.select(
        "side", "id", F.expr("CASE WHEN t IS NULL THEN 'added' WHEN total IS NULL THEN 'removed' ELSE 'changed' END"),
        "t", "p", "total", "paid", "outstanding",
    )
    assert same_rows(got, want) and {r[0] for r in got.select("change").distinct().collect()} == {"added", "removed", "changed"}
