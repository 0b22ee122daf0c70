"""Reading stored tables: declared schemas and older layouts."""

from __future__ import annotations

import os
import tempfile

import pytest

from billframe.sources.book import load_book, load_report, read_table, typed_table


@pytest.mark.parametrize("older_first", [True, False])
def test_older_and_newer_files_lie_side_by_side(spark, sf_small, older_first):
    path = os.path.join(tempfile.mkdtemp(prefix="billframe-layout-test-"), "party_master.parquet")
    stored = read_table(spark, sf_small, "party_master").coalesce(1)
    older = stored.drop("party_type", "website")
    for part in (older, stored) if older_first else (stored, older):
        part.write.mode("append").parquet(path)
    got = read_table(spark, os.path.dirname(path), "party_master")
    want = stored.unionByName(older.selectExpr("*", "'Company' AS party_type", "CAST(NULL AS STRING) AS website"))
    assert got.columns == stored.columns
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_bad_dates_are_null_in_the_typed_book_and_still_count(spark, odd_dir):
    book = load_book(spark, odd_dir)
    report = {r.table: r for r in load_report(book).collect()}
    typed = typed_table(book.headers, "bill_headers")
    assert dict(typed.dtypes)["doc_date"] == "date"
    assert report["bill_headers"].row_count == book.headers.count() == typed.count()
    assert report["item_master"].bad_dates == 0
    assert report["bill_headers"].bad_dates == typed.filter("doc_date IS NULL").count() > 0
