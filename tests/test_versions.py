"""Snapshots read back exactly and restores publish an earlier version."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from billframe.operators import changes
from billframe.sources.book import load_book, read_input
from billframe.sources.versions import BookStore


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_round_trip(spark, odd_dir):
    book = load_book(spark, odd_dir)
    store = BookStore(spark, tempfile.mkdtemp(prefix="billframe-store-test-"))
    manifest = {r.table: r for r in store.snapshot(book.tables()).collect()}
    version = store.newest()
    assert {r.version for r in manifest.values()} == {version}
    back = store.read(version)
    for name, df in book.tables().items():
        assert manifest[name].row_count == df.count()
        assert same_rows(back[name], df), name


def test_restore_publishes_chosen_version_and_keeps_the_rest(spark, sf_small):
    book = load_book(spark, sf_small)
    store = BookStore(spark, tempfile.mkdtemp(prefix="billframe-store-test-"))
    first = store.snapshot(book.tables()).first().version
    items = changes.apply_item_changes(book.items, read_input(spark, sf_small, "item_changes")).tables["item_master"]
    changed = book.replace(items=items)
    second = store.snapshot(changed.tables()).first().version
    report = {r.table: r for r in store.restore(first, store.read(second)).collect()}
    assert report["item_master"].current_rows == items.count()
    assert report["item_master"].restored_rows == book.items.count()
    newest = store.read()
    assert same_rows(newest["item_master"], book.items)
    assert same_rows(store.read(second)["item_master"], items)
    log = store.log().collect()
    assert len(log) == 4 and log[-1].restored_from == first
    safety = log[2].version
    assert same_rows(store.read(safety)["item_master"], items)
