"""Change jobs against reference SQL, with generated numbers checked by their rules."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from billframe.operators import changes, keys
from billframe.plans import jobs
from billframe.sources.book import load_book
from tests.compare import assert_same, duck_views

NUMBER = re.compile(r"^(ITM|CUS|VEN|INV|PUR)-[0-9A-F]{8}$")


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_views(folder)


def test_ingest_matches_sql_and_number_rules(spark, folder, duck):
    got = jobs.ingest_documents_job(spark, folder)
    assert_same(got.drop("doc_number"), duck, changes.INGEST_DOCUMENTS_WITHOUT_NUMBER_SQL, ["seq"])
    kept = dict(duck.execute(changes.INGEST_KEPT_NUMBERS_SQL).fetchall())
    stored = {(r.side, r.doc_number) for r in load_book(spark, folder).headers.collect()}
    seen = set()
    for r in got.collect():
        if r.seq in kept:
            assert r.doc_number == kept[r.seq]
        else:
            assert NUMBER.match(r.doc_number) and (r.side, r.doc_number) not in stored
            assert r.doc_number[:3] == ("INV" if r.side == "sale" else "PUR")
        assert (r.side, r.doc_number) not in seen
        seen.add((r.side, r.doc_number))


def test_item_changes_match_sql(spark, folder, duck):
    got = jobs.apply_item_changes_job(spark, folder)
    high = load_book(spark, folder).items.agg(F.max("id")).first()[0]
    masked = got.withColumn("item_number", F.when(F.col("id") <= high, F.col("item_number")))
    assert_same(masked, duck, changes.APPLY_ITEM_CHANGES_WITHOUT_NEW_NUMBERS_SQL, ["id"])
    new = got.filter(F.col("id") > high).collect()
    numbers = [r.item_number for r in got.collect()]
    assert len(numbers) == len(set(numbers))
    assert all(NUMBER.match(r.item_number) and r.item_number.startswith("ITM-") for r in new)


def test_party_changes_match_sql(spark, folder, duck):
    got = jobs.apply_party_changes_job(spark, folder)
    highs = {r.side: r.high for r in load_book(spark, folder).parties.groupBy("side").agg(F.max("id").alias("high")).collect()}
    limit = F.when(F.col("side") == "sale", F.lit(highs.get("sale", 0))).otherwise(F.lit(highs.get("purchase", 0)))
    masked = got.withColumn("party_number", F.when(F.col("id") <= limit, F.col("party_number")))
    assert_same(masked, duck, changes.APPLY_PARTY_CHANGES_WITHOUT_NEW_NUMBERS_SQL, ["side", "id"])
    pairs = [(r.side, r.party_number) for r in got.collect()]
    assert len(pairs) == len(set(pairs))


def test_resolved_numbers_follow_the_rule(spark, folder, duck):
    got = {r.seq: r for r in jobs.resolve_doc_numbers_job(spark, folder).collect()}
    want = {r[0]: r for r in duck.execute(keys.RESOLVED_KEPT_SQL).fetchall()}
    assert set(got) == set(want)
    stored = {(r.side, r.doc_number) for r in load_book(spark, folder).headers.collect()}
    for seq, (s, side, requested, kept) in want.items():
        r = got[seq]
        assert (r.side, r.requested, r.kept) == (side, requested, kept)
        if kept:
            assert r.doc_number == requested
        else:
            assert NUMBER.match(r.doc_number) and (side, r.doc_number) not in stored


def test_assigned_numbers_are_fresh_and_unique(spark, folder):
    got = jobs.assign_numbers_job(spark, folder).collect()
    book = load_book(spark, folder)
    stored = {r.number for r in keys.stored_numbers(book.items, book.parties, book.headers).collect()}
    numbers = [r.number for r in got]
    assert len(numbers) == len(set(numbers)) and not (set(numbers) & stored)
    prefix = {("item", None): "ITM", ("party", "sale"): "CUS", ("party", "purchase"): "VEN",
              ("doc", "sale"): "INV", ("doc", "purchase"): "PUR"}
    for r in got:
        assert NUMBER.match(r.number) and r.number[:3] == prefix[(r.kind, r.side)]
