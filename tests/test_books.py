"""Comparing versions, merging duplicates, restated VAT and bank statements on small books made up here."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from billframe.operators import changes, duplicates, restated, settlement, statement, vat
from billframe.operators.differences import differing_records, record_differences
from billframe.operators.groups import connected_groups
from billframe.plans import jobs
from billframe.sources.book import Book, load_book, read_input
from billframe.sources.parts import lacking
from billframe.sources.versions import BookStore, _without
from tests.books import CREATED, D, book, frame, header, line, receipt

SWAPPED = {"added": "removed", "removed": "added", "changed": "changed"}


def test_lacking():
    assert lacking(((0, 10),), ((2, 4), (6, 12))) == ((0, 2), (4, 6))
    assert lacking(((0, 10),), ()) == ((0, 10),) and lacking(((3, 5),), ((0, 10),)) == ()


def test_versions_differ_where_records_do(spark, sf_small):
    store = BookStore(spark, tempfile.mkdtemp(prefix="billframe-store-test-"), ids_per_range=30)
    first = store.adopt(sf_small)
    forms, items = read_input(spark, sf_small, "doc_submissions"), read_input(spark, sf_small, "item_changes")
    versions = [first]
    for _ in range(2):
        draft = store.draft()
        jobs.apply_batches(draft, {
            "items": lambda b: changes.apply_item_changes(b.items, items),
            "edit": lambda b: jobs._edit(b, forms),
            "delete": lambda b: jobs._delete(b, forms),
        })
        versions.append(draft.publish())
    last = versions[-1]
    old, new = store.read(first), store.read(last)
    got = {tuple(r[:4]): r.changed_columns for r in store.differences(first, last).collect()}
    want = {}
    for name in Book.TABLES:
        want |= {tuple(r[:4]): r.changed_columns for r in record_differences(name, old[name], new[name]).collect()}
    assert got == want and {k[3] for k in got} == set(SWAPPED)
    assert "price" in {c for k, columns in got.items() if k[0] == "item_master" for c in columns}
    back = {tuple(r[:4]): r.changed_columns for r in store.differences(last, first).collect()}
    assert back == {(*k[:3], SWAPPED[k[3]]): columns for k, columns in got.items()}
    assert store.differences(last, last).isEmpty()


def test_groups_follow_long_chains(spark):
    links = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(0, 60)] + [("b", "a"), ("a", "a"), ("c", "c")], "a string, b string")
    got = {r.node: r["first"] for r in connected_groups(links).collect()}
    assert got == {f"{i:03}": "000" for i in range(61)} | {"a": "a", "b": "a"}


def test_duplicate_parties_are_merged_along_chains(spark):
    def party(side, id, name, tax=None, site=None):
        return {"side": side, "id": id, "party_number": f"N{side}{id}", "party_name": name, "tax_number": tax, "website": site, "created_at": CREATED}

    b = book(
        spark,
        headers=[header("sale", i, party_id=p) for i, p in enumerate([3, 3, 2, 4, None, 9], 1)] + [header("purchase", 1, party_id=3)],
        parties=[
            party("sale", 1, "ACME  Ltd"), party("sale", 2, " acme\tltd ", "T1"), party("sale", 3, "Other", " t1", "x.example"), party("sale", 4, "Fourth", None, "X.example "),
            party("sale", 5, "Alone", " ", ""), party("sale", 6, "Also", "", " "), party("purchase", 3, "acme ltd"),
        ],
    )
    result = duplicates.merge_duplicate_parties(b.parties, b.headers)
    assert sorted(map(tuple, result.summary.collect())) == [("sale", 1, 1, 0), ("sale", 2, 1, 1), ("sale", 3, 1, 2), ("sale", 4, 1, 1)]
    parties, headers = result.after("party_master", b.parties), result.after("bill_headers", b.headers)
    assert sorted((r.side, r.id) for r in parties.collect()) == [("purchase", 3), ("sale", 1), ("sale", 5), ("sale", 6)]
    assert sorted((r.side, r.id, r.party_id) for r in headers.collect() if r.party_id) == [("purchase", 1, 3), *[("sale", i, 1) for i in (1, 2, 3, 4)], ("sale", 6, 9)]
    assert duplicates.duplicate_parties(parties).isEmpty()


def test_restated_vat_adds_up_to_the_change_in_totals(spark, sf_small):
    b = load_book(spark, sf_small)
    day = dt.datetime(2024, 6, 1)
    entries = restated.restated_entries(b.headers, b.lines, b.ledger, day)
    changed = {r.side: r.d for r in restated.restated_vat(entries).groupBy("side").agg(F.sum("difference").alias("d")).collect()}

    def totals(headers, ledger):
        return vat.vat_totals(vat.vat_entries(settlement.doc_balances(headers, b.lines, ledger))).first()

    then, now = totals(b.headers.filter(F.col("created_at") < day), b.ledger.filter(F.col("created_at") < day)), totals(b.headers, b.ledger)
    assert abs(changed["sale"] - (now.vat_received - then.vat_received)) < 1e-3
    assert abs(changed["purchase"] - (now.vat_paid - then.vat_paid)) < 1e-3
    quarters = restated.restated_quarters(entries).agg(F.sum("current_net"), F.sum("reported_net")).first()
    assert abs(quarters[0] - (now.vat_received - now.vat_paid)) < 1e-3 and abs(quarters[1] - (then.vat_received - then.vat_paid)) < 1e-3


def test_statement_lines_find_their_documents(spark):
    numbers = {1: "INV-001", 2: "inv-001-b", 3: " 2024/17 ", 4: "A\\E.b", 5: "--", 6: "Äx 9", 7: "INV-001"}
    b = book(
        spark, [header("sale", i, number=n) for i, n in numbers.items() if i < 7] + [header("purchase", 7, number="DUP 1"), header("purchase", 8, number="dup 1")],
        [line("sale", i, i, 1, 100, 0) for i in range(1, 7)], [receipt(1, 3, 40)],
    )
    texts = ["paid inv-001.", "xINV-001 or INV-0012", "INV-001-B", "for 2024/17", "2024 17", "(a\\e.B)", "--", "äX 9!", "DUP 1", None, "INV-001 and 2024/17", "INV-001 INV-001"]
    lines = spark.createDataFrame([(i, t, D(50)) for i, t in enumerate(texts)], "seq bigint, text string, amount decimal(18,2)")
    got = {r.seq: (r.matches, r.doc_id, r.difference) for r in statement.match_statement(lines, b.headers, b.lines, b.ledger).collect()}
    assert got == {
        0: (1, 1, D(-50)), 1: (0, None, None), 2: (2, None, None), 3: (1, 3, D(-10)), 4: (0, None, None), 5: (1, 4, D(-50)), 6: (0, None, None),
        7: (1, 6, D(-50)), 8: (2, None, None), 9: (0, None, None), 10: (2, None, None), 11: (1, 1, D(-50)),
    }


def test_a_line_takes_the_trimmed_catalogue_value(spark):
    from billframe.operators.clean import doc_forms, explode_lines

    # A form shows the item's values and is trimmed when sent, so filled values are trimmed like typed ones.
    items = frame(spark, "item_master", [{"id": 1, "item_number": "ITM-1", "name": "  Bolt ", "unit": " box\t", "price": D(2), "created_at": CREATED}])
    form = {"seq": 1, "action": "create", "side": "sale", "item_id": ["1"], "item_name": [" "], "quantity": [""], "unit": [""], "price": [""], "vat_pct": [""], "submitted_at": CREATED}
    got = explode_lines(doc_forms(frame(spark, "doc_submissions", [form])), items).first()
    assert (got.item_name, got.unit, got.price) == ("Bolt", "box", D(2))


def test_removing_rows_shuffles_them_once_and_keeps_those_without_a_key(spark):
    rows = spark.createDataFrame([("sale", 1, "a"), ("sale", 1, "b"), ("purchase", 1, "c"), (None, 1, "d"), ("sale", None, "e"), ("sale", 2, None)], "side string, doc_id long, text string")
    keys = spark.createDataFrame([("sale", 1), ("sale", 1), (None, 1), ("sale", None), ("sale", 7)], "side string, doc_id long")
    kept = _without(rows, keys, "doc_id")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1
    assert kept.schema.names == rows.schema.names
    assert {r.text for r in kept.collect()} == {"c", "d", "e", None} and kept.count() == 4


def test_removing_few_rows_shuffles_none(spark):
    rows = spark.createDataFrame([("sale", 1, "a"), ("sale", 1, "b"), ("purchase", 1, "c"), (None, 1, "d"), ("sale", None, "e"), ("sale", 2, None)], "side string, doc_id long, text string")
    keys = spark.createDataFrame([("sale", 1), ("sale", 1), (None, 1), ("sale", None), ("sale", 7)], "side string, doc_id long")
    kept = _without(rows, keys, "doc_id", few=True)
    assert "partitioning(" not in kept._jdf.queryExecution().executedPlan().toString()
    assert [r.text for r in kept.collect()] == ["c", "d", "e", None]


def test_records_that_differ_are_found_without_shuffling_their_values(spark):
    schema = "side string, id long, name string, note string, amount decimal(18,2)"
    old = spark.createDataFrame([("sale", 1, "a", None, D("1")), ("sale", 2, None, "b", D("2")), ("sale", 3, "c", "c", None), ("sale", None, "x", "x", None)], schema)
    new = spark.createDataFrame([("sale", 1, "a", None, D("1.00")), ("sale", 2, "b", None, D("2")), ("purchase", 3, "c", "c", None), ("sale", None, "x", "x", None)], schema)
    found = differing_records("t", old, new)
    want = record_differences("t", old, new).drop("changed_columns")
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect())) and found.count() == 5
    shuffled = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert shuffled and not any("name#" in line or "note#" in line for line in shuffled)
