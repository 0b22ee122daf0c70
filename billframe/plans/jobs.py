"""Job entry points, one per query: ``job(spark, path) -> DataFrame``.

``path`` is a folder holding one Parquet path per table (``bill_headers.parquet``
and so on).  Parameters that a report needs (cut-off date, period, search text)
have defaults and can be passed by keyword.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billframe.functions.dates import iso_date, text_window
from billframe.operators import (
    accounts, changes, clean, duplicates, forecast, inventory, keys, merging, periods, posting, pricing, restated, search, settlement, statement,
    upkeep, vat,
)
from billframe.functions.text import is_blank
from billframe.operators.ordering import dedupe_by, top_k
from billframe.operators import audit
from billframe.plans import reports
from billframe.session import new_work_dir
from billframe.sources.book import Book, load_book, load_report, read_input
from billframe.sources.versions import BookStore, Draft
from billframe.schemas import ALL_SCHEMAS
from billframe.sources.book import table_path
from billframe.streaming import jobs as streams
from billframe.streaming.sink import table_stream

AS_OF = "2024-11-15"
PERIOD = "quarter"


def book_of(spark: SparkSession, path: str) -> Book:
    return load_book(spark, path)


def balances_of(book: Book) -> DataFrame:
    return settlement.doc_balances(book.headers, book.lines, book.ledger)


def chosen_balances(book: Book, headers: DataFrame) -> DataFrame:
    """Balances of some documents; only their lines and payments are summed."""
    keys = headers.select("side", F.col("id").alias("doc_id"))
    _, lines, ledger = settlement.restrict_to_docs(keys, book.headers, book.lines, book.ledger)
    return settlement.doc_balances(headers, lines, ledger)


def load_book_job(spark: SparkSession, path: str) -> DataFrame:
    return load_report(book_of(spark, path))


def price_lines_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    return pricing.price_lines(book.lines).select("side", "id", "doc_id", "net", "vat", "line_total")


def doc_totals_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    return pricing.doc_totals(book.headers.select("side", "id"), book.lines).select(
        "side", "id", "line_count", "subtotal", "vat_total", "total"
    )


def doc_detail_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    return pricing.doc_detail(book.headers, book.lines)


def effective_vat_rate_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    docs = pricing.doc_totals(book.headers.select("side", "id"), book.lines)
    return pricing.effective_vat_rate(docs).select("side", "id", "rate")


def settled_amounts_job(spark: SparkSession, path: str) -> DataFrame:
    return settlement.settled_amounts(book_of(spark, path).ledger)


def doc_balances_job(spark: SparkSession, path: str) -> DataFrame:
    return balances_of(book_of(spark, path)).select(
        "side", "id", "doc_number", iso_date("doc_date").alias("doc_date"), "party_name", "total", "paid", "outstanding"
    )


def payment_status_job(spark: SparkSession, path: str) -> DataFrame:
    return settlement.payment_status(balances_of(book_of(spark, path))).select(
        "side", "id", "paid", "outstanding", "status"
    )


def outstanding_totals_job(spark: SparkSession, path: str) -> DataFrame:
    return settlement.outstanding_totals(balances_of(book_of(spark, path)))


def outstanding_as_of_job(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    book = book_of(spark, path)
    return settlement.outstanding_as_of(book.headers, book.lines, book.ledger, as_of)


def ledger_listing_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    return settlement.ledger_listing(book.ledger, book.methods)


def expense_listing_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    return settlement.expense_listing(book.expenses, book.methods)


def payable_references_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    return settlement.payable_references(pricing.doc_totals(book.headers, book.lines))


def recent_docs_job(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    """The ``k`` highest ids per side; only the lines and payments of these documents are summed."""
    book = book_of(spark, path)
    sale, purchase = (
        top_k(book.headers.filter(F.col("side") == side), [F.col("id").desc()], k) for side in settlement.SETTLING_TAGS
    )
    bal = settlement.payment_status(chosen_balances(book, sale.unionByName(purchase)))
    return bal.select(
        "side", "rank", "id", "doc_number", "doc_date", "party_name", "total", "paid", "outstanding", "status"
    )


def orphan_payments_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    return settlement.orphan_payments(book.ledger, book.headers)


def overpaid_documents_job(spark: SparkSession, path: str) -> DataFrame:
    return settlement.overpaid_documents(balances_of(book_of(spark, path)))


def party_balances_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    return settlement.party_balances(balances_of(book), book.parties)


def top_debtors_job(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    book = book_of(spark, path)
    return settlement.top_debtors(settlement.party_balances(balances_of(book), book.parties), k)


# Period analytics ------------------------------------------------------------


def facts_of(book: Book) -> DataFrame:
    return periods.fact_rows(book.headers, book.lines, book.expenses)


def period_pnl_job(spark: SparkSession, path: str, as_of: str = AS_OF, period: str = PERIOD) -> DataFrame:
    book = book_of(spark, path)
    bounds = periods.bounds_for(as_of, period)
    facts = periods.fact_rows(book.headers, book.lines, book.expenses, bounds.prev_start, bounds.end)
    return periods.period_pnl(facts, bounds)


def cash_flow_job(spark: SparkSession, path: str, as_of: str = AS_OF, period: str = PERIOD) -> DataFrame:
    return periods.cash_flow(book_of(spark, path).ledger, periods.bounds_for(as_of, period))


def trailing_months_job(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    book = book_of(spark, path)
    first, last = periods.month_window(as_of)
    return periods.trailing_months(periods.fact_rows(book.headers, book.lines, book.expenses, first, last), as_of)


def lifetime_pnl_job(spark: SparkSession, path: str) -> DataFrame:
    return periods.lifetime_pnl(facts_of(book_of(spark, path)))


def monthly_turnover_job(spark: SparkSession, path: str) -> DataFrame:
    return periods.monthly_turnover(facts_of(book_of(spark, path)))


def yearly_turnover_job(spark: SparkSession, path: str) -> DataFrame:
    return periods.yearly_turnover(periods.monthly_turnover(facts_of(book_of(spark, path))))


def chart_series_job(spark: SparkSession, path: str) -> DataFrame:
    return periods.chart_series(periods.monthly_turnover(facts_of(book_of(spark, path))))


def kpi_trends_job(spark: SparkSession, path: str, as_of: str = AS_OF, period: str = PERIOD) -> DataFrame:
    bounds = periods.bounds_for(as_of, period)
    return reports.kpi_trends(reports.BookFrames(book_of(spark, path), bounds.prev_end), bounds)


# VAT ---------------------------------------------------------------------------


def shares_of(book: Book) -> DataFrame:
    return vat.payment_shares(book.ledger, pricing.doc_totals(book.headers.select("side", "id"), book.lines))


def vat_by_payment_job(spark: SparkSession, path: str, as_of: str = AS_OF, period: str = PERIOD) -> DataFrame:
    """VAT by payment date: only payments dated in the period and the documents they settle are read."""
    book = book_of(spark, path)
    bounds = periods.bounds_for(as_of, period)
    dated = book.ledger.filter(text_window("transaction_date", bounds.start, bounds.end))
    paid = settlement.settlements(dated).select("side", F.col("reference_id").alias("doc_id")).filter(
        F.col("doc_id").isNotNull()
    )
    headers, lines, _ = settlement.restrict_to_docs(paid, book.headers, book.lines, dated)
    docs = pricing.doc_totals(headers.select("side", "id"), lines)
    return vat.vat_by_payment(vat.payment_shares(dated, docs), bounds)


def vat_entries_of(book: Book) -> DataFrame:
    return vat.vat_entries(balances_of(book))


def vat_entries_job(spark: SparkSession, path: str) -> DataFrame:
    return vat_entries_of(book_of(spark, path))


def vat_quarterly_job(spark: SparkSession, path: str) -> DataFrame:
    return vat.vat_quarterly(vat_entries_of(book_of(spark, path)))


def vat_totals_job(spark: SparkSession, path: str) -> DataFrame:
    return vat.vat_totals(vat_entries_of(book_of(spark, path)))


def vat_rule_gap_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    return vat.vat_rule_gap(shares_of(book), vat.vat_quarterly(vat_entries_of(book)))


# Stock ---------------------------------------------------------------------------


def movements_of(book: Book) -> DataFrame:
    return inventory.stock_movements(book.headers, book.lines)


def stock_movements_job(spark: SparkSession, path: str) -> DataFrame:
    return movements_of(book_of(spark, path))


def stock_valuation_job(spark: SparkSession, path: str) -> DataFrame:
    return inventory.stock_valuation(movements_of(book_of(spark, path)))


def stock_totals_job(spark: SparkSession, path: str, q: str = "bolt") -> DataFrame:
    return inventory.stock_totals(inventory.stock_valuation(movements_of(book_of(spark, path))), q)


def stock_alerts_job(spark: SparkSession, path: str, threshold: float = 5, k: int = 5) -> DataFrame:
    return inventory.stock_alerts(inventory.stock_valuation(movements_of(book_of(spark, path))), threshold, k)


def stock_by_month_job(spark: SparkSession, path: str) -> DataFrame:
    return inventory.stock_by_month(movements_of(book_of(spark, path)))


# Search and lists -------------------------------------------------------------------


def search_items_job(spark: SparkSession, path: str, q: str = "steel") -> DataFrame:
    return search.search_items(book_of(spark, path).items, q)


def search_parties_job(spark: SparkSession, path: str, side: str = "sale", q: str = "ltd") -> DataFrame:
    return search.search_parties(book_of(spark, path).parties, side, q)


def search_docs_job(spark: SparkSession, path: str, side: str = "sale", q: str = "2024-03") -> DataFrame:
    book = book_of(spark, path)
    return search.doc_columns(chosen_balances(book, search.search_docs(book.headers, side, q)))


def search_expenses_job(spark: SparkSession, path: str, q: str = "rent") -> DataFrame:
    book = book_of(spark, path)
    return search.search_expenses(settlement.expense_listing(book.expenses, book.methods), q)


def filter_rows_job(spark: SparkSession, path: str, side: str = "sale", q: str = "partial") -> DataFrame:
    return search.filter_rows(settlement.payment_status(balances_of(book_of(spark, path))), side, q)


def lookup_lists_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    return search.lookup_lists(book.methods, book.currencies, book.parties, book.items)


def default_currency_code(book: Book) -> str:
    """The default currency as a scalar, read from the small currency list."""
    return keys.default_currency(book.currencies).first()["code"]


def totals_by_currency_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    return settlement.totals_by_currency(balances_of(book), book.currencies, default_currency_code(book))


# Cleaning, keys and reference data ------------------------------------------------


def clean_items_job(spark: SparkSession, path: str) -> DataFrame:
    return clean.clean_items(read_input(spark, path, "item_changes"))


def clean_parties_job(spark: SparkSession, path: str) -> DataFrame:
    return clean.clean_parties(read_input(spark, path, "party_changes"))


def clean_doc_headers_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    return clean.clean_doc_headers(read_input(spark, path, "doc_submissions"), default_currency_code(book))


def explode_lines_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    return clean.explode_lines(clean.doc_forms(read_input(spark, path, "doc_submissions")), book.items)


def clean_expenses_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    return clean.clean_expenses(book.expenses, book.methods)


def clean_transactions_job(spark: SparkSession, path: str) -> DataFrame:
    return clean.clean_transactions(book_of(spark, path).ledger)


def clean_methods_job(spark: SparkSession, path: str) -> DataFrame:
    return clean.clean_methods(book_of(spark, path).methods)


def default_currency_job(spark: SparkSession, path: str) -> DataFrame:
    return keys.default_currency(book_of(spark, path).currencies)


def merge_currencies_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    typed = keys.typed_currency_codes(
        read_input(spark, path, "doc_submissions"), read_input(spark, path, "payment_requests")
    )
    return keys.merge_currencies(book.currencies, typed)


def snapshot_party_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    return keys.snapshot_party(clean.doc_forms(read_input(spark, path, "doc_submissions")), book.parties)


def resolve_doc_numbers_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    return keys.resolve_doc_numbers(clean.doc_forms(read_input(spark, path, "doc_submissions")), book.headers)


def assign_ids_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    creates = clean.doc_forms(read_input(spark, path, "doc_submissions"), ("create",))
    valid = creates.filter(iso_date("doc_date").isNotNull()).select("seq", "side")
    return keys.assign_ids(valid, book.headers, ["side"], "seq").select("seq", "side", "id")


def assign_numbers_job(spark: SparkSession, path: str) -> DataFrame:
    """Numbers for new items, parties and documents that lack a usable number."""
    book = book_of(spark, path)
    item_inserts = read_input(spark, path, "item_changes").filter(F.col("op") == "insert")
    party_inserts = read_input(spark, path, "party_changes").filter(F.col("op") == "insert")
    creates = clean.doc_forms(read_input(spark, path, "doc_submissions"), ("create",))
    requests = (
        keys.number_requests(dedupe_by(item_inserts, ["seq"]), "item")
        .unionByName(keys.number_requests(dedupe_by(party_inserts, ["seq"]), "party"))
        .unionByName(keys.number_requests(creates.filter(is_blank("doc_number")), "doc"))
    )
    taken = keys.stored_numbers(book.items, book.parties, book.headers)
    return keys.assign_numbers(requests, taken).select("kind", "seq", "side", "number")


def expense_analysis_job(spark: SparkSession, path: str) -> DataFrame:
    return accounts.expense_analysis(book_of(spark, path).expenses)


def open_balance_ageing_job(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    book = book_of(spark, path)
    return accounts.open_balance_ageing(book.headers, book.lines, book.ledger, as_of)


def party_statements_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    return accounts.party_statements(book.headers, book.lines, book.ledger)


def restated_vat_job(spark: SparkSession, path: str, reported_at: str = f"{AS_OF} 00:00:00", out: str | None = None) -> DataFrame:
    """VAT that has changed since it was reported; the quarters before and after are written to ``out`` as well."""
    book = book_of(spark, path)
    folder = out or new_work_dir(spark, "restated-vat")
    restated.restated_entries(book.headers, book.lines, book.ledger, dt.datetime.fromisoformat(reported_at)).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    restated.restated_quarters(entries).write.parquet(f"{folder}/quarters")
    return restated.restated_vat(entries)


def cash_forecast_job(spark: SparkSession, path: str, as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    """When open documents will probably be paid; expected cash per month is written to ``out`` as well."""
    book = book_of(spark, path)
    folder = out or new_work_dir(spark, "cash-forecast")
    forecast.cash_forecast(book.headers, book.lines, book.ledger, as_of).write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")
    forecast.expected_cash(documents).write.parquet(f"{folder}/months")
    return documents


def match_bank_statement(spark: SparkSession, path: str, lines: DataFrame, out: str | None = None) -> DataFrame:
    """Statement lines with the document each mentions; those with none or several are set aside in ``out``."""
    book = book_of(spark, path)
    folder = out or new_work_dir(spark, "bank-statement")
    statement.match_statement(lines, book.headers, book.lines, book.ledger).write.parquet(f"{folder}/lines")
    matched = spark.read.parquet(f"{folder}/lines")
    matched.filter("matches != 1").write.parquet(f"{folder}/review")
    return matched


# Changes and postings ---------------------------------------------------------------


def publish_changes(
    spark: SparkSession, path: str, store_root: str | None, batch: str, apply: Callable[[Book], changes.ChangeResult]
) -> DataFrame:
    """Apply one batch to the newest version of a store, publish the next version and return the batch's summary.

    A store without versions (a fresh one by default) starts with the tables
    below ``path``, which stay where they are.
    """
    store = BookStore(spark, store_root or new_work_dir(spark, "book-store"))
    if store.newest() is None:
        store.adopt(path)
    draft = store.draft()
    summary = draft.apply(batch, apply(draft.book()))
    draft.publish()
    return summary


def apply_batches(draft: Draft, steps: dict[str, Callable[[Book], changes.ChangeResult]]) -> None:
    """Apply batches to a draft in order; each sees what the ones before it left."""
    for batch, step in steps.items():
        draft.apply(batch, step(draft.book()))


def maintain_balances(
    spark: SparkSession, path: str, transactions: DataFrame, as_of: str = AS_OF, store_root: str | None = None
) -> DataFrame:
    """Apply all waiting document and payment changes and list the balances that they changed.

    Ledger rows named in ``transactions`` (column ``id``) go first.  The store keeps
    the sums of every document; they follow from what the batches add and remove,
    and come out together with the changed book.
    """
    forms, payments = (read_input(spark, path, name) for name in ("doc_submissions", "payment_requests"))
    store = BookStore(spark, store_root or new_work_dir(spark, "book-store"))
    if store.newest() is None:
        store.adopt(path, keep_sums=True)
    draft = store.draft()
    draft.keep_sums()
    apply_batches(draft, {
        "delete_transactions": lambda book: changes.delete_transactions(book.ledger, book.headers, book.lines, transactions),
        "ingest_documents": lambda book: _ingest(book, forms),
        "edit_documents": lambda book: _edit(book, forms),
        "delete_documents": lambda book: _delete(book, forms),
        "post_payment_requests": lambda book: _pay(book, payments, as_of),
    })
    draft.publish()
    return upkeep.changed_balances(store.result("doc_sums"))


def merge_duplicate_parties_job(spark: SparkSession, path: str, store_root: str | None = None) -> DataFrame:
    """Merge customers and suppliers entered more than once and point their documents at the one that stays."""
    return publish_changes(
        spark, path, store_root, "merge_duplicate_parties", lambda book: duplicates.merge_duplicate_parties(book.parties, book.headers)
    )


def merge_books(spark: SparkSession, path: str, incoming: Book, store_root: str | None = None) -> DataFrame:
    """Take all records of another book into this one and list the balances of its documents as they are now.

    ``BookStore.result("merge_books")`` tells which old id became which new one.
    """
    store = BookStore(spark, store_root or new_work_dir(spark, "book-store"))
    became = publish_changes(spark, path, store.root, "merge_books", lambda book: merging.merge_books(book, incoming))
    return merging.merged_documents(became, Book.from_tables(store.read()))


def _ingest(book: Book, forms: DataFrame) -> changes.ChangeResult:
    code = default_currency_code(book)
    return changes.ingest_documents(forms, book.headers, book.lines, book.parties, book.items, code)


def _edit(book: Book, forms: DataFrame) -> changes.ChangeResult:
    code = default_currency_code(book)
    return changes.edit_documents(forms, book.headers, book.lines, book.ledger, book.parties, book.items, code)


def _delete(book: Book, forms: DataFrame) -> changes.ChangeResult:
    return changes.delete_documents(forms, book.headers, book.lines, book.ledger)


def _pay(book: Book, requests: DataFrame, as_of: str) -> changes.ChangeResult:
    posted = posting.post_payment_requests(
        requests, book.headers, book.lines, book.ledger, book.methods, default_currency_code(book), as_of
    )
    return changes.ChangeResult(posted.results, posted.rejects, added={"cash_ledger": posted.ledger_rows})


def _change_expenses(book: Book, batch: DataFrame) -> changes.ChangeResult:
    return changes.post_expense_changes(book.expenses, batch, book.methods, book.ledger, default_currency_code(book))


def ingest_documents_job(spark: SparkSession, path: str, store_root: str | None = None) -> DataFrame:
    """Add submitted new documents and their lines to the book."""
    forms = read_input(spark, path, "doc_submissions")
    return publish_changes(spark, path, store_root, "ingest_documents", lambda book: _ingest(book, forms))


def edit_documents_job(spark: SparkSession, path: str, store_root: str | None = None) -> DataFrame:
    """Replace the headers and lines of edited documents in the book."""
    forms = read_input(spark, path, "doc_submissions")
    return publish_changes(spark, path, store_root, "edit_documents", lambda book: _edit(book, forms))


def delete_documents_job(spark: SparkSession, path: str, store_root: str | None = None) -> DataFrame:
    """Remove documents and their lines from the book; payments stay."""
    forms = read_input(spark, path, "doc_submissions")
    return publish_changes(spark, path, store_root, "delete_documents", lambda book: _delete(book, forms))


def post_payment_requests_job(
    spark: SparkSession, path: str, as_of: str = AS_OF, store_root: str | None = None
) -> DataFrame:
    """Add payments to the ledger, each capped at what is open."""
    requests = read_input(spark, path, "payment_requests")
    return publish_changes(spark, path, store_root, "post_payment_requests", lambda book: _pay(book, requests, as_of))


def post_expenses_job(spark: SparkSession, path: str, store_root: str | None = None) -> DataFrame:
    """Bring the ledger's expense payments in line with the expenses."""

    def post(book: Book) -> changes.ChangeResult:
        postings = posting.post_expenses(book.expenses, book.ledger, default_currency_code(book))
        outdated, rows = posting.posting_changes(book.ledger, postings, book.expenses)
        return changes.ChangeResult(postings, None, added={"cash_ledger": rows}, removed={"cash_ledger": outdated})

    return publish_changes(spark, path, store_root, "post_expenses", post)


def apply_item_changes_job(spark: SparkSession, path: str, store_root: str | None = None) -> DataFrame:
    """Publish the catalogue after a batch of changes."""
    batch = read_input(spark, path, "item_changes")
    return publish_changes(spark, path, store_root, "apply_item_changes", lambda book: changes.apply_item_changes(book.items, batch))


def apply_party_changes_job(spark: SparkSession, path: str, store_root: str | None = None) -> DataFrame:
    """Publish the customers and suppliers after a batch of changes."""
    batch = read_input(spark, path, "party_changes")
    return publish_changes(spark, path, store_root, "apply_party_changes", lambda book: changes.apply_party_changes(book.parties, batch))


def apply_method_changes_job(spark: SparkSession, path: str, store_root: str | None = None) -> DataFrame:
    """Publish the payment methods after a batch of changes."""
    batch = read_input(spark, path, "method_changes")
    return publish_changes(spark, path, store_root, "apply_method_changes", lambda book: changes.apply_method_changes(book.methods, batch))


def apply_currency_changes_job(spark: SparkSession, path: str, store_root: str | None = None) -> DataFrame:
    """Publish the currencies after a batch of changes."""
    batch = read_input(spark, path, "currency_changes")
    return publish_changes(
        spark, path, store_root, "apply_currency_changes", lambda book: changes.apply_currency_changes(book.currencies, batch)
    )


def apply_expense_changes_job(spark: SparkSession, path: str, store_root: str | None = None) -> DataFrame:
    """Publish the expenses after a batch of changes, with their ledger postings in line."""
    batch = read_input(spark, path, "expense_changes")
    return publish_changes(spark, path, store_root, "apply_expense_changes", lambda book: _change_expenses(book, batch))


def nightly_book_update_job(
    spark: SparkSession, path: str, as_of: str = AS_OF, store_root: str | None = None
) -> DataFrame:
    """Apply all waiting change batches and publish them as one version.

    Reference data comes first, then documents, expenses and payments; each
    batch sees what the ones before it left.  The version appears only when
    all have been applied.  Returns, per table, its rows before and after, and
    the sum of its amounts as a control total.
    """
    names = ("currency_changes", "method_changes", "item_changes", "party_changes", "doc_submissions", "expense_changes", "payment_requests")
    currency, method, item, party, forms, expense, payments = (read_input(spark, path, name) for name in names)
    steps: dict[str, Callable[[Book], changes.ChangeResult]] = {
        "apply_currency_changes": lambda book: changes.apply_currency_changes(book.currencies, currency),
        "apply_method_changes": lambda book: changes.apply_method_changes(book.methods, method),
        "apply_item_changes": lambda book: changes.apply_item_changes(book.items, item),
        "apply_party_changes": lambda book: changes.apply_party_changes(book.parties, party),
        "ingest_documents": lambda book: _ingest(book, forms),
        "edit_documents": lambda book: _edit(book, forms),
        "delete_documents": lambda book: _delete(book, forms),
        "apply_expense_changes": lambda book: _change_expenses(book, expense),
        "post_payment_requests": lambda book: _pay(book, payments, as_of),
    }
    store = BookStore(spark, store_root or new_work_dir(spark, "book-store"))
    before = store.manifest(store.newest() or store.adopt(path))
    draft = store.draft()
    apply_batches(draft, steps)
    after = store.manifest(draft.publish())
    return reports.control_totals(draft.book(), before, after)


# Pages, checks and approximate summaries ------------------------------------------------


def dashboard_summary_job(spark: SparkSession, path: str, as_of: str = AS_OF, period: str = PERIOD) -> DataFrame:
    bounds = periods.bounds_for(as_of, period)
    return reports.dashboard_summary(reports.BookFrames(book_of(spark, path), bounds=bounds), bounds)


def report_summary_job(spark: SparkSession, path: str) -> DataFrame:
    return reports.report_summary(reports.BookFrames(book_of(spark, path)))


def dashboard_refresh_job(spark: SparkSession, path: str, as_of: str = AS_OF, period: str = PERIOD) -> DataFrame:
    return reports.dashboard_refresh(book_of(spark, path), as_of, period)


def report_refresh_job(spark: SparkSession, path: str) -> DataFrame:
    return reports.report_refresh(book_of(spark, path))


def book_integrity_report_job(spark: SparkSession, path: str) -> DataFrame:
    book = book_of(spark, path)
    return audit.book_integrity_report(
        book.headers, book.lines, book.ledger, book.expenses, book.parties, book.items, book.methods, balances_of(book)
    )


def approx_active_customers_monthly_job(spark: SparkSession, path: str) -> DataFrame:
    return audit.approx_active_customers_monthly(book_of(spark, path).headers)


def approx_line_value_quantiles_job(spark: SparkSession, path: str) -> DataFrame:
    return audit.approx_line_value_quantiles(book_of(spark, path).lines)


def snapshot_book_job(spark: SparkSession, path: str, store_root: str | None = None) -> DataFrame:
    """Write the book below ``path`` as a new version of a store (a fresh one by default)."""
    store = BookStore(spark, store_root or new_work_dir(spark, "book-store"))
    return store.snapshot(book_of(spark, path).tables())


# Streams ------------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str, out_root: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = new_work_dir(spark, name)
    return out_root or f"{base}/out", checkpoint or f"{base}/checkpoint"


def stream_payment_requests_job(
    spark: SparkSession, path: str, as_of: str = AS_OF, out_root: str | None = None, checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    book = book_of(spark, path)
    out, ckpt = _stream_dirs(spark, "payment-stream", out_root, checkpoint)
    source = table_stream(spark, table_path(path, "payment_requests"), ALL_SCHEMAS["payment_requests"], max_files)
    return streams.stream_payment_requests(book, source, out, ckpt, default_currency_code(book), as_of)


def stream_document_ingest_job(
    spark: SparkSession, path: str, out_root: str | None = None, checkpoint: str | None = None, max_files: int | None = None
) -> DataFrame:
    book = book_of(spark, path)
    out, ckpt = _stream_dirs(spark, "ingest-stream", out_root, checkpoint)
    source = table_stream(spark, table_path(path, "doc_submissions"), ALL_SCHEMAS["doc_submissions"], max_files)
    return streams.stream_document_ingest(book, source, out, ckpt, default_currency_code(book))


def stream_cash_flow_monthly_job(
    spark: SparkSession, path: str, out_root: str | None = None, checkpoint: str | None = None, max_files: int | None = None
) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "cash-stream", out_root, checkpoint)
    source = table_stream(spark, table_path(path, "cash_ledger"), ALL_SCHEMAS["cash_ledger"], max_files)
    return streams.stream_cash_flow_monthly(source, out, ckpt)


def stream_stock_levels_job(
    spark: SparkSession, path: str, out_root: str | None = None, checkpoint: str | None = None, max_files: int | None = None
) -> DataFrame:
    book = book_of(spark, path)
    out, ckpt = _stream_dirs(spark, "stock-stream", out_root, checkpoint)
    source = table_stream(spark, table_path(path, "bill_lines"), ALL_SCHEMAS["bill_lines"], max_files)
    return streams.stream_stock_levels(book.headers, source, out, ckpt)


def stream_item_changes_job(
    spark: SparkSession, path: str, out_root: str | None = None, checkpoint: str | None = None, max_files: int | None = None
) -> DataFrame:
    book = book_of(spark, path)
    out, ckpt = _stream_dirs(spark, "catalogue-stream", out_root, checkpoint)
    source = table_stream(spark, table_path(path, "item_changes"), ALL_SCHEMAS["item_changes"], max_files)
    return streams.stream_item_changes(book.items, source, out, ckpt)
