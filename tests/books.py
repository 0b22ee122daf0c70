"""Small books built row by row for hand-computed cases.

All names, numbers and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from billframe.schemas import BOOK_SCHEMAS, INPUT_SCHEMAS
from billframe.sources.book import Book

CREATED = dt.datetime(2024, 1, 1, 9, 0)


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def rows_of(schema, dicts):
    names = [f.name for f in schema.fields]
    return [tuple(d.get(n) for n in names) for d in dicts]


def frame(spark, table, dicts):
    schema = {**BOOK_SCHEMAS, **INPUT_SCHEMAS}[table]
    return spark.createDataFrame(rows_of(schema, dicts), schema)


def header(side, id, date="2024-01-10", number=None, party_id=None, party_name="Acme", currency="TRY"):
    return {
        "side": side, "id": id, "doc_number": number or f"{side[:3].upper()}-{id:08d}", "doc_date": date,
        "party_id": party_id, "party_name": party_name, "currency_code": currency, "created_at": CREATED,
    }


def line(side, id, doc_id, qty, price, vat, item_id=None, name="Widget", unit="pcs"):
    return {
        "side": side, "id": id, "doc_id": doc_id, "item_id": item_id, "item_name": name, "quantity": D(qty),
        "unit": unit, "price": D(price), "vat_pct": D(vat),
    }


def entry(id, ttype, rtype, ref, amount, date="2024-01-20", method=1, currency="TRY"):
    return {
        "id": id, "transaction_date": date, "transaction_type": ttype, "reference_type": rtype, "reference_id": ref,
        "amount": D(amount), "currency_code": currency, "method_id": method, "notes": None, "created_at": CREATED,
    }


def receipt(id, ref, amount, date="2024-01-20"):
    return entry(id, "invoice_receipt", "invoice", ref, amount, date)


def book(spark, headers=(), lines=(), ledger=(), expenses=(), items=(), parties=(), methods=None, currencies=None):
    methods = methods if methods is not None else [
        {"id": 1, "name": "Cash", "method_type": "cash", "created_at": CREATED},
        {"id": 2, "name": "Bank", "method_type": "bank", "created_at": CREATED},
    ]
    currencies = currencies if currencies is not None else [
        {"id": 1, "code": "TRY", "name": "Turkish Lira", "is_crypto": False, "created_at": CREATED},
        {"id": 2, "code": "USD", "name": "US Dollar", "is_crypto": False, "created_at": CREATED},
    ]
    return Book(
        items=frame(spark, "item_master", items),
        parties=frame(spark, "party_master", parties),
        methods=frame(spark, "pay_methods", methods),
        currencies=frame(spark, "currency_list", currencies),
        headers=frame(spark, "bill_headers", headers),
        lines=frame(spark, "bill_lines", lines),
        ledger=frame(spark, "cash_ledger", ledger),
        expenses=frame(spark, "expense_book", expenses),
    )
