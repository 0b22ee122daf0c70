"""Declared schemas of the stored book and of the raw inputs that change it.

Sales and purchases share one table per kind with a ``side`` column
(``sale`` or ``purchase``); their ids are separate sequences, so the key of a
document, a line or a party is ``(side, id)``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
L = LongType()
TS = TimestampNTZType()
PRICE = DecimalType(14, 2)
QTY = DecimalType(12, 2)
VAT = DecimalType(5, 2)
AMOUNT = DecimalType(18, 2)

CONTACT_FIELDS = (
    "tax_number",
    "registration_name",
    "phone_number",
    "address",
    "website",
    "country",
    "address_2",
)


def _fields(*pairs: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in pairs])


ITEM_MASTER = _fields(
    ("id", L), ("item_number", S), ("name", S), ("price", PRICE), ("vat_pct", VAT),
    ("unit", S), ("description", S), ("created_at", TS),
)

PARTY_MASTER = _fields(
    ("side", S), ("id", L), ("party_number", S), ("party_type", S), ("party_name", S),
    *[(c, S) for c in CONTACT_FIELDS], ("created_at", TS),
)

PAY_METHODS = _fields(
    ("id", L), ("name", S), ("method_type", S), ("account_identifier", S), ("details", S), ("created_at", TS),
)

CURRENCY_LIST = _fields(
    ("id", L), ("code", S), ("name", S), ("symbol", S), ("is_crypto", BooleanType()), ("created_at", TS),
)

BILL_HEADERS = _fields(
    ("side", S), ("id", L), ("doc_number", S), ("doc_date", S), ("party_id", L), ("party_name", S),
    *[(c, S) for c in CONTACT_FIELDS], ("currency_code", S), ("created_at", TS),
)

BILL_LINES = _fields(
    ("side", S), ("id", L), ("doc_id", L), ("item_id", L), ("item_name", S), ("quantity", QTY),
    ("unit", S), ("price", PRICE), ("vat_pct", VAT),
)

CASH_LEDGER = _fields(
    ("id", L), ("transaction_date", S), ("transaction_type", S), ("reference_type", S), ("reference_id", L),
    ("amount", AMOUNT), ("currency_code", S), ("method_id", L), ("notes", S), ("created_at", TS),
)

EXPENSE_BOOK = _fields(
    ("id", L), ("expense_number", S), ("expense_date", S), ("title", S), ("category", S), ("method_id", L),
    ("amount", AMOUNT), ("currency_code", S), ("notes", S), ("created_at", TS),
)

LINE_LISTS = ("item_id", "item_name", "quantity", "unit", "price", "vat_pct")

DOC_SUBMISSIONS = _fields(
    ("seq", L), ("action", S), ("side", S), ("doc_id", L), ("doc_number", S), ("doc_date", S),
    ("party_id", S), ("party_name", S), *[(c, S) for c in CONTACT_FIELDS], ("currency_code", S),
    *[(c, ArrayType(S)) for c in LINE_LISTS], ("submitted_at", TS),
)

PAYMENT_REQUESTS = _fields(
    ("seq", L), ("side", S), ("doc_id", S), ("method_id", S), ("payment_date", S), ("amount", S),
    ("currency_code", S), ("notes", S), ("submitted_at", TS),
)

ITEM_CHANGES = _fields(
    ("seq", L), ("op", S), ("id", L), ("name", S), ("price", S), ("vat_pct", S), ("unit", S),
    ("description", S), ("changed_at", TS),
)

PARTY_CHANGES = _fields(
    ("seq", L), ("op", S), ("side", S), ("id", L), ("party_type", S), ("party_name", S),
    *[(c, S) for c in CONTACT_FIELDS], ("changed_at", TS),
)

METHOD_CHANGES = _fields(
    ("seq", L), ("op", S), ("id", L), ("name", S), ("method_type", S), ("account_identifier", S), ("details", S),
    ("changed_at", TS),
)

CURRENCY_CHANGES = _fields(
    ("seq", L), ("op", S), ("id", L), ("code", S), ("name", S), ("symbol", S), ("is_crypto", BooleanType()), ("changed_at", TS),
)

EXPENSE_CHANGES = _fields(
    ("seq", L), ("op", S), ("id", L), ("expense_date", S), ("title", S), ("category", S), ("method_id", S),
    ("amount", S), ("currency_code", S), ("notes", S), ("changed_at", TS),
)

# The stored book, by table name.
BOOK_SCHEMAS: dict[str, StructType] = {
    "item_master": ITEM_MASTER,
    "party_master": PARTY_MASTER,
    "pay_methods": PAY_METHODS,
    "currency_list": CURRENCY_LIST,
    "bill_headers": BILL_HEADERS,
    "bill_lines": BILL_LINES,
    "cash_ledger": CASH_LEDGER,
    "expense_book": EXPENSE_BOOK,
}

# Tables of a book version.  Posted payments are exact, so the ledger keeps 8 decimal places there; files with 2 can be read so too.
VERSION_SCHEMAS: dict[str, StructType] = BOOK_SCHEMAS | {
    "cash_ledger": StructType(
        [StructField(f.name, DecimalType(28, 8) if f.name == "amount" else f.dataType, True) for f in CASH_LEDGER.fields]
    )
}

# Sums that a store can keep per document: its headers (0 or 1), total and payments.
VERSION_SCHEMAS["doc_sums"] = _fields(("side", S), ("id", L), ("headers", L), ("total", DecimalType(28, 8)), ("paid", DecimalType(28, 8)))

# Raw inputs as submitted, by table name.
INPUT_SCHEMAS: dict[str, StructType] = {
    "doc_submissions": DOC_SUBMISSIONS,
    "payment_requests": PAYMENT_REQUESTS,
    "item_changes": ITEM_CHANGES,
    "party_changes": PARTY_CHANGES,
    "method_changes": METHOD_CHANGES,
    "currency_changes": CURRENCY_CHANGES,
    "expense_changes": EXPENSE_CHANGES,
}

ALL_SCHEMAS: dict[str, StructType] = {**BOOK_SCHEMAS, **INPUT_SCHEMAS}

# Date columns stored as text, by table.
DATE_COLUMNS = {
    "bill_headers": "doc_date",
    "cash_ledger": "transaction_date",
    "expense_book": "expense_date",
}
