"""Validation and normalisation of typed input.

Every input row is either accepted or carries a ``reject_reason``; nothing is
dropped silently.  Text is stripped of spaces, tabs and line breaks, blank
optional fields become null, and numerals are parsed leniently (a decimal
numeral may carry a sign and an exponent; commas, ``NaN`` and words are not
numerals).  Repeated deliveries of an input ``seq`` are exact copies and count
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billframe.functions import sqltext as q
from billframe.functions.dates import iso_date
from billframe.functions.numbers import parse_decimal, parse_integer
from billframe.functions.text import blank_to_null, is_blank, strip_ws
from billframe.operators.ordering import dedupe_by
from billframe.schemas import CONTACT_FIELDS, LINE_LISTS

# Party types kept as typed; anything else becomes the first one.
PARTY_TYPES = ("Company", "individual")
DEFAULT_UNIT = "1"


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, or null."""
    out = None
    for failed, reason in checks:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


def only_when(accepted: Column, value: Column) -> Column:
    return F.when(accepted, value)


def clean_items(changes: DataFrame) -> DataFrame:
    """Insert and update rows of catalogue changes, accepted or rejected with a reason."""
    rows = dedupe_by(changes.filter(F.col("op").isin("insert", "update")), ["seq"])
    name = blank_to_null("name")
    price = parse_decimal("price", 14, 2)
    vat = parse_decimal("vat_pct", 5, 2)
    reason = first_reason(
        (name.isNull(), "blank_name"),
        (~is_blank("price") & price.isNull(), "bad_price"),
        (~is_blank("vat_pct") & vat.isNull(), "bad_vat"),
    )
    ok = reason.isNull()
    return rows.select(
        "seq",
        "op",
        "id",
        ok.alias("accepted"),
        reason.alias("reject_reason"),
        only_when(ok, name).alias("name"),
        only_when(ok, price).alias("price"),
        only_when(ok, vat).alias("vat_pct"),
        only_when(ok, blank_to_null("unit")).alias("unit"),
        only_when(ok, blank_to_null("description")).alias("description"),
    )


def party_type_col(c: str = "party_type") -> Column:
    s = strip_ws(c)
    return F.when(s.isin(*PARTY_TYPES), s).otherwise(F.lit(PARTY_TYPES[0]))


def clean_parties(changes: DataFrame) -> DataFrame:
    """Insert and update rows of party changes with fixed type and null blanks."""
    rows = dedupe_by(changes.filter(F.col("op").isin("insert", "update")), ["seq"])
    name = blank_to_null("party_name")
    reason = first_reason((name.isNull(), "blank_name"))
    ok = reason.isNull()
    return rows.select(
        "seq",
        "side",
        "op",
        "id",
        ok.alias("accepted"),
        reason.alias("reject_reason"),
        only_when(ok, party_type_col()).alias("party_type"),
        only_when(ok, name).alias("party_name"),
        *[only_when(ok, blank_to_null(c)).alias(c) for c in CONTACT_FIELDS],
    )


def currency_or_default(c: str, default_code: str) -> Column:
    return F.coalesce(F.upper(blank_to_null(c)), F.lit(default_code))


def doc_forms(submissions: DataFrame, actions: tuple[str, ...] = ("create", "edit")) -> DataFrame:
    """Submissions with the given actions, one row per ``seq``."""
    return dedupe_by(submissions.filter(F.col("action").isin(*actions)), ["seq"])


def clean_doc_headers(submissions: DataFrame, default_code: str) -> DataFrame:
    """Create and edit headers: required date, lenient party id, normalised currency."""
    rows = doc_forms(submissions)
    d = iso_date("doc_date")
    reason = first_reason((d.isNull(), "bad_date"))
    return rows.select(
        "seq",
        "side",
        "action",
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"),
        d.alias("doc_date"),
        parse_integer("party_id").alias("party_id"),
        currency_or_default("currency_code", default_code).alias("currency_code"),
    )


def zip_line_lists(forms: DataFrame) -> DataFrame:
    """One row per position of the six parallel line lists, zipped up to the longest.

    A missing entry is null; ``item_id`` is parsed as integer text.
    """
    zipped = forms.select("seq", F.posexplode(F.arrays_zip(*[F.col(c) for c in LINE_LISTS])).alias("pos", "e"))
    return zipped.select(
        "seq",
        (F.col("pos") + 1).cast("int").alias("position"),
        parse_integer(F.col("e.item_id")).alias("item_id"),
        *[F.col(f"e.{c}").alias(f"in_{c}") for c in LINE_LISTS if c != "item_id"],
    )


def fill_from_catalog(entries: DataFrame, items: DataFrame) -> DataFrame:
    """Fill blank name, unit, price and VAT entries from the chosen catalogue item.

    Entered values win; a blank entry takes the item's value when the item
    exists and the value is not null.  ``price`` and ``vat_pct`` stay text
    when entered and become the catalogue decimals otherwise, so the numeral
    rules apply to typed input only.
    """
    catalogue = items.select(
        F.col("id").alias("item_id"),
        F.col("name").alias("cat_name"),
        F.col("unit").alias("cat_unit"),
        F.col("price").alias("cat_price"),
        F.col("vat_pct").alias("cat_vat"),
    ).dropDuplicates(["item_id"])
    joined = entries.join(catalogue, "item_id", "left")
    return joined.select(
        "seq",
        "position",
        "item_id",
        F.coalesce(blank_to_null("in_item_name"), blank_to_null("cat_name")).alias("item_name"),
        "in_quantity",
        F.coalesce(blank_to_null("in_unit"), blank_to_null("cat_unit")).alias("unit"),
        F.when(is_blank("in_price"), F.col("cat_price")).alias("cat_price"),
        F.when(~is_blank("in_price"), F.col("in_price")).alias("in_price"),
        F.when(is_blank("in_vat_pct"), F.col("cat_vat")).alias("cat_vat"),
        F.when(~is_blank("in_vat_pct"), F.col("in_vat_pct")).alias("in_vat_pct"),
    )


def explode_lines(forms: DataFrame, items: DataFrame) -> DataFrame:
    """Clean line rows from the six parallel lists of each document form.

    The lists are zipped by position up to the longest (a missing entry is
    blank) and blank entries are filled from the catalogue; then a line
    without a name is dropped, and blank or unparsable numbers fall back to
    quantity 1, price 0 and VAT 0, a blank unit to ``1``.
    """
    filled = fill_from_catalog(zip_line_lists(forms), items)

    def number(entry: str, cat: str, precision: int) -> Column:
        parsed = F.coalesce(F.col(cat), parse_decimal(entry, precision, 2))
        return F.coalesce(parsed, F.lit(0)).cast(f"decimal({precision},2)")

    out = filled.select(
        "seq",
        "position",
        "item_id",
        "item_name",
        F.coalesce(parse_decimal("in_quantity", 12, 2), F.lit(1)).cast("decimal(12,2)").alias("quantity"),
        F.coalesce(F.col("unit"), F.lit(DEFAULT_UNIT)).alias("unit"),
        number("in_price", "cat_price", 14).alias("price"),
        number("in_vat_pct", "cat_vat", 5).alias("vat_pct"),
    )
    return out.filter(F.col("item_name").isNotNull())


def clean_expenses(expenses: DataFrame, methods: DataFrame) -> DataFrame:
    """Stored expenses checked for date, title and an existing payment method."""
    known = methods.select(F.col("id").alias("method_id")).distinct().withColumn("_known", F.lit(True))
    rows = expenses.join(known, "method_id", "left")
    d = iso_date("expense_date")
    reason = first_reason(
        (d.isNull(), "bad_date"),
        (is_blank("title"), "blank_title"),
        (F.col("_known").isNull(), "unknown_method"),
    )
    return rows.select(
        "id",
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"),
        d.alias("expense_date"),
        strip_ws("title").alias("title"),
        blank_to_null("category").alias("category"),
        "method_id",
        "amount",
        F.upper(blank_to_null("currency_code")).alias("currency_code"),
    )


def clean_transactions(ledger: DataFrame) -> DataFrame:
    """Ledger rows checked as manual entries: date, type and currency required."""
    d = iso_date("transaction_date")
    reason = first_reason(
        (d.isNull(), "bad_date"),
        (is_blank("transaction_type"), "blank_type"),
        (is_blank("currency_code"), "blank_currency"),
    )
    return ledger.select(
        "id",
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"),
        d.alias("transaction_date"),
        strip_ws("transaction_type").alias("transaction_type"),
        blank_to_null("reference_type").alias("reference_type"),
        "reference_id",
        "amount",
        F.upper(strip_ws("currency_code")).alias("currency_code"),
        "method_id",
    )


def clean_methods(methods: DataFrame) -> DataFrame:
    """Payment methods: name and type required, blank optional fields null."""
    reason = first_reason((is_blank("name"), "blank_name"), (is_blank("method_type"), "blank_type"))
    return methods.select(
        "id",
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"),
        strip_ws("name").alias("name"),
        strip_ws("method_type").alias("method_type"),
        blank_to_null("account_identifier").alias("account_identifier"),
        blank_to_null("details").alias("details"),
    )


# Reference SQL ------------------------------------------------------------------

CLEAN_ITEMS_SQL = f"""
SELECT seq, op, id, reason IS NULL AS accepted, reason AS reject_reason,
       CASE WHEN reason IS NULL THEN nm END AS name,
       CASE WHEN reason IS NULL THEN pr END AS price,
       CASE WHEN reason IS NULL THEN vt END AS vat_pct,
       CASE WHEN reason IS NULL THEN {q.blank_null('unit')} END AS unit,
       CASE WHEN reason IS NULL THEN {q.blank_null('description')} END AS description
FROM (
  SELECT *, CASE WHEN nm IS NULL THEN 'blank_name'
                 WHEN NOT {q.is_blank('price')} AND pr IS NULL THEN 'bad_price'
                 WHEN NOT {q.is_blank('vat_pct')} AND vt IS NULL THEN 'bad_vat' END AS reason
  FROM (SELECT DISTINCT ON (seq) *, {q.blank_null('name')} AS nm, {q.numeral('price', 14)} AS pr,
               {q.numeral('vat_pct', 5)} AS vt
        FROM item_changes WHERE op IN ('insert', 'update')))
"""

_CONTACT_OUT = ",\n       ".join(f"CASE WHEN nm IS NOT NULL THEN {q.blank_null(c)} END AS {c}" for c in CONTACT_FIELDS)

CLEAN_PARTIES_SQL = f"""
SELECT seq, side, op, id, nm IS NOT NULL AS accepted, CASE WHEN nm IS NULL THEN 'blank_name' END AS reject_reason,
       CASE WHEN nm IS NOT NULL THEN
         CASE WHEN {q.strip('party_type')} IN ('Company', 'individual') THEN {q.strip('party_type')} ELSE 'Company' END
       END AS party_type,
       nm AS party_name,
       {_CONTACT_OUT}
FROM (SELECT DISTINCT ON (seq) *, {q.blank_null('party_name')} AS nm FROM party_changes WHERE op IN ('insert', 'update'))
"""

CLEAN_DOC_HEADERS_SQL = f"""
SELECT seq, side, action, dd IS NOT NULL AS accepted, CASE WHEN dd IS NULL THEN 'bad_date' END AS reject_reason,
       dd AS doc_date, {q.integer('party_id')} AS party_id,
       COALESCE(upper({q.blank_null('currency_code')}), 'TRY') AS currency_code
FROM (SELECT DISTINCT ON (seq) *, {q.valid_date('doc_date')} AS dd FROM doc_submissions WHERE action IN ('create', 'edit'))
"""

EXPLODED_CTE = f"""
entries AS (
  SELECT seq, CAST(p AS INTEGER) AS position,
         item_id[p] AS e_item_id, item_name[p] AS e_name, quantity[p] AS e_qty, unit[p] AS e_unit,
         price[p] AS e_price, vat_pct[p] AS e_vat
  FROM forms, generate_series(1, GREATEST(len(item_id), len(item_name), len(quantity), len(unit), len(price), len(vat_pct))) t(p)
),
joined AS (
  SELECT e.*, {q.integer('e.e_item_id')} AS iid, i.name AS cat_name, i.unit AS cat_unit, i.price AS cat_price, i.vat_pct AS cat_vat
  FROM entries e LEFT JOIN item_master i ON i.id = {q.integer('e.e_item_id')}
),
exploded AS (
SELECT seq, position, iid AS item_id, COALESCE({q.blank_null('e_name')}, {q.blank_null('cat_name')}) AS item_name,
       COALESCE({q.numeral('e_qty', 12)}, 1)::DECIMAL(12,2) AS quantity,
       COALESCE({q.blank_null('e_unit')}, {q.blank_null('cat_unit')}, '1') AS unit,
       (CASE WHEN {q.is_blank('e_price')} THEN COALESCE(cat_price, 0) ELSE COALESCE({q.numeral('e_price', 14)}, 0) END)::DECIMAL(14,2) AS price,
       (CASE WHEN {q.is_blank('e_vat')} THEN COALESCE(cat_vat, 0) ELSE COALESCE({q.numeral('e_vat', 5)}, 0) END)::DECIMAL(5,2) AS vat_pct
FROM joined
WHERE COALESCE({q.blank_null('e_name')}, {q.blank_null('cat_name')}) IS NOT NULL
)
"""

FORMS_CTE = "forms AS (SELECT DISTINCT ON (seq) * FROM doc_submissions WHERE action IN ('create', 'edit')),"

EXPLODE_LINES_SQL = (
    "WITH " + FORMS_CTE + EXPLODED_CTE
    + "SELECT seq, position, item_id, item_name, quantity, unit, price, vat_pct FROM exploded"
)

CLEAN_EXPENSES_SQL = f"""
SELECT id, reason IS NULL AS accepted, reason AS reject_reason, dd AS expense_date, {q.strip('title')} AS title,
       {q.blank_null('category')} AS category, method_id, amount, upper({q.blank_null('currency_code')}) AS currency_code
FROM (
  SELECT e.*, {q.valid_date('e.expense_date')} AS dd,
         CASE WHEN {q.valid_date('e.expense_date')} IS NULL THEN 'bad_date'
              WHEN {q.is_blank('e.title')} THEN 'blank_title'
              WHEN e.method_id IS NULL OR e.method_id NOT IN (SELECT id FROM pay_methods) THEN 'unknown_method' END AS reason
  FROM expense_book e)
"""

CLEAN_TRANSACTIONS_SQL = f"""
SELECT id, reason IS NULL AS accepted, reason AS reject_reason, dd AS transaction_date,
       {q.strip('transaction_type')} AS transaction_type, {q.blank_null('reference_type')} AS reference_type,
       reference_id, amount, upper({q.strip('currency_code')}) AS currency_code, method_id
FROM (
  SELECT *, {q.valid_date('transaction_date')} AS dd,
         CASE WHEN {q.valid_date('transaction_date')} IS NULL THEN 'bad_date'
              WHEN {q.is_blank('transaction_type')} THEN 'blank_type'
              WHEN {q.is_blank('currency_code')} THEN 'blank_currency' END AS reason
  FROM cash_ledger)
"""

CLEAN_METHODS_SQL = f"""
SELECT id, reason IS NULL AS accepted, reason AS reject_reason, {q.strip('name')} AS name,
       {q.strip('method_type')} AS method_type, {q.blank_null('account_identifier')} AS account_identifier,
       {q.blank_null('details')} AS details
FROM (SELECT *, CASE WHEN {q.is_blank('name')} THEN 'blank_name' WHEN {q.is_blank('method_type')} THEN 'blank_type' END AS reason
      FROM pay_methods)
"""
