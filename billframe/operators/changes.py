"""Applying batches of changes to the book as set-based jobs.

Each job takes the current tables and a batch of submitted changes and
returns new DataFrames: the rows to publish and the rejects with a reason.
Nothing is modified in place; publishing writes a new version (see
``sources.versions``).  Repeated deliveries of a ``seq`` count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billframe.functions.dates import iso_date
from billframe.functions.money import MONEY, zero_money
from billframe.functions.numbers import parse_decimal, parse_integer
from billframe.functions.text import blank_to_null, is_blank, strip_ws
from billframe.operators.chosen import narrowed, sent_if_few
from billframe.operators.clean import (
    clean_items,
    clean_parties,
    currency_or_default,
    doc_forms,
    explode_lines,
    first_reason,
)
from billframe.operators.groups import connected_groups
from billframe.operators.keys import (
    assign_ids,
    assign_numbers,
    number_requests,
    resolve_doc_numbers,
    snapshot_party,
)
from billframe.operators.ordering import dedupe_by, running_sum
from billframe.operators.posting import expense_postings, post_expenses, posting_changes
from billframe.operators.pricing import line_sums
from billframe.operators.settlement import restrict_to_docs, settled_amounts, settlements
from billframe.functions import sqltext as q
from billframe.operators.clean import CLEAN_ITEMS_SQL, CLEAN_PARTIES_SQL, EXPLODED_CTE
from billframe.schemas import (
    BILL_HEADERS,
    BILL_LINES,
    CONTACT_FIELDS,
    CURRENCY_LIST,
    EXPENSE_BOOK,
    ITEM_MASTER,
    PARTY_MASTER,
    PAY_METHODS,
)
from billframe.session import ensure_checkpoint_dir

HEADER_COLS = [f.name for f in BILL_HEADERS.fields]
LINE_COLS = [f.name for f in BILL_LINES.fields]


@dataclass(frozen=True)
class ChangeResult:
    """Outcome of a batch.

    ``tables`` holds tables to replace with their whole new contents.  Of other
    tables, ``removed`` holds keys (some of the table's columns) of rows that go,
    and ``added`` rows that come in after that.
    """

    summary: DataFrame
    rejects: DataFrame | None
    tables: dict[str, DataFrame] = field(default_factory=dict)
    added: dict[str, DataFrame] = field(default_factory=dict)
    removed: dict[str, DataFrame] = field(default_factory=dict)

    def after(self, name: str, before: DataFrame) -> DataFrame:
        """The contents of a table after the batch."""
        rows = self.tables.get(name, before)
        if name in self.removed:
            rows = rows.join(self.removed[name], self.removed[name].columns, "left_anti")
        return rows.unionByName(self.added[name]) if name in self.added else rows


def _line_rows(doc_lines: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Number new lines per side after every stored line id, in ``(seq, position)`` order.

    Each document's line count is prefix-summed by ``seq`` per side (chunked),
    which gives its first line id; lines inside one document are numbered by
    position.
    """
    counts = doc_lines.groupBy("side", "seq").agg(F.count(F.lit(1)).alias("_n"))
    offsets = running_sum(counts, ["side"], "seq", "_n", name="_end")
    high = stored_lines.groupBy("side").agg(F.max("id").alias("_high"))
    offsets = offsets.join(high, "side", "left").select(
        "side", "seq", (F.coalesce("_high", F.lit(0)) + F.col("_end") - F.col("_n")).alias("_base")
    )
    in_doc = Window.partitionBy("side", "seq").orderBy("position")
    return doc_lines.join(offsets, ["side", "seq"]).withColumn(
        "id", (F.col("_base") + F.row_number().over(in_doc)).cast("bigint")
    ).drop("_base")


def _forms_with_lines(forms: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean lines of the forms, written once, and per-form line count and totals."""
    lines = explode_lines(forms.drop("side"), items).join(forms.select("seq", "side"), "seq").checkpoint()
    sums = line_sums(lines.withColumnRenamed("seq", "doc_id")).withColumnRenamed("doc_id", "seq")
    return lines, sums


def _with_totals(rows: DataFrame, sums: DataFrame) -> DataFrame:
    return (
        rows.join(sums.drop("side"), "seq", "left")
        .withColumn("line_count", F.coalesce("line_count", F.lit(0)).cast("int"))
        .withColumn("subtotal", F.coalesce("subtotal", zero_money()))
        .withColumn("vat_total", F.coalesce("vat_total", zero_money()))
        .withColumn("total", F.coalesce("total", zero_money()))
    )


def ingest_documents(
    submissions: DataFrame,
    headers: DataFrame,
    lines: DataFrame,
    parties: DataFrame,
    items: DataFrame,
    default_code: str,
    salt: str = "",
) -> ChangeResult:
    """Number, price and append new documents from create submissions.

    A create is rejected when its date is not a valid ``yyyy-MM-dd`` date.
    Accepted creates get the next ids of their side in ``seq`` order and keep
    their requested number unless a stored document of the side or an earlier
    accepted create holds it.  Every step is deterministic (copies of a
    ``seq`` are identical, new numbers derive from the row key), so the
    summary, headers and lines can be computed separately and still agree.
    """
    ensure_checkpoint_dir(submissions.sparkSession)
    creates = doc_forms(submissions, ("create",)).withColumn("_date", iso_date("doc_date")).checkpoint()
    rejects = creates.filter(F.col("_date").isNull()).select("seq", "side", F.lit("bad_date").alias("reject_reason"))
    accepted = creates.filter(F.col("_date").isNotNull())

    ids = assign_ids(accepted.select("seq", "side"), headers, ["side"], "seq")
    numbers = resolve_doc_numbers(accepted, headers, salt=salt).select("seq", "doc_number")
    party = snapshot_party(accepted, parties).drop("side")
    doc_lines, sums = _forms_with_lines(accepted, items)

    head = (
        accepted.select(
            "seq", "side", F.col("_date").alias("doc_date"), currency_or_default("currency_code", default_code).alias("currency_code"),
            F.col("submitted_at").alias("created_at"),
        )
        .join(ids.select("seq", "id"), "seq")
        .join(numbers, "seq")
        .join(party, "seq")
    )
    # The summary, the new headers and the new lines all read the header rows: write them once.
    head = _with_totals(head, sums).checkpoint()
    summary = head.select(
        "seq", "side", "id", "doc_number", "doc_date", "party_id", "party_name", "currency_code",
        "line_count", "subtotal", "vat_total", "total",
    )
    new_headers = head.select(
        *[
            F.date_format("doc_date", "yyyy-MM-dd").alias(c) if c == "doc_date" else F.col(c)
            for c in HEADER_COLS
        ]
    )
    numbered = _line_rows(doc_lines, lines).join(head.select("seq", F.col("id").alias("doc_id")), "seq")
    new_lines = numbered.select(*LINE_COLS)
    return ChangeResult(summary, rejects, added={"bill_headers": new_headers, "bill_lines": new_lines})


def edit_documents(
    submissions: DataFrame,
    headers: DataFrame,
    lines: DataFrame,
    ledger: DataFrame,
    parties: DataFrame,
    items: DataFrame,
    default_code: str,
) -> ChangeResult:
    """Overwrite edited headers, replace all their lines and keep their payments.

    When one document has several accepted edits the highest ``seq`` wins.
    A document keeps the number its edit asks for unless another stored
    document or an earlier edit holds it; otherwise it gets a new one.
    The result shows the new totals against what the ledger has settled, so
    an edit can leave a document overpaid.
    """
    ensure_checkpoint_dir(submissions.sparkSession)
    edits = doc_forms(submissions, ("edit",)).withColumn("_date", iso_date("doc_date")).checkpoint()
    stored = headers.select("side", F.col("id").alias("doc_id"), "created_at")
    stored = narrowed(stored, edits.select("side", "doc_id")).dropDuplicates(["side", "doc_id"])
    j = edits.join(stored.withColumn("_known", F.lit(True)), ["side", "doc_id"], "left")
    reason = first_reason((F.col("_known").isNull(), "unknown_document"), (F.col("_date").isNull(), "bad_date"))
    j = j.withColumn("_reason", reason)
    rejects = j.filter(F.col("_reason").isNotNull()).select("seq", "side", "doc_id", F.col("_reason").alias("reject_reason"))
    accepted = j.filter(F.col("_reason").isNull())
    last = accepted.groupBy("side", "doc_id").agg(F.max("seq").alias("seq"))
    winners = accepted.join(last, ["side", "doc_id", "seq"], "left_semi").checkpoint()

    numbers = resolve_doc_numbers(winners, headers, kept_only=True).select("seq", "doc_number")
    party = snapshot_party(winners, parties).drop("side")
    doc_lines, sums = _forms_with_lines(winners, items)
    _, _, touched_ledger = restrict_to_docs(sent_if_few(winners.select("side", "doc_id")), headers, lines, ledger)
    paid = settled_amounts(touched_ledger).select("side", "doc_id", F.col("settled").alias("paid"))

    head = (
        winners.select(
            "seq", "side", "doc_id", F.col("_date").alias("doc_date"),
            currency_or_default("currency_code", default_code).alias("currency_code"), "created_at",
        )
        .join(numbers, "seq")
        .join(party, "seq")
        .join(paid, ["side", "doc_id"], "left")
        .withColumn("paid", F.coalesce("paid", zero_money()))
    )
    head = _with_totals(head, sums).withColumn(
        "outstanding", F.greatest(F.col("total") - F.col("paid"), F.lit(0)).cast(MONEY)
    ).checkpoint()
    summary = head.select(
        "side", F.col("doc_id").alias("id"), "seq", "doc_number", "doc_date", "party_id", "currency_code",
        "line_count", "subtotal", "vat_total", "total", "paid", "outstanding",
    )
    replaced = head.select(
        *[
            F.col("doc_id").alias("id") if c == "id"
            else F.date_format("doc_date", "yyyy-MM-dd").alias(c) if c == "doc_date"
            else F.col(c)
            for c in HEADER_COLS
        ]
    )
    edited = head.select("side", F.col("doc_id").alias("id"))
    numbered = _line_rows(doc_lines, lines).join(head.select("seq", "doc_id"), "seq")
    return ChangeResult(
        summary,
        rejects,
        added={"bill_headers": replaced, "bill_lines": numbered.select(*LINE_COLS)},
        removed={"bill_headers": edited, "bill_lines": edited.withColumnRenamed("id", "doc_id")},
    )


def delete_documents(submissions: DataFrame, headers: DataFrame, lines: DataFrame, ledger: DataFrame) -> ChangeResult:
    """Remove documents and their lines; their ledger rows stay as orphans."""
    ensure_checkpoint_dir(submissions.sparkSession)
    targets = (
        doc_forms(submissions, ("delete",))
        .groupBy("side", "doc_id")
        .agg(F.min("seq").alias("seq"))
        .checkpoint()
    )
    stored = headers.select("side", F.col("id").alias("doc_id"), "doc_number")
    stored = narrowed(stored, targets.select("side", "doc_id")).dropDuplicates(["side", "doc_id"])
    found = targets.join(stored, ["side", "doc_id"]).checkpoint()
    rejects = targets.join(found, ["side", "doc_id"], "left_anti").select(
        "seq", "side", "doc_id", F.lit("unknown_document").alias("reject_reason")
    )
    _, found_lines, found_ledger = restrict_to_docs(sent_if_few(found.select("side", "doc_id")), headers, lines, ledger)
    line_counts = found_lines.groupBy("side", "doc_id").agg(F.count(F.lit(1)).alias("lines_removed"))
    kept = settled_amounts(found_ledger).select(
        "side", "doc_id", F.col("payments").alias("ledger_rows_kept"), F.col("settled").alias("settled_kept")
    )
    summary = (
        found.join(line_counts, ["side", "doc_id"], "left")
        .join(kept, ["side", "doc_id"], "left")
        .select(
            "side",
            F.col("doc_id").alias("id"),
            "doc_number",
            F.coalesce("lines_removed", F.lit(0)).cast("bigint").alias("lines_removed"),
            F.coalesce("ledger_rows_kept", F.lit(0)).cast("bigint").alias("ledger_rows_kept"),
            F.coalesce("settled_kept", zero_money()).alias("settled_kept"),
        )
    )
    gone = found.select("side", "doc_id")
    return ChangeResult(summary, rejects, removed={"bill_headers": gone.withColumnRenamed("doc_id", "id"), "bill_lines": gone})


def delete_expenses(expenses: DataFrame, ledger: DataFrame, ids: DataFrame) -> ChangeResult:
    """Remove the chosen expenses (column ``id``) and their expense postings."""
    chosen = ids.select("id").distinct()
    removed = expenses.join(chosen, "id", "left_semi")
    posts = expense_postings(ledger).join(
        removed.select(F.col("id").alias("reference_id")), "reference_id", "left_semi"
    )
    counts = posts.groupBy(F.col("reference_id").alias("id")).agg(F.count(F.lit(1)).alias("postings_removed"))
    summary = removed.join(counts, "id", "left").select(
        "id", "expense_number", F.coalesce("postings_removed", F.lit(0)).cast("bigint").alias("postings_removed")
    )
    return ChangeResult(
        summary,
        chosen.join(expenses.select("id"), "id", "left_anti").withColumn("reject_reason", F.lit("unknown_expense")),
        removed={"expense_book": removed.select("id"), "cash_ledger": posts.select("id")},
    )


def delete_transactions(ledger: DataFrame, headers: DataFrame, lines: DataFrame, ids: DataFrame) -> ChangeResult:
    """Remove the chosen ledger rows (column ``id``) and show the balances they reopen."""
    ensure_checkpoint_dir(ledger.sparkSession)
    chosen = ids.select("id").distinct().checkpoint()
    sent = sent_if_few(chosen)
    removed = ledger.join(sent, "id", "left_semi").checkpoint()
    touched = (
        settlements(removed)
        .filter(F.col("reference_id").isNotNull())
        .select("side", F.col("reference_id").alias("id"))
        .distinct()
        .checkpoint()
    )
    keys = sent_if_few(touched.withColumnRenamed("id", "doc_id"))
    touched_headers, touched_lines, touched_before = restrict_to_docs(keys, headers, lines, ledger)
    touched_after = touched_before.join(sent, "id", "left_anti")
    before = settled_amounts(touched_before).select("side", F.col("doc_id").alias("id"), F.col("settled").alias("paid_before"))
    after = settled_amounts(touched_after).select("side", F.col("doc_id").alias("id"), F.col("settled").alias("paid_after"))
    totals = line_sums(touched_lines).select("side", F.col("doc_id").alias("id"), "total")
    stored = touched_headers.select("side", "id").dropDuplicates(["side", "id"])
    summary = (
        touched.join(stored, ["side", "id"])
        .join(totals, ["side", "id"], "left")
        .join(before, ["side", "id"], "left")
        .join(after, ["side", "id"], "left")
        .select(
            "side",
            "id",
            F.coalesce("paid_before", zero_money()).alias("paid_before"),
            F.coalesce("paid_after", zero_money()).alias("paid_after"),
            F.greatest(F.coalesce("total", zero_money()) - F.coalesce("paid_after", zero_money()), F.lit(0))
            .cast(MONEY)
            .alias("outstanding_after"),
        )
    )
    unknown = chosen.join(removed.select("id"), "id", "left_anti").withColumn("reject_reason", F.lit("unknown_transaction"))
    return ChangeResult(summary, unknown, removed={"cash_ledger": removed.select("id")})


def _latest_update(cleaned: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Per key, the fields of the accepted update with the highest ``seq``."""
    return (
        cleaned.filter((F.col("op") == "update") & F.col("accepted"))
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*fields), F.col("seq")).alias("_upd"))
    )


def master_state(table: DataFrame) -> DataFrame:
    """A master table as change state: every row ``stored`` and not ``deleted``."""
    return table.withColumn("stored", F.lit(True)).withColumn("deleted", F.lit(False))


def published(state: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of a change state that readers see."""
    return state.filter(~F.col("deleted")).select(*columns)


def apply_master_batch(
    state: DataFrame,
    changes: DataFrame,
    cleaned: DataFrame,
    keys: list[str],
    fields: list[str],
    id_parts: list[str],
    number_kind: str | None,
    number_col: str | None,
    salt: str = "",
) -> tuple[DataFrame, DataFrame]:
    """Apply one batch of inserts, updates and deletes to a change state.

    Only rows that were in the master before any change (``stored``) can be
    updated or deleted, and a deleted row stays deleted (kept as a tombstone
    so its id is never reused).  Within the batch a delete is final, so any
    accepted delete removes the row; otherwise the last accepted update
    replaces the editable fields.  Accepted inserts get the next ids of their
    ``id_parts`` in ``seq`` order and, when the table has one, a fresh number.
    Returns the new state and the rejected changes.
    """
    deletes = changes.filter((F.col("op") == "delete") & F.col("id").isNotNull()).select(*keys).distinct()
    updates = _latest_update(cleaned, keys, fields)
    live = F.col("stored") & ~F.col("deleted")
    j = state.join(deletes.withColumn("_del", F.lit(True)), keys, "left").join(updates, keys, "left")
    now_deleted = F.col("deleted") | (live & F.col("_del").isNotNull())
    take_update = live & F.col("_del").isNull() & F.col("_upd").isNotNull()
    cols = []
    for c in state.columns:
        if c in fields:
            cols.append(F.when(take_update, F.col("_upd." + c)).otherwise(F.col(c)).alias(c))
        elif c == "deleted":
            cols.append(now_deleted.alias("deleted"))
        else:
            cols.append(F.col(c))
    kept = j.select(*cols)

    inserts = cleaned.filter((F.col("op") == "insert") & F.col("accepted")).drop("id")
    with_ids = assign_ids(inserts, state, id_parts, "seq")
    if number_kind is not None:
        numbers = assign_numbers(
            number_requests(inserts, number_kind), state.select(F.col(number_col).alias("number")), salt=salt
        )
        with_ids = with_ids.join(numbers.select("seq", F.col("number").alias(number_col)), "seq")
    added = with_ids.select(
        *[
            F.col("changed_at").alias(c) if c == "created_at"
            else F.lit(False).alias(c) if c in ("stored", "deleted")
            else F.col(c)
            for c in state.columns
        ]
    )
    rejects = cleaned.filter(~F.col("accepted")).select(
        "seq", "op", *[k for k in keys if k != "id"], "id", "reject_reason"
    )
    return kept.unionByName(added, allowMissingColumns=False), rejects


ITEM_FIELDS = ["name", "price", "vat_pct", "unit", "description"]
PARTY_FIELDS = ["party_type", "party_name", *CONTACT_FIELDS]
ITEM_COLUMNS = [f.name for f in ITEM_MASTER.fields]
PARTY_COLUMNS = [f.name for f in PARTY_MASTER.fields]


def apply_item_batch(state: DataFrame, changes: DataFrame, salt: str = "") -> tuple[DataFrame, DataFrame]:
    """One batch of catalogue changes applied to a catalogue change state."""
    ensure_checkpoint_dir(changes.sparkSession)
    changes = dedupe_by(changes, ["seq"])
    cleaned = clean_items(changes).join(changes.select("seq", "changed_at"), "seq").checkpoint()
    return apply_master_batch(state, changes, cleaned, ["id"], ITEM_FIELDS, [], "item", "item_number", salt)


def apply_item_changes(items: DataFrame, changes: DataFrame, salt: str = "") -> ChangeResult:
    """The catalogue after a batch of inserts, updates and deletes applied in ``seq`` order."""
    state, rejects = apply_item_batch(master_state(items), changes, salt)
    catalogue = published(state, ITEM_COLUMNS)
    return ChangeResult(catalogue, rejects, {"item_master": catalogue})


def apply_party_changes(parties: DataFrame, changes: DataFrame, salt: str = "") -> ChangeResult:
    """The party table after a batch of inserts, updates and deletes per ``(side, id)``."""
    ensure_checkpoint_dir(changes.sparkSession)
    changes = dedupe_by(changes, ["seq"])
    cleaned = clean_parties(changes).join(changes.select("seq", "changed_at"), "seq").checkpoint()
    state = master_state(parties.dropDuplicates(["side", "id"]))
    state, rejects = apply_master_batch(
        state, changes, cleaned, ["side", "id"], PARTY_FIELDS, ["side"], "party", "party_number", salt
    )
    table = published(state, PARTY_COLUMNS)
    return ChangeResult(table, rejects, {"party_master": table})


# Payment methods, currencies and expenses ------------------------------------------

METHOD_FIELDS = ["name", "method_type", "account_identifier", "details"]
CURRENCY_FIELDS = ["code", "name", "symbol", "is_crypto"]
EXPENSE_FIELDS = ["expense_date", "title", "category", "method_id", "amount", "currency_code", "notes"]


def _batch(state: DataFrame, changes: DataFrame, cleaned: DataFrame, fields, number_kind=None, number_col=None):
    cleaned = cleaned.join(changes.select("seq", "changed_at"), "seq").checkpoint()
    return apply_master_batch(state, changes, cleaned, ["id"], fields, [], number_kind, number_col)


def apply_method_changes(methods: DataFrame, changes: DataFrame) -> ChangeResult:
    """Payment methods after a batch of changes (``seq, op, id``, the fields as text, ``changed_at``).

    Name and type are required; blank optional fields become null.  Deletes
    do not touch the ledger rows or expenses that name the method.
    """
    ensure_checkpoint_dir(changes.sparkSession)
    changes = dedupe_by(changes, ["seq"])
    rows = changes.filter(F.col("op").isin("insert", "update"))
    reason = first_reason((is_blank("name"), "blank_name"), (is_blank("method_type"), "blank_type"))
    ok = reason.isNull()
    cleaned = rows.select(
        "seq", "op", "id", ok.alias("accepted"), reason.alias("reject_reason"),
        F.when(ok, strip_ws("name")).alias("name"), F.when(ok, strip_ws("method_type")).alias("method_type"),
        F.when(ok, blank_to_null("account_identifier")).alias("account_identifier"),
        F.when(ok, blank_to_null("details")).alias("details"),
    )
    state, rejects = _batch(master_state(methods), changes, cleaned, METHOD_FIELDS)
    table = published(state, [f.name for f in PAY_METHODS.fields])
    return ChangeResult(table, rejects, {"pay_methods": table})


def _rejected_for_code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk claims on currency codes in order and give the ``seq`` of those refused.

    Claims of one group come one after another; what another group holds doesn't
    matter to them.  ``None`` stands for a currency inserted by the batch, which
    later changes cannot move.
    """
    holders: dict[str, set[int | None]] = {}
    code_of: dict[int, str] = {}
    for batch in batches:
        refused = []
        for seq, op, currency, code in batch[["seq", "op", "id", "code"]].itertuples(index=False):
            if op == "insert":
                currency = None
            elif op == "delete":
                holders.get(code_of.pop(currency), set()).discard(currency)
                continue
            held = holders.setdefault(code, set())
            if op == "insert" and held or op == "update" and held - {currency}:
                refused.append(seq)
                continue
            if currency is not None:
                holders.get(code_of.get(currency), set()).discard(currency)
                code_of[currency] = code
            held.add(currency)
        yield pd.DataFrame({"seq": pd.Series(refused, dtype="int64")})


def _taken_codes(currencies: DataFrame, changes: DataFrame, valid: DataFrame) -> DataFrame:
    """The ``seq`` of valid inserts and updates whose code another currency holds at that moment.

    A code that no stored currency ever holds or asks for goes to its first
    insert.  Whether a change to any other code stands depends on all changes
    before it, so these narrow rows are sorted and walked one after another:
    the updates of a stored currency up to its deletion, and inserts of the
    codes that they touch.
    """
    stored = currencies.select("id", F.upper(strip_ws("code")).alias("code"))
    deletes = changes.filter(F.col("op") == "delete").join(stored, "id", "left_semi")
    deleted = deletes.groupBy("id").agg(F.min("seq").alias("_end"))
    updates = (
        valid.filter(F.col("op") == "update").join(stored.select("id"), "id", "left_semi").join(deleted, "id", "left")
        .filter(F.col("_end").isNull() | (F.col("seq") < F.col("_end")))
    )
    inserts = valid.filter(F.col("op") == "insert")
    contested = stored.select("code").unionByName(updates.select("code")).distinct()
    free = inserts.join(contested, "code", "left_anti")
    firsts = free.groupBy("code").agg(F.min("seq").alias("_first"))
    late = free.join(firsts, "code").filter(F.col("seq") > F.col("_first")).select("seq")

    walk = (
        stored.select(F.lit(0).cast("bigint").alias("seq"), F.lit("stored").alias("op"), "id", "code")
        .unionByName(updates.select("seq", "op", "id", "code"))
        .unionByName(deleted.select(F.col("_end").alias("seq"), F.lit("delete").alias("op"), "id", F.lit("").alias("code")))
        .unionByName(inserts.join(contested, "code", "left_semi").select("seq", "op", F.lit(0).cast("bigint").alias("id"), "code"))
    )
    # A currency connects the code it has with those that its updates ask for.
    asked = updates.select("id", F.col("code").alias("a")).join(stored.select("id", F.col("code").alias("b")), "id").select("a", "b")
    groups = connected_groups(asked.filter("a IS NOT NULL AND b IS NOT NULL")).withColumnRenamed("node", "code")
    ends = deleted.join(stored, "id").select(F.col("id").alias("_gone"), F.col("code").alias("_of"))
    walk = (
        walk.join(ends, (F.col("op") == "delete") & (F.col("id") == F.col("_gone")), "left")
        .withColumn("_key", F.coalesce("_of", "code"))
        .join(groups.withColumnRenamed("code", "_key"), "_key", "left")
        .select(F.coalesce("first", "_key").alias("group"), "seq", "op", "id", "code")
        .repartition("group")
        .sortWithinPartitions("group", F.col("op") != "stored", "seq")
    )
    return late.unionByName(walk.mapInPandas(_rejected_for_code, "seq bigint"))


def apply_currency_changes(currencies: DataFrame, changes: DataFrame) -> ChangeResult:
    """Currencies after a batch of changes applied in ``seq`` order; codes are upper-cased and stay unique.

    An insert or update is rejected when its code or name is blank, or when
    another currency holds the code at that moment.  A code that an earlier
    delete or update gave up is free again.
    """
    ensure_checkpoint_dir(changes.sparkSession)
    changes = dedupe_by(changes, ["seq"])
    rows = changes.filter(F.col("op").isin("insert", "update")).withColumn("_code", F.upper(blank_to_null("code")))
    valid = rows.filter(F.col("_code").isNotNull() & ~is_blank("name")).select("seq", "op", "id", F.col("_code").alias("code"))
    taken = _taken_codes(currencies, changes, valid).withColumn("_taken", F.lit(True))
    j = rows.join(taken, "seq", "left")
    reason = first_reason(
        (F.col("_code").isNull(), "blank_code"), (is_blank("name"), "blank_name"), (F.col("_taken").isNotNull(), "duplicate_code")
    )
    ok = reason.isNull()
    cleaned = j.select(
        "seq", "op", "id", ok.alias("accepted"), reason.alias("reject_reason"),
        F.when(ok, F.col("_code")).alias("code"), F.when(ok, strip_ws("name")).alias("name"),
        F.when(ok, blank_to_null("symbol")).alias("symbol"),
        F.when(ok, F.coalesce("is_crypto", F.lit(False))).alias("is_crypto"),
    )
    state, rejects = _batch(master_state(currencies), changes, cleaned, CURRENCY_FIELDS)
    table = published(state, [f.name for f in CURRENCY_LIST.fields])
    return ChangeResult(table, rejects, {"currency_list": table})


def apply_expense_changes(expenses: DataFrame, changes: DataFrame, methods: DataFrame, salt: str = "") -> ChangeResult:
    """Expenses after a batch of changes; new expenses get ``EXP-`` numbers.

    Date, title and an existing method are required; a bad amount is 0.
    ``post_expense_changes`` keeps the ledger in line as well.
    """
    ensure_checkpoint_dir(changes.sparkSession)
    changes = dedupe_by(changes, ["seq"])
    known = methods.select(F.col("id").alias("_mid")).distinct().withColumn("_known", F.lit(True))
    rows = (
        changes.filter(F.col("op").isin("insert", "update"))
        .withColumn("_mid", parse_integer("method_id"))
        .join(known, "_mid", "left")
    )
    d = iso_date("expense_date")
    reason = first_reason(
        (d.isNull(), "bad_date"), (is_blank("title"), "blank_title"), (F.col("_known").isNull(), "unknown_method")
    )
    ok = reason.isNull()
    cleaned = rows.select(
        "seq", "op", "id", ok.alias("accepted"), reason.alias("reject_reason"),
        F.when(ok, F.date_format(d, "yyyy-MM-dd")).alias("expense_date"),
        F.when(ok, strip_ws("title")).alias("title"),
        F.when(ok, blank_to_null("category")).alias("category"),
        F.when(ok, F.col("_mid")).alias("method_id"),
        F.when(ok, F.coalesce(parse_decimal("amount", 18, 2), F.lit(0).cast("decimal(18,2)"))).alias("amount"),
        F.when(ok, F.upper(blank_to_null("currency_code"))).alias("currency_code"),
        F.when(ok, blank_to_null("notes")).alias("notes"),
    )
    state, rejects = _batch(master_state(expenses), changes, cleaned, EXPENSE_FIELDS, "expense", "expense_number")
    table = published(state, [f.name for f in EXPENSE_BOOK.fields])
    return ChangeResult(table, rejects, {"expense_book": table})


def post_expense_changes(
    expenses: DataFrame, changes: DataFrame, methods: DataFrame, ledger: DataFrame, default_code: str
) -> ChangeResult:
    """Apply expense changes and write them to the ledger.

    Updated and new expenses get their postings updated or added, those of
    deleted expenses go, and all other ledger rows stay as they are.  The
    summary shows every expense with the number and sum of its postings.
    """
    result = apply_expense_changes(expenses, changes, methods)
    table = result.summary.checkpoint()
    # A change that altered nothing must not touch postings either, so the accepted updates decide, not a comparison of rows.
    # An update can name an id that only an insert of the same batch gets; it has changed nothing then.
    rejected = result.rejects.select("seq")
    updates = dedupe_by(changes, ["seq"]).filter(F.col("op") == "update").join(rejected, "seq", "left_anti").select("id")
    updated = table.join(updates.join(expenses.select("id"), "id", "left_semi"), "id", "left_semi")
    inserted = table.join(expenses.select("id"), "id", "left_anti")
    changed = updated.unionByName(inserted)
    deleted = expenses.join(table.select("id"), "id", "left_anti").select(F.col("id").alias("reference_id"))
    gone = expense_postings(ledger).join(deleted, "reference_id", "left_semi").select("id")
    outdated, rows = posting_changes(ledger, post_expenses(changed, ledger, default_code).checkpoint(), changed)
    ledger_changes = ChangeResult(
        table, None, added={"cash_ledger": rows.checkpoint()}, removed={"cash_ledger": gone.unionByName(outdated).checkpoint()}
    )
    new_ledger = ledger_changes.after("cash_ledger", ledger)
    posted = expense_postings(new_ledger).groupBy(F.col("reference_id").alias("id")).agg(
        F.count(F.lit(1)).alias("postings"), F.sum("amount").cast(MONEY).alias("posted")
    )
    summary = table.drop("currency_code").join(posted, "id", "left").withColumns(
        {"postings": F.coalesce("postings", F.lit(0)).cast("bigint"), "posted": F.coalesce("posted", zero_money())}
    )
    return ChangeResult(summary, result.rejects, {"expense_book": table}, ledger_changes.added, ledger_changes.removed)


# Reference SQL --------------------------------------------------------------------

DELETE_DOCUMENTS_SQL = """
WITH targets AS (
  SELECT side, doc_id, MIN(seq) AS seq FROM doc_submissions WHERE action = 'delete' GROUP BY side, doc_id
),
found AS (
  SELECT t.side, t.doc_id, (SELECT MIN(h.doc_number) FROM bill_headers h WHERE h.side = t.side AND h.id = t.doc_id) AS doc_number
  FROM targets t WHERE EXISTS (SELECT 1 FROM bill_headers h WHERE h.side = t.side AND h.id = t.doc_id)
)
SELECT f.side, f.doc_id AS id, f.doc_number,
       (SELECT COUNT(*) FROM bill_lines l WHERE l.side = f.side AND l.doc_id = f.doc_id) AS lines_removed,
       (SELECT COUNT(*) FROM cash_ledger c WHERE c.reference_id = f.doc_id
          AND ((f.side = 'sale' AND c.transaction_type = 'invoice_receipt' AND c.reference_type = 'invoice')
            OR (f.side = 'purchase' AND c.transaction_type = 'purchase_payment' AND c.reference_type = 'purchase'))) AS ledger_rows_kept,
       COALESCE((SELECT SUM(c.amount) FROM cash_ledger c WHERE c.reference_id = f.doc_id
          AND ((f.side = 'sale' AND c.transaction_type = 'invoice_receipt' AND c.reference_type = 'invoice')
            OR (f.side = 'purchase' AND c.transaction_type = 'purchase_payment' AND c.reference_type = 'purchase'))), 0)::DECIMAL(28,8)
         AS settled_kept
FROM found f
"""

# Every column of an edit except the document number, whose generated digits are open.
EDIT_DOCUMENTS_WITHOUT_NUMBER_SQL = (
    f"""
WITH edits AS (SELECT DISTINCT ON (seq) *, {q.valid_date('doc_date')} AS dd FROM doc_submissions WHERE action = 'edit'),
accepted AS (
  SELECT e.* FROM edits e
  WHERE e.dd IS NOT NULL AND EXISTS (SELECT 1 FROM bill_headers h WHERE h.side = e.side AND h.id = e.doc_id)
),
forms AS (SELECT a.* FROM accepted a WHERE a.seq = (SELECT MAX(b.seq) FROM accepted b WHERE b.side = a.side AND b.doc_id = a.doc_id)),
"""
    + EXPLODED_CTE.rstrip()
    + f""",
sums AS (
  SELECT seq, COUNT(*) AS line_count, SUM(quantity * price) AS subtotal, SUM(quantity * price * vat_pct * 0.01) AS vat_total
  FROM exploded GROUP BY seq
),
paid AS (
  SELECT CASE WHEN transaction_type = 'invoice_receipt' THEN 'sale' ELSE 'purchase' END AS side, reference_id AS doc_id,
         SUM(amount) AS paid
  FROM cash_ledger WHERE reference_id IS NOT NULL
    AND ((transaction_type = 'invoice_receipt' AND reference_type = 'invoice')
      OR (transaction_type = 'purchase_payment' AND reference_type = 'purchase'))
  GROUP BY 1, 2
),
result AS (
  SELECT f.side, f.doc_id AS id, f.seq,
         f.dd AS doc_date, {q.integer('f.party_id')} AS party_id,
         COALESCE(upper({q.blank_null('f.currency_code')}), 'TRY') AS currency_code,
         CAST(COALESCE(s.line_count, 0) AS INTEGER) AS line_count,
         COALESCE(s.subtotal, 0)::DECIMAL(28,8) AS subtotal, COALESCE(s.vat_total, 0)::DECIMAL(28,8) AS vat_total,
         (COALESCE(s.subtotal, 0) + COALESCE(s.vat_total, 0))::DECIMAL(28,8) AS total,
         COALESCE(p.paid, 0)::DECIMAL(28,8) AS paid
  FROM forms f LEFT JOIN sums s USING (seq) LEFT JOIN paid p ON p.side = f.side AND p.doc_id = f.doc_id
)
SELECT side, id, seq, doc_date, party_id, currency_code, line_count, subtotal, vat_total, total, paid,
       GREATEST(total - paid, 0)::DECIMAL(28,8) AS outstanding
FROM result"""
)

# Every ingest column except the document number, whose generated digits are open.
INGEST_DOCUMENTS_WITHOUT_NUMBER_SQL = (
    f"""
WITH creates AS (SELECT DISTINCT ON (seq) *, {q.valid_date('doc_date')} AS dd FROM doc_submissions WHERE action = 'create'),
forms AS (SELECT * FROM creates WHERE dd IS NOT NULL),
"""
    + EXPLODED_CTE.rstrip()
    + f""",
sums AS (
  SELECT seq, COUNT(*) AS line_count, SUM(quantity * price) AS subtotal, SUM(quantity * price * vat_pct * 0.01) AS vat_total
  FROM exploded GROUP BY seq
),
parties AS (SELECT DISTINCT ON (side, id) * FROM party_master)
SELECT f.seq, f.side,
       (COALESCE((SELECT MAX(h.id) FROM bill_headers h WHERE h.side = f.side), 0)
        + ROW_NUMBER() OVER (PARTITION BY f.side ORDER BY f.seq))::BIGINT AS id,
       f.dd AS doc_date, {q.integer('f.party_id')} AS party_id,
       COALESCE({q.blank_null('f.party_name')}, {q.blank_null('p.party_name')}) AS party_name,
       COALESCE(upper({q.blank_null('f.currency_code')}), 'TRY') AS currency_code,
       CAST(COALESCE(s.line_count, 0) AS INTEGER) AS line_count,
       COALESCE(s.subtotal, 0)::DECIMAL(28,8) AS subtotal, COALESCE(s.vat_total, 0)::DECIMAL(28,8) AS vat_total,
       (COALESCE(s.subtotal, 0) + COALESCE(s.vat_total, 0))::DECIMAL(28,8) AS total
FROM forms f LEFT JOIN sums s USING (seq) LEFT JOIN parties p ON p.side = f.side AND p.id = {q.integer('f.party_id')}
"""
)

# Requested numbers an accepted create keeps: held by no stored document of the side and by no earlier accepted create.
INGEST_KEPT_NUMBERS_SQL = f"""
WITH creates AS (
  SELECT DISTINCT ON (seq) seq, side, {q.blank_null('doc_number')} AS requested FROM doc_submissions
  WHERE action = 'create' AND {q.valid_date('doc_date')} IS NOT NULL)
SELECT seq, requested FROM creates c
WHERE requested IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bill_headers h WHERE h.side = c.side AND h.doc_number = c.requested)
  AND NOT EXISTS (SELECT 1 FROM creates d WHERE d.side = c.side AND d.requested = c.requested AND d.seq < c.seq)
"""


def _master_changes_sql(table, changes, cleaned_sql, keys, fields, number, id_part):
    key_join = " AND ".join(f"u.{k} = m.{k}" for k in keys)
    del_match = " AND ".join(f"d.{k} = m.{k}" for k in keys)
    part = f"PARTITION BY {id_part} " if id_part else ""
    high = (
        f"(SELECT COALESCE(MAX(x.id), 0) FROM {table} x WHERE x.{id_part} = c.{id_part})" if id_part
        else f"(SELECT COALESCE(MAX(x.id), 0) FROM {table} x)"
    )
    pick = ", ".join(f"CASE WHEN u.seq IS NOT NULL THEN u.{f} ELSE m.{f} END AS {f}" for f in fields)
    key_list = ", ".join(keys)
    return f"""
WITH ch AS (SELECT DISTINCT ON (seq) * FROM {changes}),
cleaned AS (SELECT c.*, ch.changed_at FROM ({cleaned_sql}) c JOIN ch USING (seq)),
dels AS (SELECT DISTINCT {key_list} FROM ch WHERE op = 'delete' AND id IS NOT NULL),
upd AS (SELECT DISTINCT ON ({key_list}) * FROM cleaned WHERE op = 'update' AND accepted ORDER BY {key_list}, seq DESC),
masters AS (SELECT DISTINCT ON ({key_list}) * FROM {table})
SELECT {", ".join("m." + k for k in keys)}, m.{number}, {pick}, m.created_at
FROM masters m LEFT JOIN upd u ON {key_join}
WHERE NOT EXISTS (SELECT 1 FROM dels d WHERE {del_match})
UNION ALL
SELECT {"c." + id_part + ", " if id_part else ""}({high} + ROW_NUMBER() OVER ({part}ORDER BY c.seq))::BIGINT AS id,
       NULL AS {number}, {", ".join("c." + f for f in fields)}, c.changed_at AS created_at
FROM cleaned c WHERE c.op = 'insert' AND c.accepted
"""


# The catalogue after the change batch, with null item numbers for inserted items (their digits are open).
APPLY_ITEM_CHANGES_WITHOUT_NEW_NUMBERS_SQL = _master_changes_sql(
    "item_master", "item_changes", CLEAN_ITEMS_SQL, ["id"], ITEM_FIELDS, "item_number", None
)

# The party table after the change batch, with null party numbers for inserted parties.
APPLY_PARTY_CHANGES_WITHOUT_NEW_NUMBERS_SQL = _master_changes_sql(
    "party_master", "party_changes", CLEAN_PARTIES_SQL, ["side", "id"], PARTY_FIELDS, "party_number", "side"
)
