"""Taking another business's book into this one.

Incoming ids move by one distance per table, so references follow by the same
addition and no table has to be joined for them.  The distance is chosen so that
neither book's broken references meet a record of the other.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billframe.functions.text import strip_ws
from billframe.operators.changes import ChangeResult
from billframe.operators.keys import assign_numbers, number_requests
from billframe.operators.settlement import EXPENSE_TAGS, REFERENCE_TYPE, doc_balances
from billframe.session import ensure_checkpoint_dir
from billframe.sources.book import Book

#: By table, the columns that refer to records of another one.
REFERENCES = {
    "bill_headers": {"party_id": "party_master"},
    "bill_lines": {"doc_id": "bill_headers", "item_id": "item_master"},
    "cash_ledger": {"method_id": "pay_methods"},
    "expense_book": {"method_id": "pay_methods"},
}
#: What ``reference_id`` of a ledger row refers to, by its ``reference_type``.
LEDGER_REFERENCES = {kind: "bill_headers" for kind in REFERENCE_TYPE.values()} | {EXPENSE_TAGS[1]: "expense_book"}
#: By table, the kind of number its records carry, and the column.
NUMBERS = {
    "item_master": ("item", "item_number"),
    "party_master": ("party", "party_number"),
    "bill_headers": ("doc", "doc_number"),
    "expense_book": ("expense", "expense_number"),
}
#: References beyond this are slips that need no room of their own.
FAR = 1 << 53


@dataclass(frozen=True)
class Move:
    """Ids from ``low`` to ``high`` go right above ``start``, which stays free for references from elsewhere."""

    low: int
    high: int
    start: int

    def __call__(self, column: Column | str) -> Column:
        ids = F.col(column) if isinstance(column, str) else column
        inside = ids.between(F.lit(self.low), F.lit(self.high))
        return F.when(inside, ids - F.lit(self.low) + F.lit(self.start + 1)).when(ids.isNotNull(), F.lit(self.start)).cast("bigint")


def _reference_table() -> Column:
    kind = F.col("reference_type")
    return reduce(lambda out, pair: F.when(kind == pair[0], F.lit(pair[1])).otherwise(out), LEDGER_REFERENCES.items(), F.lit(None).cast("string"))


def _used_ids(book: Book) -> DataFrame:
    """``table``, ``id`` and ``refers``: every id of the book's records, and every id that its rows refer to."""
    frames = []
    for name in Book.TABLES:
        used = [(F.lit(name), "id", False), *((F.lit(other), column, True) for column, other in REFERENCES.get(name, {}).items())]
        if name == "cash_ledger":
            used.append((_reference_table(), "reference_id", True))
        each = F.array(*[F.struct(t.alias("table"), F.col(c).alias("id"), F.lit(r).alias("refers")) for t, c, r in used])
        frames.append(book.table(name).select(F.inline(each)))
    return reduce(DataFrame.unionByName, frames).filter("table is not null and id is not null")


def plan_moves(book: Book, incoming: Book) -> dict[str, Move]:
    """Where the incoming ids of each table go: the first room above the stored ids that no stored row refers to."""
    near = ~F.col("refers") | F.col("id").between(-FAR, FAR)
    spans = {r.table: (r.low, r.high) for r in _used_ids(incoming).filter(near).groupBy("table").agg(F.min("id").alias("low"), F.max("id").alias("high")).collect()}
    used = _used_ids(book)
    tops = {r.table: max(r.top, 0) for r in used.filter("not refers").groupBy("table").agg(F.max("id").alias("top")).collect()}
    rooms = {}
    for name in Book.TABLES:
        low, high = spans.get(name, (0, 0))
        rooms[name] = (low, high, tops.get(name, 0) + 1, high - low + 2)
    place = F.lit(None).cast("bigint")
    for name, (_, _, first, size) in rooms.items():
        place = F.when((F.col("table") == name) & (F.col("id") >= first), F.expr(f"(id - {first}L) div {size}L")).otherwise(place)
    taken = used.filter("refers").select("table", place.alias("place")).filter("place is not null").distinct().checkpoint()
    # Rooms are taken from 0 up to the first whose successor is free.
    last = taken.join(taken.select("table", (F.col("place") - 1).alias("place")), ["table", "place"], "left_anti").groupBy("table").agg(F.min("place").alias("last"))
    full = {r.table: r.last + 1 for r in last.join(taken.filter("place = 0"), "table").select("table", "last").collect()}
    moves = {name: Move(low, high, first + full.get(name, 0) * size) for name, (low, high, first, size) in rooms.items()}
    for name, move in moves.items():
        if move.start + move.high - move.low + 1 >= 1 << 63:
            raise ValueError(f"no room for the incoming ids of {name}")
    return moves


def _numbers(book: Book) -> DataFrame:
    """``kind``, ``side`` (empty where numbers don't depend on it), ``seq`` (the record's id) and ``number``."""
    frames = []
    for name, (kind, column) in NUMBERS.items():
        rows = book.table(name)
        side = F.col("side") if "side" in rows.columns else F.lit("")
        frames.append(rows.select(F.lit(kind).alias("kind"), side.alias("side"), F.col("id").alias("seq"), F.col(column).alias("number")))
    return reduce(DataFrame.unionByName, frames)


def _new_numbers(book: Book, incoming: Book) -> DataFrame:
    """``kind``, ``side``, ``source_id`` and ``new_number`` of incoming records whose number the book holds already."""
    stored, arriving = _numbers(book), _numbers(incoming)
    held = arriving.join(stored.select("kind", "side", "number"), ["kind", "side", "number"], "left_semi")
    held = held.dropDuplicates(["kind", "side", "seq"]).checkpoint()
    requests = reduce(DataFrame.unionByName, [number_requests(held.filter(F.col("kind") == kind), kind) for kind, _ in NUMBERS.values()])
    fresh = assign_numbers(requests, stored.select("number").unionByName(arriving.select("number")), salt="merge")
    return fresh.select("kind", F.coalesce("side", F.lit("")).alias("side"), F.col("seq").alias("source_id"), F.col("number").alias("new_number"))


def _currencies(stored: DataFrame, incoming: DataFrame, move: Move) -> DataFrame:
    """Incoming currencies with the ``new_id`` of the record that stands for their code, and whether it is ``stored``."""
    key = F.upper(strip_ws("code")).alias("_key")
    known = stored.groupBy(key).agg(F.min("id").alias("_stored"))
    first = incoming.groupBy(key).agg(F.min("id").alias("_first"))
    rows = incoming.withColumn("_key", key).join(first, "_key").join(known, "_key", "left")
    return rows.withColumn("new_id", F.coalesce("_stored", move("_first"))).withColumn("stored", F.col("_stored").isNotNull())


def merge_books(book: Book, incoming: Book) -> ChangeResult:
    """Add all records of ``incoming`` under new ids; stored rows stay as they are.

    Currencies with the same code (trimmed, upper case) are one.  Other records
    keep their number unless a stored one of the same table and side has it.  A
    reference to a record that its own book lacks names none afterwards either;
    a ledger row's reference of another type than document or expense stays as
    it is.  The summary tells which old id became which new one: ``table``,
    ``side``, ``source_id``, ``id`` and ``number_kept`` (null without numbers).
    """
    ensure_checkpoint_dir(book.headers.sparkSession)
    moves = plan_moves(book, incoming)
    fresh = _new_numbers(book, incoming).checkpoint()
    added, became = {}, []
    for name in Book.TABLES:
        rows, kept = incoming.table(name), F.lit(None).cast("boolean")
        columns = rows.columns
        side = F.col("side") if "side" in columns else F.lit(None).cast("string")
        if name == "currency_list":
            found = _currencies(book.currencies, rows, moves[name])
            added[name] = found.filter("not stored and id = _first").withColumn("id", F.col("new_id")).select(*columns)
            became.append(found.select(F.lit(name).alias("table"), side.alias("side"), F.col("id").alias("source_id"), F.col("new_id").alias("id"), kept.alias("number_kept")))
            continue
        if name in NUMBERS:
            kind, number = NUMBERS[name]
            new = fresh.filter(F.col("kind") == kind).select(F.col("side").alias("_side"), F.col("source_id").alias("id"), "new_number")
            rows = rows.withColumn("_side", F.coalesce(side, F.lit(""))).join(new, ["_side", "id"], "left")
            rows, kept = rows.withColumn(number, F.coalesce("new_number", number)), F.col("new_number").isNull()
        became.append(rows.select(F.lit(name).alias("table"), side.alias("side"), F.col("id").alias("source_id"), moves[name]("id").alias("id"), kept.alias("number_kept")))
        moved = {"id": moves[name]("id")} | {column: moves[other](column) for column, other in REFERENCES.get(name, {}).items()}
        if name == "cash_ledger":
            target, reference = _reference_table(), F.col("reference_id")
            for other in set(LEDGER_REFERENCES.values()):
                reference = F.when(target == other, moves[other]("reference_id")).otherwise(reference)
            moved["reference_id"] = reference
        added[name] = rows.withColumns(moved).select(*columns)
    return ChangeResult(reduce(DataFrame.unionByName, became).distinct(), None, added=added)


def merged_documents(became: DataFrame, book: Book) -> DataFrame:
    """One row per incoming document with its balance in the merged ``book``.

    All that can belong to these documents refers to ids from their first one
    on, so file statistics keep most of the older rows from being read.
    """
    documents = became.filter(F.col("table") == "bill_headers").select("side", "id", "source_id", "number_kept")
    first = documents.agg(F.min("id")).first()[0] or 0
    headers = book.headers.filter(F.col("id") >= first).select("side", "id", "doc_number", "party_id").dropDuplicates(["side", "id"])
    balances = doc_balances(headers, book.lines.filter(F.col("doc_id") >= first), book.ledger.filter(F.col("reference_id") >= first))
    parties = book.parties.select("side", F.col("id").alias("party_id")).distinct().withColumn("_party", F.lit(True))
    rows = balances.join(documents, ["side", "id"]).join(parties, ["side", "party_id"], "left")
    return rows.select(
        "side", "source_id", "id", "doc_number", "number_kept", F.col("_party").isNotNull().alias("party_known"),
        "line_count", "total", "paid", "outstanding",
    )
