"""Typed scans of the stored book.

Each table is read with its declared schema, so no schema is inferred and the
Parquet reader only decodes the columns a query uses.  Files written by older
layouts lack some columns; those are added as null, except ``party_type``,
which older layouts did not have and which then means ``Company``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from billframe.functions.dates import iso_date
from billframe.schemas import ALL_SCHEMAS, DATE_COLUMNS

# What a column means in files written before it existed (SQL literals); other columns are null there.
COLUMN_DEFAULTS = {("party_master", "party_type"): "'Company'"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_schema(table: str, schema: StructType | None = None) -> StructType:
    """The declared schema, with column defaults that the Parquet reader applies per file."""
    fields = []
    for f in (schema or ALL_SCHEMAS[table]).fields:
        default = COLUMN_DEFAULTS.get((table, f.name))
        fields.append(StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": default} if default else None))
    return StructType(fields)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; files of older and newer layouts can lie side by side."""
    return spark.read.schema(scan_schema(name)).parquet(table_path(root, name))


class Book:
    """The eight stored tables of a book, read on first use.

    A job touches only the tables it needs, so only those are opened.  Frames
    can also be given directly (by table or attribute name), for instance by
    a change job that publishes new versions of some tables.
    """

    TABLES = {
        "item_master": "items",
        "party_master": "parties",
        "pay_methods": "methods",
        "currency_list": "currencies",
        "bill_headers": "headers",
        "bill_lines": "lines",
        "cash_ledger": "ledger",
        "expense_book": "expenses",
    }
    NAMES = {attr: name for name, attr in TABLES.items()}

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        self._loader = loader
        self._frames = {self.NAMES.get(k, k): v for k, v in frames.items()}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(f"no table {name}")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self.TABLES}

    def replace(self, **frames: DataFrame) -> "Book":
        out = Book(self._loader, **self._frames)
        out._frames.update({self.NAMES.get(k, k): v for k, v in frames.items()})
        return out

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Book":
        return cls(None, **tables)

    items = property(lambda self: self.table("item_master"))
    parties = property(lambda self: self.table("party_master"))
    methods = property(lambda self: self.table("pay_methods"))
    currencies = property(lambda self: self.table("currency_list"))
    headers = property(lambda self: self.table("bill_headers"))
    lines = property(lambda self: self.table("bill_lines"))
    ledger = property(lambda self: self.table("cash_ledger"))
    expenses = property(lambda self: self.table("expense_book"))


def load_book(spark: SparkSession, root: str) -> Book:
    """The book stored below ``root`` (one Parquet path per table), opened lazily."""
    return Book(lambda name: read_table(spark, root, name))


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw input table (submissions, requests, changes)."""
    return read_table(spark, root, name)


def typed_table(df: DataFrame, name: str) -> DataFrame:
    """A stored table with its date text parsed; text that is no real date becomes null."""
    column = DATE_COLUMNS.get(name)
    return df.withColumn(column, iso_date(column)) if column else df


def load_report(book: Book) -> DataFrame:
    """Rows read and rows with unusable dates, one row per stored table.

    Each table is one global aggregate with a partial count per task; the
    eight one-row results are concatenated.
    """
    parts = []
    for name in Book.TABLES:
        column = DATE_COLUMNS.get(name)
        bad = F.count_if(F.col(column).isNull()) if column else F.lit(0)
        parts.append(
            typed_table(book.table(name), name)
            .agg(F.count(F.lit(1)).alias("row_count"), bad.cast("bigint").alias("bad_dates"))
            .select(F.lit(name).alias("table"), "row_count", "bad_dates")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _load_report_sql() -> str:
    parts = []
    for name in Book.TABLES:
        col = DATE_COLUMNS.get(name)
        if col:
            valid = (
                f"CASE WHEN regexp_full_match(trim({col}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST(trim({col}) AS DATE) END"
            )
            bad = f"COUNT(*) FILTER (WHERE {valid} IS NULL)"
        else:
            bad = "0"
        parts.append(f"SELECT '{name}' AS \"table\", COUNT(*) AS row_count, CAST({bad} AS BIGINT) AS bad_dates FROM {name}")
    return "\nUNION ALL\n".join(parts)


LOAD_BOOK_SQL = _load_report_sql()
