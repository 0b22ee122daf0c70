"""Versions of the book in a folder of Parquet tables.

Layout below a store root::

    <root>/<version>/...        files written for this version, rejects and batch results included
    <root>/<version>/_manifest  per table its row count and the parts that hold it, written last
    <root>/_log/                one entry per published version

A version writes only what changed.  A table that grew is its old parts and a
new one; an untouched table is its old parts.  Where rows go or change, the id
ranges around them are written anew, and the old parts count only outside of them
(see ``parts``).  Nothing is ever overwritten, so older versions stay intact.
Publishing appends a log entry; readers take the newest one and see all changes of
a version or none.  One writer is assumed.

A store can keep the sums of all documents as one more table, ``doc_sums``.  It is
brought up to date from what a version adds and removes, and published with it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billframe.operators import upkeep
from billframe.operators.chosen import MOST_KEYS
from billframe.operators.differences import differing_records, record_differences
from billframe.schemas import VERSION_SCHEMAS
from billframe.session import ensure_checkpoint_dir
from billframe.sources.book import Book, scan_schema, table_path
from billframe.sources.parts import IDS_PER_RANGE, PART_SCHEMA, RANGE_IDS, Gap, Part, lacking, outside, ranges_to_rewrite, within

LOG_SCHEMA = "seq bigint, version string, folder string, restored_from string, created_at timestamp_ntz"
MANIFEST_SCHEMA = f"table string, row_count bigint, version string, parts array<{PART_SCHEMA}>"


class Changes(Protocol):
    """What a batch of changes does to the book."""

    summary: DataFrame
    rejects: DataFrame | None
    tables: dict[str, DataFrame]
    added: dict[str, DataFrame]
    removed: dict[str, DataFrame]


def _without(rows: DataFrame, keys: DataFrame, column: str, few: bool = False) -> DataFrame:
    """The rows that ``keys`` don't name; ``column`` is one of the keys.

    Few keys are sent to every task, and the rows stay in the files' order.  With
    more keys, both are shuffled together and only once, by ranges of ``column``.
    Either way near ids lie together, and later changes and searches by id find few
    files to read.
    """
    if few:
        return rows.join(F.broadcast(keys), keys.columns, "left_anti")
    both = rows.withColumn("_gone", F.lit(False)).unionByName(keys.dropna().withColumn("_gone", F.lit(True)), allowMissingColumns=True)
    # The key comes before the rows that it names, so no row has to wait for those behind it.
    same = Window.partitionBy(column, *[c for c in keys.columns if c != column]).orderBy(F.desc("_gone"))
    named = F.max("_gone").over(same.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return both.repartitionByRange(column).withColumn("_named", named).filter(~F.col("_named")).select(*rows.columns)


class Draft:
    """The next version in the making: batches are applied one after another and published together."""

    def __init__(self, store: BookStore, parts: dict[str, list[Part]], counts: dict[str, int]):
        self.store = store
        self.spark = store.spark
        self.seq = store._next_seq()
        self.version = f"v{self.seq:06d}-{uuid.uuid4().hex[:8]}"
        self.folder = f"{store.root}/{self.version}"
        self.parts = dict(parts)
        self.counts = dict(counts)
        self._effects: list[DataFrame] = []

    def book(self) -> Book:
        """The book with everything applied so far."""
        return Book.from_tables(self.store._frames(self.parts))

    def _write(self, frames: dict[str, DataFrame]) -> None:
        """Write each frame to its path; the jobs don't depend on each other and run side by side."""
        if frames:
            with ThreadPoolExecutor(max_workers=len(frames)) as pool:
                list(pool.map(lambda item: item[1].write.mode("errorifexists").parquet(item[0]), frames.items()))

    def _note(self, table: str, sign: int, rows: DataFrame) -> None:
        """Remember what rows mean for the kept sums of documents."""
        if "doc_sums" in self.parts:
            effect = upkeep.effects(table, rows, sign)
            if effect is not None:
                self._effects.append(effect)

    def _range_numbers(self, keys: DataFrame, table: str) -> dict[int, int]:
        """The numbers of the id ranges that ``keys`` lie in, each with its count of keys."""
        number = F.floor(F.col(RANGE_IDS[table]) / self.store.ids_per_range).cast("bigint")
        return {r[0]: r[1] for r in keys.groupBy(number).count().collect() if r[0] is not None}

    def put(self, replaced: dict[str, DataFrame], added: dict[str, DataFrame], removed: dict[str, DataFrame], step: str) -> dict[str, str]:
        """Write what a step changes; returns the path of each replaced or grown table.

        ``replaced`` holds new contents of whole tables.  ``removed`` holds keys of
        rows that go, as written tables, and ``added`` new rows, which come in
        after those have gone.
        """
        new = {name: table_path(f"{self.folder}/{step}", name) for name in (*replaced, *added)}
        frames = {new[name]: df for name, df in (replaced | added).items()}
        gaps: dict[str, tuple[Gap, ...]] = {}
        with ThreadPoolExecutor(max_workers=8) as pool:
            numbers = dict(zip(removed, pool.map(self._range_numbers, removed.values(), removed)))
        for name, keys in removed.items():
            if not numbers[name]:
                continue
            column = RANGE_IDS[name]
            few = sum(numbers[name].values()) <= MOST_KEYS
            gaps[name] = ranges_to_rewrite(self.parts[name], list(numbers[name]), self.store.ids_per_range)
            touched = self.store._frame(name, self.parts[name]).filter(within(column, gaps[name]))
            self._note(name, -1, touched.join(F.broadcast(keys) if few else keys, keys.columns, "left_semi"))
            frames[f"{self.folder}/{step}/{name}-kept"] = _without(touched, keys, column, few)
        for name in replaced:
            self._note(name, -1, self.store._frame(name, self.parts[name])) if name in self.parts else None
        self._write(frames)
        with ThreadPoolExecutor(max_workers=8) as pool:
            names = [*new, *gaps]
            written = [*new.values(), *(f"{self.folder}/{step}/{name}-kept" for name in gaps)]
            found = list(pool.map(self.store._measure, names, written))
            lost = dict(zip(gaps, pool.map(self._rows_within, gaps, gaps.values())))
        for name in gaps:
            self.counts[name] -= lost[name]
            self.parts[name] = [left for part in self.parts[name] if (left := part.without(gaps[name]))]
        for name in replaced:
            self.counts[name], self.parts[name] = 0, []
        for name, (part, rows) in zip(names, found):
            self.counts[name] += rows
            if rows or not self.parts[name]:
                self.parts[name] = [*self.parts[name], part]
        for name, path in new.items():
            self._note(name, 1, self.store._frame(name, [Part(path)]))
        return new

    def _rows_within(self, table: str, gaps: tuple[Gap, ...]) -> int:
        return self.store._frame(table, self.parts[table]).filter(within(RANGE_IDS[table], gaps)).count()

    def apply(self, batch: str, changes: Changes) -> DataFrame:
        """Write what ``changes`` does to the book, and its rejects; returns its summary as written."""
        results = {} if changes.rejects is None else {f"{self.folder}/_rejects/{batch}": changes.rejects}
        same = [name for name, df in changes.tables.items() if df is changes.summary]
        summary = f"{self.folder}/_results/{batch}"
        if not same:
            results[summary] = changes.summary
        keys = {name: f"{self.folder}/_removed/{batch}/{name}" for name in changes.removed}
        self._write(results | {path: changes.removed[name] for name, path in keys.items()})
        removed = {name: self.spark.read.schema(changes.removed[name].schema).parquet(path) for name, path in keys.items()}
        new = self.put(changes.tables, changes.added, removed, batch)
        return self.spark.read.parquet(new[same[0]] if same else summary)

    def keep_sums(self) -> None:
        """Keep the sums of documents from now on; nothing to do if the store keeps them already."""
        if "doc_sums" not in self.parts:
            book = self.book()
            self.put({"doc_sums": upkeep.doc_sums(book.headers, book.lines, book.ledger)}, {}, {}, "sums")

    def _update_sums(self) -> None:
        path = f"{self.folder}/_results/doc_sums"
        old = self.store._frame("doc_sums", self.parts["doc_sums"])
        upkeep.apply_effects(old, upkeep.summed(self._effects)).write.parquet(path)
        changes = self.spark.read.parquet(path)
        self._effects = []
        needed = (F.col("headers") != 0) | (F.col("total") != 0) | (F.col("paid") != 0)
        rows = changes.filter(needed).select("side", "id", *upkeep.SUMS)
        self.put({}, {"doc_sums": rows}, {"doc_sums": changes.filter("known").select("side", "id")}, "changed-sums")

    def publish(self) -> str:
        """Make this version the newest."""
        if self._effects:
            self._update_sums()
        rows = [(name, self.counts[name], self.version, [(p.path, p.low, p.high, list(p.gaps)) for p in parts]) for name, parts in self.parts.items()]
        manifest = self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("errorifexists").parquet(f"{self.folder}/_manifest")
        self.store._append_log(self.seq, self.version, self.folder, None)
        return self.version


class BookStore:
    """The versions below ``root``; changes rewrite the rows of ``ids_per_range`` ids together."""

    def __init__(self, spark: SparkSession, root: str, ids_per_range: int = IDS_PER_RANGE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ids_per_range = ids_per_range

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def log(self) -> DataFrame:
        """Published versions, oldest first (empty before the first snapshot)."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).orderBy("seq")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _next_seq(self) -> int:
        top = self.log().agg(F.max("seq")).first()[0]
        return (top or 0) + 1

    def _append_log(self, seq: int, version: str, folder: str, restored_from: str | None) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(seq, version, folder, restored_from, now)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)

    def folder_of(self, version: str) -> str:
        row = self.log().filter(F.col("version") == version).select("folder").first()
        if row is None:
            raise KeyError(f"unknown version {version!r}")
        return row["folder"]

    def newest(self) -> str | None:
        row = self.log().orderBy(F.col("seq").desc()).select("version").first()
        return row["version"] if row else None

    def _manifest(self, version: str) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.folder_of(version)}/_manifest")

    def manifest(self, version: str) -> DataFrame:
        return self._manifest(version).select("table", "row_count", "version")

    def _frame(self, name: str, parts: list[Part]) -> DataFrame:
        """The rows of a table; parts without replaced ranges are read by one scan."""
        paths: dict[tuple[Gap, ...], list[str]] = {}
        for part in parts:
            paths.setdefault(part.gaps, []).append(part.path)
        out = None
        for gaps, some in paths.items():
            rows = self.spark.read.schema(scan_schema(name, VERSION_SCHEMAS[name])).parquet(*some)
            rows = rows.filter(outside(RANGE_IDS[name], gaps)) if gaps else rows
            out = rows if out is None else out.unionByName(rows)
        return self.spark.createDataFrame([], VERSION_SCHEMAS[name]) if out is None else out

    def _frames(self, parts: dict[str, list[Part]]) -> dict[str, DataFrame]:
        return {name: self._frame(name, some) for name, some in parts.items()}

    def _measure(self, name: str, path: str) -> tuple[Part, int]:
        """A written path as a part, and its number of rows."""
        rows = self.spark.read.schema(scan_schema(name, VERSION_SCHEMAS[name])).parquet(path)
        if name not in RANGE_IDS:
            return Part(path), rows.count()
        ids = F.col(RANGE_IDS[name])
        n, known, low, high = rows.agg(F.count("*"), F.count(ids), F.min(ids), F.max(ids)).first()
        return Part(path, low, high) if n == known else Part(path), n

    def _parts(self, version: str) -> dict[str, list[Part]]:
        return {
            r["table"]: [Part(p.path, p.low, p.high, tuple((g.low, g.high) for g in p.gaps)) for p in r["parts"]]
            for r in self._manifest(version).collect()
        }

    def read(self, version: str | None = None) -> dict[str, DataFrame]:
        """The tables of ``version`` (default: the newest), with their declared schemas."""
        version = version or self.newest()
        if version is None:
            raise KeyError("the store holds no version")
        return self._frames(self._parts(version))

    def result(self, batch: str, version: str | None = None) -> DataFrame:
        """The result of a batch applied in ``version`` (default: the newest)."""
        return self.spark.read.parquet(f"{self.folder_of(version or self.newest())}/_results/{batch}")

    def differences(self, older: str, newer: str) -> DataFrame:
        """What differs between two versions, record by record.

        Rows in parts that both versions read are equal, so only what one of them
        has replaced or added is read.  Values are shuffled only in tables with changed
        records, and only those of these records if they are few.
        """
        old, new = self._parts(older), self._parts(newer)
        states = {name: (self._apart(name, old[name], new[name]), self._apart(name, new[name], old[name])) for name in Book.TABLES}
        ensure_checkpoint_dir(self.spark)
        found = reduce(DataFrame.unionByName, [differing_records(name, *pair) for name, pair in states.items()]).checkpoint()
        out = found.filter("change != 'changed'").withColumn("changed_columns", F.array().cast("array<string>"))
        for (name,) in found.filter("change = 'changed'").select("table").distinct().collect():
            keys = [c for c in ("side", "id") if c in states[name][0].columns]
            changed = found.filter((F.col("table") == name) & (F.col("change") == "changed")).select(*keys)
            out = out.unionByName(record_differences(name, *[rows.join(changed, keys, "left_semi") for rows in states[name]]))
        return out

    def _apart(self, name: str, parts: list[Part], others: list[Part]) -> DataFrame:
        """The rows of ``parts`` that ``others`` doesn't hold in the same place."""
        gaps = {part.path: part.gaps for part in others}
        rows = self._frame(name, [part for part in parts if part.path not in gaps])
        for part in parts:
            if part.path in gaps and (left := lacking(gaps[part.path], part.gaps)):
                rows = rows.unionByName(self._frame(name, [Part(part.path)]).filter(within(RANGE_IDS[name], left)))
        return rows

    def rejects(self, batch: str, version: str | None = None) -> DataFrame:
        """What a batch applied in ``version`` (default: the newest) rejected, with the reasons."""
        return self.spark.read.parquet(f"{self.folder_of(version or self.newest())}/_rejects/{batch}")

    def adopt(self, root: str, keep_sums: bool = False) -> str:
        """Publish the tables below ``root`` as a version without copying them, with the sums of their documents if asked for."""
        paths = {name: table_path(root, name) for name in Book.TABLES}
        with ThreadPoolExecutor(max_workers=len(paths)) as pool:
            found = dict(zip(paths, pool.map(self._measure, paths, paths.values())))
        draft = Draft(self, {name: [part] for name, (part, _) in found.items()}, {name: n for name, (_, n) in found.items()})
        if keep_sums:
            draft.keep_sums()
        return draft.publish()

    def draft(self) -> Draft:
        """Start the next version from the newest one."""
        newest = self.newest()
        return Draft(self, self._parts(newest), {r["table"]: r["row_count"] for r in self.manifest(newest).collect()})

    def snapshot(self, tables: dict[str, DataFrame]) -> DataFrame:
        """Write a full copy of ``tables`` as a new version and return its manifest."""
        draft = Draft(self, {}, {})
        draft.put(tables, {}, {}, "tables")
        return self.manifest(draft.publish())

    def restore(self, version: str, current: dict[str, DataFrame]) -> DataFrame:
        """Snapshot ``current`` for safety, then publish ``version`` as the newest.

        Returns one row per table: rows in the safety snapshot and rows now
        published.
        """
        folder = self.folder_of(version)
        safety = self.snapshot(current)
        seq = self._next_seq()
        self._append_log(seq, f"v{seq:06d}-{uuid.uuid4().hex[:8]}", folder, version)
        chosen = self.manifest(version).select("table", F.col("row_count").alias("restored_rows"))
        return safety.select("table", F.col("row_count").alias("current_rows")).join(chosen, "table", "full_outer").select(
            "table",
            F.coalesce("current_rows", F.lit(0)).cast("bigint").alias("current_rows"),
            F.coalesce("restored_rows", F.lit(0)).cast("bigint").alias("restored_rows"),
        )
