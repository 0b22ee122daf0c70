"""Streams give the batch result under any micro-batch split, with a restart in between."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from billframe.plans import jobs
from billframe.sources.book import table_path


def split_table(src_root: str, name: str, order_col: str, parts: int, dest: str, repeat: bool = True) -> list[str]:
    """Write the table as ``parts`` files ordered by ``order_col``, plus one file repeating the first rows."""
    table = pq.read_table(table_path(src_root, name))
    table = table.sort_by(order_col)
    n = table.num_rows
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    if repeat:
        again = os.path.join(dest, f"part-{parts:03d}.parquet")
        pq.write_table(table.slice(0, max(1, n // 10)), again)
        files.append(again)
    # The file source takes the oldest files first: distinct times keep arrival in order.
    start = time.time() - 3600
    for i, path in enumerate(files):
        os.utime(path, (start + 10 * i, start + 10 * i))
    return files


def run_in_two_phases(spark, sf_small, name, order_col, job, repeat=True, **kw):
    """Feed the stream half the files, stop, add the rest, and resume from the same checkpoint."""
    work = tempfile.mkdtemp(prefix="billframe-stream-test-")
    src = os.path.join(work, "src")
    staging = os.path.join(work, "staging")
    os.makedirs(src)
    os.makedirs(staging)
    files = split_table(sf_small, name, order_col, 4, staging, repeat)
    book_dir = os.path.join(work, "book")
    os.makedirs(book_dir)
    for entry in os.listdir(sf_small):
        if entry.endswith(".parquet") and entry != f"{name}.parquet":
            os.symlink(os.path.join(sf_small, entry), os.path.join(book_dir, entry))
    os.symlink(src, os.path.join(book_dir, f"{name}.parquet"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for f in files[:2]:
        os.rename(f, os.path.join(src, os.path.basename(f)))
    job(spark, book_dir, out_root=out, checkpoint=ckpt, max_files=1, **kw)
    for f in files[2:]:
        os.rename(f, os.path.join(src, os.path.basename(f)))
    return job(spark, book_dir, out_root=out, checkpoint=ckpt, max_files=1, **kw)


def same(a, b, cols):
    a, b = a.select(*cols), b.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_payment_stream_equals_batch(spark, sf_small):
    got = run_in_two_phases(spark, sf_small, "payment_requests", "seq", jobs.stream_payment_requests_job)
    same(got, jobs.post_payment_requests_job(spark, sf_small), got.columns)


def test_document_stream_equals_batch(spark, sf_small):
    got = run_in_two_phases(spark, sf_small, "doc_submissions", "seq", jobs.stream_document_ingest_job)
    want = jobs.ingest_documents_job(spark, sf_small)
    same(got, want, [c for c in got.columns if c != "doc_number"])
    dup = got.groupBy("side", "doc_number").count().filter(F.col("count") > 1).count()
    assert dup == 0


def test_stock_stream_equals_batch(spark, sf_small):
    got = run_in_two_phases(spark, sf_small, "bill_lines", "id", jobs.stream_stock_levels_job, repeat=False)
    want = jobs.stock_valuation_job(spark, sf_small)
    same(got, want, ["item_key", "purchased", "sold", "available"])


def test_catalogue_stream_equals_batch(spark, sf_small):
    got = run_in_two_phases(spark, sf_small, "item_changes", "seq", jobs.stream_item_changes_job)
    want = jobs.apply_item_changes_job(spark, sf_small)
    same(got, want, [c for c in got.columns if c != "item_number"])
