"""Plan shape: scans read only the needed columns, no Python UDF, shared shuffles."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from billframe.plans import jobs


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_totals_read_only_needed_line_columns(spark, sf_small):
    text = plan(jobs.doc_totals_job(spark, sf_small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    lines = [s for s in schemas if "quantity" in s]
    assert lines and all("item_name" not in s and "unit" not in s for s in lines)


def test_no_python_udf_in_any_batch_query(spark, sf_small):
    names = [n for n in dir(jobs) if n.endswith("_job") and not n.startswith("stream_")]
    skip = {"snapshot_book_job", "assign_numbers_job", "resolve_doc_numbers_job", "ingest_documents_job",
            "edit_documents_job", "post_payment_requests_job", "apply_item_changes_job", "apply_party_changes_job",
            "nightly_book_update_job"}
    for name in names:
        if name in skip:
            continue
        text = plan(getattr(jobs, name)(spark, sf_small))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text, name


def test_search_filter_stays_in_the_scan_stage(spark, sf_small):
    text = plan(jobs.search_items_job(spark, sf_small))
    assert "Exchange" not in text


def test_period_windows_reach_the_scan(spark, sf_small):
    text = plan(jobs.period_pnl_job(spark, sf_small))
    pushed = re.findall(r"PushedFilters: \[([^\n]*)\]", text)
    assert any("Or(LessThan(doc_date,0)" in p for p in pushed)
    assert any("Or(LessThan(expense_date,0)" in p for p in pushed)
    text = plan(jobs.cash_flow_job(spark, sf_small))
    assert "Or(LessThan(transaction_date,0)" in text


def test_stock_sums_combine_before_the_shuffle(spark, sf_small):
    text = plan(jobs.stock_valuation_job(spark, sf_small))
    assert re.search(r"partial_sum", text) and re.search(r"partial_max_by", text)


def test_running_sum_windows_are_chunked(spark):
    from billframe.operators.ordering import running_sum

    df = spark.createDataFrame([("sale", 1, i, 1.0) for i in range(10)], "side string, doc_id bigint, seq bigint, v double")
    text = plan(running_sum(df, ["side", "doc_id"], "seq", "v"))
    windows = re.findall(r"\(\d+\) Window\nInput \[\d+\]: \[[^\n]*\]\nArguments: ([^\n]*)", text)
    inner = [w for w in windows if "currentrow" in w]
    assert inner and all("_chunk" in w for w in inner)


def test_statement_lines_are_searched_once(spark, sf_small):
    from billframe.operators.statement import match_statement

    book = jobs.book_of(spark, sf_small)
    # A made-up line of a bank statement.
    lines = spark.createDataFrame([(1, "paid inv 1, thank you", None)], "seq bigint, text string, amount decimal(18,2)")
    text = plan(match_statement(lines, book.headers, book.lines, book.ledger))
    assert "Exchange" in text and "Generate" not in text
