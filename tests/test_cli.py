"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import os
import tempfile

from billframe.__main__ import main, parse_params


def test_params_are_typed():
    assert parse_params(["k=3", "q=50%", "as_of=2024-01-31"]) == {"k": 3, "q": "50%", "as_of": "2024-01-31"}


def test_runner_writes_the_result(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="billframe-cli-test-"), "top")
    assert main(["top_debtors", sf_small, out, "k=3"]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == [1, 2, 3]


def test_runner_rejects_unknown_jobs(sf_small):
    assert main(["no_such_job", sf_small, "/nonexistent/out"]) == 2
    assert main([]) == 2
