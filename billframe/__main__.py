"""Run one job and write its result as Parquet.

    python -m billframe JOB BOOK_FOLDER OUTPUT [name=value ...]
    python -m billframe doc_balances /data/book /data/out/doc_balances
    python -m billframe period_pnl /data/book /data/out/pnl as_of=2024-11-15 period=month

The output folder must not exist yet.
"""

from __future__ import annotations

import sys

from billframe.plans import jobs
from billframe.session import build_session


def parse_params(params: list[str]) -> dict[str, object]:
    out: dict[str, object] = {}
    for p in params:
        key, _, value = p.partition("=")
        out[key] = int(value) if value.lstrip("-").isdigit() and key in ("k", "max_files") else value
    return out


def main(argv: list[str]) -> int:
    if len(argv) < 3:
        print(__doc__)
        names = sorted(n.removesuffix("_job") for n in dir(jobs) if n.endswith("_job"))
        print("jobs:", ", ".join(names))
        return 2
    name, folder, output, *params = argv
    job = getattr(jobs, f"{name}_job", None)
    if job is None:
        print(f"unknown job {name!r}")
        return 2
    spark = build_session(f"billframe-{name}")
    job(spark, folder, **parse_params(params)).write.mode("errorifexists").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
