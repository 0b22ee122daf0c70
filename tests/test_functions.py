"""Column helpers against plain Python references on random and awkward text."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from billframe.functions.dates import iso_date, period_bounds, text_window
from billframe.functions.numbers import parse_decimal, parse_integer
from billframe.functions.text import blank_to_null, like_contains, strip_ws, text_contains

# Deliberately malformed numerals, made up for these tests.
AWKWARD = [
    "", " ", "\t", "1e2", "1E-2", "+5", "-0.125", "2.675", "0.005", "1,5", "NaN", "Infinity", "abc", "--2", "  7 ",
    "5.", ".5", "1e", "12345678901234.567", "999.995", "-999.995", "00012", "+-1", "1.2.3", "٣", "7\n",
]


def texts(seed: int = 11, n: int = 400) -> list[str]:
    rnd = random.Random(seed)
    alphabet = "0123456789+-.eE ,\tNa"
    out = list(AWKWARD)
    for _ in range(n):
        out.append("".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8))))
    return out


def ref_decimal(text: str, precision: int) -> Decimal | None:
    s = text.strip(" \t\n\r\x0b\x0c")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?", s):
        return None
    try:
        value = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except Exception:
        return None
    return value if abs(value) < Decimal(10) ** (precision - 2) else None


def ref_int(text: str) -> int | None:
    s = text.strip(" \t\n\r\x0b\x0c")
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


def test_numerals_match_reference(spark):
    data = texts()
    df = spark.createDataFrame([(t,) for t in data], "t string")
    rows = df.select("t", parse_decimal("t", 14).alias("d"), parse_integer("t").alias("i")).collect()
    for r in rows:
        assert r.d == ref_decimal(r.t, 14), r.t
        assert r.i == ref_int(r.t), r.t


def ref_date(text: str | None) -> dt.date | None:
    if text is None:
        return None
    s = text.strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def test_dates_match_reference_and_the_text_window_keeps_them(spark):
    rnd = random.Random(5)
    # Padded, malformed and impossible dates, made up for this test.
    data = [" 2023-01-27 ", "31/01/2023", "2023-02", "2023-13-05", "2023.02.01", "2024-02-29", "2023-02-29", "", None]
    for _ in range(300):
        y, m, d = rnd.randint(2019, 2026), rnd.randint(0, 13), rnd.randint(0, 32)
        pad = rnd.choice(["", " ", "  "])
        data.append(f"{pad}{y:04d}-{m:02d}-{d:02d}{rnd.choice(['', ' '])}")
    df = spark.createDataFrame([(t,) for t in data], "t string")
    start, end = dt.date(2022, 3, 1), dt.date(2024, 2, 29)
    rows = df.select("t", iso_date("t").alias("d"), text_window("t", start, end).alias("w")).collect()
    for r in rows:
        assert r.d == ref_date(r.t), r.t
        if r.d is not None and start <= r.d <= end:
            assert r.w, r.t


def test_text_helpers(spark):
    df = spark.createDataFrame([("  Steel\tBolt \n",), ("",), (None,), ("50% off_",)], "t string")
    rows = df.select(
        strip_ws("t").alias("s"),
        blank_to_null("t").alias("b"),
        like_contains("t", "steel%bolt").alias("l"),
        text_contains("t", "% OFF").alias("c"),
        like_contains("t", "0_ o").alias("u"),
    ).collect()
    assert [r.s for r in rows] == ["Steel\tBolt", "", None, "50% off_"]
    assert [r.b for r in rows] == ["Steel\tBolt", None, None, "50% off_"]
    assert [r.l for r in rows] == [True, False, False, False]
    assert [r.c for r in rows] == [False, False, False, True]
    assert [r.u for r in rows] == [False, False, False, True]


def test_period_bounds_cover_every_day():
    day = dt.date(2023, 1, 1)
    while day <= dt.date(2024, 12, 31):
        for p in ("month", "quarter", "year"):
            b = period_bounds(day, p)
            assert b.start <= day == b.end and b.prev_end == b.start - dt.timedelta(days=1)
            assert b.prev_start < b.start and b.prev_start.day == 1
        day += dt.timedelta(days=17)
