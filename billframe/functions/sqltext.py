"""DuckDB expression templates used to write reference SQL for the operators.

They state the same rules as the Spark helpers in this package: stripped
text, blank to null, decimal numerals, integer text and ``yyyy-MM-dd`` dates.
"""

from __future__ import annotations


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def blank_null(c: str) -> str:
    return f"NULLIF({strip(c)}, '')"


def is_blank(c: str) -> str:
    return f"COALESCE({strip(c)} = '', TRUE)"


def numeral(c: str, precision: int, scale: int = 2) -> str:
    s = strip(c)
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(ROUND(TRY_CAST({s} AS DECIMAL(38,18)), {scale}) AS DECIMAL({precision},{scale})) END"
    )


def integer(c: str) -> str:
    s = strip(c)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END"


def valid_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST(trim({c}) AS DATE) END"
    )
