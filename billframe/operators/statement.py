"""Matching the lines of a bank statement to the documents whose numbers they mention."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billframe.functions.money import MONEY
from billframe.functions.text import strip_ws
from billframe.operators.settlement import doc_balances, restrict_to_docs
from billframe.session import ensure_checkpoint_dir

_SIGN = r"[\p{L}\p{N}]"


def _words(text: str | Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"({_SIGN}+)"))


def mentioned_documents(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """``seq``, ``side`` and ``doc_id`` of every document whose number stands in the ``text`` of a line.

    ``_line`` tells the lines apart.

    Case doesn't matter, and no letter or digit may touch the number.  So the words
    of a number are whole words of the text, one after another.  Runs of words
    therefore find the candidates by an equality join, and only these are compared
    sign by sign.  There are many runs, so they go without the text, which comes back
    for the candidates.
    """
    numbers = headers.select("side", F.col("id").alias("doc_id"), F.lower(strip_ws("doc_number")).alias("number"))
    numbers = numbers.withColumn("_words", _words("number")).filter(F.size("_words") > 0)
    # Numbers have few words, so there are few different lengths, however many documents.
    lengths = [r[0] for r in numbers.select(F.size("_words")).distinct().collect()]
    if not lengths:
        return lines.select("seq", F.lit("").alias("side"), F.lit(0).cast("bigint").alias("doc_id")).limit(0)
    said = lines.select("_line", F.lower("text").alias("text")).filter(F.col("text").isNotNull()).withColumn("_said", _words("text"))

    def runs(size: int) -> Column:
        """Every run of ``size`` words."""
        starts = F.when(F.size("_said") >= size, F.sequence(F.lit(1), F.size("_said") - size + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.array_join(F.slice("_said", at, size), " "))

    candidates = said.select("_line", F.explode(F.array_distinct(reduce(F.concat, map(runs, sorted(lengths))))).alias("_run"))
    found = candidates.join(numbers.withColumn("_run", F.array_join("_words", " ")).drop("_words"), "_run").drop("_run")
    found = found.join(lines.select("_line", "seq", F.lower("text").alias("text")), "_line")
    quoted = F.concat(F.lit(r"\Q"), F.replace("number", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    whole = F.concat(F.lit(f"(?<!{_SIGN})"), quoted, F.lit(f"(?!{_SIGN})"))
    return found.filter(F.regexp_like("text", whole)).select("seq", "side", "doc_id")


def match_statement(lines: DataFrame, headers: DataFrame, doc_lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every statement line (``seq``, ``text``, ``amount``) with the one document it mentions and what is open there.

    ``matches`` counts the documents mentioned.  Unless there is exactly one, the
    document's columns are null and the line needs a look.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    # The lines and what they mention are read several times below: work them out once.
    lines = lines.select("seq", "text", "amount", F.monotonically_increasing_id().alias("_line")).checkpoint()
    found = mentioned_documents(lines, headers).groupBy("seq").agg(
        F.count(F.lit(1)).alias("matches"), F.min("side").alias("side"), F.min("doc_id").alias("doc_id")
    ).checkpoint()
    single = found.filter("matches = 1")
    h, ln, led = restrict_to_docs(single, headers, doc_lines, ledger)
    open_amounts = doc_balances(h, ln, led).select("side", F.col("id").alias("doc_id"), "outstanding")
    known = single.join(open_amounts, ["side", "doc_id"]).select("seq", "side", "doc_id", "outstanding")
    return (
        lines.select("seq", "amount")
        .join(found.select("seq", "matches"), "seq", "left")
        .join(known, "seq", "left")
        .select(
            "seq", "amount", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"), "side", "doc_id", "outstanding",
            (F.col("amount") - F.col("outstanding")).cast(MONEY).alias("difference"),
        )
    )
