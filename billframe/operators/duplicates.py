"""Customers and suppliers that were entered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billframe.operators.changes import ChangeResult
from billframe.operators.groups import connected_groups

#: Parties of a side that share one of these are the same.
TELLING_FIELDS = ("tax_number", "website", "party_name")


def comparable(name: str) -> Column:
    """Text in lower case with single spaces and none around it; null if blank."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(name), r"\s+", " ")), F.lit(""))


def duplicate_parties(parties: DataFrame) -> DataFrame:
    """``side``, ``id`` and ``kept_id`` (the least of the group) of every party that has a duplicate.

    Each party is linked with the first one that has the same value, so a value
    that very many share makes as many links as parties, not pairs.
    """
    values = parties.select("side", "id", F.explode(F.array(*[F.struct(F.lit(c).alias("field"), comparable(c).alias("value")) for c in TELLING_FIELDS])).alias("v"))
    values = values.select("side", "id", "v.field", "v.value").filter(F.col("value").isNotNull())
    firsts = values.groupBy("side", "field", "value").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").drop("last")
    links = values.join(firsts, ["side", "field", "value"]).select(F.struct("side", "id").alias("a"), F.struct("side", F.col("first").alias("id")).alias("b"))
    return connected_groups(links).select("node.side", "node.id", F.col("first.id").alias("kept_id"))


def merge_duplicate_parties(parties: DataFrame, headers: DataFrame) -> ChangeResult:
    """Keep the oldest party of each group of duplicates and let the documents of the others name it.

    Names and contact details on the documents stay as they were entered.
    """
    groups = duplicate_parties(parties).checkpoint()
    counts = headers.groupBy("side", F.col("party_id").alias("id")).agg(F.count(F.lit(1)).alias("documents"))
    summary = groups.join(counts, ["side", "id"], "left").withColumn("documents", F.coalesce("documents", F.lit(0)).cast("bigint"))
    merged = groups.filter("id != kept_id")
    moved = headers.join(merged.select("side", F.col("id").alias("party_id"), "kept_id"), ["side", "party_id"])
    moved = moved.withColumn("party_id", F.col("kept_id")).select(*headers.columns).checkpoint()
    return ChangeResult(
        summary,
        None,
        added={"bill_headers": moved},
        removed={"party_master": merged.select("side", "id"), "bill_headers": moved.select("side", "id")},
    )


# Reference SQL --------------------------------------------------------------------

_COMPARABLE = "NULLIF(trim(regexp_replace(lower({c}), '\\s+', ' ', 'g')), '')"

DUPLICATE_PARTIES_SQL = f"""
WITH RECURSIVE vals AS (
  {" UNION ALL ".join(f"SELECT side, id, '{c}' AS field, {_COMPARABLE.format(c=c)} AS value FROM party_master" for c in TELLING_FIELDS)}),
firsts AS (SELECT side, field, value, MIN(id) AS first FROM vals WHERE value IS NOT NULL GROUP BY ALL),
links AS (SELECT DISTINCT v.side, v.id AS a, f.first AS b FROM vals v JOIN firsts f USING (side, field, value) WHERE v.id <> f.first),
pairs AS (SELECT * FROM links UNION SELECT side, b, a FROM links),
reach AS (SELECT side, a AS id, b AS other FROM pairs UNION SELECT r.side, r.id, b.b FROM reach r JOIN pairs b ON b.side = r.side AND b.a = r.other)
SELECT side, id, LEAST(id, MIN(other)) AS kept_id,
       (SELECT COUNT(*) FROM bill_headers h WHERE h.side = r.side AND h.party_id = r.id) AS documents
FROM reach r GROUP BY side, id
"""
