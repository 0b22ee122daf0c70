"""What differs between two states of the book, record by record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_records(table: str, older: DataFrame, newer: DataFrame) -> DataFrame:
    """``table, side, id, change`` of the records that differ, found by a hash of their values instead of the values.

    A hash has 64 bits and is only compared with that of the same record.
    """
    keys = [c for c in ("side", "id") if c in older.columns]
    values = sorted(c for c in older.columns if c not in keys)
    # The hash skips nulls, so it has to be told where they are.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in values])
    unknown = F.lit(False)
    for c in keys:
        unknown = unknown | F.col(c).isNull()
    # Records without a key have no counterpart, so each state keeps its own.
    states = [
        rows.select(*keys, F.when(unknown, name).alias("_apart"), *[F.when(F.lit(name == s), F.xxhash64(nulls, *values)).alias(s) for s in ("_old", "_new")])
        for name, rows in (("_old", older), ("_new", newer))
    ]
    both = states[0].unionByName(states[1]).groupBy(*keys, "_apart").agg(F.min("_old").alias("_old"), F.min("_new").alias("_new"))
    return both.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        F.lit(table).alias("table"),
        (F.col("side") if "side" in keys else F.lit(None).cast("string")).alias("side"),
        "id",
        F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed").alias("change"),
    )


def record_differences(table: str, older: DataFrame, newer: DataFrame) -> DataFrame:
    """One row per record that only one state has or that has another value: ``table, side, id, change, changed_columns``.

    Records are matched by ``id``, and by ``side`` where the table has one.
    Values are compared exactly, and two nulls are equal.
    """
    keys = [c for c in ("side", "id") if c in older.columns]
    values = sorted(c for c in older.columns if c not in keys)
    states = [
        rows.dropDuplicates(keys).select(*keys, F.struct(*values).alias(name)) for name, rows in (("_old", older), ("_new", newer))
    ]
    both = states[0].join(states[1], keys, "full_outer")
    was, now = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    differing = F.array_compact(F.array(*[F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), F.lit(c)) for c in values]))
    return both.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        F.lit(table).alias("table"),
        (F.col("side") if "side" in keys else F.lit(None).cast("string")).alias("side"),
        "id",
        F.when(~was, "added").when(~now, "removed").otherwise("changed").alias("change"),
        F.when(was & now, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
