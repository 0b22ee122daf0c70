"""Order-dependent helpers that never gather a whole group into one task.

Ranks and running sums per key are computed in two levels.  Rows are cut into
chunks of consecutive order values (``order >> bits``); counts or sums are
taken per ``(key, chunk)``, a window over those few chunk rows gives each
chunk its offset, and a window inside each ``(key, chunk)`` finishes the job.
A hot key that holds a third of all rows is therefore spread over many tasks,
and no window partition holds more than one chunk of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_BITS = 20


def _chunk(order: Column, bits: int) -> Column:
    # An arithmetic shift is floor division by 2**bits, negatives included.
    return F.shiftright(order.cast("bigint"), bits)


def positions(
    df: DataFrame,
    part_cols: Sequence[str],
    order_col: str,
    name: str = "position",
    descending: bool = False,
    tiebreak: Sequence[str] = (),
    bits: int = CHUNK_BITS,
) -> DataFrame:
    """Add a 1-based position of each row by an integer column within ``part_cols``.

    Equal order values are told apart by ``tiebreak``; without one, their
    relative position is arbitrary.
    """
    key = -F.col(order_col) if descending else F.col(order_col)
    chunked = df.withColumn("_chunk", _chunk(key, bits))
    counts = chunked.groupBy(*part_cols, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    inner = Window.partitionBy(*part_cols, "_chunk").orderBy(order, *[F.col(c) for c in tiebreak])
    return (
        chunked.join(offsets, [*part_cols, "_chunk"])
        .withColumn(name, (F.col("_offset") + F.row_number().over(inner)).cast("bigint"))
        .drop("_chunk", "_offset")
    )


def running_sum(
    df: DataFrame,
    part_cols: Sequence[str],
    order_col: str,
    value_col: str,
    name: str = "running",
    bits: int = CHUNK_BITS,
) -> DataFrame:
    """Add the inclusive running sum of ``value_col`` by ``order_col`` within ``part_cols``.

    ``order_col`` must be unique within a key (an arrival sequence).
    """
    chunked = df.withColumn("_chunk", _chunk(F.col(order_col), bits))
    sums = chunked.groupBy(*part_cols, "_chunk").agg(F.sum(value_col).alias("_s"))
    before = Window.partitionBy(*part_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("_offset", F.coalesce(F.sum("_s").over(before), F.lit(0))).drop("_s")
    inner = (
        Window.partitionBy(*part_cols, "_chunk")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Adding two decimals of full precision would cost them a decimal place.
    kind = df.schema[value_col].dataType
    total = (lambda c: c.cast(T.DecimalType(36, kind.scale))) if isinstance(kind, T.DecimalType) else (lambda c: c)
    return (
        chunked.join(offsets, [*part_cols, "_chunk"])
        .withColumn(name, total(F.col("_offset")) + total(F.sum(value_col).over(inner)))
        .drop("_chunk", "_offset")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at
    most ``k`` rows per task; the rank window then runs over ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def one_row(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with distinct columns into a single row.

    The frames are stacked (missing columns null) and collapsed by one tiny
    aggregate, which avoids a cross join.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols = []
    for f in frames:
        cols.extend(f.columns)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def dedupe_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key; used where repeated deliveries are exact copies."""
    return df.dropDuplicates(list(keys))
