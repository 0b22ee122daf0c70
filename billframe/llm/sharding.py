"""Deal documents into shards of near equal size, keeping equal texts together.

Longest-processing-time scheduling: groups that must stay together go, largest
first, to the shard that holds least so far.  Only groups large enough to
matter are placed one by one.  There can't be many of them, because their sizes
add up to the corpus.  All others are bundled by a hash of their text, and the
bundles are placed in the same way.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from billframe.llm.row_keys import free_name, with_row_keys
from billframe.session import ensure_checkpoint_dir

SHARDS = 16
#: Bundles of small groups for each shard; a group of more than an average bundle is placed by itself.
BUNDLES_PER_SHARD = 256
#: Rows that one numbering window covers, on average.
_NUMBERING_ROWS = 20_000


def least_loaded(sizes: list[tuple[str, int]], shards: int) -> list[tuple[str, int]]:
    """Assign named sizes to shards, largest first, each to the shard with the least so far."""
    heap = [(0, shard) for shard in range(shards)]
    out = []
    for name, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        out.append((name, shard))
    return out


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    ``size`` is the number of UTF-8 bytes plus 1, so that empty texts count too.
    Equal texts share a shard; null texts form one group and have no checksum.
    ``slot`` numbers the rows of a shard without gaps from 0.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    bundles = shards * BUNDLES_PER_SHARD
    digest = F.coalesce(F.sha2(F.col("text").cast("binary"), 256), F.lit("null"))
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        digest.alias("digest"),
    ).checkpoint()
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("digest"), F.lit(bundles)).cast("string"))
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    total = rows.agg(F.sum("size"), F.count("*")).first()
    large = groups.where(F.col("size") > (total[0] or 0) // bundles)
    units = groups.select(F.when(F.col("size") > (total[0] or 0) // bundles, F.col("digest")).otherwise(bundle).alias("unit"), "size")
    # At most `bundles` large groups and `bundles` bundles exist.
    sizes = [(r.unit, r.size_) for r in units.groupBy("unit").agg(F.sum("size").alias("size_")).collect()]
    placed = spark.createDataFrame(least_loaded(sizes, shards), "unit string, shard int")
    alone = F.broadcast(large.select(F.col("digest").alias("unit")).join(F.broadcast(placed), "unit").withColumnRenamed("unit", "large").withColumnRenamed("shard", "own"))
    dealt = (
        rows.join(alone, F.col("digest") == F.col("large"), "left")
        .withColumn("unit", F.when(F.col("large").isNull(), bundle))
        .join(F.broadcast(placed), "unit", "left")
        .withColumn("shard", F.coalesce("own", "shard"))
        .withColumn("range", F.pmod(F.xxhash64("doc_id"), F.lit(1 + (total[1] or 0) // (shards * _NUMBERING_ROWS))))
        .select("doc_id", "size", "text_crc32", "shard", "range")
    )
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "range").agg(F.count("*").alias("n")).select("shard", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "range").orderBy("doc_id", "text_crc32"))
    return dealt.join(starts, ["shard", "range"]).select("doc_id", "size", "text_crc32", "shard", (F.col("start") + place - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> str:
    """Write all rows of ``docs`` to ``path`` with one folder per shard; returns the name of the folders' column.

    That is ``shard``, or a similar name if ``docs`` has such a column.  Ids can
    be missing or repeated.
    """
    stored, row = with_row_keys(docs)
    folder = free_name(stored.columns, "shard")
    placed = assign_shards(stored.select(F.col(row).alias("doc_id"), "text"), shards).select(F.col("doc_id").alias(row), F.col("shard").alias(folder))
    stored.join(placed, row).drop(row).write.partitionBy(folder).parquet(path)
    return folder


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put all documents into 16 shards of near equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
