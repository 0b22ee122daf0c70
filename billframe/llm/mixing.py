"""Mix the sources of a corpus to target weights.

Every source gets a budget of words.  A budget of more than the source's own
size repeats the source: complete epochs come first, then a weighted sample
without replacement fills the rest.  The sample follows Efraimidis and
Spirakis: each document draws an exponential key, scaled by its quality, and
documents are taken by ascending key, each if it still fits into the budget.

Everything is DataFrame functions.  Running sums over a source are split into
ranges of keys, so that one large source spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from billframe.llm.row_keys import with_row_keys
from billframe.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Sources take these weights in turn, in code point order, null last.
WEIGHTS = (3, 1, 2)
#: All budgets together, as a share of all words.
TOTAL_SHARE = 1.5
#: No source, and so no document, is used more often than this.
MAX_REPEATS = 2
#: A running sum covers about half as many rows of a source at most.
_RANGE_ROWS = 2_000


def symbol_quality(text: Column, size: Column) -> Column:
    """A cheap quality weight from 0 to 1: one part in ten of symbols halves it."""
    symbols = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[#*$%&|<>]"))
    return 1 / (1 + 10 * symbols / F.greatest(size, F.lit(1)))


def key_range(key: Column, n: Column) -> Column:
    """Ascending ranges of the keys of a source with ``n`` rows.

    The logarithm of an exponential key has a density below 1/2 whatever quality
    scales the key, so no range is crowded.
    """
    return F.floor(F.log(key) * F.ceil(n / _RANGE_ROWS))


def source_budgets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE, most: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    Budgets are in proportion to the weights.  Where a budget would exceed
    ``most`` times its source, it stops there and the rest is shared out among
    the others.  With sources ordered by how soon they reach that limit, the
    common factor is the largest of (words left) / (weights left).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    left = share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("reach", most * F.col("source_size") / F.col("weight"))
        .withColumn("factor", left / F.sum("weight").over(after))
        .withColumn("factor", F.max("factor").over(everything))
        .withColumn("target", F.least(most * F.col("source_size").cast("double"), F.col("factor") * F.col("weight")))
        .drop("weight", "reach", "factor")
    )


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE, seed: int = 0, also: Sequence[str] = ()) -> DataFrame:
    """How often each document is used: ``doc_id``, ``size``, ``source_size``, ``target``, ``repeats``, ``taken``.

    ``size`` is the number of words (null text: 0) and ``taken`` is ``repeats``
    times that.  Documents are always used whole, so a source can fall short of
    its target by less than its shortest documents.  Rows with equal ids
    share a key and are each planned for.  A null ``source`` is a source of its
    own.  The same rows give the same plan in every run.  ``also`` names more
    columns of ``docs`` to return.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = (
        docs.select("doc_id", "source", "text", size.alias("size"), *also)
        .withColumn("key", -F.log(chance) / symbol_quality(F.col("text"), F.col("size")))
        .drop("text")
        .checkpoint()
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    budgets = source_budgets(totals).select(F.col("source").alias("of"), "source_size", "target", "n")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rows = (
        sized.join(budgets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("range", key_range(F.col("key"), F.col("n")))
        .withColumn("epochs", epochs)
        .withColumn("left", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    repeats = F.least(F.col("epochs") + F.col("chosen").cast("int"), F.lit(MAX_REPEATS)).cast("int")
    return (
        _choose(rows)
        .withColumn("repeats", repeats)
        .withColumn("taken", F.col("repeats") * F.col("size"))
        .select("doc_id", "size", "source_size", "target", "repeats", "taken", *also)
    )


def _choose(rows: DataFrame) -> DataFrame:
    """Add ``chosen``: true for each row that still fits into what the rows before it leave of its source's budget.

    ``left`` is the budget.  A running sum over the rows that fit finds those up
    to the first that is too long.  The others that are short enough for the
    rest go through the next round, in which the rest is much smaller.
    """
    earlier = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("of", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    columns = rows.columns
    settled = []
    while True:
        settled.append(rows.where("size > left").withColumn("chosen", F.lit(False)))
        rows = rows.where("size <= left")
        sums = rows.groupBy("of", "range").agg(F.sum("size").alias("words"))
        starts = sums.select(F.col("of").alias("s_of"), F.col("range").alias("s_range"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
        summed = (
            rows.join(starts, F.col("of").eqNullSafe(F.col("s_of")) & (F.col("range") == F.col("s_range")))
            .withColumn("end", F.col("start") + F.sum("size").over(within))
            .withColumn("chosen", F.col("end") <= F.col("left"))
            .select(*columns, "end", "chosen")
            .checkpoint()
        )
        settled.append(summed.where("chosen").drop("end"))
        behind = summed.where("not chosen")
        if behind.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        used = summed.where("chosen").groupBy(F.col("of").alias("u_of")).agg(F.max("end").alias("used"))
        rows = behind.join(F.broadcast(used), F.col("of").eqNullSafe(F.col("u_of"))).withColumn("left", F.col("left") - F.col("used")).select(*columns)


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE, seed: int = 0) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the plan uses it, all columns unchanged.

    Ids can be missing or repeated: every row is used as often as its own plan says.
    """
    stored, row = with_row_keys(docs)
    plan = plan_mix(stored.select(row, "doc_id", "source", "text"), weights, share, seed, also=[row]).where("repeats > 0")
    copies = plan.select(row, F.explode(F.sequence(F.lit(1), "repeats"))).select(row)
    return stored.join(copies, row).select(*docs.columns)


def plan_document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan the mix of all documents with the standard weights."""
    return plan_mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))
