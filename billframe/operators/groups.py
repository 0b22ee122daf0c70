"""Groups of things that links connect, however long the chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billframe.session import ensure_checkpoint_dir


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``first`` (the least node that links lead to) of every node that is linked with another.

    ``links`` holds pairs ``a`` and ``b`` of any type that has an order.  In each
    round a node keeps the least neighbour it knows of, passes it on to its
    others, and takes over that neighbour's own choice, so that chains halve.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("first")).filter("node != first").distinct().checkpoint()
    while True:
        least = pairs.groupBy("node").agg(F.min("first").alias("first"))
        passed_on = (
            pairs.withColumnRenamed("first", "other").join(least, "node").filter("other != first")
            .select(F.col("other").alias("node"), "first", F.lit(True).alias("changed"))
        )
        next_choice = least.select(F.col("node").alias("first"), F.col("first").alias("next"))
        taken_over = least.join(next_choice, "first", "left").select(
            "node", F.coalesce("next", "first").alias("first"), F.col("next").isNotNull().alias("changed")
        )
        found = taken_over.unionByName(passed_on).groupBy("node", "first").agg(F.max("changed").alias("changed")).checkpoint()
        pairs = found.select("node", "first")
        if found.filter("changed").isEmpty():
            return pairs.unionByName(pairs.select(F.col("first").alias("node"), "first").distinct())
