"""Keys that tell all rows of a table apart, also rows with equal or missing ids."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billframe.session import new_work_dir


def free_name(taken: Iterable[str], name: str) -> str:
    """``name``, with as many underscores behind it as no column of ``taken`` has (Spark ignores case)."""
    used = {column.lower() for column in taken}
    while name.lower() in used:
        name += "_"
    return name


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows of ``docs`` with a unique number each, and the name of its column, which ``docs`` doesn't have.

    They are written to the shared folder, so that a row keeps its number however
    often it is read.
    """
    row = free_name(docs.columns, "_row")
    keyed = docs.withColumn(row, F.monotonically_increasing_id())
    path = f"{new_work_dir(docs.sparkSession, 'rows')}/rows"
    keyed.write.parquet(path)
    return docs.sparkSession.read.schema(keyed.schema).parquet(path), row
