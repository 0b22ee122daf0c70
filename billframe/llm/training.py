"""Fitting a small model on a bounded sample of labelled rows, inside one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: So many labels are told apart at most.
MOST_LABELS = 1000


def fold(doc_id: str | Column, n: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``n``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % n


def bounded_sample(rows: DataFrame, label: str, per_label: int, labels: int = MOST_LABELS) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``doc_id``; all rows of rarer labels.

    Only the ``labels`` most frequent labels are sampled.  The choice is the
    same in every run.  Rows with a null label are left out.  Each task picks
    its own rows, so that nothing but the sample moves.
    """
    rows = rows.where(F.col(label).isNotNull())
    sizes = rows.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_n"))
    sizes = F.broadcast(sizes.orderBy(F.desc("_n"), "_label").limit(labels))
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.join(sizes, F.col(label) == F.col("_label")).where(place * F.col("_n") < per_label).drop("_label", "_n")


def with_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the label of each row of a bounded sample of labels.

    The sample goes to the texts, because there are far more of them.
    """
    return docs.select("doc_id", "text").join(F.broadcast(sample.distinct()), "doc_id")


def fit_in_one_task(sample: DataFrame, fit: Callable[[list[Any], list[str]], Any]) -> Any:
    """Call ``fit(labels, texts)`` on an executor and bring the model back.

    ``sample`` holds ``doc_id``, a label and a text and must be bounded.  Rows
    are sorted by id first, so that the model doesn't depend on the order in
    which Spark delivers them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))), key=lambda r: (str(r[0]), r[2] or ""))
        model = pickle.dumps(fit([r[1] for r in rows], [r[2] or "" for r in rows]))
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], names=["model"])

    row = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(row[0]) if row else fit([], [])  # without rows Spark may run no task
