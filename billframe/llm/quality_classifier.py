"""Quality classifier: logistic regression over hashed word n-grams.

The model is trained online with follow-the-regularised-leader updates on a
bounded sample of labelled documents, and scores a text as a sparse dot product
of its n-grams with the learned weights.

Words come in two forms: as written in lower case, and as a shape in which runs
of letters of one case, or of digits, are one sign.  Shapes let the model judge
words that it has never seen.  An n-gram that its text repeats also counts as
one common "repeated" feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billframe.llm.quality_rules import repeated_words
from billframe.llm.training import bounded_sample, fit_in_one_task, fold, with_texts
from billframe.llm.words import LOWER, Texts, mix, owners, span_hashes, split_words, text_chunks, window_hashes

BITS = 18
#: Rows of each label that the model is fitted on at most.
SAMPLE_PER_LABEL = 3000
THRESHOLD = 0.7

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("0") : ord("9") + 1] = ord("0")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE[0x80:] = ord("a")


def _shapes(texts: Texts) -> np.ndarray:
    """A hash of each word's shape: runs of the same sign count once."""
    signs = _SHAPE[texts.data]
    kept = np.ones(len(signs), bool)
    kept[1:] = signs[1:] != signs[:-1]
    kept[texts.starts] = True
    places = np.concatenate([[0], np.cumsum(kept)])
    return span_hashes(signs[kept], places[texts.starts], places[texts.ends])


def ngram_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature number) of every n-gram occurrence, in no particular order."""
    words = span_hashes(LOWER[texts.data], texts.starts, texts.ends)
    shapes = _shapes(texts)
    owner = owners(texts.first)
    who, what = [], []
    for salt, (tokens, width) in enumerate([(words, 1), (words, 2), (shapes, 1), (shapes, 2)]):
        grams = window_hashes(tokens, width)
        inside = owner[: len(grams)] == owner[width - 1 :][: len(grams)]
        who.append(owner[: len(grams)][inside])
        what.append(mix(grams[inside] + np.uint64(salt)) >> np.uint64(64 - BITS))
    again = repeated_words(texts)
    who.append(owner)
    what.append(again.astype(np.uint64))
    return np.concatenate(who), np.concatenate(what).astype(np.int64)


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def score(self, texts: Texts) -> np.ndarray:
        """Probability of good quality; an empty text gets that of the bias alone."""
        n = len(texts.offsets) - 1
        who, what = ngram_features(texts)
        total = np.bincount(who, self.weights[what], n)
        x = self.bias + total / np.maximum(np.bincount(who, minlength=n), 1)
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ftrl(
    labels: list[int], texts: list[str], epochs: int = 3, alpha: float = 0.5, beta: float = 1e-3, l1: float = 1e-4, l2: float = 1e-3
) -> Model:
    """Follow the regularised leader, one document at a time, in a fixed shuffled order.

    ``labels`` are 0 or 1.  Each document counts its n-grams as shares of all,
    so long and short texts weigh the same.  Both labels have the same total weight.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    rows = []
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        _, what = ngram_features(split_words(data, np.array([0, len(data)])))
        features, counts = np.unique(what, return_counts=True)
        rows.append((np.append(features, 1 << BITS), np.append(counts / max(len(what), 1), 1.0)))
    share = np.bincount(np.array(labels, int), minlength=2) / max(len(labels), 1)

    def weights(at):
        zs = z[at]
        return np.where(np.abs(zs) <= l1, 0.0, -(zs - np.sign(zs) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            at, x = rows[i]
            w = weights(at)
            p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
            g = (p - labels[i]) * x * 0.5 / max(share[labels[i]], 1e-9)
            sigma = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - sigma * w
            n[at] += g * g
    w = weights(np.arange(len(z)))
    return Model(w[:-1].astype(np.float32), float(w[-1]))


def train_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Model:
    """Fit on at most about ``per_label`` documents of either quality label (0 or 1).

    ``labels`` holds ``doc_id`` and ``quality``; other values and nulls are
    left out.  Without any labelled document every text scores 0.5.
    """
    rows = bounded_sample(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "quality", per_label)
    sample = with_texts(docs, rows).select("doc_id", F.col("quality").cast("int"), "text")
    return fit_in_one_task(sample, fit_ftrl)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row; null texts count as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(model, batch.column(1)))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def _scores(model: Model, column: pa.Array) -> np.ndarray:
    parts = [model.score(texts) for _, _, texts in text_chunks(column)]
    return np.concatenate(parts) if parts else np.zeros(0)


def keep_good_documents(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, all columns unchanged."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column(place)) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model that has seen three of four folds of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train_quality_model(docs, labels.where(fold("doc_id", 4) != 2))
    return score_documents(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
