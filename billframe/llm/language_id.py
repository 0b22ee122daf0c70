"""Language identification with a string kernel.

Two texts are similar if they share many short byte sequences (n-grams of
several lengths, each counted as present or absent).  A bounded set of landmark
texts stands in for the whole kernel matrix (Nyström), a ridge regression is
solved for each language against the rest, and texts are scored by matrix
products of their n-gram presence with the landmarks.

Long texts are cut into pieces of about the length of a landmark.  All pieces
count, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billframe.llm.training import bounded_sample, fit_in_one_task, fold
from billframe.llm.words import text_chunks

#: Rows of each language that the model is fitted on at most.
SAMPLE_PER_LANGUAGE = 500
LANDMARKS = 128
ORDERS = (1, 2, 3)
_BITS = 12
_PIECE = 1500

#: Letters in lower case; all other ASCII signs count as a space.
_SIGNS = np.full(256, 0x20, np.uint8)
_SIGNS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_SIGNS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_SIGNS[0x80:] = np.arange(0x80, 0x100)
_ASCII_LETTER = (_SIGNS != 0x20) & (np.arange(256) < 0x80)


def pieces(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into pieces of about equal length: (begin of each piece and the end, text of each piece)."""
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // _PIECE))
    owner = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.append(offsets[owner] + place * sizes[owner] // counts[owner], offsets[-1]), owner


def presence(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per piece: which n-grams it holds, with n-grams hashed to a fixed number of columns."""
    signs = _SIGNS[data].astype(np.uint32)
    out = np.zeros((len(bounds) - 1) << _BITS, np.float32)
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.int64) << _BITS, np.diff(bounds))
    code = np.zeros(len(signs), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        code = (code[: len(signs) - order + 1] << np.uint32(8)) | signs[order - 1 :]
        if order in ORDERS and len(code):
            hashed = ((code + np.uint32(order)) * np.uint32(2654435761)) >> np.uint32(32 - _BITS)
            same = row[: len(code)] == row[order - 1 :]
            out[(row[: len(code)] + hashed)[same]] = 1
    return out.reshape(-1, 1 << _BITS)


def kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Cosine of presence rows with unit-length landmark rows."""
    return (rows @ landmarks.T) / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


@dataclass
class Model:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row per text with a score from 0 to 1 for each language, adding up to 1."""
        bounds, owner = pieces(offsets)
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        for at in range(0, len(owner), 256):
            to = min(at + 256, len(owner))
            edges = bounds[at : to + 1]
            found = kernel(presence(data[edges[0] : edges[-1]], edges - edges[0]), self.landmarks) @ self.weights
            np.add.at(total, owner[at:to], found * np.diff(edges)[:, None])
        total /= np.maximum(np.diff(offsets), 1)[:, None]
        odds = np.exp(8 * (total - total.max(1, keepdims=True)))
        return odds / odds.sum(1, keepdims=True)


def _cut(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text and the bounds of its pieces."""
    data = np.frombuffer(text.encode(), np.uint8)
    return data, pieces(np.array([0, len(data)]))[0]


def fit_kernel_ridge(labels: list[str], texts: list[str], ridge: float = 1e-2) -> Model | None:
    """One-versus-rest kernel ridge regression on Nyström features; None without rows.

    Every piece of a text is an example, with its share of the text as weight.
    """
    if not labels:
        return None
    languages = sorted(set(labels))
    # Landmarks take turns among the languages, so that rare ones have some too.
    draw = np.random.default_rng(0)
    order = draw.permutation(len(labels))
    turn = {x: 0 for x in languages}
    places = []
    for i in order:
        places.append((turn[labels[i]], labels[i], i))
        turn[labels[i]] += 1
    chosen = [i for _, _, i in sorted(places)[:LANDMARKS]]
    rows = []
    for i in chosen:
        data, bounds = _cut(texts[i])
        at = draw.integers(len(bounds) - 1)
        rows.append(presence(data[bounds[at] : bounds[at + 1]], bounds[at : at + 2] - bounds[at]))
    rows = np.concatenate(rows)
    landmarks = rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    squares, products = ridge * np.eye(root.shape[1]), np.zeros((root.shape[1], len(languages)))
    place = {x: i for i, x in enumerate(languages)}
    for label, text in zip(labels, texts):
        data, bounds = _cut(text)
        for at in range(0, len(bounds) - 1, 256):
            edges = bounds[at : at + 257]
            features = kernel(presence(data[edges[0] : edges[-1]], edges - edges[0]), landmarks) @ root
            weighted = features * (np.diff(edges) / max(len(data), 1) / turn[label])[:, None]
            squares += features.T @ weighted
            products[:, place[label]] += weighted.sum(0)
    solved = np.linalg.solve(squares, products)
    return Model(languages, landmarks.astype(np.float32), (root @ solved).astype(np.float32))


def train_language_model(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model | None:
    """Fit on at most about ``per_language`` rows of each value of ``lang``; null languages and texts are left out."""
    known = docs.where(F.col("text").isNotNull()).select("doc_id", "lang", "text")
    return fit_in_one_task(bounded_sample(known, "lang", per_language), fit_kernel_ridge)


def predict_language(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row.

    A text that is null, empty or without any letter is ``und`` with score 0,
    and so is every text if there was nothing to learn from.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [], []
            for lo, hi, texts in text_chunks(batch.column(1)):
                lettered = texts.sums(_ASCII_LETTER[texts.data]) > 0
                for i in np.flatnonzero(~lettered & (np.diff(texts.offsets) > 0)):
                    lettered[i] = any(map(str.isalpha, texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode()))
                if model is None:
                    lettered[:] = False
                found = model.scores(texts.data, texts.offsets) if model else np.zeros((hi - lo, 1))
                best = found.argmax(1)
                languages += [model.languages[b] if ok else "und" for b, ok in zip(best, lettered)]
                scores.append(np.where(lettered, found.max(1), 0.0))
            columns = [batch.column(0), pa.array(languages, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all documents with a model that has seen four of five folds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_language_model(docs.where(fold("doc_id", 5) != 0))
    return predict_language(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
