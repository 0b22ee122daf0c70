"""Importance resampling: draw the documents that look most like a target corpus.

Words and pairs of words fall into a fixed number of buckets by their CRC-32.
How much more often the target uses a bucket than the documents do is the
bucket's gain, and a document weighs the mean gain of its features.  Adding
Gumbel noise to the weights and taking the highest sums draws documents without
replacement, in proportion to their importance.

The checksums are computed for many features at once.  The distinct features of
a few megabytes of text are put into one matrix of bytes for each length, and a
step updates the checksums of all features in a matrix by their next byte.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billframe.llm.words import Texts, mix, owners, text_chunks, window_hashes
from billframe.operators.ordering import positions
from billframe.session import new_work_dir

BUCKETS = 10_000
#: A document with fewer words is never drawn.
LEAST_WORDS = 20
#: Per cent of the eligible documents that are drawn.
SHARE = 25
SEED = 7
#: Features of more bytes are too rare for a matrix of their own and take the library's checksum, which is equal.
_WIDEST = 64

#: Bytes between words: ASCII characters other than digits and lower-case letters.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False


def _crc_table() -> np.ndarray:
    """What each byte value adds to a CRC-32 (reflected polynomial EDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> np.uint32(1) ^ np.uint32(0xEDB88320), table >> np.uint32(1))
    return table


_CRC = _crc_table()


def span_crcs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The unsigned CRC-32 of each span of ``data``, computed together for all spans of a length."""
    out = np.zeros(len(starts), np.uint32)
    order = np.argsort(sizes, kind="stable")
    lengths, first = np.unique(sizes[order], return_index=True)
    for size, lo, hi in zip(lengths.tolist(), first, np.append(first[1:], len(order))):
        members = order[lo:hi]
        if size > _WIDEST:
            out[members] = [zlib.crc32(data[s : s + size].tobytes()) for s in starts[members].tolist()]
            continue
        crc = np.full(len(members), 0xFFFFFFFF, np.uint32)
        for column in data[starts[members] + np.arange(size)[:, None]]:
            crc = _CRC[(crc ^ column) & np.uint32(0xFF)] ^ crc >> np.uint32(8)
        out[members] = ~crc
    return out


def feature_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text) of every word and of every two neighbouring words of a text."""
    n = len(texts.starts)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # The words again with one space after each, so that two neighbours are one span.
    sizes = texts.ends - texts.starts
    ends = np.cumsum(sizes + 1) - 1
    begins = ends - sizes
    source = np.arange(ends[-1] + 1) + np.repeat(texts.starts - begins, sizes + 1)
    plain = texts.data[np.minimum(source, len(texts.data) - 1)]
    plain[ends] = 0x20
    words = texts.word_hashes()
    owner = owners(texts.first)
    pairs = np.flatnonzero(owner[:-1] == owner[1:])
    keys = np.concatenate([mix(words), window_hashes(words, 2)[pairs]])
    first_word = np.concatenate([np.arange(n), pairs])
    last_word = np.concatenate([np.arange(n), pairs + 1])
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    starts = begins[first_word[first]]
    crcs = span_crcs(plain, starts, ends[last_word[first]] - starts)
    return (crcs % np.uint32(BUCKETS)).astype(np.int64)[which], owner[first_word]


def count_buckets(texts: DataFrame) -> np.ndarray:
    """How many features of all texts (column ``text``) fall into each bucket; every task sends one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, part in text_chunks(batch.column(0), lower=True, space=_BETWEEN):
                counts += np.bincount(feature_buckets(part)[0], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    rows = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.collect():
        out[bucket] = n
    return out


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier the target is to use a bucket; each bucket counts once more than seen."""
    t, s = float(target.sum() + BUCKETS), float(source.sum() + BUCKETS)
    ratios = (target + 1.0) * s / ((source + 1.0) * t)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def _noise(doc_id: object) -> int:
    """Thousandths of Gumbel noise that depends on the seed and the document's id alone."""
    h = int(hashlib.sha256(f"{SEED}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row; texts without words weigh 0."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for lo, hi, part in text_chunks(batch.column(1), lower=True, space=_BETWEEN):
                buckets, owner = feature_buckets(part)
                sums = np.zeros(hi - lo, np.int64)
                np.add.at(sums, owner, gains[buckets])
                words[lo:hi] = part.n_words
                features[lo:hi] = np.bincount(owner, minlength=hi - lo)
                weights[lo:hi] = sums // np.maximum(features[lo:hi], 1)
            noise = pa.array([None if i is None else _noise(i) for i in batch.column(0).to_pylist()], pa.int64())
            score = pc.add(pa.array(weights), noise)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words), pa.array(features), pa.array(weights), score],
                names=["doc_id", "n_words", "n_features", "weight", "score"],
            )

    schema = f"doc_id {kind}, n_words long, n_features long, weight long, score long"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def resample_documents(docs: DataFrame, target: DataFrame, share: int = SHARE) -> DataFrame:
    """Draw ``share`` per cent of the documents, those most like the texts of ``target`` first.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank`` of every row; ``rank`` counts the drawn ones from 1 and is null for
    the others.  Equal scores go by the smaller ``doc_id``, which must be an
    integer.  Documents with fewer than ``LEAST_WORDS`` words or without an id
    aren't drawn.  Null texts count as empty, repeated rows as documents of their
    own, and an empty table gives an empty result.  Other columns are not read.
    """
    spark = docs.sparkSession
    gains = bucket_gains(count_buckets(target), count_buckets(docs))
    # Read several times below, and a few numbers a document: written once.
    path = f"{new_work_dir(spark, 'resampling')}/scores"
    weigh_documents(docs, gains).write.parquet(path)
    scored = spark.read.parquet(path)
    eligible = scored.where((F.col("n_words") >= LEAST_WORDS) & F.col("score").isNotNull())
    # Scores are thousandths of logarithms, so there are some ten thousand different ones, however many documents.
    sizes = sorted(((r["score"], r["count"]) for r in eligible.groupBy("score").count().collect()), reverse=True)
    left = sum(n for _, n in sizes) * share // 100
    ahead, before = [], 0
    for score, n in sizes:
        if before >= left:
            break
        ahead.append((score, before))
        before += n
    lowest = ahead[-1][0] if ahead else None
    offsets = F.broadcast(spark.createDataFrame(ahead, "score long, _ahead long"))
    near = eligible.where(F.col("score") >= F.lit(lowest).cast("long"))
    place = F.col("_ahead") + F.col("_place")
    ranked = positions(near, ["score"], "doc_id", name="_place").join(offsets, "score").select(
        *scored.columns, F.when(place <= left, place).alias("rank")
    )
    drawable = (F.col("n_words") >= LEAST_WORDS) & F.coalesce(F.col("score") >= F.lit(lowest).cast("long"), F.lit(False))
    return ranked.unionByName(scored.where(~drawable).withColumn("rank", F.lit(None).cast("long")))


def draw_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw the quarter of all documents that is most like the benchmark's texts."""
    docs, target = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample_documents(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
