"""Token counts of whole texts, with a cache keyed by content and tokenizer.

Each distinct text is encoded once per tokenizer.  Its count is stored under a
digest of the text and a digest of the tokenizer file, so a later run over a
corpus that mostly stayed the same encodes only what is new.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billframe.session import shared_dir

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"
#: How byte-level BPE vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_digest(path: str) -> str:
    """Identifies a tokenizer version: the digest of its file."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def content_digest(text: Column) -> Column:
    """Digest of a text as the tokenizer sees it: null is the empty text, all else counts as written."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def byte_level_ranks(parts: dict) -> dict[bytes, int] | None:
    """The vocabulary of a tokenizer file as bytes and merge ranks, if it is plain byte-level BPE; else None.

    Such files write each byte as a printable character: printable Latin-1 as
    itself, the others in order from code point 256 on.
    """
    split = parts["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    added = parts["added_tokens"]
    if not plain or parts["normalizer"] or parts["model"]["type"] != "BPE" or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        return None
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = parts["model"]["vocab"]
    special = {t["content"] for t in added}
    merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in parts["model"]["merges"]]
    ids = [vocabulary[m] for m in merges]
    if ids != sorted(ids) or len(set(ids)) != len(vocabulary) - 256 - len(special & vocabulary.keys()):
        return None
    return {bytes(value[c] for c in token): i for token, i in vocabulary.items() if token not in special}


def load_counter(path: str) -> Callable[[str], int]:
    """A function that counts the tokens of a text, without begin, end or added special tokens.

    ``.model`` files are read by sentencepiece and ``.json`` files by the
    tokenizers library.  Plain byte-level BPE goes to tiktoken instead, which
    finds the same tokens in about a third of the time.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    with open(path, encoding="utf-8") as f:
        parts = json.load(f)
    ranks = byte_level_ranks(parts)
    if ranks is not None:
        import tiktoken

        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        return lambda text: len(encoding.encode(text, allowed_special="all"))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _count_batches(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_counter(path)
        for batch in batches:
            found = pa.array([count(text.as_py()) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["content", "n_tokens"])

    return run


def read_cache(spark: SparkSession, cache_dir: str) -> DataFrame:
    """The stored counts; a folder that doesn't exist yet is an empty cache."""
    path = spark._jvm.org.apache.hadoop.fs.Path(cache_dir)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``.

    The tokenizer file must lie at the same path on every executor.  Texts that
    the cache lacks are encoded once each and appended to it; copies share one
    entry.  Null and empty texts have 0 tokens.  Repeated rows stay repeated.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer_path)
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("content", content_digest(F.col("text")))

    def known() -> DataFrame:
        return read_cache(spark, cache_dir).where(F.col("tokenizer") == version).select("content", "n_tokens")

    misses = keyed.select("content", "text").join(known().select("content"), "content", "left_anti").dropDuplicates(["content"])
    counted = misses.mapInArrow(_count_batches(tokenizer_path), "content binary, n_tokens long")
    counted.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_dir)
    # Two runs that fill one cache at the same time can both add a text.
    counts = known().groupBy("content").agg(F.first("n_tokens").alias("n_tokens"))
    sizes = keyed.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")


def count_document_tokens(spark: SparkSession, sf_dir: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of all documents with the byte-level BPE vocabulary and mark those over the limit.

    Starts with an empty cache below the cluster's shared folder.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cache = f"{shared_dir(spark)}/token-counts-{uuid.uuid4().hex[:12]}"
    counts = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer, cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
