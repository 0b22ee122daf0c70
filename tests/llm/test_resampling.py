"""Importance resampling against a plain version, on small rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from billframe.llm import resampling


def features(text: str | None) -> tuple[int, list[int]]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(f.encode()) % resampling.BUCKETS for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_draw_equals_plain_version(spark):
    r = random.Random(3)
    some = ["Ärger", "x1", "the", "THE", "don't", "a-b", "中文字", "end.", "w" * 90, "z" * 64, "ok"]
    texts = [" ".join(r.choices(some, k=r.randint(0, 60))) for _ in range(200)] + [None, "", "?!", "one", "long " * 30_000]
    texts += texts[:5]
    target = ["the end. OK", None, "the the end"]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, rank int, score int").repartition(3)
    got = {x.doc_id: (x.n_features, x.weight, x.score, x.rank) for x in resampling.resample_documents(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}

    found = [features(t) for t in texts]
    s, t = (Counter(b for _, buckets in part for b in buckets) for part in (found, map(features, target)))
    n, m = resampling.BUCKETS, resampling.BUCKETS
    n, m = n + sum(s.values()), m + sum(t.values())
    rows = []
    for i, (words, buckets) in enumerate(found):
        gains = [math.floor(1000 * math.log((t[b] + 1) * n / ((s[b] + 1) * m))) for b in buckets]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((words >= 20, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), i, len(buckets), weight))
    order = sorted((r for r in rows if r[0]), key=lambda r: (-r[1], r[2]))
    rank = {r[2]: k + 1 for k, r in enumerate(order[: len(order) // 4])}
    assert got == {i: (size, weight, score, rank.get(i)) for _, score, i, size, weight in rows}


def test_ties_missing_ids_and_empty_tables(spark):
    text = "same words again " * 10
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, text), (None, None), *[(i, text) for i in (5, 5, 5, 5, 5, 5, 5, 5)]], schema)
    target = spark.createDataFrame([], schema)
    got = resampling.resample_documents(docs, target).collect()
    assert len(got) == 10 and sorted(r.rank for r in got if r.rank) == [1, 2] and all(r.rank is None for r in got if r.doc_id is None)
    assert resampling.resample_documents(target, docs).count() == 0
