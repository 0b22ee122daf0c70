"""Toxicity: a support vector machine with a subsequence string kernel.

Two words are similar if they share subsequences of three or four letters, and
the more so the closer those letters stand.  So an insult is still recognised
with a letter inserted, with signs between its letters, or with an ending that
was never seen.  Landmark words stand in for the whole kernel matrix (Nyström).
That makes the decision for a word a sum of one learned weight for each of its
subsequences.

Labels exist for whole documents, while an insult is a word or two, and some labels
are wrong.  Training therefore first finds the words that are in toxic documents far
more often than chance explains, though a few documents labelled clean may hold them
too.  It then fits the machine to tell these from the most suspicious words of clean
documents, again and again as those change.  A document scores as its most suspicious
word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billframe.llm.training import bounded_sample, fit_in_one_task, fold, with_texts
from billframe.llm.words import LOWER, Texts, span_hashes, text_chunks

#: Rows of each label that the model is fitted on at most.
SAMPLE_PER_LABEL = 2500
LANDMARKS = 160
THRESHOLD = 0.7
#: So much of a word's documents must be toxic for it to speak for others.
PURITY = 0.7
_BITS = 17
_DECAY = 0.7
#: Places of the letters of a subsequence, from its first letter on.
_PLACES = [(0, *rest) for order, span in ((3, 5), (4, 6)) for rest in combinations(range(1, span), order - 1)]
_BEGIN, _END = 1, 2
_LETTER = np.isin(np.arange(256), [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])


def spelled_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words reduced to lower-case letters: (letters, begin and end of each word, text of each word).

    Letters that stand alone one after another ("a b c") make up one word.
    """
    kept = _LETTER[texts.data]
    places = np.concatenate([[0], np.cumsum(kept)])
    starts, ends = places[texts.starts], places[texts.ends]
    owner = np.searchsorted(texts.offsets, texts.starts, "right") - 1
    full = ends > starts
    starts, ends, owner = starts[full], ends[full], owner[full]
    single = ends - starts == 1
    joined = np.zeros(len(starts), bool)
    joined[1:] = single[1:] & single[:-1] & (owner[1:] == owner[:-1])
    first = np.flatnonzero(~joined)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    return LOWER[texts.data[kept]], starts[first], ends[last], owner[first]


def marked(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given words one after another, each with a sign at its begin and end: (letters, borders)."""
    sizes = ends - starts + 2
    borders = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(borders[-1]) - np.repeat(borders[:-1], sizes)
    at = np.repeat(starts, sizes) + place - 1
    out = letters[np.clip(at, 0, max(len(letters) - 1, 0))]
    out[borders[:-1]], out[borders[1:] - 1] = _BEGIN, _END
    return out, borders


def subsequences(letters: np.ndarray, borders: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(begin, feature number, weight) of the subsequences of words as ``marked`` gives them."""
    room = np.repeat(borders[1:], np.diff(borders)) - np.arange(len(letters))
    wide = letters.astype(np.uint32)
    for places in _PLACES:
        at = np.flatnonzero(room > places[-1])
        code = np.full(len(at), len(places), np.uint32)
        for p in places:
            code = (code ^ wide[at + p]) * np.uint32(0x01000193)
        code ^= code >> np.uint32(15)
        yield at, (code * np.uint32(2654435761)) >> np.uint32(32 - _BITS), _DECAY ** (places[-1] + 1)


def lengths(borders: np.ndarray) -> np.ndarray:
    """Length of a word in the kernel's space, taking its subsequences as distinct."""
    sizes = np.diff(borders)
    return np.sqrt(sum(np.maximum(sizes - p[-1], 0) * _DECAY ** (2 * (p[-1] + 1)) for p in _PLACES) + 1e-9)


@dataclass
class Model:
    weights: np.ndarray
    offset: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def decide(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The decision value of each word."""
        flat, borders = marked(letters, starts, ends)
        sums = np.zeros(len(flat) + 1)
        for at, feature, weight in subsequences(flat, borders):
            sums[at + 1] += weight * self.weights[feature]
        np.cumsum(sums, out=sums)
        return (sums[borders[1:]] - sums[borders[:-1]]) / lengths(borders) + self.offset

    def score(self, texts: Texts) -> np.ndarray:
        """Probability that each text is toxic; a text without letters gets 0."""
        worst = np.full(len(texts.offsets) - 1, -np.inf)
        letters, starts, ends, owner = spelled_words(texts)
        if len(starts):
            _, first, which = np.unique(span_hashes(letters, starts, ends), return_index=True, return_inverse=True)
            np.maximum.at(worst, owner, self.decide(letters, starts[first], ends[first])[which])
        return self.probability(worst)

    def probability(self, decision: np.ndarray) -> np.ndarray:
        odds = np.exp(-np.clip(self.slope * decision + self.shift, -700, 700))
        return np.where(np.isneginf(decision), 0.0, 1 / (1 + odds))


def _kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    def laid(some: list[bytes]):
        ends = np.cumsum([len(w) for w in some])
        return marked(np.frombuffer(b"".join(some), np.uint8), ends - [len(w) for w in some], ends)

    flat, borders = laid(landmarks)
    owner = np.repeat(np.arange(len(landmarks)), np.diff(borders))
    table = np.zeros((1 << _BITS, len(landmarks)), np.float32)
    for at, feature, weight in subsequences(flat, borders):
        np.add.at(table, (feature, owner[at]), weight)
    table /= lengths(borders).astype(np.float32)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for lo in range(0, len(words), 1000):
        flat, borders = laid(words[lo : lo + 1000])
        sums = np.zeros((len(flat), len(landmarks)), np.float32)
        for at, feature, weight in subsequences(flat, borders):
            sums[at] += weight * table[feature]
        out[lo : lo + 1000] = np.add.reduceat(sums, borders[:-1]) / lengths(borders)[:, None]
    return out


def _fit_words(good: list[bytes], bad: list[bytes]) -> Model:
    """A support vector machine with squared hinge loss on Nyström features, solved by Newton steps."""
    turns = np.random.default_rng(0)
    half = LANDMARKS // 2
    landmarks = bad[:half] + [good[i] for i in sorted(turns.permutation(len(good))[:half])]
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(float))
    kept = values > 1e-4 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    x = np.hstack([_kernel(bad + good, landmarks) @ root, np.ones((len(bad) + len(good), 1))])
    y = np.repeat([1.0, -1.0], [len(bad), len(good)])
    cost = 20 * np.repeat([1 / len(bad), 1 / len(good)], [len(bad), len(good)])
    w, keep = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, 1e-2), 1e-6)
    for _ in range(30):
        active = y * (x @ w) < 1
        xa = x[active] * cost[active, None]
        new = np.linalg.solve(xa.T @ x[active] + np.diag(keep), xa.T @ y[active])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    # A landmark's share in the decision spreads over its subsequences.
    alpha = root @ w[:-1]
    ends = np.cumsum([len(v) for v in landmarks])
    flat, borders = marked(np.frombuffer(b"".join(landmarks), np.uint8), ends - [len(v) for v in landmarks], ends)
    share = np.repeat(alpha / lengths(borders), np.diff(borders))
    weights = np.zeros(1 << _BITS)
    for at, feature, weight in subsequences(flat, borders):
        np.add.at(weights, feature, weight * share[at])
    return Model(weights.astype(np.float32), float(w[-1]))


def independent(bags: list[np.ndarray], long: np.ndarray) -> np.ndarray:
    """The numbers of bags that aren't near copies of earlier ones.

    Near copies mostly agree in the least of their long words under some order.
    """
    seen: list[set[int]] = [set(), set(), set()]
    orders = [np.random.default_rng(i).permutation(len(long)) for i in range(len(seen))]
    out = []
    for i, bag in enumerate(bags):
        words = bag[long[bag]]
        least = [int(order[words].min()) for order in orders] if len(words) else []
        if not any(x in s for x, s in zip(least, seen)):
            out.append(i)
        for x, s in zip(least, seen):
            s.add(x)
    return np.array(out, int)


def telling_words(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Numbers of words that speak for toxic documents, by how many documents of either label hold each.

    Most of a word's documents must be toxic, and so many that not one word in
    all is expected to get there by chance (Chernoff's bound on the binomial tail).
    """
    both, prior = np.maximum(toxic + clean, 1), n_toxic / (n_toxic + n_clean)
    share = toxic / both
    rest = np.maximum(1 - share, 1e-12)
    surprise = both * (share * np.log(np.maximum(share, 1e-12) / prior) + rest * np.log(rest / (1 - prior)))
    return np.flatnonzero((toxic >= 3) & (share >= max(PURITY, prior)) & (surprise >= np.log(10 * len(toxic))))


def explaining_words(bags: list[np.ndarray], clean: np.ndarray, n_clean: int) -> list[int]:
    """Words outside clean documents that together occur in most bags: each time the one that covers most bags still left.

    The bags may as well be wrongly labelled.  So a word must cover so many that
    chance alone would hardly put any of as many words as rare into bags only.
    """
    if not bags:
        return []
    members = np.concatenate(bags)
    owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    totals = np.bincount(np.bincount(members, minlength=len(clean)) + clean)
    expected = totals * (len(bags) / (len(bags) + n_clean)) ** np.arange(len(totals))
    least = next((k for k in range(2, len(totals)) if expected[k:].sum() < 0.5), len(totals))
    usable = clean[members] == 0
    members, owner = members[usable], owner[usable]
    chosen = []
    while len(members):
        counts = np.bincount(members)
        word = int(counts.argmax())
        if counts[word] < least:
            break
        chosen.append(word)
        covered = np.zeros(len(bags), bool)
        covered[owner[members == word]] = True
        members, owner = members[~covered[owner]], owner[~covered[owner]]
    return chosen


def _threshold(clean: np.ndarray, toxic: np.ndarray) -> float:
    """The decision value that separates the groups best, where a false alarm weighs three times a miss."""
    values = np.unique(np.concatenate([clean, toxic]))
    edges = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
    missed = np.searchsorted(np.sort(toxic), edges) / len(toxic)
    alarms = 1 - np.searchsorted(np.sort(clean), edges) / len(clean)
    cost = missed + 3 * alarms
    return float(edges[cost <= cost.min() + 1e-12].mean())


def fit_insults(labels: list[int], texts: list[str], rounds: int = 4) -> Model:
    """Learn from documents labelled 0 or 1.  Unless both labels occur, every text scores 0."""
    seen = dict(zip(texts, labels))
    texts, toxic = list(seen), np.array(list(seen.values()), int) == 1
    number: dict[int, int] = {}
    words: list[bytes] = []
    bags: list[np.ndarray] = []
    for lo, hi, part in text_chunks(pa.array(texts, pa.string())):
        letters, starts, ends, owner = spelled_words(part)
        keys, first, which = np.unique(span_hashes(letters, starts, ends), return_index=True, return_inverse=True)
        ids = np.empty(len(keys), np.int64)
        for i, key in enumerate(keys.tolist()):
            if key not in number:
                number[key] = len(words)
                words.append(letters[starts[first[i]] : ends[first[i]]].tobytes())
            ids[i] = number[key]
        bounds = np.searchsorted(owner, np.arange(hi - lo + 1))
        bags += [np.unique(ids[which[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]
    none = Model(np.zeros(1 << _BITS, np.float32), offset=-np.inf)
    full = np.array([i for i, bag in enumerate(bags) if len(bag)], int)
    if not toxic[full].any() or toxic[full].all():
        return none
    long = np.array([len(w) >= 10 for w in words])

    def counted(which: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        own = [bags[i] for i in which]
        own = [own[i] for i in independent(own, long)]
        return own, np.bincount(np.concatenate(own), minlength=len(words))

    told, counts = counted(full[toxic[full]])
    clean, clean_counts = counted(full[~toxic[full]])
    bad = telling_words(counts, clean_counts, len(told), len(clean)).tolist()
    bad += explaining_words([bag for bag in told if not np.isin(bag, bad).any()], clean_counts, len(clean))
    if not bad:
        return none
    # Documents that hold such a word are no examples of clean ones, whatever their label says.
    sound = [i for i in full if not toxic[i] and not np.isin(bags[i], bad).any()]
    hard = set(np.argsort(-clean_counts, kind="stable")[:2000].tolist()) - set(np.flatnonzero(clean_counts == 0).tolist())
    hard |= set(np.random.default_rng(1).permutation(np.flatnonzero(clean_counts))[:4000].tolist())
    hard -= set(bad)
    ends = np.cumsum([len(w) for w in words])
    letters, starts = np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words]
    for _ in range(rounds):
        model = _fit_words([words[i] for i in sorted(hard)], [words[i] for i in bad])
        decision = np.concatenate([model.decide(letters, starts[at : at + 50_000], ends[at : at + 50_000]) for at in range(0, len(words), 50_000)])
        hard |= {int(bags[i][np.argmax(decision[bags[i]])]) for i in sound}
    worst = np.array([decision[bags[i]].max() for i in full])
    middle = _threshold(worst[~toxic[full]], worst[toxic[full]])
    model.slope = 4 / max(float(np.median(worst[toxic[full]])) - middle, 0.1)
    model.shift = float(np.log(THRESHOLD / (1 - THRESHOLD)) - model.slope * middle)
    return model


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Model:
    """Fit on at most about ``per_label`` documents of either ``toxic`` label; other values and nulls are left out."""
    rows = bounded_sample(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "toxic", per_label)
    sample = with_texts(docs, rows).select("doc_id", F.col("toxic").cast("int"), "text")
    return fit_in_one_task(sample, fit_insults)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row; null and empty texts get 0."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(texts) for _, _, texts in text_chunks(batch.column(1))]
            columns = [batch.column(0), pa.array(np.concatenate(scores) if scores else [], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model that has seen two of three folds of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train_toxicity_model(docs, labels.where(fold("doc_id", 3) != 1))
    return score_documents(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
