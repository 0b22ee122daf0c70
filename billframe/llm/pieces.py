"""SentencePiece encoding with the n best segmentations, and decoding.

The pieces of a vocabulary that match a text form a lattice, and a segmentation
is a path through it.  A forward Viterbi pass gives the best score from the begin
to every place.  These scores are exact heuristics for an A-star search from the
end back to the begin, which therefore finds paths in the order of their score.

No piece goes on after a word has ended, so the lattice of a text falls apart into
those of its words.  The forward pass runs for many distinct words at once, and
words met before are remembered.  The search is needed only for the words of a text
in which another path costs least, since the next best paths of the text differ from
the best one there.

A BPE model defines one segmentation by its merges.  That one, as the
sentencepiece library gives it, is the text's encoding then, and the lattice gives
only the alternatives.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, count, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from billframe.llm.words import CHUNK_BYTES, span_hashes, text_chunks

#: Words of more bytes than this are searched one by one.
_LONG = 64
_SLOT_BITS = 19
#: Bytes of distinct words that are searched at once; each takes some 150 bytes of tables.
_BLOCK_BYTES = 256 << 10
#: Words that the sentencepiece library gets at once.
_LINE_WORDS = 64
#: Pieces of distinct words whose encodings are remembered, some 25 bytes each.
_KNOWN = 1 << 21
#: Pieces in the further paths that are remembered, some 40 bytes each.
_SEARCHED = 1 << 19
#: Changed words after which the alternatives found so far are handed on.
_BLOCK_EDITS = 1 << 17
#: Segmentations of each text unless asked otherwise, as many as the sentencepiece command line gives.
N_BEST = 10
_SPACE = "▁"


class Vocabulary:
    """Pieces with log-probabilities, read from a SentencePiece model file.

    A unigram model holds log-probabilities.  A BPE model holds the rank in
    which pieces were merged; by Zipf's law that stands for a probability in
    proportion to 1 / rank.  Characters without a piece are spelled in bytes.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        plain = [i for i in ids if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        scores = np.array([self.model.get_score(i) for i in plain])
        self.merges = bool((scores == np.round(scores)).all())
        if self.merges:
            ranks = 1 - scores
            scores = -np.log(ranks) - np.log((1 / ranks).sum())
        # Multiples of a power of two add up without rounding, so equal costs are found equal.
        scores = np.round(scores * 2**20) / 2**20
        texts = [self.model.id_to_piece(i).replace(_SPACE, " ").encode() for i in plain]
        if any(b" " in t.lstrip(b" ") for t in texts):
            raise ValueError("pieces of several words are not supported")
        self.pieces = dict(zip(texts, zip(plain, scores.tolist())))
        spelled = {i: int(self.model.id_to_piece(i)[1:-1], 16) for i in ids if self.model.is_byte(i)}
        self.byte_ids = {b: i for i, b in spelled.items()}
        self.byte_score = float(scores.min()) - 10
        self.longest = max(map(len, texts))
        self.score_of = np.full(len(ids), self.byte_score)
        self.score_of[plain] = scores
        self.bytes_of = [b""] * len(ids)
        for text, i in zip(texts, plain):
            self.bytes_of[i] = text
        for i, b in spelled.items():
            self.bytes_of[i] = bytes([b])
        self._build_table(texts, plain, scores)
        self._bytes = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self._sizes = np.array([len(b) for b in self.bytes_of])
        self._begins = np.cumsum(self._sizes) - self._sizes
        self._words: dict[int, _Words] = {}

    def words(self, n: int) -> _Words:
        """The words that have been met when ``n`` segmentations were asked for."""
        return self._words.setdefault(n, _Words(self, n))

    def _build_table(self, texts: list[bytes], ids: list[int], scores: np.ndarray) -> None:
        """Two tables of hash slots; a piece whose slot is taken in the first one lies in the second."""
        codes = []
        for t in texts:
            code = 0
            for b in t:
                code = (code * 0x100000001B3 + b + 1) & 0xFFFFFFFFFFFFFFFF
            codes.append(code)
        codes, left = np.array(codes, np.uint64), np.arange(len(codes))
        self._tables = []
        for multiplier in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F):
            slots = ((codes[left] * np.uint64(multiplier)) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
            _, first = np.unique(slots, return_index=True)
            held = np.zeros(1 << _SLOT_BITS, np.uint64)
            which = np.zeros(1 << _SLOT_BITS, np.int32)
            held[slots[first]], which[slots[first]] = codes[left[first]], left[first]
            self._tables.append((np.uint64(multiplier), held, which))
            left = np.delete(left, first)
            if not len(left):
                break
        assert not len(left)
        self._ids, self._scores = np.array(ids, np.int32), scores

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``codes``, number of the piece) of those hashes that are pieces."""
        places, found = [], []
        for multiplier, held, which in self._tables:
            slots = ((codes * multiplier) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
            hit = np.flatnonzero(held[slots] == codes)
            hit = hit[codes[hit] != 0]
            places.append(hit)
            found.append(which[slots[hit]])
        return np.concatenate(places), np.concatenate(found)

    def spelled(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all pieces one after another, and where each piece ends."""
        sizes = self._sizes[ids]
        ends = np.cumsum(sizes)
        return self._bytes[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._begins[ids] - ends + sizes, sizes)], ends

    def merged(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The library's ids of many words, and their borders.  Each has the space before it, which the library adds by itself."""
        n = len(borders) - 1
        # No piece crosses a border, so words are encoded in lines; spaces alone would run into the next word.
        blank = np.flatnonzero(data[borders[1:] - 1] == 0x20)
        for cuts in (np.unique(np.concatenate([np.arange(0, n, _LINE_WORDS), blank, blank + 1, [n]])), np.arange(n + 1)):
            lines = [data[a:b].tobytes() for a, b in pairwise(borders[cuts].tolist())]
            found = self.model.encode([line.decode().removeprefix(" ") for line in lines], num_threads=1)
            found = [ids or [self.pieces[line][0]] for ids, line in zip(found, lines)]
            edges = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
            ids = np.fromiter(chain.from_iterable(found), np.int32, edges[-1])
            ends = np.concatenate([[0], np.cumsum(self._sizes[ids])])
            inner = np.searchsorted(ends, borders)
            if ends[-1] == borders[-1] and (ends[inner] == borders).all():
                return ids, inner
        # Pieces that don't spell their words tell no borders.
        return ids, edges

    def edges(self, word: bytes) -> list[list[tuple[int, int, float]]]:
        """For each place in a word, the pieces that end there: (begin, id, score)."""
        out: list[list[tuple[int, int, float]]] = [[] for _ in range(len(word) + 1)]
        at = 0
        for char in word.decode():
            size = len(char.encode())
            for end in range(at + size, min(len(word), at + self.longest) + 1):
                piece = self.pieces.get(word[at:end])
                if piece:
                    out[end].append((at, *piece))
            if word[at : at + size] not in self.pieces:
                for i in range(at, at + size):
                    out[i + 1].append((i, self.byte_ids[word[i]], self.byte_score))
            at += size
        return out

    def best_paths(self, word: bytes, n: int, loss: float = np.inf) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word, best first: (score, piece ids).  Those that lose more than ``loss`` against the best are left out."""
        edges = self.edges(word)
        forward = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            forward[end] = max((forward[a] + s for a, _, s in edges[end]), default=-np.inf)
        # Of paths with equal costs, the search goes on with the longest.
        turn, least = count(), forward[-1] - loss
        heap = [(-forward[-1], 0.0, next(turn), len(word), None)]
        out: list[tuple[float, tuple[int, ...]]] = []
        while heap and len(out) < n:
            _, done, _, at, path = heapq.heappop(heap)
            if at == 0:
                ids = []
                while path:
                    ids.append(path[0])
                    path = path[1]
                out.append((done, tuple(ids)))
                continue
            for a, piece, score in edges[at]:
                whole = done + score + forward[a]
                if whole >= least and whole > -np.inf:
                    heapq.heappush(heap, (-whole, done + score, next(turn), a, (piece, path)))
        return out

    def segment(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Forward pass over many words: (ids of all, borders of the ids, best scores, cost of the second best)."""
        n, sizes = len(borders) - 1, np.diff(borders)
        long = np.flatnonzero(sizes > _LONG)
        usual = np.where(sizes > _LONG, 0, sizes)
        end_of = np.repeat(borders[1:], sizes)
        node = np.arange(len(data)) + np.repeat(np.arange(n), sizes)
        best = np.full(len(data) + n, -np.inf)
        second, back, piece = best.copy(), np.zeros(len(best), np.int16), np.zeros(len(best), np.int32)
        first_node = borders[:-1] + np.arange(n)
        best[first_node] = 0
        room = end_of - np.arange(len(data))
        begins, widths, which = [], [], []
        at = np.flatnonzero(np.repeat(sizes <= _LONG, sizes) & ((data & 0xC0) != 0x80))
        code = np.zeros(len(at), np.uint64)
        covered = np.zeros(len(data), bool)
        for width in range(1, min(self.longest, int(usual.max(initial=0))) + 1):
            fits = room[at] >= width
            at, code = at[fits], code[fits]
            code = code * np.uint64(0x100000001B3) + data[at + width - 1].astype(np.uint64) + np.uint64(1)
            hit, found = self.find(code)
            begins.append(at[hit])
            widths.append(np.full(len(hit), width, np.int16))
            which.append(found)
        begin, width, which = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (begins, widths, which))
        score, ids = self._scores[which] if len(which) else np.zeros(0), self._ids[which] if len(which) else np.zeros(0, np.int32)
        # Characters without a piece of their own go byte by byte.
        lead = np.where(data < 0x80, 1, np.where(data >= 0xF0, 4, np.where(data >= 0xE0, 3, 2)))
        whole = begin[width == lead[begin]]
        covered[whole] = True
        bare = np.flatnonzero(((data & 0xC0) != 0x80) & ~covered & np.repeat(sizes <= _LONG, sizes))
        spelled = np.concatenate([bare[lead[bare] > k] + k for k in range(4)])
        if len(spelled):
            begin, width = np.concatenate([begin, spelled]), np.concatenate([width, np.ones(len(spelled), np.int16)])
            table = np.array([self.byte_ids.get(b, 0) for b in range(256)], np.int32)
            ids, score = np.concatenate([ids, table[data[spelled]]]), np.concatenate([score, np.full(len(spelled), self.byte_score)])
        # Edges by the place in the word where they end, then by length, so that each step has one edge for a node.
        ends = begin + width - np.repeat(borders[:-1], sizes)[begin]
        step = ends * (self.longest + 1) + width
        # Numbers of 16 bits are sorted without comparing them.
        order = np.argsort(step.astype(np.uint16) if (_LONG + 1) * (self.longest + 1) < 1 << 16 else step, kind="stable")
        begin, width, ids, score = begin[order], width[order].astype(np.int64), ids[order], score[order]
        steps = np.flatnonzero(np.diff(step[order], prepend=-1))
        for lo, hi in zip(steps, np.append(steps[1:], len(begin))):
            source = node[begin[lo:hi]]
            target = source + width[lo]
            one, two = best[source] + score[lo:hi], second[source] + score[lo:hi]
            old = best[target]
            better = one > old
            second[target] = np.maximum(np.maximum(second[target], two), np.where(better, old, one))
            best[target] = np.where(better, one, old)
            changed = target[better]
            back[changed], piece[changed] = width[lo], ids[lo:hi][better]
        last = first_node + sizes
        on_path = np.zeros(len(best), bool)
        at, stop = last[sizes <= _LONG], first_node[sizes <= _LONG]
        while len(at):
            going = at > stop
            at, stop = at[going], stop[going]
            on_path[at] = True
            at = at - back[at]
        total = np.concatenate([[0], np.cumsum(on_path)])
        counts = total[last + 1] - total[first_node]
        ids, scores = piece[on_path], best[last]
        gaps = np.where(second[last] > -np.inf, scores - np.maximum(second[last], -1e300), np.inf)
        if len(long):
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i in long:
                paths = self.best_paths(data[borders[i] : borders[i + 1]].tobytes(), 2)
                parts[i], scores[i] = np.array(paths[0][1], np.int32), paths[0][0]
                gaps[i] = paths[0][0] - paths[1][0] if len(paths) > 1 else np.inf
            counts, ids = np.array([len(p) for p in parts]), np.concatenate(parts)
        return ids, np.concatenate([[0], np.cumsum(counts)]), scores, gaps


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _greatest_loss(gaps: list[float], n: int) -> float:
    """What the ``n`` best choices of paths lose at most, as the second best paths of the words already tell."""
    sums = [0.0]
    for gap in gaps:
        if len(sums) == n and gap >= sums[-1]:
            break
        sums = sorted(sums + [s + gap for s in sums])[:n]
    return sums[-1] if len(sums) == n else np.inf


def _cheapest(words: list[int], gaps: list[float], paths_of: Callable[[int, float], list], n: int) -> list[tuple[float, dict[int, tuple[int, ...]]]]:
    """The ``n`` best choices of paths for words, best first: what each loses against the best one, and the words it changes.

    ``words`` come in the order of their ``gaps``, the loss of their second best path.
    """
    loss = _greatest_loss(gaps, n)
    ranked: list[tuple[float, dict[int, tuple[int, ...]]]] = [(0.0, {})]
    for at, gap in zip(words, gaps):
        least = ranked[-1][0] if len(ranked) == n else -np.inf
        if -gap <= least:
            break
        (top, _), *others = paths_of(at, loss)
        found = [(cost, edits, None) for cost, edits in ranked]
        for cost, edits in ranked:
            for score, path in others:
                if cost + score - top <= least:
                    break
                found.append((cost + score - top, edits, path))
        found.sort(key=itemgetter(0), reverse=True)
        ranked = [(cost, edits if path is None else edits | {at: path}) for cost, edits, path in found[:n]]
    return ranked


def _joined(parts: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """Parts of a table (ids of all words, their borders, and values per word), one after another."""
    ids, edges, *values = zip(*parts)
    begins = np.cumsum([0, *map(len, ids)])
    edges = np.concatenate([[0], *(e[1:] + begin for e, begin in zip(edges, begins))])
    return [np.concatenate(ids), edges, *map(np.concatenate, values)]


def _in_blocks(work: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]], data: np.ndarray, borders: np.ndarray) -> list[np.ndarray]:
    """The table that ``work`` gives for many words, done for a block of them at a time."""
    parts, at = [], 0
    while at < len(borders) - 1:
        to = max(at + 1, int(np.searchsorted(borders, borders[at] + _BLOCK_BYTES, "right")) - 1)
        parts.append(work(data[borders[at] : borders[to]], borders[at : to + 1] - borders[at]))
        at = to
    return _joined(parts)


def _differing(a: np.ndarray, a_edges: np.ndarray, b: np.ndarray, b_edges: np.ndarray) -> np.ndarray:
    """The numbers of those lists that are not equal in ``a`` and ``b``."""
    sizes = np.diff(a_edges)
    equal = sizes == np.diff(b_edges)
    kept = np.repeat(equal, sizes)
    shift = np.repeat((b_edges - a_edges)[:-1], sizes)
    at = np.flatnonzero(kept)
    wrong = np.zeros(len(a), bool)
    wrong[at] = a[at] != b[at + shift[at]]
    total = np.concatenate([[0], np.cumsum(wrong)])
    return np.flatnonzero(~equal | (total[a_edges[1:]] > total[a_edges[:-1]]))


def _lists(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), values)


def _gathered(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs of ``values``, one after another."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)]


class _Words:
    """The encodings of words met so far.  Most words of a text have been met before, and each is worked out once.

    ``encoded`` holds the ids of all words, their borders, and whether decoding
    loses something.  ``best`` holds the ids of their best paths, the borders,
    scores, what the second best path loses, and whether the encoding is another one.
    """

    def __init__(self, vocabulary: Vocabulary, n: int):
        self.vocabulary, self.n = vocabulary, n
        self._searched: dict[bytes, tuple[float, list]] = {}
        self._n_searched = 0
        none = [np.zeros(0, np.int32), np.zeros(1, np.int64)]
        self.encoded = [*none, np.zeros(0, bool)]
        self.best = [*none, np.zeros(0), np.zeros(0), np.zeros(0, bool)]
        self._hashes, self._numbers, self._again = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word in the tables."""
        if len(self.encoded[0]) > _KNOWN:
            self._forget()
        hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        spot = np.searchsorted(self._hashes, hashes)
        new = np.append(self._hashes, np.uint64(0))[spot] != hashes
        new[spot == len(self._hashes)] = True
        numbers = np.empty(len(hashes), np.int64)
        numbers[~new] = self._numbers[spot[~new]]
        self._again[numbers[~new]] = True
        if new.any():
            numbers[new] = len(self._numbers) + np.arange(new.sum())
            begins, sizes = starts[first[new]], (ends - starts)[first[new]]
            self._add(_gathered(data, begins, sizes), np.concatenate([[0], np.cumsum(sizes)]))
            self._hashes, self._numbers = np.insert(self._hashes, spot[new], hashes[new]), np.insert(self._numbers, spot[new], numbers[new])
            self._again = np.append(self._again, np.zeros(len(sizes), bool))
        return numbers[which]

    def _add(self, data: np.ndarray, borders: np.ndarray) -> None:
        vocabulary = self.vocabulary
        if self.n > 1 or not vocabulary.merges:
            ids, edges, scores, gaps = _in_blocks(vocabulary.segment, data, borders)
            best = ids, edges, scores, gaps, np.zeros(len(scores), bool)
        if vocabulary.merges:
            ids, edges = _in_blocks(vocabulary.merged, data, borders)
        if self.n > 1:
            best[-1][_differing(*best[:2], ids, edges)] = True
            self.best = _joined([self.best, best])
        decoded, stops = vocabulary.spelled(ids)
        lost = np.zeros(len(borders) - 1, bool)
        lost[_differing(decoded, np.concatenate([[0], stops])[edges], data, borders)] = True
        self.encoded = _joined([self.encoded, (ids, edges, lost)])

    def _forget(self) -> None:
        """Keep only the words that were met again since the last time."""
        kept = np.flatnonzero(self._again)
        for table in [self.encoded, self.best] if self.n > 1 else [self.encoded]:
            ids, edges, *values = table
            sizes = np.diff(edges)[kept]
            table[:] = [_gathered(ids, edges[kept], sizes), np.concatenate([[0], np.cumsum(sizes)]), *(v[kept] for v in values)]
        left = self._again[self._numbers]
        self._hashes, self._numbers = self._hashes[left], (np.cumsum(self._again) - 1)[self._numbers[left]]
        self._again = np.zeros(len(kept), bool)

    def paths(self, word: bytes, loss: float) -> list[tuple[float, tuple[int, ...]]]:
        """The best paths of a word, at least those that lose no more than ``loss``."""
        known, paths = self._searched.get(word, (-1.0, []))
        if known < loss:
            if self._n_searched > _SEARCHED:
                self._searched.clear()
                self._n_searched = 0
            paths = self.vocabulary.best_paths(word, self.n, loss)
            self._searched[word] = loss, paths
            self._n_searched += sum(len(ids) for _, ids in paths)
        return paths


def _encode(vocabulary: Vocabulary, column: pa.Array, n: int) -> Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]:
    """Per chunk of texts: ids, their score, the further segmentations, and whether decoding the ids gives the text."""
    given = [t or "" for t in column.to_pylist()]
    normal = [vocabulary.model.normalize(t).replace(_SPACE, " ") if t else "" for t in given]
    kept = np.array([a.removeprefix(" ") == b for a, b in zip(normal, given)], bool)
    normalised = pa.array(normal, pa.string())
    words = vocabulary.words(n)
    for lo, hi, texts in text_chunks(normalised, limit=2 * CHUNK_BYTES):
        data = texts.data
        space = data == 0x20
        begins = np.zeros(len(data), bool)
        begins[1:] = space[1:] & ~space[:-1]
        begins[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        which = words.find(data, starts, ends)
        ids, edges, lost = words.encoded
        counts = np.diff(edges)[which]
        places = np.concatenate([[0], np.cumsum(counts)])
        flat = ids[np.repeat(edges[:-1][which] - places[:-1], counts) + np.arange(places[-1])]
        bounds = np.searchsorted(starts, texts.offsets)
        encoded = pa.ListArray.from_arrays(pa.array(places[bounds].astype(np.int32)), pa.array(flat))
        sums = np.concatenate([[0], np.cumsum(vocabulary.score_of[flat])])
        total = sums[places[bounds[1:]]] - sums[places[bounds[:-1]]]
        # A text comes back if all its words do.
        n_lost = np.concatenate([[0], np.cumsum(lost[which])])[bounds]
        restored = kept[lo:hi] & (n_lost[1:] == n_lost[:-1])
        if n == 1:
            yield encoded, pa.array(total), pa.array([[]] * (hi - lo), _OTHERS), pa.array(restored)
            continue
        best_ids, best_edges, scores, gaps, differs = words.best
        sums = np.concatenate([[0], np.cumsum(scores[which])])
        best = (sums[bounds[1:]] - sums[bounds[:-1]]).tolist()

        def paths_of(at: int, loss: float) -> list[tuple[float, tuple[int, ...]]]:
            return words.paths(data[starts[at] : ends[at]].tobytes(), loss)

        owner = np.repeat(np.arange(hi - lo), np.diff(bounds))
        gaps = gaps[which]
        # The best path differs from the encoding in the words that merges split otherwise; the next ones in some more.
        split = differs[which]
        elsewhere = np.flatnonzero(split)
        own = np.searchsorted(elsewhere, bounds)
        sizes_own = np.diff(own).tolist()

        def as_edits(at: np.ndarray, begins: np.ndarray, n_ids: np.ndarray) -> np.ndarray:
            """Place, count, and where the new ids lie, of changes to words."""
            return np.stack([places[at] - places[bounds[owner[at]]], counts[at], begins, n_ids])

        begins, n_ids = best_edges[which[elsewhere]], np.diff(best_edges)[which[elsewhere]]
        usual, usual_ids = as_edits(elsewhere, np.cumsum(n_ids) - n_ids, n_ids), _gathered(best_ids, begins, n_ids)
        done, n_edits = 0, 0
        of_text, text_of, costs, changed, paths = [], [], [], [], []
        for i in range(hi - lo):
            nearest = bounds[i] + np.argsort(gaps[bounds[i] : bounds[i + 1]], kind="stable")[: n - 1]
            further = 0
            for cost, edits in _cheapest(nearest.tolist(), gaps[nearest].tolist(), paths_of, n):
                if further == n - 1:
                    break
                size, new = sizes_own[i], []
                for at, path in sorted(edits.items()):
                    # A path of a word can lead back to its encoding.
                    back = split[at] and flat[places[at] : places[at + 1]].tolist() == list(path)
                    size += (not back) - int(split[at])
                    new.append((len(costs), at, back))
                if size:
                    changed += new
                    paths += [edits[at] for _, at, _ in new]
                    text_of.append(i)
                    costs.append(best[i] + cost)
                    n_edits += size
                    further += 1
            of_text.append(further)
            if n_edits < _BLOCK_EDITS and i + 1 < hi - lo:
                continue
            # Each alternative has the changes that lead to the text's best path, and its own ones in their places or between them.
            texts_of = np.array(text_of, np.int64)
            begins, n_own = own[texts_of], np.diff(own)[texts_of]
            total_own = np.concatenate([[0], np.cumsum(n_own)])
            row, at, back = np.array(changed, np.int64).reshape(-1, 3).T
            n_ids = np.fromiter(map(len, paths), np.int64, len(paths))
            pool = np.concatenate([usual_ids, np.fromiter(chain.from_iterable(paths), np.int32, n_ids.sum())])
            spot = total_own[row] + np.searchsorted(elsewhere, at) - begins[row]
            kept_own = np.ones(total_own[-1], bool)
            kept_own[spot[split[at]]] = False
            new = back == 0
            spot = np.concatenate([[0], np.cumsum(kept_own)])[spot[new]]
            edits = _gathered(usual.T, begins, n_own)[kept_own].T
            edits = np.insert(edits, spot, as_edits(at, len(usual_ids) + np.cumsum(n_ids) - n_ids, n_ids)[:, new], axis=1)
            per_row = n_own - np.bincount(row[split[at]], minlength=len(costs)) + np.bincount(row[new], minlength=len(costs))
            ids_of_edits = _lists(edits[3], pa.array(_gathered(pool, edits[2], edits[3])))
            edits = pa.StructArray.from_arrays([pa.array(edits[0].astype(np.int32)), pa.array(edits[1].astype(np.int32)), ids_of_edits], ["place", "count", "ids"])
            others = _lists(of_text, pa.StructArray.from_arrays([pa.array(costs, pa.float64()), _lists(per_row, edits)], ["score", "edits"]))
            yield encoded[done : i + 1], pa.array(total[done : i + 1]), others, pa.array(restored[done : i + 1])
            done, n_edits = i + 1, 0
            of_text, text_of, costs, changed, paths = [], [], [], [], []


_OTHERS = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(pa.struct([("place", pa.int32()), ("count", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))
_OTHERS_SQL = "array<struct<score:double,edits:array<struct<place:int,count:int,ids:array<int>>>>>"


def encode_documents(docs: DataFrame, model_path: str, n: int = N_BEST) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``ids``, ``score``, ``others`` and ``restored`` of every row.

    ``ids`` is the segmentation that the model defines: of a unigram model the
    best one, of a BPE model that of its merges.  ``others`` holds the best of the
    further ones, so that there are ``n`` in all, each with its score and as edits of
    ``ids``: from ``place`` on, ``ids`` of the edit stand for ``count`` pieces.
    ``restored`` says whether decoding gives the text back.  Null and empty texts
    have no pieces, and repeated rows give repeated results.  The model file must
    lie at the same path on every executor.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model_path)
        for batch in (b.slice(at, 2000) for b in batches for at in range(0, b.num_rows, 2000)):
            at = 0
            for ids, score, others, restored in _encode(vocabulary, batch.column(1), n):
                columns = [batch.column(0)[at : at + len(ids)], ids.value_lengths().cast(pa.int64()), ids, score, others, restored]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_pieces", "ids", "score", "others", "restored"])
                at += len(ids)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_pieces long, ids array<int>, score double, others {_OTHERS_SQL}, restored boolean")


def decode_ids(vocabulary: Vocabulary, ids: list[int]) -> str:
    """The text of a segmentation, without the space that encoding puts before it."""
    return b"".join(map(vocabulary.bytes_of.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``ids``; null ids give a null text."""
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model_path)
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            texts = [None if ids is None else decode_ids(vocabulary, ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def segment_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as piece ids, each with its next best segmentations, decoded again to see that nothing was lost."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), model)
