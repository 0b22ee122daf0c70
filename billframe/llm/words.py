"""Words, lines and their hashes over Arrow string columns, computed with numpy.

A string column already holds all its texts as one run of UTF-8 bytes, so words
are found and hashed for thousands of documents at once, without a Python
string per document.  Work goes in chunks of a few megabytes of whole texts,
which keeps the memory of a task small and independent of the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; a longer single text is its own chunk.
CHUNK_BYTES = 2 << 20
#: Bytes hashed in one step, which bounds the tables of powers.
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: White space that separates words: space and the control characters 9 to 13.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Maps A-Z to a-z and leaves other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64, for at least n places."""
    size = max(_BLOCK, 1 << (n - 1).bit_length())
    if size not in _POWERS:
        _POWERS[size] = tuple(
            np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, b, np.uint64)])) for b in (_BASE, _INVERSE)
        )
    return _POWERS[size]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes.

    ``starts`` must ascend and spans must not overlap.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, first + _BLOCK, "right")))
        last = int(ends[to - 1])
        power, inverse = _powers(last - first)
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[first:last]] * power[: last - first], out=sums[1:])
        s, e = starts[at:to] - first, ends[at:to] - first
        out[at:to] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
        at = to
    return out


@dataclass
class Texts:
    """A run of whole texts: their bytes, where each begins, and their words.

    ``offsets`` has one entry more than there are texts.  The words of text i
    are those from ``first[i]`` to ``first[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def split_words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> Texts:
    """Find the words of texts that lie one after another in ``data``; ``space`` marks the bytes between words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~space[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges + 1]
    stops[edges - 1] = inside[edges]
    starts = np.flatnonzero(begins)
    return Texts(data, offsets, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def text_chunks(
    column: pa.Array, lower: bool = False, limit: int = CHUNK_BYTES, space: np.ndarray = SPACE
) -> Iterator[tuple[int, int, Texts]]:
    """Yield (from, to, texts) over a string column; nulls count as empty texts."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, places, values = column.buffers()
    places = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(places, places[at] + limit, "right")) - 1)
        part = data[places[at] : places[to]]
        yield at, to, split_words(LOWER[part] if lower else part, places[at : to + 1] - places[at], space)
        at = to


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words, over all words in order, text borders included."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(_BASE) + words[k : k + n])
    return out


def owners(first: np.ndarray) -> np.ndarray:
    """The number of the text that each word belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
