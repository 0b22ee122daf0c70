"""Quality rules as a ledger of bits: measure once, then apply any policy.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a change of policy (which rules count) and an
ablation (what each rule alone removes) need no second look at the texts.

Some scripts, such as Chinese and Thai, put no spaces between words.  The rules
for any script take two of their characters as a word, and what stands between
them in other scripts as words of its own.  They also count letters and capitals
of all scripts.  The older rules go by what stands between spaces, and by the
letters A to Z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billframe.llm.words import SPACE, Texts, mix, owners, span_hashes, text_chunks, window_hashes

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))
_LETTER = _UPPER | np.isin(np.arange(256), range(ord("a"), ord("z") + 1))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_upper", "n_unspaced", "n_spaced_words", "spaced_chars", "n_latin", "n_latin_upper")

#: Code points of scripts without spaces between words, with their punctuation: Thai, Lao, Tibetan, Burmese, Khmer,
#: Tai Lue, Tai Tham, Balinese, Javanese, Chinese and Japanese.
_UNSPACED = (
    (0x0E00, 0x109F), (0x1780, 0x17FF), (0x1980, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x2E80, 0x312F), (0x31A0, 0x9FFF),
    (0xA980, 0xA9FF), (0xAA60, 0xAA7F), (0xF900, 0xFAFF), (0xFE30, 0xFE4F), (0xFF00, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3347F),
)

#: Rules by name; the place of a rule is its bit.  Append new rules, never reorder: stored ledgers keep their meaning.
RULES: dict[str, Callable[[dict[str, np.ndarray]], np.ndarray]] = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 100 * m["n_symbols"] > 10 * m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "capitals": lambda m: 100 * m["n_latin_upper"] > 50 * m["n_latin"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
    "few_words_any_script": lambda m: 2 * m["n_spaced_words"] + m["n_unspaced"] < 2 * 50,
    "symbols_any_script": lambda m: 2 * 100 * m["n_symbols"] > 10 * (2 * m["n_spaced_words"] + m["n_unspaced"]),
    "capitals_any_script": lambda m: 100 * m["n_upper"] > 50 * m["n_letters"],
    "word_length_any_script": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["spaced_chars"] > 15 * m["n_spaced_words"]),
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules; a document is kept if it fails none of them."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_windows"))
SPACED = Policy("standard-1", ("few_words", "repeated_windows", "symbols", "repeated_lines", "capitals", "word_length"))
STANDARD = Policy("standard-2", (
    "repeated_windows", "repeated_lines", "few_words_any_script", "symbols_any_script", "capitals_any_script", "word_length_any_script",
))


def repeated_words(texts: Texts, width: int = 3) -> np.ndarray:
    """True for each word in a run of ``width`` words that its text holds more than once."""
    covered = np.zeros(len(texts.starts), bool)
    windows = window_hashes(texts.word_hashes(), width)
    if not len(windows):
        return covered
    owner = owners(texts.first)
    inside = np.flatnonzero(owner[: len(windows)] == owner[width - 1 :])
    keys = mix(windows[inside] + owner[inside].astype(np.uint64))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice):
        twice = np.unique(twice)
        at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        found = inside[twice[at] == keys]
        for k in range(width):
            covered[found + k] = True
    return covered


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines with a word, and how many of them equal an earlier line."""
    n = len(texts.offsets) - 1
    breaks = np.flatnonzero(texts.data == 10)
    filled = np.flatnonzero(np.diff(texts.offsets) > 0)
    starts = np.union1d(texts.offsets[filled], breaks + 1)
    ends = np.append(starts[1:], len(texts.data))[: len(starts)]
    starts, ends = starts[starts < len(texts.data)], ends[starts < len(texts.data)]
    ends = ends - (texts.data[ends - 1] == 10)
    full = np.searchsorted(texts.starts, starts) < np.searchsorted(texts.starts, ends)
    starts, ends = starts[full], ends[full]
    owner = np.searchsorted(texts.offsets, starts, "right") - 1
    keys = mix(span_hashes(texts.data, starts, ends) + owner.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    lines = np.bincount(owner, minlength=n)
    return lines, lines - np.bincount(owner[first], minlength=n)


@cache
def _kinds() -> np.ndarray:
    """For each code point: 1 for a letter, plus 2 for a capital, plus 4 in a script without spaces.  The last is for all beyond."""
    signs = [chr(c) for c in range(_UNSPACED[-1][1] + 1)]
    letter = np.fromiter(map(str.isalpha, signs), bool)
    kinds = letter + 2 * (letter & np.fromiter(map(str.isupper, signs), bool)).astype(np.uint8)
    for first, last in _UNSPACED:
        kinds[first : last + 1] += 4
    return np.append(kinds, np.uint8(0))


def _scripts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per byte: whether a letter begins there, whether a capital does, and whether it belongs to a script without spaces."""
    letter, upper, unspaced = _LETTER[data], _UPPER[data], np.zeros(len(data), bool)
    at = np.flatnonzero(data >= 0xC0)
    if len(at):
        more = np.append(data, np.zeros(3, np.uint8)).astype(np.int64) & 0x3F
        lead = data[at]
        two = (lead.astype(np.int64) & 0x1F) << 6 | more[at + 1]
        three = (two & 0x3FF) << 6 | more[at + 2]
        four = (three & 0x7FFF) << 6 | more[at + 3]
        kinds = _kinds()
        kind = kinds[np.minimum(np.where(lead < 0xE0, two, np.where(lead < 0xF0, three, four)), len(kinds) - 1)]
        letter[at], upper[at] = kind & 1 > 0, kind & 2 > 0
        wide, long = at[kind & 4 > 0], at[(kind & 4 > 0) & (lead >= 0xF0)]
        for k in range(3):
            unspaced[wide + k] = True
        unspaced[long + 3] = True
    return letter, upper, unspaced


def measure_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """All measurements of every text of a string column."""
    out = {name: np.zeros(len(column), np.int64) for name in MEASURES}
    for lo, hi, texts in text_chunks(column):
        data, n = texts.data, hi - lo
        repeated = np.concatenate([[0], np.cumsum(repeated_words(texts))])
        lines, duplicates = _lines(texts)
        begins = (data & 0xC0) != 0x80
        letters = np.concatenate([[0], np.cumsum(begins)])
        per_word = np.concatenate([[0], np.cumsum(letters[texts.ends] - letters[texts.starts])])
        letter, upper, unspaced = _scripts(data)
        word_chars = per_word[texts.first[1:]] - per_word[texts.first[:-1]]
        n_unspaced, n_spaced_words, spaced_chars = np.zeros(n, np.int64), texts.n_words, word_chars
        if unspaced.any():
            spaced = ~(SPACE[data] | unspaced)
            first = spaced.copy()
            first[1:] &= ~spaced[:-1]
            edges = texts.offsets[:-1][texts.offsets[:-1] < len(data)]
            first[edges] = spaced[edges]
            n_unspaced, n_spaced_words, spaced_chars = texts.sums(unspaced & begins), texts.sums(first), texts.sums(spaced & begins)
        found = {
            "n_words": texts.n_words,
            "word_chars": word_chars,
            "n_symbols": texts.sums(SYMBOLS[data]),
            "n_lines": lines[:n],
            "n_dup_lines": duplicates[:n],
            "n_repeat_words": repeated[texts.first[1:]] - repeated[texts.first[:-1]],
            "n_letters": texts.sums(letter),
            "n_upper": texts.sums(upper),
            "n_unspaced": n_unspaced,
            "n_spaced_words": n_spaced_words,
            "spaced_chars": spaced_chars,
            "n_latin": texts.sums(_LETTER[data]),
            "n_latin_upper": texts.sums(_UPPER[data]),
        }
        for name, values in found.items():
            out[name][lo:hi] = values
    return out


def failure_bits(measures: dict[str, np.ndarray]) -> np.ndarray:
    bits = np.zeros(len(measures["n_words"]), np.int64)
    for place, rule in enumerate(RULES.values()):
        bits |= rule(measures).astype(np.int64) << place
    return bits


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, every measurement, and ``failed`` with a bit per failed rule.

    Reads ``doc_id`` and ``text`` alone.  A null or empty text measures 0
    everywhere and fails the rules on few words.  Repeated rows give repeated rows, and
    an empty table gives an empty ledger.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures = measure_texts(batch.column(1))
            columns = [batch.column(0), *map(pa.array, measures.values()), pa.array(failure_bits(measures))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *measures, "failed"])

    schema = ", ".join([f"doc_id {kind}", *(f"{m} long" for m in MEASURES), "failed long"])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def passes(policy: Policy, failed: str = "failed"):
    """Column: true if none of the policy's rules failed."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that nothing else of the policy rejects.

    The ledger is first counted by its distinct bit patterns, so the rest works
    on a few rows however many documents there are.
    """
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    names = list(RULES)
    rule = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in policy.rules]))
    return (
        patterns.select("bits", "n", rule.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
        )
    )


def keep_documents(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The rows of ``docs`` whose text fails no rule of the policy, all columns unchanged."""
    place, mask = docs.columns.index("text"), policy.mask

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = failure_bits(measure_texts(batch.column(place)))
            yield batch.filter(pa.array(bits & mask == 0))

    return docs.mapInArrow(run, docs.schema)


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure all documents and say which pass both the base and the standard policy."""
    ledger = rule_ledger(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), (passes(BASE) & passes(STANDARD)).alias("kept"), F.col("failed").alias("failed_rules"),
    )
