"""Quality rules on how much of a text repeats itself.

For several n-gram lengths, the share of characters inside n-grams that
occurred earlier in the same text is measured, and likewise for whole lines.
Word n-grams are compared by rolling hashes: the hash of n + 1 words follows
from that of n words by one multiplication.  An n-gram can only repeat where
its first n - 1 words do, so each length looks at what the one before left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.llm.batches import limit_text_batches

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Limits:
    """Largest accepted shares of repeated text.

    Those of n-grams are the ones published for the MassiveText corpus.  That of
    lines leaves room for a notice at both ends of a text of 50 words.
    """

    repeated_ngrams: dict[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )
    repeated_lines: float = 0.30
    min_words: int = 50
    repeated_words_percent: int = 50


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(text: bytes | None, lengths: tuple[int, ...]) -> tuple[list[int], list[float], float]:
    """The five `COUNTS` of a UTF-8 text, the share of word characters inside
    repeated n-grams for each of `lengths` (rising, 4 at least), and the share inside
    repeated lines.  What a repeated line holds counts for the lines alone, so that a
    notice at a short text's top and bottom isn't held against it twice."""
    text = text or b""
    words: list[bytes] = []
    seen: set[bytes] = set()
    line_words, line_again = [], []
    for line in text.split(b"\n"):
        if found := line.split():
            words += found
            line_words.append(len(found))
            line_again.append(line in seen)
            seen.add(line)
    sizes = np.fromiter(map(_characters, words), dtype=np.int64, count=len(words))
    in_repeated_line = np.repeat(np.array(line_again, dtype=bool), line_words)
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), dtype=np.int64, count=len(words))
    total = int(sizes.sum())
    counts = [len(words), total, int(_SYMBOLS[np.frombuffer(text, dtype=np.uint8)].sum()), sum(line_again)]
    at, again = _repeats(_triples(ids, len(codes)))
    counts.append(int(_covered(len(words), at, 3).sum()))
    shares = dict.fromkeys(lengths, 0.0)
    if len(at) and total:
        hashed = (ids.astype(np.uint64) + np.uint64(1)) * _MULTIPLIER
        hashed ^= hashed >> np.uint64(29)
        rolling = hashed[at]
        for k in (1, 2):
            rolling = rolling * _MULTIPLIER + hashed[at + k]
        for n in range(4, max(lengths) + 1):
            inside = at + n <= len(words)
            at = at[inside]
            rolling = rolling[inside] * _MULTIPLIER + hashed[at + n - 1]
            here, again = _repeats(rolling)
            at, rolling = at[here], rolling[here]
            if not len(at):
                break
            if n in shares:
                inside = _covered(len(words), at[again], n) & ~in_repeated_line
                shares[n] = float(sizes[inside].sum()) / total
    return counts, list(shares.values()), float(sizes[in_repeated_line].sum()) / total if total else 0.0


def _characters(word: bytes) -> int:
    return len(word) if word.isascii() else len(word.decode("utf-8", "replace"))


def _triples(ids: np.ndarray, n_codes: int) -> np.ndarray:
    """A number for each window of three words, equal for equal windows only."""
    if len(ids) < 3:
        return ids[:0]
    pairs = ids[:-1] * n_codes + ids[1:]
    if n_codes >= 1 << 20:  # keeps the product below within 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    return pairs[:-1] * n_codes + ids[2:]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of keys that occur twice or more, rising, and which of them had the key before."""
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    later, first = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    first[order[:-1][same]] = True
    at = np.flatnonzero(later | first)
    return at, later[at]


def _covered(n_words: int, at: np.ndarray, n: int) -> np.ndarray:
    """Words inside the windows of n words that start at `at`."""
    steps = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + n, -1)
    return np.cumsum(steps)[:-1] > 0


def _verdicts(texts: list[bytes | None], limits: Limits) -> list[np.ndarray]:
    """The `COUNTS`, base_failed, kept, ngram_load and line_share of each text."""
    lengths = tuple(sorted(limits.repeated_ngrams))
    most = np.array([limits.repeated_ngrams[n] for n in lengths])
    found = [measure(t, lengths) for t in texts]
    counts = np.array([x[0] for x in found], dtype=np.int64).reshape(-1, len(COUNTS))
    load = (np.array([x[1] for x in found]).reshape(-1, len(lengths)) / most).max(1, initial=0)
    lines = np.array([x[2] for x in found], dtype=float)
    words, repeated = counts[:, 0], counts[:, 4]
    failed = (words < limits.min_words) | (100 * repeated > limits.repeated_words_percent * words)
    return [*counts.T.copy(), failed, ~failed & (load <= 1) & (lines <= limits.repeated_lines), load, lines]


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limits: Limits = Limits()) -> DataFrame:
    """One row per document: id_col, the `COUNTS`, base_failed, kept, the
    largest n-gram share relative to its limit (`ngram_load`) and `line_share`.

    base_failed: fewer than `min_words` words, or more than the given percentage of
    words inside three-word windows that occur twice or more.  kept: not
    base_failed, and every share of repeated n-grams and lines is within its
    limit.  A null or empty text has no words and fails.  Repeated ids give
    repeated rows; other columns are not read.
    """
    limit_text_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = _verdicts([t.as_py() for t in batch.column(1)], limits)
            yield pa.record_batch([batch.column(0), *map(pa.array, columns)], names)

    names = [id_col, *COUNTS, "base_failed", "kept", "ngram_load", "line_share"]
    kinds = ["long"] * 6 + ["boolean"] * 2 + ["double"] * 2
    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("binary").alias("_text"))
    return rows.mapInArrow(run, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)))


def accepted(docs: DataFrame, text_col: str = "text", limits: Limits = Limits()) -> DataFrame:
    """The documents that `judge` keeps, with all their columns.  Nothing is shuffled."""
    limit_text_batches(docs.sparkSession)

    @F.pandas_udf("boolean")
    def kept(texts: pd.Series) -> pd.Series:
        return pd.Series(_verdicts(list(texts), limits)[len(COUNTS) + 1])

    return docs.where(kept(F.col(text_col).cast("binary")))
