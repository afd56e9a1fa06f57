"""Passages that repeat themselves without a break, and texts without the repeats.

A run is a stretch of words with smallest period q (words q apart are equal)
that is at least `least` words and two periods long and can't be extended.

In a run, a stretch of words equals the one q words later.  For lags from P to
2P, that stretch has at least P words.  Short sequences of words are therefore
indexed for each such range of lags, half as long as the stretch must be.  Then
one of the places that lie half a stretch apart always falls into the run, and
comparing only those places with what follows them finds a seed in each run.
Seeds are extended both ways along their lag.  What an extension has covered is
remembered for its lag, and seeds within it are passed over, as are multiples
of the period of a run already found.  So a text has about as many seeds in
each range of lags as it has words, even if all its words are equal.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.llm.batches import limit_text_batches

#: Shortest run that counts, in words.
LEAST_WORDS = 12

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words `a` and `b` have in common from their start."""
    done, step = 0, 32
    while part := min(step, len(a) - done, len(b) - done):
        differ = a[done: done + part] != b[done: done + part]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, step = done + part, 8 * step
    return done


def find_runs(words: np.ndarray, lengths: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, end, period) of every run, by start and period.

    words: the numbers of the words of several texts, each text followed by a
    number that occurs nowhere else.  lengths: for each word, how many words its
    text has.
    """
    if len(words) < least:
        return []
    n, bits = len(words), int(len(words)).bit_length()
    place, low_bits = np.arange(n, dtype=np.uint64), np.uint64((1 << bits) - 1)
    powers = np.multiply.accumulate(np.full(n, _BASE))
    inverse = np.multiply.accumulate(np.full(n, _BASE_INVERSE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(words.astype(np.uint64) + np.uint64(1)) * powers)])
    found: dict[tuple[int, int], int] = {}
    run_end, run_period = np.zeros(n, np.int64), np.ones(n, np.int64)
    low, high, overlap = 1, least, -(-least // 2)
    while 2 * low <= int(lengths.max()):
        size = max(1, overlap // 2)
        every = overlap - size + 1
        usable = np.flatnonzero(lengths[: n - size + 1] >= max(least, 2 * low))
        hashes = _mixed((sums[usable + size] - sums[usable]) * inverse[usable]) & ~low_bits
        index = np.sort(hashes | place[usable])
        chosen = usable % every == 0
        at, own = usable[chosen], hashes[chosen]
        first = np.searchsorted(index, own | np.minimum(at + low, n).astype(np.uint64))
        hits = np.searchsorted(index, own | np.minimum(at + high, n).astype(np.uint64)) - first
        hit = np.repeat(first - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
        at = np.repeat(at, hits)
        lag = (index[hit] & low_bits).astype(np.int64) - at
        inside = (run_end[at] > at + lag) & (lag % run_period[at] == 0)
        new = _extended(words, np.sort(lag[~inside] << bits | at[~inside]), bits, least, found)
        for start, end, period in new:
            further = run_end[start:end] < end
            run_end[start:end][further], run_period[start:end][further] = end, period
        low, high, overlap = high, 2 * high, high
    return sorted(((start, end, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def _extended(words: np.ndarray, seeds: np.ndarray, bits: int, least: int, found: dict) -> list[tuple[int, int, int]]:
    """Runs that the seeds (lag and place in one number, sorted) grow to and that `found` lacks; adds them there."""
    new, next_seed = [], 0
    while next_seed < len(seeds):
        lag, at = divmod(int(seeds[next_seed]), 1 << bits)
        covered = at + _equal_words(words[at:], words[at + lag:])
        start = at - _equal_words(words[:at][::-1], words[: at + lag][::-1])
        run = start, covered + lag
        # The same stretch with a smaller period was found first, as lags rise.
        if covered > at and run[1] - start >= max(least, 2 * lag) and run not in found:
            found[run] = lag
            new.append((*run, lag))
        next_seed += 1
        if next_seed < len(seeds) and seeds[next_seed] < (reached := lag << bits | covered):
            next_seed = int(np.searchsorted(seeds, reached))
    return new


def runs_of_texts(texts: list[bytes | None], least: int = LEAST_WORDS) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """For each UTF-8 text its runs as (start, length, period), and its words without the repeats."""
    split = [(text or b"").split() for text in texts]
    sizes = np.array([len(words) for words in split], dtype=np.int64)
    known: dict[bytes, int] = defaultdict(count().__next__)
    numbers = []
    for i, words in enumerate(split):
        numbers += map(known.__getitem__, words)
        numbers.append(-1 - i)
    first = np.cumsum(sizes + 1) - sizes - 1
    runs: list[list] = [[] for _ in split]
    found = find_runs(np.array(numbers, dtype=np.int64), np.repeat(sizes, sizes + 1), least)
    owners = np.searchsorted(first, [r[0] for r in found], side="right") - 1
    for (start, end, period), owner in zip(found, owners.tolist()):
        runs[owner].append((start - int(first[owner]), end - start, period))
    for words, own in zip(split, runs):
        if own:
            kept = np.ones(len(words), dtype=bool)
            for start, length, period in own:
                kept[start + period: start + length] = False
            words = compress(words, kept.tolist())
        yield own, b" ".join(words)


def collapse(docs: DataFrame, least: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id_col, `runs` (start, length and period in words,
    by start and period) and `collapsed`, its words joined by one space without
    those that a run holds after its first period.

    Null, empty and blank texts have no runs and an empty `collapsed`.  Texts
    are judged one by one, so repeated rows get equal results.  No other column
    is read.  A task needs about 100 bytes for each word of a batch of texts.
    """
    limit_text_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            runs, texts = [], []
            for own, text in runs_of_texts(batch.column(1).to_pylist(), least):
                runs.append([dict(zip(("start", "length", "period"), r)) for r in own])
                texts.append(text)
            collapsed = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.record_batch([batch.column(0), pa.array(runs, kind), collapsed], [id_col, "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("binary").alias("_text"))
    return rows.mapInArrow(
        run, f"`{id_col}` long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
