"""Toxicity scores from averaged subword vectors.

Every character n-gram of a word has a vector; a word's vector is the mean of
its n-grams' vectors, a text's that of its words, and a linear softmax turns it
into the chance of either label.  Vectors and softmax are trained together, so
a misspelt or unseen insult scores through the n-grams that it shares with known
ones.

All of this is linear up to the softmax.  For scoring, each n-gram's vector is
therefore reduced to one number, the difference it makes between the labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.llm.batches import limit_text_batches

#: Words whose scores a task keeps at most.
_KEPT_WORDS = 1_000_000
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Settings:
    """Bounds of the training sample, and the model's size.

    The sample holds at most `sample_rows` texts of label 0 and of label 1, as counts
    of their words, so that it fits the driver.  Each text is
    averaged with `blank_words` words that say nothing, which keeps a few odd words
    from deciding over a short text.
    """

    sample_rows: tuple[int, int] = (5000, 3000)
    buckets: int = 1 << 17
    width: int = 4
    lengths: tuple[int, ...] = (3, 4, 5)
    steps: int = 400
    batch: int = 100
    rate: float = 0.2
    blank_words: int = 60
    decay: float = 3e-6
    seed: int = 11


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def subwords(words: list[str], lengths: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of `<word>`, and the index of its word, words in order."""
    joined = "".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(joined, dtype="<u4").astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    rolling, found, owner = codes, [], []
    for n in range(2, max(lengths) + 1):
        rolling = rolling[: len(codes) - n + 1] * np.uint64(0x100000001B3) + codes[n - 1:]
        if n in lengths:
            inside = word[: len(rolling)] == word[n - 1:]
            mixed = rolling[inside] * np.uint64(0x9E3779B97F4A7C15)
            found.append(((mixed >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64))
            owner.append(word[: len(rolling)][inside])
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return found[order], owner[order]


@dataclass(frozen=True)
class Model:
    """What each n-gram bucket adds to the log-odds of label 1, and their start."""

    parts: np.ndarray
    start: float
    lengths: tuple[int, ...]
    blank_words: int

    def word_scores(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.zeros(0)
        found, owner = subwords(words, self.lengths, len(self.parts))
        return np.bincount(owner, self.parts[found], len(words)) / np.bincount(owner, minlength=len(words))

    def score(self, text: str | None, known: dict[str, float]) -> float:
        """Chance of label 1.  `known` keeps the scores of words between calls."""
        words = words_of(text)
        if len(known) > _KEPT_WORDS:
            known.clear()
        new = list({w for w in words if w not in known})
        known.update(zip(new, self.word_scores(new).tolist()))
        odds = self.start + sum(map(known.__getitem__, words)) / (len(words) + self.blank_words)
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))


def train(texts: list[str | None], labels: list[int], settings: Settings = Settings()) -> Model:
    """The model learnt from whole texts."""
    return train_on_counts([Counter(words_of(text)) for text in texts], labels, settings)


def train_on_counts(texts: Iterable[dict[str, int]], labels: list[int], settings: Settings = Settings()) -> Model:
    """Fit n-gram vectors and softmax together by Adam on the mean log loss.

    texts: how often each word occurs in a text.

    Both labels weigh the same, however many texts have them.  Without texts of
    both, nothing can be learnt and every score is 0.5.
    """
    if len(set(labels)) < 2:
        return Model(np.zeros(settings.buckets, dtype=np.float32), 0.0, settings.lengths, settings.blank_words)
    rng = np.random.default_rng(settings.seed)
    vocabulary: dict[str, int] = {}
    rows = []
    for text in texts:
        ids = np.array([vocabulary.setdefault(w, len(vocabulary)) for w in text], dtype=np.int64)
        counts, order = np.array(list(text.values()), dtype=np.int64), np.argsort(ids)
        rows.append((ids[order], counts[order] / (counts.sum() + settings.blank_words)))
    found, first = _grams(list(vocabulary), settings)
    target = np.array(labels, dtype=np.int64)
    weight = 0.5 * len(target) / np.bincount(target)[target]
    params = [
        rng.normal(0, 0.1, (settings.buckets, settings.width)), rng.normal(0, 1, (settings.width, 2)), np.zeros(2)
    ]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    order = np.zeros(0, dtype=np.int64)
    for step in range(1, settings.steps + 1):
        if len(order) < settings.batch:
            order = np.concatenate([order, rng.permutation(len(rows))])
        batch, order = order[: settings.batch], order[settings.batch:]
        grads = _gradients(params, [rows[i] for i in batch], target[batch], weight[batch], found, first)
        rate = settings.rate * (1 - (step - 1) / settings.steps)
        for p, g, (m, v) in zip(params, grads, moments):
            g = g + settings.decay * p
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    vectors, softmax, bias = params
    parts = (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
    return Model(parts, float(bias[1] - bias[0]), settings.lengths, settings.blank_words)


def _grams(words: list[str], settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of all words in a row, and where each word's begin; a part of the words at a time."""
    found, sizes = [np.zeros(0, dtype=np.int32)], [np.zeros(1, dtype=np.int64)]
    for at in range(0, len(words), 20_000):
        some = words[at: at + 20_000]
        buckets, owner = subwords(some, settings.lengths, settings.buckets)
        found.append(buckets.astype(np.int32))
        sizes.append(np.bincount(owner, minlength=len(some)))
    return np.concatenate(found), np.cumsum(np.concatenate(sizes))


def _gradients(params, rows, target, weight, found, first) -> list[np.ndarray]:
    vectors, softmax, bias = params
    doc = np.repeat(np.arange(len(rows)), [len(ids) for ids, _ in rows])
    words, word = np.unique(np.concatenate([ids for ids, _ in rows]), return_inverse=True)
    part = np.concatenate([p for _, p in rows])
    sizes = first[words + 1] - first[words]
    grams = np.repeat(first[words] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    owner, bucket = np.repeat(np.arange(len(words)), sizes), found[grams]

    def spread(index, values, n):
        return np.stack([np.bincount(index, column, n) for column in values.T], 1)

    word_vectors = spread(owner, vectors[bucket], len(words)) / np.maximum(sizes, 1)[:, None]
    text_vectors = spread(doc, word_vectors[word] * part[:, None], len(rows))
    logits = text_vectors @ softmax + bias
    chance = np.exp(logits - logits.max(1, keepdims=True))
    chance /= chance.sum(1, keepdims=True)
    chance[np.arange(len(rows)), target] -= 1
    chance *= weight[:, None] / len(rows)
    to_words = spread(word, (chance @ softmax.T)[doc] * part[:, None], len(words)) / np.maximum(sizes, 1)[:, None]
    return [spread(bucket, to_words[owner], len(vectors)), text_vectors.T @ chance, chance.sum(0)]


def fit(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """Train on a bounded sample of labelled documents.

    docs: doc_id and text.  labels: doc_id and label, 0 or 1; other labels don't
    count.  The rows are chosen by a hash of their id, so a rerun takes the same ones.
    """
    chosen = None
    for label in (0, 1):
        some = labels.where(F.col("label") == label).select("doc_id", "label").orderBy(
            F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id"
        ).limit(settings.sample_rows[label])
        chosen = some if chosen is None else chosen.unionByName(some)
    limit_text_batches(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(words_of(text.as_py())) for text in batch.column(2)]
            words, counts = [" ".join(c) for c in found], [np.array(list(c.values()), dtype=np.int64).tobytes() for c in found]
            yield pa.record_batch([
                batch.column(0), batch.column(1), pa.array(words, pa.string()), pa.array(counts, pa.binary())
            ], ["doc_id", "label", "words", "counts"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.where("text is not null").select("doc_id", F.col("label").cast("int"), "text").mapInArrow(
        counted, "doc_id long, label int, words string, counts binary"
    ).collect()  # as many as sample_rows allows
    rows.sort(key=lambda r: (r.doc_id, r.label, r.words, r.counts))
    # One text's words at a time are split: as objects, those of all texts would need far more memory.
    texts = (dict(zip(r.words.split(), np.frombuffer(r.counts, dtype=np.int64).tolist())) for r in rows)
    return train_on_counts(texts, [r.label for r in rows], settings)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col and `score`, from 0 to 1, for every document.

    Null and empty texts have no words and get the model's start.  Repeated rows
    get equal scores.  No other column is read.
    """
    spark = docs.sparkSession
    limit_text_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            scores = [shared.value.score(text.as_py(), known) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` long, score double")
