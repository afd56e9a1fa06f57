"""Toxicity: gradients against differences, accuracy on held-out texts, odd rows."""

import random

import numpy as np
import pytest

from seqframe.llm import toxicity
from tests.llm.rows import documents, odd_texts, prose

QUICK = toxicity.Settings(steps=10)


def labelled(rng, n):
    """Texts invented for this test; those with label 1 hold words that begin with an invented insult."""
    rows = []
    for i in range(n):
        words = prose(rng, rng.randint(20, 200)).split()
        if i % 4 == 0:
            for _ in range(max(2, len(words) // 40)):
                words[rng.randrange(len(words))] = "gruzzw" + rng.choice(["o", "alk", "ix", "ump", "ern", "ifti"])
        rows.append((" ".join(words), int(i % 4 == 0)))
    return rows


def test_unseen_spellings_are_caught_in_held_out_texts():
    rng = random.Random(9)
    train, test = labelled(rng, 800), labelled(rng, 400)
    model = toxicity.train([t for t, _ in train], [y for _, y in train])
    test += [(t.replace("gruzzw", "gruzzwe"), y) for t, y in test]
    right = [(model.score(t, {}) >= 0.7) == y for t, y in test]
    assert np.mean(right) > 0.95


def test_gradients_match_differences():
    rng = np.random.default_rng(10)
    words = ["alpha", "beta", "gamma", "x"]
    found, owner = toxicity.subwords(words, (3, 4), 64)
    first = np.searchsorted(owner, np.arange(len(words) + 1))
    params = [rng.normal(size=(64, 3)), rng.normal(size=(3, 2)), rng.normal(size=2)]
    rows = [(np.array([0, 2]), np.array([0.5, 0.25])), (np.array([1, 2, 3]), np.array([0.2, 0.2, 0.4]))]
    target, weight = np.array([1, 0]), np.array([0.7, 1.3])

    def loss():
        total = 0.0
        for (ids, part), y, w in zip(rows, target, weight):
            text = sum(p * params[0][found[first[i]: first[i + 1]]].mean(0) for i, p in zip(ids, part))
            logits = text @ params[1] + params[2]
            total += w * (np.log(np.exp(logits).sum()) - logits[y]) / len(rows)
        return total

    for p, g in zip(params, toxicity._gradients(params, rows, target, weight, found, first)):
        for _ in range(20):
            at = tuple(rng.integers(0, n) for n in p.shape)
            p[at] += 1e-5
            up = loss()
            p[at] -= 2e-5
            assert g[at] == pytest.approx((up - loss()) / 2e-5, abs=1e-6)
            p[at] += 1e-5


def test_texts_of_any_length_are_learnt_from(spark):
    rng = random.Random(12)
    texts = [" ".join([t] * (1 + 25_000 // len(t))) for t, _ in labelled(rng, 120)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, label int")
    docs = documents(spark, texts)
    settings = toxicity.Settings(steps=60)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels, settings)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(120)]) > 0.9


def test_fit_and_score_odd_rows(spark):
    texts = odd_texts() + [t for t, _ in labelled(random.Random(11), 40)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(20, 40)] + [(3, None), (999, 1)], "doc_id long, label int")
    scored = toxicity.score(docs.withColumnRenamed("lang", "score"), toxicity.fit(docs, labels, QUICK)).collect()
    assert len(scored) == len(texts) and all(0 <= r.score <= 1 for r in scored)
    neutral = toxicity.fit(docs, labels.limit(0), QUICK)
    assert {r.score for r in toxicity.score(docs, neutral).collect()} == {0.5}
    assert toxicity.score(docs.limit(0), neutral).count() == 0
