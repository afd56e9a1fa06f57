"""Near-duplicates by MinHash against all pairs of full sets."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from seqframe.llm import minhash
from tests.llm.rows import documents, odd_texts, prose


def plain_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1)))


def plain_groups(sets, percent):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def families(rng, n, copies, words=120):
    """Texts with copies that lie on both sides of the threshold, in chains."""
    texts = []
    for _ in range(n):
        own = prose(rng, words).split()
        for _ in range(copies):
            texts.append(" ".join(own))
            for _ in range(rng.randint(0, 7)):
                own[rng.randrange(len(own))] = f"w{rng.random()}"
    rng.shuffle(texts)
    return texts


def check(spark, texts, percent, size):
    sets = [plain_set(t, size) for t in texts]
    docs = documents(spark, texts).withColumn("node", F.lit("own column")).withColumn("digest", F.lit(1))
    rows = minhash.near_duplicates(docs, percent, size).collect()
    assert len(rows) == len(texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, plain_groups(sets, percent)))}


def test_documents_match_all_pairs(spark):
    rng = random.Random(11)
    texts = odd_texts() + families(rng, 15, 8) + ["one two", "ONE  two", "one", "One"]
    check(spark, texts + texts[:20], 85, 3)


def test_groups_dealt_to_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_NODES", 7)
    check(spark, families(random.Random(12), 3, 40), 85, 3)


def test_defaults_repeated_and_null_ids(spark):
    rng = random.Random(13)
    a, b = prose(rng, 200), prose(rng, 200)
    rows = [(1, a), (1, b), (2, b + " more"), (None, a + " more"), (None, "alone"), (3, None), (4, "")]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles > 0, r.component_id or 0) for r in found) == [
        (0, True, 0), (0, True, 1), (1, True, 1), (1, True, 1), (2, True, 1), (3, False, 3), (4, False, 4)
    ]
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    least = minhash.least_equal(85, 1e-6)
    equal = np.random.default_rng(1).random((200_000, minhash.HASHES)) < 0.85
    counts = equal.cumsum(1)[:, minhash.BATCH - 1:: minhash.BATCH]
    assert (counts < least).any(1).mean() < 1e-4
    far = (np.random.default_rng(2).random((1000, minhash.HASHES)) < 0.6).cumsum(1)[:, minhash.BATCH - 1:: minhash.BATCH]
    assert (far < least).any(1).mean() > 0.9
