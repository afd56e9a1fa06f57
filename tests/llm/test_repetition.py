"""Repetition figures against plain counting."""

import random
import re
from collections import Counter

import pytest

from seqframe.llm import repetition
from tests.llm.rows import documents, odd_texts, prose


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def plain_share(text, n):
    """Share of characters in n-grams seen before, outside repeated lines."""
    words, repeated, seen_lines = [], [], set()
    for line in text.split("\n"):
        own = line.split()
        words += own
        repeated += [line in seen_lines] * len(own)
        seen_lines.add(line)
    seen, inside = set(), set()
    for i in range(len(words) - n + 1):
        gram = tuple(words[i:i + n])
        if gram in seen:
            inside |= set(range(i, i + n))
        seen.add(gram)
    total = sum(map(len, words))
    return sum(len(words[i]) for i in inside if not repeated[i]) / total


def test_counts_match_plain_counting(spark):
    rng = random.Random(3)
    texts = odd_texts() + ["one two three " * 40, "a | b\n" * 30, "# $x <b>\n\n\n# $x <b>\n"]
    texts += [prose(rng, n) for n in (10, 49, 50, 51, 300)]
    texts += [(line := prose(rng, 12).replace("\n", " ")) + "\n" + prose(rng, 60) + "\n" + line]
    got = {r.doc_id: r for r in repetition.judge(documents(spark, texts).withColumnRenamed("lang", "kept")).collect()}
    for i, text in enumerate(texts):
        want = plain_counts(text)
        assert tuple(got[i][c] for c in repetition.COUNTS) == want, repr(text)[:80]
        assert got[i].base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert not any(got[i].kept for i in got if got[i].base_failed)
    assert got[len(texts) - 1].kept and got[len(texts) - 2].kept


def test_shares_match_plain_counting():
    rng = random.Random(4)
    for _ in range(20):
        parts = [prose(rng, rng.randint(4, 30)) for _ in range(5)]
        text = " ".join(rng.choice(parts) for _ in range(12))
        lengths = (5, 7, 10)
        _, shares, _ = repetition.measure(text.encode(), lengths)
        assert shares == pytest.approx([plain_share(text, n) for n in lengths])


def test_repeated_passages_are_rejected(spark):
    rng = random.Random(6)
    passage = prose(rng, 30).replace("\n", " ")
    text = prose(rng, 60) + passage + prose(rng, 60) + passage
    row = repetition.judge(documents(spark, [text])).first()
    assert not row.base_failed and not row.kept and row.ngram_load > 1


def test_no_documents(spark):
    assert repetition.judge(documents(spark, ["x"]).limit(0)).count() == 0
