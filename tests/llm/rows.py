"""Documents invented for these tests."""

from __future__ import annotations

import random

WORDS = [a + b + c for a in "bdklmnprst" for b in "aeiou" for c in ("n", "r", "st", "")]


def prose(rng: random.Random, n_words: int) -> str:
    words = [rng.choice(WORDS) for _ in range(n_words)]
    return "".join(w + rng.choice([" ", " ", " ", " ", ", ", ".\n"]) for w in words)


def documents(spark, texts, source="s"):
    rows = [(i, t, "en", source, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, characters beyond ASCII, a very long word and a very long text."""
    rng = random.Random(5)
    return [None, "", " \n\t ", "word", "Ünï çødé 漢字 🙂 " * 30, "x" * 200_000, prose(rng, 60_000), "a\r\nb\x0bc\x0cd", "  x y z"]
