"""Uncased WordPiece tokenization, the per-row helper of the token jobs.

Rules:
  * normalise: canonical decomposition, drop combining marks (category Mn),
    lower-case; drop U+FFFD and control characters (category C*) that aren't
    white space;
  * words: split on white space; each punctuation character (ASCII 33-47,
    58-64, 91-96, 123-126, or any Unicode P category) is a word of its own;
  * pieces: a word longer than 100 characters is [UNK]; otherwise take the
    longest prefix of the rest that is a token ('##' before it except at the
    word's start); a word that cannot be covered becomes one [UNK].

Every job that needs words or pieces takes them from here, so they all see the
same words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

CLS_ID, SEP_ID, PAD_ID = 2, 3, 0
UNK_TOKEN = "[UNK]"
MAX_WORD_CHARS = 100
#: Words whose pieces a worker keeps at most.
KEPT_WORDS = 200_000


class _Characters(dict):
    """A table for str.translate that works out each character's entry once."""

    def __init__(self, rule: Callable[[str], str | None]):
        super().__init__()
        self._rule = rule

    def __missing__(self, code: int) -> str | None:
        self[code] = found = self._rule(chr(code))
        return found


def is_punctuation(c: str) -> bool:
    cp = ord(c)
    if 33 <= cp <= 47 or 58 <= cp <= 64 or 91 <= cp <= 96 or 123 <= cp <= 126:
        return True
    return unicodedata.category(c).startswith("P")


def _clean(c: str) -> str | None:
    if c.isspace():
        return " "
    return None if c == "\ufffd" or unicodedata.category(c).startswith("C") else c


_CLEAN = _Characters(_clean)
_UNMARKED = _Characters(lambda c: None if unicodedata.category(c) == "Mn" else c)
_PARTED = _Characters(lambda c: f" {c} " if is_punctuation(c) else c)


def normalize(text: str) -> str:
    """Decompose, strip accents, lower-case and drop control characters."""
    text = text.translate(_CLEAN)
    if not text.isascii():
        text = unicodedata.normalize("NFD", text).translate(_UNMARKED)
    return text.lower()


def words_of(text: str) -> list[str]:
    """Normalised words of a text, the units that pieces are cut from."""
    return normalize(text).translate(_PARTED).split()


class WordPiece:
    """Greedy longest-match-first WordPiece over a token -> id dictionary."""

    def __init__(self, vocab: dict[str, int]):
        self.vocab = vocab
        self.unk = vocab[UNK_TOKEN]
        self._cache: dict[str, list[int]] = {}

    def word_ids(self, word: str) -> list[int]:
        ids = self._cache.get(word)
        if ids is None:
            if len(self._cache) >= KEPT_WORDS:
                self._cache.clear()
            ids = self._cache[word] = self._cut(word)
        return ids

    def _cut(self, word: str) -> list[int]:
        if len(word) > MAX_WORD_CHARS:
            return [self.unk]
        out, start = [], 0
        while start < len(word):
            end, found = len(word), None
            while start < end:
                piece = word[start:end] if start == 0 else "##" + word[start:end]
                if piece in self.vocab:
                    found = self.vocab[piece]
                    break
                end -= 1
            if found is None:
                return [self.unk]
            out.append(found)
            start = end
        return out

    def encode(self, text: str) -> list[int]:
        ids = []
        for w in words_of(text):
            ids.extend(self.word_ids(w))
        return ids
