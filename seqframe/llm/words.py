"""Words of UTF-8 text held in bytes, without a Python object for each word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Those six never occur inside a longer UTF-8
character, so working on bytes splits the text exactly where working on
characters would.
"""

from __future__ import annotations

import numpy as np

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True

LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def is_space(raw: np.ndarray) -> np.ndarray:
    return _SPACES[raw]


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word in an array of bytes."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~is_space(raw)
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def single_spaced(text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words of `text` joined by one space, and each word's start and end."""
    joined = b" ".join(text.split())
    starts, ends = word_bounds(np.frombuffer(joined, dtype=np.uint8))
    return joined, starts, ends
