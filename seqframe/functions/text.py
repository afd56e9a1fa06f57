"""Column expressions for cleaning text.

All of them run inside the JVM (no Python per row) and work on Unicode code
points, so a character outside the Basic Multilingual Plane counts once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the character-model pipeline deletes from its corpus: the byte
# order mark U+FEFF and the four stray symbols } $ _ <.
CORPUS_REMOVED_CHARS = "﻿}$_<"

# Whitespace for collapsing runs: Unicode White_Space plus the four
# information separators U+001C..U+001F, which Java's (?U)\s leaves out.
WHITESPACE_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"


def normalize_newlines(text: Column) -> Column:
    """Turn every CRLF pair, then every remaining lone CR, into LF."""
    return F.regexp_replace(text, r"\r\n?", "\n")


def delete_chars(text: Column, chars: str) -> Column:
    """Delete every occurrence of the given characters (null stays null)."""
    return F.translate(text, chars, "")


def collapse_whitespace(text: Column) -> Column:
    """Collapse each whitespace run to one space and trim both ends."""
    return F.trim(F.regexp_replace(text, WHITESPACE_RUN, " "))


def code_points(text: Column) -> Column:
    """Array of the one-character strings of `text`; empty text gives []."""
    return F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(F.split(text, ""))
