"""Patterns that find solution code and written answers in coursework files.

They are Java regular expressions evaluated by Spark's regexp functions.
Flags: d (only LF ends a line for '.'), U (Unicode classes); the answer
pattern adds i (case-insensitive).  `_S` is whitespace as Python's `\\s`
sees it: Unicode White_Space plus the separators U+001C..U+001F.

A line of a block is written `[^\n]*\n`.  It accepts exactly the lines that
`.*\r?\n` accepts when '.' stops only at LF, and captures the same text, but
it has one way to match a CRLF line instead of two, so an unclosed block in a
CRLF file costs linear rather than exponential backtracking.  The loops over
lines are possessive: what ends a block can't be part of it, so giving lines
back never helps, and a block may have any number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_S = r"[\s\x{1C}-\x{1F}]"

# Groups: 1 indent, 2 opening marker line, 3 newline, 4 code, 5 closing line.
SOLUTION_BLOCK = (
    r"(?dU)([ \t]+)"
    rf"(#+{_S}*={{3,}}{_S}+YOUR CODE:{_S}+={{3,}}{_S}*)"
    r"(\r?\n)"
    rf"((?:(?!{_S}*#+{_S}*={{3,}})[^\n]*\n)++)"
    rf"({_S}*#+{_S}*={{3,}}{_S}*\r?\n)"
)
SOLUTION_STUB = "raise NotImplementedError()"
SOLUTION_REPLACEMENT = f"$1$2$3$1{SOLUTION_STUB}$3$5"

# Groups: 1 opening quotes, 2 newline, 3 answer marker, 4 newline, 5 answer,
# 6 closing quotes.
ANSWER_BLOCK = (
    r'(?diU)(""")(\r?\n)*'
    rf"(\*{{2}}{_S}*your answer:{_S}*\*{{2}})"
    r"(\r?\n)*"
    r'((?:(?!""")[^\n]*\n)++)'
    r'(""")'
)
# The text that students find in place of a written answer.
ANSWER_PROMPT = r"""
Write your answer using **markdown** and $\LaTeX$:
```python
# A code block
a = 2
```
An equation: $e^{i\pi} -1 = 0$
"""
ANSWER_REPLACEMENT = "$1$2$3$2$2" + ANSWER_PROMPT.replace("\\", r"\\").replace("$", r"\$") + "$2$6"


def is_python_path(path: Column) -> Column:
    return F.lower(path).endswith(".py")


def count_solution_blocks(content: Column) -> Column:
    return F.regexp_count(content, F.lit(SOLUTION_BLOCK)).cast("int")


def clear_solution_blocks(content: Column) -> Column:
    return F.regexp_replace(content, F.lit(SOLUTION_BLOCK), F.lit(SOLUTION_REPLACEMENT))


def count_answer_blocks(content: Column) -> Column:
    return F.regexp_count(content, F.lit(ANSWER_BLOCK)).cast("int")


def clear_answer_blocks(content: Column) -> Column:
    return F.regexp_replace(content, F.lit(ANSWER_BLOCK), F.lit(ANSWER_REPLACEMENT))
