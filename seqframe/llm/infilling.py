"""Documents rearranged so that a model learns to fill in their middle.

A text is cut into units: a word with the white space before it, or white
space at the end.  Two cuts between units give a prefix, a middle and a suffix,
and the middle moves to the end, behind markers.  One match of a repeated
group finds all units, as the match keeps where each repetition ended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqframe.llm.batches import limit_text_batches

#: Before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")

# Possessive, since no unit needs to give anything back.
_UNITS = regex.compile(r"([ \t-\r]*+[^ \t-\r]++|[ \t-\r]++)*+")


def unit_ends(text: str) -> list[int]:
    """Where each unit of `text` ends, in code points."""
    return _UNITS.fullmatch(text).ends(1)


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i: i + 4], "big") for i in range(0, 16, 4)]


def rearrange(
    docs: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document: id_col, `units`, `form`, `prefix_chars`,
    `middle_chars` and `output`.

    About `percent` of the documents are rearranged.  Of those,
    `suffix_first_percent` begin with the suffix (form spm: suffix, prefix,
    middle), the others with the prefix (psm: prefix, suffix, middle).  Form
    plain is the text as it was, with null lengths: the remaining documents,
    empty and null texts (output: empty), and texts that hold a marker, which
    could not be told apart afterwards.  Repeated rows get equal results, and
    a null id draws like any other.  No other column is read.
    """
    limit_text_batches(docs.sparkSession)
    before_prefix, before_suffix, before_middle = MARKERS

    def one(doc_id: int | None, text: str) -> tuple:
        ends = unit_ends(text)
        first, second, share, order = draws(seed, doc_id)
        if not text or share % 100 >= percent or any(m in text for m in MARKERS):
            return len(ends), "plain", None, None, text
        low, high = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
        a, b = (ends[n - 1] if n else 0 for n in (low, high))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if order % 100 < suffix_first_percent:
            output = f"{before_suffix}{suffix}{before_prefix}{prefix}{before_middle}{middle}"
            return len(ends), "spm", a, b - a, output
        return len(ends), "psm", a, b - a, f"{before_prefix}{prefix}{before_suffix}{suffix}{before_middle}{middle}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            rows = [one(i, t.as_py() or "") for i, t in zip(batch.column(0).to_pylist(), batch.column(1))]
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.record_batch([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    names = [id_col, "units", "form", "prefix_chars", "middle_chars", "output"]
    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("_text"))
    return rows.mapInArrow(
        run, f"`{id_col}` long, units long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: Column, form: Column) -> Column:
    """The text that `rearrange` made `output` from."""
    before_prefix, before_suffix, before_middle = map(F.lit, MARKERS)
    one, two = F.lit(1), F.lit(2)
    middle = F.split_part(output, before_middle, two)
    moved = F.split_part(output, before_middle, one)
    # Each marker occurs once, and the first one opens the output.
    spm = F.concat(F.split_part(moved, before_prefix, two), middle, F.substring(F.split_part(moved, before_prefix, one), 4, 1 << 30))
    psm = F.concat(F.substring(F.split_part(moved, before_suffix, one), 4, 1 << 30), middle, F.split_part(moved, before_suffix, two))
    return F.when(form == "spm", spm).when(form == "psm", psm).otherwise(output)
