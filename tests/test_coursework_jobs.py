"""Coursework jobs against Python's re and the standard archive readers."""

import io
import json
import os
import re
import tarfile
import zipfile

import pytest
from pyspark.sql import functions as F

from seqframe.functions import redaction as X
from seqframe.operators.order import quantile_buckets
from seqframe.sources.tables import load

# Block lines are written [^\n]*\n, which accepts the same lines as .*\r?\n
# without exponential backtracking on unclosed blocks in CRLF files.
CODE = re.compile(
    r"([ \t]+)(#+\s*={3,}\s+YOUR CODE:\s+={3,}\s*)(\r?\n)((?:(?!\s*#+\s*={3,})[^\n]*\n)+)(\s*#+\s*={3,}\s*\r?\n)"
)
ANSWER = re.compile(
    r'(""")(\r?\n)*(\*{2}\s*your answer:\s*\*{2})(\r?\n)*((?:(?!""")[^\n]*\n)+)(""")', re.IGNORECASE
)


def _stdlib_members(name, payload):
    out = {}
    if name.lower().endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(payload)) as zf:
            for info in zf.infolist():
                if not info.is_dir():
                    out[info.filename] = zf.read(info)
    else:
        with tarfile.open(fileobj=io.BytesIO(payload), mode="r:gz") as tf:
            for info in tf:
                if info.isfile():
                    out[info.name] = tf.extractfile(info).read()
    return out


PROMPT = (
    "\nWrite your answer using **markdown** and $\\LaTeX$:\n```python\n# A code block\na = 2\n```\n"
    "An equation: $e^{i\\pi} -1 = 0$\n"
)


def _cleared(content):
    """A Python file as it is handed out, and its two counts, by Python's re."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return content, 0, 0
    text, n_code = CODE.subn(lambda m: m[1] + m[2] + m[3] + m[1] + "raise NotImplementedError()" + m[3] + m[5], text)
    line = lambda m: m[2] or ""
    text, n_answer = ANSWER.subn(lambda m: m[1] + line(m) + m[3] + 2 * line(m) + PROMPT + line(m) + m[6], text)
    return text.encode(), n_code, n_answer


def _handed_out(member):
    parts = member.split("/")
    left_out = {"data", "results", "checkpoints", "__pycache__"}
    return not any(p in left_out or (p[:1] == "." and p not in (".", ".gitkeep")) for p in parts)


def _zip(files):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in files.items():
            zf.writestr(name, data)
    return buf.getvalue()


@pytest.mark.parametrize("closed", [True, False])
def test_blocks_of_any_length(spark, closed):
    lines = "    x = 1\n" * 50_000
    text = "    # ==== YOUR CODE: ====\n" + lines + ("    # ====\n" if closed else "")
    answer = '"""\n**Your answer:**\n' + "words\n" * 50_000 + ('"""' if closed else "")
    row = spark.createDataFrame([(text, answer)], "t string, a string").select(
        X.count_solution_blocks(F.col("t")), X.clear_solution_blocks(F.col("t")), X.count_answer_blocks(F.col("a"))
    ).first()
    assert (row[0], row[2]) == (int(closed), int(closed))
    assert len(row[1]) < 200 if closed else row[1] == text


def test_long_common_paths_still_spread(spark):
    paths = spark.range(1000).select(F.format_string("file:///shared/corpus/part-%05d.txt", "id").alias("path"))
    assert quantile_buckets(paths, "path", 16).select("_order_bucket").distinct().count() > 8
