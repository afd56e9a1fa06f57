"""Repeatable randomness from MD5, independent of partitioning.

A draw is keyed by a string such as '<seed>:<key>:<step>'.  Its value is the
first 13 hex digits of the MD5 of that string read as an integer (52 bits),
optionally divided by 2^52 to give a uniform number in [0, 1).  The same key
gives the same draw on any cluster layout and in any engine with MD5.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def hash_key(*parts) -> Column:
    """'a:b:c' from columns or literals, numbers written in decimal."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.concat_ws(":", *[c.cast("string") for c in cols])


def md5_prefix52(key: Column) -> Column:
    """First 13 hex digits of md5(key) as a non-negative long."""
    return F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("long")


def md5_uniform(key: Column) -> Column:
    """md5_prefix52(key) / 2^52, a double in [0, 1)."""
    return md5_prefix52(key).cast("double") / F.lit(TWO_POW_52)


def md5_uniform_py(key: str) -> float:
    """The same draw computed in Python, for code that runs inside tasks."""
    return int(hashlib.md5(key.encode("utf-8")).hexdigest()[:13], 16) / TWO_POW_52
