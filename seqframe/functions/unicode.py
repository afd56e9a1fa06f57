"""Unicode normal forms, which Spark SQL has no built-in function for.

A vectorised pandas UDF (Arrow batches, not one Python call per row) wraps
the standard library's `unicodedata.normalize`.
"""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def _nfc_one(t):
    if t is None or t.isascii():
        return t
    return unicodedata.normalize("NFC", t)


def _nfc_series(texts: pd.Series) -> pd.Series:
    return texts.map(_nfc_one)


@functools.cache
def _nfc_udf():
    return pandas_udf(_nfc_series, "string")


def nfc(text: Column) -> Column:
    """Canonical composition (NFC) of a string column; null stays null."""
    return _nfc_udf()(text)
