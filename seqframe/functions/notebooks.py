"""Notebook files without what running them has left behind."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType


def without_outputs(notebook: bytes) -> bytes:
    """The notebook with empty outputs and no execution counts.

    Notebooks that have neither, and files that aren't notebooks, are returned as they are.
    """
    try:
        found = json.loads(notebook)
    except (ValueError, RecursionError):
        return notebook
    cells = found.get("cells") if isinstance(found, dict) else None
    changed = False
    for cell in cells if isinstance(cells, list) else []:
        for field, empty in (("outputs", []), ("execution_count", None)):
            if isinstance(cell, dict) and cell.get(field, empty) != empty:
                cell[field], changed = empty, True
    return json.dumps(found, indent=1).encode() if changed else notebook


@pandas_udf(BinaryType())
def clear_outputs(notebooks: pd.Series) -> pd.Series:
    """`without_outputs` for a column; null stays null."""
    return notebooks.map(lambda n: None if n is None else without_outputs(bytes(n)))
