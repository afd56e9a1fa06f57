"""Per-row normalisations of score vectors, vectorised with NumPy.

Spark's higher-order functions re-evaluate any outer expression (a row's
maximum, its sum) for every element they visit, so a softmax written with
them costs O(n^2) per row and a draw from it O(n^4).  These pandas UDFs take
Arrow batches instead: rows of equal length are stacked into one matrix and
normalised in a few NumPy calls.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _rows(values: pd.Series):
    """Yield (positions, matrix) groups of usable rows of equal length, and
    mark rows that are null or hold null/NaN elements."""
    bad = np.zeros(len(values), dtype=bool)
    groups: dict[int, list[int]] = {}
    arrays = [None] * len(values)
    for i, v in enumerate(values):
        if v is None:
            bad[i] = True
            continue
        a = np.asarray(v, dtype=np.float64)
        if np.isnan(a).any():
            bad[i] = True
            continue
        arrays[i] = a
        groups.setdefault(a.size, []).append(i)
    return arrays, bad, groups


def softmax_matrix(y: np.ndarray, temperature: float) -> np.ndarray:
    z = y / temperature
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def _softmax_series(values: pd.Series, temperature: float) -> pd.Series:
    arrays, bad, groups = _rows(values)
    out: list = [None] * len(values)
    for size, idx in groups.items():
        if size == 0:
            for i in idx:
                out[i] = np.zeros(0)
            continue
        probs = softmax_matrix(np.stack([arrays[i] for i in idx]), temperature)
        for i, row in zip(idx, probs):
            out[i] = row
    return pd.Series(out, index=values.index, dtype=object)


@functools.cache
def _softmax_udf(temperature: float):
    return pandas_udf(lambda v: _softmax_series(v, temperature), "array<double>")


def softmax(vec: Column, temperature: float = 1.0) -> Column:
    """softmax(y / T) per row, in double, shifted by the row maximum.

    A null vector or one holding null or NaN gives null; an empty one stays
    empty.  T must be above 0.
    """
    if not temperature > 0:
        raise ValueError("temperature must be above 0")
    return _softmax_udf(float(temperature))(vec)


def first_index_above(probs: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Per row, the smallest i with p_0 + ... + p_i > u, or the last index."""
    cum = np.cumsum(probs, axis=1)
    hit = cum > u[:, None]
    return np.where(hit.any(axis=1), hit.argmax(axis=1), probs.shape[1] - 1)


def _draw_series(values: pd.Series, u: pd.Series, temperature: float) -> pd.Series:
    arrays, bad, groups = _rows(values)
    out = pd.array([None] * len(values), dtype="Int32")
    uu = u.to_numpy(dtype=np.float64)
    for size, idx in groups.items():
        if size == 0:
            continue
        probs = softmax_matrix(np.stack([arrays[i] for i in idx]), temperature)
        picks = first_index_above(probs, uu[idx])
        for i, k in zip(idx, picks):
            out[i] = int(k)
    return pd.Series(out, index=values.index)


@functools.cache
def _draw_udf(temperature: float):
    return pandas_udf(lambda v, u: _draw_series(v, u, temperature), "int")


def sample_softmax(vec: Column, u: Column, temperature: float = 1.0) -> Column:
    """Index drawn from softmax(y / T) with the uniform number u: the first
    index whose cumulative probability exceeds u (the last if none).  Null
    for a null or empty vector or one holding null or NaN."""
    if not temperature > 0:
        raise ValueError("temperature must be above 0")
    return _draw_udf(float(temperature))(vec, u)
