"""Frozen features and small classifier heads.

Weights are model tensors (at most a few megabytes): they are broadcast once
per executor and applied with NumPy to whole Arrow batches of rows, so the
matrix products run vectorised instead of one Python call per row.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

_CACHE: dict[str, dict] = {}


def _weights(tag: str, bc) -> dict:
    w = _CACHE.get(tag)
    if w is None:
        w = bc.value
        _CACHE[tag] = w
    return w


def mean_embedding(spark: SparkSession, emb: np.ndarray):
    """Column function ids -> mean of the embedding rows of those ids.

    Every id of the array counts (pass the real, unpadded ids); an empty
    array gives null.
    """
    bc = spark.sparkContext.broadcast({"emb": np.asarray(emb, dtype=np.float64)})
    tag = uuid.uuid4().hex

    @pandas_udf("array<double>")
    def features(ids: pd.Series) -> pd.Series:
        table = _weights(tag, bc)["emb"]
        out = []
        for row in ids:
            if row is None or len(row) == 0:
                out.append(None)
            else:
                out.append(table[np.asarray(row, dtype=np.int64)].mean(axis=0))
        return pd.Series(out, index=ids.index, dtype=object)

    return features


def binary_head(spark: SparkSession, weights: dict[str, np.ndarray]):
    """Column function features -> logit of fc2 · tanh(fc1 · f + b)."""
    bc = spark.sparkContext.broadcast({k: np.asarray(v, dtype=np.float64) for k, v in weights.items()})
    tag = uuid.uuid4().hex

    @pandas_udf("double")
    def logit(feats: pd.Series) -> pd.Series:
        w = _weights(tag, bc)
        present = feats.notna().to_numpy()
        out = np.full(len(feats), np.nan)
        if present.any():
            x = np.stack(feats[present].to_numpy())
            hidden = np.tanh(x @ w["fc1.w"].T + w["fc1.b"])
            out[present] = (hidden @ w["fc2.w"].T)[:, 0]
        return pd.Series(out, index=feats.index).where(present, None)

    return logit


def softmax_head(spark: SparkSession, weights: dict[str, np.ndarray]):
    """Column function features -> logits of fc2 · relu(fc1 · f + b1) + b2."""
    bc = spark.sparkContext.broadcast({k: np.asarray(v, dtype=np.float64) for k, v in weights.items()})
    tag = uuid.uuid4().hex

    @pandas_udf("array<double>")
    def logits(feats: pd.Series) -> pd.Series:
        w = _weights(tag, bc)
        out: list = [None] * len(feats)
        present = [i for i, f in enumerate(feats) if f is not None]
        if present:
            x = np.stack([feats.iloc[i] for i in present])
            z = np.maximum(x @ w["fc1.w"].T + w["fc1.b"], 0.0) @ w["fc2.w"].T + w["fc2.b"]
            for i, row in zip(present, z):
                out[i] = row
        return pd.Series(out, index=feats.index, dtype=object)

    return logits


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def binary_loss(z: Column, y: Column) -> Column:
    """Binary cross-entropy from a logit: max(z,0) - z*y + ln(1 + exp(-|z|))."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))
