"""Classifier heads, token vectors and attention against NumPy brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqframe.functions import wordpiece as WP
from seqframe.operators import tokens as T
from seqframe.sources import reviews as R
from seqframe.sources.checkpoints import load_weights
from seqframe.sources.tables import load
from tests.conftest import tables


@pytest.fixture(scope="module")
def setup(spark):
    d = tables("odd")
    tensors = load(spark, d, "model_tensors")
    vocab = T.vocab_dict(load(spark, d, "wordpieces"))
    enc = WP.WordPiece(vocab)
    reviews = R.valid_reviews(load(spark, d, "reviews")).collect()
    ids = {}
    for r in reviews:
        full = [2] + enc.encode(r["text"]) + [3]
        ids[r["review_id"]] = full if len(full) <= 512 else full[:511] + [3]
    return d, ids, {r["review_id"]: r for r in reviews}, load_weights(tensors, 6)["emb.w"], load_weights(tensors, 4), load_weights(tensors, 5)


def test_binary_loss_worked_case(spark):
    from seqframe.operators.heads import binary_loss

    df = spark.createDataFrame([(2.0, 1.0), (2.0, 0.0)], "z double, y double")
    got = [round(r[0], 6) for r in df.select(binary_loss(F.col("z"), F.col("y"))).collect()]
    assert got == [0.126928, 2.126928]
