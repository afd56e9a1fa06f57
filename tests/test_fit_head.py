"""Head fitting: gradients, the saved head's figures and resuming."""

import math

import numpy as np
import pytest
from seqframe.plans import fit_head as P
from seqframe.plans.checkpoints import checked_weights
from tests.conftest import tables


@pytest.fixture(scope="module")
def prepared(spark):
    d = tables("sf0.001")
    return d, P.prepared_features(spark, d).persist(), checked_weights(spark, d, 5, "softmax_head")


def test_without_test_rows_figures_are_null(spark, prepared, tmp_path):
    _, feats, init = prepared
    rows = P.fit(feats.where("split = 'train'"), init, str(tmp_path / "c"), epochs=2, max_batches=2).collect()
    assert [(r["test_loss"], r["test_acc"]) for r in rows] == [(None, None)] * 2 and all(r["train_loss"] > 0 for r in rows)
