"""Attention encoders against plain loops, and against the same weights run by another engine."""

import math

import numpy as np
import pytest
from seqframe.operators import pretrained as P
from seqframe.operators import tokens as T
from seqframe.sources.tables import load
from tests.conftest import tables


def test_padding_is_cut_before_scoring(spark, monkeypatch):
    """Rows of like length are scored together, and every row gets its own logits back."""
    import onnxruntime

    payload = bytes(load(spark, tables("sf0.001"), "pretrained_classifier").first()["payload"])
    predict, widths = P.onnx_classifier(payload)(), []
    run = onnxruntime.InferenceSession.run
    monkeypatch.setattr(onnxruntime.InferenceSession, "run", lambda s, o, i: widths.append(i["input_ids"].shape[1]) or run(s, o, i))
    lengths = np.array([40, 3, 64, 5] * 8)
    mask = (np.arange(64) < lengths[:, None]).astype(int)
    ids = np.random.default_rng(4).integers(4, 900, mask.shape) * mask
    got = predict(ids, mask)
    assert widths == [3, 5, 40, 64]
    for i, n in enumerate(lengths[:8]):
        assert np.allclose(got[i], predict(ids[i: i + 1, :n], mask[i: i + 1, :n])[0], atol=1e-5)
