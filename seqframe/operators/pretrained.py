"""Batch inference with a caller-supplied model over padded token ids.

`score_with_model` wraps `pyspark.ml.functions.predict_batch_udf`: the
caller's `make_predict_fn` builds the model once per Python worker and gets
batches of (ids, mask) as [batch, width] NumPy arrays.  Rows padded to one
width (one split) share a tensor shape, so each width is scored with its own
shape and the results are unioned.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType


def score_with_model(make_predict_fn: Callable, ids: Column, mask: Column, width: int,
                     batch_size: int = 32) -> Column:
    """Column of model outputs (array<double>) for ids and masks of `width`."""
    udf = predict_batch_udf(
        make_predict_fn, return_type=ArrayType(DoubleType()), batch_size=batch_size,
        input_tensor_shapes=[[width], [width]],
    )
    return udf(ids, mask)


def score_padded(rows: DataFrame, make_predict_fn: Callable, by: str = "split", ids: str = "input_ids",
                 mask: str = "attention_mask", out: str = "logits", batch_size: int = 32) -> DataFrame:
    """Score rows padded per `by` group: one fixed-shape inference per group
    width (the group count is small, e.g. the splits)."""
    widths = rows.groupBy(by).agg(F.max(F.size(ids)).alias("w")).collect()
    parts = [
        rows.where(F.col(by) == r[by]).withColumn(
            out, score_with_model(make_predict_fn, F.col(ids), F.col(mask), int(r["w"]), batch_size)
        )
        for r in widths
    ]
    if not parts:
        return rows.withColumn(out, F.lit(None).cast("array<double>"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


#: Rows that an ONNX model scores in one call.
ONNX_ROWS = 8


def onnx_classifier(model: bytes) -> Callable:
    """A predict-function factory for a classifier in ONNX format whose inputs
    are `input_ids` and `attention_mask` and whose output is `logits`.

    If the model takes rows of any length, those of like length are scored together,
    without the padding that follows the longest.  Large batches leave the least padding.
    """

    def make_predict_fn():
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1  # tasks already use every core
        session = onnxruntime.InferenceSession(model, options, providers=["CPUExecutionProvider"])

        cuttable = all(not isinstance(i.shape[1], int) for i in session.get_inputs())

        def predict(ids: np.ndarray, masks: np.ndarray) -> np.ndarray:
            width = masks.shape[1]
            lengths = np.where(masks.any(axis=1), width - (masks[:, ::-1] != 0).argmax(axis=1), 1) if cuttable else np.full(len(masks), width)
            order, parts = np.argsort(lengths, kind="stable"), []
            for start in range(0, len(order), ONNX_ROWS):
                rows = order[start: start + ONNX_ROWS]
                end = lengths[rows[-1]]
                inputs = {"input_ids": ids[rows, :end].astype(np.int64), "attention_mask": masks[rows, :end].astype(np.int64)}
                parts.append(session.run(["logits"], inputs)[0])
            return np.concatenate(parts)[np.argsort(order)].astype(np.float64)

        return predict

    return make_predict_fn
