"""Gradients of classifier heads over all rows, summed on the cluster.

A task adds up the gradients of its rows, Spark adds up what the tasks return,
and only one sum per head reaches the caller.  Several heads are trained in the
same passes over the rows; each may leave out one fold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.functions import mlp


@dataclass(frozen=True)
class Sums:
    """Rows, summed cross-entropy, correct predictions and the summed gradient of each tensor."""

    rows: int
    loss: float
    correct: int
    gradients: dict[str, np.ndarray]


def row_blocks(rows: DataFrame) -> DataFrame:
    """The rows as blocks of one fold each, which tasks read without converting or copying a number.

    rows: features (array<double>), label (0 or 1) and fold.  Worth it, and worth keeping, for rows that many passes read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            y = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            folds = np.array(batch.column(2).to_pylist(), dtype=object)
            for own in set(folds):
                chosen = np.equal(folds, own).astype(bool)
                block = [[own], [x[chosen].astype(np.float64).tobytes()], [y[chosen].tobytes()]]
                yield pa.record_batch([pa.array(v, t) for v, t in zip(block, (pa.int32(), pa.binary(), pa.binary()))], ["fold", "x", "y"])

    return rows.select("features", "label", F.col("fold").cast("int")).mapInArrow(pack, "fold int, x binary, y binary")


def head_sums(
    rows: DataFrame, heads: list[dict[str, np.ndarray]], left_out: list[int | None], inside: bool = False
) -> list[Sums]:
    """For each head its sums over all rows but those of the fold it leaves out, or with `inside` over only those.

    rows: as for `row_blocks`.
    """
    return block_sums(row_blocks(rows), heads, left_out, inside)


def block_sums(
    blocks: DataFrame, heads: list[dict[str, np.ndarray]], left_out: list[int | None], inside: bool = False
) -> list[Sums]:
    """`head_sums` of the rows in `blocks`."""
    shapes = {name: heads[0][name].shape for name in mlp.HEAD_TENSORS}
    width = 3 + sum(int(np.prod(s)) for s in shapes.values())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(heads), width))
        for batch in batches:
            for fold, features, labels in zip(*(column.to_pylist() for column in batch.columns)):
                y = np.frombuffer(labels, np.int64)
                x = np.frombuffer(features).reshape(len(y), -1)
                for own, head, out in zip(total, heads, left_out):
                    if (fold == out) == inside if out is not None else not inside:
                        loss, predicted, gradients = mlp.loss_and_grads(head, x, y)
                        means = np.concatenate([[1.0, loss, (predicted == y).mean()], *(gradients[t].reshape(-1) for t in shapes)])
                        own += len(y) * means
        yield pa.record_batch([pa.array([total.reshape(-1)], pa.list_(pa.float64()))], ["sums"])

    parts = blocks.select("fold", "x", "y").mapInArrow(add, "sums array<double>")
    found = parts.select(Summarizer.sum(array_to_vector(F.col("sums"))).alias("s")).first()["s"]
    sums = []
    for own in found.toArray().reshape(len(heads), width):
        ends = np.cumsum([3, *(int(np.prod(s)) for s in shapes.values())])
        gradients = {t: own[a:b].reshape(shapes[t]) for t, a, b in zip(shapes, ends, ends[1:])}
        sums.append(Sums(round(own[0]), float(own[1]), round(own[2]), gradients))
    return sums


def fit_heads(
    rows: DataFrame, init: dict[str, np.ndarray], rates: list[float], left_out: list[int | None], steps: int
) -> list[dict[str, np.ndarray]]:
    """One head per rate and fold left out, each after `steps` Adam steps from `init`.

    A step follows the gradient of the mean cross-entropy over all rows that the
    head may see; a head that may see none stays as it is.  rows: as for `row_blocks`.
    """
    blocks = row_blocks(rows).persist(StorageLevel.MEMORY_AND_DISK)
    heads = fit_blocks(blocks, init, rates, left_out, steps)
    blocks.unpersist()
    return heads


def fit_blocks(
    blocks: DataFrame, init: dict[str, np.ndarray], rates: list[float], left_out: list[int | None], steps: int
) -> list[dict[str, np.ndarray]]:
    """`fit_heads` for the rows in `blocks`, which the executors should keep, since each step reads them."""
    heads = [{k: np.array(init[k], dtype=np.float64) for k in mlp.HEAD_TENSORS} for _ in rates]
    optimizers = [mlp.Adam(rate, {k: v.shape for k, v in heads[0].items()}) for rate in rates]
    for _ in range(steps):
        for head, adam, sums in zip(heads, optimizers, block_sums(blocks, heads, left_out)):
            if sums.rows:
                adam.step(head, {k: g / sums.rows for k, g in sums.gradients.items()})
    return heads
