"""Fit the two layers of a sentiment head on frozen review features.

Features (mean token embedding of each review) are computed once and cut
from their lineage in the shared checkpoint folder.  Each epoch trains on at
most `max_batches` batches of 12 train reviews taken in the epoch's seeded
order; that bound (480 rows by default) is what reaches the driver, where
Adam updates the head.  Every test batch is then scored on the cluster with
the new head broadcast to tasks.  The best head, the optimizer state and the
history are saved, and a stopped fit resumes from its last finished epoch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from seqframe.functions import mlp
from seqframe.operators.batches import batch_of, seeded_hash
from seqframe.operators.order import with_ordinal
from seqframe.plans import run_state
from seqframe.plans.checkpoints import checked_weights
from seqframe.plans.models import SOFTMAX_HEAD_CKPT, review_features
from seqframe.session import cut_lineage, scratch_dir

BATCH = 12
SEED = 42
EPOCHS = 2
MAX_BATCHES = 40
LR = 5e-5

HISTORY_SCHEMA = "epoch int, train_loss double, train_acc double, test_loss double, test_acc double, saved boolean"


def prepared_features(spark: SparkSession, tables_dir: str, epochs: int = EPOCHS) -> DataFrame:
    """Labelled train and test features with, for train, the seeded hash of
    every epoch and, for test, the batch id in review_id order."""
    feats = review_features(spark, tables_dir).where(
        F.col("split").isin("train", "test") & F.col("label").isin(0, 1) & F.col("features").isNotNull()
    )
    for e in range(1, epochs + 1):
        feats = feats.withColumn(f"h{e}", seeded_hash(SEED, e, F.col("review_id")))
    test = with_ordinal(feats.where(F.col("split") == "test"), ["review_id"], out="rank")
    test_batches = test.withColumn("batch_id", batch_of(F.col("rank"), BATCH)[0]).drop("rank")
    train = feats.where(F.col("split") == "train").withColumn("batch_id", F.lit(None).cast("long"))
    return train.unionByName(test_batches)


def _scorer(spark: SparkSession, weights: dict[str, np.ndarray]):
    bc = spark.sparkContext.broadcast({k: np.asarray(v, dtype=np.float64) for k, v in weights.items()})

    @pandas_udf("struct<loss: double, correct: boolean>")
    def score(feats: pd.Series, labels: pd.Series) -> pd.DataFrame:
        w = bc.value
        x = np.stack(feats.to_numpy())
        y = labels.to_numpy(dtype=np.int64)
        logits, _ = mlp.forward(w, x)
        top = logits.max(axis=1, keepdims=True)
        loss = np.log(np.exp(logits - top).sum(axis=1)) + top[:, 0] - logits[np.arange(len(y)), y]
        return pd.DataFrame({"loss": loss, "correct": logits.argmax(axis=1) == y})

    return score


def evaluate(features: DataFrame, weights: dict[str, np.ndarray]) -> tuple[float | None, float | None]:
    """(mean batch loss, accuracy %) of the head over every test batch; nulls without test rows."""
    score = _scorer(features.sparkSession, weights)
    test = features.where(F.col("split") == "test").select("batch_id", score("features", "label").alias("s"))
    per_batch = test.groupBy("batch_id").agg(
        F.avg("s.loss").alias("loss"), F.count(F.when(F.col("s.correct"), 1)).alias("ok"), F.count(F.lit(1)).alias("n")
    )
    row = per_batch.agg(F.avg("loss"), F.sum("ok"), F.sum("n")).first()
    return (float(row[0]), 100.0 * float(row[1]) / float(row[2])) if row[2] else (None, None)


def fit(features: DataFrame, init: dict[str, np.ndarray], state_dir: str, epochs: int = EPOCHS,
        max_batches: int = MAX_BATCHES, lr: float = LR, stop_after: int | None = None) -> DataFrame:
    """Train the head; returns the epoch history.  `state_dir` keeps every
    epoch's state, so a rerun over the same folder resumes."""
    spark = features.sparkSession
    history = run_state.history(spark, state_dir)
    if history:
        start = int(history[-1]["epoch"]) + 1
        weights, adam = run_state.load(spark, state_dir, start - 1, lr)
    else:
        start = 1
        weights = {k: np.asarray(v, dtype=np.float64).copy() for k, v in init.items()}
        adam = mlp.Adam(lr, {k: v.shape for k, v in weights.items()})
    for epoch in range(start, epochs + 1):
        limit = max_batches * BATCH
        rows = (
            features.where(F.col("split") == "train").orderBy(f"h{epoch}", "review_id").limit(limit)
            .select("features", "label").collect()
        )
        x = np.array([r["features"] for r in rows], dtype=np.float64).reshape(len(rows), -1)
        y = np.array([r["label"] for r in rows], dtype=np.int64)
        losses, correct = [], 0
        for b in range(0, len(rows), BATCH):
            loss, pred, grads = mlp.loss_and_grads(weights, x[b:b + BATCH], y[b:b + BATCH])
            losses.append(loss)
            correct += int((pred == y[b:b + BATCH]).sum())
            adam.step(weights, grads)
        test_loss, test_acc = evaluate(features, weights)
        best = max((r["test_acc"] for r in history if r["test_acc"] is not None), default=None)
        saved = best is None or (test_acc is not None and test_acc > best)
        figures = {
            "epoch": epoch, "train_loss": float(np.mean(losses)) if losses else None,
            "train_acc": 100.0 * correct / len(rows) if rows else None, "test_loss": test_loss, "test_acc": test_acc,
            "saved": saved, "best_acc": test_acc if saved else best, "stale": 0 if saved else history[-1]["stale"] + 1,
        }
        run_state.save(spark, state_dir, epoch, weights, adam, figures)
        history.append(figures)
        if stop_after is not None and epoch >= stop_after:
            break
    rows = [(int(r["epoch"]), r["train_loss"], r["train_acc"], r["test_loss"], r["test_acc"], bool(r["saved"])) for r in history]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def fit_sentiment_head(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per epoch: train and test loss and accuracy of the two-layer head
    fitted from checkpoint 5 on frozen features, and whether it was saved.

    With a `state_dir`, a stopped fit goes on where it was; without, it starts anew."""
    init = checked_weights(spark, tables_dir, SOFTMAX_HEAD_CKPT, "softmax_head")
    features = cut_lineage(prepared_features(spark, tables_dir))
    return fit(features, init, state_dir or scratch_dir(spark, "fit-head"))
