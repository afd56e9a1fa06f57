"""Choose the sentiment head's learning rate by cross-validation, fit the head with it and save it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.operators.gradients import block_sums, fit_blocks, head_sums, row_blocks
from seqframe.plans.checkpoints import checked_weights
from seqframe.plans.models import SOFTMAX_HEAD_CKPT, review_features
from seqframe.session import scratch_dir
from seqframe.stages import SentimentHeadModel

RATES = (5e-5, 5e-4, 5e-3)
FOLDS = 3
STEPS = 50

SCHEMA = "lr double, n_rows long, loss double, accuracy double, chosen boolean"
REPORT_SCHEMA = "n_rows long, loss double, accuracy double"


def tune(features: DataFrame, init: dict, out_dir: str, rates=RATES, folds: int = FOLDS, steps: int = STEPS) -> DataFrame:
    """Per rate: rows scored by heads that didn't see them, their mean loss, accuracy, and whether it was chosen.

    features: fold (0 to folds - 1, null for test rows), features and label.  Writes
    `head`, fitted at the chosen rate on all rows with a fold, and `test_report`, its
    figures on the test rows after reading it back.  Without rows to score, writes
    nothing and returns no rows.  The heads of all rates and folds, and those for all
    rows, are fitted in the same passes.
    """
    spark = features.sparkSession
    train = row_blocks(features.where(F.col("fold").isNotNull())).persist(StorageLevel.MEMORY_AND_DISK)
    left_out = [*range(folds), None]
    heads = fit_blocks(train, init, [r for r in rates for _ in left_out], left_out * len(rates), steps)
    unseen = block_sums(train, heads, left_out * len(rates), inside=True)
    sizes = [s.rows for s in unseen[: folds]]
    usable = [0 < n < sum(sizes) for n in sizes]  # rows inside the fold, and outside
    rows = []
    for i, rate in enumerate(rates):
        scored = [s for s, ok in zip(unseen[i * len(left_out):], usable) if ok]
        if n := sum(s.rows for s in scored):
            rows.append((rate, n, sum(s.loss for s in scored) / n, 100.0 * sum(s.correct for s in scored) / n))
    train.unpersist()
    if not rows:
        return spark.createDataFrame([], SCHEMA)
    best = min(rows, key=lambda r: (r[2], r[0]))[0]
    SentimentHeadModel(heads[list(rates).index(best) * len(left_out) + folds]).write().overwrite().save(f"{out_dir}/head")
    saved = SentimentHeadModel.load(f"{out_dir}/head")
    found, = head_sums(features.where(F.col("fold").isNull()).withColumn("fold", F.lit(0)), [saved.weights], [None])
    figures = (found.rows, found.loss / found.rows, 100.0 * found.correct / found.rows) if found.rows else (0, None, None)
    spark.createDataFrame([figures], REPORT_SCHEMA).write.mode("overwrite").parquet(f"{out_dir}/test_report")
    return spark.createDataFrame([(*r, r[0] == best) for r in rows], SCHEMA)


def tune_sentiment_head(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The learning rates compared over all train reviews; see `tune` for what `out_dir` gets."""
    init = checked_weights(spark, tables_dir, SOFTMAX_HEAD_CKPT, "softmax_head")
    rows = review_features(spark, tables_dir).where(
        F.col("split").isin("train", "test") & F.col("label").isin(0, 1) & F.col("features").isNotNull()
    ).select(F.when(F.col("split") == "train", F.pmod("review_id", F.lit(FOLDS))).cast("int").alias("fold"), "features", "label")
    return tune(rows, init, out_dir or scratch_dir(spark, "tuned-head"))
