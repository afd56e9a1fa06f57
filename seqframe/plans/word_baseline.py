"""A plain classifier on which wordpieces occur in a review: the baseline for trained encoders."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.plans.tokens import tokenized
from seqframe.session import scratch_dir
from seqframe.sources.tables import load

#: Weight of the squared coefficients in the loss.
PENALTY = 0.001
MARKERS = ("[PAD]", "[CLS]", "[SEP]")

SCHEMA = "review_id long, label int, prob double"
REPORT_SCHEMA = "n_rows long, accuracy double, loss double"


def occurring(rows: DataFrame, token_ids: list[int], ids_col: str = "input_ids", out: str = "features") -> DataFrame:
    """Add `out`: a sparse vector with a 1 for each of `token_ids` that occurs in the row, in their order.

    A row stores the tokens that it holds, however many there are to choose from.
    """
    model = CountVectorizerModel.from_vocabulary([str(i) for i in token_ids], inputCol="_names", outputCol=out)
    named = rows.withColumn("_names", F.col(ids_col).cast("array<string>"))
    return model.setBinary(True).transform(named).drop("_names")


def fit_and_predict(train: DataFrame, test: DataFrame, out_dir: str, penalty: float = PENALTY) -> DataFrame:
    """review_id, label and the chance of label 1 for each test row.

    The coefficients minimise the mean log loss over `train` plus `penalty` times the sum
    of their squares.  `out_dir` gets the classifier as `model`, which then scores the
    test rows, and its accuracy and loss on them as `test_report`.  If the train rows don't hold
    both labels, there is nothing to learn and no row is returned.
    """
    spark = train.sparkSession
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    if train.select("label").distinct().count() < 2:
        train.unpersist()
        return spark.createDataFrame([], SCHEMA)
    # Spark halves the penalty.
    learner = LogisticRegression(regParam=2 * penalty, standardization=False, maxIter=500, tol=1e-10)
    learner.fit(train).write().overwrite().save(f"{out_dir}/model")
    train.unpersist()
    scored = LogisticRegressionModel.load(f"{out_dir}/model").transform(test).select(
        "review_id", "label", vector_to_array("probability")[1].alias("prob")
    )
    chance = F.when(F.col("label") == 1, F.col("prob")).otherwise(1 - F.col("prob"))
    scored.where(F.col("label").isin(0, 1)).agg(
        F.count(F.lit(1)).alias("n_rows"), (100 * F.avg((chance > 0.5).cast("double"))).alias("accuracy"), F.avg(-F.ln(chance)).alias("loss")
    ).write.mode("overwrite").parquet(f"{out_dir}/test_report")
    return scored


def word_baseline(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The chance that each test review is positive, by the wordpieces that occur in it."""
    pieces = load(spark, tables_dir, "wordpieces").where(~F.col("token").isin(*MARKERS)).orderBy("token_id")
    rows = occurring(tokenized(spark, tables_dir), [r["token_id"] for r in pieces.select("token_id").collect()])
    rows = rows.select("review_id", "split", "label", "features")
    train = rows.where((F.col("split") == "train") & F.col("label").isin(0, 1))
    return fit_and_predict(train, rows.where(F.col("split") == "test"), out_dir or scratch_dir(spark, "word-baseline"))
