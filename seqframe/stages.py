"""The sentiment head as stages of a Spark ML pipeline.

`SentimentHead` is an estimator: `fit` returns a `SentimentHeadModel`, which adds
both logits and the prediction to any table with a features column, and can be
saved, loaded and used in a `Pipeline` like Spark's own models.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasRawPredictionCol, HasSeed, HasStepSize
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from seqframe.operators.gradients import fit_heads
from seqframe.operators.heads import softmax_head


def _features(df: DataFrame, name: str) -> Column:
    """The features as an array, whether they are stored as a vector or as one."""
    return vector_to_array(F.col(name)) if isinstance(df.schema[name].dataType, VectorUDT) else F.col(name)


class SentimentHeadModel(Model, HasFeaturesCol, HasRawPredictionCol, HasPredictionCol, MLReadable, MLWritable):
    """A fitted two-layer head.  Rows without features get null logits and predictions."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None):
        super().__init__()
        self._setDefault(featuresCol="features", rawPredictionCol="logits", predictionCol="prediction")
        self.weights = weights

    def _transform(self, dataset: DataFrame) -> DataFrame:
        logits, out = softmax_head(dataset.sparkSession, self.weights), self.getRawPredictionCol()
        scored = dataset.withColumn(out, logits(_features(dataset, self.getFeaturesCol())))
        return scored.withColumn(self.getPredictionCol(), (F.col(out)[1] > F.col(out)[0]).cast("double"))

    def write(self) -> MLWriter:
        return _HeadWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _HeadReader(cls)


class _HeadWriter(MLWriter):
    def __init__(self, model: SentimentHeadModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        rows = [(k, list(v.shape), v.reshape(-1).tolist()) for k, v in self.model.weights.items()]
        tensors = self.sparkSession.createDataFrame(rows, "name string, shape array<int>, values array<double>")
        tensors.coalesce(1).write.parquet(f"{path}/tensors")


class _HeadReader(MLReader):
    def __init__(self, kind: type):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> SentimentHeadModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        rows = self.sparkSession.read.parquet(f"{path}/tensors").collect()
        model = self.kind({r["name"]: np.array(r["values"]).reshape(r["shape"]) for r in rows})
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class SentimentHead(
    Estimator, HasFeaturesCol, HasLabelCol, HasRawPredictionCol, HasPredictionCol, HasMaxIter, HasStepSize, HasSeed, MLReadable, MLWritable
):
    """Fits the head by `maxIter` Adam steps at rate `stepSize`, each over all rows with label 0 or 1 and features.

    It starts from `init` or, without, from small random weights for `hiddenSize` units.
    """

    hiddenSize = Param(Params._dummy(), "hiddenSize", "units of the inner layer", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", rawPredictionCol="logits", predictionCol="prediction",
                 maxIter=50, stepSize=5e-3, hiddenSize=32, seed=42):
        super().__init__()
        self.init: dict[str, np.ndarray] | None = None
        self._setDefault(featuresCol="features", labelCol="label", rawPredictionCol="logits", predictionCol="prediction",
                         maxIter=50, stepSize=5e-3, hiddenSize=32, seed=42)
        self._set(**self._input_kwargs)

    def starting_from(self, weights: dict[str, np.ndarray]) -> SentimentHead:
        """Use these weights instead of random ones; they aren't saved with the estimator."""
        self.init = weights
        return self

    def _random(self, width: int) -> dict[str, np.ndarray]:
        rng, units = np.random.default_rng(self.getSeed()), self.getOrDefault(self.hiddenSize)
        return {
            "fc1.w": rng.normal(0, width**-0.5, (units, width)), "fc1.b": np.zeros(units),
            "fc2.w": rng.normal(0, units**-0.5, (2, units)), "fc2.b": np.zeros(2),
        }

    def _fit(self, dataset: DataFrame) -> SentimentHeadModel:
        rows = dataset.select(
            _features(dataset, self.getFeaturesCol()).alias("features"), F.col(self.getLabelCol()).cast("int").alias("label"),
            F.lit(0).alias("fold"),
        ).where(F.col("label").isin(0, 1) & F.col("features").isNotNull())
        one = rows.first()
        if one is None:
            raise ValueError("no row has both features and a label of 0 or 1")
        init = self.init or self._random(len(one["features"]))
        head, = fit_heads(rows, init, [self.getStepSize()], [None], self.getMaxIter())
        return self._copyValues(SentimentHeadModel(head))

    def write(self) -> MLWriter:
        return DefaultParamsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return DefaultParamsReader(cls)
