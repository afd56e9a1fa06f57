"""Vector, checkpoint and prompt jobs against their SQL statements, plus
the small worked cases of the formulas."""

import math

import pytest
from pyspark.sql import functions as F

from seqframe.functions import arrays as AR
from seqframe.functions import vectors as V
from seqframe.plans import checkpoints as K
from seqframe.plans import vectors as P
from tests.conftest import tables
from tests.oracle import assert_same, duck

JOBS = [
    (P.minmax_scale_vectors, P.MINMAX_SCALE_VECTORS_SQL),
    (P.temperature_softmax, P.TEMPERATURE_SOFTMAX_SQL),
    (P.sample_from_scores, P.SAMPLE_FROM_SCORES_SQL),
    (P.classification_metrics, P.CLASSIFICATION_METRICS_SQL),
    (K.validate_checkpoints, K.VALIDATE_CHECKPOINTS_SQL),
    (K.invalid_prompts, K.INVALID_PROMPTS_SQL),
    (K.encode_prompts, K.ENCODE_PROMPTS_SQL),
    (K.one_hot_prompts, K.ONE_HOT_PROMPTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, scale, job, sql):
    d = tables(scale)
    assert_same(job(spark, d), duck(d), sql)


def test_softmax_and_scaling_worked_cases(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [5.0, 5.0]), (3, []), (4, None)], "id int, v array<double>")
    got = {r["id"]: r for r in df.select(
        "id", AR.softmax(F.col("v"), 1.0).alias("t1"), AR.softmax(F.col("v"), 0.5).alias("t05"),
        V.minmax_scale(F.col("v")).alias("mm"),
    ).collect()}
    assert [round(x, 6) for x in got[1]["t1"]] == [0.090031, 0.244728, 0.665241]
    assert [round(x, 6) for x in got[1]["t05"]] == [0.015876, 0.117310, 0.866813]
    assert got[2]["mm"] == [0.0, 0.0] and got[3]["mm"] == [] and got[4]["mm"] is None
    big = spark.createDataFrame([([1000.0, 1000.0],)], "v array<double>").select(AR.softmax(F.col("v")).alias("p")).first()
    assert big["p"] == [0.5, 0.5]


def test_cross_entropy_worked_case(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], 2)], "z array<double>, y int")
    row = df.select((V.log_sum_exp(F.col("z")) - F.element_at("z", F.col("y") + 1)).alias("loss"),
                    V.first_argmax(F.col("z")).alias("arg")).first()
    assert math.isclose(row["loss"], 0.407606, abs_tol=1e-6) and row["arg"] == 2
