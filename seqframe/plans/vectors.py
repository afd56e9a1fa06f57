"""Vector jobs: scaling, temperature softmax, seeded draws and per-batch
classification metrics, all as array expressions inside the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.functions import arrays as A
from seqframe.functions import vectors as V
from seqframe.functions.hashing import hash_key, md5_uniform
from seqframe.operators.batches import batch_of
from seqframe.operators.order import with_ordinal
from seqframe.sources.tables import load

SOFTMAX_TEMPERATURE = 0.5
DRAW_TEMPERATURE = 1.0
DRAW_SEED = 42
METRIC_BATCH = 32


def _embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "embeddings")


def minmax_scale_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector scaled to [0, 1] by its own minimum and maximum."""
    return _embeddings(spark, tables_dir).select("vec_id", V.minmax_scale(F.col("embedding")).alias("scaled"))


_BAD = "embedding IS NULL OR list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x)))"

MINMAX_SCALE_VECTORS_SQL = f"""
WITH d AS (SELECT vec_id, embedding, list_transform(embedding, lambda x: x::DOUBLE) AS v FROM embeddings)
SELECT vec_id,
       CASE WHEN {_BAD} THEN NULL
            ELSE list_transform(v, lambda x: CASE WHEN list_max(v) = list_min(v) THEN 0.0
                 ELSE (x - list_min(v)) / (list_max(v) - list_min(v)) END)
       END AS scaled
FROM d
"""


def temperature_softmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row of scores turned into probabilities at T = 0.5."""
    return _embeddings(spark, tables_dir).select(
        "vec_id", A.softmax(F.col("embedding"), SOFTMAX_TEMPERATURE).alias("probs")
    )


def _softmax_sql(t: float) -> str:
    return f"""CASE WHEN {_BAD} THEN NULL ELSE
         list_transform(embedding, lambda x: exp(x::DOUBLE / {t} - list_max(list_transform(embedding, lambda y: y::DOUBLE / {t})))
           / list_sum(list_transform(embedding, lambda y: exp(y::DOUBLE / {t} - list_max(list_transform(embedding, lambda z: z::DOUBLE / {t}))))))
       END"""


TEMPERATURE_SOFTMAX_SQL = f"""
SELECT vec_id, {_softmax_sql(SOFTMAX_TEMPERATURE)} AS probs FROM embeddings
"""


def sample_from_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One index per row drawn from softmax(y / T), keyed by seed and vec_id."""
    emb = _embeddings(spark, tables_dir)
    u = md5_uniform(hash_key(DRAW_SEED, F.col("vec_id"), 0))
    return emb.select("vec_id", A.sample_softmax(F.col("embedding"), u, DRAW_TEMPERATURE).alias("idx"))


SAMPLE_FROM_SCORES_SQL = f"""
WITH p AS (SELECT vec_id, {_softmax_sql(DRAW_TEMPERATURE)} AS probs,
                  ('0x' || substr(md5('{DRAW_SEED}:' || vec_id || ':0'), 1, 13))::UBIGINT / 4503599627370496.0 AS u
           FROM embeddings),
c AS (SELECT vec_id, probs, u,
             list_transform(probs, lambda x, i: list_sum(list_slice(probs, 1, i))) AS cum FROM p)
SELECT vec_id,
       CASE WHEN probs IS NULL OR len(probs) = 0 THEN NULL
            ELSE coalesce(list_position(list_transform(cum, lambda c: c > u), true) - 1, len(probs) - 1)
       END::INTEGER AS idx
FROM c
"""


def usable_scores(emb: DataFrame) -> DataFrame:
    """Rows whose vector is a usable row of class logits for its label."""
    e = F.col("embedding")
    ok = (
        e.isNotNull() & (F.size(e) > 0) & ~V.has_bad_element(e)
        & F.col("label").isNotNull() & (F.col("label") >= 0) & (F.col("label") < F.size(e))
    )
    return emb.where(ok)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch of 32 rows (in vec_id order): mean cross-entropy and argmax
    matches of class logits against integer labels."""
    rows = usable_scores(_embeddings(spark, tables_dir))
    ranked = with_ordinal(rows, ["vec_id"], out="rank")
    z = V.as_double_array(F.col("embedding"))
    loss = V.log_sum_exp(z) - F.element_at(z, F.col("label") + 1)
    correct = V.first_argmax(z) == F.col("label")
    batch_id, _ = batch_of(F.col("rank"), METRIC_BATCH)
    return ranked.select(batch_id.alias("batch_id"), loss.alias("_loss"), correct.alias("_ok")).groupBy(
        "batch_id"
    ).agg(
        F.avg("_loss").alias("loss"),
        F.count(F.when(F.col("_ok"), 1)).alias("num_correct"),
        F.count(F.lit(1)).cast("int").alias("n_rows"),
    )


CLASSIFICATION_METRICS_SQL = f"""
WITH u AS (SELECT vec_id, list_transform(embedding, lambda x: x::DOUBLE) AS z, label FROM embeddings
           WHERE embedding IS NOT NULL AND len(embedding) > 0
             AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x)))
             AND label IS NOT NULL AND label >= 0 AND label < len(embedding)),
r AS (SELECT *, row_number() OVER (ORDER BY vec_id) - 1 AS rank FROM u),
l AS (SELECT rank // {METRIC_BATCH} AS batch_id,
             list_max(z) + ln(list_sum(list_transform(z, lambda x: exp(x - list_max(z))))) - z[label + 1] AS loss,
             list_position(z, list_max(z)) - 1 = label AS ok
      FROM r)
SELECT batch_id::BIGINT AS batch_id, avg(loss) AS loss, count(*) FILTER (WHERE ok)::BIGINT AS num_correct,
       count(*)::INTEGER AS n_rows
FROM l GROUP BY batch_id
"""
