"""Serve generation requests from a stream, each prompt exactly once.

Checkpoints are validated and loaded once, before the stream starts.  Each
micro-batch drops prompt_ids already served by earlier batches, routes
rejected requests with their reason to a side output and generates the rest
with the seeded rule, so a text depends only on its own row.  A replayed
batch overwrites its own outputs and checks only earlier batches, so it
neither repeats nor loses prompts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqframe.plans import char_model as G
from seqframe.plans import checkpoints as K
from seqframe.sources.tables import load
from seqframe.streaming import sink

REJECTED_SCHEMA = "prompt_id long, reason string"


def start_generation(stream: DataFrame, checkpoints: DataFrame, models: dict, results_dir: str,
                     rejected_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """`checkpoints`: (ckpt_id, alphabet, _valid, _kind) per saved model;
    `models`: weights of the valid character models."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        served = sink.read_batches(spark, results_dir, G.GENERATE_SCHEMA, before=batch_id).select("prompt_id")
        fresh = batch.dropDuplicates(["prompt_id"]).join(served, "prompt_id", "left_anti")
        rows = fresh.join(checkpoints, "ckpt_id", "left")
        rows = rows.withColumn("reason", K.rejection_reason(rows)).persist()
        sink.write_batch(rows.where(F.col("reason").isNotNull()).select("prompt_id", "reason"), rejected_dir, batch_id)
        sink.write_batch(G.generate(rows.where(F.col("reason").isNull()), models), results_dir, batch_id)
        rows.unpersist()

    return (
        stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def checkpoint_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity, kind and alphabet of every saved model, for routing."""
    valid = K.checkpoint_validity(spark, tables_dir).select(
        "ckpt_id", F.col("valid").alias("_valid"), F.col("kind").alias("_kind")
    )
    return load(spark, tables_dir, "checkpoints").select("ckpt_id", "alphabet").join(valid, "ckpt_id")


def read_results(spark: SparkSession, results_dir: str) -> DataFrame:
    return sink.read_batches(spark, results_dir, G.GENERATE_SCHEMA).drop("batch")


def read_rejected(spark: SparkSession, rejected_dir: str) -> DataFrame:
    return sink.read_batches(spark, rejected_dir, REJECTED_SCHEMA).drop("batch")
