"""Idempotent micro-batch outputs and the readers that resolve them.

Each micro-batch writes its rows to `<dir>/batch=<id>` with overwrite, so a
batch replayed after a failure replaces its own earlier output and never
doubles it.  Upserts are resolved on read: the latest batch's row for a key
wins, and rows flagged `deleted` remove the key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqframe import files


def batch_path(out_dir: str, batch_id: int) -> str:
    return os.path.join(out_dir, f"batch={int(batch_id):012d}")


def write_batch(rows: DataFrame, out_dir: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    writer = rows.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(out_dir, batch_id))


def read_batches(spark: SparkSession, out_dir: str, schema: str, before: int | None = None) -> DataFrame:
    """All batch outputs with their batch number (empty when none yet)."""
    full = f"{schema}, batch long"
    if not any(n.startswith("batch=") for n in files.names(spark, out_dir)):
        return spark.createDataFrame([], full)
    rows = spark.read.schema(full).parquet(out_dir)
    return rows if before is None else rows.where(F.col("batch") < before)


def latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch for each key, tombstones dropped.

    A key's history is one row per batch that touched it, so the window's
    groups stay small.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    top = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch")
    return top.where(~F.coalesce(F.col("deleted"), F.lit(False))).drop("deleted") if "deleted" in rows.columns else top
