"""Partitioning for compute-heavy stages.

Python stages (tokenizing, model maths) cost far more per byte than the JVM
operators that adaptive execution sizes partitions for.  Before them, rows are
rebalanced by their key: adaptive execution splits what is too large
and merges what is too small, at any size of the data.  It may go down to
`LEAST_BYTES` per partition instead of its usual megabyte, so that small tables of
expensive rows still use every core.

The Arrow batches that carry the rows to Python are limited by their bytes, so a
worker needs no more memory when partitions grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

LEAST_BYTES = "16k"
_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def spread(df: DataFrame, key: str) -> DataFrame:
    """Deal the rows of `df` out by `key`, evenly and in as many parts as their size asks for."""
    conf = df.sparkSession.conf
    conf.set(_SETTING, LEAST_BYTES)
    conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    return df.hint("rebalance", key)
