"""Read the input tables of a folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqframe.session import read_table
from seqframe.sources.schemas import BY_NAME


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` from `tables_dir` with its fixed schema."""
    return read_table(spark, tables_dir, name, BY_NAME.get(name))


def write_keyed(df: DataFrame, path: str, key: str | list[str], partition_by: list[str] | None = None) -> None:
    """Write a result table keyed by `key`, replacing an earlier run.

    Rows are hash-partitioned by the key and sorted within files, so reads
    that filter on the key skip most row groups.
    """
    keys = [key] if isinstance(key, str) else list(key)
    staged = df.repartition(*[df[k] for k in (partition_by or []) + keys]).sortWithinPartitions(*keys)
    writer = staged.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
