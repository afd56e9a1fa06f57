"""Session-level helpers: table paths and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from seqframe import files


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table named `name` inside `tables_dir`."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table, optionally with a fixed schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep state write below this folder, which the
    cluster configuration names.  Only a local-mode session (one machine)
    without the setting gets a folder of its own.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        global _LOCAL_ROOT
        if _LOCAL_ROOT is None:
            _LOCAL_ROOT = tempfile.mkdtemp(prefix="seqframe-")
        return _LOCAL_ROOT
    raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")


_LOCAL_ROOT: str | None = None


#: Folders that `scratch_dir` has named in this process.
_SCRATCH: list[str] = []


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    path = os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
    _SCRATCH.append(path)
    return path


def remove_scratch(spark: SparkSession) -> None:
    """Delete what this process has written below the checkpoint root.

    Call it once the results are stored: results that aren't written yet may
    still read these folders.
    """
    while _SCRATCH:
        files.remove(spark, _SCRATCH.pop())


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` as a Parquet table in the shared checkpoint folder and
    return a DataFrame reading it.

    The plan is computed once; later passes read the written table, and a
    lost executor never forces the upstream plan to be recomputed.  The table
    stays until `remove_scratch`.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "lineage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
