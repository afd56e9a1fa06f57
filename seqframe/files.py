"""Folders on whatever file system Spark is set up for.

`os.path` sees local disks only; these functions ask Hadoop's file system layer, as
Spark's own readers and writers do.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    files, where = _located(spark, path)
    return files.exists(where)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of what the folder holds, sorted; none if there is no such folder."""
    files, where = _located(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(where)) if files.exists(where) else []


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder, in one step where the file system can.  False if `target` exists already."""
    files, where = _located(spark, source)
    to = _located(spark, target)[1]
    if files.exists(to):
        return False
    files.mkdirs(to.getParent())
    return files.rename(where, to)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder and what it holds.  Only for folders that the caller has made itself."""
    files, where = _located(spark, path)
    files.delete(where, True)
