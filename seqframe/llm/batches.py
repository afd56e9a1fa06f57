"""Sizes of the Arrow batches that reach Python tasks."""

from __future__ import annotations

from pyspark.sql import SparkSession

_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

#: Rows of text in one batch.  Spark limits batches by rows, not bytes, and one
#: document may be as large as a thousand others.
TEXT_ROWS = 500


def limit_text_batches(spark: SparkSession, rows: int = TEXT_ROWS) -> None:
    """Lower the session's Arrow batch size to `rows` unless it is lower already.

    Spark reads the setting when a plan runs, so it stays set.
    """
    now = int(spark.conf.get(_SETTING))
    if now <= 0 or now > rows:
        spark.conf.set(_SETTING, str(rows))
