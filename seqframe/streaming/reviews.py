"""Streaming review ingestion and running daily counts per film.

Both read a stream of raw review rows (the `reviews` schema).  Nothing is
dropped for lateness: there is no watermark, so a review loaded days after it
was written still updates its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqframe.sources import reviews as R
from seqframe.streaming import sink

DAILY_SCHEMA = "film_id long, day date, n_reviews long, positives long, negatives long, unlabelled long"


def start_ingest(stream: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Merge arriving reviews into the table at `table_dir` (upsert by
    review_id, partitioned by split) and quarantine invalid rows with their
    reason.  Progress lives in `checkpoint_dir`, so a restart neither loses
    nor duplicates rows."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        R.write_batch(batch, table_dir, batch_id)
        bad = R.with_reason(batch).where(F.col("reason").isNotNull()).select("review_id", "reason")
        sink.write_batch(bad, quarantine_dir, batch_id)
        batch.unpersist()

    return (
        stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean review table: one valid row per review_id."""
    return R.read_table(spark, table_dir)


def day_of(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def start_daily_counts(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Running review counts per (film_id, submission day).

    Valid rows only, each review_id counted once however often it arrives
    (streaming de-duplication state keyed by review_id); updated counts are
    written per micro-batch and upserted by (film_id, day) on read.
    """
    valid = R.with_reason(stream).where(F.col("reason").isNull())
    once = valid.dropDuplicates(["review_id"])
    label = F.col("label")
    counts = once.groupBy("film_id", day_of(F.col("submitted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(label == 1, 1)).alias("positives"),
        F.count(F.when(label == 0, 1)).alias("negatives"),
        F.count(F.when(label == -1, 1)).alias("unlabelled"),
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, i: sink.write_batch(df, out_dir, i))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return sink.latest(sink.read_batches(spark, out_dir, DAILY_SCHEMA), ["film_id", "day"])
