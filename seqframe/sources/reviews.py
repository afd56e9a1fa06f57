"""Labelled reviews: validation, de-duplication, quarantine and merging.

A review_id may arrive more than once.  Copies are identical in practice;
should they ever differ, the row with the latest loaded_at wins, then the
longer text.  The winner is picked with an aggregate (max_by), which combines
map-side, so a review_id repeated very often never lands whole in one task.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from seqframe import files
from seqframe.sources.schemas import REVIEWS

REVIEW_COLUMNS = [f.name for f in REVIEWS.fields]
LABELLED_SPLITS = ("train", "test")

#: Length of the stored text; -1 for none.
_N_CHARS = "n_chars"

# Any character that is not whitespace (Unicode White_Space or U+001C..U+001F).
_NON_SPACE = r"(?U)[^\s\x{1C}-\x{1F}]"


def latest_per_review(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per review_id: latest loaded_at wins, then the longer text.

    `columns` limits the carried columns (validation needs split, text and
    label), so the scan reads only what the caller uses.  If `text` isn't among
    them, one letter stands for any text with content, and no text is shuffled.
    """
    length = F.coalesce(F.length("text"), F.lit(-1))
    if columns is not None and "text" not in columns:
        rows = rows.withColumns({"text": F.when(F.regexp_like("text", F.lit(_NON_SPACE)), F.lit("x")), "_length": length})
        length = F.col("_length")
    keep = REVIEW_COLUMNS if columns is None else [
        c for c in REVIEW_COLUMNS if c in set(columns) | {"review_id", "split", "text", "label"}
    ]
    winner = F.max_by(
        F.struct(*[F.col(c) for c in keep if c != "review_id"]),
        F.struct(F.col("loaded_at"), length.alias("length")),
    )
    return rows.groupBy("review_id").agg(winner.alias("_r")).select("review_id", "_r.*").select(*keep)


def invalid_reason(text: Column, label: Column, split: Column) -> Column:
    """'no_text', 'bad_label' or null for a valid review."""
    has_text = text.isNotNull() & F.regexp_like(text, F.lit(_NON_SPACE))
    labelled = split.isin(*LABELLED_SPLITS) & label.isin(0, 1)
    unsup = (split == "unsup") & (label == -1)
    return (
        F.when(~F.coalesce(has_text, F.lit(False)), F.lit("no_text"))
        .when(~F.coalesce(labelled | unsup, F.lit(False)), F.lit("bad_label"))
    )


def with_reason(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", invalid_reason(F.col("text"), F.col("label"), F.col("split")))


def valid_reviews(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The clean review table: one valid row per review_id, as stored
    (only `columns`, plus the key, split and label, when given)."""
    kept = latest_per_review(raw, columns)
    wanted = [c for c in kept.columns if c != "text" or columns is None or "text" in columns]
    return with_reason(kept).where(F.col("reason").isNull()).select(*wanted)


def quarantined_reviews(raw: DataFrame) -> DataFrame:
    """(review_id, reason) of reviews that fail validation."""
    return with_reason(latest_per_review(raw)).where(F.col("reason").isNotNull()).select(
        "review_id", "reason"
    )


def write_batch(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Merge a batch of raw rows into the review table at `table_dir`.

    Only the winning row of each review_id is stored, and only if no earlier
    batch holds it or a later one already; repeats add nothing.  Ids, times and
    lengths decide that, so stored texts aren't read.  The table is a set of
    batch folders partitioned by split; a batch that is written again replaces
    its own folder and looks at earlier ones alone, so it never doubles rows.
    """
    spark, name = rows.sparkSession, f"{int(batch_id):012d}"
    new = latest_per_review(rows).withColumn(_N_CHARS, F.coalesce(F.length("text"), F.lit(-1)))
    if any("batch=" <= folder < f"batch={name}" for folder in files.names(spark, table_dir)):
        age = F.struct("loaded_at", _N_CHARS)
        schema = f"review_id long, loaded_at timestamp, {_N_CHARS} int, batch string"
        stored = spark.read.schema(schema).parquet(table_dir).where(F.col("batch") < name).select(
            F.col("review_id").alias("stored_id"), age.alias("stored_age")
        )
        known = (F.col("review_id") == F.col("stored_id")) & (F.col("stored_age") >= age)
        new = new.join(stored, known, "left_anti")
    new.write.mode("overwrite").partitionBy("split").parquet(os.path.join(table_dir, f"batch={name}"))


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged review table: one valid row per review_id.

    A review that arrived again with changes has a row for each version, of which the latest counts.
    """
    schema = StructType(REVIEWS.fields + [StructField("batch", StringType())])
    stored = spark.read.schema(schema).parquet(table_dir)
    return valid_reviews(stored.select(*REVIEW_COLUMNS))


def load_splits(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Labelled text tables loaded as named splits: (split, rows...).

    Each path holds Parquet rows of the review schema; the split name becomes
    a column, the key to partition on when the splits are written."""
    parts = [spark.read.schema(REVIEWS).parquet(p).withColumn("split", F.lit(name)) for name, p in paths.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
