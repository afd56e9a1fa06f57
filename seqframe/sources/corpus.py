"""Corpus sources: whole-text files and the raw corpus table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.functions.text import normalize_newlines
from seqframe.operators.order import with_ordinal


def read_corpus_files(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as one row per file: (doc_id, path, text).

    Files are read whole, so a byte order mark and line ends survive; doc_id
    numbers the files in path order, which is the corpus order.
    """
    raw = (
        spark.read.text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))
    )
    return with_ordinal(raw, ["path"], out="doc_id").select("doc_id", "path", "text")


def distinct_docs(raw: DataFrame) -> DataFrame:
    """One row per doc_id; repeated rows of a document are copies."""
    return raw.dropDuplicates(["doc_id"])


def ingest_corpus(raw: DataFrame) -> DataFrame:
    """Clean table of documents: one row per doc_id with non-null text.

    Newlines are normalised (CRLF, then lone CR, become LF); nothing else
    changes.  n_chars counts code points.
    """
    docs = distinct_docs(raw).where(F.col("text").isNotNull())
    text = normalize_newlines(F.col("text"))
    return docs.select(
        "doc_id", "path", text.alias("text"),
        F.length(text).cast("long").alias("n_chars"), "fetched_at",
    )


def quarantined_docs(raw: DataFrame) -> DataFrame:
    """Documents that cannot be used, with the reason."""
    return (
        distinct_docs(raw).where(F.col("text").isNull())
        .select("doc_id", F.lit("null_text").alias("reason"))
    )


def write_corpus(clean: DataFrame, path: str) -> None:
    """Write the clean corpus keyed by doc_id, replacing an earlier run."""
    clean.repartition("doc_id").sortWithinPartitions("doc_id").write.mode("overwrite").parquet(path)
