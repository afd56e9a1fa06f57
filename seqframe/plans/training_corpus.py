"""One training corpus out of the plays and the text files of downloaded archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.functions.text import CORPUS_REMOVED_CHARS
from seqframe.operators.order import with_ordinal
from seqframe.session import cut_lineage, scratch_dir
from seqframe.sources import archives as A
from seqframe.sources import corpus as C
from seqframe.sources.tables import load


def joined_corpus(texts: DataFrame) -> DataFrame:
    """start, name, text, n_chars and n_copies of each text that isn't empty once it is cleaned.

    texts: name and text.  Equal texts are kept once, under the smallest name.  They
    are compared by digest, so copies meet as 32 bytes each, and counted before they
    move.  start adds up the characters of all texts before, by name, then text.
    """
    clean = texts.select("name", F.translate("text", CORPUS_REMOVED_CHARS, "").alias("text")).where(F.length("text") > 0)
    clean = cut_lineage(clean.withColumn("digest", F.sha2("text", 256)))
    kept = clean.groupBy("digest").agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("n_copies"))
    one_each = clean.join(kept, ["digest", "name"]).dropDuplicates(["digest"])
    placed = with_ordinal(one_each.withColumn("n_chars", F.length("text").cast("long")), ["name", "text"], weight="n_chars", out="start")
    return placed.select("start", "name", "text", "n_chars", "n_copies")


def build_training_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The joined corpus of all plays and archived text files.

    `out_dir` gets `corpus`, which holds it in order of `start`, and `problems`: archives
    that couldn't be read and text files that aren't UTF-8, with the reason.
    """
    out_dir = out_dir or scratch_dir(spark, "training-corpus")
    archives = load(spark, tables_dir, "archives")
    unpacked = cut_lineage(A.unpack(archives))
    files = A.text_members(A.members(unpacked))
    named = A.as_documents(files).join(archives.select("archive_id", F.col("name").alias("archive")), "archive_id").select(
        F.concat_ws("/", "archive", "member").alias("name"), "text"
    )
    plays = C.ingest_corpus(load(spark, tables_dir, "corpus_docs")).select(F.col("path").alias("name"), "text")
    problems = A.unreadable(unpacked).withColumn("member", F.lit(None).cast("string")).unionByName(A.undecodable(files))
    problems.select("archive_id", "member", "reason").write.mode("overwrite").parquet(f"{out_dir}/problems")
    corpus = joined_corpus(plays.unionByName(named))
    corpus.repartitionByRange("start").sortWithinPartitions("start").write.mode("overwrite").parquet(f"{out_dir}/corpus")
    return spark.read.schema(corpus.schema).parquet(f"{out_dir}/corpus")
