"""The operators applied to a folder of tables, each to its whole table.

A job takes (spark, tables_dir) and returns one row per document, page, vector
or piece, with digests in place of long payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.llm import (
    infilling, minhash, mixing, packing, periodic_runs, personal_data, repetition, simhash, toxicity, url_rules,
    vector_search, warc,
)
from seqframe.llm.tokenizing import default_tokenizer
from seqframe.session import read_table, scratch_dir

#: The token that ends each document in `word_bpe_49k`'s training sequences.
END_ID = 2

#: Hosts and paths that are decided by hand.
STATED_RULES = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block",
}


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with small sources raised, its documents repeated and shuffled."""
    return mixing.mix(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), default_tokenizer(), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's repetition figures and whether the quality rules keep it."""
    found = repetition.judge(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "ngram_load", "line_share",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by the stated rules and those mined from labels.

    The number in a page's path is the id of the document made from it, whose label
    tells whether the page was wanted: of good quality and not toxic.
    """
    pages = read_table(spark, tables_dir, "pages")
    labels = read_table(spark, tables_dir, "labels").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted")
    )
    number = F.regexp_extract(url_rules.path_of(F.col("url")), "/([0-9]{1,18})(?:[/.]|$)", 1)
    labelled = pages.select("url", F.try_to_number(number, F.lit("9" * 18)).cast("long").alias("doc_id")).join(labels, "doc_id")
    return url_rules.judge(pages, url_rules.mine_rules(labelled), STATED_RULES).drop("url")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score; a third of the labels is held out from training."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.fit(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data: counts and a digest of what the rules found, and all spans."""
    found = personal_data.find(read_table(spark, tables_dir, "documents"))
    by_rule = F.filter("spans", lambda s: s["by_rule"])

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("spans", _found_by_rule(k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(written(by_rule), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def _found_by_rule(kind: str):
    return lambda span: span["by_rule"] & (span["kind"] == kind)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.top_products(vectors, F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's size, digest and kind of record."""
    index = warc.write(read_table(spark, tables_dir, "pages"), scratch_dir(spark, "web-archives"))
    return warc.read(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's runs of repeated words: their number, the longest one, and digests of all
    runs and of the text without repeats."""
    def written(run):
        return F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))

    found = periodic_runs.collapse(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter")
    )))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", written), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged to learn filling in its middle, and the digest of the text rebuilt from it."""
    found = infilling.rearrange(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of those that share 85 % of their three-word shingles, and whether it is the one to keep."""
    found = minhash.near_duplicates(read_table(spark, tables_dir, "documents"), percent=85, shingle_words=3)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
