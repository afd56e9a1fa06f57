"""From raw documents to packed training sequences.

Low-quality documents go, one document of each group of near-duplicates stays,
personal data is replaced, sources are mixed to their target weights, and the
result is packed.  Each stage is written before the next one reads it, so a
stage that fails is run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqframe.llm import mixing, packing, personal_data, repetition, simhash
from seqframe.llm.jobs import END_ID
from seqframe.llm.tokenizing import default_tokenizer
from seqframe.session import cut_lineage, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return repetition.accepted(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group."""
    return simhash.one_per_group(docs, shingle_words=3, max_bits=3)


def personal_data_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers by their kind."""
    return personal_data.redact(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources gain weight, and shuffle them."""
    return mixing.mix(docs)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, placed in sequences of 4096."""
    return packing.pack(docs, default_tokenizer(), END_ID)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("personal data", personal_data_removal),
    ("source mix", source_mix),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return docs
