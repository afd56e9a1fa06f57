"""Token totals that follow the corpus without being counted anew.

Every change of the corpus is a signed amount: a new document adds its tokens,
a deleted one takes them away, and a revised one adds the difference.  A batch of
changes is summed by source, language and tokenizer and put beside the earlier
batches; the totals are the sum of all.

A batch is published by renaming its finished folder to the batch's name.  A
batch that was published already is left alone, so a job that is run again after a
failure counts nothing twice, and readers never see half a batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe import files
from seqframe.llm.batches import limit_text_batches
from seqframe.llm.tokenizing import encoder, read_definition

KEYS = ("source", "lang", "tokenizer")
_DELTAS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col and n_tokens of every document; null and empty texts have none."""
    spark = docs.sparkSession
    limit_text_batches(spark)
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        for batch in batches:
            counts = [len(encode(t.as_py())) // 4 for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64())], [id_col, "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("binary").alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` long, n_tokens long")


def deltas(changes: DataFrame) -> DataFrame:
    """Sums of changes by source, lang and tokenizer.

    changes: those three, `change` (insert, delete or revise), n_tokens, and for revisions
    old_tokens.  Missing counts are zero; null keys are keys like any other.  An unknown
    kind of change is an error.
    """
    now, old = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    kind = F.col("change")
    unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(kind, F.lit("null")))).cast("long")
    documents = F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0).otherwise(unknown)
    tokens = F.when(kind == "insert", now).when(kind == "delete", -now).when(kind == "revise", now - old).otherwise(unknown)
    return changes.groupBy(*KEYS).agg(
        F.sum(documents).cast("long").alias("documents"), F.sum(tokens).cast("long").alias("tokens")
    )


def commit(changes: DataFrame, store: str, batch: str) -> bool:
    """Add a batch of changes to the totals in the folder `store`; False if it was added before.

    batch: a name of letters, digits, dots and dashes.
    """
    spark, target = changes.sparkSession, f"{store}/batch={batch}"
    if files.exists(spark, target):
        return False
    pending = f"{store}/_pending/{uuid.uuid4().hex}"
    deltas(changes).write.parquet(pending)
    return files.move(spark, pending, target)


def totals(spark: SparkSession, store: str) -> DataFrame:
    """documents and tokens by source, lang and tokenizer over all committed batches.

    Keys whose documents are all gone are left out.
    """
    batches = [f"{store}/{name}" for name in files.names(spark, store) if name.startswith("batch=")]
    added = spark.read.schema(_DELTAS).parquet(*batches) if batches else spark.createDataFrame([], _DELTAS)
    sums = added.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents <> 0 or tokens <> 0")
