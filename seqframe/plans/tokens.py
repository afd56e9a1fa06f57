"""Token jobs over labelled reviews and the wordpiece vocabulary."""

from __future__ import annotations

import glob
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.operators import tokens as T
from seqframe.operators.batches import batch_of, seeded_hash
from seqframe.operators.order import with_ordinal
from seqframe.operators.partitioning import spread
from seqframe.plans.reviews import BATCH_SIZE, shuffled_batches
from seqframe.session import cut_lineage
from seqframe.sources import reviews as R
from seqframe.sources.tables import load

SHARD_BATCH = 12
SHARD_SEED = 42
SHARD_EPOCH = 1
BATCHES_PER_SHARD = 100
VOCAB_SIZE = 8000
TOP_WORDS = 100
QUANTILES = (0.5, 0.9, 0.99)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.valid_reviews(load(spark, tables_dir, "reviews"), columns=["split", "text", "label"])


def _vocab(spark: SparkSession, tables_dir: str) -> dict[str, int]:
    return T.vocab_dict(load(spark, tables_dir, "wordpieces"))


def tokenized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews with input_ids and n_tokens (before truncation)."""
    rows = spread(_valid(spark, tables_dir).select("review_id", "split", "text", "label"), "review_id")
    return T.tokenize(rows, _vocab(spark, tables_dir)).drop("text")


def tokenize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid review as uncased subword ids wrapped in [CLS] ... [SEP]."""
    return tokenized(spark, tables_dir).select("review_id", "split", "input_ids", "n_tokens")


def padded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated, per-split padded ids with masks.

    Padding needs each split's longest row before it can pad any row, so the
    tokenized rows are used twice; they are cut from their lineage first so
    the tokenizer runs once.
    """
    return T.pad_per_group(cut_lineage(tokenized(spark, tables_dir)), "split")


def tokenizer_report(spark: SparkSession, tables_dir: str, paths: list[str] | None = None) -> DataFrame:
    """How tokenizer files encode the reviews of each split, to choose one: tokens, unknown ones, and reviews that
    are too long for the model with their two markers.

    paths: tokenizer files, by default those in the folder named by TOKENIZER_DIR.  The given vocabulary comes first.
    """
    if paths is None:
        paths = sorted(glob.glob(os.path.join(os.environ["TOKENIZER_DIR"], "*.json")))
    reviews = spread(_valid(spark, tables_dir).select("review_id", "split", "text"), "review_id")

    def named(rows: DataFrame, name: str, unknown: int | None) -> DataFrame:
        return rows.select(F.lit(name).alias("tokenizer"), "split", "ids", F.lit(unknown).cast("int").alias("unknown"))

    without_markers = F.slice("input_ids", 2, F.size("input_ids") - 2)
    encoded = named(tokenized(spark, tables_dir).withColumn("ids", without_markers), "given", _vocab(spark, tables_dir).get("[UNK]"))
    for path in paths:
        rows = T.tokenize_by_file(reviews, path).withColumnRenamed("input_ids", "ids")
        encoded = encoded.unionByName(named(rows, os.path.splitext(os.path.basename(path))[0], T.unknown_id(path)))
    n = F.size("ids")
    return encoded.groupBy("tokenizer", "split").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum(n).alias("n_tokens"),
        F.sum(n - F.size(F.array_remove("ids", F.coalesce("unknown", F.lit(-1))))).alias("n_unknown"),
        F.count_if(n > T.MAX_LENGTH - 2).alias("over_limit"),
    )


def pad_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids truncated to 512 and padded to each split's longest row, with mask."""
    return padded(spark, tables_dir).select("review_id", "split", "input_ids", "attention_mask", "label")


def ids_to_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token string of every id of every review."""
    lookup = T.id_lookup(load(spark, tables_dir, "wordpieces"))
    return tokenized(spark, tables_dir).select("review_id", T.ids_to_tokens(F.col("input_ids"), lookup).alias("tokens"))


def token_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token lengths per split and what truncation at 512 would cut."""
    n = F.col("n_tokens")
    return tokenized(spark, tables_dir).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(n).alias("mean_tokens"),
        F.max(n).cast("int").alias("max_tokens"),
        F.count(F.when(n > T.MAX_LENGTH, 1)).alias("over_limit"),
        F.sum(F.greatest(n - T.MAX_LENGTH, F.lit(0))).cast("long").alias("cut_tokens"),
    )


def review_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile token length per split.

    percentile_approx keeps a mergeable sketch per partition; its rank error
    is at most n / accuracy, far inside the 1% the report needs.
    """
    q = F.percentile_approx("n_tokens", list(QUANTILES), 10_000)
    agg = tokenized(spark, tables_dir).groupBy("split").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "split", "n",
        *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def review_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(split, word): one row per normalised word occurrence of valid reviews."""
    rows = spread(_valid(spark, tables_dir).select("review_id", "split", "text"), "review_id")
    return rows.select("split", F.explode(T.words(F.col("text"))).alias("word"))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences (exact) and distinct words (HyperLogLog) per split."""
    return review_words(spark, tables_dir).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.approx_count_distinct("word", 0.01).cast("double").alias("distinct_words"),
    )


def top_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent words (punctuation left out) with their counts.

    Counting combines map-side, so a very common word never gathers its
    occurrences in one task; the top-k is taken per partition, then merged.
    """
    w = review_words(spark, tables_dir).where(~T.is_punct_word(F.col("word")))
    counts = w.groupBy("word").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.desc("est_count"), F.asc("word")).limit(TOP_WORDS)


def build_wordpiece_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A subword vocabulary of 8,000 tokens built from the review corpus."""
    return T.wordpiece_vocab(review_words(spark, tables_dir).select("word"), VOCAB_SIZE)


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padded train and test rows placed in batches of 12: test in review_id
    order, train in the seeded epoch-1 shuffle order.

    Only ids are ranked; their tokens join them afterwards and are padded last.
    """
    rows = cut_lineage(tokenized(spark, tables_dir).where(F.col("split").isin(*R.LABELLED_SPLITS)))
    h = seeded_hash(SHARD_SEED, SHARD_EPOCH, F.col("review_id"))
    key = F.when(F.col("split") == "train", h).otherwise(F.col("review_id"))
    staged = rows.select("split", "review_id", key.alias("_k"))
    # Train keys are uniform hashes; test keys are ids.  Quantile buckets over
    # the mixed key keep both sides balanced.
    ranked = with_ordinal(staged, ["_k", "review_id"], partition_by=["split"], out="rank")
    batch_id, position = batch_of(F.col("rank"), SHARD_BATCH)
    placed = T.pad_per_group(rows.join(ranked.select("review_id", "rank"), "review_id"), "split")
    return placed.select(
        "split", batch_id.alias("batch_id"), position.alias("position"), "review_id",
        "input_ids", "attention_mask", "label",
    )


def review_token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled reviews as padded, batched token shards for a trainer."""
    return token_shards(spark, tables_dir)


def write_token_shards(shards: DataFrame, out_dir: str) -> None:
    """Write shards partitioned by split and shard (100 batches each),
    sorted by batch and position inside every file."""
    staged = shards.withColumn("shard", (F.col("batch_id") / BATCHES_PER_SHARD).cast("long"))
    (
        staged.repartition("split", "shard").sortWithinPartitions("batch_id", "position")
        .write.mode("overwrite").partitionBy("split", "shard").parquet(out_dir)
    )


def read_token_shards(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).drop("shard")


def shards_read_back_equal(shards: DataFrame, out_dir: str) -> bool:
    """True when the written shards hold exactly the rows of `shards`."""
    back = read_token_shards(shards.sparkSession, out_dir).select(*shards.columns)
    return back.exceptAll(shards).limit(1).count() == 0 and shards.exceptAll(back).limit(1).count() == 0


def shard_label_counts(shards: DataFrame) -> DataFrame:
    """Label counts per split of prepared shards."""
    return shards.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("label") == 1, 1)).alias("positives"),
        F.count(F.when(F.col("label") == 0, 1)).alias("negatives"),
    )


WORKERS = 4


def worker_epoch_batches(spark: SparkSession, tables_dir: str, workers: int = WORKERS) -> DataFrame:
    """Each epoch's full batches of padded train reviews, dealt to parallel trainer workers.

    Every worker gets equally many, so that none waits for the others at an
    epoch's end; what doesn't divide is left out.
    """
    places = shuffled_batches(spark, tables_dir)
    kept = places.groupBy("epoch").agg(
        (F.floor(F.floor(F.count("*") / BATCH_SIZE) / workers) * workers).alias("kept")
    )
    rows = padded(spark, tables_dir).where(F.col("split") == "train")
    dealt = places.join(kept, "epoch").where(F.col("batch_id") < F.col("kept")).join(rows, "review_id")
    fields = {"review_ids": "review_id", "labels": "label", "input_ids": "input_ids", "attention_mask": "attention_mask"}
    batches = dealt.groupBy("epoch", "batch_id").agg(F.array_sort(F.collect_list(F.struct("position", *fields.values()))).alias("b"))
    return batches.select(
        "epoch", (F.col("batch_id") % workers).cast("int").alias("worker"), F.floor(F.col("batch_id") / workers).alias("step"),
        *[F.col(f"b.{column}").alias(name) for name, column in fields.items()],
    )
