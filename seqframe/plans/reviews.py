"""Review jobs: ingest, profile, split, sample and shuffle labelled reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqframe.functions.text import collapse_whitespace
from seqframe.functions.unicode import nfc
from seqframe.operators.batches import assign_batches, seeded_hash
from seqframe.operators.order import with_ordinal
from seqframe.operators.partitioning import spread
from seqframe.sources import reviews as R
from seqframe.sources.tables import load

SEED = 42
SAMPLE_SIZE = 100
SHUFFLE_EPOCHS = (1, 2)
BATCH_SIZE = 12
TOY_SIZE = 40

# Unicode White_Space plus U+001C..U+001F, as an RE2 class for the oracles.
WS_CLASS = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}]"
)
_NON_WS_CLASS = "[^" + WS_CLASS[1:]

VALID_REVIEWS_SQL = f"""
latest AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC, length(text) DESC NULLS LAST) = 1),
valid AS (
  SELECT * FROM latest
  WHERE text IS NOT NULL AND regexp_matches(text, '{_NON_WS_CLASS}')
    AND ((split IN ('train', 'test') AND label IN (0, 1)) OR (split = 'unsup' AND label = -1)))"""


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "reviews")


def valid(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return R.valid_reviews(_raw(spark, tables_dir), columns)


def ingest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per valid review_id, all columns as stored."""
    return valid(spark, tables_dir)


INGEST_REVIEWS_SQL = f"""
WITH {VALID_REVIEWS_SQL}
SELECT review_id, film_id, split, text, label, rating, submitted_at, loaded_at FROM valid
"""


def review_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label balance per split, one row per review_id, no other filtering."""
    once = _raw(spark, tables_dir).dropDuplicates(["review_id"])
    label = F.col("label")
    return once.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(label == 1, 1)).alias("positives"),
        F.count(F.when(label == 0, 1)).alias("negatives"),
        F.count(F.when((label == -1) | label.isNull(), 1)).alias("unlabelled"),
    )


REVIEW_LABEL_COUNTS_SQL = """
SELECT split, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE label = 1)::BIGINT AS positives,
       count(*) FILTER (WHERE label = 0)::BIGINT AS negatives,
       count(*) FILTER (WHERE label = -1 OR label IS NULL)::BIGINT AS unlabelled
FROM (SELECT DISTINCT ON (review_id) * FROM reviews) r GROUP BY split
"""


def normalize_review_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each whitespace run collapsed to one space, ends trimmed."""
    once = _raw(spark, tables_dir).dropDuplicates(["review_id"])
    return once.select("review_id", collapse_whitespace(F.col("text")).alias("text"))


NORMALIZE_REVIEW_WHITESPACE_SQL = f"""
SELECT review_id, trim(regexp_replace(text, '{WS_CLASS}+', ' ', 'g'), ' ') AS text
FROM (SELECT DISTINCT ON (review_id) * FROM reviews) r
"""


def film_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film: labelled reviews by split and how positive they are."""
    rows = valid(spark, tables_dir, ["film_id"]).where(F.col("split").isin(*R.LABELLED_SPLITS))
    per_film = rows.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"),
        F.count(F.when(F.col("label") == 1, 1)).alias("positives"),
    )
    # The grand total is one number; it reaches the driver, not the rows.
    total = rows.count()
    return per_film.select(
        "film_id", "n_reviews", "n_train", "n_test", "positives",
        (F.col("positives") / F.col("n_reviews")).alias("share_positive"),
        (F.col("n_reviews") / F.lit(float(total) if total else None)).alias("share_of_all"),
    )


FILM_LABEL_BALANCE_SQL = f"""
WITH {VALID_REVIEWS_SQL},
lab AS (SELECT * FROM valid WHERE split IN ('train', 'test')),
f AS (SELECT film_id, count(*) AS n_reviews,
             count(*) FILTER (WHERE split = 'train') AS n_train,
             count(*) FILTER (WHERE split = 'test') AS n_test,
             count(*) FILTER (WHERE label = 1) AS positives
      FROM lab GROUP BY film_id)
SELECT film_id, n_reviews::BIGINT AS n_reviews, n_train::BIGINT AS n_train, n_test::BIGINT AS n_test,
       positives::BIGINT AS positives, positives / n_reviews AS share_positive,
       n_reviews / (SELECT count(*) FROM lab) AS share_of_all
FROM f
"""


def overlap_key(text) -> "F.Column":
    """NFC, lower-cased, whitespace-collapsed text: the duplicate-text key."""
    return collapse_whitespace(F.lower(nfc(text)))


def split_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a train and a test review with equal normalised text.

    Reviews join on a SHA-256 digest of the normalised text, so the shuffle
    carries 64-digit keys instead of whole texts; adaptive execution splits a
    key that many reviews share.
    """
    rows = spread(valid(spark, tables_dir, ["text"]).where(F.col("split").isin(*R.LABELLED_SPLITS)), "review_id")
    keyed = rows.select(
        "review_id", "split", "label", F.sha2(overlap_key(F.col("text")), 256).alias("k"),
    ).where(F.col("k") != F.sha2(F.lit(""), 256))
    train = keyed.where(F.col("split") == "train").select(
        F.col("review_id").alias("train_review_id"), F.col("label").alias("train_label"), "k"
    )
    test = keyed.where(F.col("split") == "test").select(
        F.col("review_id").alias("test_review_id"), F.col("label").alias("test_label"), "k"
    )
    return train.join(test, "k").select(
        "train_review_id", "test_review_id",
        (F.col("train_label") == F.col("test_label")).alias("same_label"),
    )


SPLIT_OVERLAP_SQL = f"""
WITH {VALID_REVIEWS_SQL},
n AS (SELECT review_id, split, label,
             trim(regexp_replace(lower(nfc_normalize(text)), '{WS_CLASS}+', ' ', 'g'), ' ') AS k
      FROM valid WHERE split IN ('train', 'test'))
SELECT a.review_id AS train_review_id, b.review_id AS test_review_id, a.label = b.label AS same_label
FROM n a JOIN n b ON a.k = b.k
WHERE a.split = 'train' AND b.split = 'test' AND a.k <> ''
"""


def review_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named splits: train, val (the test split) and a 40-review toy slice
    from the middle of train in review_id order (toy rows are also train)."""
    rows = valid(spark, tables_dir, ["text"]).select("review_id", "split", "text", "label")
    train = rows.where(F.col("split") == "train")
    n = train.count()
    start = n // 2 - TOY_SIZE // 2
    ranked = with_ordinal(train, ["review_id"], out="pos")
    toy = ranked if n <= TOY_SIZE else ranked.where((F.col("pos") >= start) & (F.col("pos") < start + TOY_SIZE))
    cols = ["review_id", "text", "label"]
    return (
        train.select(F.lit("train").alias("split_name"), *cols)
        .unionByName(rows.where(F.col("split") == "test").select(F.lit("val").alias("split_name"), *cols))
        .unionByName(toy.select(F.lit("toy").alias("split_name"), *cols))
    )


REVIEW_SPLITS_SQL = f"""
WITH {VALID_REVIEWS_SQL},
tr AS (SELECT review_id, text, label, row_number() OVER (ORDER BY review_id) - 1 AS pos,
              count(*) OVER () AS n FROM valid WHERE split = 'train')
SELECT 'train' AS split_name, review_id, text, label FROM tr
UNION ALL SELECT 'val', review_id, text, label FROM valid WHERE split = 'test'
UNION ALL SELECT 'toy', review_id, text, label FROM tr
WHERE n <= {TOY_SIZE} OR (pos >= n // 2 - {TOY_SIZE // 2} AND pos < n // 2 - {TOY_SIZE // 2} + {TOY_SIZE})
"""


def sample_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 reviews of each split in seeded-hash order.

    The limit is the feature: a ranked window with a row limit, which Spark
    turns into a per-partition top-k before the shuffle.
    """
    rows = valid(spark, tables_dir, ["text"]).withColumn("_h", seeded_hash(SEED, F.col("review_id")))
    w = Window.partitionBy("split").orderBy("_h", "review_id")
    # Filtering on the row number itself lets Spark insert a partial top-k
    # (WindowGroupLimit) before the shuffle, so a split never lands whole in
    # one task.
    ranked = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= SAMPLE_SIZE)
    return ranked.select("split", "review_id", (F.col("_rn") - 1).cast("int").alias("rank"), "text")


SAMPLE_REVIEWS_SQL = f"""
WITH {VALID_REVIEWS_SQL},
h AS (SELECT *, ('0x' || substr(md5('{SEED}:' || review_id), 1, 13))::UBIGINT AS h FROM valid),
r AS (SELECT split, review_id, text, row_number() OVER (PARTITION BY split ORDER BY h, review_id) - 1 AS rank FROM h)
SELECT split, review_id, rank::INTEGER AS rank, text FROM r WHERE rank < {SAMPLE_SIZE}
"""


def shuffled_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train reviews in seeded batches of 12 for epochs 1 and 2."""
    train = valid(spark, tables_dir, []).where(F.col("split") == "train").select("review_id")
    # Every review appears once per epoch.
    per_epoch = train.select(
        "review_id", F.explode(F.array(*[F.lit(e) for e in SHUFFLE_EPOCHS])).alias("epoch")
    )
    batches = assign_batches(per_epoch, "review_id", SEED, BATCH_SIZE, F.col("epoch"), ["epoch"])
    return batches.select("epoch", "review_id", "batch_id", "position")


SHUFFLED_BATCHES_SQL = f"""
WITH {VALID_REVIEWS_SQL},
e AS (SELECT * FROM (VALUES (1), (2)) t(epoch)),
h AS (SELECT epoch, review_id, ('0x' || substr(md5('{SEED}:' || epoch || ':' || review_id), 1, 13))::UBIGINT AS h
      FROM valid, e WHERE split = 'train'),
r AS (SELECT epoch, review_id, row_number() OVER (PARTITION BY epoch ORDER BY h, review_id) - 1 AS rank FROM h)
SELECT epoch::INTEGER AS epoch, review_id, (rank // {BATCH_SIZE})::BIGINT AS batch_id,
       (rank % {BATCH_SIZE})::INTEGER AS position
FROM r
"""
