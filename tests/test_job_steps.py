"""Writers, quarantines and reruns that the jobs provide besides their
result tables."""

import os

from pyspark.sql import functions as F
from seqframe.plans import tokens as T
from seqframe.sources import corpus as SC
from seqframe.sources import reviews as R
from seqframe.sources.tables import load
from tests.conftest import tables


def test_quarantines_and_clean_tables(spark, tmp_path):
    d = tables("odd")
    raw_docs = load(spark, d, "corpus_docs")
    bad = SC.quarantined_docs(raw_docs).collect()
    clean = SC.ingest_corpus(raw_docs)
    assert {r["reason"] for r in bad} <= {"null_text"}
    assert clean.count() + len(bad) == raw_docs.select("doc_id").distinct().count()
    SC.write_corpus(clean, str(tmp_path / "corpus"))
    SC.write_corpus(clean, str(tmp_path / "corpus"))
    assert spark.read.parquet(str(tmp_path / "corpus")).count() == clean.count()
    raw = load(spark, d, "reviews")
    q = R.quarantined_reviews(raw)
    assert {r["reason"] for r in q.collect()} <= {"no_text", "bad_label"}
    assert q.count() + R.valid_reviews(raw).count() == raw.select("review_id").distinct().count()


def test_shard_label_counts(spark):
    d = tables("sf0.001")
    shards = T.review_token_shards(spark, d)
    counts = {r["split"]: r for r in T.shard_label_counts(shards).collect()}
    for split, r in counts.items():
        assert r["positives"] + r["negatives"] == r["n_rows"]
    assert set(counts) == {r["split"] for r in shards.select("split").distinct().collect()}
    assert shards.where(F.col("label").isNull()).count() == 0


def test_review_batches_merge_by_id(spark, tmp_path):
    """Reviews made up for this test."""
    def batch(*rows):
        return spark.createDataFrame(
            [(i, 7, "train", text, label, None, hour, hour) for i, text, label, hour in rows],
            "review_id long, film_id long, split string, text string, label int, rating int, submitted_at long, loaded_at long",
        ).withColumns({c: F.timestamp_seconds(F.col(c) * 3600) for c in ("submitted_at", "loaded_at")})

    out = str(tmp_path / "reviews")
    batches = [
        batch((1, "good", 1, 1), (2, "bad", 0, 1), (1, "good", 1, 1), (5, "soon gone", 1, 1)),
        batch((1, "good", 1, 1), (2, "bad, edited", 0, 2), (3, None, 1, 2), (5, " ", 1, 2)),
        batch((2, "bad", 0, 1), (3, "now there", 1, 3), (4, "late", 0, 0), (1, "good!", 1, 1)),
    ]
    stored = []
    for i, rows in enumerate(batches):
        for _ in range(2):  # a batch that is run again changes nothing
            R.write_batch(rows, out, i)
        stored.append(spark.read.parquet(out).count())
    assert stored == [3, 6, 9]
    merged = {r["review_id"]: r["text"] for r in R.read_table(spark, out).collect()}
    assert merged == {1: "good!", 2: "bad, edited", 3: "now there", 4: "late"}
    assert R.read_table(spark, out).count() == len(merged)
