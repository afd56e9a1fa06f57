"""Readers and small operators: whole-text files, archive files, splits,
row ranges, decoding and labels."""

import io
import os
import zipfile

from pyspark.sql import functions as F

from seqframe.operators import corpus as C
from seqframe.operators.order import slice_rows
from seqframe.sources import corpus as S
from seqframe.sources import reviews as R


def test_whole_text_files_keep_bom_and_line_ends(spark, tmp_path):
    # Made-up corpus files for the test.
    (tmp_path / "a.txt").write_bytes("﻿a\r\nb\rc\n".encode("utf-8"))
    (tmp_path / "b.txt").write_bytes(b"second")
    docs = S.read_corpus_files(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [d["doc_id"] for d in docs] == [0, 1]
    assert docs[0]["text"] == "﻿a\r\nb\rc\n"
    raw = spark.createDataFrame([(d["doc_id"], d["path"], d["text"], None) for d in docs],
                                "doc_id long, path string, text string, fetched_at timestamp")
    clean = {r["doc_id"]: r["text"] for r in S.ingest_corpus(raw).collect()}
    assert clean[0] == "﻿a\nb\nc\n"


def test_splits_slices_decoding_and_labels(spark, tmp_path):
    rows = [(i, 1, "train", f"t{i}", i % 2, None, None, None) for i in range(10)]
    df = spark.createDataFrame(rows, "review_id long, film_id long, split string, text string, label int, "
                                     "rating int, submitted_at timestamp, loaded_at timestamp")
    df.write.parquet(os.path.join(tmp_path, "a"))
    df.limit(3).write.parquet(os.path.join(tmp_path, "b"))
    splits = R.load_splits(spark, {"train": str(tmp_path / "a"), "toy": str(tmp_path / "b")})
    assert {r["split"]: r["count"] for r in splits.groupBy("split").count().collect()} == {"train": 10, "toy": 3}
    assert [r["review_id"] for r in slice_rows(df, ["review_id"], 3, 6).orderBy("review_id").collect()] == [3, 4, 5]
    t = spark.createDataFrame([([3, 2, 4, 4, 5], [[0.1, 0.9], [2.0, 2.0]])], "ids array<int>, s array<array<double>>")
    got = t.select(C.decode_ids(F.col("ids"), " dehlorw").alias("a"), C.decode_scores(F.col("s"), "xy").alias("b")).first()
    assert got["a"] == "hello" and got["b"] == "yx"
    labels = spark.createDataFrame([(3, 1)], "review_id long, y int")
    assert C.attach_labels(df, labels, "review_id").count() == 1


def test_encode_chars_dense_and_unknown(spark):
    import pytest

    vocab = [{"idx": i, "ch": c} for i, c in enumerate(" dehlorwé😀")]
    df = spark.createDataFrame([("hello é😀",)], "t string")
    dense = C.char_lookup(vocab[:-1])
    wide = C.char_lookup(vocab)
    assert df.select(C.encode_chars(F.col("t"), dense, unknown_id=-1)).first()[0] == [3, 2, 4, 4, 5, 0, 8, -1]
    assert df.select(C.encode_chars(F.col("t"), wide)).first()[0] == [3, 2, 4, 4, 5, 0, 8, 9]
    with pytest.raises(Exception):
        df.select(C.encode_chars(F.col("t"), dense)).collect()
