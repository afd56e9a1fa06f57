"""Attention with heads and a mask, the error function, values bound once per row, tokenizer files and standing alerts."""

import math
import os
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from seqframe.functions import vectors as V
from seqframe.operators import tokens as T
from seqframe.operators.partitioning import BATCH_BYTES, spread
from seqframe.plans import tokens as jobs
from seqframe.sources.tables import load
from seqframe.streaming import sink, training
from tests.conftest import tables


def test_scaling_a_long_vector_takes_no_square_of_time(spark):
    df = spark.range(3).select(F.sequence(F.lit(1), F.lit(200_000)).cast("array<double>").alias("v"))
    start = time.monotonic()
    row = df.select(V.minmax_scale(F.col("v")).alias("s"), V.log_sum_exp(F.col("v")).alias("l")).first()
    assert row["s"][0] == 0 and row["s"][-1] == 1 and math.isclose(row["l"], 200_000 + math.log(1 / (1 - math.exp(-1))))
    assert time.monotonic() - start < 30


def test_a_vocabulary_saved_as_a_file_encodes_like_the_tokenizer(spark, tmp_path):
    d = tables("sf0.001")
    path = str(tmp_path / "own.json")
    T.wordpiece_file(T.vocab_dict(load(spark, d, "wordpieces")), path)
    texts = jobs._valid(spark, d).select("review_id", "text")
    ids = {r["review_id"]: r["input_ids"][1:-1] for r in jobs.tokenize_reviews(spark, d).collect()}
    assert {r["review_id"]: r["input_ids"] for r in T.tokenize_by_file(texts, path).collect()} == ids
    report = {(r["tokenizer"], r["split"]): tuple(r)[2:] for r in jobs.tokenizer_report(spark, d, [path]).collect()}
    splits = {s for _, s in report}
    assert len(report) == 2 * len(splits) and all(report["own", s] == report["given", s] for s in splits)
    assert sum(v[1] for (t, _), v in report.items() if t == "given") == sum(map(len, ids.values()))


def test_any_tokenizer_file_gives_the_librarys_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["A film, well made.", "", None, "<|endoftext|> é🙂\n"]
    rows = T.tokenize_by_file(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string"), path).orderBy("i").collect()
    own = Tokenizer.from_file(path)
    own.encode_special_tokens = True
    assert [r["input_ids"] for r in rows] == [None if t is None else own.encode(t, add_special_tokens=False).ids for t in texts]


def test_an_alert_is_written_once(spark, tmp_path):
    # Made-up log of one run whose accuracy falls from its second epoch on, one file per epoch.
    schema = load(spark, tables("sf0.001"), "batch_log").schema
    runs = spark.createDataFrame([(1, 2)], "run_id long, patience int")
    for epoch in range(1, 6):
        rows = [(1, epoch, s, 0, 1.0, 10.0 - epoch, 10, 0) for s in ("train", "test")]
        columns = ["run_id", "epoch", "split", "batch_idx", "loss", "num_correct", "n_samples", "attempt"]
        df = spark.createDataFrame(rows, columns).withColumn("logged_at", F.timestamp_seconds(F.lit(epoch)))
        typed = df.select([F.col(f.name).cast(f.dataType) for f in schema])
        typed.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        training.start_epoch_metrics(stream, str(tmp_path / "m"), str(tmp_path / "c"), runs, str(tmp_path / "alerts")).awaitTermination()
    written = sink.read_batches(spark, str(tmp_path / "alerts"), training.ALERT_SCHEMA).collect()
    assert [(r["run_id"], r["stop_epoch"], r["deleted"]) for r in written] == [(1, 3, False)]


def test_batches_for_python_are_limited_by_bytes(spark):
    rows = spark.range(40).select("id", F.repeat(F.lit("x"), 500_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows], pa.int64())], ["id"])

    counted = spread(rows.coalesce(1), "id").mapInArrow(sizes, "id long").collect()
    assert sum(r["id"] for r in counted) == 40 and max(r["id"] for r in counted) <= BATCH_BYTES // 500_000 + 1
