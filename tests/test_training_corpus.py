"""The joined corpus, the order of strings that it needs, and archives checked piece by piece."""

import gzip
import hashlib
import io
import random
import tarfile
import tracemalloc
import zipfile

from pyspark.sql import functions as F

from seqframe.operators import order
from seqframe.plans import training_corpus


def test_one_odd_path_does_not_gather_all_others(spark):
    paths = spark.range(100_000).select(F.format_string("/data/corpus/plays/part-%06d/text.txt", F.col("id") * 7).alias("path"))
    rows = paths.unionByName(spark.createDataFrame([("C:\\odd",), (None,), ("Ω",)], "path string"))
    sizes = order.quantile_buckets(rows, "path", 50).groupBy("_order_bucket").count()
    assert sizes.count() > 40 and sizes.agg(F.max("count")).first()[0] < 10_000


def test_strings_are_numbered_in_code_point_order(spark):
    rng = random.Random(1)
    words = ["".join(rng.choice("aB~é漢🙂\ue000") for _ in range(rng.randint(0, 4))) for _ in range(3000)]
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "w string, i long").repartition(7)
    got = order.with_ordinal(rows, ["w", "i"], out="n", n_buckets=40).orderBy("n").collect()
    assert [(r.w, r.i) for r in got] == sorted((w, i) for i, w in enumerate(words))
    assert [r.n for r in got] == list(range(len(words)))


def zipped(files):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, content in files:
            z.writestr(name, content)
    return out.getvalue()


def tarred(files):
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w:gz") as t:
        for name, content in files:
            info = tarfile.TarInfo(name)
            info.size = len(content)
            t.addfile(info, io.BytesIO(content))
    return out.getvalue()


def test_corpus_joins_plays_and_archives_without_copies(spark, tmp_path):
    plays = [(1, "b/Play", "To be$\r\nor not"), (2, "a", "same_"), (3, "z", "\ufeff}$"), (4, "n", None), (1, "b/Play", "To be$\r\nor not")]
    spark.createDataFrame(plays, "doc_id long, path string, text string").withColumn(
        "fetched_at", F.timestamp_seconds(F.lit(0))
    ).write.parquet(str(tmp_path / "corpus_docs.parquet"))
    bundles = [(7, "X.zip", zipped([("one.txt", b"same"), ("two.txt", b"other \xc3\xa9"), ("bad.txt", b"\xff"), ("c.py", b"no")])),
               (8, "cut.zip", b"PK broken")]
    spark.createDataFrame(bundles, "archive_id long, name string, payload binary").withColumn(
        "uploaded_at", F.timestamp_seconds(F.lit(0))
    ).write.parquet(str(tmp_path / "archives.parquet"))
    got = training_corpus.build_training_corpus(spark, str(tmp_path), str(tmp_path / "out")).orderBy("start").collect()
    assert [tuple(r) for r in got] == [
        (0, "X.zip/one.txt", "same", 4, 2), (4, "X.zip/two.txt", "other é", 7, 1), (11, "b/Play", "To be\nor not", 12, 1)
    ]
    problems = spark.read.parquet(str(tmp_path / "out" / "problems")).orderBy("archive_id").collect()
    assert [(p.archive_id, p.member) for p in problems] == [(7, "bad.txt"), (8, None)]
