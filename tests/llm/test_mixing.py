"""Source mixing: shares, repeatability and odd rows."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from seqframe.llm import mixing
from tests.llm.rows import documents


def corpus(spark):
    sizes = {"web": 6000, "books": 1500, None: 900}
    parts = [documents(spark, ["ten chars."] * n, s).withColumn("doc_id", F.col("doc_id") + 10_000 * i)
             for i, (s, n) in enumerate(sizes.items())]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("rate", F.lit("own column"))


def test_shares_reach_the_targets(spark):
    docs = corpus(spark)
    weights = spark.createDataFrame([("web", 1.0), ("books", 2.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.mix(docs, weights, growth=1.5)
    assert mixed.columns == docs.columns
    got = Counter(r.source for r in mixed.collect())
    for source, share in (("web", 0.25), ("books", 0.5), (None, 0.25)):
        want = 1.5 * 8400 * share
        assert abs(got[source] - want) < 5 * math.sqrt(want)
    again = mixing.mix(docs.repartition(7), weights, growth=1.5)
    assert sorted(r.doc_id for r in again.collect()) == sorted(r.doc_id for r in mixed.collect())


def test_steps_are_the_poisson_distribution(spark):
    rates = spark.createDataFrame([("a", 0.0), ("b", 0.4), ("c", 900.0)], "source string, rate double")
    steps = {r.source: r.steps for r in mixing.poisson_steps(rates).collect()}
    assert steps["a"][0] == 1.0
    chance, total = math.exp(-0.4), 0.0
    for k, below in enumerate(steps["b"]):
        total += chance
        chance *= 0.4 / (k + 1)
        assert below == pytest.approx(total)
    assert steps["c"][900] == pytest.approx(0.5, abs=0.02) and steps["c"][-1] == pytest.approx(1.0)


def test_missing_weights_and_odd_rows(spark):
    docs = documents(spark, [None, "", "x" * 100_000, "x", "x"])
    assert mixing.mix(docs, spark.createDataFrame([("other", 1.0)], "source string, weight double")).count() == 0
    assert mixing.mix(docs.limit(0)).count() == 0
    assert {r.doc_id for r in mixing.mix(docs, growth=60.0).collect()} == set(range(5))
