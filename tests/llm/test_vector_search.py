"""Vector search against all products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqframe.llm import vector_search


def plain(vectors, queries, k=5):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    found = set()
    for q in queries:
        if q in whole:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("blocks", [(4096, 8192), (7, 50)])
def test_matches_all_products(spark, blocks):
    rng = np.random.default_rng(13)
    vectors = {i: (rng.normal(size=40) * (4 if i % 7 else 0.1)).astype(np.float32).tolist() for i in range(400)}
    vectors |= {400 + i: vectors[i] for i in range(30)}  # ties
    vectors[500] = [1e9] * 40  # too large for exact doubles
    odd = [(600, None), (610, [1.0, None]), (620, [float("nan")] * 40), (630, [float("inf")] * 40), (0, vectors[0])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").withColumn("score", F.lit("own"))
    got = vector_search.top_products(rows, F.col("vec_id") % 10 == 0, query_block=blocks[0], candidate_block=blocks[1]).collect()
    assert {tuple(r) for r in got} == plain(vectors, range(0, 501, 10)) and len(got) == 5 * 44


def test_few_and_no_candidates(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0, 1.0])], "vec_id long, embedding array<double>")
    found = vector_search.top_products(rows, F.lit(True))
    assert {tuple(r) for r in found.collect()} == {(0, 1, 1, 2 * 256 * 256), (1, 1, 0, 2 * 256 * 256)}
    assert vector_search.top_products(rows.limit(0), F.lit(True)).count() == 0


def test_candidates_are_dropped_early():
    rng = np.random.default_rng(14)
    columns = rng.integers(-50, 50, (64, 3000)).astype(float)
    columns[:, :5] = 400
    ids, score = vector_search.best_of_block(
        np.arange(3000), columns, vector_search.remainders(columns), 9999, np.full(64, 400.0), 5
    )
    assert ids.tolist() == [0, 1, 2, 3, 4] and set(score) == {64 * 400 * 400}
