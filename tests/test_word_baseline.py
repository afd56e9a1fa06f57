"""The word baseline against a direct minimisation of the same loss."""

import numpy as np

from seqframe.plans import word_baseline as W


def minimum(x, y, penalty):
    """Coefficients and start by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.diag([2 * penalty] * (x.shape[1] - 1) + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + ridge, x.T @ (p - y) / len(x) + ridge @ w)
    return w


def test_probabilities_at_the_minimum(spark, tmp_path):
    rng = np.random.default_rng(3)
    ids = [sorted(set(rng.integers(0, 12, rng.integers(1, 9)).tolist())) for _ in range(160)]
    rows = [(i, int(sum(t) % 3 == 0) if i != 159 else None, t + t[:1]) for i, t in enumerate(ids)]
    known = [9, *range(1, 9)]  # 0, 10 and 11 aren't among the tokens to look for
    df = W.occurring(spark.createDataFrame(rows, "review_id long, label int, input_ids array<int>"), known)
    dense = np.array([[float(k in t) for k in known] for t in ids])
    assert np.array_equal([r.features.toArray() for r in df.orderBy("review_id").collect()], dense)
    got = W.fit_and_predict(df.where("review_id < 120"), df.where("review_id >= 120"), str(tmp_path)).orderBy("review_id").collect()
    y = np.array([r[1] or 0 for r in rows])
    w = minimum(dense[:120], y[:120], W.PENALTY)
    want = 1 / (1 + np.exp(-(dense[120:] @ w[:-1] + w[-1])))
    assert np.allclose([r.prob for r in got], want, rtol=1e-4) and [r.label for r in got] == [r[1] for r in rows[120:]]
    report = spark.read.parquet(f"{tmp_path}/test_report").first()
    chance = np.where(y[120:159] == 1, want[:39], 1 - want[:39])
    assert report.n_rows == 39 and np.isclose(report.accuracy, 100 * (chance > 0.5).mean())
    assert np.isclose(report.loss, -np.log(chance).mean(), rtol=1e-4)


def test_one_label_alone_gives_no_rows(spark, tmp_path):
    df = W.occurring(spark.createDataFrame([(1, 1, [1]), (2, 1, [2])], "review_id long, label int, input_ids array<int>"), [1, 2])
    assert W.fit_and_predict(df, df, str(tmp_path)).count() == 0
