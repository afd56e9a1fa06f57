"""Review jobs against their SQL statements."""

import pytest

from seqframe.plans import reviews as P
from tests.conftest import tables
from tests.oracle import assert_same, duck

JOBS = [
    (P.ingest_reviews, P.INGEST_REVIEWS_SQL),
    (P.review_label_counts, P.REVIEW_LABEL_COUNTS_SQL),
    (P.normalize_review_whitespace, P.NORMALIZE_REVIEW_WHITESPACE_SQL),
    (P.film_label_balance, P.FILM_LABEL_BALANCE_SQL),
    (P.split_overlap, P.SPLIT_OVERLAP_SQL),
    (P.review_splits, P.REVIEW_SPLITS_SQL),
    (P.sample_reviews, P.SAMPLE_REVIEWS_SQL),
    (P.shuffled_batches, P.SHUFFLED_BATCHES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, scale, job, sql):
    d = tables(scale)
    assert_same(job(spark, d), duck(d), sql)
