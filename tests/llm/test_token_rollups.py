"""Token totals: changes add up, and a repeated batch counts once."""

import pytest

from seqframe.llm import token_rollups as rollups
from seqframe.llm.tokenizing import default_tokenizer
from tests.llm.rows import documents

COLUMNS = "source string, lang string, tokenizer string, change string, n_tokens long, old_tokens long"


def totals(spark, store):
    return {tuple(r) for r in rollups.totals(spark, store).collect()}


def test_batches_add_up_once(spark, scratch):
    store = f"file://{scratch}/totals"
    assert totals(spark, store) == set()
    first = spark.createDataFrame(
        [("web", "en", "v1", "insert", 10, None), ("web", "en", "v1", "insert", 5, None), (None, None, "v1", "insert", None, None),
         ("web", "en", "v2", "insert", 7, None), ("old", "en", "v1", "insert", 3, None)], COLUMNS)
    second = spark.createDataFrame(
        [("web", "en", "v1", "delete", 5, None), ("web", "en", "v1", "revise", 12, 10), ("old", "en", "v1", "delete", 3, None)], COLUMNS)
    assert rollups.commit(first, store, "1") and rollups.commit(second, store, "2")
    want = {("web", "en", "v1", 1, 12), ("web", "en", "v2", 1, 7), (None, None, "v1", 1, 0)}
    assert totals(spark, store) == want
    assert not rollups.commit(second, store, "2") and totals(spark, store) == want
    with pytest.raises(Exception, match="unknown change"):
        rollups.commit(spark.createDataFrame([("web", "en", "v1", "moved", 1, 1)], COLUMNS), store, "3")
    assert rollups.commit(first.limit(0), store, "3") and totals(spark, store) == want


def test_counts(spark):
    docs = documents(spark, [None, "", "It's  fine,\nreally", "fine " * 50_000]).withColumnRenamed("lang", "n_tokens")
    assert [r.n_tokens for r in rollups.count_tokens(docs, default_tokenizer()).orderBy("doc_id").collect()] == [0, 0, 5, 50_000]
