"""Token jobs checked against a brute-force tokenizer and the stated rules."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from seqframe.functions import wordpiece as WP
from seqframe.operators import tokens as T
from seqframe.plans import tokens as P
from seqframe.sources import reviews as R
from seqframe.sources.tables import load
from tests.conftest import tables

SMALL_VOCAB = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "the", "film", "was", "un", "##believ", "##able", "!", "cafe"]


def independent_tokenizer(vocab):
    """Another implementation of the same scheme, to compare with."""
    tok = Tokenizer(models.WordPiece(vocab=vocab, unk_token="[UNK]", max_input_chars_per_word=100))
    tok.normalizer = normalizers.BertNormalizer(clean_text=True, handle_chinese_chars=False, strip_accents=True, lowercase=True)
    tok.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tok


def test_worked_example():
    vocab = {t: i for i, t in enumerate(SMALL_VOCAB)}
    texts = ["The film was unbelievable!", "Café unz", ""]
    want = [[4, 5, 6, 7, 8, 9, 10], [11, 1], []]
    assert [WP.WordPiece(vocab).encode(t) for t in texts] == want
    assert [independent_tokenizer(vocab).encode(t).ids for t in texts] == want


def test_words_split_at_every_white_space():
    assert WP.words_of("a\x0bb\x0cc\x85d\u00a0e\u2003f\x00g\u200bh\ufffd") == ["a", "b", "c", "d", "e", "fgh"]
    assert WP.words_of("E\u0301TE\u0301, (10/10)…") == ["ete", ",", "(", "10", "/", "10", ")", "…"]


def test_pad_truncate_worked_example(spark):
    df = spark.createDataFrame(
        [("s", [2, 4, 5, 6, 7, 8, 9, 10, 3]), ("s", [2, 11, 1, 3]), ("s", [2, 3])], "split string, input_ids array<int>"
    )
    got = sorted(T.pad_per_group(df, "split", max_length=6).collect(), key=lambda r: -sum(r["attention_mask"]))
    assert [r["input_ids"] for r in got] == [[2, 4, 5, 6, 7, 3], [2, 11, 1, 3, 0, 0], [2, 3, 0, 0, 0, 0]]
    assert [sum(r["attention_mask"]) for r in got] == [6, 4, 2]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tokenize_matches_brute_force(spark, scale):
    d = tables(scale)
    vocab = T.vocab_dict(load(spark, d, "wordpieces"))
    other = independent_tokenizer(vocab)
    texts = {r["review_id"]: r["text"] for r in R.valid_reviews(load(spark, d, "reviews")).collect()}
    got = {r["review_id"]: r["input_ids"] for r in P.tokenize_reviews(spark, d).collect()}
    assert set(got) == set(texts)
    for rid, text in texts.items():
        assert got[rid] == [2] + other.encode(text).ids + [3], rid


@pytest.mark.parametrize("scale", ["odd"])
def test_pad_ids_and_profile_laws(spark, scale):
    d = tables(scale)
    pad = P.pad_reviews(spark, d).toPandas()
    tok = P.tokenize_reviews(spark, d).toPandas().set_index("review_id")
    for split, g in pad.groupby("split"):
        widths = g["input_ids"].map(len)
        assert widths.nunique() == 1 and widths.iloc[0] <= 512
    for _, r in pad.iterrows():
        ids = list(r["input_ids"])[: int(sum(r["attention_mask"]))]
        full = list(tok.loc[r["review_id"], "input_ids"])
        want = full if len(full) <= 512 else full[:511] + [3]
        assert ids == want
    toks = P.ids_to_tokens(spark, d).toPandas()
    assert all(t[0] == "[CLS]" and t[-1] == "[SEP]" for t in toks["tokens"])
    prof = P.token_length_profile(spark, d).toPandas().set_index("split")
    q = P.review_length_quantiles(spark, d).toPandas().set_index("split")
    for split, g in tok.groupby("split"):
        n = sorted(g["n_tokens"])
        assert prof.loc[split, "n_reviews"] == len(n) and prof.loc[split, "max_tokens"] == n[-1]
        for col, frac in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q.loc[split, col]
            ranks = [i + 1 for i, x in enumerate(n) if x == v]
            target = -(-frac * len(n) // 1)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(n) + 1e-9


def test_word_statistics(spark):
    d = tables("sf0.001")
    texts = [r["text"] for r in R.valid_reviews(load(spark, d, "reviews")).where("split = 'train'").collect()]
    words = [w for t in texts for w in WP.words_of(t)]
    got = P.approx_distinct_words(spark, d).where("split = 'train'").first()
    assert got["n_words"] == len(words)
    assert abs(got["distinct_words"] - len(set(words))) <= 0.05 * len(set(words))


def test_top_words_exact_counts(spark):
    d = tables("sf0.001")
    texts = [r["text"] for r in R.valid_reviews(load(spark, d, "reviews")).collect()]
    counts = pd.Series([w for t in texts for w in WP.words_of(t) if not (len(w) == 1 and WP.is_punctuation(w))]).value_counts()
    got = P.top_words_approx(spark, d).toPandas()
    assert len(got) == 100
    for _, r in got.iterrows():
        assert counts[r["word"]] == r["est_count"]
    assert got["est_count"].min() >= counts.iloc[99] - 0


def test_wordpiece_vocab_layout(spark):
    d = tables("sf0.001")
    vocab = P.build_wordpiece_vocab(spark, d).orderBy("token_id").toPandas()
    assert list(vocab["token"][:4]) == ["[PAD]", "[UNK]", "[CLS]", "[SEP]"]
    assert list(vocab["token_id"]) == list(range(len(vocab)))
    assert vocab["token"].is_unique and len(vocab) <= 8000
    singles = [t for t in vocab["token"][4:] if len(t) == 1]
    assert singles == sorted(singles)
    assert vocab["token"][4 + len(singles)] == "##" + singles[0]


def test_token_shards_order_and_round_trip(spark, scratch):
    import hashlib

    d = tables("sf0.001")
    shards = P.review_token_shards(spark, d)
    rows = shards.toPandas()
    for split, g in rows.groupby("split"):
        g = g.sort_values(["batch_id", "position"])
        if split == "test":
            assert list(g["review_id"]) == sorted(g["review_id"])
        else:
            h = g["review_id"].map(lambda r: int(hashlib.md5(f"42:1:{r}".encode()).hexdigest()[:13], 16))
            assert list(h) == sorted(h)
        sizes = g.groupby("batch_id").size().tolist()
        assert all(s == 12 for s in sizes[:-1]) and 0 < sizes[-1] <= 12
        assert g["input_ids"].map(len).nunique() == 1
    out = f"{scratch}/shards"
    P.write_token_shards(shards, out)
    assert P.shards_read_back_equal(shards, out)


def test_texts_are_encoded_a_few_at_a_time():
    made = Tokenizer(models.WordLevel({"a": 0, "b": 1, "?": 2}, unk_token="?"))
    made.pre_tokenizer = pre_tokenizers.Whitespace()
    sizes = []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return made.encode_batch_fast(texts, **options)

    texts = ["a b"[: i % 4] for i in range(2 * T.ENCODED_TEXTS + 5)]
    assert list(T._encoded(Counted(), texts)) == [[[], [0], [0], [0, 1]][i % 4] for i in range(len(texts))]
    assert sizes == [T.ENCODED_TEXTS, T.ENCODED_TEXTS, 5]
