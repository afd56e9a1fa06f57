"""Packing: an exact round trip of every token."""

import random
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from seqframe.llm import packing
from seqframe.llm.tokenizing import WordEncoder, default_tokenizer, read_definition
from tests.llm.rows import documents, odd_texts, prose

CAPACITY = 256


@pytest.mark.parametrize("group_tokens", [1, 5_000, 1 << 20])
def test_every_token_comes_back(spark, group_tokens):
    rng = random.Random(7)
    texts = odd_texts() + [prose(rng, int(rng.paretovariate(0.9) * 8) % 3000) for _ in range(300)]
    texts += ["It's <|endoftext|> 'tis 1234 é Å ΑΣ don't", texts[-1]]
    docs = documents(spark, texts).withColumnRenamed("source", "ids").repartition(3)
    rows = packing.pack(docs, default_tokenizer(), 2, CAPACITY, group_tokens=group_tokens).collect()
    direct = Tokenizer.from_file(default_tokenizer())
    by_doc, by_sequence = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        by_doc.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(by_doc) == set(range(len(texts)))
    for doc, pieces in by_doc.items():
        joined = []
        for start, ids, total in sorted(pieces):
            assert start == len(joined)
            joined += ids
        assert joined == direct.encode(texts[doc] or "", add_special_tokens=False).ids + [2]
        assert {p[2] for p in pieces} == {len(joined)}
    padding = tokens = 0
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= CAPACITY
        tokens += end
        padding += 0 if end & (end - 1) == 0 else CAPACITY - end
    assert padding < (0.02 if group_tokens > 1 else 0.3) * tokens


def test_differencing_balances():
    rng = np.random.default_rng(8)
    lengths = rng.integers(1, 1000, 400)
    window, sums = packing.difference(lengths, 50)
    assert np.array_equal(np.sort(np.bincount(window, lengths, 50)), np.sort(sums))
    assert sums.max() - sums.min() < 0.02 * sums.mean()


def test_very_many_short_documents_take_little_memory():
    """A million one-token documents, as empty texts are."""
    tracemalloc.start()
    seen = padding = 0
    for sequence in packing.sequences(((i, b"\2\0\0\0") for i in range(1_000_000)), 4096, packing.GROUP_TOKENS):
        seen += len(sequence)
        padding += (4096 - len(sequence)) if len(sequence) & (len(sequence) - 1) else 0
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert seen == 1_000_000 and padding < 10_000 and peak < 500 << 20


def test_no_documents(spark):
    assert packing.pack(documents(spark, ["x"]).limit(0), default_tokenizer(), 2).count() == 0


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(read_definition(default_tokenizer("byte_bpe_50k.json")))
