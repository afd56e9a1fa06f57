"""The jobs themselves, column by column, against plain Python over a small table of each kind."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from seqframe.llm import jobs
from tests.llm.rows import odd_texts, prose
from tests.llm.test_minhash import families, plain_groups, plain_set
from tests.llm.test_simhash import plain_components, plain_fingerprint


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Texts, pages and vectors made up for this test, odd and repeated ones among them."""
    folder, rng = tmp_path_factory.mktemp("tables"), random.Random(21)
    line = prose(rng, 12)
    texts = odd_texts() + families(rng, 6, 5) + [
        f"{line}\n{line}\n{line} # <b>", "write to a.b+c@mail.example.org or 10.0.0.255, 300.1.1.1", "+1 (212) 555-0100 and 4111 1111 1111 1111",
    ] + [prose(rng, rng.randint(1, 300)) for _ in range(40)]
    docs = [(i, t, "en", f"s{i % 3}", None) for i, t in enumerate(texts)]
    urls = [None, "no scheme", "http://A.example.ORG/en/12?x", "https://example.org/es/", "ftp://notexample.org/es/1", "http://x.com/de/a#b",
            "http://com/fr/", "http://x.com?/de/", "http://net/1", "http://b.example.org/en/2"]
    pages = [(i, u, h) for i, (u, h) in enumerate(zip(urls, [None, "", "a", "a", "é" * 9, "b", "a", None, "c\r\n\r\n", "d"]))]
    vectors = [(i, None if i == 7 else [rng.uniform(-1, 1) if i != 9 else float("nan") for _ in range(4)]) for i in range(120)]
    for name, rows, schema in [
        ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(docs), 2)], "doc_id long, quality int, toxic int"),
        ("pages", pages, "page_id long, url string, html string"), ("embeddings", vectors, "vec_id long, embedding array<float>"),
    ]:
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder), {i: t or "" for i, t in enumerate(texts)}, pages, vectors


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_packed_sequences(spark, tables):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, places = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, tables[0]).collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(tables[1])
    for doc_id, own in pieces.items():
        ids, at = [*tokenizer.encode(tables[1][doc_id], add_special_tokens=False).ids, 2], 0
        for r in sorted(own, key=lambda r: r.start):
            part = b"".join(i.to_bytes(4, "little") for i in ids[at: at + r.length])
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += r.length
        assert at == len(ids)
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096


def test_repetition_rules(spark, tables):
    for r in jobs.repetition_rules(spark, tables[0]).collect():
        text = tables[1][r.doc_id]
        words, lines = words_of(text), [line for line in text.split("\n") if words_of(line)]
        windows = Counter(tuple(words[i: i + 3]) for i in range(len(words) - 2))
        repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i: i + 3])] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed
        )
        assert not (failed and r.kept)


def test_url_verdicts(spark, tables):
    want = {0: ("", "", None), 1: ("", "", None), 2: ("a.example.org", "/en/12", "example.org/en/1"), 3: ("example.org", "/es/", "example.org/es/"),
            4: ("notexample.org", "/es/1", "org/"), 5: ("x.com", "/de/a", "com/de/"), 6: ("com", "/fr/", "com/fr/"), 7: ("x.com", "", None),
            8: ("net", "/1", None), 9: ("b.example.org", "/en/2", "org/")}
    got = jobs.url_verdicts(spark, tables[0]).collect()
    assert {r.page_id: (r.host, r.path, r.rule) for r in got} == want
    assert all(r.verdict == jobs.STATED_RULES.get(r.rule, "allow") for r in got)


def test_toxicity_scores(spark, tables):
    for r in jobs.toxicity_scores(spark, tables[0]).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)


def luhn(digits):
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def test_personal_data_spans(spark, tables):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    total = Counter()
    for r in jobs.personal_data_spans(spark, tables[0]).collect():
        found = {k: [m for m in re.finditer(p, tables[1][r.doc_id]) if ok(m[0])] for k, (p, ok) in rules.items()}
        spans = [f"{k}:{m.start()}:{m.end()}" for k, ms in found.items() for m in ms]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(ms) for ms in found.values()]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest() and set(spans) <= set(r.spans.split(","))| {""}
        total.update({k: len(ms) for k, ms in found.items()})
    assert min(total[k] for k in rules) > 0


def test_nearest_vectors(spark, tables):
    whole = {i: [int(256 * x // 1) for x in v] for i, v in tables[3] if v and v[0] == v[0]}
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(f"{tables[0]}/embeddings.parquet").collect()}
    whole = {i: [int(256 * x // 1) for x in stored[i]] for i in whole}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(tuple(r)[:4] for r in jobs.nearest_vectors(spark, tables[0]).select("query_id", "rank", "vec_id", "score").collect()) == want


def test_archived_pages(spark, tables):
    last = {h or "": i for i, _, h in tables[2]}
    want = []
    for i, _, html in tables[2]:
        payload, newest = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((i, len(payload), digest, "response" if newest == i else "revisit", None if newest == i else newest))
    assert sorted(map(tuple, jobs.archived_pages(spark, tables[0]).collect())) == want


def test_groups_of_similar_documents(spark, tables):
    texts = list(tables[1].values())
    prints = [plain_fingerprint(t) for t in texts]
    want = {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, plain_components(prints)))}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicate_groups(spark, tables[0]).collect()} == want
    sets = [plain_set(t, 3) for t in texts]
    want = {i: (len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, plain_groups(sets, 85)))}
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in jobs.similar_documents(spark, tables[0]).collect()} == want


def test_infilled_documents(spark, tables):
    for r in jobs.infilled_documents(spark, tables[0]).collect():
        assert r.restored_sha256 == hashlib.sha256(tables[1][r.doc_id].encode()).hexdigest()
        assert r.n == len(re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", tables[1][r.doc_id]))
