"""Rearranged documents against the stated steps in plain Python, and back to the text."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from seqframe.llm import infilling
from tests.llm.rows import documents, odd_texts, prose


def plain(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i: i + 8], 16) for i in range(0, 32, 8)]
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < 80
    output = f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"
    return len(units), "spm" if spm else "psm", len(p), len(m), output


def test_every_document_matches_the_plain_steps_and_is_restored(spark):
    rng = random.Random(3)
    texts = odd_texts() * 3 + ["has <P> in it", "<S><M>", "<", "a <S a <M\n", " "] * 8
    texts += [prose(rng, rng.randint(1, 60)) + rng.choice(["", " ", "\n\n"]) for _ in range(150)]
    docs = documents(spark, texts).withColumn("output", F.lit("own column")).withColumn("form", F.lit(1))
    rows = infilling.rearrange(docs).withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    forms = set()
    for row in rows:
        assert tuple(row)[1:6] == plain(row.doc_id, texts[row.doc_id])
        assert row.back == (texts[row.doc_id] or "")
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}


def test_shares_repeated_rows_null_ids_and_no_rows(spark):
    docs = documents(spark, ["one two three"])
    twice = infilling.rearrange(docs.unionByName(docs), percent=100, suffix_first_percent=0).collect()
    assert twice[0] == twice[1] and twice[0].form == "psm"
    assert infilling.rearrange(docs.withColumn("doc_id", F.lit(None).cast("long"))).count() == 1
    assert infilling.rearrange(docs.limit(0)).count() == 0
