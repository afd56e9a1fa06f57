"""The whole pipeline over documents with one known fault each."""

import random

from corpus_pipeline import STAGES, run
from tests.llm.rows import documents, odd_texts, prose


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(15)
    clean = [prose(rng, 120) for _ in range(60)]
    contact = prose(rng, 80) + " ann@post.example.org"  # invented
    texts = [*clean, clean[0], clean[1] + " more", "spam " * 100, contact, *odd_texts()]
    docs = documents(spark, texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in STAGES:
        before, docs = docs, stage(spark, docs, scratch)
        kept[name] = docs.collect()
        assert name == "packing" or docs.columns == before.columns
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    assert set(range(62)) | {63} <= ids["quality rules"] and not {62, 64, 65, 66, 67} & ids["quality rules"]
    assert set(range(60)) <= ids["near-duplicates"] and not {60, 61} & ids["near-duplicates"]
    assert next(r.text for r in kept["personal data"] if r.doc_id == 63).endswith(" [EMAIL]")
    assert ids["packing"] == ids["source mix"] <= ids["near-duplicates"]
    assert {r.doc_id for r in run(spark, scratch).collect()} == ids["packing"]
