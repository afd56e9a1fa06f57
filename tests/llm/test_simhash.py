"""Near-duplicates against hand-written fingerprints and all pairs."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from seqframe.llm import simhash
from tests.llm.rows import documents, odd_texts, prose


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits=3):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_documents_match_all_pairs(spark):
    rng = random.Random(1)
    texts = odd_texts()
    for _ in range(12):
        words = prose(rng, 400).split(" ")
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    texts += [texts[-1].upper(), texts[-1]]
    prints = [plain_fingerprint(t) for t in texts]
    want = {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, plain_components(prints)))}
    docs = documents(spark, texts).withColumn("component_id", F.lit("own column")).withColumn("bits", F.lit(1))
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == want and len(got) == len(want)
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in want.values()})


def test_links_lose_no_pair_and_grow_with_members_only(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for p in list(prints)[:60]:  # up to three bits away, anywhere, and chains of such steps
        for _ in range(5):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                p ^= 1 << bit
            prints.add(p)
    centre = rng.getrandbits(64)
    prints |= {centre ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(a)}
    prints = sorted(prints)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = simhash.linked(spark.createDataFrame(rows, "node long, bits long"))
    assert links.count() < 14 * len(prints)
    groups = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert [groups.get(i, i) for i in range(len(prints))] == plain_components(prints)


def test_long_lists_lose_no_pair(spark):
    """More fingerprints share four bytes than a list compares at once; half of them lie near each other."""
    rng = random.Random(3)
    prints = {0xA1B2C3D4 << 32 | rng.getrandbits(32) for _ in range(simhash.LONG_LIST)}
    for p in sorted(prints)[:500]:
        for bit in rng.sample(range(64), rng.randint(1, 3)):
            p ^= 1 << bit
        prints.add(p)
    prints = sorted(prints)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = simhash.linked(spark.createDataFrame(rows, "node long, bits long"))
    groups = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert [groups.get(i, i) for i in range(len(prints))] == plain_components(prints)


def test_no_documents(spark):
    assert simhash.near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0


def test_any_three_places_leave_a_set_untouched():
    masks = [[p for p in range(8) if m >> (8 * p) & 0xFF] for m in simhash.place_sets()]
    for a in range(8):
        for b in range(8):
            for c in range(8):
                assert any(not {a, b, c} & set(m) for m in masks)
