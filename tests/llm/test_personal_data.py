"""Personal data: rules against the plain expressions, trees on invented sentences."""

import random
import re

from seqframe.llm import personal_data as pd
from tests.llm.rows import documents, odd_texts

EXPRESSIONS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def right(kind, part):
    digits = re.sub("[^0-9]", "", part)
    if kind == pd.IP:
        return all(int(p) <= 255 for p in part.split("."))
    if kind == pd.CARD:
        return 13 <= len(digits) <= 19 and pd.luhn(digits)
    return kind == pd.EMAIL or 9 <= len(digits) <= 15


def test_rules_match_the_plain_expressions():
    rng = random.Random(12)
    pieces = ["a", "Z", "@", ".", "-", " ", "+", "1", "22", "255", "256", "(", ")", "4111111111111111", "é", "_", "%", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 25)))
        want = [(k, m.start(), m.end()) for k, e in enumerate(EXPRESSIONS) for m in re.finditer(e, text) if right(k, m[0])]
        assert pd.plain_spans(text) == want, text


def test_luhn():
    assert pd.luhn("4111111111111111") and not pd.luhn("4111111111111112") and pd.luhn("79927398713")


def test_other_forms_are_found_and_look_alikes_left():
    """Addresses and numbers are invented."""
    spans = pd.default_finder().spans
    found = {
        "write to ann (at) post dot org today": ["ann (at) post dot org"],
        f"write to {'ann.b' * 40} (at) post.org today": [f"{'ann.b' * 40} (at) post.org"],
        "call (206) 555-0133 or 206-555-0199 now": ["(206) 555-0133", "206-555-0199"],
        "reach +1 (269) 555-3296 4111111111111111 there": ["4111111111111111", "+1 (269) 555-3296"],
        "On 2024-05-12 at 10:30, version 3.11.4 and pages 120-134": [],
        "we met at noon. then we left": [],
        "isbn 978-3-16-148410-0": [],
    }
    for text, want in found.items():
        assert [text[a:b] for _, a, b, _ in spans(text)] == want


#: Invented phone numbers, written as in English, German, French and Spanish text.
PHONES = """
020 7946 0958, 07700 900123, 0044 20 7946 0958, 001 206 555 0133, 1-206-555-0133
030 2312501, 0171 3920055, 030/2312501, (030) 231 25 01, 0049 30 2312501, 0049 171 392 00 55, +49 (0)30/2312501
06 12 34 56 78, 06-12-34-56-78, 0612345678, 0033 6 12 34 56 78, 0033 (0)6 12 34 56 78, 0033612345678
612 34 56 78, 91 234 56 78, 0034 612 345 678, 0034 91 234 56 78
"""


def test_phone_numbers_of_four_languages():
    spans = pd.default_finder().spans
    for number in re.split(", |\n", PHONES.strip()):
        for before, after in [("tel: ", " ou plus tard"), ("on me joint au ", ", merci"), ("", ""), ("voir (", ") ici")]:
            text = before + number + after
            assert [(pd.KINDS[k], text[a:b]) for k, a, b, _ in spans(text)] == [("phone", number)], text
        spaced = number.replace(" ", "\u00a0")
        assert [spaced[a:b] for _, a, b, _ in spans(spaced)] == [spaced]
    # Three groups of three are also how amounts are written: the words before decide.
    assert [s[:3] for s in spans("llama al 612 345 678")] == [(pd.PHONE, 9, 20)]


def test_every_stretch_of_groups_is_proposed():
    text = "0 6 1 2 3 4 5 6 7 8 and 4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1"  # made up for the test
    assert {(pd.PHONE, 0, 19), (pd.CARD, 24, len(text))} <= set(pd.proposals(text))


def test_rows_of_numbers_are_left():
    for text in [
        "la ville compte 1 234 567 habitants", "tirage 05 12 23 34 41 49 hier", "von 1 2 3 4 5 6 7 8 9 10 11 12",
        "07/05/2024 08:15", "Nr. 00012345 im Lager", "1 000 000 000 000", "0.05 0.10 0.25 0.333", "1990-1995 2001-2005",
    ]:
        assert pd.default_finder().spans(text) == [], text


def test_odd_rows_and_redaction(spark):
    texts = odd_texts() + ["ann@post.example.org, 10.0.0.1", "1" * 50_000, "+" + "1 " * 20_000, "a@" * 20_000, "." * 50_000 + "@b.c"]
    docs = documents(spark, texts).withColumnRenamed("lang", "spans")
    found = {r.doc_id: r.spans for r in pd.find(docs).collect()}
    assert set(found) == set(range(len(texts)))
    assert [(s.kind, s.start, s.end, s.by_rule) for s in found[9]] == [("email", 0, 20, True), ("ip", 22, 30, True)]
    clean = pd.redact(docs)
    assert clean.columns == docs.columns
    rows = {r.doc_id: r for r in clean.collect()}
    assert rows[9].text == "[EMAIL], [IP]" and rows[9].n_chars == 13
    assert all(rows[i].text == texts[i] for i in range(9)) and rows[0].n_chars is None
    assert pd.find(docs.limit(0)).count() == 0
    dotted = documents(spark, ["au 06.12.34.56.78, merci"])  # an invented phone number that starts like an IP address
    assert [r.text for r in pd.redact(dotted).collect()] == ["au [PHONE], merci"]
