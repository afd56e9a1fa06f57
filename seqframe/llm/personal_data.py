"""Personal data in free text: rules for the plain forms, boosted trees for the rest.

Four kinds are looked for: email and IP addresses, payment cards and phone
numbers.  Rules find the forms that can be recognised by themselves.  For others, such
as `ann (at) mail dot org`, a phone number without a country code or two numbers
in a row, generators propose every stretch that might be one, overlaps
included.  Boosted trees rate each proposal by its format and its surroundings, and
of those above their kind's threshold the best that don't overlap are kept.

No table marks personal data, so the trees learn from made-up sentences with
numbers and addresses of known kind, look-alikes among them.  Thresholds are set
on sentences that the trees haven't seen, at the precision asked for.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqframe.llm.batches import limit_text_batches
from seqframe.llm.boosting import Trees, boost

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

#: kind, start, end (exclusive), both in characters
Span = tuple[int, int, int]

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = re.compile(r"@|[\[({] ?(?:at|AT) ?[\])}] ?| (?:[\[({] ?)?(?:at|AT)(?: ?[\])}])? ")
_SITE = re.compile(r"[\w-]{1,63}(?:(?:\.| ?[\[({] ?(?:dot|DOT) ?[\])}] ?| (?:dot|DOT) )[\w-]{1,63})+")
_NUMBERS = re.compile(r"(?<![\w+(])[+(]{0,2}[0-9][0-9 ().+/-]{5,}+(?<=[0-9 ().+/-])")
_DIGITS = re.compile(r"[0-9]+")
_MORE = re.compile(r"\.[0-9]")
_CLOSED = re.compile(r"\([^()]*\)")
_DIGIT_BEFORE = re.compile(r"[0-9)][ -]?$")
_DIGIT_AFTER = re.compile(r"[ ./:-]?[(+]?[0-9]")
_LAST_WORD = re.compile(r"\w*$")
_SPELT = re.compile(r"[\[({]|dot")
_SHAPE = str.maketrans("123456789", "000000000")
#: Words that announce a kind, in English, German, French and Spanish.
_HINTS = {
    PHONE: re.compile(r"phone|tel|tél|call|fax|mobil|móvil|cell|handy|ruf|appel|llam|portable", re.I),
    CARD: re.compile(r"card|visa|master|amex|credit|karte|carte|tarjeta", re.I),
    EMAIL: re.compile(r"mail|contact|kontakt|correo|write|schreib", re.I),
}
_MOST_DIGITS = 19  # of a card; phone numbers have up to 15


def luhn(digits: str) -> bool:
    """Whether the digits end with the check digit that payment cards have."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """What the rules find: per kind from left to right, without overlaps."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        site = _DOMAIN.match(text, at) if start < at else None
        if site:
            end = site.end()
            found.append((EMAIL, start, end))
        at = text.find("@", max(at + 1, end))
    if _DIGITS.search(text):
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                found.append((IP, m.start(), m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append((CARD, m.start(), m.end()))
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15:
                found.append((PHONE, m.start(), m.end()))
    return found


def proposals(text: str) -> list[Span]:
    """Everything that might be an address, a card or a phone number."""
    found = set()
    for m in _AT.finditer(text):
        start = m.start()
        while start > 0 and (text[start - 1].isalnum() or text[start - 1] in _LOCAL):
            start -= 1
        if start < m.start() and (site := _SITE.match(text, m.end())):
            found.add((EMAIL, start, site.end()))
    for run in _NUMBERS.finditer(text):
        parts = []
        for p in re.finditer(r"[^ ]+", run[0]):
            if part := p[0].rstrip("().+/-"):
                start = run.start() + p.start()
                parts.append((start, start + len(part), sum(map(str.isdigit, part))))
        for i, (first, _, _) in enumerate(parts):
            digits = 0
            for _, end, more in parts[i: i + _MOST_DIGITS]:  # each has a digit
                digits += more
                if digits > _MOST_DIGITS:
                    break
                start = first
                while text[start] == "(" and not _CLOSED.match(text, start, end):
                    start += 1  # opened before the number, closed after it
                if 7 <= digits <= 15:
                    found.add((PHONE, start, end))
                if digits >= 13 and luhn("".join(_DIGITS.findall(text, start, end))):
                    found.add((CARD, start, end))
    return sorted(found)


def features(text: str, span: Span) -> list[int]:
    """Format and surroundings of a proposal, as small whole numbers."""
    kind, start, end = span
    part, before, after = text[start:end], text[max(0, start - 24): start], text[end: end + 12]
    found = _DIGITS.findall(part)
    groups, digits = [len(g) for g in found] or [0], "".join(found)
    size, shape = end - start + 1, part.translate(_SHAPE)
    beside = text[max(0, start - size): max(0, start - 1)], text[end + 1: end + size]
    last = _LAST_WORD.search(part, max(0, len(part) - 64))[0]
    return [
        kind, len(digits), len(groups), groups[0], groups[1] if groups[1:] else 0, groups[-1], max(groups), min(groups), len(set(groups)),
        *(part.count(c) for c in "+( .-/@"), bool(digits) and luhn(digits), int(digits[:1] or 0), int(digits[:2] or 0), len(part),
        *_lead(before), _kind_of(after[:1]), bool(_DIGIT_AFTER.match(after)),
        len(last), last.isalpha(), bool(_SPELT.search(part)), part.count(")") - part.count("("),
        *(shape == other.translate(_SHAPE) for other in beside),
    ]


@lru_cache(1024)
def _lead(before: str) -> list[int]:
    """What the text before a proposal tells; many proposals share it."""
    return [
        _kind_of(before[-1:]), *(bool(hint.search(before)) for hint in _HINTS.values()),
        bool(_DIGIT_BEFORE.search(before)), before.count("+"),
    ]


def _kind_of(char: str) -> int:
    return 0 if not char or char.isspace() else 1 if char.isalnum() else 2 if char in ".,;:!?" else 3


@dataclass(frozen=True)
class Finder:
    trees: Trees
    thresholds: tuple[float, ...]

    def spans(self, text: str | None) -> list[tuple[int, int, int, bool]]:
        """kind, start, end and whether a rule found it, by kind and start."""
        text = text or ""
        plain, added = plain_spans(text), []
        # Four groups of a longer dotted row, such as 06.12.34.56.78, may be part of a phone number.
        taken = {i for k, start, end in plain if k != IP or not _MORE.match(text, end) for i in range(start, end)}
        spaced = text.replace("\u00a0", " ").replace("\u202f", " ")
        if rest := [s for s in proposals(spaced) if taken.isdisjoint(range(s[1], s[2]))]:
            chance = self.trees.chance(np.array([features(spaced, s) for s in rest]))
            limit = np.array([self.thresholds[s[0]] for s in rest])
            good = [(-round(c, 6), s[1] - s[2], s) for c, t, s in zip(chance.tolist(), limit.tolist(), rest) if c >= t]
            for _, _, span in sorted(good):
                if taken.isdisjoint(range(span[1], span[2])):
                    taken.update(range(span[1], span[2]))
                    added.append(span)
        return sorted([(*s, True) for s in plain] + [(*s, False) for s in added])


def _digits(rng: random.Random, n: int) -> str:
    return str(rng.randint(1, 9)) + "".join(rng.choices(string.digits, k=n - 1))


def _card(rng: random.Random) -> str:
    digits = _digits(rng, 15)
    return digits + next(d for d in string.digits if luhn(digits + d))


def _word(rng: random.Random, least: int = 2) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(least, 9)))


#: National and international forms in English, German, French and Spanish text.
#: `#` stands for any digit, `N` for 1 to 9 and `M` for 6 to 9.
_PHONE_FORMS = {
    "en": ["1 N## ### ####", "001 N## ### ####", "0N# #### ####", "0N### ######", "0N### ### ###", "(0N#) #### ####",
           "0044 N# #### ####", "0044 N### ######", "0044 N### ### ###"],
    "de": ["0N# N######", "0N## N######", "0N## N### ###", "0N## N## ## ##", "0N# N## ## ##", "0N# N#### ###", "0N# ## ## ## ##",
           "0N#/N######", "0N###/N#####", "(0N#) N## ## ##", "(0N##) N#####", "0N#########", "0049 N# N######", "0049 N## N######",
           "0049 N## N## ## ##", "0049 (0)N# N######", "+49 (0)N#/N######"],
    "fr": ["0N ## ## ## ##", "0N ## ## ## ##", "0N ## ## ## ##", "0N########", "0033 N ## ## ## ##", "0033 N ## ## ## ##",
           "0033 (0)N ## ## ## ##", "0033N########"],
    "es": ["M## ### ###", "M## ## ## ##", "M# ### ## ##", "M########", "0034 M## ### ###", "0034 M## ## ## ##", "0034 M# ### ## ##",
           "0034M########"],
}
_DRAWN = {"#": (0, 9), "N": (1, 9), "M": (6, 9)}


def _phone(rng: random.Random) -> str:
    form = rng.choice(_PHONE_FORMS[rng.choice(list(_PHONE_FORMS))]).replace(" ", rng.choice("    .-"))
    return "".join(str(rng.randint(*_DRAWN[c])) if c in _DRAWN else c for c in form)


def _amount(rng: random.Random) -> str:
    thousands = [rng.choice(["000", f"{rng.randint(0, 999):03}"]) for _ in range(rng.randint(2, 4))]
    return rng.choice(" .").join([_digits(rng, rng.randint(1, 3)), *thousands])


def _made_up(rng: random.Random) -> tuple[int | None, str]:
    """An invented item for training and its kind; None for one that only looks like personal data."""

    def d(n: int) -> str:
        return _digits(rng, n)

    name, site, top = _word(rng), _word(rng), rng.choice(["com", "org", "net", "de", "fr", "es", "info"])
    card, sep = _card(rng), rng.choice("- ")
    return rng.choice([
        lambda: (EMAIL, f"{name}{rng.choice([' at ', ' (at) ', '(at)', '[at]', ' [at] ', ' AT '])}{site}"
                        f"{rng.choice([' dot ', ' (dot) ', '[dot]', '(dot)', '.', ' DOT '])}{top}"),
        lambda: (PHONE, f"+{rng.randint(1, 99)} ({d(3)}) {d(3)}-{d(4)}"),
        lambda: (PHONE, f"({d(3)}) {d(3)}-{d(4)}"),
        lambda: (PHONE, rng.choice("-. ").join([d(3), d(3), d(4)])),
        lambda: (PHONE, f"+{rng.randint(1, 99)} {d(3)} {d(rng.randint(5, 7))}"),
        *[lambda: (PHONE, _phone(rng))] * 8,
        lambda: (CARD, card),
        lambda: (CARD, sep.join(card[i: i + 4] for i in range(0, 16, 4))),
        lambda: (None, d(rng.randint(5, 18))),
        lambda: (None, f"{rng.randint(1900, 2100)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02} {rng.randint(10, 23)}"),
        lambda: (None, f"{rng.randint(1, 28):02}.{rng.randint(1, 12):02}.{rng.randint(1900, 2100)}"),
        lambda: (None, f"{rng.randint(1900, 2050)}-{rng.randint(1900, 2050)}"),
        lambda: (None, f"97{rng.randint(8, 9)}-{d(1)}-{d(3)}-{d(5)}-{d(1)}"),
        lambda: (None, ".".join(d(3) for _ in range(rng.randint(3, 5)))),
        lambda: (None, " ".join(d(rng.randint(1, 4)) for _ in range(rng.randint(3, 7)))),
        lambda: (None, " ".join(f"{rng.randint(0, 99):02}" for _ in range(rng.randint(3, 12)))),
        lambda: (None, _amount(rng)),
        lambda: (None, f"{_amount(rng)} - {_amount(rng)}"),
        lambda: (None, f"DE{d(2)} {' '.join(''.join(rng.choices(string.digits, k=4)) for _ in range(4))} {d(2)}"),
        lambda: (None, f"{rng.randint(0, 99999):0{rng.randint(7, 12)}}"),
        lambda: (None, " ".join("".join(rng.choices(string.digits, k=rng.randint(1, 4))) for _ in range(rng.randint(3, 12)))),
        lambda: (None, " ".join("".join(rng.choices(string.digits, k=size)) for size in [rng.randint(1, 4)] * rng.randint(3, 12))),
        lambda: (None, " ".join(f"{rng.random() * 10 ** rng.randint(0, 3):.{rng.randint(1, 3)}f}" for _ in range(rng.randint(2, 6)))),
        lambda: (None, rng.choice("/. -").join([f"{rng.randint(1, 28):02}", f"{rng.randint(1, 12):02}", str(rng.randint(1900, 2100))])
                       + rng.choice(["", f" {rng.randint(0, 23):02}:{rng.randint(0, 59):02}", f" {rng.randint(0, 23):02} {rng.randint(0, 59):02}"])),
        lambda: (None, f"{d(3)}/{d(4)}-{d(2)}"),
        lambda: (None, f"{name} at {site}.{_word(rng, 4)}"),
        lambda: (None, f"{name}@{site}"),
    ])()


def _examples(rng: random.Random, sentences: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of the proposals in made-up sentences, and whether each is right."""
    hints = {PHONE: ["phone", "tel:", "call", "fax"], CARD: ["card", "visa", "credit card:"], EMAIL: ["mail", "contact"]}
    rows, labels = [], []
    for _ in range(sentences):
        text, truth = " ".join(_word(rng) for _ in range(rng.randint(0, 5))), set()
        for _ in range(rng.randint(1, 3)):
            kind, item = _made_up(rng)
            if kind is not None and rng.random() < 0.3:
                text += " " + rng.choice(hints[kind])
            elif rng.random() < 0.7:
                text += " " + _word(rng)
            text += " " if text else ""
            opened, closed = rng.choice([("", "")] * 4 + [("", "."), ("", ","), ("(", ")")])
            text += opened
            truth.add((kind, len(text), len(text) + len(item)))
            text += item
            if kind == PHONE and rng.random() < 0.2:  # another of the same form beside it
                truth.add((kind, len(text) + 1, len(text) + 1 + len(item)))
                text += " " + item[:-6] + re.sub("[0-9]", lambda _: rng.choice(string.digits), item[-6:])
            text += closed
        text += " " + _word(rng)
        for span in proposals(text):
            rows.append(features(text, span))
            labels.append(span in truth)
    return np.array(rows, dtype=np.int64), np.array(labels, dtype=float)


@cache
def default_finder(precision: float = 0.98, seed: int = 3) -> Finder:
    """Trees and thresholds learnt from made-up sentences; some seconds."""
    rng = random.Random(seed)
    rows, labels = _examples(rng, 5000)
    trees = boost(rows, labels, depth=4)
    rows, labels = _examples(rng, 3000)
    chance = trees.chance(rows)
    thresholds = []
    for kind in range(len(KINDS)):
        own = np.argsort(-chance[rows[:, 0] == kind])
        right = np.cumsum(labels[rows[:, 0] == kind][own]) / np.arange(1, len(own) + 1)
        good = np.flatnonzero(right >= precision)
        thresholds.append(max(0.5, float(chance[rows[:, 0] == kind][own][good[-1]])) if len(good) else 2.0)
    return Finder(trees, tuple(thresholds))


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", finder: Finder | None = None) -> DataFrame:
    """id_col and `spans` for every document: an array of kind, start, end
    (exclusive, in characters) and by_rule, in the order of `KINDS`, then start.

    Spans of one kind don't overlap; rules for different kinds may find the same
    characters.  Null and empty texts have no spans.  Repeated rows give equal rows,
    and no other column is read.
    """
    spark = docs.sparkSession
    limit_text_batches(spark)
    shared = spark.sparkContext.broadcast(finder or default_finder())
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": KINDS[k], "start": a, "end": b, "by_rule": rule} for k, a, b, rule in shared.value.spans(t.as_py())]
                for t in batch.column(1)
            ]
            yield pa.record_batch([batch.column(0), pa.array(spans, kind)], [id_col, "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` long, spans array<struct<kind:string,start:long,end:long,by_rule:boolean>>")


def redacted(text: Column, finder: Finder | None = None) -> Column:
    """The text with each span replaced by its kind, such as `[EMAIL]`; null stays null.

    Overlapping spans are replaced together, by the kind of the first, or of the
    longest that starts there.
    """
    finder = finder or default_finder()

    def clear(value: str | None) -> str | None:
        pieces, end = [], 0
        for start, stop, kind in sorted(((a, b, k) for k, a, b, _ in finder.spans(value)), key=lambda s: (s[0], -s[1], s[2])):
            if start >= end:
                pieces += [value[end:start], f"[{KINDS[kind].upper()}]"]
            end = max(end, stop)
        return value if not end else "".join(pieces) + value[end:]

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(clear)

    return run(text)


def redact(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced in `text` and, where they have it,
    `n_chars` brought up to date.  Other columns stay as they are."""
    limit_text_batches(docs.sparkSession)
    cleared = docs.withColumn("text", redacted(F.col("text")))
    if "n_chars" in docs.columns:
        cleared = cleared.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))
    return cleared.select(docs.columns)
