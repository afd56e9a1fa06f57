"""The longest passage that each of many texts shares with a corpus.

Every place of a text or document is described by the characters that follow it, packed
into numbers.  Places that begin alike are shuffled to one group and sorted there: a text's longest
passage at a place then ends where it differs from one of its neighbours among the
documents.  Texts whose passages are longer than these characters are searched again behind
them.  So each character is shuffled a few times, however many texts and documents there are.

`shared_passages` searches texts and documents that fit into memory by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.operators.partitioning import spread
from seqframe.session import cut_lineage

#: Places of texts and documents that are compared in one group, about, and characters in a part of a document.
TEXT_BLOCK = 1 << 20
DOC_BLOCK = 1 << 18
#: (characters that places of a group share, characters compared) for the searches by which texts are found first.
#: Texts without a passage of the first length go on to the next.
SHORT = ((4, 9), (2, 3), (1, 1))
#: Characters compared at a time behind a passage that is known to be shared.
FURTHER = 64
#: Bits that tell which passages of documents may stand in a text at all.
FILTER_BITS = 1 << 26


def shared_passages(texts: list[str], docs: list[str]) -> np.ndarray:
    """For each text a row of three numbers: length of the longest passage that also stands in one
    of the documents, its first place in the text, and the first document that holds it."""
    sizes = [len(t) for t in texts + docs]
    chars = np.frombuffer("".join(texts + docs).encode("utf-32-le"), dtype=np.uint32)
    owner, split = np.repeat(np.arange(len(sizes)), sizes), sum(sizes[: len(texts)])
    ends = np.cumsum(sizes)
    begins, room = ends - sizes, ends[owner] - np.arange(len(chars))
    best = np.zeros((len(texts), 3), dtype=np.int64)

    def search(length: int, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look for passages of one length, at most twice `part`; note the texts that have one.

        Returns the places, in both texts and documents, of all shared passages and their numbers.
        """
        at = alive[room[alive] >= length]
        at = at[number[at + length - part] >= 0]
        key = number[at] * len(chars) + number[at + length - part]
        cut = np.searchsorted(at, split)
        known, first = np.unique(key[cut:], return_index=True)
        if not len(known):
            return at[:0], key[:0]
        mine = np.flatnonzero(asking[owner[at[:cut]]])
        place = np.minimum(np.searchsorted(known, key[mine]), len(known) - 1)
        hit = known[place] == key[mine]
        mine, place = mine[hit], place[hit]
        found, earliest = np.unique(owner[at[mine]], return_index=True)
        start = at[mine[earliest]] - begins[found]
        document = owner[at[cut + first[place[earliest]]]] - len(texts)
        best[found] = np.stack([np.full(len(found), length), start, document], 1)
        wanted = np.unique(key[mine])
        slot = np.minimum(np.searchsorted(wanted, key), max(len(wanted) - 1, 0))
        both = wanted[slot] == key if len(wanted) else np.zeros(len(key), dtype=bool)
        return at[both], slot[both]

    alive, part = np.arange(len(chars)), 1
    number = np.unique(chars, return_inverse=True)[1].astype(np.int64)
    asking = np.ones(len(texts), dtype=bool)
    search(1, asking)
    asking = best[:, 0] == 1
    while asking.any():
        places, numbers = search(2 * part, asking)
        longer = asking & (best[:, 0] == 2 * part)
        ended, step = asking & ~longer, part // 2
        while step:
            for length in np.unique(best[ended, 0]):
                search(int(length) + step, ended & (best[:, 0] == length))
            step //= 2
        number = np.full(len(chars), -1, dtype=np.int64)
        number[places] = numbers
        alive, part, asking = places, 2 * part, longer
    return best


@dataclass(frozen=True)
class _Places:
    """How places are described: by a digest of the first `known` characters and by the next `compared` ones."""

    alphabet: np.ndarray
    known: int
    compared: int
    least: int
    groups: int

    @property
    def bits(self) -> int:
        return int(len(self.alphabet) + 1).bit_length()

    @property
    def per_word(self) -> int:
        return min(self.compared, 64 // self.bits)

    def numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each character's number, 0 if no text has it, and how many characters there are from it to its text's end."""
        sizes = np.array([len(t) for t in texts])
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        at = np.minimum(np.searchsorted(self.alphabet, chars), len(self.alphabet) - 1)
        found = np.where(self.alphabet[at] == chars, at + 2, 0).astype(np.uint64)
        return found, np.repeat(np.cumsum(sizes), sizes) - np.arange(len(chars))

    def digests(self, numbers: np.ndarray) -> np.ndarray:
        """[n, 2] digests of the `known` characters from each place on; those of the last places are of no use."""
        out = np.zeros((len(numbers), 2), dtype=np.uint64)
        for column, (a, b) in enumerate(((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F), (0xD6E8FEB86659FD93, 0xA0761D6478BD642F))):
            def mixed(x: np.ndarray, y: np.ndarray) -> np.ndarray:
                x = x * np.uint64(a) + (y ^ (y >> np.uint64(29))) * np.uint64(b)
                return x ^ (x >> np.uint64(32))

            whole, size = mixed(numbers, numbers), 1
            while size < self.known:
                step = min(size, self.known - size)
                whole, size = mixed(whole, np.concatenate([whole[step:], whole[:step]])), size + step
            out[:, column] = whole
        return out

    def words(self, numbers: np.ndarray, room: np.ndarray, at: np.ndarray, end: int) -> np.ndarray:
        """The compared characters of the places `at`, packed so that they sort as the characters do."""
        words = np.zeros((len(at), -(-self.compared // self.per_word)), dtype=np.uint64)
        for i in range(words.shape[1] * self.per_word):
            ahead = self.known + i
            here = np.where(room[at] > ahead, numbers[np.minimum(at + ahead, len(numbers) - 1)], np.uint64(end))
            words[:, i // self.per_word] = (words[:, i // self.per_word] << np.uint64(self.bits)) | here
        return words

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many characters two described places share, row by row."""
        digests = 2 if self.known else 0
        same = (a[:, :digests] == b[:, :digests]).all(axis=1)
        size = np.where(same, self.known, 0)
        for x in (a[:, digests:] ^ b[:, digests:]).T:
            for i in range(self.per_word):
                size += same & (x >> np.uint64(self.bits * (self.per_word - 1 - i)) == 0)
            same &= x == 0
        return np.minimum(size, self.known + self.compared)

    def group(self, keys: np.ndarray) -> np.ndarray:
        first = keys[:, 0] if self.known else keys[:, 0] >> np.uint64(self.bits * max(0, self.per_word - self.least))
        return (first * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(self.groups)


def _described(rows: DataFrame, places: _Places, docs: bool, wanted=None) -> DataFrame:
    """The places of `rows` (id, text, own: characters at which places begin), packed by group."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            numbers, room = places.numbers(list(batch["text"]))
            sizes = batch["text"].str.len().to_numpy()
            row = np.repeat(np.arange(len(batch)), sizes)
            start = sizes[row] - room
            usable = (start < batch["own"].to_numpy()[row]) & (room >= max(places.known, 1))
            digests = places.digests(numbers) if places.known else np.zeros((len(numbers), 0), dtype=np.uint64)
            if wanted is not None:
                bit = digests[:, 0] % np.uint64(FILTER_BITS)
                usable &= (wanted.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
            at = np.flatnonzero(usable)
            keys = np.concatenate([digests[at], places.words(numbers, room, at, 0 if docs else 1)], axis=1)
            ids, start = batch["id"].to_numpy(dtype=np.int64)[row[at]], start[at]
            if docs:  # of equal places that of the smallest id is enough
                order = np.lexsort([ids, *keys.T[::-1]])
                keys, ids, start = keys[order], ids[order], start[order]
                new = np.ones(len(keys), dtype=bool)
                new[1:] = (keys[1:] != keys[:-1]).any(axis=1)
                keys, ids, start = keys[new], ids[new], start[new]
            group = places.group(keys)
            order = np.argsort(group, kind="stable")
            own, begins = np.unique(group[order], return_index=True)
            parts = [order[a:b] for a, b in zip(begins, [*begins[1:], len(order)])]
            yield pd.DataFrame({
                "group": own.astype(np.int64), "docs": docs, "keys": [keys[p].tobytes() for p in parts],
                "ids": [ids[p].tobytes() for p in parts], "starts": [b"" if docs else start[p].astype(np.int32).tobytes() for p in parts],
            })

    return spread(rows, "id").mapInPandas(run, "group long, docs boolean, keys binary, ids binary, starts binary")


def _longest_in_group(places: _Places):
    """A function that finds each text's longest passage among the places of one group."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("docs", ascending=False)
        ids = np.frombuffer(b"".join(rows["ids"]), dtype=np.int64)
        keys = np.frombuffer(b"".join(rows["keys"]), dtype=np.uint64).reshape(len(ids), -1)
        starts = np.frombuffer(b"".join(rows["starts"]), dtype=np.int32)
        n_docs = len(ids) - len(starts)
        none = pd.DataFrame({"id": [], "n_copied": [], "start": [], "doc_id": []}, dtype=np.int64)
        if not n_docs or not len(starts):
            return none
        order = np.lexsort(keys.T[::-1])
        keys, of_doc = keys[order], order < n_docs
        in_docs, asked = np.flatnonzero(of_doc), np.flatnonzero(~of_doc)
        doc_keys, after = keys[in_docs], np.searchsorted(in_docs, asked)
        sides = [np.maximum(after - 1, 0), np.minimum(after, n_docs - 1)]
        before, behind = (places.shared(keys[asked], doc_keys[side]) for side in sides)
        size, near = np.maximum(before, behind), np.where(before >= behind, *sides)
        text, start = ids[order[asked]], starts[order[asked] - n_docs]
        best = np.lexsort([start, -size, text])
        best = best[np.diff(text[best], prepend=text[best[0]] - 1) != 0]
        best = best[size[best] >= max(places.known, places.least)]
        # Documents that hold a passage stand side by side.
        alike, holders, holder = places.shared(doc_keys[1:], doc_keys[:-1]), ids[order[in_docs]], np.zeros(len(best), dtype=np.int64)
        for length in np.unique(size[best]):
            begins = np.concatenate([[0], np.flatnonzero(alike < length) + 1])
            chosen = size[best] == length
            holder[chosen] = np.minimum.reduceat(holders, begins)[np.searchsorted(begins, near[best[chosen]], "right") - 1]
        return pd.DataFrame({"id": text[best], "n_copied": size[best], "start": start[best], "doc_id": holder})

    return run


def _possible(texts: DataFrame, places: _Places):
    """Bits for the digests of all passages of `known` characters in `texts`, for every executor."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            numbers, room = places.numbers(list(batch["text"]))
            bit = places.digests(numbers)[room >= places.known, 0] % np.uint64(FILTER_BITS)
            yield pd.DataFrame({"bit": np.unique(bit).astype(np.int64) + 1})

    found = spread(texts, "id").select("text").mapInPandas(run, "bit long").groupBy(F.expr("bitmap_bucket_number(bit)").alias("part")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits")
    )
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for part, own in found.collect():
        bits[(part - 1) * len(own): part * len(own)] = np.frombuffer(own, dtype=np.uint8)
    return texts.sparkSession.sparkContext.broadcast(bits)


def longest_copies(texts: DataFrame, docs: DataFrame, text_block: int = TEXT_BLOCK, doc_block: int = DOC_BLOCK) -> DataFrame:
    """texts (id, text) with n_copied, passage and doc_id: the longest passage of each text that stands
    in one of `docs` (doc_id, text).

    Of equally long passages the earliest in the text counts, of its documents the smallest
    doc_id.  Texts that share no character with any document, null and empty ones among them,
    have 0, an empty passage and a null doc_id.  Ids of texts must be distinct; repeated documents change nothing.

    Long documents are cut into parts of `doc_block` characters that overlap by what is compared, and
    there is a group for about every `text_block` places.
    """
    texts = cut_lineage(texts.select("id", "text"))
    docs = cut_lineage(docs.select(F.col("doc_id").alias("id"), "text").where("text <> ''"))
    asked = texts.where("text <> ''").withColumn("own", F.length("text"))
    letters = asked.select(F.explode(F.array_distinct(F.split("text", ""))).alias("c")).where("c <> ''").distinct()
    alphabet = np.array(sorted(ord(r["c"]) for r in letters.collect()), dtype=np.uint32)
    total = sum(rows.agg(F.sum(F.length("text"))).first()[0] or 0 for rows in (asked, docs))
    groups = max(1, -(-total // text_block))

    def search(asked: DataFrame, known: int, compared: int, least: int) -> DataFrame:
        places = _Places(alphabet, known, compared, least, groups)
        begins = F.explode(F.sequence(F.lit(1), F.length("text"), F.lit(doc_block)))
        parts = docs.select("id", "text", begins.alias("start")).select(
            "id", F.substr("text", F.col("start"), F.lit(doc_block + known + compared)).alias("text"), F.lit(doc_block).alias("own")
        )
        both = _described(asked, places, False).unionByName(
            _described(parts, places, True, _possible(asked, places) if known else None)
        )
        found = both.groupBy("group").applyInPandas(_longest_in_group(places), "id long, n_copied int, start int, doc_id long")
        return cut_lineage(found.groupBy("id").agg(
            F.max_by(F.struct("n_copied", "start", "doc_id"), F.struct("n_copied", -F.col("start"))).alias("best")
        ).select("id", "best.*"))

    best = None
    for least, compared in SHORT if len(alphabet) else ():
        found, known = search(asked, 0, compared, least), compared
        asked = asked.join(found, "id", "left_anti")
        while True:
            whole = F.col("n_copied") == known if least == SHORT[0][0] else F.lit(False)
            best = found.where(~whole) if best is None else best.unionByName(found.where(~whole))
            longer = texts.join(found.where(whole), "id", "left_semi").withColumn("own", F.length("text"))
            if longer.isEmpty():
                break
            found, known = search(longer, known, FURTHER, 1), known + FURTHER
        if asked.isEmpty():
            break
    if best is None:
        best = texts.sparkSession.createDataFrame([], "id long, n_copied int, start int, doc_id long")
    return texts.join(best, "id", "left").select(
        "id", "text", F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
        F.coalesce(F.substr("text", F.col("start") + 1, F.col("n_copied")), F.lit("")).alias("passage"), "doc_id",
    )
