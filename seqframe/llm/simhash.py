"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits.  Two fingerprints that differ in at most
three bits agree in at least five of their eight bytes, place by place.  The
inverted index lists fingerprints by the bytes at fixed places; comparing only
within a list, the shared places of each pair are counted, pairs below five
are dropped, and the rest are checked bit by bit.

Lists for single bytes would each hold a 256th of the corpus.  The lists here
are for four places at a time.  Fourteen sets of four places are enough: every
choice of three places to differ leaves one of the sets untouched.  Long lists
are split once more, by each further place that a pair may share.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.llm.batches import limit_text_batches
from seqframe.llm.components import connected_components
from seqframe.llm.words import LOWER_ASCII, single_spaced
from seqframe.session import cut_lineage

MAX_BITS = 3
PLACES = 8

#: Lists with more fingerprints are split further.
LONG_LIST = 1024

#: Shingles hashed and counted at once; bounds the memory for long texts.
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint of a UTF-8 text.

    Words are lower-cased in A to Z.  Every run of `shingle_words` words,
    repeats included, is hashed by XXH64; a bit is set if over half of the
    hashes have it.  A text with fewer words counts as one shingle, and a text
    without words (null or empty) has fingerprint zero.
    """
    joined, starts, ends = single_spaced((text or b"").translate(LOWER_ASCII))
    if not len(starts):
        return 0
    size = min(shingle_words, len(starts))
    first, last = starts[: len(starts) - size + 1], ends[size - 1:]
    hashed, total = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(first), _CHUNK):
        spans = zip(first[at: at + _CHUNK].tolist(), last[at: at + _CHUNK].tolist())
        hashes = np.array([hashed(joined[a:b], seed) for a, b in spans], dtype="<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per document: id_col and `bits`, its fingerprint as a signed long."""
    limit_text_batches(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(bits, dtype=np.uint64).view(np.int64))], [id_col, "bits"])

    kept = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("binary").alias("_text"))
    return kept.mapInArrow(hashed, f"{id_col} long, bits long")


def place_sets() -> list[int]:
    """Masks over the eight bytes: fourteen sets of four places such that any
    three places miss one of the sets.

    Places are the corners of a cube; the sets are the corner foursomes whose
    numbers, written in binary, cancel out.
    """
    flat = [c for c in combinations(range(PLACES), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]
    return [sum(0xFF << (8 * place) for place in c) for c in flat]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def linked(index: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b: node numbers) that connect the fingerprints within
    `max_bits` of each other, directly or through others.

    index: columns node and bits, each fingerprint once.  Every list of the
    inverted index gives at most one link for each of its members, never all
    pairs.  max_bits may be 0 to 3.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index covers fingerprints that differ in at most 3 bits")
    lists = F.array(*[
        F.struct(F.lit(i).cast("byte").alias("places"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("shared"))
        for i, m in enumerate(place_sets())
    ])
    postings = index.select("node", "bits", F.explode(lists).alias("_list")).select(
        "_list.places", "_list.shared", "bits", "node"
    )
    least_places = PLACES - max_bits

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []  # ends with the last list, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            cut = int(np.argmax((rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])))
            if held and not cut and (rows[0][0], rows[1][0]) == (held[0][0][0], held[0][1][0]):
                held.append(rows)
                continue
            held.append([c[:cut] for c in rows])
            yield _links([np.concatenate(x) for x in zip(*held)], max_bits, least_places)
            held = [[c[cut:] for c in rows]]
        if held:
            yield _links([np.concatenate(x) for x in zip(*held)], max_bits, least_places)

    together = postings.repartition("places", "shared").sortWithinPartitions("places", "shared")
    return together.mapInArrow(compare, "a long, b long")


def _links(rows: list[np.ndarray], max_bits: int, least_places: int) -> pa.RecordBatch:
    """Links between the rows of each list, rows of a list being adjacent.

    Pairs agree in a fifth place too, so a long list is split by each of its four other places.
    """
    places, shared, bits, node = rows
    bits = bits.view(np.uint64)
    root = np.arange(len(bits))
    starts = np.ones(len(bits), dtype=bool)
    starts[1:] = (places[1:] != places[:-1]) | (shared[1:] != shared[:-1])
    number = np.cumsum(starts) - 1
    long = np.bincount(number)[number] > LONG_LIST if len(number) else starts
    _compare(root, bits, np.flatnonzero(~long), number, max_bits, least_places)
    masks = np.array(place_sets(), dtype=np.uint64)
    for place in range(PLACES if long.any() else 0):
        byte = np.uint64(0xFF << (8 * place))
        at = np.flatnonzero(long & (masks[places] & byte == 0))
        lists = number * 256 + ((bits & byte) >> np.uint64(8 * place)).astype(np.int64)
        _compare(root, bits, at[np.argsort(lists[at], kind="stable")], lists, max_bits, least_places)
    moved = np.flatnonzero(root != np.arange(len(root)))
    return pa.record_batch([pa.array(node[moved]), pa.array(node[root[moved]])], ["a", "b"])


def _compare(
    root: np.ndarray, bits: np.ndarray, order: np.ndarray, lists: np.ndarray, max_bits: int, least_places: int
) -> None:
    """Join near fingerprints of one list in `root`.  `order` has the rows to compare, list by list."""
    bits, lists = bits[order], lists[order]
    at, step = np.arange(len(order)), 0
    while len(at):
        step += 1
        at = at[at + step < len(order)]
        at = at[lists[at] == lists[at + step]]
        differ = bits[at] ^ bits[at + step]
        tally = (differ.view(np.uint8).reshape(-1, PLACES) == 0).sum(1)
        a, differ = at[tally >= least_places], differ[tally >= least_places]
        a = a[np.bitwise_count(differ) <= max_bits]
        _merge(root, order[a], order[a + step])


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i]; `root` holds each row's first group member."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while not np.array_equal(up := root[root], root):
            root[:] = up


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: id_col, `fingerprint` (16 hex digits) and
    `component_id`, the smallest id among all documents reachable through
    fingerprints that differ in at most `max_bits` bits.

    Documents with equal fingerprints are one node of the graph, so a text
    copied a million times costs one comparison.  Null and empty texts share
    fingerprint zero and are linked like any other.  Columns other than the two
    named ones are not read.
    """
    hashed = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    index = cut_lineage(hashed.groupBy("bits").agg(F.min(id_col).alias("node")))
    groups = connected_components(linked(index, max_bits))
    found = index.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return hashed.join(found, "bits").select(
        id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` without near-duplicates: of each group the smallest doc_id stays.

    All columns are returned as they are.  Rows that repeat a doc_id stay or go
    together.
    """
    groups = near_duplicates(docs, "doc_id", "text", shingle_words, max_bits)
    surplus = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)
