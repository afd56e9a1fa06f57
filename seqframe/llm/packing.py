"""Packing tokenized documents into training sequences of one length.

Documents are packed where they lie: a task gathers documents until they hold
`GROUP_TOKENS` tokens and deals them to windows by Karmarkar-Karp multiway
differencing.  Each document starts as a partition of its own, with one window
filled and the others empty.  The two partitions with the largest imbalance
are merged, the fullest windows of one meeting the emptiest of the other, until
one partition is left.  Its windows are nearly equal.

What exceeds a window's capacity is cut off and raises the number of windows:
it is dealt again with the task's next documents.  The last tokens of a task,
too few for a window, fill sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.llm.batches import limit_text_batches
from seqframe.llm.tokenizing import encoder, read_definition

GROUP_TOKENS = 1 << 20

#: Documents under this part of a window are dealt several at a time.
SHORT = 64

#: A part of a document: its id, the document's ids before the part, the part's
#: ids as little-endian unsigned 32-bit numbers, and the document's length.
Piece = tuple[int, int, bytes, int]

_SCHEMA = "{id} long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_FLUSH_BYTES = 16 << 20


def difference(lengths: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Window of each item, and the sum of each window, by multiway differencing."""
    sums, merged = [], []
    for length in lengths.tolist():
        alone = np.zeros(windows, dtype=np.int64)
        alone[0] = length
        sums.append(alone)
    heap = [(-int(s[0]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        joined = sums[a] + sums[b][::-1]
        order = np.argsort(-joined, kind="stable")
        joined = joined[order]
        heapq.heappush(heap, (int(joined[-1] - joined[0]), len(sums)))
        merged.append((a, b, order))
        sums[a] = sums[b] = None
        sums.append(joined)
    # From the last merge back to the items: which window each place of a partition became.
    place = {len(sums) - 1: np.arange(windows)}
    for i in range(len(merged) - 1, -1, -1):
        a, b, order = merged[i]
        own = place.pop(len(lengths) + i)
        place[a], place[b] = np.empty_like(own), np.empty_like(own)
        place[a][order], place[b][windows - 1 - order] = own, own
    return np.array([place[i][0] for i in range(len(lengths))], dtype=np.int64), sums[-1]


def chained(lengths: list[int], least: int) -> list[int]:
    """Number of the item that each piece belongs to: pieces under `least` tokens join those before them
    until the item has `least`.  However short the pieces are, their tokens bound the number of items."""
    items, number, held = [], -1, least
    for length in lengths:
        if held >= least or length >= least:
            number, held = number + 1, 0
        held += length
        items.append(number)
    return items


def deal(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences of at most `capacity` tokens, and what exceeded it.

    The pieces hold `capacity` tokens or more together, and none holds more alone.
    """
    lengths = [len(p[2]) // 4 for p in pieces]
    item = np.array(chained(lengths, capacity // SHORT), dtype=np.int64)
    window, _ = difference(np.bincount(item, lengths).astype(np.int64), sum(lengths) // capacity)
    window = window[item]
    sequences: list[list[Piece]] = [[] for _ in range(int(window.max()) + 1)]
    room = [capacity] * len(sequences)
    rest = []
    for piece, length, at in zip(pieces, lengths, window.tolist()):
        own, over = cut(piece, min(length, room[at]))
        room[at] -= min(length, room[at])
        sequences[at] += own
        rest += over
    return [s for s in sequences if s], rest


def cut(piece: Piece, tokens: int) -> tuple[list[Piece], list[Piece]]:
    """The first `tokens` tokens of a piece and the others, without empty pieces."""
    doc, start, ids, total = piece
    parts = (doc, start, ids[: 4 * tokens], total), (doc, start + tokens, ids[4 * tokens:], total)
    return tuple([p] if p[2] else [] for p in parts)


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Sequences whose lengths are the powers of two that add up to all tokens."""
    left = sum(len(p[2]) // 4 for p in pieces)
    pieces = pieces[::-1]
    while left:
        room = size = 1 << (left.bit_length() - 1)
        sequence = []
        while room:
            own, over = cut(pieces.pop(), room)
            room -= len(own[0][2]) // 4
            sequence += own
            pieces += over
        left -= size
        yield sequence


def sequences(documents: Iterator[tuple[int, bytes]], capacity: int, group_tokens: int) -> Iterator[list[Piece]]:
    """All sequences of a stream of documents, given as ids and token ids."""
    pool: list[Piece] = []
    held = 0
    for doc, ids in documents:
        total = len(ids) // 4
        whole = total - total % capacity
        for start in range(0, whole, capacity):
            yield [(doc, start, ids[4 * start: 4 * (start + capacity)], total)]
        if whole < total:
            pool.append((doc, whole, ids[4 * whole:], total))
            held += total - whole
        if held >= max(group_tokens, capacity):
            full, pool = deal(pool, capacity)
            held = sum(len(p[2]) // 4 for p in pool)
            yield from full
    while held >= capacity:
        full, pool = deal(pool, capacity)
        held = sum(len(p[2]) // 4 for p in pool)
        yield from full
    yield from powers_of_two(pool)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """One row per piece of a document: id_col, start (the document's ids before
    it), length, ids (binary, little-endian unsigned 32-bit), doc_tokens,
    sequence_id, and offset, the piece's place in its sequence.

    A document's ids end with `end_id`, so null and empty texts have one token.
    Every token lies in exactly one piece, and offsets leave no gaps.  Repeated
    rows are packed as often as they occur.  Nothing is shuffled: a sequence
    holds documents of one input partition.
    """
    spark = docs.sparkSession
    limit_text_batches(spark)
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_path))
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        tokens = ((doc, encode(text.as_py()) + end) for b in batches for doc, text in zip(b.column(0).to_pylist(), b.column(1)))
        number = TaskContext.get().partitionId() << 33
        rows, size = [], 0
        for number, sequence in enumerate(sequences(tokens, capacity, group_tokens), number):
            offset = 0
            for doc, start, ids, total in sequence:
                rows.append((doc, start, len(ids) // 4, ids, total, number, offset))
                offset += len(ids) // 4
            size += 4 * offset
            if size > _FLUSH_BYTES:
                yield _batch(rows, names)
                rows, size = [], 0
        yield _batch(rows, names)

    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("binary").alias("_text"))
    return rows.mapInArrow(run, _SCHEMA.format(id=f"`{id_col}`"))


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
    return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)
