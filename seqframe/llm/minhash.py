"""Near-duplicate documents by MinHash, with Bayesian pruning and exact checks.

Two documents are linked if their sets of word shingles share at least
`percent` of all shingles in either.

1. Equal sets become one node, so copies cost nothing from here on.
2. Each set has a signature of minimum hashes, cut into bands.  Nodes with an
   equal band are candidates.
3. Candidates compare their signatures a batch of hashes at a time.  After m
   equal hashes out of n, their similarity follows a beta distribution; once it
   reaches the threshold with a chance below `miss`, the pair is dropped.
   What is left connects nodes into cells, a little larger than the groups.
4. Within each cell, full sets are compared.  Only these links count.

Bands and cells may hold any share of the corpus.  Large ones are dealt to
blocks, each with the group's smallest node.  What isn't connected to that node
afterwards visits all blocks.  So a pair is never lost, no task holds a whole
large group, and a group of very similar documents is read once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqframe.llm.batches import limit_text_batches
from seqframe.llm.components import connected_components
from seqframe.llm.words import LOWER_ASCII
from seqframe.session import cut_lineage

#: A pair at 85 % similarity has no equal band with a chance of 7e-8.
BANDS, ROWS = 28, 5
HASHES = BANDS * ROWS

#: Hashes compared before each decision on a pair.
BATCH = 20

#: Nodes, and shingles, of one group that a task holds at once.
BLOCK_NODES, BLOCK_SHINGLES = 2000, 2_000_000

#: Words whose hashes a worker keeps at most; about 150 bytes each.
KEPT_WORDS = 1_000_000

_RANDOM = np.random.default_rng(2024)
_FACTORS = _RANDOM.integers(0, 1 << 64, HASHES, dtype=np.uint64) | np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 1 << 64, HASHES, dtype=np.uint64)
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX[1]
    return x ^ (x >> np.uint64(29))


class WordHashes(dict):
    """Hashes of words, each worked out once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word, 7)
        return found


@cache
def word_hashes() -> WordHashes:
    """The hashes that this worker keeps."""
    return WordHashes()


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Hashes of the distinct runs of `size` words of a UTF-8 text, rising.

    A to Z are lower-cased.  Fewer words are one shingle; no words, none.
    """
    words, known = (text or b"").translate(LOWER_ASCII).split(), word_hashes()
    if len(known) > KEPT_WORDS:
        known.clear()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        joined = _mixed(joined * _MIX[0] + hashes[i: i + len(joined)])
    return np.unique(joined)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over a set that isn't empty."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, (_FACTORS[:, None] * shingles[at: at + 1024] + _OFFSETS[:, None]).min(1), out=least)
    return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One number for each band of each signature."""
    parts = signatures.reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(ROWS):
        keys = _mixed(keys * _MIX[2] + parts[:, :, i])
    return keys.view(np.int64)


def least_equal(percent: int, miss: float) -> list[int]:
    """How many hashes must agree after each batch, for the chance of a
    similarity of `percent` or more to be at least `miss`.

    Before the first hash, every similarity is taken as equally likely.
    """
    t, least = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        # The beta distribution's upper tail is a binomial's lower one.
        terms = [math.comb(n + 1, i) * t**i * (1 - t) ** (n + 1 - i) for i in range(n + 2)]
        least.append(next(m for m in range(n + 1) if sum(terms[: m + 1]) >= miss))
    return least


def sketches(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """id_col, `n_shingles`, `digest` of the set, band keys and the low 16 bits of its signature."""
    limit_text_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), shingle_words) for text in batch.column(1)]
            signatures = np.array([signature(s) for s in sets], dtype=np.uint64).reshape(-1, HASHES)
            yield pa.record_batch([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                pa.array(list(band_keys(signatures)), pa.list_(pa.int64())),
                pa.array([s.tobytes() for s in signatures.astype("<u2")], pa.binary()),
            ], names)

    names = [id_col, "n_shingles", "digest", "bands", "signature"]
    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("binary").alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` long, n_shingles long, digest binary, bands array<long>, signature binary")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of batches sorted by `grp` and `block`, in tables that hold whole groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(i)[batch.num_rows - 1] for i in range(2)]
        differ = np.flatnonzero(
            (batch.column(0).to_numpy() != last[0].as_py()) | (batch.column(1).to_numpy() != last[1].as_py())
        )
        cut = int(differ[-1]) + 1 if len(differ) else 0
        same = held and all(held[-1].column(i)[held[-1].num_rows - 1] == batch.column(i)[0] for i in range(2))
        if cut or not same:
            if held or cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def connected_within(groups: DataFrame, blocks: Column, payload: list[str], links: Callable[[pa.Table], tuple]) -> DataFrame:
    """Links (a, b) that connect the nodes of each group.

    groups: grp, its smallest node `head`, node, and what `links` compares.
    blocks: over how many blocks the group is dealt.  links: takes whole groups,
    and returns links that connect all that belongs together among them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            a, b = links(table)
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def compared(rows: DataFrame, everywhere: Column) -> DataFrame:
        every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
        own = F.array(F.pmod(F.xxhash64("node"), F.col("blocks")))
        dealt = rows.select("grp", F.explode(F.when(everywhere, every).otherwise(own)).alias("block"), "node", *payload)
        return dealt.repartition("grp", "block").sortWithinPartitions("grp", "block").mapInArrow(run, "a long, b long")

    groups = groups.withColumn("blocks", blocks.cast("long"))
    first = cut_lineage(compared(groups, F.col("node") == F.col("head")))
    large = groups.where("blocks > 1")
    if large.isEmpty():
        return first
    reached = connected_components(first)
    placed = large.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = placed.where("node = head").select("grp", F.col("component").alias("main")).distinct()
    apart = placed.join(heads, "grp").withColumn("apart", F.col("component") != F.col("main"))
    open_groups = apart.where("apart").select("grp").distinct()
    return first.unionByName(compared(apart.join(open_groups, "grp", "left_semi"), F.col("apart")))


def group_numbers(table: pa.Table) -> np.ndarray:
    """0 for the rows of the first group, 1 for those of the next, and so on."""
    grp, block = table["grp"].to_numpy(), table["block"].to_numpy()
    return np.cumsum(np.concatenate([[0], (grp[1:] != grp[:-1]) | (block[1:] != block[:-1])]))


def alike(table: pa.Table, least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Links between the nodes of each group whose signatures don't rule a link out."""
    group = group_numbers(table)
    node = table["node"].to_numpy()
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), "<u2").reshape(len(node), HASHES)
    root = np.arange(len(node))
    at, step = root, 0
    while len(at):
        step += 1
        at = at[at + step < len(node)]
        at = at[group[at] == group[at + step]]
        a = at[root[at] != root[at + step]]
        equal = np.zeros(len(a), dtype=np.int64)
        for i, enough in enumerate(least):
            part = slice(i * BATCH, (i + 1) * BATCH)
            equal += (signatures[a, part] == signatures[a + step, part]).sum(1)
            a, equal = a[equal >= enough], equal[equal >= enough]
        _merge(root, a, a + step)
    moved = np.flatnonzero(root != np.arange(len(root)))
    return node[moved], node[root[moved]]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of a[i] and b[i]; `root` holds each row's first member."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(up := root[root], root):
            root[:] = up


def confirmed(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that it is connected to by links between full sets.

    One set is compared with all others at a time, through lists of the sets
    that hold each shingle, until those not yet compared are all connected.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    item = np.unique(np.concatenate(sets), return_inverse=True)[1]
    holders = owner[np.argsort(item, kind="stable")]
    first = np.concatenate([[0], np.cumsum(np.bincount(item))])
    starts = np.cumsum(sizes) - sizes
    root, waiting = np.arange(len(sets)), np.arange(len(sets))
    while len(waiting) > 1:
        labels, count = np.unique(root[waiting], return_counts=True)
        if len(labels) == 1:
            break
        x = waiting[np.argmax(root[waiting] != labels[count.argmax()])]
        waiting = waiting[waiting != x]
        own = item[starts[x]: starts[x] + sizes[x]]
        length = first[own + 1] - first[own]
        held = np.repeat(first[own] - np.cumsum(length) + length, length) + np.arange(length.sum())
        shared = np.bincount(holders[held], minlength=len(sets))
        near = np.flatnonzero(100 * shared >= percent * (sizes + sizes[x] - shared))
        root[np.isin(root, root[near])] = root[near].min()
    return root


def truly_linked(table: pa.Table, shingle_words: int, percent: int) -> tuple[list[int], list[int]]:
    """Links between the nodes of each group whose full sets are similar enough.

    Under a repeated id there may be other texts than the node's own; they have another digest.
    """
    a, b = [], []
    node, digest, text = table["node"].to_pylist(), table["digest"].to_pylist(), table["text"]
    edges = np.flatnonzero(np.diff(group_numbers(table), prepend=-1, append=-1)).tolist()
    for start, end in zip(edges, edges[1:]):
        sets = [(node[r], shingles(text[r].as_py(), shingle_words), digest[r]) for r in range(start, end)]
        own = {n: s for n, s, d in sets if xxhash.xxh3_128_digest(s) == d}
        names = list(own)
        for name, first in zip(names, confirmed(list(own.values()), percent).tolist()):
            if names[first] != name:
                a.append(name)
                b.append(names[first])
    return a, b


def near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5, miss: float = 1e-6,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document: id_col, `n_shingles` (distinct shingles) and
    `component_id`, the smallest id reachable through linked documents.

    Pruning misses a pair at the threshold with a chance of about `miss`.  percent
    may be 80 or more: below, bands miss too much.  Texts without words, null or
    empty, are linked with nothing.  Each row is judged by its own text, also
    under a null or repeated id.  No column but the two named ones is read.
    """
    if percent < 80:
        raise ValueError("the bands find similarities of 80 % and more")
    # Nodes are numbered by row, as ids may be null or repeated.
    hashed = cut_lineage(sketches(docs, shingle_words, id_col, text_col).withColumn("row", F.monotonically_increasing_id()))
    nodes = cut_lineage(hashed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("row").alias("node"), F.min(id_col).alias("first_id"),
        *(F.first(c).alias(c) for c in ("n_shingles", "bands", "signature")),
    ))
    postings = nodes.select("node", F.explode("bands").alias("grp"))
    shared = postings.groupBy("grp").agg(F.min("node").alias("head"), F.count("*").alias("members")).where("members > 1")
    lists = postings.join(shared, "grp").join(nodes.select("node", "signature"), "node")
    least, blocks = least_equal(percent, miss), F.ceil(F.col("members") / BLOCK_NODES)
    cells = cut_lineage(connected_components(connected_within(lists, blocks, ["signature"], lambda t: alike(t, least))))

    member = cells.join(nodes.select("node", "first_id", "digest", "n_shingles"), "node")
    sizes = member.groupBy("component").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("total"))
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("binary").alias("text"))
    filled = member.join(sizes, "component").join(texts, F.col("first_id").eqNullSafe(F.col("_id"))).select(
        F.col("component").alias("grp"), F.col("component").alias("head"), "node", "digest", "text", "members", "total"
    )
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK_NODES, F.col("total") / BLOCK_SHINGLES))
    groups = connected_components(
        connected_within(filled, blocks, ["digest", "text"], lambda t: truly_linked(t, shingle_words, percent))
    )
    linked = nodes.join(groups, "node").select("digest", "component", "first_id")
    least_ids = linked.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    named = nodes.select("digest", "first_id").join(linked.join(least_ids, "component").select("digest", "linked_id"), "digest", "left")
    return hashed.select(id_col, "n_shingles", "digest").join(named, "digest", "left").select(
        id_col, "n_shingles", F.coalesce("linked_id", "first_id", id_col).alias("component_id")
    )
