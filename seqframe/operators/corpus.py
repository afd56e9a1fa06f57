"""Character-corpus operators: cleaning, vocabulary, offsets, slices, samples.

The corpus is the cleaned texts joined in doc_id order with no separator.
Nothing here concatenates the corpus in one place: positions come from
per-document offsets (a two-level prefix sum), and samples that span
documents are assembled by a shuffle keyed by sample number, so each group
holds at most S + 1 characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqframe.functions.text import CORPUS_REMOVED_CHARS, code_points, delete_chars
from seqframe.operators.order import with_ordinal
from seqframe.sources.corpus import ingest_corpus


def clean_corpus(raw: DataFrame, removed: str = CORPUS_REMOVED_CHARS) -> DataFrame:
    """(doc_id, text, n_chars): ingested documents with `removed` deleted."""
    docs = ingest_corpus(raw)
    text = delete_chars(F.col("text"), removed)
    return docs.select("doc_id", text.alias("text"), F.length(text).cast("long").alias("n_chars"))


def remove_chars(docs: DataFrame, chars: str, text_col: str = "text") -> DataFrame:
    """Delete `chars` from `text_col` and add n_removed (0 for null text)."""
    t = F.col(text_col)
    kept = delete_chars(t, chars)
    n_removed = F.coalesce(F.length(t) - F.length(kept), F.lit(0)).cast("long")
    return docs.withColumn("n_removed", n_removed).withColumn(text_col, kept)


def char_vocab(clean: DataFrame, text_col: str = "text") -> DataFrame:
    """(idx, ch): distinct code points numbered from 0 in code-point order.

    Each document first reduces to its own distinct characters, so the
    shuffle carries at most (documents x alphabet) rows; the final numbering
    runs over the alphabet only.
    """
    chars = (
        clean.select(F.explode(F.array_distinct(code_points(F.col(text_col)))).alias("ch"))
        .where(F.length("ch") > 0)
        .distinct()
    )
    # Spark orders strings by their UTF-8 bytes, which is code-point order.
    # The window spans the alphabet (bounded by Unicode), not the corpus.
    number = F.row_number().over(Window.orderBy("ch")) - 1
    return chars.select(number.cast("int").alias("idx"), "ch")


def char_counts(clean: DataFrame, text_col: str = "text") -> DataFrame:
    """(ch, n, share): occurrences of each code point and its share of all."""
    counts = (
        clean.select(F.explode(code_points(F.col(text_col))).alias("ch"))
        .where(F.length("ch") > 0)
        .groupBy("ch")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The counts table has one row per distinct code point, so this window
    # spans the alphabet, never the corpus.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("ch", "n", (F.col("n") / total).alias("share"))


def corpus_offsets(clean: DataFrame) -> DataFrame:
    """(doc_id, offset, n_chars): each document's first corpus position."""
    lengths = clean.select("doc_id", "n_chars")
    return with_ordinal(lengths, ["doc_id"], weight="n_chars", out="offset").select(
        "doc_id", "offset", "n_chars"
    )


def with_corpus_offsets(clean: DataFrame) -> DataFrame:
    """The cleaned documents with their corpus offset attached."""
    offs = corpus_offsets(clean).select("doc_id", "offset")
    return clean.join(offs, "doc_id")


def corpus_slice(positioned: DataFrame, start: int, stop: int) -> DataFrame:
    """(doc_id, piece_start, piece): the parts of documents inside [start, stop).

    `positioned` holds doc_id, text, n_chars and offset.  Documents outside
    the range are filtered on their offsets before any text is touched.
    """
    if start < 0 or stop < start:
        raise ValueError("need 0 <= start <= stop")
    lo = F.greatest(F.lit(start), F.col("offset"))
    hi = F.least(F.lit(stop), F.col("offset") + F.col("n_chars"))
    return (
        positioned.where((F.col("offset") < stop) & (F.col("offset") + F.col("n_chars") > start))
        .select(
            "doc_id",
            lo.cast("long").alias("piece_start"),
            F.col("text").substr(lo - F.col("offset") + 1, hi - lo).alias("piece"),
        )
    )


def _chunks(text: Column, size: int) -> Column:
    """Consecutive pieces of `size` code points (the last may be shorter)."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), 0)


def next_char_windows_corpus(positioned: DataFrame, seq_len: int) -> DataFrame:
    """(sample_id, window): the S + 1 characters [kS, kS + S + 1) of sample k.

    Samples may span documents.  Each document is cut at corpus positions that
    are multiples of S; a piece starting at position p belongs to sample
    p div S, and when p is a positive multiple of S its first character is
    also the last label character of sample p div S - 1.  A shuffle keyed by
    sample gathers the pieces; incomplete tail samples are dropped.
    """
    s = int(seq_len)
    if s < 1:
        raise ValueError("seq_len must be positive")
    head_len = F.pmod(-F.col("offset"), F.lit(s))
    text = F.col("text")
    head = F.struct(
        F.col("offset").alias("pos"), text.substr(F.lit(1), head_len).alias("piece")
    )
    rest = text.substr(head_len + 1, F.greatest(F.col("n_chars") - head_len, F.lit(0)))
    pieces = (
        positioned.select(
            "offset", head_len.alias("head_len"), head.alias("head"),
            F.posexplode_outer(_chunks(rest, s)).alias("i", "piece"),
        )
    )
    body = pieces.select(
        F.explode(
            F.array(
                F.when(F.col("i").isNull() | (F.col("i") == 0), F.col("head")),
                F.struct(
                    (F.col("offset") + F.col("head_len") + F.col("i") * s).alias("pos"),
                    F.col("piece").alias("piece"),
                ),
            )
        ).alias("p")
    ).where(F.col("p").isNotNull() & (F.length(F.col("p.piece")) > 0)).select("p.pos", "p.piece")

    own = body.select(F.expr(f"pos div {s}").alias("sample_id"), "pos", "piece")
    carry = body.where((F.col("pos") % s == 0) & (F.col("pos") > 0)).select(
        (F.expr(f"pos div {s}") - 1).alias("sample_id"), "pos",
        F.substring("piece", 1, 1).alias("piece"),
    )
    # Pieces don't combine before the shuffle: a sample has at most three.
    grouped = own.unionByName(carry).groupBy("sample_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "piece"))).alias("parts")
    )
    window = F.array_join(F.transform("parts", lambda x: x["piece"]), "")
    return grouped.select(F.col("sample_id").cast("long"), window.alias("window")).where(
        F.length("window") == s + 1
    )


def next_char_windows_doc(clean: DataFrame, seq_len: int) -> DataFrame:
    """(doc_id, k, window): per-document samples, never crossing documents.

    One regular-expression pass per document: each match consumes S
    characters and captures the S + 1 that start there.
    """
    s = int(seq_len)
    pattern = F.lit(f"(?s)\\G(?=(.{{{s + 1}}})).{{{s}}}")
    return clean.select(
        "doc_id", F.posexplode(F.regexp_extract_all(F.col("text"), pattern, 1)).alias("k", "window")
    ).select("doc_id", F.col("k").cast("int"), "window")


def split_window(window: Column, seq_len: int) -> tuple[Column, Column]:
    """Input (first S characters) and label (last S) of an S + 1 window."""
    return F.substring(window, 1, seq_len), F.substring(window, 2, seq_len)


def char_lookup(vocab_rows):
    """A function character column -> vocabulary id (null when unknown).

    Ids stand in literal arrays of 256 code points each, one for every such
    stretch that the alphabet touches, so a lookup takes the same few steps for
    any alphabet.
    """
    pages: dict[int, list[int]] = {}
    for r in vocab_rows:
        high, low = divmod(ord(r["ch"]), 256)
        pages.setdefault(high, [-1] * 256)[low] = int(r["idx"])
    order = {high: i + 1 for i, high in enumerate(sorted(pages))}
    page_of = F.array(*[F.lit(order.get(high, 0)) for high in range(max(pages, default=-1) + 1)]).cast("array<int>")
    tables = F.array(*[F.array(*map(F.lit, pages[high])) for high in order]).cast("array<array<int>>")

    def lookup(c):
        code = F.ascii(c)
        page = F.get(page_of, F.shiftright(code, 8))
        idx = F.get(F.get(tables, page - 1), F.pmod(code, F.lit(256)))
        return F.when(idx >= 0, idx)

    return lookup


def encode_chars(text: Column, lookup, unknown_id: int | None = None) -> Column:
    """Array of vocabulary ids of the code points of `text`.

    `lookup` comes from `char_lookup`.  An unknown character fails the job
    unless `unknown_id` is given.
    """
    def one(c):
        idx = lookup(c)
        if unknown_id is None:
            return F.coalesce(idx, F.raise_error(F.concat(F.lit("character not in vocabulary: "), c)).cast("int"))
        return F.coalesce(idx, F.lit(int(unknown_id)))

    return F.transform(code_points(text), one)


def decode_ids(ids: Column, alphabet: str) -> Column:
    """Text of vocabulary ids (character i of `alphabet` has id i)."""
    letters = F.array(*[F.lit(c) for c in alphabet])
    return F.array_join(F.transform(ids, lambda i: F.element_at(letters, (i + 1).cast("int"))), "")


def decode_scores(rows: Column, alphabet: str) -> Column:
    """Text of score rows (one-hot or logits per character): the character
    of each row's first largest entry."""
    return decode_ids(F.transform(rows, lambda r: F.array_position(r, F.array_max(r)) - 1), alphabet)


def attach_labels(samples: DataFrame, labels: DataFrame, on: str | list[str]) -> DataFrame:
    """Pair each sample with its label by key (an inner equi-join)."""
    return samples.join(labels, on, "inner")
