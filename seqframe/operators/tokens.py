"""Token operators: WordPiece ids, truncation and padding, id lookups,
word statistics and vocabulary building.

Tokenizing a text is the one per-row step that needs Python; it runs as a
vectorised pandas UDF over Arrow batches, with the vocabulary shipped once per
executor as a broadcast variable.  Everything around it (markers, truncation,
per-split padding, masks, id lookups, counting) is JVM-side array code.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from seqframe.functions import wordpiece as WP
from seqframe.session import cut_lineage

MAX_LENGTH = 512
SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]")

# Encoders built in this Python worker, keyed by the vocabulary's tag.
_ENCODERS: dict[str, WP.WordPiece] = {}


def _encoder(tag: str, bc) -> WP.WordPiece:
    enc = _ENCODERS.get(tag)
    if enc is None:
        enc = WP.WordPiece(bc.value)
        _ENCODERS[tag] = enc
    return enc


def vocab_dict(vocab: DataFrame) -> dict[str, int]:
    """token -> token_id of a vocabulary table (bounded by its size)."""
    return {r["token"]: int(r["token_id"]) for r in vocab.select("token", "token_id").collect()}


def wordpiece_ids(spark: SparkSession, vocab: dict[str, int]):
    """A column function text -> piece ids (no markers) for `vocab`."""
    bc = spark.sparkContext.broadcast(vocab)
    tag = uuid.uuid4().hex

    @pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        enc = _encoder(tag, bc)
        values = texts.tolist()
        present = [i for i, t in enumerate(values) if t is not None]
        out: list = [None] * len(values)
        for i in present:
            out[i] = enc.encode(values[i])
        return pd.Series(out, index=texts.index, dtype=object)

    return encode


def tokenize(df: DataFrame, vocab: dict[str, int], text_col: str = "text") -> DataFrame:
    """Add input_ids ([CLS] pieces [SEP]) and n_tokens."""
    encode = wordpiece_ids(df.sparkSession, vocab)
    cls, sep = vocab.get("[CLS]", WP.CLS_ID), vocab.get("[SEP]", WP.SEP_ID)
    ids = F.concat(F.array(F.lit(cls)), encode(F.col(text_col)), F.array(F.lit(sep)))
    return df.withColumn("input_ids", ids).withColumn("n_tokens", F.size("input_ids").cast("int"))


_FROM_FILES: dict[str, object] = {}


def _from_file(definition: str):
    """This worker's tokenizer for the contents of a tokenizer file."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _FROM_FILES:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
        from tokenizers import Tokenizer

        _FROM_FILES[key] = found = Tokenizer.from_str(definition)
        found.encode_special_tokens = True  # their names in a text are ordinary text
        found.no_truncation()
        found.no_padding()
    return _FROM_FILES[key]


#: Texts that a tokenizer file encodes at once.  Until their ids are taken, each token also has its
#: string and its place in the text, many times the size of the text.
ENCODED_TEXTS = 32


def _encoded(tokenizer, texts: list[str]) -> Iterator[list[int]]:
    """The ids of each text, encoded a few texts at a time."""
    for start in range(0, len(texts), ENCODED_TEXTS):
        for found in tokenizer.encode_batch_fast(texts[start: start + ENCODED_TEXTS], add_special_tokens=False):
            yield found.ids


def tokenize_by_file(df: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Add input_ids, without markers, by any tokenizer file of the `tokenizers` library.

    The file is read where the session runs, and its contents reach the executors.  A
    null text has null ids.
    """
    with open(path, encoding="utf-8") as file:
        shared = df.sparkSession.sparkContext.broadcast(file.read())

    @pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        present = texts[texts.notna()]
        ids = dict(zip(present.index, _encoded(_from_file(shared.value), present.tolist())))
        return pd.Series([ids.get(i) for i in texts.index], index=texts.index, dtype=object)

    return df.withColumn("input_ids", encode(F.col(text_col)))


def unknown_id(path: str) -> int | None:
    """The id that a tokenizer file gives to what it can't encode, if it has one."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    token = json.loads(definition)["model"].get("unk_token")
    return None if token is None else _from_file(definition).token_to_id(token)


def wordpiece_file(vocab: dict[str, int], path: str) -> None:
    """Write a vocabulary as a tokenizer file that cuts words as `tokenize` does."""
    from tokenizers import Tokenizer, decoders, models, normalizers, pre_tokenizers

    made = Tokenizer(models.WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=WP.MAX_WORD_CHARS))
    made.normalizer, made.pre_tokenizer = normalizers.BertNormalizer(), pre_tokenizers.BertPreTokenizer()
    made.decoder = decoders.WordPiece()
    made.save(path)


def truncate(ids: Column, max_length: int = MAX_LENGTH, sep_id: int = WP.SEP_ID) -> Column:
    """Keep the first max_length - 1 ids and the closing [SEP] when too long."""
    return F.when(F.size(ids) > max_length, F.concat(F.slice(ids, 1, max_length - 1), F.array(F.lit(sep_id)))).otherwise(ids)


def pad_per_group(df: DataFrame, by: str = "split", ids_col: str = "input_ids", max_length: int = MAX_LENGTH) -> DataFrame:
    """Truncate, then pad each group's rows with 0 to its longest row and
    add the attention mask.

    The group maxima form a table with one row per group value (splits, a
    handful), which is broadcast back.
    """
    cut = df.withColumn(ids_col, truncate(F.col(ids_col), max_length))
    widths = cut.groupBy(by).agg(F.max(F.size(ids_col)).alias("_width"))
    joined = cut.join(F.broadcast(widths), by)
    n = F.size(ids_col)
    pad = F.col("_width") - n
    return joined.withColumn(
        "attention_mask", F.concat(F.array_repeat(F.lit(1), n), F.array_repeat(F.lit(0), pad))
    ).withColumn(ids_col, F.concat(F.col(ids_col), F.array_repeat(F.lit(0), pad))).drop("_width")


def id_lookup(vocab: DataFrame) -> Column:
    """A literal array whose element id + 1 is the token of id (null gaps).

    Array indexing is constant time, unlike a map literal's key scan.  The
    array's length is the vocabulary's largest id.
    """
    rows = vocab.select("token_id", "token").collect()
    top = max((r["token_id"] for r in rows), default=-1)
    dense: list[str | None] = [None] * (top + 1)
    for r in rows:
        dense[r["token_id"]] = r["token"]
    return F.array(*[F.lit(t) for t in dense]).cast("array<string>")


def ids_to_tokens(ids: Column, lookup: Column) -> Column:
    n = F.size(lookup)
    return F.transform(ids, lambda i: F.when((i >= 0) & (i < n), F.element_at(lookup, i + 1)))


@functools.cache
def _words_udf():
    @pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else WP.words_of(t))

    return words


def words(text: Column) -> Column:
    """Normalised words of a text, as the tokenizer sees them."""
    return _words_udf()(text)


def is_punct_word(word: Column) -> Column:
    """A one-character punctuation word."""
    return (F.length(word) == 1) & F.regexp_like(word, F.lit(r"^[\x{21}-\x{2F}\x{3A}-\x{40}\x{5B}-\x{60}\x{7B}-\x{7E}\p{P}]$"))


def wordpiece_vocab(word_rows: DataFrame, size: int) -> DataFrame:
    """(token_id, token): specials, every code point plain and '##'-prefixed
    in code-point order, then words of two or more code points by count
    descending and text ascending, until `size` tokens.

    `word_rows` has one row per word occurrence (column `word`).  Counting is
    a partial aggregation; only the alphabet and the chosen words (at most
    `size`) are ordered in one place.
    """
    counts = cut_lineage(word_rows.groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    chars = (
        counts.select(F.explode(F.split("word", "")).alias("ch")).where(F.length("ch") == 1).distinct()
    )
    by_cp = Window.orderBy("ch")
    chars = chars.select("ch", (F.row_number().over(by_cp) - 1).alias("r"))
    n_chars = chars.count()
    n_special = len(SPECIAL_TOKENS)
    room = max(size - n_special - 2 * n_chars, 0)
    spark = word_rows.sparkSession
    specials = spark.createDataFrame(list(enumerate(SPECIAL_TOKENS)), "token_id long, token string")
    plain = chars.select((F.col("r") + n_special).alias("token_id"), F.col("ch").alias("token"))
    cont = chars.select((F.col("r") + n_special + n_chars).alias("token_id"), F.concat(F.lit("##"), "ch").alias("token"))
    top = counts.where(F.length("word") >= 2).orderBy(F.desc("n"), F.asc("word")).limit(room)
    ranked = top.select(
        (F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))) - 1 + n_special + 2 * n_chars).alias("token_id"),
        F.col("word").alias("token"),
    )
    vocab = specials.unionByName(plain).unionByName(cont).unionByName(ranked)
    return vocab.where(F.col("token_id") < size).select(F.col("token_id").cast("int"), "token")
