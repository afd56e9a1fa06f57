"""Checkpoint and prompt jobs: validate saved models and check, encode and
one-hot generation requests against their model's alphabet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.functions.text import code_points
from seqframe.sources.checkpoints import checkpoint_report
from seqframe.sources.tables import load


def checkpoint_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    ckpts = load(spark, tables_dir, "checkpoints")
    tensors = load(spark, tables_dir, "model_tensors")
    n_wordpieces = load(spark, tables_dir, "wordpieces").count()
    return checkpoint_report(ckpts, tensors, n_wordpieces)


def validate_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each saved model is complete and consistent."""
    return checkpoint_validity(spark, tables_dir)


_GRU_NAMES = ", ".join(
    f"'l' || k || '.{t}'" for t in ("wxz", "wxr", "wxg", "whz", "whr", "whg", "bz", "br", "bg")
)

VALIDATE_CHECKPOINTS_SQL = f"""
WITH t AS (
  SELECT ckpt_id, count(*) AS n_tensors,
         count(*) FILTER (WHERE len("values") <> list_reduce(shape::BIGINT[], lambda a, b: a * b, 1::BIGINT)) AS bad_shapes,
         list_sort(list(name)) AS names,
         count(DISTINCT regexp_extract(name, '^(l[0-9]+)\\.', 1)) FILTER (WHERE regexp_matches(name, '^l[0-9]+\\.')) AS n_layers,
         max(shape[1]) FILTER (WHERE name = 'out.w') AS out_rows,
         max(shape[1]) FILTER (WHERE name = 'emb.w') AS emb_rows
  FROM model_tensors GROUP BY ckpt_id),
j AS (SELECT c.ckpt_id, c.kind, c.alphabet, coalesce(t.n_tensors, 0) AS n_tensors, coalesce(t.bad_shapes, 0) AS bad_shapes,
             coalesce(t.names, []::VARCHAR[]) AS names, coalesce(t.n_layers, 0) AS n_layers, t.out_rows, t.emb_rows
      FROM checkpoints c LEFT JOIN t USING (ckpt_id)),
e AS (SELECT *, list_sort(CASE kind
          WHEN 'char_gru' THEN list_concat(flatten(list_transform(range(n_layers), lambda k: [{_GRU_NAMES}])), ['out.w', 'out.b'])
          WHEN 'binary_head' THEN ['fc1.w', 'fc1.b', 'fc2.w']
          WHEN 'softmax_head' THEN ['fc1.w', 'fc1.b', 'fc2.w', 'fc2.b']
          WHEN 'token_embedding' THEN ['emb.w'] END) AS expected FROM j)
SELECT ckpt_id, kind, n_tensors::INTEGER AS n_tensors, len(expected)::INTEGER AS expected_tensors,
       bad_shapes::INTEGER AS bad_shapes,
       coalesce(expected IS NOT NULL AND names = expected AND bad_shapes = 0 AND
         CASE kind WHEN 'char_gru' THEN out_rows = length(alphabet)
                   WHEN 'token_embedding' THEN emb_rows = (SELECT count(*) FROM wordpieces)
                   ELSE true END, false) AS valid
FROM e
"""


def _prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "prompts").dropDuplicates(["prompt_id"])


def n_unknown(text: Column, alphabet: Column) -> Column:
    """Code points of `text` missing from `alphabet`, repeats counted."""
    return F.size(F.filter(code_points(text), lambda c: ~F.array_contains(code_points(alphabet), c))).cast("int")


def char_ids(text: Column, alphabet: Column) -> Column:
    """Index in `alphabet` of every code point of `text` (-1 if missing)."""
    letters = code_points(alphabet)
    return F.transform(code_points(text), lambda c: (F.array_position(letters, c) - 1).cast("int"))


def serviceable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prompts joined with their checkpoint's validity and alphabet.

    The checkpoint table has one row per saved model; adaptive execution
    broadcasts it when it is small.
    """
    valid = checkpoint_validity(spark, tables_dir).select("ckpt_id", F.col("valid").alias("_valid"), F.col("kind").alias("_kind"))
    ckpts = load(spark, tables_dir, "checkpoints").select("ckpt_id", "alphabet").join(valid, "ckpt_id")
    return _prompts(spark, tables_dir).join(ckpts, "ckpt_id", "left")


def rejection_reason(df: DataFrame) -> Column:
    """First failing check of a prompt row from `serviceable`, or null."""
    prompt_len = F.length("prompt")
    return (
        F.when(~F.coalesce((F.col("_kind") == "char_gru") & F.col("_valid"), F.lit(False)), F.lit("bad_checkpoint"))
        .when(prompt_len == 0, F.lit("empty_prompt"))
        .when(n_unknown(F.col("prompt"), F.col("alphabet")) > 0, F.lit("unknown_char"))
        .when(F.col("n_chars") <= prompt_len, F.lit("bad_length"))
        .when(F.col("temperature").isNull() | (F.col("temperature") <= 0), F.lit("bad_temperature"))
    )


def invalid_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generation requests that cannot be served, with the first reason."""
    rows = serviceable(spark, tables_dir)
    return rows.select("prompt_id", rejection_reason(rows).alias("reason")).where(F.col("reason").isNotNull())


_UNKNOWN_SQL = "len(list_filter(CASE WHEN prompt = '' THEN []::VARCHAR[] ELSE string_split(prompt, '') END, lambda c: NOT list_contains(string_split(alphabet, ''), c)))"

INVALID_PROMPTS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (prompt_id) * FROM prompts),
v AS ({VALIDATE_CHECKPOINTS_SQL}),
j AS (SELECT p.*, c.alphabet, v.valid, v.kind FROM p LEFT JOIN checkpoints c USING (ckpt_id) LEFT JOIN v USING (ckpt_id)),
r AS (SELECT prompt_id, CASE
        WHEN NOT coalesce(kind = 'char_gru' AND valid, false) THEN 'bad_checkpoint'
        WHEN length(prompt) = 0 THEN 'empty_prompt'
        WHEN {_UNKNOWN_SQL} > 0 THEN 'unknown_char'
        WHEN n_chars <= length(prompt) THEN 'bad_length'
        WHEN temperature IS NULL OR temperature <= 0 THEN 'bad_temperature' END AS reason FROM j)
SELECT prompt_id, reason FROM r WHERE reason IS NOT NULL
"""


def _with_alphabet(spark: SparkSession, tables_dir: str) -> DataFrame:
    ckpts = load(spark, tables_dir, "checkpoints").where(F.col("alphabet").isNotNull()).select("ckpt_id", "alphabet")
    return _prompts(spark, tables_dir).join(ckpts, "ckpt_id")


def encode_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character ids of each prompt in its model's alphabet, or the number
    of characters the model does not know."""
    rows = _with_alphabet(spark, tables_dir)
    unknown = n_unknown(F.col("prompt"), F.col("alphabet"))
    return rows.select(
        "prompt_id",
        F.when(unknown == 0, char_ids(F.col("prompt"), F.col("alphabet"))).alias("ids"),
        unknown.alias("n_unknown"),
    )


ENCODE_PROMPTS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (prompt_id) * FROM prompts),
j AS (SELECT p.prompt_id, p.prompt, c.alphabet FROM p JOIN checkpoints c USING (ckpt_id) WHERE c.alphabet IS NOT NULL)
SELECT prompt_id,
       CASE WHEN {_UNKNOWN_SQL} = 0 THEN
         list_transform(CASE WHEN prompt = '' THEN []::VARCHAR[] ELSE string_split(prompt, '') END,
                        lambda c: (list_position(string_split(alphabet, ''), c) - 1)::INTEGER) END AS ids,
       ({_UNKNOWN_SQL})::INTEGER AS n_unknown
FROM j
"""


def one_hot(ids: Column, width: Column) -> Column:
    """One array of `width` bytes per id, 1 at the id and 0 elsewhere."""
    slots = F.sequence(F.lit(0), width - 1)
    return F.transform(ids, lambda i: F.transform(slots, lambda j: F.when(i == j, 1).otherwise(0).cast("tinyint")))


def one_hot_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each servable prompt as one-hot rows over its model's alphabet."""
    rows = _with_alphabet(spark, tables_dir).where(
        (F.length("prompt") > 0) & (n_unknown(F.col("prompt"), F.col("alphabet")) == 0)
        & (F.length("alphabet") > 0)
    )
    ids = char_ids(F.col("prompt"), F.col("alphabet"))
    return rows.select("prompt_id", one_hot(ids, F.length("alphabet")).alias("one_hot"))


ONE_HOT_PROMPTS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (prompt_id) * FROM prompts),
j AS (SELECT p.prompt_id, p.prompt, c.alphabet FROM p JOIN checkpoints c USING (ckpt_id)
      WHERE c.alphabet IS NOT NULL AND length(p.prompt) > 0 AND length(c.alphabet) > 0)
SELECT prompt_id,
       list_transform(string_split(prompt, ''), lambda c:
         list_transform(range(length(alphabet)), lambda j: CASE WHEN list_position(string_split(alphabet, ''), c) - 1 = j THEN 1 ELSE 0 END::TINYINT)) AS one_hot
FROM j WHERE {_UNKNOWN_SQL} = 0
"""


def checked_weights(spark: SparkSession, tables_dir: str, ckpt_id: int, kind: str) -> dict:
    """Weights of a checkpoint after checking it is valid and of `kind`.

    Raises ValueError otherwise, so no job scores with a broken model.
    """
    from seqframe.sources.checkpoints import load_weights

    report = checkpoint_validity(spark, tables_dir).where(F.col("ckpt_id") == int(ckpt_id)).collect()
    if not report or report[0]["kind"] != kind or not report[0]["valid"]:
        raise ValueError(f"checkpoint {ckpt_id} is not a valid {kind}")
    return load_weights(load(spark, tables_dir, "model_tensors"), ckpt_id)
