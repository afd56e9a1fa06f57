"""Saved models: validation of checkpoints and loading of their weights.

A checkpoint is one `checkpoints` row plus its `model_tensors` rows
(name, shape, row-major values).  Validation runs as a DataFrame job; only
weights of checkpoints that pass, which are small model tensors, are brought
to the driver and broadcast to tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tensor names each kind of checkpoint must hold (the recurrent model's
# per-layer names are generated from its layer count).
GRU_LAYER_TENSORS = ("wxz", "wxr", "wxg", "whz", "whr", "whg", "bz", "br", "bg")
HEAD_TENSORS = {
    "binary_head": ("fc1.w", "fc1.b", "fc2.w"),
    "softmax_head": ("fc1.w", "fc1.b", "fc2.w", "fc2.b"),
    "token_embedding": ("emb.w",),
}


def _expected_names(kind: Column, n_layers: Column) -> Column:
    layers = F.when(
        n_layers > 0,
        F.flatten(
            F.transform(
                F.sequence(F.lit(0), n_layers - 1),
                lambda k: F.array(*[F.concat(F.lit("l"), k.cast("string"), F.lit("." + t)) for t in GRU_LAYER_TENSORS]),
            )
        ),
    ).otherwise(F.array().cast("array<string>"))
    expr = F.when(kind == "char_gru", F.concat(layers, F.array(F.lit("out.w"), F.lit("out.b"))))
    for k, names in HEAD_TENSORS.items():
        expr = expr.when(kind == k, F.array(*[F.lit(n) for n in names]))
    return F.array_sort(expr)


def checkpoint_report(checkpoints: DataFrame, tensors: DataFrame, n_wordpieces: int) -> DataFrame:
    """(ckpt_id, kind, n_tensors, expected_tensors, bad_shapes, valid) per
    checkpoint: names must match the kind's layout exactly, every tensor must
    hold as many values as its shape says, and the vocabulary dimension must
    match the alphabet (recurrent models) or the wordpiece count (embeddings).
    """
    size_ok = F.size("values") == F.aggregate("shape", F.lit(1).cast("long"), lambda a, d: a * d)
    per = tensors.groupBy("ckpt_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_tensors"),
        F.count(F.when(~size_ok, 1)).cast("int").alias("bad_shapes"),
        F.array_sort(F.collect_list("name")).alias("names"),
        F.count_distinct(
            F.when(F.regexp_like("name", F.lit(r"^l\d+\.")), F.regexp_extract("name", r"^(l\d+)\.", 1))
        ).cast("int").alias("n_layers"),
        F.first(F.when(F.col("name") == "out.w", F.element_at("shape", 1)), ignorenulls=True).alias("_out_rows"),
        F.first(F.when(F.col("name") == "emb.w", F.element_at("shape", 1)), ignorenulls=True).alias("_emb_rows"),
    )
    joined = checkpoints.join(per, "ckpt_id", "left")
    expected = _expected_names(F.col("kind"), F.coalesce("n_layers", F.lit(0)))
    names = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    dims_ok = (
        F.when(F.col("kind") == "char_gru", F.col("_out_rows") == F.length("alphabet"))
        .when(F.col("kind") == "token_embedding", F.col("_emb_rows") == F.lit(n_wordpieces))
        .otherwise(F.lit(True))
    )
    valid = F.coalesce(expected.isNotNull() & (names == expected) & (F.coalesce(F.col("bad_shapes"), F.lit(0)) == 0) & dims_ok, F.lit(False))
    return joined.select(
        "ckpt_id", "kind",
        F.coalesce("n_tensors", F.lit(0)).cast("int").alias("n_tensors"),
        F.size(expected).cast("int").alias("expected_tensors"),
        F.coalesce("bad_shapes", F.lit(0)).cast("int").alias("bad_shapes"),
        valid.alias("valid"),
    )


def load_weights(tensors: DataFrame, ckpt_id: int) -> dict[str, np.ndarray]:
    """Tensors of one checkpoint as float64 arrays of their shapes."""
    rows = tensors.where(F.col("ckpt_id") == int(ckpt_id)).select("name", "shape", "values").collect()
    return {r["name"]: np.asarray(r["values"], dtype=np.float64).reshape(r["shape"]) for r in rows}
