"""Exact search for the vectors with the largest inner products.

Queries and candidates are dealt into blocks, and each pair of blocks is
searched by itself.  There, candidates lie in columns, one array for each
dimension.  Inner products are summed a few dimensions at a time.  After each
step, what the remaining dimensions can still add is bounded by the lengths of
the two remainders, and candidates that can no longer reach the best few are
dropped from the arrays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
_STEP = 8


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) for each component as a double; null for vectors with missing or non-finite components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def remainders(columns: np.ndarray) -> np.ndarray:
    """Length of each vector (column) without its first `_STEP`, twice `_STEP`, ... components."""
    squares = np.add.reduceat(columns.astype(float) ** 2, np.arange(0, len(columns), _STEP), axis=0)
    return np.sqrt(np.cumsum(squares[::-1], axis=0))[::-1][1:]


def best_of_block(
    ids: np.ndarray, columns: np.ndarray, left: np.ndarray, own_id: int, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best candidates for a query, ties to smaller ids.

    columns: one row for each dimension, one column for each candidate; `left` has
    their `remainders`.
    """
    own_left = remainders(query[:, None])[:, 0]
    other = ids != own_id
    score = np.zeros(len(ids), dtype=columns.dtype)
    for step, at in enumerate(range(0, len(query), _STEP)):
        score = score + query[at: at + _STEP] @ columns[at: at + _STEP]
        if step == len(left) or np.count_nonzero(other) <= k:
            continue
        reach = own_left[step] * left[step] * (1 + 1e-9) + 1
        least = np.partition((score - reach)[other], -k)[-k]
        keep = other & (score + reach >= least)
        if np.count_nonzero(keep) < 0.8 * len(keep):
            ids, score, other, columns, left = ids[keep], score[keep], other[keep], columns[:, keep], left[:, keep]
    ids, score = ids[other], score[other]
    order = np.lexsort((ids, -score))[:k]
    return ids[order], score[order]


def _matrix(rows: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and components by dimension, one candidate for each id; short vectors end in zeros."""
    rows = rows.drop_duplicates("id").sort_values("id")
    out = np.zeros((width, len(rows)), dtype=np.int64)
    for i, v in enumerate(rows["v"]):
        out[: len(v), i] = v
    return rows["id"].to_numpy(), out


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
    query_block: int = QUERY_BLOCK, candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """query_id, rank (from 1), the id of the match under id_col, and score.

    Each query, a row for which `is_query` holds, is compared with all rows but its own.
    Components become whole numbers first, so scores are exact.  Vectors that are
    null or hold null or non-finite components take no part; if vectors differ in
    length, missing components count as zero.  Of rows with one id, one counts.
    Fewer than k candidates give fewer ranks.
    """
    usable = vectors.select(
        F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col), scale).alias("v"), is_query.alias("asks")
    ).where("v is not null and id is not null")
    n, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    query_blocks, candidate_blocks = (max(1, -(-x // size)) for x, size in ((asking, query_block), (n, candidate_block)))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own)
        others = F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))
        return rows.select("id", "v", place, F.explode(others).alias(other))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(candidates):
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "id", "score")})
        width = int(max(queries["v"].map(len).max(), candidates["v"].map(len).max()))
        (asked, q), (ids, c) = _matrix(queries, width), _matrix(candidates, width)
        if width * float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) < 2.0**53:
            q, c = q.astype(float), c.astype(float)  # still exact, and faster
        left = remainders(c)
        found = [best_of_block(ids, c, left, own, q[:, i], k) for i, own in enumerate(asked)]
        return pd.DataFrame({
            "query_id": np.repeat(asked, [len(x[0]) for x in found]),
            "id": np.concatenate([x[0] for x in found]),
            "score": np.concatenate([x[1] for x in found]).astype("int64"),
        })

    queries = dealt(usable.where("asks"), "qb", query_blocks, "cb", candidate_blocks).groupBy("qb", "cb")
    candidates = dealt(usable, "cb", candidate_blocks, "qb", query_blocks).groupBy("qb", "cb")
    best = queries.cogroup(candidates).applyInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )
