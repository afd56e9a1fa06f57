"""Compare a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = [
    "corpus_docs", "reviews", "wordpieces", "checkpoints", "model_tensors", "prompts",
    "train_runs", "batch_log", "source_files", "archives", "embeddings",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return out


def _sort_key(row):
    def coarse(v):
        if isinstance(v, float):
            return round(v, 3)
        if isinstance(v, tuple):
            return tuple(coarse(x) for x in v)
        return v
    return repr(tuple(coarse(v) for v in row))


def close(a, b) -> bool:
    """Equal, with doubles compared to a relative tolerance of 1e-9."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df):
    cols = df.columns
    return cols, sorted(rows_of([r.asDict() for r in df.collect()], cols), key=_sort_key)


def duck_rows(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return sorted(rows_of(recs, cols), key=_sort_key)


def assert_same(df, con, sql):
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        if not close(a, b):
            diffs = [
                f"{c}: spark={_short(x)} duck={_short(y)}"
                for c, x, y in zip(cols, a, b) if not close(x, y)
            ]
            raise AssertionError(f"row {i} differs: " + "; ".join(diffs))


def _short(v, n=160):
    r = repr(v)
    return r if len(r) <= n else r[:n] + "..."
