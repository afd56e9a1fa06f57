"""Global order without a single-partition window.

A DataFrame has no row order, yet many jobs need a row's position in some key
order: a document's character offset in the joined corpus, a review's rank in
a seeded shuffle, a sample's batch.  `Window.orderBy` without a partition
would pull every row into one task.  Instead:

1. give each row a bucket that never decreases as the order key grows
   (approximate quantiles of a number, boundaries sampled from strings, or a
   caller-supplied expression such as the high bits of a uniform hash);
2. number (or weight-sum) rows inside each bucket with a window partitioned by
   the bucket, so each window is about 1/n_buckets of the data;
3. total each bucket, prefix-sum that small table and join it back.

Step 3's table has one row per (group, bucket); adaptive execution broadcasts
it when its measured size is under the broadcast threshold and falls back to a
shuffle join when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_BUCKET = "_order_bucket"
_KEY = "_order_key"


def default_buckets(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(16, 4 * parts)


#: Keys sampled for each bucket of strings.
SAMPLED = 20


def string_buckets(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Add a bucket column that rises with the string `key`, in code-point order.

    Boundaries are keys of a random sample of SAMPLED * n_buckets rows, so buckets
    are about equally full however alike or unlike the strings are.  Which keys are
    drawn changes only the buckets, never the order.  A row finds its bucket among
    the square root of all boundaries first, then among those that follow.
    """
    sample = df.select(key).where(F.col(key).isNotNull()).orderBy(F.rand(17)).limit(SAMPLED * n_buckets)
    drawn = sorted((r[0] for r in sample.collect()), key=lambda k: k.encode("utf-8", "surrogatepass"))
    bounds = [drawn[i * len(drawn) // n_buckets] for i in range(1, n_buckets)] if drawn else []
    step = max(1, round(len(bounds) ** 0.5))

    def reached(some: Column) -> Column:
        return F.size(F.filter(some, lambda b: b <= F.col(key)))

    if not bounds:
        return df.withColumn(_BUCKET, F.lit(0))
    first = F.greatest(reached(F.lit(bounds[::step])) - 1, F.lit(0)) * step
    return df.withColumn(_BUCKET, first).withColumn(
        _BUCKET, F.col(_BUCKET) + reached(F.slice(F.lit(bounds), F.col(_BUCKET) + 1, F.lit(step)))
    )


def quantile_buckets(df: DataFrame, key: str, n_buckets: int | None = None) -> DataFrame:
    """Add a bucket column that rises with `key`, from approximate quantiles.

    Only the boundaries (at most n_buckets numbers, or a sample of strings) reach the driver.
    """
    n_buckets = n_buckets or default_buckets(df)
    if isinstance(df.schema[key].dataType, StringType):
        return string_buckets(df, key, n_buckets)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    numeric = F.col(key).cast("double")
    bounds = df.select(numeric.alias(_KEY)).approxQuantile(_KEY, probs, 1.0 / (4 * n_buckets))
    splits = [float("-inf")] + sorted(set(bounds)) + [float("inf")]
    keyed = df.withColumn(_KEY, numeric)
    if len(splits) < 3:
        return keyed.withColumn(_BUCKET, F.lit(0.0)).drop(_KEY)
    out = Bucketizer(splits=splits, inputCol=_KEY, outputCol=_BUCKET, handleInvalid="keep")
    return out.transform(keyed).drop(_KEY)


def with_ordinal(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    weight: str | Column | None = None,
    out: str = "ordinal",
    bucket: Column | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Add `out`: the row's 0-based position in `order_by` order within
    `partition_by`, or with `weight` the sum of weights of all earlier rows
    (a character offset when the weight is a length).

    `order_by` must make rows unique within a group for a repeatable result.
    `bucket`, if given, must never decrease as `order_by[0]` grows.
    """
    order_by, partition_by = list(order_by), list(partition_by)
    if bucket is None:
        staged = quantile_buckets(df, order_by[0], n_buckets)
    else:
        staged = df.withColumn(_BUCKET, bucket)
    w_value = F.lit(1).cast("long") if weight is None else (
        weight if isinstance(weight, Column) else F.col(weight)
    ).cast("long")
    staged = staged.withColumn("_order_w", w_value)

    inner = Window.partitionBy(*partition_by, _BUCKET).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = staged.withColumn("_order_local", F.sum("_order_w").over(inner) - F.col("_order_w"))

    totals = staged.groupBy(*partition_by, _BUCKET).agg(F.sum("_order_w").alias("_order_total"))
    across = Window.partitionBy(*partition_by).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bases = totals.withColumn(
        "_order_base", F.coalesce(F.sum("_order_total").over(across), F.lit(0)).cast("long")
    ).drop("_order_total")

    joined = local.join(bases, on=[*partition_by, _BUCKET], how="inner")
    return joined.withColumn(out, (F.col("_order_base") + F.col("_order_local")).cast("long")).drop(
        _BUCKET, "_order_w", "_order_local", "_order_base"
    )


def hash_bucket(h: Column, bits: int = 52, n_bits: int = 16) -> Column:
    """Bucket from the top `n_bits` of a uniform `bits`-bit hash value.

    Small tables fill about as many buckets as they have rows; with 16 bits, a hundred
    thousand million rows leave fewer than two million for each.
    """
    return F.shiftright(h, bits - n_bits)


def slice_rows(df: DataFrame, order_by: Sequence[str], start: int, stop: int) -> DataFrame:
    """Rows at 0-based positions [start, stop) of `order_by` order; a width
    of one is a point lookup."""
    ranked = with_ordinal(df, order_by, out="_pos")
    return ranked.where((F.col("_pos") >= start) & (F.col("_pos") < stop)).drop("_pos")
