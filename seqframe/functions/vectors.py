"""Array expressions for scores and vectors, evaluated in the JVM.

Only single-pass forms live here.  Spark evaluates an outer expression again for
every element that a lambda visits, so a row's statistics are bound once by
`with_value`.  Softmax and draws are in `functions.arrays`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once per row, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def has_bad_element(vec: Column) -> Column:
    """True when the array holds a null or NaN element."""
    return F.exists(vec, lambda x: x.isNull() | F.isnan(x))


def as_double_array(vec: Column) -> Column:
    return F.transform(vec, lambda x: x.cast("double"))


def array_sum(vec: Column) -> Column:
    return F.aggregate(vec, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length numeric arrays, in double."""
    return array_sum(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")))


def first_argmax(vec: Column) -> Column:
    """0-based index of the first largest element (null for an empty array)."""
    return (F.array_position(vec, F.array_max(vec)) - 1).cast("int")


def minmax_scale(vec: Column) -> Column:
    """Scale a vector to [0, 1] by its own minimum and maximum.

    A constant vector scales to zeros; an empty one stays empty; a null
    vector or one holding null or NaN gives null.
    """
    v = as_double_array(vec)
    ends = F.struct(v.alias("v"), F.array_min(v).alias("lo"), F.array_max(v).alias("hi"))
    scaled = with_value(ends, lambda e: F.transform(
        e["v"], lambda x: F.when(e["hi"] == e["lo"], F.lit(0.0)).otherwise((x - e["lo"]) / (e["hi"] - e["lo"]))
    ))
    return F.when(vec.isNull() | has_bad_element(vec), F.lit(None)).otherwise(scaled)


def log_sum_exp(vec: Column) -> Column:
    """ln(sum(exp(z))) computed stably in double."""
    v = as_double_array(vec)
    return with_value(F.struct(v.alias("v"), F.array_max(v).alias("top")), lambda e: (
        e["top"] + F.log(array_sum(F.transform(e["v"], lambda x: F.exp(x - e["top"]))))
    ))
