"""Mixing the sources of a corpus to target weights by Poisson replication.

Each document is repeated a random number of times, drawn from a Poisson
distribution whose mean is its source's repetition rate: the source's target size
over its present size.  The draw inverts the distribution at a number hashed
from the document's id, so a rerun repeats the same documents, and neither the
order nor the partitioning of the input matters.  Copies are then shuffled over
the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqframe.session import cut_lineage

#: A document's size: its characters and one for its end, so that sources of
#: empty texts have a size too.
_SIZE = "char_length(coalesce(text, '')) + 1"


def source_sizes(docs: DataFrame) -> DataFrame:
    """One row per source: source and `size`, in characters."""
    return docs.groupBy("source").agg(F.sum(F.expr(_SIZE)).alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Target weights in proportion to size ** exponent: below 1, small sources gain."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, growth: float = 1.0) -> DataFrame:
    """source and `rate`, the mean number of times its documents are to occur.

    The mix is `growth` times as large as the corpus.  Sources without a weight, or
    with one of zero or less, get rate 0; weights need not add up to 1.
    """
    given = weights.groupBy(F.col("source").alias("of")).agg(F.sum("weight").alias("weight"))
    known = sizes.join(given, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")
    )
    all_size, all_weight = (known.agg(F.sum(c)).scalar() for c in ("size", "weight"))
    share = F.when(all_weight > 0, F.col("weight") / all_weight).otherwise(0.0)
    return known.select("source", (F.lit(growth) * all_size * share / F.col("size")).alias("rate"))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """source and `steps`: the chance of at most 0, 1, 2, ... repetitions.

    A draw u stands for as many repetitions as there are steps at or below u.
    The list ends where less than one in 10^15 draws would fall.
    """
    longest = F.ceil(F.col("rate") + 9 * F.sqrt("rate") + 20)
    terms = rates.select("source", "rate", F.explode(F.sequence(F.lit(0), longest.cast("int"))).alias("k"))
    upto = Window.partitionBy("source", "rate").orderBy("k")
    log_factorial = F.sum(F.when(F.col("k") > 0, F.log(F.col("k"))).otherwise(0.0)).over(upto)
    chance = F.when(F.col("rate") > 0, F.exp(F.col("k") * F.log("rate") - F.col("rate") - F.col("log_factorial")))
    chance = chance.otherwise(F.when(F.col("k") == 0, 1.0).otherwise(0.0))
    running = terms.withColumn("log_factorial", log_factorial).withColumn("chance", chance)
    running = running.select("source", "k", F.sum("chance").over(upto).alias("below"))
    return running.groupBy("source").agg(F.array_sort(F.collect_list("below")).alias("steps"))


def uniform(*key: Column | str, seed: int) -> Column:
    """A number in [0, 1) from the 53 high bits of a 64-bit hash."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(float(1 << 53))


def mix(docs: DataFrame, weights: DataFrame | None = None, growth: float = 1.0, seed: int = 7) -> DataFrame:
    """The documents of the mix: all columns of `docs`, a row for each repetition.

    docs: has doc_id, text and source.  weights: source and weight; without it,
    `tempered_weights`.  Null is a source like any other.  Rows that repeat a
    doc_id are drawn alike.  A source's rate is exact on average; its actual
    share varies as the draws do.  An empty corpus gives no rows.

    Only one shuffle moves texts: each copy goes to the partition that its hash
    names and is sorted by that hash there, which spreads the largest source over
    all of them.
    """
    sizes = cut_lineage(source_sizes(docs))
    rates = repetition_rates(sizes, tempered_weights(sizes) if weights is None else weights, growth)
    steps = cut_lineage(poisson_steps(rates))  # as a written table its size is known, and small ones are broadcast
    # The document travels as one column, whatever its own columns are called.
    drawn = docs.select(F.struct("*").alias("doc"), uniform("doc_id", seed=seed).alias("u")).join(
        steps, F.col("doc.source").eqNullSafe(F.col("source"))
    )
    times = F.size(F.filter("steps", lambda step: step <= F.col("u")))
    copies = drawn.select("doc", times.alias("times")).where("times > 0").select(
        "doc", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy")
    )
    placed = copies.withColumn("place", F.xxhash64(F.lit(seed), "copy", "doc.doc_id"))
    return placed.repartition("place").sortWithinPartitions("place").select("doc.*")
