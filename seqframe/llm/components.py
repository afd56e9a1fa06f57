"""Connected components of a graph whose edges stay on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes of `edges` (columns a, b: long) with `component`, the smallest
    node they are linked to, directly or through others.

    Alternates two steps until the edges no longer change.  The first links
    each node's larger neighbours to its smallest one, the second each node
    and its smaller neighbours to the smallest.  Both keep the graph connected,
    and what remains are stars around each component's smallest node.  The
    minima combine before their shuffle, so a node with very many neighbours is
    no burden.  Each round reads a written table, so lost executors cost one
    round at most.  Self-links and repeated edges do no harm; no edges give no
    rows.
    """
    stars = cut_lineage(_down(edges.where("a <> b")))
    state = _fingerprint(stars)
    while True:
        stars = cut_lineage(_gather_smaller(_lift_larger(stars)))
        before, state = state, _fingerprint(stars)
        if state == before:
            break
    leaves = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return leaves.unionByName(roots)


def _down(edges: DataFrame) -> DataFrame:
    """Edges from the larger to the smaller node, once each."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _lift_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    # A larger neighbour of a node with smaller ones moves to the smallest.
    return edges.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(least, "a").select(
        F.col("larger").alias("a"), F.col("m").alias("b")
    ).distinct()


def _gather_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
