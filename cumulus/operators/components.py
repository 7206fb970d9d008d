"""Connected components of an arbitrarily large link table.

Alternating star contraction: in every round each node points its larger
neighbours, then its smaller ones, at the smallest neighbour it knows.  Long
chains shorten by a factor per round instead of by one step, so the number of
rounds grows with the logarithm of the longest chain.  Only pairs of ids are
shuffled, minima are combined before the shuffle, and nothing but one count and
one checksum per round reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.session import shared_root


def link_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``component`` is the smallest node reachable through links in either
    direction.  Links with a null end and links of a node to itself join
    nothing, so nodes named only by such links are absent.
    """
    shared_root(links.sparkSession)
    pairs = (links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("parent"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("parent")))
             .distinct().checkpoint())
    before = _state(pairs)
    while before[0]:
        pairs = _small_star(_large_star(pairs)).checkpoint()
        now = _state(pairs)
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return pairs.select("node", F.col("parent").alias("component")).unionByName(roots)


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, parent))")).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour (or itself)."""
    both = pairs.unionByName(pairs.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    smallest = both.groupBy("node").agg(F.min("parent").alias("_m")).select(
        "node", F.least("node", "_m").alias("_m"))
    # Larger neighbours of a node are the pairs in which it is the parent.
    return (pairs.join(smallest.withColumnRenamed("node", "parent"), "parent")
            .select("node", F.col("_m").alias("parent")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    smallest = pairs.groupBy("node").agg(F.min("parent").alias("_m"))
    moved = (pairs.join(smallest, "node").where(F.col("parent") != F.col("_m"))
             .select(F.col("parent").alias("node"), F.col("_m").alias("parent")))
    return moved.unionByName(smallest.select("node", F.col("_m").alias("parent"))).distinct()
