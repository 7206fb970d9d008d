"""Approximate aggregates with bounded error.

All of them merge partial results map-side, so a hot key (one host, one
busy day) never funnels raw rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct count estimate per key with a mergeable HLL sketch.

    Small cardinalities are held exactly by the sketch's list mode.
    """
    return (df.where(F.col(column).isNotNull()).groupBy(*keys)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).alias("approx_users")))


def approx_quantiles(df: DataFrame, keys: Sequence[str], column: str, probabilities: Sequence[float],
                     names: Sequence[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quantile estimates per key; each returned value is one of the inputs."""
    q = F.percentile_approx(column, list(probabilities), accuracy)
    grouped = df.groupBy(*keys).agg(F.count(column).alias("n"), q.alias("_q"))
    return grouped.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_k(counts: DataFrame, partition: Sequence[str], value: str, order_tie: str, k: int = 10) -> DataFrame:
    """The ``k`` largest rows per partition, ranked 1..k (ties by ``order_tie``)."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc(), F.col(order_tie))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
