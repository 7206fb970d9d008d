"""Multi-grain dashboards: several grouping levels in one table.

Hits are first counted per device (a map-side partial aggregate, so hot
devices collapse before the shuffle), joined to the device dimension, and
only then expanded into the grouping sets; the expansion therefore works on
one row per device, not per hit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.operators.cleaning import drop_copies

DIMENSIONS = ("os_type", "device_type", "browser_type")
ROLLED_UP = "(overall)"
UNKNOWN = "Unknown"
LEVEL_SEPARATOR = "___"

# The dashboard's grains: the full combination and each column alone.
DASHBOARD_SETS = (("os_type", "device_type", "browser_type"), ("os_type",), ("device_type",),
                  ("browser_type",))


def device_hit_counts(events: DataFrame, devices: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Hits per known device with its attributes (NULL attributes become ``Unknown``)."""
    per_device = (events.where(F.col("device_id").isNotNull())
                  .groupBy("device_id").agg(F.count(F.lit(1)).alias("hits")))
    attrs = drop_copies(devices, ["device_id"]).select(
        "device_id", *[F.coalesce(F.col(d), F.lit(UNKNOWN)).alias(d) for d in dims])
    return per_device.join(attrs, "device_id")


def _labelled(grouped: DataFrame, dims: Sequence[str]) -> DataFrame:
    names = F.concat_ws(LEVEL_SEPARATOR, *[F.when(F.col("_g_" + d) == 0, F.lit(d)) for d in dims])
    return grouped.select(
        F.when(names == "", F.lit(ROLLED_UP)).otherwise(names).alias("aggregation_level"),
        *[F.when(F.col("_g_" + d) == 1, F.lit(ROLLED_UP)).otherwise(F.col(d)).alias(d) for d in dims],
        "number_of_hits")


def _aggregates(dims: Sequence[str]):
    return [F.sum("hits").alias("number_of_hits"), *[F.grouping(d).alias("_g_" + d) for d in dims]]


def grouping_sets_dashboard(counts: DataFrame, sets: Sequence[Sequence[str]] = DASHBOARD_SETS,
                            dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Hits for each grouping set; the level label joins the grouped column names."""
    grouped = counts.groupingSets([list(s) for s in sets], *dims).agg(*_aggregates(dims))
    return _labelled(grouped, dims)


def cube_dashboard(counts: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Hits for every combination of the dimensions, grand total included."""
    return _labelled(counts.cube(*dims).agg(*_aggregates(dims)), dims)


def rollup_dashboard(counts: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Hits along the dimension hierarchy with subtotals and grand total."""
    return _labelled(counts.rollup(*dims).agg(*_aggregates(dims)), dims)


def dashboard_slice(dashboard: DataFrame, level: str) -> DataFrame:
    """One grain of a dashboard."""
    return dashboard.where(F.col("aggregation_level") == level)
