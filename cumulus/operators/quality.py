"""Integrity checks that stand in for primary keys and enum types.

Each check is a job that returns the offending rows; an empty result means
the data satisfies the constraint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions import WHOLE_NUMBER_PATTERN


def key_violations(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows, with how many distinct full rows they hold.

    Rows are first grouped by all their columns (so exact copies collapse
    map-side and NULLs compare as values), then by the key.
    """
    full = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return (full.groupBy(*keys)
            .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("row_count") >= 2)
            .select(F.lit(table).alias("table_name"), key_text.alias("key_text"), "row_count", "distinct_rows"))


def domain_violations(df: DataFrame, table: str, column: str, valid) -> DataFrame:
    """Values of ``column`` outside its domain, with their row counts (NULL is allowed)."""
    value = F.col(column)
    return (df.where(value.isNotNull() & ~valid(value))
            .groupBy(value.cast("string").alias("bad_value")).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "bad_value", "row_count"))


def in_set(values: Sequence):
    """Domain test: membership in a fixed list."""
    return lambda c: c.isin(*values)


def undrafted_or_number(c):
    """Domain test for draft fields: the word Undrafted or a whole number."""
    return (c == "Undrafted") | c.rlike(WHOLE_NUMBER_PATTERN)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of frames with the same columns."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def orphan_device_hits(hits: DataFrame, devices: DataFrame) -> DataFrame:
    """Hits per day whose device is missing (NULL) or unknown to the device table.

    Hits are reduced to ``(day, device, user)`` counts before the join, so it
    sees one row per device-day-user; one pass finds both reasons.
    """
    reduced = hits.groupBy("event_date", "device_id", "user_id").agg(F.count(F.lit(1)).alias("_hits"))
    known = devices.select("device_id").distinct().withColumn("_known", F.lit(True))
    reason = (F.when(F.col("device_id").isNull(), "null_device")
              .when(F.col("_known").isNull(), "unknown_device"))
    orphans = reduced.join(known, "device_id", "left").withColumn("reason", reason).where(F.col("reason").isNotNull())
    return orphans.groupBy("event_date", "reason").agg(
        F.sum("_hits").alias("hits"), F.countDistinct("user_id").alias("users"))

