"""Typing, validation and de-duplication of raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions import EVENT_TIME_PATTERN, clean_browser, parse_event_time


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for sources whose rows equal in the key are copies."""
    return df.dropDuplicates(list(keys))


def typed_hits(web_events: DataFrame, *more: str) -> DataFrame:
    """Valid page hits with a parsed ``event_time``, its ``event_date`` and the columns ``more``.

    Exact repeats stay: downstream hit counts include them.  The layout test
    is a filter of its own, so the optimizer evaluates the regular expression
    once per row even after it pushes later conditions on the parsed time
    down to the scan; those conditions then repeat only the cheap cast.
    """
    ts = F.col("event_time").try_cast("timestamp_ntz")
    return (web_events.where(F.col("event_time").rlike(EVENT_TIME_PATTERN))
            .select("user_id", "device_id", "referrer", "host", "url", ts.alias("event_time"), *more)
            .where(F.col("event_time").isNotNull())
            .withColumn("event_date", F.to_date("event_time")))


def invalid_hits(web_events: DataFrame) -> DataFrame:
    """Source rows whose event time is not a valid timestamp, unchanged."""
    return web_events.where(parse_event_time("event_time").isNull())


def devices_dimension(devices: DataFrame) -> DataFrame:
    """One row per device with the crawler-normalised browser name."""
    return drop_copies(devices, ["device_id"]).withColumn(
        "browser_type_clean", clean_browser("browser_type"))


def device_browsers(devices: DataFrame) -> DataFrame:
    """``device_id -> browser_type`` with crawler names normalised."""
    return drop_copies(devices, ["device_id"]).select(
        "device_id", clean_browser("browser_type").alias("browser_type"))
