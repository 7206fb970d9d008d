"""Streaming jobs run over a folder's tables: each consumes the whole source once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.plans.common import store_for
from cumulus.sources import TableStore, read_source, source_path
from cumulus.streaming import jobs


def web_events_stream_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Stream page hits into the typed day-partitioned table with a quarantine."""
    return jobs.ingest_hits(spark, source_path(data_dir, "web_events"), store_for(spark, "stream_ingest", store))


def stream_daily_activity(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Distinct user, browser and day activity maintained from the hit stream."""
    return jobs.maintain_activity(spark, source_path(data_dir, "web_events"),
                                  read_source(spark, data_dir, "devices"),
                                  store_for(spark, "stream_activity", store))


def stream_device_hits(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Device hits dashboard maintained from the hit stream."""
    return jobs.maintain_device_hits(spark, source_path(data_dir, "web_events"),
                                     read_source(spark, data_dir, "devices"),
                                     store_for(spark, "stream_device_hits", store))


def stream_hourly_hits_watermarked(spark: SparkSession, data_dir: str,
                                   store: TableStore | None = None) -> DataFrame:
    """Hits per host and hour with a two-hour watermark."""
    return jobs.hourly_hits(spark, source_path(data_dir, "web_events"), store_for(spark, "stream_hourly", store))


def stream_growth_accounting(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Growth accounting maintained from the hit stream, restating days for late hits."""
    return jobs.maintain_growth(spark, source_path(data_dir, "web_events"), store_for(spark, "stream_growth", store))


def stream_game_details_dedupe(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Box-score lines deduplicated as they stream in."""
    return jobs.dedupe_lines(spark, source_path(data_dir, "game_details"), store_for(spark, "stream_dedupe", store))


# Reference SQL (DuckDB): a finished dedupe stream holds each distinct line once.
DISTINCT_GAME_DETAILS_SQL = "SELECT DISTINCT * FROM game_details"
