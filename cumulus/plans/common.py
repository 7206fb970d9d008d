"""Shared pieces of the jobs: source frames, defaults and run folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import activity as act
from cumulus.operators.cleaning import typed_hits
from cumulus.session import run_folder, shared_root
from cumulus.sources import TableStore, read_source


def store_for(spark: SparkSession, job: str, store: TableStore | None = None) -> TableStore:
    """The given store, or a fresh one for this run of ``job``."""
    return store if store is not None else TableStore(spark, run_folder(spark, job))


def hits(spark: SparkSession, data_dir: str, through=None) -> DataFrame:
    """Valid, typed page hits of the folder's ``web_events``, up to the day ``through`` if given.

    Valid event times sort as text, so the bound is a plain comparison that
    reaches the Parquet scan.
    """
    raw = read_source(spark, data_dir, "web_events")
    if through is not None:
        raw = raw.where(F.col("event_time") < (as_date(through) + dt.timedelta(days=1)).isoformat())
    return typed_hits(raw)


def pair_activity(spark: SparkSession, data_dir: str, through=None) -> DataFrame:
    """Distinct active ``(user_id, browser_type, active_date)``."""
    return act.daily_user_activity(hits(spark, data_dir, through), read_source(spark, data_dir, "devices"))


def computed_once(df: DataFrame) -> DataFrame:
    """The frame checkpointed to the shared folder, for small results that several steps read."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def last_value(df: DataFrame, column: str):
    """Largest value of a column (one scalar back to the driver)."""
    return df.agg(F.max(column)).first()[0]


def first_value(df: DataFrame, column: str):
    return df.agg(F.min(column)).first()[0]


# Reference SQL (DuckDB) shared by the query checks: the valid hits of
# ``web_events`` with their day, and devices with normalised browser names.
VALID_HITS_CTE = r"""
valid_hits AS (
  SELECT *, CAST(try_cast(event_time AS TIMESTAMP) AS DATE) AS event_date,
         try_cast(event_time AS TIMESTAMP) AS ts
  FROM web_events
  WHERE regexp_matches(event_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
    AND try_cast(event_time AS TIMESTAMP) IS NOT NULL
),
dev AS (
  SELECT DISTINCT device_id, replace(browser_type, ') Bot', 'Bot') AS browser_type FROM devices
),
pair_days AS (
  SELECT DISTINCT CAST(h.user_id AS VARCHAR) AS user_id, dev.browser_type, h.event_date AS active_date
  FROM valid_hits h LEFT JOIN dev ON h.device_id = dev.device_id
  WHERE h.user_id IS NOT NULL
),
user_days AS (
  SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, event_date AS active_date
  FROM valid_hits WHERE user_id IS NOT NULL
)"""
