"""Activity-tracking jobs over page hits and devices.

Defaults follow the monthly report: the snapshot date is 2023-01-31, masks
cover the thirty days before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import activity as act
from cumulus.plans.common import VALID_HITS_CTE, as_date, computed_once, hits, last_value, pair_activity, store_for
from cumulus.sources import TableStore
from cumulus.sources.schemas import HOSTS_CUMULATED, USER_DEVICES_CUMULATED

DEFAULT_AS_OF = "2023-01-31"


def daily_user_browser_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user, browser and day triples on which users were active."""
    return pair_activity(spark, data_dir)


def user_devices_cumulated_backfill(spark: SparkSession, data_dir: str, through=None,
                                    store: TableStore | None = None) -> DataFrame:
    """All cumulative date-list snapshots, one partition per ``active_dt``."""
    store = store_for(spark, "user_devices_cumulated", store)
    activity = computed_once(pair_activity(spark, data_dir, through))
    end = as_date(through) if through is not None else last_value(activity, "active_date")
    store.replace_partitions(act.datelist_backfill(activity, end, by_span=True), "user_devices_cumulated", "active_dt",
                             gathered=True)
    return store.read("user_devices_cumulated", USER_DEVICES_CUMULATED)


def advance_datelists(store: TableStore, today: DataFrame, history: DataFrame, day) -> None:
    """Write the snapshot of ``day`` from the stored snapshot of the day before.

    ``today`` holds the active pairs of the day.  ``history``, the activity of
    earlier days, is only read when the day before was never written: the
    table is then seeded with a one-pass backfill of that day.
    """
    day = as_date(day)
    prev_day = day - dt.timedelta(days=1)
    name = "user_devices_cumulated"
    if str(prev_day) not in store.partition_values(name, "active_dt"):
        seed = act.datelist_backfill(history, prev_day, since=prev_day)
        store.replace_partitions(seed, name, "active_dt")
    previous = store.read_partition(name, USER_DEVICES_CUMULATED, "active_dt", prev_day)
    # The step reads the partition it sits next to; checkpointing first keeps
    # the write from reading its own output.
    step = act.datelist_step(previous, today.select(*act.PAIR), day).checkpoint()
    store.replace_partitions(step, name, "active_dt")


def user_devices_cumulated_step(spark: SparkSession, data_dir: str, day: str = DEFAULT_AS_OF,
                                store: TableStore | None = None) -> DataFrame:
    """Advance the date-list table by one day from the stored previous day."""
    store = store_for(spark, "user_devices_cumulated", store)
    activity = pair_activity(spark, data_dir, day)
    advance_datelists(store, activity.where(F.col("active_date") == F.lit(as_date(day))), activity, day)
    return store.read_partition("user_devices_cumulated", USER_DEVICES_CUMULATED, "active_dt", as_date(day))


def _snapshot(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    return act.datelists(pair_activity(spark, data_dir, as_of), as_date(as_of))


def activity_bitmask_flags(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                           store: TableStore | None = None) -> DataFrame:
    """Thirty-day masks and activity flags per user and browser, written as hosts_cumulated."""
    store = store_for(spark, "hosts_cumulated", store)
    flags = act.activity_flags(_snapshot(spark, data_dir, as_of), as_date(as_of))
    store.replace(flags, "hosts_cumulated")
    return store.read("hosts_cumulated", HOSTS_CUMULATED)


def activity_bitmask_variant(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                             width: int = 32, days: int = 30, order: str = "oldest_low") -> DataFrame:
    """Masks of chosen width, window and bit order."""
    return act.activity_mask(_snapshot(spark, data_dir, as_of), as_date(as_of), width, days, order)


def bitmask_decode(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The active dates encoded in each pair's thirty-day mask."""
    flags = act.activity_flags(_snapshot(spark, data_dir, as_of), as_date(as_of))
    return act.decode_masks(flags, as_date(as_of))


def weekly_full_activity(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Pairs active on each of the seven days before the date."""
    return act.weekly_full_activity(_snapshot(spark, data_dir, as_of), as_date(as_of))


def host_activity_bitmask(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Thirty-day traffic masks and flags per site host."""
    days = computed_once(act.host_days(hits(spark, data_dir, as_of)))
    end = as_date(as_of) if as_of is not None else last_value(days, "active_date")
    lists = (days.where(F.col("active_date") <= F.lit(end)).groupBy("host")
             .agg(F.collect_set("active_date").alias("dates_active")))
    return act.activity_flags(lists, end, keys=("host",))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users for every day."""
    user_days = (hits(spark, data_dir).where(F.col("user_id").isNotNull())
                 .select("user_id", F.col("event_date").alias("active_date")).distinct())
    return act.rolling_active_users(computed_once(user_days))


def datelist_calendar_rows(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each pair's date list against the 31-day calendar ending at the date."""
    return act.calendar_rows(_snapshot(spark, data_dir, as_of), as_date(as_of))


# Reference SQL (DuckDB) for the checks of these jobs --------------------------

DAILY_USER_BROWSER_ACTIVITY_SQL = f"WITH {VALID_HITS_CTE} SELECT * FROM pair_days"

USER_DEVICES_CUMULATED_BACKFILL_SQL = f"""
WITH {VALID_HITS_CTE},
firsts AS (SELECT user_id, browser_type, min(active_date) AS first_day FROM pair_days GROUP BY ALL),
e AS (SELECT max(active_date) AS hi FROM pair_days),
days AS (SELECT f.user_id, f.browser_type,
                CAST(unnest(generate_series(CAST(f.first_day AS TIMESTAMP), CAST(e.hi AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS DATE) AS active_dt
         FROM firsts f, e)
SELECT d.user_id, d.browser_type, d.active_dt,
       list_sort(list(p.active_date), 'DESC') AS dates_active
FROM days d JOIN pair_days p
  ON p.user_id = d.user_id AND p.browser_type IS NOT DISTINCT FROM d.browser_type
 AND p.active_date <= d.active_dt
GROUP BY ALL"""

USER_DEVICES_CUMULATED_STEP_SQL = f"""
WITH {VALID_HITS_CTE}
SELECT user_id, browser_type, DATE '2023-01-31' AS active_dt,
       list_sort(list(active_date), 'DESC') AS dates_active
FROM pair_days WHERE active_date <= DATE '2023-01-31' GROUP BY ALL"""

_MASK_CTE = f"""
WITH {VALID_HITS_CTE},
masks AS (
  SELECT user_id, browser_type,
         CAST(COALESCE(sum(CASE WHEN DATE '2023-01-31' - active_date BETWEEN 1 AND 30
                  THEN CAST(1 AS BIGINT) << (32 - (DATE '2023-01-31' - active_date)) END), 0) AS BIGINT) AS m
  FROM pair_days WHERE active_date <= DATE '2023-01-31' GROUP BY ALL)"""

ACTIVITY_BITMASK_FLAGS_SQL = _MASK_CTE + """
SELECT user_id, browser_type, m AS host_activity_datelist, m <> 0 AS dim_is_active_l30,
       (m & 4261412864) <> 0 AS dim_is_weekly_active, (m & 2147483648) <> 0 AS dim_is_yesterday_active
FROM masks"""

ACTIVITY_BITMASK_VARIANT_SQL = _MASK_CTE + " SELECT user_id, browser_type, m AS mask FROM masks"

BITMASK_DECODE_SQL = f"""
WITH {VALID_HITS_CTE}
SELECT user_id, browser_type, active_date FROM pair_days
WHERE DATE '2023-01-31' - active_date BETWEEN 1 AND 30"""

WEEKLY_FULL_ACTIVITY_SQL = f"""
WITH {VALID_HITS_CTE}
SELECT user_id, browser_type,
       CAST(count(*) FILTER (WHERE DATE '2023-01-31' - active_date BETWEEN 1 AND 7) AS INTEGER) AS active_days_l7,
       count(*) FILTER (WHERE DATE '2023-01-31' - active_date BETWEEN 1 AND 7) = 7 AS dim_is_active_every_day_l7
FROM pair_days WHERE active_date <= DATE '2023-01-31' GROUP BY ALL"""

HOST_ACTIVITY_BITMASK_SQL = f"""
WITH {VALID_HITS_CTE},
hd AS (SELECT DISTINCT host, event_date FROM valid_hits),
e AS (SELECT max(event_date) AS d FROM valid_hits),
masks AS (
  SELECT host, CAST(COALESCE(sum(CASE WHEN e.d - event_date BETWEEN 1 AND 30
                  THEN CAST(1 AS BIGINT) << (32 - (e.d - event_date)) END), 0) AS BIGINT) AS m
  FROM hd, e WHERE event_date <= e.d GROUP BY host)
SELECT host, m AS host_activity_datelist, m <> 0 AS dim_is_active_l30,
       (m & 4261412864) <> 0 AS dim_is_weekly_active, (m & 2147483648) <> 0 AS dim_is_yesterday_active
FROM masks"""

ROLLING_ACTIVE_USERS_SQL = f"""
WITH {VALID_HITS_CTE},
cal AS (SELECT CAST(unnest(generate_series(CAST(min(active_date) AS TIMESTAMP),
                       CAST(max(active_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
        FROM user_days)
SELECT c.date,
       count(DISTINCT u.user_id) FILTER (WHERE u.active_date = c.date) AS dau,
       count(DISTINCT u.user_id) FILTER (WHERE u.active_date > c.date - 7) AS wau,
       count(DISTINCT u.user_id) AS mau
FROM cal c LEFT JOIN user_days u ON u.active_date <= c.date AND u.active_date > c.date - 30
GROUP BY c.date"""

DATELIST_CALENDAR_ROWS_SQL = f"""
WITH {VALID_HITS_CTE},
pairs AS (SELECT DISTINCT user_id, browser_type FROM pair_days WHERE active_date <= DATE '2023-01-31'),
cal AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-01-31',
                                          INTERVAL 1 DAY)) AS DATE) AS calendar_date)
SELECT p.user_id, p.browser_type, c.calendar_date,
       CAST(DATE '2023-01-31' - c.calendar_date AS INTEGER) AS days_since,
       EXISTS (SELECT 1 FROM pair_days q WHERE q.user_id = p.user_id
               AND q.browser_type IS NOT DISTINCT FROM p.browser_type
               AND q.active_date = c.calendar_date) AS is_active
FROM pairs p, cal c"""
