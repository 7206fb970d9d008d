"""Growth-accounting and retention jobs over page hits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import growth as gr
from cumulus.plans.common import VALID_HITS_CTE, as_date, computed_once, hits, last_value, store_for
from cumulus.sources import TableStore
from cumulus.sources.schemas import USERS_GROWTH_ACCOUNTING

TABLE = "users_growth_accounting"
DEFAULT_STEP_DAY = "2023-01-10"


def _user_days(spark: SparkSession, data_dir: str, through=None) -> DataFrame:
    """Distinct active days per user; the hits are read once however often the result is used."""
    return computed_once(gr.user_activity_days(hits(spark, data_dir, through)))


def _end(user_days: DataFrame, through):
    return as_date(through) if through is not None else last_value(user_days, "active_date")


def daily_user_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page hits per user and day."""
    return gr.daily_hit_counts(hits(spark, data_dir))


def growth_rows(spark: SparkSession, data_dir: str, through=None, churn_first: bool = False,
                by_span: bool = False) -> DataFrame:
    """Growth-accounting rows for every user and day (not written)."""
    user_days = _user_days(spark, data_dir, through)
    return gr.growth_accounting_backfill(user_days, _end(user_days, through), churn_first=churn_first, by_span=by_span)


def growth_accounting_backfill(spark: SparkSession, data_dir: str, through=None,
                               store: TableStore | None = None) -> DataFrame:
    """The daily growth-accounting table, one partition per date."""
    store = store_for(spark, TABLE, store)
    store.replace_partitions(growth_rows(spark, data_dir, through, by_span=True), TABLE, "date", gathered=True)
    return store.read(TABLE, USERS_GROWTH_ACCOUNTING)


def advance_growth(store: TableStore, today: DataFrame, history: DataFrame, day) -> None:
    """Write the rows of ``day`` from the stored rows of the day before.

    ``today`` holds the users active on the day.  ``history``, the activity of
    earlier days, is only read to seed a table that lacks the day before.
    """
    day = as_date(day)
    prev_day = day - dt.timedelta(days=1)
    if str(prev_day) not in store.partition_values(TABLE, "date"):
        store.replace_partitions(gr.growth_accounting_backfill(history, prev_day, since=prev_day), TABLE, "date")
    previous = store.read_partition(TABLE, USERS_GROWTH_ACCOUNTING, "date", prev_day)
    step = gr.growth_accounting_step(previous, today, day).checkpoint()
    store.replace_partitions(step, TABLE, "date")


def growth_accounting_step(spark: SparkSession, data_dir: str, day: str = DEFAULT_STEP_DAY,
                           store: TableStore | None = None) -> DataFrame:
    """Advance the growth-accounting table by one day."""
    store = store_for(spark, TABLE, store)
    user_days = _user_days(spark, data_dir, day)
    advance_growth(store, user_days.where(F.col("active_date") == F.lit(as_date(day))), user_days, day)
    return store.read_partition(TABLE, USERS_GROWTH_ACCOUNTING, "date", as_date(day))


def weekly_growth_churn_variant(spark: SparkSession, data_dir: str, through=None) -> DataFrame:
    """Weekly state with the churn branch tested first."""
    return growth_rows(spark, data_dir, through, churn_first=True).select(
        "user_id", "date", "weekly_active_state")


def cohort_retention(spark: SparkSession, data_dir: str, through=None) -> DataFrame:
    """Active share by date, signup weekday and days since signup.

    Computed from active days directly; it equals grouping the growth rows
    (``operators.growth.cohort_retention``) without building them.
    """
    user_days = _user_days(spark, data_dir, through)
    return gr.cohort_retention_from_days(user_days, _end(user_days, through))


def lifecycle_state_counts(spark: SparkSession, data_dir: str, through=None) -> DataFrame:
    """Users per day and daily lifecycle state."""
    return gr.lifecycle_state_counts(growth_rows(spark, data_dir, through))


def cohort_retention_curve(spark: SparkSession, data_dir: str, through=None) -> DataFrame:
    """Share of each first-day cohort active N days later."""
    user_days = _user_days(spark, data_dir, through)
    return gr.retention_curve(user_days, _end(user_days, through))


# Reference SQL (DuckDB) -------------------------------------------------------

def _growth_cte(where: str = "TRUE") -> str:
    return f"""
WITH {VALID_HITS_CTE},
firsts AS (SELECT user_id, min(active_date) AS f FROM user_days GROUP BY user_id),
e AS (SELECT max(active_date) AS hi FROM user_days),
grid AS (SELECT user_id, f, CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                                       INTERVAL 1 DAY)) AS DATE) AS t
         FROM firsts, e),
rows AS (
  SELECT g.user_id, g.f, g.t, list_sort(list(u.active_date)) AS dates_active,
         max(u.active_date) AS last_active,
         max(u.active_date) FILTER (WHERE u.active_date < g.t) AS l,
         bool_or(u.active_date = g.t) AS active
  FROM grid g JOIN user_days u ON u.user_id = g.user_id AND u.active_date <= g.t
  WHERE {where}
  GROUP BY g.user_id, g.f, g.t),
growth AS (
  SELECT user_id, f AS first_active_date, last_active AS last_active_date,
         CASE WHEN t = f THEN 'New' WHEN active AND l = t - 1 THEN 'Retained'
              WHEN active THEN 'Resurrected' WHEN l = t - 1 THEN 'Churned' ELSE 'Stale' END
           AS daily_active_state,
         CASE WHEN t = f THEN 'New' WHEN l >= t - 8 THEN 'Retained'
              WHEN active THEN 'Resurrected' ELSE 'Stale' END AS weekly_active_state,
         CASE WHEN t = f THEN 'New' WHEN NOT active AND l = t - 8 THEN 'Churned'
              WHEN l >= t - 8 THEN 'Retained' WHEN active THEN 'Resurrected' ELSE 'Stale' END
           AS weekly_churn_first_state,
         dates_active, t AS date
  FROM rows)"""


_GROWTH_COLUMNS = ("user_id, first_active_date, last_active_date, daily_active_state, "
                   "weekly_active_state, dates_active, date")

DAILY_USER_ACTIVITY_COUNTS_SQL = f"""
WITH {VALID_HITS_CTE}
SELECT CAST(user_id AS VARCHAR) AS user_id, event_date AS today_date, count(*) AS hits
FROM valid_hits WHERE user_id IS NOT NULL GROUP BY ALL"""

GROWTH_ACCOUNTING_BACKFILL_SQL = _growth_cte() + f" SELECT {_GROWTH_COLUMNS} FROM growth"

GROWTH_ACCOUNTING_STEP_SQL = (_growth_cte("g.t = DATE '2023-01-10'")
                              + f" SELECT {_GROWTH_COLUMNS} FROM growth")

WEEKLY_GROWTH_CHURN_VARIANT_SQL = _growth_cte() + """
SELECT user_id, date, weekly_churn_first_state AS weekly_active_state FROM growth"""

COHORT_RETENTION_SQL = _growth_cte() + """
, g AS (
  SELECT date, CAST(dayofweek(first_active_date) AS INTEGER) AS first_active_dow,
         CAST(date - first_active_date AS INTEGER) AS days_since_signup,
         count(*) FILTER (WHERE daily_active_state IN ('New', 'Retained', 'Resurrected')) AS a,
         count(*) AS n
  FROM growth GROUP BY ALL)
SELECT date, first_active_dow, days_since_signup, CAST(a AS FLOAT) AS active_count,
       CAST(CAST((20000 * a + n) // (2 * n) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS pct_active
FROM g"""

LIFECYCLE_STATE_COUNTS_SQL = _growth_cte() + """
SELECT date, daily_active_state, count(*) AS users FROM growth GROUP BY ALL"""

COHORT_RETENTION_CURVE_SQL = f"""
WITH {VALID_HITS_CTE},
firsts AS (SELECT user_id, min(active_date) AS f FROM user_days GROUP BY user_id),
e AS (SELECT max(active_date) AS hi FROM user_days),
sizes AS (SELECT f, count(*) AS n FROM firsts GROUP BY f),
grid AS (SELECT f, n, CAST(unnest(range(0, CAST(hi - f AS BIGINT) + 1)) AS INTEGER) AS k FROM sizes, e),
act AS (SELECT fi.f, CAST(u.active_date - fi.f AS INTEGER) AS k, count(*) AS a
        FROM user_days u JOIN firsts fi USING (user_id) GROUP BY ALL)
SELECT g.f AS first_active_date, g.k AS days_since_signup, g.n AS cohort_size,
       COALESCE(act.a, 0) AS active_users,
       CAST(CAST((20000 * COALESCE(act.a, 0) + g.n) // (2 * g.n) AS DECIMAL(18, 0)) * 0.01
            AS DECIMAL(5, 2)) AS pct_active
FROM grid g LEFT JOIN act ON act.f = g.f AND act.k = g.k"""
