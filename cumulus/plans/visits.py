"""Jobs that follow visitors: sessions, logged-out hits, first sources and late-known users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.operators import acquisition, sessions
from cumulus.operators.cleaning import typed_hits
from cumulus.operators.funnel import funnel_hits
from cumulus.plans.common import VALID_HITS_CTE, hits
from cumulus.sources import read_source


def user_sessions(spark: SparkSession, data_dir: str, idle_seconds: int = 1800) -> DataFrame:
    """Sessions, their seconds and their pages for each user and day on which a session starts."""
    return sessions.user_sessions(funnel_hits(hits(spark, data_dir)), idle_seconds)


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where visitors go next from every page, and how often their visit ends there."""
    return sessions.page_flow(funnel_hits(hits(spark, data_dir)))


def logged_out_hit_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged-out hit with the user last seen on its device."""
    return sessions.last_seen_users(hits(spark, data_dir))


def signup_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and signups by the site that first brought each user in."""
    return acquisition.first_touch_sources(hits(spark, data_dir))


def daily_active_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each batch of late hits revised the active users of past days."""
    late = typed_hits(read_source(spark, data_dir, "late_hits"), "load_date")
    return acquisition.active_user_revisions(hits(spark, data_dir), late)


# Reference SQL (DuckDB) -------------------------------------------------------

USER_SESSIONS_SQL = f"""
WITH {VALID_HITS_CTE},
h AS (SELECT DISTINCT user_id, url, ts FROM valid_hits WHERE user_id IS NOT NULL),
marked AS (SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
           FROM h WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, url ROWS UNBOUNDED PRECEDING) AS session
             FROM (SELECT user_id, url, ts, max(starts) OVER (PARTITION BY user_id, ts)
                          * (row_number() OVER (PARTITION BY user_id, ts ORDER BY url) = 1)::INT AS starts FROM marked)),
s AS (SELECT user_id, session, min(ts) AS a, max(ts) AS b, count(*) AS pages FROM numbered GROUP BY ALL)
SELECT user_id, CAST(a AS DATE) AS session_date, count(*) AS sessions,
       sum(epoch_us(b) - epoch_us(a)) / 1e6 AS session_seconds, CAST(sum(pages) AS BIGINT) AS pages
FROM s GROUP BY ALL"""

LOGGED_OUT_HIT_USERS_SQL = f"""
WITH {VALID_HITS_CTE},
logins AS (SELECT device_id, ts, min(user_id) AS user_id FROM valid_hits
           WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY ALL)
SELECT h.device_id, h.url, h.ts AS event_time, l.user_id AS assigned_user_id
FROM (SELECT * FROM valid_hits WHERE user_id IS NULL) h
ASOF LEFT JOIN logins l ON h.device_id = l.device_id AND h.ts >= l.ts"""

SIGNUP_SOURCES_SQL = f"""
WITH {VALID_HITS_CTE},
h AS (SELECT user_id, ts, url, CASE WHEN referrer IS NULL THEN 'direct' WHEN NOT contains(referrer, '://') THEN 'other'
             ELSE lower(regexp_extract(substr(referrer, instr(referrer, '://') + 3), '^[^/?#]*')) END AS source
      FROM valid_hits WHERE user_id IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, source) AS place,
                  max(url = '/signup') OVER (PARTITION BY user_id) AS signed FROM h)
SELECT source, count(*) AS users, count(*) FILTER (WHERE signed) AS signed_up,
       100.0 * count(*) FILTER (WHERE signed) / count(*) AS pct_signed_up
FROM ranked WHERE place = 1 GROUP BY source"""

DAILY_ACTIVE_REVISIONS_SQL = f"""
WITH {VALID_HITS_CTE},
late AS (SELECT load_date, user_id, CAST(try_cast(event_time AS TIMESTAMP) AS DATE) AS event_date FROM late_hits
         WHERE regexp_matches(event_time, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?$')
           AND try_cast(event_time AS TIMESTAMP) IS NOT NULL),
loads AS (SELECT DATE '1900-01-01' AS load_date UNION SELECT load_date FROM late),
known AS (SELECT DISTINCT DATE '1900-01-01' AS load_date, user_id, event_date FROM valid_hits WHERE user_id IS NOT NULL
          UNION SELECT load_date, user_id, event_date FROM late WHERE user_id IS NOT NULL),
totals AS (SELECT l.load_date, k.event_date, count(DISTINCT k.user_id) AS active_users
           FROM loads l JOIN known k ON k.load_date <= l.load_date GROUP BY ALL),
changes AS (SELECT *, active_users - coalesce(lag(active_users) OVER (PARTITION BY event_date ORDER BY load_date), 0)
                      AS added_users FROM totals)
SELECT event_date, load_date, added_users, active_users FROM changes
WHERE added_users > 0 AND load_date > DATE '1900-01-01'"""

PAGE_FLOW_SQL = f"""
WITH {VALID_HITS_CTE},
h AS (SELECT DISTINCT user_id, url, ts FROM valid_hits WHERE user_id IS NOT NULL),
n AS (SELECT url, CASE WHEN lead(ts) OVER w - ts < INTERVAL 30 MINUTE THEN lead(url) OVER w END AS next_url
      FROM h WINDOW w AS (PARTITION BY user_id ORDER BY ts, url))
SELECT url, next_url, count(*) AS hits, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY url) AS pct
FROM n GROUP BY url, next_url"""
