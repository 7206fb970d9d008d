"""Device-hit dashboards and the same-day conversion funnels over page hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.operators import dashboard as dash
from cumulus.operators import funnel
from cumulus.plans.common import VALID_HITS_CTE, hits, store_for
from cumulus.sources import TableStore, read_source
from cumulus.sources.schemas import DEVICE_HITS_DASHBOARD

TABLE = "device_hits_dashboard"
FULL_LEVEL = "os_type___device_type___browser_type"


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    # every row with a known device is a hit: user and event time are not checked
    return dash.device_hit_counts(read_source(spark, data_dir, "web_events"),
                                  read_source(spark, data_dir, "devices"))


def device_hits_dashboard(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Hits by OS, device and browser together and each alone, materialised by level."""
    store = store_for(spark, TABLE, store)
    store.replace(dash.grouping_sets_dashboard(_counts(spark, data_dir)), TABLE, partition_by="aggregation_level")
    return store.read(TABLE, DEVICE_HITS_DASHBOARD)


def device_hits_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits by every combination of OS, device and browser, grand total included."""
    return dash.cube_dashboard(_counts(spark, data_dir))


def device_hits_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits rolled up from OS to device to browser, with subtotals and grand total."""
    return dash.rollup_dashboard(_counts(spark, data_dir))


def dashboard_slice(spark: SparkSession, data_dir: str, level: str = FULL_LEVEL,
                    store: TableStore | None = None) -> DataFrame:
    """One level read back from the materialised dashboard (a pruned partition)."""
    store = store_for(spark, TABLE, store)
    if not store.exists(TABLE):
        device_hits_dashboard(spark, data_dir, store)
    return dash.dashboard_slice(store.read(TABLE, DEVICE_HITS_DASHBOARD), level)


def signup_funnel(spark: SparkSession, data_dir: str, target: str = "/signup", min_hits: int = 300) -> DataFrame:
    """Same-day funnel from each landing url to the signup page."""
    return funnel.funnel_conversion(hits(spark, data_dir), target, min_hits)


def two_step_funnel(spark: SparkSession, data_dir: str, source: str = "/", target: str = "/signup",
                    min_hits: int = 300) -> DataFrame:
    """Conversion from one chosen page to another within the same day."""
    return funnel.funnel_two_step(hits(spark, data_dir), source, target, min_hits)


def daily_signup_funnel(spark: SparkSession, data_dir: str, target: str = "/signup", min_hits: int = 0) -> DataFrame:
    """The same-day signup funnel per day."""
    return funnel.funnel_conversion(hits(spark, data_dir), target, min_hits, by_day=True)


# Reference SQL (DuckDB) -------------------------------------------------------

_COUNTS_CTE = """
WITH d AS (SELECT DISTINCT device_id, COALESCE(os_type, 'Unknown') AS os_type,
                  COALESCE(device_type, 'Unknown') AS device_type,
                  COALESCE(browser_type, 'Unknown') AS browser_type FROM devices),
h AS (SELECT d.os_type, d.device_type, d.browser_type FROM web_events e JOIN d ON e.device_id = d.device_id)"""


def _grouping_sql(clause: str) -> str:
    return _COUNTS_CTE + f"""
SELECT CASE WHEN grouping(os_type) + grouping(device_type) + grouping(browser_type) = 3 THEN '(overall)'
            ELSE concat_ws('___', CASE WHEN grouping(os_type) = 0 THEN 'os_type' END,
                                  CASE WHEN grouping(device_type) = 0 THEN 'device_type' END,
                                  CASE WHEN grouping(browser_type) = 0 THEN 'browser_type' END) END
         AS aggregation_level,
       CASE WHEN grouping(os_type) = 1 THEN '(overall)' ELSE os_type END AS os_type,
       CASE WHEN grouping(device_type) = 1 THEN '(overall)' ELSE device_type END AS device_type,
       CASE WHEN grouping(browser_type) = 1 THEN '(overall)' ELSE browser_type END AS browser_type,
       count(*) AS number_of_hits
FROM h GROUP BY {clause}"""


DEVICE_HITS_DASHBOARD_SQL = _grouping_sql(
    "GROUPING SETS ((os_type, device_type, browser_type), (os_type), (device_type), (browser_type))")
DEVICE_HITS_CUBE_SQL = _grouping_sql("CUBE (os_type, device_type, browser_type)")
DEVICE_HITS_ROLLUP_SQL = _grouping_sql("ROLLUP (os_type, device_type, browser_type)")
DASHBOARD_SLICE_SQL = (f"SELECT * FROM ({DEVICE_HITS_DASHBOARD_SQL}) "
                       f"WHERE aggregation_level = '{FULL_LEVEL}'")

_PAIRS_CTE = f"""
WITH {VALID_HITS_CTE},
fh AS (SELECT DISTINCT user_id, url, ts, event_date FROM valid_hits WHERE user_id IS NOT NULL),
pairs AS (SELECT a.user_id, a.event_date, a.url AS u, b.url AS v
          FROM fh a JOIN fh b ON a.user_id = b.user_id AND a.event_date = b.event_date AND b.ts > a.ts)"""

SIGNUP_FUNNEL_SQL = _PAIRS_CTE + """,
per_user AS (SELECT u, user_id, count(*) AS n, max(CASE WHEN v = '/signup' THEN 1 ELSE 0 END) AS s
             FROM pairs GROUP BY u, user_id)
SELECT u AS url, sum(n) AS num_of_hits, CAST(sum(s) AS DOUBLE) AS signed_up,
       100.0 * sum(s) / sum(n) AS pct_signed_up
FROM per_user GROUP BY u HAVING sum(n) > 300"""

DAILY_SIGNUP_FUNNEL_SQL = _PAIRS_CTE + """,
per_user AS (SELECT event_date, u, user_id, count(*) AS n,
                    max(CASE WHEN v = '/signup' THEN 1 ELSE 0 END) AS s
             FROM pairs GROUP BY event_date, u, user_id)
SELECT event_date, u AS url, sum(n) AS num_of_hits, CAST(sum(s) AS DOUBLE) AS signed_up,
       100.0 * sum(s) / sum(n) AS pct_signed_up
FROM per_user GROUP BY event_date, u HAVING sum(n) > 0"""

TWO_STEP_FUNNEL_SQL = _PAIRS_CTE + """
SELECT u AS url, count(*) AS num_of_hits, CAST(count(DISTINCT user_id) AS DOUBLE) AS signed_up,
       100.0 * count(DISTINCT user_id) / count(*) AS pct_signed_up
FROM pairs WHERE u = '/' AND v = '/signup' GROUP BY u HAVING count(*) > 300"""
