import datetime as dt

import pytest

from cumulus.operators import acquisition, sessions
from cumulus.plans import visits as plans
from tests.reference import assert_same_rows

CASES = [
    (plans.user_sessions, plans.USER_SESSIONS_SQL),
    (plans.logged_out_hit_users, plans.LOGGED_OUT_HIT_USERS_SQL),
    (plans.page_flow, plans.PAGE_FLOW_SQL),
    (plans.signup_sources, plans.SIGNUP_SOURCES_SQL),
    (plans.daily_active_revisions, plans.DAILY_ACTIVE_REVISIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


HITS = "user_id long, device_id long, referrer string, url string, event_time timestamp_ntz, event_date date"


def _hits(spark, rows):
    return spark.createDataFrame([(user, device, referrer, url, dt.datetime.fromisoformat(at), dt.date.fromisoformat(at[:10]))
                                  for user, device, referrer, url, at in rows], HITS)


def test_session_ends_after_exactly_half_an_hour_and_crosses_midnight(spark):
    at = ["2023-01-01 23:40:00", "2023-01-02 00:09:59.999999", "2023-01-02 00:39:59.999999", "2023-01-02 00:59:00.5"]
    got = sessions.user_sessions(_hits(spark, [(1, None, None, "/", t) for t in at])).collect()
    assert sorted(map(tuple, got)) == [(1, dt.date(2023, 1, 1), 1, 1799.999999, 2), (1, dt.date(2023, 1, 2), 1, 1140.500001, 2)]


def test_latest_user_of_a_device(spark):
    rows = [(7, 1, None, "/a", "2023-01-01 10:00:00"), (None, 1, None, "/b", "2023-01-01 10:00:00"),
            (5, 1, None, "/c", "2023-01-01 10:30:00"), (4, 1, None, "/c", "2023-01-01 10:30:00"),
            (None, 1, None, "/d", "2023-01-03 09:00:00"), (None, 1, None, "/d", "2023-01-03 09:00:00"),
            (9, 1, None, "/e", "2023-01-03 09:00:01"), (None, 2, None, "/f", "2023-01-03 09:00:00"),
            (8, None, None, "/g", "2023-01-01 10:00:00"), (None, None, None, "/h", "2023-01-02 10:00:00")]
    got = sorted((r.url, r.assigned_user_id or 0) for r in sessions.last_seen_users(_hits(spark, rows)).collect())
    assert got == [("/b", 7), ("/d", 4), ("/d", 4), ("/f", 0), ("/h", 0)]


def test_first_source_settles_ties_by_name(spark):
    rows = [(1, None, "https://B.example/x", "/", "2023-01-01 10:00:00"), (1, None, "//a", "/signup", "2023-01-01 10:00:00"),
            (1, None, None, "/", "2023-01-01 10:00:01"), (2, None, "x://?q=://c", "/signup ", "2023-01-01 10:00:00")]
    got = sorted(map(tuple, acquisition.first_touch_sources(_hits(spark, rows)).collect()))
    assert got == [("", 1, 0, 0.0), ("b.example", 1, 1, 100.0)]


def test_page_flow_reads_the_hits_once(spark, sf0001):
    df = plans.page_flow(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
