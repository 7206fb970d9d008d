import datetime as dt

import pytest
from cumulus.plans import activity as plans
from tests.reference import assert_same_rows

CASES = [
    (plans.daily_user_browser_activity, plans.DAILY_USER_BROWSER_ACTIVITY_SQL),
    (plans.user_devices_cumulated_backfill, plans.USER_DEVICES_CUMULATED_BACKFILL_SQL),
    (plans.user_devices_cumulated_step, plans.USER_DEVICES_CUMULATED_STEP_SQL),
    (plans.activity_bitmask_flags, plans.ACTIVITY_BITMASK_FLAGS_SQL),
    (plans.activity_bitmask_variant, plans.ACTIVITY_BITMASK_VARIANT_SQL),
    (plans.bitmask_decode, plans.BITMASK_DECODE_SQL),
    (plans.weekly_full_activity, plans.WEEKLY_FULL_ACTIVITY_SQL),
    (plans.host_activity_bitmask, plans.HOST_ACTIVITY_BITMASK_SQL),
    (plans.rolling_active_users, plans.ROLLING_ACTIVE_USERS_SQL),
    (plans.datelist_calendar_rows, plans.DATELIST_CALENDAR_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
