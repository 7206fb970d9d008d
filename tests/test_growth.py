import datetime as dt

import pytest
from cumulus.plans import growth as plans
from tests.reference import assert_same_rows

CASES = [
    (plans.daily_user_activity_counts, plans.DAILY_USER_ACTIVITY_COUNTS_SQL),
    (plans.growth_accounting_backfill, plans.GROWTH_ACCOUNTING_BACKFILL_SQL),
    (plans.growth_accounting_step, plans.GROWTH_ACCOUNTING_STEP_SQL),
    (plans.weekly_growth_churn_variant, plans.WEEKLY_GROWTH_CHURN_VARIANT_SQL),
    (plans.cohort_retention, plans.COHORT_RETENTION_SQL),
    (plans.lifecycle_state_counts, plans.LIFECYCLE_STATE_COUNTS_SQL),
    (plans.cohort_retention_curve, plans.COHORT_RETENTION_CURVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def _days(spark, *days):
    return spark.createDataFrame([("u", dt.date(2023, 1, d)) for d in days], "user_id string, active_date date")
