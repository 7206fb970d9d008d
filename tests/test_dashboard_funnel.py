import datetime as dt

import pytest
from pyspark.sql import functions as F

from cumulus.operators import dashboard as dash
from cumulus.operators import funnel
from cumulus.plans import dashboard as plans
from tests.reference import assert_same_rows

CASES = [
    (plans.device_hits_dashboard, plans.DEVICE_HITS_DASHBOARD_SQL),
    (plans.device_hits_cube, plans.DEVICE_HITS_CUBE_SQL),
    (plans.device_hits_rollup, plans.DEVICE_HITS_ROLLUP_SQL),
    (plans.dashboard_slice, plans.DASHBOARD_SLICE_SQL),
    (plans.signup_funnel, plans.SIGNUP_FUNNEL_SQL),
    (plans.two_step_funnel, plans.TWO_STEP_FUNNEL_SQL),
    (plans.daily_signup_funnel, plans.DAILY_SIGNUP_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", [CASES[0], CASES[4], CASES[6]], ids=["dashboard", "funnel", "daily"])
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_every_level_sums_to_the_same_total(spark, sf001):
    totals = (plans.device_hits_cube(spark, sf001).groupBy("aggregation_level")
              .agg(F.sum("number_of_hits").alias("t")).select("t").distinct().count())
    assert totals == 1


def test_null_os_is_unknown_then_rolled_up(spark):
    events = spark.createDataFrame([(1,)], "device_id bigint")
    devices = spark.createDataFrame([(1, None, "Mac", "Safari")],
                                    "device_id bigint, os_type string, device_type string, browser_type string")
    rows = dash.grouping_sets_dashboard(dash.device_hit_counts(events, devices)).collect()
    assert len(rows) == 4
    assert sorted(r.os_type for r in rows) == ["(overall)", "(overall)", "Unknown", "Unknown"]


def test_funnel_pairs_and_equal_times(spark):
    t = dt.datetime(2023, 1, 1, 10, 0, 0)
    rows = [(1, "/", t), (1, "/a", t + dt.timedelta(seconds=1)), (1, "/signup", t + dt.timedelta(minutes=5)),
            (2, "/", t), (2, "/signup", t)]  # equal times never pair
    hits = spark.createDataFrame(rows, "user_id bigint, url string, event_time timestamp_ntz").withColumn(
        "event_date", F.to_date("event_time"))
    out = {r.url: r for r in funnel.funnel_conversion(hits, min_hits=0).collect()}
    assert (out["/"].num_of_hits, out["/"].signed_up, out["/"].pct_signed_up) == (2, 1.0, 50.0)
    assert (out["/a"].num_of_hits, out["/a"].signed_up, out["/a"].pct_signed_up) == (1, 1.0, 100.0)
    assert "/signup" not in out


@pytest.mark.parametrize("job", [plans.signup_funnel, plans.two_step_funnel, plans.daily_signup_funnel])
def test_funnels_read_the_hits_once(spark, sf0001, job):
    df = job(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
