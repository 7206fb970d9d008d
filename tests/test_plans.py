"""Physical-plan properties: built-in expressions only, no cartesian products, few shuffles."""

import pytest

from cumulus.operators import scd
from cumulus.plans import activity, actors, approx, dashboard, graph, growth, ingest, players

JOBS = [
    activity.daily_user_browser_activity, activity.activity_bitmask_flags, activity.rolling_active_users,
    activity.datelist_calendar_rows, activity.host_activity_bitmask, growth.cohort_retention,
    growth.cohort_retention_curve, players.player_scoring_tiers, players.scd_range_audit,
    actors.actor_quality_tiers, dashboard.device_hits_cube, dashboard.signup_funnel, dashboard.two_step_funnel,
    graph.player_pair_edges, graph.plays_for_edges, graph.teammate_opponent_comparison,
    graph.player_team_rates, graph.team_season_records, graph.game_score_reconciliation,
    ingest.source_key_violations, ingest.orphan_device_events, approx.approx_daily_unique_users,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_scd_backfill_shuffles_once(spark):
    snaps = spark.createDataFrame([("k", p, "A") for p in range(1, 5)], "k string, p int, v string")
    df = scd.scd2_backfill(snaps, ["k"], "p", ["v"], through=4)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 1, final


def test_filters_reach_the_scan(spark, sf0001):
    df = dashboard.signup_funnel(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "IsNotNull(user_id)" in pushed
    assert "ReadSchema: struct<user_id:bigint,url:string,event_time:string>" in plan


@pytest.mark.parametrize("job", [activity.activity_bitmask_variant, activity.weekly_full_activity,
                                 activity.datelist_calendar_rows])
def test_snapshots_scan_no_later_days(spark, sf0001, job):
    assert "LessThan(event_time,2023-02-01)" in _plan(job(spark, sf0001, as_of="2023-01-31"))


@pytest.mark.parametrize("job", [growth.cohort_retention, growth.lifecycle_state_counts, activity.rolling_active_users,
                                 activity.host_activity_bitmask])
def test_results_do_not_scan_the_hits_again(spark, sf0001, job):
    assert "web_events" not in _plan(job(spark, sf0001))


@pytest.mark.parametrize("job", [graph.player_max_points, graph.teammate_opponent_comparison, graph.player_team_rates])
def test_graph_analyses_read_typed_columns(spark, sf0001, job):
    assert "json" not in _plan(job(spark, sf0001))


def test_orphans_are_found_in_one_pass(spark, sf0001):
    assert _plan(ingest.orphan_device_events(spark, sf0001)).count("web_events.parquet") == 1
