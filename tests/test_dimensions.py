import pytest

from cumulus.operators import cumulative as cum
from cumulus.operators import scd
from cumulus.plans import actors, players, teams
from cumulus.plans.common import store_for
from cumulus.sources.schemas import TEAM_HISTORY
from tests.reference import assert_same_rows

CASES = [
    (players.player_scoring_tiers, players.PLAYER_SCORING_TIERS_SQL),
    (players.players_cumulative_backfill, players.PLAYERS_CUMULATIVE_BACKFILL_SQL),
    (players.players_cumulative_step, players.PLAYERS_CUMULATIVE_STEP_SQL),
    (players.player_improvement_ratio, players.PLAYER_IMPROVEMENT_RATIO_SQL),
    (players.player_career_endpoints, players.PLAYER_CAREER_ENDPOINTS_SQL),
    (players.players_scd_backfill, players.PLAYERS_SCD_BACKFILL_SQL),
    (players.players_scd_increment, players.PLAYERS_SCD_INCREMENT_SQL),
    (players.scd_range_audit, players.SCD_RANGE_AUDIT_SQL),
    (players.season_refresh, players.SEASON_REFRESH_SQL),
    (actors.actor_quality_tiers, actors.ACTOR_QUALITY_TIERS_SQL),
    (actors.actors_cumulative_backfill, actors.ACTORS_CUMULATIVE_BACKFILL_SQL),
    (actors.actors_cumulative_step, actors.ACTORS_CUMULATIVE_STEP_SQL),
    (actors.actors_scd_backfill, actors.ACTORS_SCD_BACKFILL_SQL),
    (actors.actors_scd_increment, actors.ACTORS_SCD_INCREMENT_SQL),
    (actors.actor_films_yearly_snapshot_audit, actors.ACTOR_FILMS_YEARLY_SNAPSHOT_AUDIT_SQL),
    (actors.film_cast_tiers, actors.FILM_CAST_TIERS_SQL),
    (teams.team_vertices_history, teams.TEAM_VERTICES_HISTORY_SQL),
    (teams.home_record_by_arena, teams.HOME_RECORD_BY_ARENA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[1:3] + CASES[5:7] + CASES[10:12] + CASES[14:],
                         ids=lambda c: getattr(c, "__name__", "sql"))
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_replay_equals_backfill(spark, sf0001):
    replay = players.players_cumulative_replay(spark, sf0001)
    back = players.players_cumulative_backfill(spark, sf0001)
    assert sorted(map(str, replay.collect())) == sorted(map(str, back.collect()))


def _seasons(spark, rows):
    schema = ("player_name string, height string, college string, country string, draft_year string, "
              "draft_round string, draft_number string, season int, gp int, pts float, reb float, ast float")
    return spark.createDataFrame(
        [("p", "6-5", None, "X", "2000", "1", "1", s, 1, pts, 1.0, 1.0) for s, pts in rows], schema)


def test_absent_season_keeps_tier_and_counts_idle_years(spark):
    snaps = cum.players_backfill(_seasons(spark, [(2000, 10.0), (2002, 21.0)]), 2002)
    rows = snaps.orderBy("current_season").collect()
    assert [r.scoring_class for r in rows] == ["bad", "bad", "star"]
    assert [r.years_since_last_season for r in rows] == [0, 1, 0]
    assert [len(r.season_stats) for r in rows] == [1, 1, 2]
    ratio = cum.history_growth_ratio(snaps.where("current_season = 2002")).first()[1]
    assert abs(ratio - 2.1) < 1e-6


def test_tier_thresholds_are_strict(spark):
    df = _seasons(spark, [(2000, 20.0), (2001, 15.0), (2002, 10.0), (2003, None)])
    assert [r.scoring_class for r in cum.season_tiers(df).orderBy("season").collect()] == \
        ["good", "average", "bad", "bad"]


def test_null_change_opens_a_streak(spark):
    snaps = spark.createDataFrame([("k", 1, "A"), ("k", 2, "A"), ("k", 3, None), ("k", 4, "A")],
                                  "k string, p int, v string")
    out = scd.scd2_backfill(snaps, ["k"], "p", ["v"], through=4).orderBy("start").collect()
    assert [(r.streak_identifier, r.start, r.end) for r in out] == [(0, 1, 2), (1, 3, 3), (2, 4, 4)]


@pytest.mark.parametrize("today,expected", [
    ("A", [(0, "A", 1, 3)]),
    ("B", [(0, "A", 1, 2), (1, "B", 3, 3)]),
    (None, [(0, "A", 1, 2)]),
])
def test_increment_cases(spark, today, expected):
    dim = spark.createDataFrame([("k", 0, "A", 1, 2, 2)],
                                "k string, streak_identifier bigint, v string, start int, end int, current int")
    snap = spark.createDataFrame([("k", today)] if today else [], "k string, v string")
    out = scd.scd2_increment(dim, snap, ["k"], ["v"], 3).orderBy("start").collect()
    assert [(r.streak_identifier, r.v, r.start, r.end) for r in out] == expected
    assert all(r.current == 3 for r in out)


def test_key_returns_after_a_missing_snapshot(spark):
    dim = spark.createDataFrame([("k", 0, "A", "x", 1, 1, 4), ("k", 1, "B", "x", 2, 2, 4), ("l", 0, "B", "y", 1, 4, 4)],
                                "k string, streak_identifier bigint, v string, name string, start int, end int, current int")

    def after(value):
        snap = spark.createDataFrame([("k", value, "z")], "k string, v string, name string")
        rows = scd.scd2_increment(dim, snap, ["k"], ["v"], 5, carry=["name"]).orderBy("k", "start").collect()
        return [(r.k, r.streak_identifier, r.v, r.name, r.start, r.end) for r in rows]

    others = [("l", 0, "B", "y", 1, 4)]
    assert after("A") == [("k", 0, "A", "z", 1, 1), ("k", 1, "B", "z", 2, 2), ("k", 2, "A", "z", 5, 5), *others]
    assert after("B") == [("k", 0, "A", "z", 1, 1), ("k", 1, "B", "z", 2, 5), *others]


def test_actor_dimension_shuffles_no_films(spark, sf0001):
    plan = actors._scd_backfill(actors._states(spark, sf0001), 2006, 2007)._jdf.queryExecution().executedPlan().toString()
    assert "filmid" in plan and "votes" not in plan  # filmid only tells repeated credits apart


def test_team_loads_one_by_one(spark, odd):
    store = store_for(spark, "team_history_test")
    loads = teams.team_loads(spark, odd)
    dates = sorted(r[0] for r in loads.select("load_date").distinct().collect())[:12]
    for date in [*dates, dates[-1]]:
        teams.advance_team_history(store, loads, date)
    got = store.read(f"team_history_{dates[-1]}", TEAM_HISTORY)
    want = teams.team_history(loads, dates[-1])
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(got.columns).collect()))


def test_range_audit_names_every_problem(spark):
    rows = [("good", 1, 2, 5), ("good", 3, 5, 5), ("gap", 1, 2, 5), ("gap", 4, 5, 5), ("overlap", 1, 3, 5), ("overlap", 3, 5, 5),
            ("reversed", 5, 4, 5), ("open", 1, 4, 5), ("twice", 1, 5, 5), ("twice", 1, 5, 5)]
    dim = spark.createDataFrame(rows, "k string, start int, end int, current int")
    found = {tuple(r) for r in scd.range_audit(dim, ["k"], "start", "end", "current").collect()}
    assert found == {("gap", 4, "gap"), ("overlap", 3, "overlap"), ("reversed", 5, "reversed"), ("reversed", 5, "open_end"),
                     ("open", 1, "open_end"), ("twice", 1, "duplicate_key"), ("twice", 1, "overlap")}
