import json

import pytest

from cumulus.operators import graph as g
from cumulus.plans import graph as plans
from tests.reference import assert_same_rows

CASES = [
    (plans.game_vertices, plans.GAME_VERTICES_SQL),
    (plans.player_vertices, plans.PLAYER_VERTICES_SQL),
    (plans.team_vertices, plans.TEAM_VERTICES_SQL),
    (plans.graph_vertices_load, plans.GRAPH_VERTICES_LOAD_SQL),
    (plans.plays_in_edges, plans.PLAYS_IN_EDGES_SQL),
    (plans.player_pair_edges, plans.PLAYER_PAIR_EDGES_SQL),
    (plans.plays_for_edges, plans.PLAYS_FOR_EDGES_SQL),
    (plans.graph_edges_load, plans.GRAPH_EDGES_LOAD_SQL),
    (plans.player_max_points, plans.PLAYER_MAX_POINTS_SQL),
    (plans.teammate_opponent_comparison, plans.TEAMMATE_OPPONENT_COMPARISON_SQL),
    (plans.player_team_rates, plans.PLAYER_TEAM_RATES_SQL),
    (plans.head_to_head_records, plans.HEAD_TO_HEAD_RECORDS_SQL),
    (plans.team_season_records, plans.TEAM_SEASON_RECORDS_SQL),
    (plans.player_box_season_totals, plans.PLAYER_BOX_SEASON_TOTALS_SQL),
    (plans.game_score_reconciliation, plans.GAME_SCORE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", [CASES[i] for i in (1, 5, 6, 10, 13, 14)],
                         ids=lambda c: getattr(c, "__name__", "sql"))
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


LINE = ("game_id bigint, team_id bigint, team_abbreviation string, player_id bigint, player_name string, "
        "start_position string, min string, pts int, ast int")


def test_pair_edges_of_one_game(spark):
    lines = spark.createDataFrame([(1, 10, "X", 1, "a", None, "1:00", 1, 0), (1, 10, "X", 2, "b", None, "1:00", 2, 0),
                                   (1, 20, "Y", 3, "c", None, "1:00", 3, 0)], LINE)
    edges = {(r.subject_identifier, r.object_identifier): r.edge_type
             for r in g.player_pair_edges(lines).collect()}
    assert edges == {("2", "1"): "shares_team_with", ("3", "1"): "plays_against", ("3", "2"): "plays_against"}


def test_minutes_and_rates(spark):
    lines = spark.createDataFrame([(1, 10, "X", 1, "a", None, "30:30", 10, 0),
                                   (2, 10, "X", 1, "a", None, "9:30", 5, 0)], LINE)
    teams = spark.createDataFrame([(10, "X", "Foxes", "Town", None, None, 1950)],
                                  "team_id bigint, abbreviation string, nickname string, city string, "
                                  "arena string, arenacapacity int, yearfounded int")
    props = json.loads(g.plays_for_edges(lines).first().properties)
    assert props["total_min_played_for_team"] == 40.0 and props["list_of_games"] == "1,2"
    rate = g.affiliation_rates(g.player_summary(lines), g.affiliations(lines), teams).first()
    assert rate.avg_points_per_game == 7 and float(rate.avg_points_per_min) == 0.38
