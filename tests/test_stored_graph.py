"""The stored league graph: one more season, queries on its JSON properties, and ratings of its teams."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.operators import league
from cumulus.plans import graph as plans
from cumulus.plans.common import store_for
from cumulus.sources import read_source
from cumulus.sources.schemas import EDGES, VERTICES
from tests.reference import assert_same_rows, normalized


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refresh_and_queries_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(plans.league_graph_refresh(spark, data_dir), plans.LEAGUE_GRAPH_REFRESH_SQL, data_dir)
    assert_same_rows(plans.team_results_with_player(spark, data_dir), plans.TEAM_RESULTS_WITH_PLAYER_SQL, data_dir)


def test_seasons_one_by_one_equal_a_full_load_and_a_rerun_changes_nothing(spark, sf0001):
    store = store_for(spark, "graph_test")
    for season in (2020, 2021, 2022, 2022):
        plans.league_graph_refresh(spark, sf0001, season, store)
    full = store_for(spark, "graph_test")
    plans.graph_vertices_load(spark, sf0001, full)
    for name, schema in (("vertices", VERTICES), ("edges", EDGES)):
        want = full.read(name, schema) if name == "vertices" else plans.graph_edges_load(spark, sf0001, full)
        got = store.read(f"through_2022/{name}", schema)
        assert normalized(got.columns, got.collect()) == normalized(want.columns, want.collect())


GAME = "game_id bigint, season int, home_team_id bigint, visitor_team_id bigint, pts_home int, pts_away int"


def test_ratings_solve_their_equations(spark, sf001):
    games = read_source(spark, sf001, "games")
    for table in (games, games.select(  # home and visitor swapped
            "game_id", "season", F.col("home_team_id").alias("visitor_team_id"), F.col("visitor_team_id").alias("home_team_id"),
            F.col("pts_home").alias("pts_away"), F.col("pts_away").alias("pts_home"))):
        found = {(r.season, r.team_id): r for r in league.strength_ratings(table).collect()}
        met = {key: [] for key in found}
        for r in games.dropDuplicates(["game_id"]).where("pts_home IS NOT NULL").collect():
            home, visitor = (r.season, r.home_team_id), (r.season, r.visitor_team_id)
            met[home].append((r.pts_home - r.pts_away, found[visitor].rating))
            met[visitor].append((r.pts_away - r.pts_home, found[home].rating))
        for key, played in met.items():
            margin, opponents = np.mean(played, axis=0)
            assert found[key].games == len(played) and found[key].avg_margin == pytest.approx(margin, abs=1e-6)
            assert found[key].rating == pytest.approx(margin + opponents, abs=1e-5)


def test_unlinked_teams_are_rated_apart(spark):
    rows = [(1, 2020, 1, 2, 100, 90), (1, 2020, 1, 2, 100, 90), (2, 2020, 3, 4, 80, 110), (3, 2020, 4, 5, 100, 100),
            (4, 2020, 1, 1, 90, 80), (5, 2020, 1, 3, None, None)]
    got = {r.team_id: (r.games, r.avg_margin, r.rating) for r in league.strength_ratings(spark.createDataFrame(rows, GAME)).collect()}
    assert got == {1: (1, 10.0, 5.0), 2: (1, -10.0, -5.0), 3: (1, -30.0, -20.0), 4: (2, 15.0, 10.0), 5: (1, 0.0, 10.0)}
