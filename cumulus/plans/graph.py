"""Property-graph and league-statistics jobs over games, box scores and teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import graph as g
from cumulus.operators import league
from cumulus.plans.common import store_for
from cumulus.sources import TableStore, read_source
from cumulus.sources.schemas import EDGES, VERTICES


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "game_details")


def game_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vertex per game with its score and winning team."""
    return g.game_vertices(read_source(spark, data_dir, "games"))


def player_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vertex per box-score player with name, games, points and teams."""
    return g.player_vertices(_lines(spark, data_dir))


def team_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vertex per team."""
    return g.team_vertices(read_source(spark, data_dir, "teams"))


def publish_unique(store: TableStore, rows: DataFrame, name: str, schema, keys: list[str],
                   partition_by: str) -> DataFrame:
    """Replace table ``name`` by ``rows``; with a repeated key raise and leave the table as it was."""
    staged = f"{name}_staged"
    store.replace(rows, staged, partition_by=partition_by)
    checked = store.read(staged, schema)
    repeated = g.key_duplicates(checked, keys).limit(1).collect()
    if repeated:
        raise ValueError(f"duplicate key in {name}: {repeated[0]}")
    store.replace(checked, name, partition_by=partition_by)
    return store.read(name, schema)


def graph_vertices_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the vertex table (games, players, teams); duplicate keys abort the load."""
    store = store_for(spark, "vertices", store)
    vertices = (game_vertices(spark, data_dir).unionByName(player_vertices(spark, data_dir))
                .unionByName(team_vertices(spark, data_dir)))
    return publish_unique(store, vertices, "vertices", VERTICES, ["identifier", "type"], "type")


def plays_in_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-to-game participation edges."""
    return g.plays_in_edges(_lines(spark, data_dir))


def player_pair_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teammate and opponent edges."""
    return g.player_pair_edges(_lines(spark, data_dir))


def plays_for_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-to-team edges."""
    return g.plays_for_edges(_lines(spark, data_dir))


def graph_edges_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the edge table; duplicate edge keys abort the load."""
    store = store_for(spark, "edges", store)
    lines = _lines(spark, data_dir)
    edges = (g.plays_in_edges(lines).unionByName(g.player_pair_edges(lines))
             .unionByName(g.plays_for_edges(lines)))
    return publish_unique(store, edges, "edges", EDGES, g.EDGE_COLUMNS[:5], "edge_type")


def _season_games(games: DataFrame, lines: DataFrame, wanted) -> tuple[DataFrame, DataFrame]:
    """The games that meet a condition, and the lines of their players."""
    games = games.where(wanted)
    return games, lines.join(games.select("game_id").distinct(), "game_id", "left_semi")


def advance_graph(store: TableStore, games: DataFrame, lines: DataFrame, teams: DataFrame, season: int) -> None:
    """Write the graph through ``season`` from the one stored through the season before.

    The store keeps one version of both tables per season, so a rerun starts from
    the same graph and replaces only its own.  A missing earlier version is built
    from all earlier games first.
    """
    tables = (("vertices", VERTICES, ["identifier", "type"], "type"), ("edges", EDGES, g.EDGE_COLUMNS[:5], "edge_type"))
    before, after = f"through_{season - 1}", f"through_{season}"
    if not all(store.exists(f"{before}/{name}") for name, *_ in tables):
        old_games, old_lines = _season_games(games, lines, F.col("season") < season)
        empty = [store.spark.createDataFrame([], schema) for _, schema, *_ in tables]
        _publish(store, before, tables, g.merged_vertices(empty[0], old_games, old_lines, teams),
                 g.merged_edges(empty[1], old_lines))
    vertices, edges = (store.read(f"{before}/{name}", schema) for name, schema, *_ in tables)
    new_games, new_lines = _season_games(games, lines, F.col("season") == season)
    _publish(store, after, tables, g.merged_vertices(vertices, new_games, new_lines, teams), g.merged_edges(edges, new_lines))


def _publish(store: TableStore, version: str, tables, *frames: DataFrame) -> None:
    for frame, (name, schema, keys, partition) in zip(frames, tables):
        publish_unique(store, frame, f"{version}/{name}", schema, keys, partition)


def league_graph_refresh(spark: SparkSession, data_dir: str, season: int = 2022,
                         store: TableStore | None = None) -> DataFrame:
    """Add one season's games to the stored league graph and return its edge table."""
    store = store_for(spark, "league_graph", store)
    games, teams = (read_source(spark, data_dir, name) for name in ("games", "teams"))
    advance_graph(store, games, _lines(spark, data_dir), teams, season)
    return store.read(f"through_{season}/edges", EDGES)


def team_results_with_player(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Each team's results with and without each of its players, from the stored graph.

    A graph that was never stored is loaded first.
    """
    store = store_for(spark, "league_graph", store)
    for name, load in (("vertices", graph_vertices_load), ("edges", graph_edges_load)):
        if not store.exists(name):
            load(spark, data_dir, store)
    return g.team_results_with_player(store.read("vertices", VERTICES), store.read("edges", EDGES))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's mean point margin per season, corrected for the strength of its opponents."""
    return league.strength_ratings(read_source(spark, data_dir, "games"))


def player_max_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most points in one game per player name."""
    return g.most_points(_lines(spark, data_dir))


def teammate_opponent_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points with each teammate or opponent against career points per game."""
    lines = _lines(spark, data_dir)
    return g.neighbor_comparison(g.player_summary(lines), g.player_pairs(lines))


def player_team_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per game and per minute for each player and team."""
    lines = _lines(spark, data_dir)
    return g.affiliation_rates(g.player_summary(lines), g.affiliations(lines),
                               read_source(spark, data_dir, "teams"))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meetings and wins between every pair of teams."""
    return league.head_to_head(read_source(spark, data_dir, "games"))


def team_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses and points per team and season."""
    return league.team_season_records(read_source(spark, data_dir, "games"))


def player_box_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season totals per box-score player."""
    return league.player_box_season_totals(_lines(spark, data_dir), read_source(spark, data_dir, "games"))


def game_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose score disagrees with their box scores."""
    return league.score_reconciliation(read_source(spark, data_dir, "games"), _lines(spark, data_dir))


# Reference SQL (DuckDB) -------------------------------------------------------

_SECONDS = r"""CASE WHEN regexp_matches(min, '^(\d+(\.\d+)?)(:(\d*))?$') THEN CAST(floor(
  CAST(regexp_extract(min, '^(\d+(\.\d+)?)(:(\d*))?$', 1) AS DECIMAL(24, 6)) * 60
  + COALESCE(CAST(NULLIF(regexp_extract(min, '^(\d+(\.\d+)?)(:(\d*))?$', 4), '') AS DECIMAL(24, 0)), 0))
  AS INTEGER) END"""

GAME_VERTICES_SQL = """
SELECT DISTINCT CAST(game_id AS VARCHAR) AS identifier, 'game' AS type,
       CAST(json_object('pts_home', pts_home, 'pts_away', pts_away, 'winning_team',
            CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END) AS VARCHAR) AS properties
FROM games"""

PLAYER_VERTICES_SQL = """
SELECT CAST(player_id AS VARCHAR) AS identifier, 'player' AS type,
       CAST(json_object('player_name', max(player_name), 'number_of_games', count(*),
            'total_points', sum(pts), 'teams', list_sort(list(DISTINCT team_id))) AS VARCHAR) AS properties
FROM game_details GROUP BY player_id"""

TEAM_VERTICES_SQL = """
SELECT DISTINCT CAST(team_id AS VARCHAR) AS identifier, 'team' AS type,
       CAST(json_object('abbreviation', abbreviation, 'nickname', city || ' ' || nickname, 'city', city,
            'arena', arena, 'year_founded', yearfounded) AS VARCHAR) AS properties
FROM teams"""

GRAPH_VERTICES_LOAD_SQL = f"{GAME_VERTICES_SQL} UNION ALL {PLAYER_VERTICES_SQL} UNION ALL {TEAM_VERTICES_SQL}"

PLAYS_IN_EDGES_SQL = """
SELECT DISTINCT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(game_id AS VARCHAR) AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
       CAST(json_object('start_position', start_position, 'pts', pts, 'team_id', team_id,
            'team_abbreviation', team_abbreviation) AS VARCHAR) AS properties
FROM game_details"""

_PAIRS_CTE = """
WITH d AS (SELECT DISTINCT game_id, player_id, player_name, team_abbreviation, pts FROM game_details),
pairs AS (
  SELECT a.player_id AS sid, b.player_id AS oid,
         CASE WHEN a.team_abbreviation = b.team_abbreviation THEN 'shares_team_with'
              ELSE 'plays_against' END AS edge_type,
         count(*) AS num_games, sum(a.pts) AS subject_points, sum(b.pts) AS object_points
  FROM d a JOIN d b ON a.game_id = b.game_id AND a.player_id > b.player_id AND a.player_name <> b.player_name
  GROUP BY ALL)"""

PLAYER_PAIR_EDGES_SQL = _PAIRS_CTE + """
SELECT CAST(sid AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(oid AS VARCHAR) AS object_identifier, 'player' AS object_type, edge_type,
       CAST(json_object('num_games', num_games, 'subject_points', subject_points,
            'object_points', object_points) AS VARCHAR) AS properties
FROM pairs"""

_AFFILIATION_CTE = f"""
WITH d AS (SELECT DISTINCT team_id, player_id, game_id, pts, ast, min FROM game_details),
s AS (SELECT *, {_SECONDS} AS secs FROM d),
aff AS (SELECT player_id, team_id, sum(pts) AS tp, sum(ast) AS ta, count(*) AS g, sum(secs) AS secs,
               string_agg(CAST(game_id AS VARCHAR), ',' ORDER BY game_id) AS games
        FROM s GROUP BY player_id, team_id),
names AS (SELECT player_id, max(player_name) AS player_name FROM game_details GROUP BY player_id)"""

PLAYS_FOR_EDGES_SQL = _AFFILIATION_CTE + """
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(team_id AS VARCHAR) AS object_identifier, 'team' AS object_type, 'plays_for' AS edge_type,
       CAST(json_object('total_points', tp, 'total_assists', ta, 'games_played_for_team', g,
            'total_min_played_for_team', CAST(secs AS DOUBLE) / 60, 'list_of_games', games) AS VARCHAR)
         AS properties
FROM aff"""

GRAPH_EDGES_LOAD_SQL = (f"SELECT * FROM ({PLAYS_IN_EDGES_SQL}) UNION ALL SELECT * FROM ({PLAYER_PAIR_EDGES_SQL})"
                        f" UNION ALL SELECT * FROM ({PLAYS_FOR_EDGES_SQL})")

PLAYER_MAX_POINTS_SQL = """
WITH names AS (SELECT player_id, max(player_name) AS player_name FROM game_details GROUP BY player_id),
d AS (SELECT DISTINCT player_id, game_id, pts FROM game_details)
SELECT n.player_name, max(d.pts) AS max_pts FROM d JOIN names n USING (player_id) GROUP BY n.player_name"""

TEAMMATE_OPPONENT_COMPARISON_SQL = _PAIRS_CTE + """,
career AS (SELECT player_id, max(player_name) AS player_name, count(*) AS games, sum(pts) AS points
           FROM game_details GROUP BY player_id)
SELECT CAST(p.sid AS VARCHAR) AS subject_identifier, CAST(p.oid AS VARCHAR) AS object_identifier, p.edge_type,
       c.player_name, CAST(p.subject_points AS VARCHAR) AS own_points,
       CAST(c.points AS DOUBLE) / CASE WHEN c.games = 0 THEN 1 ELSE c.games END AS career_game_point_avg,
       CAST(p.object_points AS VARCHAR) AS other_players_points, CAST(p.num_games AS VARCHAR) AS number_of_games
FROM pairs p JOIN career c ON c.player_id = p.sid"""

PLAYER_TEAM_RATES_SQL = _AFFILIATION_CTE + """,
t AS (SELECT DISTINCT team_id, city || ' ' || nickname AS team FROM teams)
SELECT a.player_id, a.team_id, n.player_name, t.team, CAST(a.tp // a.g AS BIGINT) AS avg_points_per_game,
       CASE WHEN a.secs > 0 THEN CAST(CAST((12000 * a.tp + a.secs) // (2 * a.secs) AS DECIMAL(18, 0)) * 0.01
                                      AS DECIMAL(18, 2)) END AS avg_points_per_min
FROM aff a JOIN names n USING (player_id) JOIN t USING (team_id)"""

_DECIDED = "WITH g AS (SELECT DISTINCT * FROM games WHERE home_team_wins IS NOT NULL)"

HEAD_TO_HEAD_RECORDS_SQL = _DECIDED + """,
m AS (SELECT least(home_team_id, visitor_team_id) AS a, greatest(home_team_id, visitor_team_id) AS b,
             CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END AS w FROM g)
SELECT a AS team_a_id, b AS team_b_id, count(*) AS games, count(*) FILTER (WHERE w = a) AS team_a_wins,
       count(*) FILTER (WHERE w = b) AS team_b_wins
FROM m GROUP BY a, b"""

TEAM_SEASON_RECORDS_SQL = _DECIDED + """,
v AS (SELECT home_team_id AS team_id, season, home_team_wins = 1 AS won, pts_home AS pf, pts_away AS pa FROM g
      UNION ALL
      SELECT visitor_team_id, season, home_team_wins = 0, pts_away, pts_home FROM g)
SELECT team_id, season, count(*) AS games, count(*) FILTER (WHERE won) AS wins,
       count(*) FILTER (WHERE NOT won) AS losses, CAST(sum(pf) AS BIGINT) AS points_for,
       CAST(sum(pa) AS BIGINT) AS points_against
FROM v GROUP BY team_id, season"""

PLAYER_BOX_SEASON_TOTALS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM game_details),
gs AS (SELECT DISTINCT game_id, season FROM games),
s AS (SELECT d.*, gs.season, {_SECONDS} AS secs FROM d JOIN gs USING (game_id)),
t AS (SELECT player_id, season, max(player_name) AS player_name, count(*) AS lines,
             count(*) FILTER (WHERE comment IS NULL) AS games_played,
             CAST(COALESCE(sum(pts), 0) AS BIGINT) AS pts, CAST(COALESCE(sum(reb), 0) AS BIGINT) AS reb,
             CAST(COALESCE(sum(ast), 0) AS BIGINT) AS ast, CAST(COALESCE(sum(secs), 0) AS BIGINT) AS seconds
      FROM s GROUP BY player_id, season)
SELECT *, CASE WHEN games_played > 0 THEN pts / games_played END AS pts_per_game FROM t"""

GAME_SCORE_RECONCILIATION_SQL = """
WITH g AS (SELECT DISTINCT * FROM games WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL),
d AS (SELECT DISTINCT game_id, player_id, team_id, pts FROM game_details),
b AS (SELECT g.game_id, g.pts_home, g.pts_away,
             CAST(COALESCE(sum(COALESCE(d.pts, 0)) FILTER (WHERE d.team_id = g.home_team_id), 0) AS BIGINT)
               AS box_pts_home,
             CAST(COALESCE(sum(COALESCE(d.pts, 0)) FILTER (WHERE d.team_id = g.visitor_team_id), 0) AS BIGINT)
               AS box_pts_away
      FROM g LEFT JOIN d USING (game_id) GROUP BY g.game_id, g.pts_home, g.pts_away)
SELECT * FROM b WHERE pts_home <> box_pts_home OR pts_away <> box_pts_away"""

LEAGUE_GRAPH_REFRESH_SQL = ("WITH all_lines AS (SELECT * FROM game_details), game_details AS (SELECT * FROM all_lines "
                            "WHERE game_id IN (SELECT game_id FROM games WHERE season <= 2022)) "
                            f"SELECT * FROM ({GRAPH_EDGES_LOAD_SQL})")

TEAM_RESULTS_WITH_PLAYER_SQL = """
WITH g AS (SELECT DISTINCT game_id, CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END AS winner
           FROM games),
d AS (SELECT DISTINCT game_id, player_id, team_id, pts IS NOT NULL AS played FROM game_details),
names AS (SELECT player_id, max(player_name) AS player_name FROM game_details GROUP BY player_id),
t AS (SELECT DISTINCT team_id, city || ' ' || nickname AS team FROM teams)
SELECT CAST(player_id AS VARCHAR) AS player_identifier, CAST(team_id AS VARCHAR) AS team_identifier,
       any_value(player_name) AS player_name, any_value(team) AS team,
       count(*) FILTER (WHERE played) AS games_played, count(*) FILTER (WHERE played AND winner = team_id) AS wins_played,
       count(*) FILTER (WHERE NOT played) AS games_out, count(*) FILTER (WHERE NOT played AND winner = team_id) AS wins_out
FROM d JOIN g USING (game_id) JOIN names USING (player_id) LEFT JOIN t USING (team_id)
GROUP BY player_id, team_id"""
