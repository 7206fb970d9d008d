"""The league as a property graph.

Vertices are keyed by ``(identifier, type)`` and edges by both ends and an
edge type; properties are JSON object text when stored.  Builders keep typed
columns until the final ``to_json``, and the analyses read those typed
columns.  All queries are one hop, so plain joins and aggregates suffice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.functions import display_name, duration_seconds, floor_div, half_up_ratio, json_object
from cumulus.operators.cleaning import drop_copies

VERTEX_COLUMNS = ["identifier", "type", "properties"]
EDGE_COLUMNS = ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type",
                "properties"]


# Stored JSON properties of each vertex type and edge type.
PROPERTIES = {
    "game": "pts_home int, pts_away int, winning_team bigint",
    "player": "player_name string, number_of_games bigint, total_points bigint, teams array<bigint>",
    "team": "abbreviation string, nickname string, city string, arena string, year_founded int",
    "plays_in": "start_position string, pts int, team_id bigint, team_abbreviation string",
    "shares_team_with": "num_games bigint, subject_points bigint, object_points bigint",
    "plays_against": "num_games bigint, subject_points bigint, object_points bigint",
    "plays_for": "total_points bigint, total_assists bigint, games_played_for_team bigint, "
                 "total_min_played_for_team double, list_of_games string",
}


def _id(c: str):
    return F.col(c).cast("string")


def stored(table: DataFrame, kind: str) -> DataFrame:
    """Vertices of one type or edges of one edge type, with their JSON properties as typed columns."""
    column = "edge_type" if "edge_type" in table.columns else "type"
    return (table.where(F.col(column) == kind)
            .withColumn("properties", F.from_json("properties", PROPERTIES[kind]))
            .select(*[c for c in table.columns if c != "properties"], "properties.*"))


# vertices --------------------------------------------------------------------

def game_vertices(games: DataFrame) -> DataFrame:
    """One vertex per game: score and winning team (the visitor unless the home flag is 1)."""
    g = drop_copies(games, ["game_id"])
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))
    return g.select(_id("game_id").alias("identifier"), F.lit("game").alias("type"),
                    json_object(pts_home=F.col("pts_home"), pts_away=F.col("pts_away"),
                                winning_team=winner).alias("properties"))


def player_summary(lines: DataFrame) -> DataFrame:
    """Per player over all box-score lines (repeats included): name, games, points, teams."""
    return lines.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count(F.lit(1)).alias("number_of_games"),
        F.sum("pts").alias("total_points"),
        F.sort_array(F.collect_set("team_id")).alias("teams"))


def player_vertices(lines: DataFrame) -> DataFrame:
    """One vertex per box-score player."""
    return summary_vertices(player_summary(lines))


def summary_vertices(players: DataFrame) -> DataFrame:
    """Vertices of the players in a :func:`player_summary`."""
    return players.select(
        _id("player_id").alias("identifier"), F.lit("player").alias("type"),
        json_object(player_name=F.col("player_name"), number_of_games=F.col("number_of_games"),
                    total_points=F.col("total_points"), teams=F.col("teams")).alias("properties"))


def team_vertices(teams: DataFrame) -> DataFrame:
    """One vertex per team of the deduplicated team table."""
    t = drop_copies(teams, ["team_id"])
    return t.select(_id("team_id").alias("identifier"), F.lit("team").alias("type"),
                    json_object(abbreviation=F.col("abbreviation"),
                                nickname=display_name("city", "nickname"),
                                city=F.col("city"), arena=F.col("arena"),
                                year_founded=F.col("yearfounded")).alias("properties"))


# edges -----------------------------------------------------------------------

def plays_in_edges(lines: DataFrame) -> DataFrame:
    """Player to game, one edge per distinct line."""
    d = drop_copies(lines, ["game_id", "player_id"])
    return d.select(_id("player_id").alias("subject_identifier"), F.lit("player").alias("subject_type"),
                    _id("game_id").alias("object_identifier"), F.lit("game").alias("object_type"),
                    F.lit("plays_in").alias("edge_type"),
                    json_object(start_position=F.col("start_position"), pts=F.col("pts"),
                                team_id=F.col("team_id"),
                                team_abbreviation=F.col("team_abbreviation")).alias("properties"))


def player_pairs(lines: DataFrame) -> DataFrame:
    """Typed pair aggregates of players who shared a game.

    A game holds one roster per side, so the within-game self-join emits a
    bounded number of pairs per game; pairs are then summed over games.
    Pairs need different ids and different names; the higher id is the
    subject, and equal team abbreviations make teammates.
    """
    d = drop_copies(lines, ["game_id", "player_id"]).select(
        "game_id", "player_id", "player_name", "team_abbreviation", "pts")
    a = d.select(*[F.col(c).alias("a_" + c) for c in d.columns])
    b = d.select(*[F.col(c).alias("b_" + c) for c in d.columns])
    pairs = a.join(b, (F.col("a_game_id") == F.col("b_game_id"))
                   & (F.col("a_player_id") > F.col("b_player_id"))
                   & (F.col("a_player_name") != F.col("b_player_name")))
    edge_type = F.when(F.col("a_team_abbreviation") == F.col("b_team_abbreviation"),
                       F.lit("shares_team_with")).otherwise(F.lit("plays_against"))
    return (pairs.groupBy(F.col("a_player_id").alias("subject_id"), F.col("b_player_id").alias("object_id"),
                          edge_type.alias("edge_type"))
            .agg(F.count(F.lit(1)).alias("num_games"), F.sum("a_pts").alias("subject_points"),
                 F.sum("b_pts").alias("object_points")))


def player_pair_edges(lines: DataFrame) -> DataFrame:
    """Teammate and opponent edges between players who shared a game."""
    return pair_edges(player_pairs(lines))


def pair_edges(pairs: DataFrame) -> DataFrame:
    """Edges of the pairs in :func:`player_pairs`."""
    return pairs.select(_id("subject_id").alias("subject_identifier"), F.lit("player").alias("subject_type"),
                    _id("object_id").alias("object_identifier"), F.lit("player").alias("object_type"),
                    "edge_type",
                    json_object(num_games=F.col("num_games"), subject_points=F.col("subject_points"),
                                object_points=F.col("object_points")).alias("properties"))


def affiliations(lines: DataFrame) -> DataFrame:
    """Typed per-player, per-team totals over lines distinct in (team, player, game)."""
    d = drop_copies(lines, ["team_id", "player_id", "game_id"])
    return d.groupBy("player_id", "team_id").agg(
        F.sum("pts").alias("total_points"), F.sum("ast").alias("total_assists"),
        F.count(F.lit(1)).alias("games_played_for_team"),
        F.sum(duration_seconds("min")).alias("seconds"),
        F.array_join(F.sort_array(F.collect_list("game_id")), ",").alias("list_of_games"))


def plays_for_edges(lines: DataFrame) -> DataFrame:
    """Player to team edges with points, assists, games, minutes and the game list."""
    return affiliation_edges(affiliations(lines))


def affiliation_edges(totals: DataFrame) -> DataFrame:
    """Edges of the totals in :func:`affiliations`."""
    return totals.select(_id("player_id").alias("subject_identifier"), F.lit("player").alias("subject_type"),
                    _id("team_id").alias("object_identifier"), F.lit("team").alias("object_type"),
                    F.lit("plays_for").alias("edge_type"),
                    json_object(total_points=F.col("total_points"), total_assists=F.col("total_assists"),
                                games_played_for_team=F.col("games_played_for_team"),
                                total_min_played_for_team=F.col("seconds") / 60.0,
                                list_of_games=F.col("list_of_games")).alias("properties"))


# one more season ----------------------------------------------------------------

def merged_vertices(vertices: DataFrame, games: DataFrame, lines: DataFrame, teams: DataFrame) -> DataFrame:
    """The stored ``vertices`` and those of new games, with the players' totals added up."""
    old = stored(vertices, "player").select(
        F.col("identifier").cast("bigint").alias("player_id"), "player_name", "number_of_games", "total_points", "teams")
    players = old.unionByName(player_summary(lines)).groupBy("player_id").agg(
        F.max("player_name").alias("player_name"), F.sum("number_of_games").alias("number_of_games"),
        F.sum("total_points").alias("total_points"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("teams")))).alias("teams"))
    return (vertices.where(F.col("type") == "game").unionByName(game_vertices(games))
            .unionByName(summary_vertices(players)).unionByName(team_vertices(teams)))


def merged_edges(edges: DataFrame, lines: DataFrame) -> DataFrame:
    """The stored ``edges`` and those of new games' ``lines``, with totals of pairs and teams added up.

    Stored totals are read back from their JSON properties and treated like the new
    games' totals, so a sum is null only if all its parts are.
    """
    ends = [F.col(f"{end}_identifier").cast("bigint") for end in ("subject", "object")]
    totals = ["num_games", "subject_points", "object_points"]
    pairs = player_pairs(lines)
    for kind in ("shares_team_with", "plays_against"):
        pairs = pairs.unionByName(stored(edges, kind).select(
            ends[0].alias("subject_id"), ends[1].alias("object_id"), "edge_type", *totals))
    pairs = pairs.groupBy("subject_id", "object_id", "edge_type").agg(*[F.sum(c).alias(c) for c in totals])

    known = stored(edges, "plays_for").select(
        ends[0].alias("player_id"), ends[1].alias("team_id"), "total_points", "total_assists", "games_played_for_team",
        F.round(F.col("total_min_played_for_team") * 60).cast("bigint").alias("seconds"), "list_of_games")
    totals = ["total_points", "total_assists", "games_played_for_team", "seconds"]
    games = F.transform(F.split(F.concat_ws(",", F.collect_list("list_of_games")), ","), lambda game: game.cast("bigint"))
    affiliated = known.unionByName(affiliations(lines)).groupBy("player_id", "team_id").agg(
        *[F.sum(c).alias(c) for c in totals], F.array_join(F.array_sort(games), ",").alias("list_of_games"))
    return (edges.where(F.col("edge_type") == "plays_in").unionByName(plays_in_edges(lines))
            .unionByName(pair_edges(pairs)).unionByName(affiliation_edges(affiliated)))


def key_duplicates(df: DataFrame, keys) -> DataFrame:
    """Key values that occur more than once."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


# analyses --------------------------------------------------------------------

def most_points(lines: DataFrame) -> DataFrame:
    """Most points in one game per player name (a player goes by the name of ``player_summary``)."""
    players = lines.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.max("player_name").alias("player_name"), F.max("pts").alias("pts"))
    return players.groupBy("player_name").agg(F.max("pts").alias("max_pts"))


def neighbor_comparison(players: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per player pair: the subject's points with the other player vs career average.

    ``players`` comes from :func:`player_summary`, ``pairs`` from
    :func:`player_pairs`.  Pair values are given as text, as edges store them;
    the career average divides total points by games.
    """
    j = pairs.join(players, F.col("subject_id") == F.col("player_id"))
    return j.select(
        _id("subject_id").alias("subject_identifier"), _id("object_id").alias("object_identifier"), "edge_type",
        "player_name", _id("subject_points").alias("own_points"),
        (F.col("total_points").cast("double") / F.col("number_of_games").cast("double")).alias("career_game_point_avg"),
        _id("object_points").alias("other_players_points"), _id("num_games").alias("number_of_games"))


def affiliation_rates(players: DataFrame, totals: DataFrame, teams: DataFrame) -> DataFrame:
    """Per player and team: points per game (truncated) and per minute (2 decimals).

    ``players`` comes from :func:`player_summary`, ``totals`` from :func:`affiliations`.
    """
    t = drop_copies(teams, ["team_id"]).select("team_id", display_name("city", "nickname").alias("team"))
    j = totals.join(players.select("player_id", "player_name"), "player_id").join(t, "team_id")
    return j.select(
        "player_id", "team_id", "player_name", "team",
        floor_div(F.col("total_points"), F.col("games_played_for_team")).alias("avg_points_per_game"),
        half_up_ratio(F.col("total_points"), F.col("seconds"), factor=60, scale=2, precision=18)
        .alias("avg_points_per_min"))


def team_results_with_player(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per player and team: games and wins with the player on the court, and with the player sitting out.

    Everything is read from the stored graph; a player without points in a game sat it out.
    """
    games = stored(vertices, "game").select(F.col("identifier").alias("object_identifier"), "winning_team")
    players = stored(vertices, "player").select(F.col("identifier").alias("player_identifier"), "player_name")
    teams = stored(vertices, "team").select(F.col("identifier").alias("team_identifier"), F.col("nickname").alias("team"))
    won = F.coalesce(F.col("winning_team") == F.col("team_id"), F.lit(False))

    def counted(condition: Column, name: str) -> Column:
        return F.count_if(condition).alias(name)

    played = F.col("pts").isNotNull()
    results = (stored(edges, "plays_in").join(games, "object_identifier")
               .groupBy(F.col("subject_identifier").alias("player_identifier"), _id("team_id").alias("team_identifier"))
               .agg(counted(played, "games_played"), counted(played & won, "wins_played"),
                    counted(~played, "games_out"), counted(~played & won, "wins_out")))
    return results.join(players, "player_identifier").join(teams, "team_identifier", "left").select(
        "player_identifier", "team_identifier", "player_name", "team", "games_played", "wins_played", "games_out", "wins_out")
