"""League statistics over games and box scores."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions import duration_seconds
from cumulus.operators.cleaning import drop_copies


def decided_games(games: DataFrame) -> DataFrame:
    """Games once per id, without postponed ones."""
    return drop_copies(games, ["game_id"]).where(F.col("home_team_wins").isNotNull())


def head_to_head(games: DataFrame) -> DataFrame:
    """Meetings and wins per unordered pair of teams."""
    g = decided_games(games)
    a = F.least("home_team_id", "visitor_team_id")
    b = F.greatest("home_team_id", "visitor_team_id")
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))
    return (g.select(a.alias("team_a_id"), b.alias("team_b_id"), winner.alias("_w"))
            .groupBy("team_a_id", "team_b_id")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(F.col("_w") == F.col("team_a_id")).alias("team_a_wins"),
                 F.count_if(F.col("_w") == F.col("team_b_id")).alias("team_b_wins")))


def team_season_records(games: DataFrame) -> DataFrame:
    """Wins, losses and points for and against per team and season.

    Each game is turned into its two team views inside the row (no second
    scan), then aggregated with a map-side partial aggregate.
    """
    g = decided_games(games)
    home = F.struct(F.col("home_team_id").alias("team_id"), (F.col("home_team_wins") == 1).alias("won"),
                    F.col("pts_home").alias("pf"), F.col("pts_away").alias("pa"))
    away = F.struct(F.col("visitor_team_id").alias("team_id"), (F.col("home_team_wins") == 0).alias("won"),
                    F.col("pts_away").alias("pf"), F.col("pts_home").alias("pa"))
    views = g.select("season", F.inline(F.array(home, away)))
    return views.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses"),
        F.sum("pf").cast("bigint").alias("points_for"), F.sum("pa").cast("bigint").alias("points_against"))


def player_box_season_totals(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Per player and season: lines, games played, points, rebounds, assists and seconds."""
    d = drop_copies(lines, ["game_id", "player_id"])
    seasons = drop_copies(games, ["game_id"]).select("game_id", "season")
    j = d.join(seasons, "game_id")
    zero = F.lit(0).cast("bigint")
    out = j.groupBy("player_id", "season").agg(
        F.max("player_name").alias("player_name"), F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("comment").isNull()).alias("games_played"),
        F.coalesce(F.sum("pts").cast("bigint"), zero).alias("pts"),
        F.coalesce(F.sum("reb").cast("bigint"), zero).alias("reb"),
        F.coalesce(F.sum("ast").cast("bigint"), zero).alias("ast"),
        F.coalesce(F.sum(duration_seconds("min")).cast("bigint"), zero).alias("seconds"))
    return out.withColumn("pts_per_game", F.when(F.col("games_played") > 0,
                                                 F.col("pts") / F.col("games_played")))


def score_reconciliation(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Games whose final score differs from the sum of box-score points per side."""
    g = drop_copies(games, ["game_id"]).where(F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull())
    per_team = (drop_copies(lines, ["game_id", "player_id"])
                .groupBy("game_id", "team_id").agg(F.sum(F.coalesce("pts", F.lit(0))).alias("box")))
    j = g.join(per_team, "game_id", "left")
    zero = F.lit(0).cast("bigint")
    sums = j.groupBy("game_id", "pts_home", "pts_away").agg(
        F.coalesce(F.sum(F.when(F.col("team_id") == F.col("home_team_id"), F.col("box"))), zero).alias("box_pts_home"),
        F.coalesce(F.sum(F.when(F.col("team_id") == F.col("visitor_team_id"), F.col("box"))), zero).alias("box_pts_away"))
    return (sums.where((F.col("pts_home") != F.col("box_pts_home")) | (F.col("pts_away") != F.col("box_pts_away")))
            .select("game_id", "pts_home", "box_pts_home", "pts_away", "box_pts_away"))


def home_records(games: DataFrame, history: DataFrame) -> DataFrame:
    """Per home team and arena: games, wins, seats, and the first and last game.

    ``history`` is the team dimension over loads.  On the day of a game, the run that
    started last is in force; games before a team's first load have no arena.
    """
    next_start = F.lead("start_load").over(Window.partitionBy("team_id").orderBy("start_load"))
    runs = history.select(F.col("team_id").alias("home_team_id"), "arena", "arenacapacity", "start_load",
                          F.coalesce(next_start, F.lit("9999-12-31").cast("date")).alias("next_load"))
    g, day = decided_games(games), F.col("game_date_est")
    in_force = ((g["home_team_id"] == runs["home_team_id"]) & (day >= F.col("start_load")) & (day < F.col("next_load")))
    return (g.join(runs, in_force, "left").groupBy(g["home_team_id"].alias("team_id"), "arena").agg(
        F.count(F.lit(1)).alias("home_games"), F.count_if(F.col("home_team_wins") == 1).alias("home_wins"),
        F.sum("arenacapacity").alias("seats"), F.min(day).alias("first_game"), F.max(day).alias("last_game")))


def strength_ratings(games: DataFrame) -> DataFrame:
    """Per season and team: games, mean point margin, and a rating that allows for the opponents' strength.

    A rating is the team's mean margin plus the mean rating of its opponents.  Teams
    linked by games, directly or through others, are rated against each other, and
    their ratings average 0.  Games without a score, or of a team with itself, don't count.

    Spark reduces the games to one row per pair of teams; what a season's equations
    take then depends on its number of teams, however many games they play.
    """
    played = drop_copies(games, ["game_id"]).where(
        F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull() & (F.col("home_team_id") != F.col("visitor_team_id")))
    margin = F.col("pts_home") - F.col("pts_away")
    sides = F.array(F.struct(F.col("home_team_id").alias("team_id"), F.col("visitor_team_id").alias("opponent_id"),
                             margin.alias("margin")),
                    F.struct(F.col("visitor_team_id").alias("team_id"), F.col("home_team_id").alias("opponent_id"),
                             (-margin).alias("margin")))
    pairs = (played.select("season", F.inline(sides)).groupBy("season", "team_id", "opponent_id")
             .agg(F.count(F.lit(1)).alias("games"), F.sum("margin").alias("margin")))
    return (pairs.groupBy("season").applyInPandas(
                _season_ratings, "season int, team_id bigint, games bigint, avg_margin double, rating double")
            .withColumns({name: F.round(name, 6) for name in ("avg_margin", "rating")}))


def _season_ratings(pairs: pd.DataFrame) -> pd.DataFrame:
    """Solve one season.  Of all solutions, the shortest averages 0 in every group of linked teams."""
    met = pairs.pivot(index="team_id", columns="opponent_id", values="games").fillna(0.0)
    totals = pairs.groupby("team_id")[["games", "margin"]].sum()
    equations = np.diag(totals["games"].astype(float)) - met.to_numpy()
    rating = np.linalg.lstsq(equations, totals["margin"].to_numpy(dtype=float), rcond=1e-10)[0]
    return pd.DataFrame({"season": pairs["season"].iloc[0], "team_id": totals.index, "games": totals["games"].to_numpy(),
                         "avg_margin": (totals["margin"] / totals["games"]).to_numpy(), "rating": rating})
