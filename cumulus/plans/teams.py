"""The team dimension: each team's arena and capacity over the loads of the team table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import league, scd
from cumulus.operators.cleaning import drop_copies
from cumulus.plans.common import last_value, store_for
from cumulus.sources import TableStore, read_source
from cumulus.sources.schemas import TEAM_HISTORY

TRACKED = ["arena", "arenacapacity"]
_NAMES = {"start": "start_load", "end": "end_load", "current": "current_load"}


def team_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team table as each load delivered it, one row per load and team."""
    return drop_copies(read_source(spark, data_dir, "team_loads"), ["load_date", "team_id"])


def team_history(loads: DataFrame, through: dt.date) -> DataFrame:
    """The dimension from all loads up to a date at once."""
    return scd.scd2_backfill(loads, ["team_id"], "load_date", TRACKED, through, **_NAMES)


def advance_team_history(store: TableStore, loads: DataFrame, load_date: dt.date) -> None:
    """Write the dimension through ``load_date`` from the one stored for the load before.

    The store keeps one version per load, so applying a load again replaces only its
    own.  A missing earlier version is built from all earlier loads first.
    """
    before = last_value(loads.where(F.col("load_date") < load_date), "load_date")
    if before is not None and not store.exists(f"team_history_{before}"):
        store.replace(team_history(loads, before), f"team_history_{before}")
    previous = store.read(f"team_history_{before}", TEAM_HISTORY)
    today = loads.where(F.col("load_date") == load_date).select("team_id", *TRACKED)
    store.replace(scd.scd2_increment(previous, today, ["team_id"], TRACKED, load_date, **_NAMES), f"team_history_{load_date}")


def team_vertices_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Advance the team dimension by the latest load of the team table."""
    store, loads = store_for(spark, "team_history", store), team_loads(spark, data_dir)
    latest = last_value(loads, "load_date")
    if latest is not None:
        advance_team_history(store, loads, latest)
    return store.read(f"team_history_{latest}", TEAM_HISTORY)


def home_record_by_arena(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's home record in every arena it has used."""
    loads = team_loads(spark, data_dir)
    history = team_history(loads, last_value(loads, "load_date"))
    return league.home_records(read_source(spark, data_dir, "games"), history)


# Reference SQL (DuckDB) -------------------------------------------------------

TEAM_VERTICES_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT load_date, team_id, arena, arenacapacity FROM team_loads),
flags AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR (arena IS NOT DISTINCT FROM lag(arena) OVER w
                              AND arenacapacity IS NOT DISTINCT FROM lag(arenacapacity) OVER w) THEN 0 ELSE 1 END AS changed
          FROM l WINDOW w AS (PARTITION BY team_id ORDER BY load_date)),
streaks AS (SELECT *, sum(changed) OVER (PARTITION BY team_id ORDER BY load_date) AS streak FROM flags)
SELECT team_id, CAST(streak AS BIGINT) AS streak_identifier, any_value(arena) AS arena,
       any_value(arenacapacity) AS arenacapacity, min(load_date) AS start_load, max(load_date) AS end_load,
       (SELECT max(load_date) FROM team_loads) AS current_load
FROM streaks GROUP BY team_id, streak"""

HOME_RECORD_BY_ARENA_SQL = """
WITH l AS (SELECT DISTINCT load_date, team_id, arena, arenacapacity FROM team_loads),
g AS (SELECT DISTINCT game_id, home_team_id, game_date_est, home_team_wins FROM games WHERE home_team_wins IS NOT NULL)
SELECT g.home_team_id AS team_id, l.arena, count(*) AS home_games, count(*) FILTER (WHERE home_team_wins = 1) AS home_wins,
       CAST(sum(l.arenacapacity) AS BIGINT) AS seats, min(game_date_est) AS first_game, max(game_date_est) AS last_game
FROM g ASOF LEFT JOIN l ON g.home_team_id = l.team_id AND g.game_date_est >= l.load_date
GROUP BY g.home_team_id, l.arena"""
