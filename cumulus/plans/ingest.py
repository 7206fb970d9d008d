"""Ingest and integrity jobs: typed, deduplicated tables and their quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions import display_name, duration_seconds, height_inches, whole_number
from cumulus.operators import quality
from cumulus.operators.cleaning import devices_dimension as build_devices
from cumulus.operators.cleaning import drop_copies, invalid_hits, typed_hits
from cumulus.plans.common import VALID_HITS_CTE, store_for
from cumulus.sources import TableStore, read_source
from cumulus.sources.schemas import ACTOR_FILMS, GAME_DETAILS, HITS, PLAYER_SEASONS, SOURCE_KEYS


def web_events_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Typed hits partitioned by day; rows with an invalid event time go to a quarantine table."""
    store = store_for(spark, "web_events", store)
    raw = read_source(spark, data_dir, "web_events")
    store.replace(invalid_hits(raw), "web_events_quarantine")
    store.replace_partitions(typed_hits(raw), "hits", "event_date")
    return store.read("hits", HITS)


def game_details_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Box-score lines once per (game, player) with parsed minutes; malformed minutes are quarantined."""
    store = store_for(spark, "game_details", store)
    lines = drop_copies(read_source(spark, data_dir, "game_details"), SOURCE_KEYS["game_details"])
    clean = lines.withColumns({"seconds_played": duration_seconds("min"),
                               "did_play": F.col("comment").isNull()})
    store.replace(clean.where(F.col("min").isNotNull() & F.col("seconds_played").isNull())
                  .select(*lines.columns), "game_details_quarantine")
    store.replace(clean, "game_details_clean")
    return store.read("game_details_clean", GAME_DETAILS + ", seconds_played int, did_play boolean")


def player_seasons_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Season lines once per (player, season) with typed draft fields and height in inches."""
    store = store_for(spark, "player_seasons", store)
    rows = drop_copies(read_source(spark, data_dir, "player_seasons"), SOURCE_KEYS["player_seasons"])
    clean = rows.withColumns({
        "is_undrafted": F.col("draft_year") == "Undrafted",
        "draft_year_int": whole_number("draft_year"),
        "draft_round_int": whole_number("draft_round"),
        "draft_number_int": whole_number("draft_number"),
        "height_inches": height_inches("height"),
    })
    store.replace(clean, "player_seasons_clean", partition_by="season")
    schema = (PLAYER_SEASONS + ", is_undrafted boolean, draft_year_int int, draft_round_int int, "
              "draft_number_int int, height_inches int")
    return store.read("player_seasons_clean", schema)


def actor_films_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Credits once per (actor, film), partitioned by year."""
    store = store_for(spark, "actor_films", store)
    rows = drop_copies(read_source(spark, data_dir, "actor_films"), SOURCE_KEYS["actor_films"])
    store.replace(rows, "actor_films_clean", partition_by="year")
    return store.read("actor_films_clean", ACTOR_FILMS)


def devices_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device with the crawler-normalised browser name."""
    return build_devices(read_source(spark, data_dir, "devices"))


def teams_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team with its display name."""
    teams = drop_copies(read_source(spark, data_dir, "teams"), SOURCE_KEYS["teams"])
    return teams.withColumn("full_name", display_name("city", "nickname"))


def source_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys held by more than one row, for every keyed source table."""
    return quality.union_all([quality.key_violations(read_source(spark, data_dir, t), t, keys)
                              for t, keys in SOURCE_KEYS.items()])


def orphan_device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid hits per day whose device is missing or unknown."""
    return quality.orphan_device_hits(typed_hits(read_source(spark, data_dir, "web_events")),
                                      read_source(spark, data_dir, "devices"))


# Domains of enumerated source columns: starting positions, win flags, draft rounds.
START_POSITIONS = ("F", "C", "G")
WIN_FLAGS = (0, 1)


def enum_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values outside the declared domains, with their row counts."""
    return quality.union_all([
        quality.domain_violations(read_source(spark, data_dir, "game_details"), "game_details",
                                  "start_position", quality.in_set(START_POSITIONS)),
        quality.domain_violations(read_source(spark, data_dir, "games"), "games", "home_team_wins",
                                  quality.in_set(WIN_FLAGS)),
        quality.domain_violations(read_source(spark, data_dir, "player_seasons"), "player_seasons",
                                  "draft_round", quality.undrafted_or_number),
    ])


# Reference SQL (DuckDB) -------------------------------------------------------

_SECONDS = r"""CASE WHEN regexp_matches(min, '^(\d+(\.\d+)?)(:(\d*))?$') THEN CAST(floor(
  CAST(regexp_extract(min, '^(\d+(\.\d+)?)(:(\d*))?$', 1) AS DECIMAL(24, 6)) * 60
  + COALESCE(CAST(NULLIF(regexp_extract(min, '^(\d+(\.\d+)?)(:(\d*))?$', 4), '') AS DECIMAL(24, 0)), 0))
  AS INTEGER) END"""

WEB_EVENTS_INGEST_SQL = f"""
WITH {VALID_HITS_CTE}
SELECT user_id, device_id, referrer, host, url, ts AS event_time, event_date FROM valid_hits"""

GAME_DETAILS_INGEST_SQL = f"""
SELECT DISTINCT *, {_SECONDS} AS seconds_played, comment IS NULL AS did_play FROM game_details"""

PLAYER_SEASONS_INGEST_SQL = r"""
SELECT DISTINCT *, draft_year = 'Undrafted' AS is_undrafted,
       CASE WHEN regexp_matches(draft_year, '^\d+$') THEN TRY_CAST(draft_year AS INTEGER) END AS draft_year_int,
       CASE WHEN regexp_matches(draft_round, '^\d+$') THEN TRY_CAST(draft_round AS INTEGER) END AS draft_round_int,
       CASE WHEN regexp_matches(draft_number, '^\d+$') THEN TRY_CAST(draft_number AS INTEGER) END
         AS draft_number_int,
       CASE WHEN regexp_matches(height, '^(\d+)-(\d+)$')
            THEN TRY_CAST(regexp_extract(height, '^(\d+)-(\d+)$', 1) AS INTEGER) * 12
               + TRY_CAST(regexp_extract(height, '^(\d+)-(\d+)$', 2) AS INTEGER) END AS height_inches
FROM player_seasons"""

ACTOR_FILMS_INGEST_SQL = "SELECT DISTINCT * FROM actor_films"

DEVICES_DIMENSION_SQL = """
SELECT DISTINCT *, replace(browser_type, ') Bot', 'Bot') AS browser_type_clean FROM devices"""

TEAMS_DIMENSION_SQL = "SELECT DISTINCT *, city || ' ' || nickname AS full_name FROM teams"


def _keys_sql(table: str, keys: tuple) -> str:
    key_text = " || '|' || ".join(f"COALESCE(CAST({k} AS VARCHAR), '')" for k in keys)
    return f"""
SELECT '{table}' AS table_name, {key_text} AS key_text, sum(n) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY {", ".join(keys)}
HAVING sum(n) >= 2"""


SOURCE_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_keys_sql(t, k)})" for t, k in SOURCE_KEYS.items())

ORPHAN_DEVICE_EVENTS_SQL = f"""
WITH {VALID_HITS_CTE},
r AS (SELECT event_date, user_id,
             CASE WHEN device_id IS NULL THEN 'null_device'
                  WHEN device_id NOT IN (SELECT device_id FROM devices WHERE device_id IS NOT NULL)
                  THEN 'unknown_device' END AS reason
      FROM valid_hits)
SELECT event_date, reason, count(*) AS hits, count(DISTINCT user_id) AS users
FROM r WHERE reason IS NOT NULL GROUP BY event_date, reason"""

ENUM_DOMAIN_VIOLATIONS_SQL = r"""
SELECT 'game_details' AS table_name, 'start_position' AS column_name, start_position AS bad_value,
       count(*) AS row_count
FROM game_details WHERE start_position IS NOT NULL AND start_position NOT IN ('F', 'C', 'G') GROUP BY 3
UNION ALL
SELECT 'games', 'home_team_wins', CAST(home_team_wins AS VARCHAR), count(*)
FROM games WHERE home_team_wins IS NOT NULL AND home_team_wins NOT IN (0, 1) GROUP BY 3
UNION ALL
SELECT 'player_seasons', 'draft_round', draft_round, count(*)
FROM player_seasons WHERE draft_round IS NOT NULL AND draft_round <> 'Undrafted'
  AND NOT regexp_matches(draft_round, '^\d+$') GROUP BY 3"""
