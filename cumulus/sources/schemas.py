"""Declared schemas (DDL text) of the source tables and of the tables the jobs write.

Sources are read with these schemas rather than inferred ones, so a file
with a drifted type fails loudly instead of changing results.
"""

from __future__ import annotations

PLAYER_SEASONS = (
    "player_name string, age int, height string, weight int, college string, country string, "
    "draft_year string, draft_round string, draft_number string, gp int, pts float, reb float, "
    "ast float, season int")

ACTOR_FILMS = (
    "actor string, actorid string, film string, year int, votes int, rating float, filmid string")

TEAMS = (
    "team_id bigint, abbreviation string, nickname string, city string, arena string, "
    "arenacapacity int, yearfounded int")

GAMES = (
    "game_id bigint, game_date_est date, season int, home_team_id bigint, visitor_team_id bigint, "
    "pts_home int, pts_away int, home_team_wins int")

GAME_DETAILS = (
    "game_id bigint, team_id bigint, team_abbreviation string, team_city string, player_id bigint, "
    "player_name string, start_position string, comment string, min string, fgm int, fga int, "
    "reb int, ast int, pts int, plus_minus int")

DEVICES = (
    "device_id bigint, browser_type string, browser_version_major int, device_type string, "
    "os_type string, os_version_major int")

WEB_EVENTS = (
    "user_id bigint, device_id bigint, referrer string, host string, url string, event_time string")

LATE_HITS = f"load_date date, {WEB_EVENTS}"

ACTOR_SNAPSHOTS = "actorid string, film_year int"

TEAM_LOADS = f"load_date date, {TEAMS}"

SOURCES = {
    "player_seasons": PLAYER_SEASONS,
    "actor_films": ACTOR_FILMS,
    "teams": TEAMS,
    "games": GAMES,
    "game_details": GAME_DETAILS,
    "devices": DEVICES,
    "web_events": WEB_EVENTS,
    "late_hits": LATE_HITS,
    "actor_snapshots": ACTOR_SNAPSHOTS,
    "team_loads": TEAM_LOADS,
}

# Natural keys of the source tables; rows equal in the key are copies.
SOURCE_KEYS = {
    "player_seasons": ("player_name", "season"),
    "actor_films": ("actorid", "filmid"),
    "teams": ("team_id",),
    "games": ("game_id",),
    "game_details": ("game_id", "player_id"),
    "devices": ("device_id",),
}

# Typed page hits after validation.
HITS = (
    "user_id bigint, device_id bigint, referrer string, host string, url string, "
    "event_time timestamp_ntz, event_date date")

SEASON_STATS = "array<struct<season:int,gp:int,pts:float,reb:float,ast:float>>"
PLAYERS = (
    "player_name string, height string, college string, country string, draft_year string, "
    f"draft_round string, draft_number string, season_stats {SEASON_STATS}, scoring_class string, "
    "years_since_last_season int, current_season int, is_active boolean")

PLAYERS_SCD = (
    "player_name string, streak_identifier bigint, is_active boolean, scoring_class string, "
    "start_season int, end_season int, current_season int")

FILMS = "array<struct<film:string,votes:int,rating:float,filmid:string>>"
ACTORS = (
    f"actor string, actorid string, film_year int, films {FILMS}, quality_class string, "
    "is_active boolean")

ACTORS_SCD = (
    "actor string, actorid string, streak_identifier bigint, quality_class string, "
    "is_active boolean, start_year int, end_year int, current_year int")

TEAM_HISTORY = (
    "team_id bigint, streak_identifier bigint, arena string, arenacapacity int, start_load date, "
    "end_load date, current_load date")

USER_DEVICES_CUMULATED = (
    "user_id string, browser_type string, active_dt date, dates_active array<date>")

HOSTS_CUMULATED = (
    "user_id string, browser_type string, host_activity_datelist bigint, "
    "dim_is_active_l30 boolean, dim_is_weekly_active boolean, dim_is_yesterday_active boolean")

USERS_GROWTH_ACCOUNTING = (
    "user_id string, first_active_date date, last_active_date date, daily_active_state string, "
    "weekly_active_state string, dates_active array<date>, date date")

DEVICE_HITS_DASHBOARD = (
    "aggregation_level string, os_type string, device_type string, browser_type string, "
    "number_of_hits bigint")

VERTICES = ("identifier string, type string, properties string")

EDGES = (
    "subject_identifier string, subject_type string, object_identifier string, "
    "object_type string, edge_type string, properties string")
