"""Player dimension jobs: season tiers, cumulative snapshots and the Type 2 dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import cumulative as cum
from cumulus.operators import scd
from cumulus.operators.cleaning import drop_copies
from cumulus.plans.common import first_value, last_value, store_for
from cumulus.sources import TableStore, read_source
from cumulus.sources.schemas import PLAYERS, PLAYERS_SCD, SOURCE_KEYS

SNAPSHOTS = "players"
DIMENSION = "players_scd"
SCD_COLUMNS = ["player_name", "streak_identifier", "is_active", "scoring_class",
               "start_season", "end_season", "current_season"]


def player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season lines with exact repeats collapsed."""
    return drop_copies(read_source(spark, data_dir, "player_seasons"), SOURCE_KEYS["player_seasons"])


def _through(seasons: DataFrame, through):
    return int(through) if through is not None else last_value(seasons, "season")


def player_scoring_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring tier of every player season."""
    return cum.season_tiers(player_seasons(spark, data_dir))


def players_cumulative_backfill(spark: SparkSession, data_dir: str, through=None,
                                store: TableStore | None = None) -> DataFrame:
    """Every season's player snapshot in one pass, one partition per season."""
    store = store_for(spark, SNAPSHOTS, store)
    seasons = player_seasons(spark, data_dir)
    store.replace_partitions(cum.players_backfill(seasons, _through(seasons, through)),
                             SNAPSHOTS, "current_season")
    return store.read(SNAPSHOTS, PLAYERS)


def _step(store: TableStore, seasons: DataFrame, season: int) -> None:
    previous = store.read_partition(SNAPSHOTS, PLAYERS, "current_season", season - 1)
    today = seasons.where(F.col("season") == season)
    store.replace_partitions(cum.players_step(previous, today, season).checkpoint(),
                             SNAPSHOTS, "current_season")


def advance_players(store: TableStore, seasons: DataFrame, season: int) -> None:
    """Write the snapshot of ``season`` from the stored previous season.

    A table without the previous season is seeded by the one-pass backfill.
    """
    first = first_value(seasons, "season")
    have = store.partition_values(SNAPSHOTS, "current_season")
    if season - 1 >= first and str(season - 1) not in have:
        store.replace_partitions(cum.players_backfill(seasons, season - 1, since=season - 1), SNAPSHOTS, "current_season")
    _step(store, seasons, season)


def players_cumulative_step(spark: SparkSession, data_dir: str, season: int = 2022,
                            store: TableStore | None = None) -> DataFrame:
    """Advance the player snapshot table by one season."""
    store = store_for(spark, SNAPSHOTS, store)
    advance_players(store, player_seasons(spark, data_dir), season)
    return store.read_partition(SNAPSHOTS, PLAYERS, "current_season", season)


def players_cumulative_replay(spark: SparkSession, data_dir: str, through=None,
                              store: TableStore | None = None) -> DataFrame:
    """Apply the one-season step from the first season on, resuming after the last written one.

    Each step reads the partition the previous step committed, so a stopped
    run restarts after its last complete season and never sees a partial one.
    """
    store = store_for(spark, SNAPSHOTS, store)
    seasons = player_seasons(spark, data_dir)
    first, last = first_value(seasons, "season"), _through(seasons, through)
    have = {int(v) for v in store.partition_values(SNAPSHOTS, "current_season")}
    season = first
    while season in have:
        season += 1
    for s in range(season, last + 1):
        _step(store, seasons, s)
    return store.read(SNAPSHOTS, PLAYERS).where(F.col("current_season") <= last)


def player_improvement_ratio(spark: SparkSession, data_dir: str, season: int = 2001,
                             tier: str = "star") -> DataFrame:
    """Latest over first season points of one season's players of a tier."""
    snap = cum.players_backfill(player_seasons(spark, data_dir), season, since=season)
    return cum.history_growth_ratio(snap.where(F.col("scoring_class") == tier))


def player_career_endpoints(spark: SparkSession, data_dir: str, season: int = 2000,
                            text: str = "Ar") -> DataFrame:
    """First-season points and latest line of players whose name contains ``text``."""
    snap = cum.players_backfill(player_seasons(spark, data_dir), season, since=season)
    return cum.history_endpoints(snap.where(F.col("player_name").contains(text)))


def _scd_backfill(seasons: DataFrame, cutoff: int) -> DataFrame:
    snaps = cum.players_backfill(seasons, cutoff).select(
        "player_name", "current_season", "scoring_class", "is_active")
    return scd.scd2_backfill(snaps, ["player_name"], "current_season", ["scoring_class", "is_active"],
                             through=cutoff, start="start_season", end="end_season",
                             current="current_season").select(*SCD_COLUMNS)


def players_scd_backfill(spark: SparkSession, data_dir: str, cutoff: int = 2021,
                         store: TableStore | None = None) -> DataFrame:
    """Type 2 player dimension over tier and activity up to a cutoff season."""
    store = store_for(spark, DIMENSION, store)
    store.replace_partitions(_scd_backfill(player_seasons(spark, data_dir), cutoff), DIMENSION, "current_season")
    return store.read_partition(DIMENSION, PLAYERS_SCD, "current_season", cutoff)


def merge_season(store: TableStore, seasons: DataFrame, season: int) -> None:
    """Write dimension version ``season`` from version ``season - 1`` and the season's snapshot.

    Each version of the dimension is a partition keyed by ``current_season``;
    a rerun replaces its version.  Missing inputs are seeded from the sources.
    """
    if str(season - 1) not in store.partition_values(DIMENSION, "current_season"):
        store.replace_partitions(_scd_backfill(seasons, season - 1), DIMENSION, "current_season")
    previous = store.read_partition(DIMENSION, PLAYERS_SCD, "current_season", season - 1)
    if str(season) in store.partition_values(SNAPSHOTS, "current_season"):
        snapshot = store.read_partition(SNAPSHOTS, PLAYERS, "current_season", season)
    else:
        snapshot = cum.players_backfill(seasons, season, since=season)
    merged = scd.scd2_increment(previous, snapshot.select("player_name", "scoring_class", "is_active"),
                                ["player_name"], ["scoring_class", "is_active"], season,
                                start="start_season", end="end_season", current="current_season")
    store.replace_partitions(merged.select(*SCD_COLUMNS).checkpoint(), DIMENSION, "current_season")


def players_scd_increment(spark: SparkSession, data_dir: str, season: int = 2022,
                          store: TableStore | None = None) -> DataFrame:
    """Merge one season's snapshot into the Type 2 player dimension."""
    store = store_for(spark, DIMENSION, store)
    merge_season(store, player_seasons(spark, data_dir), season)
    return store.read_partition(DIMENSION, PLAYERS_SCD, "current_season", season)


def scd_range_audit(spark: SparkSession, data_dir: str, cutoff: int = 2021) -> DataFrame:
    """Overlapping, gapped, reversed, repeated or wrongly open ranges of the dimension."""
    dim = _scd_backfill(player_seasons(spark, data_dir), cutoff)
    return scd.range_audit(dim, ["player_name"], "start_season", "end_season", "current_season")


def season_refresh(spark: SparkSession, data_dir: str, season: int = 2022,
                   store: TableStore | None = None) -> DataFrame:
    """Season entry point: snapshot step, then dimension merge; finished steps are skipped."""
    store = store_for(spark, "season_refresh", store)
    seasons = player_seasons(spark, data_dir)
    if not store.is_done(f"players-{season}"):
        advance_players(store, seasons, season)
        store.mark_done(f"players-{season}")
    if not store.is_done(f"players_scd-{season}"):
        merge_season(store, seasons, season)
        store.mark_done(f"players_scd-{season}")
    return store.read_partition(DIMENSION, PLAYERS_SCD, "current_season", season)


# Reference SQL (DuckDB) -------------------------------------------------------

_TIER = ("CASE WHEN {v} > 20 THEN 'star' WHEN {v} > 15 THEN 'good' "
         "WHEN {v} > 10 THEN 'average' ELSE 'bad' END")
_ATTRS = ("height", "college", "country", "draft_year", "draft_round", "draft_number")


def _snapshot_cte(hi: str = "(SELECT max(season) FROM ps)", lo: str = "f") -> str:
    attrs = ",\n    ".join(
        f"(list(p.{a} ORDER BY p.season) FILTER (WHERE p.{a} IS NOT NULL))[-1] AS {a}" for a in _ATTRS)
    return f"""
WITH ps AS (SELECT DISTINCT * FROM player_seasons),
firsts AS (SELECT player_name, min(season) AS f FROM ps GROUP BY player_name),
grid AS (SELECT player_name, CAST(unnest(range(greatest(f, {lo}), {hi} + 1)) AS INTEGER) AS cur FROM firsts),
snap AS (
  SELECT g.player_name, g.cur,
    list(struct_pack(season := p.season, gp := p.gp, pts := p.pts, reb := p.reb, ast := p.ast)
         ORDER BY p.season) AS season_stats,
    (list(p.pts ORDER BY p.season))[1] AS first_pts,
    (list(p.pts ORDER BY p.season))[-1] AS last_pts,
    (list(p.gp ORDER BY p.season))[-1] AS last_gp,
    (list(p.reb ORDER BY p.season))[-1] AS last_reb,
    (list(p.ast ORDER BY p.season))[-1] AS last_ast,
    max(p.season) AS last_season,
    {attrs}
  FROM grid g JOIN ps p ON p.player_name = g.player_name AND p.season <= g.cur
  GROUP BY g.player_name, g.cur),
players AS (
  SELECT player_name, {", ".join(_ATTRS)}, season_stats,
         {_TIER.format(v="last_pts")} AS scoring_class,
         CAST(cur - last_season AS INTEGER) AS years_since_last_season, cur AS current_season,
         last_season = cur AS is_active, first_pts, last_pts, last_gp, last_reb, last_ast, last_season
  FROM snap)"""


_PLAYER_COLUMNS = (f"player_name, {', '.join(_ATTRS)}, season_stats, scoring_class, "
                   "years_since_last_season, current_season, is_active")

PLAYER_SCORING_TIERS_SQL = f"""
SELECT DISTINCT player_name, season, pts, {_TIER.format(v="pts")} AS scoring_class FROM player_seasons"""

PLAYERS_CUMULATIVE_BACKFILL_SQL = _snapshot_cte() + f" SELECT {_PLAYER_COLUMNS} FROM players"
PLAYERS_CUMULATIVE_REPLAY_SQL = PLAYERS_CUMULATIVE_BACKFILL_SQL
PLAYERS_CUMULATIVE_STEP_SQL = (_snapshot_cte() + f" SELECT {_PLAYER_COLUMNS} FROM players"
                               " WHERE current_season = 2022")

PLAYER_IMPROVEMENT_RATIO_SQL = _snapshot_cte("2001", "2001") + """
SELECT player_name,
       CAST(last_pts AS DOUBLE) / CASE WHEN first_pts = 0 THEN 1.0 ELSE CAST(first_pts AS DOUBLE) END
         AS latest_season_div_by_current
FROM players WHERE scoring_class = 'star'"""

PLAYER_CAREER_ENDPOINTS_SQL = _snapshot_cte("2000", "2000") + """
SELECT player_name, first_pts AS first_season_pts, last_season AS season, last_gp AS gp, last_pts AS pts,
       last_reb AS reb, last_ast AS ast, scoring_class
FROM players WHERE contains(player_name, 'Ar')"""


def _scd_sql(cutoff: int) -> str:
    return _snapshot_cte(str(cutoff)) + f""",
flags AS (
  SELECT player_name, current_season, scoring_class, is_active,
         CASE WHEN row_number() OVER w = 1 THEN 0
              WHEN scoring_class IS NOT DISTINCT FROM lag(scoring_class) OVER w
               AND is_active IS NOT DISTINCT FROM lag(is_active) OVER w THEN 0 ELSE 1 END AS ch
  FROM players WINDOW w AS (PARTITION BY player_name ORDER BY current_season)),
streaks AS (SELECT *, sum(ch) OVER (PARTITION BY player_name ORDER BY current_season) AS sid FROM flags),
dim AS (
  SELECT player_name, CAST(sid AS BIGINT) AS streak_identifier, any_value(is_active) AS is_active,
         any_value(scoring_class) AS scoring_class, min(current_season) AS start_season,
         max(current_season) AS end_season, CAST({cutoff} AS INTEGER) AS current_season
  FROM streaks GROUP BY player_name, sid)"""


PLAYERS_SCD_BACKFILL_SQL = _scd_sql(2021) + " SELECT * FROM dim"
PLAYERS_SCD_INCREMENT_SQL = _scd_sql(2022) + " SELECT * FROM dim"
SEASON_REFRESH_SQL = PLAYERS_SCD_INCREMENT_SQL
SCD_RANGE_AUDIT_SQL = _scd_sql(2021) + """,
checked AS (
  SELECT *, lag(end_season) OVER (PARTITION BY player_name ORDER BY start_season, end_season) AS prev_end,
         row_number() OVER (PARTITION BY player_name ORDER BY start_season DESC, end_season DESC) AS from_last,
         count(*) OVER (PARTITION BY player_name, start_season) AS dups
  FROM dim)
SELECT DISTINCT player_name, start_season, problem FROM (
  SELECT player_name, start_season, 'duplicate_key' AS problem FROM checked WHERE dups > 1
  UNION ALL SELECT player_name, start_season, 'reversed' FROM checked WHERE start_season > end_season
  UNION ALL SELECT player_name, start_season, 'overlap' FROM checked WHERE start_season <= prev_end
  UNION ALL SELECT player_name, start_season, 'gap' FROM checked WHERE start_season > prev_end + 1
  UNION ALL SELECT player_name, start_season, 'open_end' FROM checked
            WHERE from_last = 1 AND end_season <> current_season)"""
