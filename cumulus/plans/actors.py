"""Actor dimension jobs: yearly quality tiers, cumulative snapshots and the Type 2 dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import cumulative as cum
from cumulus.operators import scd
from cumulus.operators.cleaning import drop_copies
from cumulus.plans.common import first_value, last_value, store_for
from cumulus.sources import TableStore, read_source
from cumulus.sources.schemas import ACTORS, ACTORS_SCD, SOURCE_KEYS

SNAPSHOTS = "actors"
DIMENSION = "actors_scd"
SCD_COLUMNS = ["actor", "actorid", "streak_identifier", "quality_class", "is_active",
               "start_year", "end_year", "current_year"]


def actor_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits with one row per actor and film."""
    return drop_copies(read_source(spark, data_dir, "actor_films"), SOURCE_KEYS["actor_films"])


def _years(spark: SparkSession, data_dir: str) -> DataFrame:
    return cum.actor_years(actor_credits(spark, data_dir))


def actor_quality_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality tier of each actor's year of films."""
    return _years(spark, data_dir).select(
        "actorid", "year", F.col("films_count").alias("films"), "avg_rating", "quality_class")


def actors_cumulative_backfill(spark: SparkSession, data_dir: str, through=None,
                               store: TableStore | None = None) -> DataFrame:
    """Every year's actor snapshot in one pass, one partition per film_year."""
    store = store_for(spark, SNAPSHOTS, store)
    years = _years(spark, data_dir)
    end = int(through) if through is not None else last_value(years, "year")
    store.replace_partitions(cum.actors_backfill(years, end), SNAPSHOTS, "film_year")
    return store.read(SNAPSHOTS, ACTORS)


def advance_actors(store: TableStore, years: DataFrame, year: int) -> None:
    """Write the snapshot of ``year`` from the stored previous year (seeded when missing)."""
    first = first_value(years, "year")
    if year - 1 >= first and str(year - 1) not in store.partition_values(SNAPSHOTS, "film_year"):
        store.replace_partitions(cum.actors_backfill(years, year - 1, since=year - 1), SNAPSHOTS, "film_year")
    previous = store.read_partition(SNAPSHOTS, ACTORS, "film_year", year - 1)
    today = years.where(F.col("year") == year)
    store.replace_partitions(cum.actors_step(previous, today, year).checkpoint(), SNAPSHOTS, "film_year")


def actors_cumulative_step(spark: SparkSession, data_dir: str, year: int = 1975,
                           store: TableStore | None = None) -> DataFrame:
    """Advance the actor snapshot table by one year."""
    store = store_for(spark, SNAPSHOTS, store)
    advance_actors(store, _years(spark, data_dir), year)
    return store.read_partition(SNAPSHOTS, ACTORS, "film_year", year)


def _states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors' years without their films, which the dimension doesn't need."""
    return _years(spark, data_dir).drop("films")


def _scd_backfill(years: DataFrame, cutoff: int, stamp: int) -> DataFrame:
    snaps = cum.actors_backfill(years, cutoff)
    return scd.scd2_backfill(snaps, ["actorid"], "film_year", ["quality_class", "is_active"],
                             through=cutoff, stamp=stamp, start="start_year", end="end_year",
                             current="current_year", carry=["actor"]).select(*SCD_COLUMNS)


def actors_scd_backfill(spark: SparkSession, data_dir: str, cutoff: int = 2006, stamp: int = 2007,
                        store: TableStore | None = None) -> DataFrame:
    """Type 2 actor dimension from yearly snapshots up to a cutoff year."""
    store = store_for(spark, DIMENSION, store)
    store.replace(_scd_backfill(_states(spark, data_dir), cutoff, stamp), f"{DIMENSION}_{cutoff}")
    return store.read(f"{DIMENSION}_{cutoff}", ACTORS_SCD)


def actors_scd_increment(spark: SparkSession, data_dir: str, year: int = 2007,
                         store: TableStore | None = None) -> DataFrame:
    """Merge one year's snapshot into the actor dimension built through the year before.

    The store keeps one version per year, so a rerun reads the same previous
    version and replaces only its own.
    """
    store = store_for(spark, DIMENSION, store)
    years = _states(spark, data_dir)
    before, after = f"{DIMENSION}_{year - 1}", f"{DIMENSION}_{year}"
    if not store.exists(before):
        store.replace(_scd_backfill(years, year - 1, year - 1), before)
    previous = store.read(before, ACTORS_SCD)
    snapshot = cum.actors_backfill(years, year, since=year)
    merged = scd.scd2_increment(previous, snapshot, ["actorid"], ["quality_class", "is_active"], year,
                                start="start_year", end="end_year", current="current_year",
                                carry=["actor"]).select(*SCD_COLUMNS)
    store.replace(merged, after)
    return store.read(after, ACTORS_SCD)


def actor_films_yearly_snapshot_audit(spark: SparkSession, data_dir: str, through: int | None = None) -> DataFrame:
    """Years that the stored actor snapshots lack, for every actor known from films or snapshots."""
    snapshots = read_source(spark, data_dir, "actor_snapshots")
    through = last_value(snapshots, "film_year") if through is None else through
    return cum.missing_snapshots(read_source(spark, data_dir, "actor_films"), snapshots, through or 0)


def film_cast_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film's cast by the quality tier the actors held before it."""
    return cum.cast_tiers(actor_credits(spark, data_dir))


# Reference SQL (DuckDB) -------------------------------------------------------

_YEARS_CTE = """
WITH af AS (SELECT DISTINCT * FROM actor_films),
yr AS (
  SELECT actorid, year, max(actor) AS actor, count(*) AS films,
         CASE WHEN count(rating) > 0
              THEN CAST(sum(CAST(rating AS DECIMAL(4, 1))) AS DOUBLE) / count(rating) END AS avg_rating,
         list(struct_pack(film := film, votes := votes, rating := rating, filmid := filmid)
              ORDER BY filmid) AS yfilms
  FROM af GROUP BY actorid, year),
yt AS (
  SELECT *, CASE WHEN avg_rating > 8 THEN 'star' WHEN avg_rating > 7 THEN 'good'
                 WHEN avg_rating > 6 THEN 'average' WHEN avg_rating IS NOT NULL THEN 'bad' END
              AS quality_class
  FROM yr)"""


def _snapshot_cte(hi: str = "(SELECT max(year) FROM yt)", lo: str = "f") -> str:
    return _YEARS_CTE + f""",
firsts AS (SELECT actorid, min(year) AS f FROM yt GROUP BY actorid),
grid AS (SELECT actorid, CAST(unnest(range(greatest(f, {lo}), {hi} + 1)) AS INTEGER) AS fy FROM firsts),
snap AS (
  SELECT g.actorid, g.fy, flatten(list(y.yfilms ORDER BY y.year)) AS films,
         (list(y.quality_class ORDER BY y.year))[-1] AS quality_class,
         (list(y.actor ORDER BY y.year))[-1] AS actor, max(y.year) = g.fy AS is_active
  FROM grid g JOIN yt y ON y.actorid = g.actorid AND y.year <= g.fy
  GROUP BY g.actorid, g.fy)"""


ACTOR_QUALITY_TIERS_SQL = _YEARS_CTE + " SELECT actorid, year, films, avg_rating, quality_class FROM yt"

ACTORS_CUMULATIVE_BACKFILL_SQL = _snapshot_cte() + """
SELECT actor, actorid, fy AS film_year, films, quality_class, is_active FROM snap"""

ACTORS_CUMULATIVE_STEP_SQL = _snapshot_cte("1975") + """
SELECT actor, actorid, fy AS film_year, films, quality_class, is_active FROM snap WHERE fy = 1975"""


def _scd_sql(cutoff: int, stamp: int) -> str:
    return _snapshot_cte(str(cutoff)) + f""",
flags AS (
  SELECT actorid, fy, quality_class, is_active, actor,
         CASE WHEN row_number() OVER w = 1 THEN 0
              WHEN quality_class IS NOT DISTINCT FROM lag(quality_class) OVER w
               AND is_active IS NOT DISTINCT FROM lag(is_active) OVER w THEN 0 ELSE 1 END AS ch
  FROM snap WINDOW w AS (PARTITION BY actorid ORDER BY fy)),
streaks AS (SELECT *, sum(ch) OVER (PARTITION BY actorid ORDER BY fy) AS sid FROM flags),
names AS (SELECT actorid, (list(actor ORDER BY fy))[-1] AS actor FROM snap GROUP BY actorid)
SELECT n.actor, s.actorid, CAST(s.sid AS BIGINT) AS streak_identifier,
       any_value(s.quality_class) AS quality_class, any_value(s.is_active) AS is_active,
       min(s.fy) AS start_year, max(s.fy) AS end_year, CAST({stamp} AS INTEGER) AS current_year
FROM streaks s JOIN names n USING (actorid)
GROUP BY n.actor, s.actorid, s.sid"""


ACTORS_SCD_BACKFILL_SQL = _scd_sql(2006, 2007)
ACTORS_SCD_INCREMENT_SQL = _scd_sql(2007, 2007)

ACTOR_FILMS_YEARLY_SNAPSHOT_AUDIT_SQL = """
WITH known AS (SELECT actorid, year FROM actor_films UNION SELECT actorid, film_year FROM actor_snapshots),
firsts AS (SELECT actorid, min(year) AS first_year FROM known GROUP BY actorid),
years AS (SELECT unnest(range((SELECT min(year) FROM known), (SELECT max(film_year) + 1 FROM actor_snapshots))) AS y)
SELECT f.actorid, CAST(y AS INTEGER) AS missing_year, f.first_year FROM firsts f JOIN years ON y >= f.first_year
WHERE NOT EXISTS (SELECT 1 FROM actor_snapshots s WHERE s.actorid = f.actorid AND s.film_year = y)"""

FILM_CAST_TIERS_SQL = _YEARS_CTE + """,
held AS (SELECT af.*, y.year AS earlier, y.quality_class AS tier FROM af ASOF LEFT JOIN yt y
         ON af.actorid = y.actorid AND af.year > y.year)
SELECT filmid, count(*) AS cast_size, count(*) FILTER (WHERE tier = 'star') AS stars,
       count(*) FILTER (WHERE tier = 'good') AS good, count(*) FILTER (WHERE tier = 'average') AS average,
       count(*) FILTER (WHERE tier = 'bad') AS bad,
       count(*) FILTER (WHERE tier IS NULL AND earlier IS NOT NULL) AS unrated,
       count(*) FILTER (WHERE earlier IS NULL) AS newcomers,
       CASE WHEN count(rating) > 0 THEN CAST(sum(CAST(rating AS DECIMAL(4, 1))) AS DOUBLE) / count(rating) END AS avg_rating
FROM held GROUP BY filmid"""
