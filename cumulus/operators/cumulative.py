"""Cumulative snapshot tables.

A snapshot has one row per entity and period and carries the entity's whole
history in an array, so "what did this entity look like at period p" is a
single-partition read.  Two ways to build it give the same rows:

* ``*_step`` joins the previous period's snapshot with the period's source
  rows (a full outer join on the key), the daily production path;
* ``*_backfill`` gathers each entity's rows once and generates every period
  from its first, filtering the history per row.  That is one shuffle for
  the whole history instead of one join per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions import nth, quality_class, scoring_class

PLAYER_ATTRS = ("height", "college", "country", "draft_year", "draft_round", "draft_number")
PLAYER_STATS = ("season", "gp", "pts", "reb", "ast")
FILM_FIELDS = ("film", "votes", "rating", "filmid")


def _last_non_null(history: Column, field: str) -> Column:
    return nth(F.filter(history, lambda x: x[field].isNotNull()), -1)[field]


def _stats_struct(row: Column | None = None, fields: Sequence[str] = PLAYER_STATS) -> Column:
    get = (lambda f: row[f]) if row is not None else F.col
    return F.struct(*[get(f).alias(f) for f in fields])


# players ---------------------------------------------------------------------

def players_backfill(seasons: DataFrame, through: int, since: int | None = None) -> DataFrame:
    """Player snapshots for every season up to ``through``.

    ``seasons`` holds one row per player and season.  Attributes take the
    latest non-null value up to the snapshot season; the tier is that of the
    latest played season.
    """
    played = (seasons.where(F.col("season") <= through)
              .groupBy("player_name")
              .agg(F.sort_array(F.collect_list(F.struct(*PLAYER_STATS, *PLAYER_ATTRS))).alias("played"))
              .withColumn("first_season", nth("played", 1)["season"]))
    start = F.col("first_season") if since is None else F.greatest("first_season", F.lit(since))
    rows = (played.where(start <= F.lit(through))
            .select("player_name", "played",
                    F.explode(F.sequence(start, F.lit(through))).alias("current_season")))
    hist = F.filter("played", lambda x: x["season"] <= F.col("current_season"))
    rows = rows.select("player_name", "current_season", hist.alias("hist"))
    latest = nth("hist", -1)
    return rows.select(
        "player_name",
        *[_last_non_null(F.col("hist"), a).alias(a) for a in PLAYER_ATTRS],
        F.transform("hist", lambda x: _stats_struct(x)).alias("season_stats"),
        scoring_class(latest["pts"]).alias("scoring_class"),
        (F.col("current_season") - latest["season"]).alias("years_since_last_season"),
        "current_season",
        (latest["season"] == F.col("current_season")).alias("is_active"))


def players_step(previous: DataFrame, today: DataFrame, season: int) -> DataFrame:
    """Snapshot of ``season`` from the snapshot of ``season - 1`` and the season's rows.

    Today's non-null attributes win; an active player appends a season and
    is re-tiered, an absent one keeps history and tier and ages by a season.
    An empty ``previous`` seeds the table.
    """
    p = previous.select([F.col(c).alias("p_" + c) for c in previous.columns])
    t = today.select([F.col(c).alias("t_" + c) for c in today.columns])
    j = p.join(t, F.col("p_player_name") == F.col("t_player_name"), "full")
    active = F.col("t_player_name").isNotNull()
    new_stat = F.array(F.struct(*[F.col("t_" + f).alias(f) for f in PLAYER_STATS]))
    return j.select(
        F.coalesce("t_player_name", "p_player_name").alias("player_name"),
        *[F.coalesce("t_" + a, "p_" + a).alias(a) for a in PLAYER_ATTRS],
        F.when(active, F.concat(F.coalesce("p_season_stats", F.array().cast(
            "array<struct<season:int,gp:int,pts:float,reb:float,ast:float>>")), new_stat))
        .otherwise(F.col("p_season_stats")).alias("season_stats"),
        F.when(active, scoring_class(F.col("t_pts"))).otherwise(F.col("p_scoring_class")).alias("scoring_class"),
        F.when(active, F.lit(0)).otherwise(F.col("p_years_since_last_season") + 1).alias("years_since_last_season"),
        F.lit(season).alias("current_season"),
        active.alias("is_active"))


def season_tiers(seasons: DataFrame) -> DataFrame:
    """Scoring tier of each player season."""
    return seasons.select("player_name", "season", "pts", scoring_class(F.col("pts")).alias("scoring_class"))


def history_growth_ratio(snapshot: DataFrame, history: str = "season_stats", field: str = "pts") -> DataFrame:
    """Latest season's measure over the first's (a first value of 0 divides by 1)."""
    first = nth(history, 1)[field].cast("double")
    last = nth(history, -1)[field].cast("double")
    return snapshot.select("player_name", (last / F.when(first == 0, F.lit(1.0)).otherwise(first))
                           .alias("latest_season_div_by_current"))


def history_endpoints(snapshot: DataFrame, history: str = "season_stats", field: str = "pts") -> DataFrame:
    """First season's measure and the latest season's line, flattened."""
    latest = nth(history, -1)
    return snapshot.select(
        "player_name", nth(history, 1)[field].alias(f"first_season_{field}"),
        *[latest[f].alias(f) for f in PLAYER_STATS],
        scoring_class(latest["pts"]).alias("scoring_class"))


# actors ----------------------------------------------------------------------

def actor_years(credits: DataFrame) -> DataFrame:
    """One row per actor and year: the year's films, mean rating and tier.

    ``credits`` holds one row per actor and film.  The mean is taken over the
    ratings as exact tenths, divided once in double.
    """
    films = F.sort_array(F.collect_list(F.struct("filmid", *FILM_FIELDS[:3])))
    rating_sum = F.sum(F.col("rating").cast("decimal(4,1)")).cast("double")
    rated = F.count("rating")
    years = (credits.groupBy("actorid", "year")
             .agg(films.alias("_films"), rating_sum.alias("_sum"), rated.alias("_rated"),
                  F.count(F.lit(1)).alias("films_count"), F.max("actor").alias("actor")))
    avg = F.when(F.col("_rated") > 0, F.col("_sum") / F.col("_rated"))
    return years.select(
        "actorid", "year", "actor", "films_count",
        F.transform("_films", lambda f: F.struct(*[f[c].alias(c) for c in FILM_FIELDS])).alias("films"),
        avg.alias("avg_rating"), quality_class(avg).alias("quality_class"))


def actors_backfill(years: DataFrame, through: int, since: int | None = None) -> DataFrame:
    """Actor snapshots for every year from each actor's first film year.

    Without a ``films`` column in ``years`` they hold the actor's state only.
    """
    fields = [c for c in ("year", "films", "quality_class", "actor") if c in years.columns]
    per_actor = (years.where(F.col("year") <= through)
                 .groupBy("actorid")
                 .agg(F.sort_array(F.collect_list(F.struct(*fields)))
                      .alias("years"))
                 .withColumn("first_year", nth("years", 1)["year"]))
    start = F.col("first_year") if since is None else F.greatest("first_year", F.lit(since))
    rows = (per_actor.where(start <= F.lit(through))
            .select("actorid", "years", F.explode(F.sequence(start, F.lit(through))).alias("film_year")))
    hist = F.filter("years", lambda y: y["year"] <= F.col("film_year"))
    rows = rows.select("actorid", "film_year", hist.alias("hist"))
    latest = nth("hist", -1)
    films = [F.flatten(F.transform("hist", lambda y: y["films"])).alias("films")] if "films" in fields else []
    return rows.select(
        latest["actor"].alias("actor"), "actorid", "film_year", *films,
        latest["quality_class"].alias("quality_class"),
        (latest["year"] == F.col("film_year")).alias("is_active"))


def actors_step(previous: DataFrame, today_years: DataFrame, year: int) -> DataFrame:
    """Snapshot of ``year`` from the snapshot of ``year - 1`` and the year's films."""
    p = previous.select([F.col(c).alias("p_" + c) for c in ("actor", "actorid", "films", "quality_class")])
    t = today_years.select([F.col(c).alias("t_" + c) for c in ("actor", "actorid", "films", "quality_class")])
    j = p.join(t, F.col("p_actorid") == F.col("t_actorid"), "full")
    active = F.col("t_actorid").isNotNull()
    empty = F.array().cast("array<struct<film:string,votes:int,rating:float,filmid:string>>")
    return j.select(
        F.when(active, F.col("t_actor")).otherwise(F.col("p_actor")).alias("actor"),
        F.coalesce("t_actorid", "p_actorid").alias("actorid"),
        F.lit(year).alias("film_year"),
        F.concat(F.coalesce("p_films", empty), F.coalesce("t_films", empty)).alias("films"),
        F.when(active, F.col("t_quality_class")).otherwise(F.col("p_quality_class")).alias("quality_class"),
        active.alias("is_active"))


def missing_snapshots(credits: DataFrame, snapshots: DataFrame, through: int) -> DataFrame:
    """Years without a stored snapshot, from an actor's first known year to ``through``.

    Each actor's stored years are gathered once; there are no more than years in the calendar.
    """
    known = credits.select("actorid", "year", F.lit(None).cast("int").alias("stored")).unionByName(
        snapshots.select("actorid", F.col("film_year").alias("year"), F.col("film_year").alias("stored")))
    actors = known.groupBy("actorid").agg(F.min("year").alias("first_year"), F.collect_set("stored").alias("stored"))
    needed = F.sequence("first_year", F.lit(through))
    return (actors.where(F.col("first_year") <= through)
            .select("actorid", F.explode(F.array_except(needed, "stored")).alias("missing_year"), "first_year"))


def cast_tiers(credits: DataFrame) -> DataFrame:
    """Per film: its cast by the quality tier each actor held before the film's year, and its mean rating."""
    by_year = Window.partitionBy("actorid").orderBy("year")
    held = actor_years(credits).select("actorid", "year", F.lag("year").over(by_year).alias("earlier"),
                                       F.lag("quality_class").over(by_year).alias("tier"))
    rated = F.count("rating")
    tiers = {"stars": "star", "good": "good", "average": "average", "bad": "bad"}
    return credits.join(held, ["actorid", "year"]).groupBy("filmid").agg(
        F.count(F.lit(1)).alias("cast_size"),
        *[F.count_if(F.col("tier") == tier).alias(name) for name, tier in tiers.items()],
        F.count_if(F.col("tier").isNull() & F.col("earlier").isNotNull()).alias("unrated"),
        F.count_if(F.col("earlier").isNull()).alias("newcomers"),
        F.when(rated > 0, F.sum(F.col("rating").cast("decimal(4,1)")).cast("double") / rated).alias("avg_rating"))
