"""Network jobs over box scores and film credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import network
from cumulus.plans.actors import actor_credits
from cumulus.sources import read_source


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "game_details").select("player_id", "game_id")


def player_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of players linked by shared games."""
    return network.connected_components(_members(spark, data_dir), "player_id", "game_id")


def player_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of players in the shared-game network."""
    members = _members(spark, data_dir)
    return network.pagerank(members, network.undirected_pairs(members, "player_id", "game_id"), "player_id")


def actor_costar_distance(spark: SparkSession, data_dir: str, actorid: str | None = None) -> DataFrame:
    """Co-star steps from one actor (default: the smallest actorid) to every reachable actor."""
    credits = actor_credits(spark, data_dir).select("actorid", "filmid")
    source = actorid if actorid is not None else credits.agg(F.min("actorid")).first()[0]
    return network.hop_distances(credits, "actorid", "filmid", source)


def actor_costar_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges between actors who shared films, with film count and first and last year."""
    return network.costar_pairs(actor_credits(spark, data_dir))


# Reference SQL (DuckDB) -------------------------------------------------------

ACTOR_COSTAR_EDGES_SQL = """
WITH c AS (SELECT DISTINCT actorid, filmid, year FROM actor_films)
SELECT a.actorid AS subject_actorid, b.actorid AS object_actorid, count(*) AS num_films,
       min(a.year) AS first_year, max(a.year) AS last_year
FROM c a JOIN c b ON a.filmid = b.filmid AND a.actorid > b.actorid
GROUP BY a.actorid, b.actorid"""

ACTOR_COSTAR_DISTANCE_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT actorid, filmid FROM actor_films),
links AS (SELECT DISTINCT a.actorid AS src, b.actorid AS dst FROM c a JOIN c b ON a.filmid = b.filmid
          WHERE a.actorid <> b.actorid),
walk(actorid, hops) AS (
  SELECT min(actorid), 0 FROM c
  UNION
  SELECT l.dst, w.hops + 1 FROM walk w JOIN links l ON l.src = w.actorid WHERE w.hops < 60)
SELECT actorid, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY actorid"""
