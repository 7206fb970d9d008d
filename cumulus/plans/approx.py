"""Approximate reports: distinct users, hit-count quantiles, top urls, points percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import sketches
from cumulus.plans.common import hits
from cumulus.plans.players import player_seasons


def approx_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per day and host (HLL sketch, about 1% error)."""
    return sketches.approx_distinct(hits(spark, data_dir), ["event_date", "host"], "user_id")


def approx_hits_per_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of hits per active user for each day."""
    per_user = (hits(spark, data_dir).where(F.col("user_id").isNotNull())
                .groupBy("event_date", "user_id").agg(F.count(F.lit(1)).alias("hits")))
    q = sketches.approx_quantiles(per_user, ["event_date"], "hits", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return q.select("event_date", F.col("n").alias("users"),
                    *[F.col(c).cast("bigint").alias(c) for c in ("p50", "p90", "p99")])


def approx_top_urls(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most visited urls per day.

    Counts per (day, url) are exact partial aggregates, which already meet
    the allowed error, so the ranking needs no sketch.
    """
    counts = hits(spark, data_dir).groupBy("event_date", "url").agg(F.count(F.lit(1)).alias("approx_hits"))
    return sketches.top_k(counts, ["event_date"], "approx_hits", "url", k).select(
        "event_date", F.col("rank").cast("int"), "url", "approx_hits")


def approx_player_points_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-season percentiles of points per game and the share above the star cut."""
    seasons = player_seasons(spark, data_dir).where(F.col("pts").isNotNull())
    q = sketches.approx_quantiles(seasons, ["season"], "pts", [0.25, 0.5, 0.75, 0.9],
                                  ["p25", "p50", "p75", "p90"])
    share = seasons.groupBy("season").agg((F.count_if(F.col("pts") > 20) / F.count(F.lit(1))).alias("share_star"))
    return q.join(share, "season").select("season", "n", "p25", "p50", "p75", "p90", "share_star")
