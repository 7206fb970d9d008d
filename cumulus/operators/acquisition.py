"""Where users came from, and when they were first known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def referring_site(referrer: str) -> Column:
    """Host of a referrer in lower case; ``direct`` without one, ``other`` if it is no web address."""
    host = F.lower(F.regexp_extract(referrer, r"^(?s:.*?)://([^/?#]*)", 1))
    return (F.when(F.col(referrer).isNull(), "direct").when(F.col(referrer).contains("://"), host).otherwise("other"))


def first_touch_sources(hits: DataFrame, target: str = "/signup") -> DataFrame:
    """Users by the site that first brought them in, and how many ever reached ``target``.

    The earliest hit decides, and of hits at that same time the smallest site, so one
    aggregate per user finds it and repeated hits change nothing.
    """
    users = hits.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min(F.struct("event_time", referring_site("referrer").alias("source")))["source"].alias("source"),
        F.max((F.col("url") == target).cast("long")).alias("signed_up"))
    return (users.groupBy("source").agg(F.count(F.lit(1)).alias("users"), F.sum("signed_up").alias("signed_up"))
            .withColumn("pct_signed_up", F.col("signed_up") * 100.0 / F.col("users")))


def active_user_revisions(first_delivery: DataFrame, later: DataFrame) -> DataFrame:
    """How batches of late hits changed the number of active users of each day.

    Both frames hold typed hits, ``later`` also the ``load_date`` of its batch.  Two
    times matter: when a user was active, and when that first became known.  One row
    for each day and batch that made a user known: ``added_users`` counts them,
    ``active_users`` all users of the day known by then.
    """
    known = (first_delivery.select("user_id", "event_date", F.lit(None).cast("date").alias("load_date"))
             .unionByName(later.select("user_id", "event_date", "load_date")).where(F.col("user_id").isNotNull()))
    # The first delivery came before all batches: its rows have no load_date, which a minimum would skip.
    first = known.groupBy("user_id", "event_date").agg(
        F.when(F.count("load_date") == F.count(F.lit(1)), F.min("load_date")).alias("load_date"))
    counts = first.groupBy("event_date", "load_date").agg(F.count(F.lit(1)).alias("added_users"))
    so_far = Window.partitionBy("event_date").orderBy(F.col("load_date").asc_nulls_first())
    return (counts.withColumn("active_users", F.sum("added_users").over(so_far))
            .where(F.col("load_date").isNotNull()).select("event_date", "load_date", "added_users", "active_users"))
