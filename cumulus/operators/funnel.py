"""Same-day conversion funnels.

A pair is two hits ``a`` and ``b`` of one user on one calendar day with
``b`` strictly later.  Instead of joining each user-day with itself, every
hit learns how many hits (and how many target hits) follow it:

* per ``(user, day, minute)`` the hits are counted, and a window over the
  at most 1,440 minutes of a user-day gives the counts in later minutes;
* within a minute a running count gives the strictly later hits.

So no group is larger than one user's hits in one minute, however many hits
a single account (a crawler) produces in a day, and the work is linear in
the hits instead of quadratic per user-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def funnel_hits(hits: DataFrame, urls=None) -> DataFrame:
    """Hits with a user, distinct in ``(user_id, url, event_time)``."""
    rows = hits.where(F.col("user_id").isNotNull())
    if urls is not None:
        rows = rows.where(F.col("url").isin(*urls))
    return rows.select("user_id", "url", "event_time", "event_date").distinct()


def later_hit_counts(hits: DataFrame, target: str) -> DataFrame:
    """Per hit: ``later_hits`` and ``later_targets`` strictly after it that day.

    Within a minute, a running count up to and including the hit's time
    (equal times are peers of the frame) is subtracted from the minute's
    total, so hits at the same instant never count each other.
    """
    day = ["user_id", "event_date"]
    # Never null, so both sides of the join below read the hits alike and Spark shuffles them once.
    minute_of_day = F.coalesce(F.hour("event_time") * 60 + F.minute("event_time"), F.lit(0))
    is_target = (F.col("url") == F.lit(target)).cast("long")
    rows = hits.withColumns({"minute": minute_of_day, "_t": is_target})
    minutes = rows.groupBy(*day, "minute").agg(F.count(F.lit(1)).alias("_n_min"), F.sum("_t").alias("_t_min"))
    # the frame grows from the end of the day (descending minutes, preceding
    # rows), which Spark evaluates incrementally
    after = Window.partitionBy(*day).orderBy(F.col("minute").desc()).rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select(*day, "minute", "_n_min", "_t_min",
                             F.sum("_n_min").over(after).alias("_n_after"),
                             F.sum("_t_min").over(after).alias("_t_after"))
    upto = Window.partitionBy(*day, "minute").orderBy("event_time")
    rows = rows.select(*day, "minute", "url", F.count(F.lit(1)).over(upto).alias("_n_upto"),
                       F.sum("_t").over(upto).alias("_t_upto"))
    joined = rows.join(minutes, [*day, "minute"])
    return joined.select(
        *day, "url",
        (F.col("_n_min") - F.col("_n_upto") + F.coalesce("_n_after", F.lit(0))).alias("later_hits"),
        (F.col("_t_min") - F.col("_t_upto") + F.coalesce("_t_after", F.lit(0))).alias("later_targets"))


def _rate(per_user: DataFrame, keys, min_hits: int) -> DataFrame:
    per_key = per_user.groupBy(*keys).agg(F.sum("pairs").alias("num_of_hits"),
                                          F.sum("signed").cast("double").alias("signed_up"))
    return (per_key.where((F.col("num_of_hits") > min_hits) & (F.col("num_of_hits") > 0))
            .withColumn("pct_signed_up", F.col("signed_up") * 100.0 / F.col("num_of_hits")))


def funnel_conversion(hits: DataFrame, target: str = "/signup", min_hits: int = 300,
                      by_day: bool = False) -> DataFrame:
    """Per landing url: pairs that start there and users who reach ``target`` later that day."""
    later = later_hit_counts(funnel_hits(hits), target)
    keys = ["event_date", "url"] if by_day else ["url"]
    per_user = later.groupBy(*keys, "user_id").agg(
        F.sum("later_hits").alias("pairs"),
        F.max((F.col("later_targets") > 0).cast("int")).alias("signed"))
    return _rate(per_user, keys, min_hits)


def funnel_two_step(hits: DataFrame, source: str = "/", target: str = "/signup",
                    min_hits: int = 300) -> DataFrame:
    """Pairs from ``source`` to a later ``target`` the same day, and the users making them."""
    later = later_hit_counts(funnel_hits(hits, urls=(source, target)), target)
    per_user = (later.where(F.col("url") == source)
                .groupBy("url", "user_id").agg(
                    F.sum("later_targets").alias("pairs"),
                    F.max((F.col("later_targets") > 0).cast("int")).alias("signed")))
    return _rate(per_user, ["url"], min_hits)
