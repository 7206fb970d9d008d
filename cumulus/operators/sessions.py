"""Visits of users, and users of devices, followed through time.

Both jobs follow a key that may hold a large part of all hits, such as a
crawler's account.  So each first works within short stretches of time, which
spreads such a key over many tasks, and then carries what crosses from one
stretch to the next: one row per key and stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.timestamps import local_micros, micros_day
from cumulus.session import shared_root


def user_sessions(hits: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Per user and day: sessions that start then, their total length and their pages.

    A session ends when the user is idle for ``idle_seconds`` or longer; it may
    cross midnight.  ``hits`` are distinct rows with a user.  Hits within one
    stretch of ``idle_seconds`` are never that far apart, so each stretch is a
    plain aggregate, and only stretches are put in order.
    """
    idle = idle_seconds * 1_000_000
    stretches = (hits.select("user_id", local_micros("event_time").alias("at"))
                 .groupBy("user_id", F.floor(F.col("at") / idle).alias("stretch"))
                 .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("pages")))
    by_time = Window.partitionBy("user_id").orderBy("stretch")
    starts = F.coalesce(F.col("first") - F.lag("last").over(by_time) >= idle, F.lit(True))
    sessions = (stretches.withColumn("starts", starts.cast("long")).withColumn("session", F.sum("starts").over(by_time))
                .groupBy("user_id", "session")
                .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("pages").alias("pages")))
    return sessions.groupBy("user_id", micros_day(F.col("first")).alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"), (F.sum(F.col("last") - F.col("first")) / 1_000_000).alias("session_seconds"),
        F.sum("pages").alias("pages"))


def page_flow(hits: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Per page and the page visited next: hits, and their share of all hits of the page.

    A visit ends, and ``next_url`` is null, when the user's next hit comes
    ``idle_seconds`` or more later.  ``hits`` are distinct rows with a user; equal
    times are ordered by url.  The next hit lies in the same stretch of
    ``idle_seconds`` or is the first of the stretch after it.
    """
    idle = idle_seconds * 1_000_000
    # Never null, so both sides of the join read the hits alike and Spark shuffles them once.
    stretch = F.coalesce(F.floor(F.col("at") / idle), F.lit(0))
    in_order = Window.partitionBy("user_id", "stretch").orderBy("at", "url")
    steps = (hits.select("user_id", "url", local_micros("event_time").alias("at")).withColumn("stretch", stretch)
             .select("*", F.lead(F.struct("at", "url")).over(in_order).alias("following"),
                     F.row_number().over(in_order).alias("place")))
    firsts = steps.where("place = 1").select("user_id", (F.col("stretch") - 1).alias("stretch"),
                                             F.struct("at", "url").alias("later"))
    following = F.coalesce("following", "later")
    counts = (steps.join(firsts, ["user_id", "stretch"], "left")
              .groupBy("url", F.when(following["at"] - F.col("at") < idle, following["url"]).alias("next_url"))
              .agg(F.count(F.lit(1)).alias("hits")))
    return counts.withColumn("pct", F.col("hits") * 100.0 / F.sum("hits").over(Window.partitionBy("url")))


def last_seen_users(hits: DataFrame) -> DataFrame:
    """Logged-out hits with the user last seen on the same device: an as-of join.

    The latest hit of a known user at or before the same time counts, the smallest
    user of those who share that time.  A window over each device's hour finds it
    there, and otherwise the hour takes what the device's hours before hand on.
    The hits are read once; what both steps need is written to the shared folder.
    """
    shared_root(hits.sparkSession)
    at = local_micros("event_time")
    login = F.when(F.col("user_id").isNotNull() & F.col("device_id").isNotNull(), F.struct(at.alias("at"), -F.col("user_id")))
    hour = ["device_id", "hour"]
    by_time = Window.partitionBy(*hour).orderBy("event_time")
    known = (hits.where(F.col("device_id").isNotNull() | F.col("user_id").isNull())
             .select("device_id", "event_time", F.col("user_id").isNull().alias("logged_out"),
                     F.when(F.col("user_id").isNull(), F.col("url")).alias("url"), login.alias("login"),
                     F.floor(at / 3_600_000_000).alias("hour"))
             .select("*", F.max("login").over(by_time).alias("seen"), F.row_number().over(by_time).alias("place"),
                     F.max("login").over(Window.partitionBy(*hour)).alias("last"))
             .where("logged_out OR place = 1").drop("login").checkpoint())
    before = Window.partitionBy("device_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = known.where("place = 1").select(*hour, F.max("last").over(before).alias("earlier"))
    return known.where("logged_out").join(handed_on, hour, "left").select(
        "device_id", "url", "event_time", (-F.coalesce("seen", "earlier")["col2"]).alias("assigned_user_id"))
