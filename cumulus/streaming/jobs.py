"""Streaming jobs over page hits and box scores.

``run(...)`` functions start a query on a source folder (or file), process
everything available (``availableNow``) and return when done; calling them
again with the same store resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions import parse_event_time
from cumulus.operators import activity as act
from cumulus.operators import dashboard as dash
from cumulus.operators import growth as gr
from cumulus.operators.cleaning import drop_copies, typed_hits
from cumulus.sources import TableStore, stream_source
from cumulus.sources.schemas import (DEVICE_HITS_DASHBOARD, GAME_DETAILS, HITS, USERS_GROWTH_ACCOUNTING,
                                     WEB_EVENTS)
from cumulus.sources.store import unsorted_partitions

ACTIVITY_SCHEMA = "user_id string, browser_type string, active_date date"
USER_DAYS_SCHEMA = "user_id string, active_date date"
HOURLY_SCHEMA = "host string, window_start timestamp_ntz, hits bigint"


def _checkpoint(store: TableStore, name: str) -> str:
    return store.path(f"_checkpoints/{name}")


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ingest ------------------------------------------------------------------------

def ingest_hits(spark: SparkSession, source: str, store: TableStore, max_files: int | None = None) -> DataFrame:
    """Stream raw hits into the day-partitioned hits table; invalid rows to a quarantine.

    Both outputs are file sinks, whose commit logs make every source row land
    at most once however often the job stops and restarts.  Tasks keep a file
    open per day, so none has to sort all its hits by day.
    """
    raw = stream_source(spark, source, WEB_EVENTS, max_files)
    valid = typed_hits(raw)
    invalid = raw.where(parse_event_time("event_time").isNull())
    with unsorted_partitions(spark):  # every batch of the sink looks the setting up
        q1 = (valid.writeStream.format("parquet").partitionBy("event_date")
              .option("path", store.path("hits")).option("checkpointLocation", _checkpoint(store, "hits"))
              .trigger(availableNow=True).start())
        q2 = (invalid.writeStream.format("parquet").option("path", store.path("hits_quarantine"))
              .option("checkpointLocation", _checkpoint(store, "hits_quarantine"))
              .trigger(availableNow=True).start())
        _await(q1)
        _await(q2)
    return spark.read.schema(HITS).parquet(store.path("hits"))


def dedupe_lines(spark: SparkSession, source: str, store: TableStore, max_files: int | None = None) -> DataFrame:
    """Write each (game, player) box-score line once; the seen keys live in checkpointed state."""
    lines = stream_source(spark, source, GAME_DETAILS, max_files)
    q = (lines.dropDuplicates(["game_id", "player_id"]).writeStream.format("parquet")
         .option("path", store.path("game_details_dedup"))
         .option("checkpointLocation", _checkpoint(store, "game_details_dedup"))
         .trigger(availableNow=True).start())
    _await(q)
    return spark.read.schema(GAME_DETAILS).parquet(store.path("game_details_dedup"))


# activity tables maintained by merging each batch ------------------------------

def _append_new(store: TableStore, rows: DataFrame, name: str, schema: str, keys, day: str) -> list:
    """Append the rows not yet in table ``name``; return the days that gained rows.

    Replaying a batch appends nothing twice.  Only the partitions of the
    batch's days are read back for the anti join, and the new days are
    known before the append changes what the anti join would see.
    """
    rows = rows.persist()
    days = [r[0] for r in rows.select(day).distinct().collect()]
    existing = store.read(name, schema).where(F.col(day).isin(days))
    cond = [rows[k].eqNullSafe(existing[k]) for k in keys]
    new = rows.join(existing, cond, "left_anti").persist()
    new_days = sorted(r[0] for r in new.select(day).distinct().collect())
    if new_days:
        store.append(new, name, partition_by=day)
    new.unpersist()
    rows.unpersist()
    return new_days


def maintain_activity(spark: SparkSession, source: str, devices: DataFrame, store: TableStore,
                      max_files: int | None = None) -> DataFrame:
    """Keep the distinct (user, browser, day) table current, late hits included."""
    raw = stream_source(spark, source, WEB_EVENTS, max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        triples = act.daily_user_activity(typed_hits(batch), devices)
        _append_new(store, triples, "user_browser_days", ACTIVITY_SCHEMA,
                    ["user_id", "browser_type", "active_date"], "active_date")

    q = (raw.writeStream.foreachBatch(merge).option("checkpointLocation", _checkpoint(store, "activity"))
         .trigger(availableNow=True).start())
    _await(q)
    return store.read("user_browser_days", ACTIVITY_SCHEMA)


def maintain_growth(spark: SparkSession, source: str, store: TableStore, max_files: int | None = None) -> DataFrame:
    """Keep the growth-accounting table current, restating days touched by late hits.

    Each batch adds its new (user, day) activity, then recomputes every day
    from the earliest day it names through the last active day, for all users,
    in one pass over the activity table.  A batch that is repeated after a stop
    names the same days, so its restatement is never skipped.
    """
    raw = stream_source(spark, source, WEB_EVENTS, max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        days = gr.user_activity_days(typed_hits(batch))
        first = days.agg(F.min("active_date")).first()[0]
        if first is None:
            return
        _append_new(store, days, "user_days", USER_DAYS_SCHEMA, ["user_id", "active_date"], "active_date")
        stored = store.partition_values("users_growth_accounting", "date")
        if stored:  # quiet days since the last stored one need their rows too
            first = min(first, dt.date.fromisoformat(stored[-1]) + dt.timedelta(days=1))
        user_days = store.read("user_days", USER_DAYS_SCHEMA)
        last = user_days.agg(F.max("active_date")).first()[0]
        restated = gr.growth_accounting_backfill(user_days, last, since=first, by_span=True)
        store.replace_partitions(restated, "users_growth_accounting", "date", gathered=True)

    q = (raw.writeStream.foreachBatch(merge).option("checkpointLocation", _checkpoint(store, "growth"))
         .trigger(availableNow=True).start())
    _await(q)
    return store.read("users_growth_accounting", USERS_GROWTH_ACCOUNTING)


def maintain_device_hits(spark: SparkSession, source: str, devices: DataFrame, store: TableStore,
                         max_files: int | None = None) -> DataFrame:
    """Keep the device hits dashboard current from running totals in streaming state.

    State holds one count per device, summed before the shuffle, so a device
    with very many hits costs no more than any other.  Devices join those
    totals, never the hits, and each batch rewrites the small dashboard.
    """
    raw = stream_source(spark, source, WEB_EVENTS, max_files)
    attrs = drop_copies(devices, ["device_id"]).select(
        "device_id", *[F.coalesce(F.col(d), F.lit(dash.UNKNOWN)).alias(d) for d in dash.DIMENSIONS])
    totals = raw.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(F.count(F.lit(1)).alias("hits"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.replace(dash.grouping_sets_dashboard(batch.join(attrs, "device_id")), "device_hits_dashboard")

    q = (totals.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", _checkpoint(store, "device_hits")).trigger(availableNow=True).start())
    _await(q)
    return store.read("device_hits_dashboard", DEVICE_HITS_DASHBOARD)


# windowed counts with a watermark ----------------------------------------------

def hourly_hits(spark: SparkSession, source: str, store: TableStore, lateness_hours: int = 2,
                max_files: int | None = None) -> DataFrame:
    """Hits per host and hour; an hour is emitted once, when the watermark passes it.

    Hits later than the watermark are dropped by Spark.  When the input is
    exhausted, the hours the watermark has not reached yet are closed with
    their counts, so a finished stream reports every hour.
    """
    raw = stream_source(spark, source, WEB_EVENTS, max_files)
    valid = (raw.select("host", parse_event_time("event_time").cast("timestamp").alias("ts"))
             .where(F.col("ts").isNotNull()))
    hourly = (valid.withWatermark("ts", f"{lateness_hours} hours")
              .groupBy("host", F.window("ts", "1 hour")).agg(F.count(F.lit(1)).alias("hits"))
              .select("host", F.col("window.start").cast("timestamp_ntz").alias("window_start"), "hits"))
    q = (hourly.writeStream.format("parquet").outputMode("append").option("path", store.path("hourly_hits"))
         .option("checkpointLocation", _checkpoint(store, "hourly_hits")).trigger(availableNow=True).start())
    _await(q)
    closed = spark.read.schema(HOURLY_SCHEMA).parquet(store.path("hourly_hits"))
    return closed.unionByName(_open_hours(spark, source, store, lateness_hours))


def _open_hours(spark: SparkSession, source: str, store: TableStore, lateness_hours: int) -> DataFrame:
    """Hours that the final watermark has not closed, counted anew over the whole input on every run."""
    hits = typed_hits(spark.read.schema(WEB_EVENTS).parquet(source))
    last = hits.agg(F.max("event_time")).first()[0]
    if last is None:
        return spark.createDataFrame([], HOURLY_SCHEMA)
    watermark = last - dt.timedelta(hours=lateness_hours)
    start = F.date_trunc("hour", F.col("event_time")).cast("timestamp_ntz")
    open_hours = (hits.select("host", start.alias("window_start"))
                  .where(F.col("window_start") + F.expr("INTERVAL 1 HOUR") > F.lit(watermark))
                  .groupBy("host", "window_start").agg(F.count(F.lit(1)).alias("hits")))
    store.replace(open_hours, "hourly_hits_open")
    return store.read("hourly_hits_open", HOURLY_SCHEMA)
