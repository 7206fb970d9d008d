"""Jobs that are stopped, repeated or rejected leave the tables they should."""

import datetime as dt
import os

import pytest
from cumulus.plans import actors, graph
from cumulus.plans.common import store_for
from cumulus.sources.schemas import WEB_EVENTS
from cumulus.streaming import jobs


def _hits(spark, folder, days):
    rows = [(1, 7, None, "h", "/", f"2023-01-{day:02d} 10:00:00") for day in days]
    spark.createDataFrame(rows, WEB_EVENTS).coalesce(1).write.mode("append").parquet(folder)


def _days(rows):
    return sorted(r.date for r in rows.collect())


def test_hourly_stream_has_each_window_once_after_a_restart(spark, tmp_path):
    folder, store = os.path.join(tmp_path, "hits"), store_for(spark, "hourly-restart")
    _hits(spark, folder, [1, 2])
    assert jobs.hourly_hits(spark, folder, store).count() == 2
    _hits(spark, folder, [3])
    windows = [(r.window_start.day, r.hits) for r in jobs.hourly_hits(spark, folder, store).collect()]
    assert sorted(windows) == [(1, 1), (2, 1), (3, 1)]


@pytest.mark.parametrize("filled", [False, True])
def test_actor_dimension_increment_can_be_repeated(spark, sf0001, filled):
    store = store_for(spark, f"actors-again-{filled}")
    if filled:
        actors.actors_scd_backfill(spark, sf0001, store=store)
    actors.actors_scd_increment(spark, sf0001, 2007, store)
    again = actors.actors_scd_increment(spark, sf0001, 2007, store).drop("current_year")
    whole = actors.actors_scd_backfill(spark, sf0001, 2007, 2007).drop("current_year")
    assert sorted(map(str, again.collect())) == sorted(map(str, whole.collect()))


def test_repeated_key_leaves_the_published_table(spark):
    store, schema = store_for(spark, "publish"), "id long, kind string"
    good = spark.createDataFrame([(1, "a"), (2, "a")], schema)
    graph.publish_unique(store, good, "t", schema, ["id"], "kind")
    with pytest.raises(ValueError, match="duplicate"):
        graph.publish_unique(store, good.unionByName(good), "t", schema, ["id"], "kind")
    assert store.read("t", schema).columns == ["id", "kind"] and store.read("t", schema).count() == 2
