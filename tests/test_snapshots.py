"""Snapshot tables move short histories, not the daily rows made from them."""

import datetime as dt
import os

import pytest
from cumulus.operators import network
from cumulus.plans import activity, growth
from cumulus.plans.common import store_for
from cumulus.sources import TableStore
from cumulus.sources.schemas import WEB_EVENTS
from cumulus.streaming import jobs


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def written(monkeypatch):
    """Plans of the partitioned snapshot writes, as they reach the writer."""
    plans, write = [], TableStore.replace_partitions

    def spy(self, df, name, partition_by, **how):
        moved = df if how.get("gathered") else df.hint("rebalance", partition_by)
        plans.append(_plan(moved))
        return write(self, df, name, partition_by, **how)

    monkeypatch.setattr(TableStore, "replace_partitions", spy)
    return plans


def _made_before_moved(plan):
    """A plan lists its last step first."""
    moved = plan.find("RebalancePartitions")
    return 0 <= moved < plan.find("Generate")


def test_date_lists_are_written_without_moving_daily_rows(spark, sf0001, written):
    activity.user_devices_cumulated_backfill(spark, sf0001)
    assert len(written) == 1 and not _made_before_moved(written[0])


def test_growth_stream_restates_without_moving_daily_rows(spark, tmp_path, written):
    folder = os.path.join(tmp_path, "hits")
    rows = [(1, 7, None, "h", "/", f"2023-01-{day:02d} 10:00:00") for day in (1, 20)]  # made-up hits
    spark.createDataFrame(rows, WEB_EVENTS).coalesce(1).write.parquet(folder)
    assert jobs.maintain_growth(spark, folder, store_for(spark, "growth-spans")).count() == 20
    assert len(written) == 1 and not _made_before_moved(written[0])


def test_growth_table_is_written_without_moving_daily_rows(spark, sf0001, written):
    growth.growth_accounting_backfill(spark, sf0001)
    assert len(written) == 1 and not _made_before_moved(written[0])


def test_hit_stream_keeps_files_open_instead_of_sorting(spark, sf0001, monkeypatch):
    key, seen, wait = "spark.sql.maxConcurrentOutputFileWriters", [], jobs._await
    before = spark.conf.get(key, None)
    monkeypatch.setattr(jobs, "_await", lambda query: (wait(query), seen.append(int(spark.conf.get(key, "0")))))
    jobs.ingest_hits(spark, os.path.join(sf0001, "web_events.parquet"), store_for(spark, "open-files"))
    assert min(seen) > 0 and spark.conf.get(key, None) == before


def test_distances_send_no_table_through_the_driver(spark):
    members = spark.createDataFrame([(p, g) for g in range(3) for p in (g, g + 1)], "p long, g long")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # any broadcast fails
    try:
        assert {r.p: r.hops for r in network.hop_distances(members, "p", "g", 0).collect()} == {p: p for p in range(4)}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_pairs_are_made_in_more_tasks_for_more_members(spark, monkeypatch):
    monkeypatch.setattr(network, "MEMBERS_PER_TASK", 2, raising=False)
    members = spark.createDataFrame([(p, g) for g in range(20) for p in (g, g + 1)], "p long, g long")
    pairs = network.undirected_pairs(members, "p", "g")
    assert sorted(map(tuple, pairs.collect())) == sorted([(p, p + 1) for p in range(20)] + [(p + 1, p) for p in range(20)])
    assert "], 20" in _plan(pairs)
