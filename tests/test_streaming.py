import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from cumulus.plans import activity, dashboard, growth, ingest, streams
from cumulus.plans.common import store_for
from cumulus.streaming import jobs
from tests.reference import assert_same_rows

HOURLY_ALL_VALID_SQL = r"""
SELECT host, date_trunc('hour', try_cast(event_time AS TIMESTAMP)) AS window_start, count(*) AS hits
FROM web_events
WHERE regexp_matches(event_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
  AND try_cast(event_time AS TIMESTAMP) IS NOT NULL
GROUP BY ALL"""

CASES = [
    (streams.web_events_stream_ingest, ingest.WEB_EVENTS_INGEST_SQL),
    (streams.stream_daily_activity, activity.DAILY_USER_BROWSER_ACTIVITY_SQL),
    (streams.stream_device_hits, dashboard.DEVICE_HITS_DASHBOARD_SQL),
    (streams.stream_growth_accounting, growth.GROWTH_ACCOUNTING_BACKFILL_SQL),
    (streams.stream_game_details_dedupe, "SELECT DISTINCT * FROM game_details"),
    (streams.stream_hourly_hits_watermarked, HOURLY_ALL_VALID_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_whole_stream_matches_batch(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001), sql, sf0001)


@pytest.fixture(scope="module")
def arrivals(odd):
    """The odd hits split, in stored order, into three arrival files, plus a folder for the oracle."""
    root = tempfile.mkdtemp(prefix="cumulus-stream-")
    table = pq.read_table(os.path.join(odd, "web_events.parquet"))
    n = table.num_rows
    parts = os.path.join(root, "arrivals")
    os.makedirs(parts)
    cuts = [0, n // 3, 2 * n // 3, n]
    files = []
    for i in range(3):
        path = os.path.join(root, f"part-{i}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        files.append(path)
    whole = os.path.join(root, "whole")
    os.makedirs(whole)
    shutil.copy(os.path.join(odd, "web_events.parquet"), whole)
    shutil.copy(os.path.join(odd, "devices.parquet"), whole)
    return parts, files, whole


def _feed(parts, files, k):
    for f in files[:k]:
        target = os.path.join(parts, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy(f, target)


@pytest.mark.parametrize("name", ["ingest", "activity", "growth", "device_hits"])
def test_restart_neither_loses_nor_repeats(spark, arrivals, name):
    parts_root, files, whole = arrivals
    parts = os.path.join(parts_root, name)
    os.makedirs(parts, exist_ok=True)
    store = store_for(spark, f"stream-restart-{name}")
    devices = spark.read.parquet(os.path.join(whole, "devices.parquet"))
    run = {
        "ingest": lambda: jobs.ingest_hits(spark, parts, store, max_files=1),
        "activity": lambda: jobs.maintain_activity(spark, parts, devices, store, max_files=1),
        "growth": lambda: jobs.maintain_growth(spark, parts, store, max_files=1),
        "device_hits": lambda: jobs.maintain_device_hits(spark, parts, devices, store, max_files=1),
    }[name]
    sql = {
        "ingest": ingest.WEB_EVENTS_INGEST_SQL,
        "activity": activity.DAILY_USER_BROWSER_ACTIVITY_SQL,
        "growth": growth.GROWTH_ACCOUNTING_BACKFILL_SQL,
        "device_hits": dashboard.DEVICE_HITS_DASHBOARD_SQL,
    }[name]
    _feed(parts, files, 2)
    run()
    run()  # a restart with nothing new changes nothing
    _feed(parts, files, 3)
    out = run()
    assert_same_rows(out, sql, whole)


def test_hourly_counts_stay_within_bounds(spark, arrivals):
    parts_root, files, whole = arrivals
    parts = os.path.join(parts_root, "hourly")
    os.makedirs(parts, exist_ok=True)
    _feed(parts, files, 3)
    store = store_for(spark, "stream-hourly")
    out = {(r.host, r.window_start): r.hits for r in jobs.hourly_hits(spark, parts, store, max_files=1).collect()}
    from tests.reference import duckdb_rows
    _, rows = duckdb_rows(HOURLY_ALL_VALID_SQL, whole)
    upper = {(h, w): n for h, w, n in rows}
    assert out and set(out) <= set(upper)
    assert all(0 < out[k] <= upper[k] for k in out)
