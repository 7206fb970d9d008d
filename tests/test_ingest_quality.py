import pytest
from pyspark.sql import functions as F

from cumulus.plans import approx, ingest
from cumulus.plans.common import VALID_HITS_CTE
from tests.reference import assert_same_rows, duckdb_rows

CASES = [
    (ingest.web_events_ingest, ingest.WEB_EVENTS_INGEST_SQL),
    (ingest.game_details_ingest, ingest.GAME_DETAILS_INGEST_SQL),
    (ingest.player_seasons_ingest, ingest.PLAYER_SEASONS_INGEST_SQL),
    (ingest.actor_films_ingest, ingest.ACTOR_FILMS_INGEST_SQL),
    (ingest.devices_dimension, ingest.DEVICES_DIMENSION_SQL),
    (ingest.teams_dimension, ingest.TEAMS_DIMENSION_SQL),
    (ingest.source_key_violations, ingest.SOURCE_KEY_VIOLATIONS_SQL),
    (ingest.orphan_device_events, ingest.ORPHAN_DEVICE_EVENTS_SQL),
    (ingest.enum_domain_violations, ingest.ENUM_DOMAIN_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_ingest_row_count_law(spark, sf001):
    from cumulus.plans.common import store_for
    store = store_for(spark, "ingest-law")
    out = ingest.web_events_ingest(spark, sf001, store=store).count()
    quarantined = spark.read.parquet(store.path("web_events_quarantine")).count()
    source = spark.read.parquet(f"{sf001}/web_events.parquet").count()
    assert out + quarantined == source and quarantined > 0


EXACT_USERS = r"""
SELECT CAST(try_cast(event_time AS TIMESTAMP) AS DATE) AS event_date, host, count(DISTINCT user_id) AS n
FROM web_events WHERE user_id IS NOT NULL
  AND regexp_matches(event_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
  AND try_cast(event_time AS TIMESTAMP) IS NOT NULL
GROUP BY ALL"""


def test_approx_unique_users_within_bound(spark, sf001):
    _, rows = duckdb_rows(EXACT_USERS, sf001)
    exact = {(d.isoformat(), h): n for d, h, n in rows}
    got = {(r.event_date.isoformat(), r.host): r.approx_users
           for r in approx.approx_daily_unique_users(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def _share_between(values, value) -> tuple[float, float]:
    """Shares of the values below ``value`` and up to it."""
    return sum(v < value for v in values) / len(values), sum(v <= value for v in values) / len(values)


def test_approx_quantiles_are_near_rank(spark, sf001):
    per_day = {}
    _, rows = duckdb_rows(f"WITH {VALID_HITS_CTE} SELECT event_date, user_id, count(*) FROM valid_hits "
                          "WHERE user_id IS NOT NULL GROUP BY ALL", sf001)
    for day, _user, n in rows:
        per_day.setdefault(day, []).append(n)
    got = approx.approx_hits_per_user_quantiles(spark, sf001).collect()
    assert {r.event_date: r.users for r in got} == {day: len(counts) for day, counts in per_day.items()}
    for r in got:
        for quantile, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below, upto = _share_between(per_day[r.event_date], value)
            assert below - 0.01 <= quantile <= upto + 0.01


def test_top_urls_are_the_most_visited(spark, sf001):
    _, rows = duckdb_rows(f"WITH {VALID_HITS_CTE} SELECT event_date, url, count(*) FROM valid_hits GROUP BY ALL", sf001)
    counts = {}
    for day, url, n in rows:
        counts.setdefault(day, {})[url] = n
    found = {}
    for r in approx.approx_top_urls(spark, sf001).collect():
        found.setdefault(r.event_date, []).append((r["rank"], r.approx_hits, r.url))
    assert found.keys() == counts.keys()
    for day, top in found.items():
        assert all(counts[day][url] == n for _, n, url in top)
        assert [n for _, n, _ in sorted(top)] == sorted(counts[day].values(), reverse=True)[:10]


def test_points_percentiles_are_near_rank(spark, sf001):
    _, rows = duckdb_rows("SELECT DISTINCT season, player_name, pts FROM player_seasons WHERE pts IS NOT NULL", sf001)
    points = {}
    for season, _name, pts in rows:
        points.setdefault(season, []).append(pts)
    got = approx.approx_player_points_percentiles(spark, sf001).collect()
    assert {r.season for r in got} == points.keys()
    for r in got:
        for quantile, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            below, upto = _share_between(points[r.season], value)
            assert below - 0.01 <= quantile <= upto + 0.01
        assert r.share_star == pytest.approx(sum(pts > 20 for pts in points[r.season]) / len(points[r.season]), abs=0.01)
