"""Run reference SQL in DuckDB over the same Parquet tables and compare."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb

TABLES = ("player_seasons", "actor_films", "teams", "games", "game_details", "devices", "web_events",
          "late_hits", "actor_snapshots", "team_loads")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, column: str = ""):
    if value is None:
        return None
    if column == "properties" and isinstance(value, str):
        return json.dumps(_json_norm(json.loads(value)), sort_keys=True)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, int):
        return value
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _json_norm(value):
    if isinstance(value, dict):
        return {k: _json_norm(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_json_norm(v) for v in value]
    if isinstance(value, float):
        return round(value, 6)
    return value


def normalized(cols, rows):
    order = sorted(range(len(cols)), key=lambda i: cols[i])
    return Counter(tuple(_norm(r[i], cols[i]) for i in order) for r in rows)


def assert_same_rows(df, sql: str, data_dir: str):
    """The frame and the SQL return the same columns and the same bag of rows."""
    sql_cols, sql_rows = duckdb_rows(sql, data_dir)
    spark_cols = df.columns
    assert sorted(spark_cols) == sorted(sql_cols), (spark_cols, sql_cols)
    got = normalized(spark_cols, df.collect())
    want = normalized(sql_cols, sql_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
