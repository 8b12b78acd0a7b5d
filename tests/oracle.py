"""Run SQL that states what a job returns in DuckDB over the same tables, and normalise rows for comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["raw_trips", "trip_messages", "taxi_zones", "clean_trips", "dm_daily_zone_stats", "dm_hourly_patterns"]


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def duckdb_rows(sql: str, sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t)}.parquet')")
    return rows_of(con.execute(sql).fetchall())


def spark_rows(df):
    return rows_of([tuple(r) for r in df.collect()])
