"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from reelwise.sources.tables import SOURCE_TABLES, table_path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, float(f"{v:.9g}"))
    if isinstance(v, (int,)):
        return (1, v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if hasattr(v, "__fields__"):
        return (4, tuple(_norm(x) for x in v))
    return (5, str(v))


def normalise(rows) -> list:
    return sorted(tuple(_norm(x) for x in row) for row in rows)


def spark_rows(df) -> list:
    return normalise(tuple(r) for r in df.collect())


def duck_rows(folder: str, sql: str) -> list:
    return normalise(duck(folder).execute(sql).fetchall())
