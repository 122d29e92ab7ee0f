"""Helpers for comparing Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLE_NAMES = ["readings", "smoke_levels", "switches", "triples", "topic_records"]
PLANS_DIR = Path(__file__).resolve().parent.parent / "tidewatch" / "plans"


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def reference_sql(name: str) -> str:
    return (PLANS_DIR / f"{name}.sql").read_text()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v.get("key"), list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _norm_row(names, row):
    # Columns named json hold JSON text, compared as parsed JSON.
    return tuple(
        _norm(json.loads(x)) if n == "json" and isinstance(x, str) else _norm(x)
        for n, x in zip(names, row)
    )


def spark_rows(df) -> Counter:
    names = df.columns
    return Counter(_norm_row(names, row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    return Counter(_norm_row(names, row) for row in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in reference ({sum((b - a).values())}): {only_b}"
