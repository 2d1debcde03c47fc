"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = [
    "matchfiles", "sourcedata", "transientdata", "ref_catalog", "release_detections",
    "variable_stars", "converted_files",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_bag(df, columns, digits: int = 6) -> Counter:
    return bag([tuple(r[c] for c in columns) for r in df.select(*columns).collect()], digits)


def duck_bag(con, sql: str, columns, digits: int = 6) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return bag([tuple(r[i] for i in idx) for r in rel.fetchall()], digits)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"


def column_diff(a: Counter, b: Counter, columns, key: int = 0, limit: int = 3) -> str:
    """For rows that differ, name the columns that differ between rows of the same key."""
    ka = {r[key]: r for r in (a - b).elements()}
    kb = {r[key]: r for r in (b - a).elements()}
    out = []
    for k in list(ka)[:limit]:
        if k not in kb:
            out.append(f"{k}: only spark")
            continue
        cols = [c for c, x, y in zip(columns, ka[k], kb[k]) if x != y]
        detail = [(c, ka[k][columns.index(c)], kb[k][columns.index(c)]) for c in cols[:2]]
        out.append(f"{k}: {cols} {str(detail)[:600]}")
    return "\n".join(out)
