"""Compare a Spark job with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from tablewright.sources.tables import WORKSPACE_TABLES, table_path


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, int):
        return decimal.Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in WORKSPACE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def compare(df, tables_dir: str, sql: str):
    """Return a list of differences (empty when the results agree as multisets)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
    sc, dc = Counter(map(repr, s_rows)), Counter(map(repr, d_rows))
    if sc != dc:
        only_s = list((sc - dc).elements())[:5]
        only_d = list((dc - sc).elements())[:5]
        problems.append(f"rows differ ({len(s_rows)} vs {len(d_rows)}): spark-only {only_s} duck-only {only_d}")
    return problems
