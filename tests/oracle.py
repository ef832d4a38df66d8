"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as _dt
import math
import posixpath

import duckdb

TABLES = ("players", "market", "club_division", "club_division_prev", "club_geo")


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = posixpath.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_tuple") and not isinstance(v, (int, float)):  # Decimal
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, base_dir: str, sql: str) -> list[str]:
    """Differences between the Spark rows and the SQL rows (as multisets)."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    sql_cols, rows = duckdb_rows(base_dir, sql)
    problems = []
    if [c.lower() for c in sql_cols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark={cols} sql={sql_cols}")
        return problems
    want = [tuple(_norm(v) for v in r) for r in rows]
    if len(got) != len(want):
        problems.append(f"row counts differ: spark={len(got)} sql={len(want)}")
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if not all(_same(x, y) for x, y in zip(g, w)):
            problems.append(f"row differs:\n  spark={g}\n  sql  ={w}")
            if len(problems) > 5:
                break
    return problems
